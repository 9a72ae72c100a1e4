"""Declared schemas of the inputs and of every published model."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Raw prices as landed: one row per state, city, date and channel of a report.
RAW_PRICES = StructType(
    [
        StructField("estado", StringType()),
        StructField("ciudad", StringType()),
        StructField("fecha", DateType()),
        StructField("precio_kg", DoubleType()),
        StructField("canal", StringType()),
        StructField("anio", IntegerType()),
        StructField("mes", IntegerType()),
        StructField("scraped_at", TimestampType()),
        StructField("source_url", StringType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_PRICES.fields]

# Raw price files as the report extraction lands them: ``fecha`` is a
# timestamp without zone at midnight.
RAW_LANDED = StructType(
    [StructField("fecha", TimestampNTZType()) if f.name == "fecha" else f for f in RAW_PRICES.fields]
)

# The hand-kept city lookup. Codes are text so leading zeros survive.
CITY_SEED = StructType(
    [
        StructField("estado_raw", StringType()),
        StructField("ciudad_raw", StringType()),
        StructField("estado_canonical", StringType()),
        StructField("ciudad_canonical", StringType()),
        StructField("inegi_state_code", StringType()),
        StructField("inegi_municipio_code", StringType()),
        StructField("region", StringType()),
        StructField("population_2020", IntegerType()),
        StructField("is_zona_metropolitana", BooleanType()),
    ]
)
SEED_COLUMNS = [f.name for f in CITY_SEED.fields]
SEED_ATTRIBUTES = SEED_COLUMNS[2:]

# Landed report payloads: one row per fetch of one monthly report.
PRICE_REPORTS = StructType(
    [
        StructField("report_id", LongType()),
        StructField("zona", LongType()),
        StructField("anio", IntegerType()),
        StructField("mes", IntegerType()),
        StructField("canal", StringType()),
        StructField("source_url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("content", BinaryType()),
    ]
)

# Rows of every HTML table of every report.
REPORT_GRID = StructType(
    [
        StructField("report_id", LongType()),
        StructField("table_idx", IntegerType()),
        StructField("row_idx", IntegerType()),
        StructField("cells", ArrayType(StringType())),
        StructField("error", StringType()),
    ]
)

STAGED_COLUMNS = [
    "price_id",
    "estado_raw",
    "ciudad_raw",
    "fecha",
    "precio_kg",
    "canal",
    "anio",
    "mes",
    "is_zona_metropolitana",
    "scraped_at",
    "source_url",
]

DIMENSION_COLUMNS = ["city_id"] + SEED_COLUMNS

FACT_COLUMNS = [
    "price_id",
    "city_id",
    "ciudad_canonical",
    "estado_canonical",
    "region",
    "inegi_state_code",
    "fecha",
    "canal",
    "precio_kg",
    "is_zona_metropolitana",
    "anio",
    "mes",
    "trimestre",
    "dia_semana",
    "scraped_at",
    "source_url",
]

CITY_ATTRIBUTES = ["ciudad_canonical", "estado_canonical", "region"]

INFLATION_COLUMNS = [
    "city_id",
    "ciudad_canonical",
    "estado_canonical",
    "region",
    "canal",
    "mes",
    "precio_mensual",
    "precio_mes_anterior",
    "precio_ano_anterior",
    "precio_promedio_12m",
    "inflacion_mom",
    "inflacion_yoy",
]

DISPERSION_COLUMNS = [
    "canal",
    "mes",
    "n_ciudades",
    "precio_promedio",
    "precio_minimo",
    "precio_maximo",
    "rango",
    "desviacion_estandar",
    "coeficiente_variacion",
    "ciudad_mas_barata",
    "ciudad_mas_cara",
]

GAP_COLUMNS = [
    "city_id",
    "ciudad_canonical",
    "estado_canonical",
    "region",
    "mes",
    "precio_tortilleria",
    "precio_autoservicio",
    "gap_absoluto",
    "gap_relativo",
]

# Published dataset names, in build order.
PUBLISHED_MODELS = ["city", "prices_daily", "inflation", "dispersion", "channel_gap"]
