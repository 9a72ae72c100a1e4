"""Staging: cleaned names, strict types, metro flag, price range and price key.

Staging never removes duplicates: repeated raw rows and names that differ
only in white space keep separate rows and share a ``price_id``, which the
uniqueness check then reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.keys import city_key, price_key
from pricepanel.functions.text import clean_name, is_metro
from pricepanel.schemas import RAW_COLUMNS, STAGED_COLUMNS

# Plausible price range in pesos per kg, bounds included.
PRICE_MIN = 1.0
PRICE_MAX = 100.0


def conform_types(raw: DataFrame) -> DataFrame:
    """Cast the raw columns to their strict types.

    ``fecha`` becomes a date (a stored timestamp is midnight), ``precio_kg`` a
    double, ``anio`` and ``mes`` integers. A value that cannot be cast fails
    the job under ANSI mode rather than turning into NULL.
    """
    return raw.select(
        F.col("estado").cast("string").alias("estado"),
        F.col("ciudad").cast("string").alias("ciudad"),
        F.col("fecha").cast("date").alias("fecha"),
        F.col("precio_kg").cast("double").alias("precio_kg"),
        F.col("canal").cast("string").alias("canal"),
        F.col("anio").cast("int").alias("anio"),
        F.col("mes").cast("int").alias("mes"),
        F.col("scraped_at").cast("timestamp").alias("scraped_at"),
        F.col("source_url").cast("string").alias("source_url"),
    )


def normalize_names(raw: DataFrame) -> DataFrame:
    """Add ``estado_raw`` and ``ciudad_raw``: U+00A0 to space, outer spaces trimmed."""
    return raw.withColumns(
        {"estado_raw": clean_name("estado"), "ciudad_raw": clean_name("ciudad")}
    )


def flag_metro(raw: DataFrame) -> DataFrame:
    """Add ``is_zona_metropolitana`` from the city as printed, before cleaning.

    ``ZM`` followed by U+00A0 is not a metro area here; the lookup has its own
    flag, which the dispersion mart uses instead.
    """
    return raw.withColumn("is_zona_metropolitana", is_metro("ciudad"))


def filter_price_range(
    df: DataFrame, lo: float = PRICE_MIN, hi: float = PRICE_MAX, col: str = "precio_kg"
) -> DataFrame:
    """Keep rows with a non-NULL price in ``[lo, hi]``; NaN is dropped too."""
    p = F.col(col)
    return df.where(p.isNotNull() & (p >= F.lit(lo)) & (p <= F.lit(hi)))


def surrogate_keys(named: DataFrame) -> DataFrame:
    """Add ``price_id`` and ``city_id`` computed from the cleaned names."""
    return named.withColumns({"price_id": price_key(), "city_id": city_key()})


def stage_prices(raw: DataFrame, lo: float = PRICE_MIN, hi: float = PRICE_MAX) -> DataFrame:
    """The staging model over raw prices; every channel passes, ``todos`` too."""
    typed = conform_types(raw.select(*RAW_COLUMNS))
    kept = filter_price_range(typed, lo, hi)
    staged = normalize_names(flag_metro(kept)).withColumn("price_id", price_key())
    return staged.select(*STAGED_COLUMNS)


# Expected-result SQL (DuckDB) over the input tables, stating each step's result
# independently of the DataFrame code; the tests compare the two.

_CLEAN_RAW_SQL = """
SELECT
    estado, ciudad, CAST(fecha AS DATE) AS fecha, CAST(precio_kg AS DOUBLE) AS precio_kg, canal,
    CAST(anio AS INTEGER) AS anio, CAST(mes AS INTEGER) AS mes, scraped_at, source_url
FROM raw_prices
"""

CONFORM_TYPES_SQL = _CLEAN_RAW_SQL

NORMALIZE_NAMES_SQL = f"""
SELECT *, trim(replace(estado, chr(160), ' '), ' ') AS estado_raw,
       trim(replace(ciudad, chr(160), ' '), ' ') AS ciudad_raw
FROM ({_CLEAN_RAW_SQL})
"""

FLAG_METRO_SQL = f"""
SELECT *, coalesce(starts_with(ciudad, 'ZM '), false) AS is_zona_metropolitana
FROM ({_CLEAN_RAW_SQL})
"""

FILTER_PRICE_RANGE_SQL = f"""
SELECT * FROM ({_CLEAN_RAW_SQL})
WHERE precio_kg IS NOT NULL AND precio_kg >= 1 AND precio_kg <= 100 AND NOT isnan(precio_kg)
"""

SURROGATE_KEYS_SQL = f"""
SELECT estado_raw, ciudad_raw, fecha, canal,
       md5(estado_raw || '-' || ciudad_raw || '-' || strftime(fecha, '%Y-%m-%d') || '-' || canal) AS price_id,
       md5(estado_raw || '-' || ciudad_raw) AS city_id
FROM ({NORMALIZE_NAMES_SQL})
"""

STAGE_PRICES_SQL = f"""
SELECT
    md5(estado_raw || '-' || ciudad_raw || '-' || strftime(fecha, '%Y-%m-%d') || '-' || canal) AS price_id,
    estado_raw, ciudad_raw, fecha, precio_kg, canal, anio, mes,
    coalesce(starts_with(ciudad, 'ZM '), false) AS is_zona_metropolitana,
    scraped_at, source_url
FROM ({NORMALIZE_NAMES_SQL})
WHERE precio_kg IS NOT NULL AND precio_kg >= 1 AND precio_kg <= 100 AND NOT isnan(precio_kg)
"""
