"""Star schema: the city dimension and the daily price fact.

The dimension holds every observed (state, city) pair of staging, left-joined
to the lookup, so unknown cities stay with NULL attributes. Joining staging
to the dimension on the pair gives the same rows as joining staging straight
to the lookup, because every staged pair is in the dimension by
construction. The fact therefore joins the lookup, a small broadcast side,
and never waits for the dimension's distinct over the whole staging table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.dates import quarter, weekday_sunday_zero
from pricepanel.functions.keys import city_key
from pricepanel.operators.joins import lookup_join
from pricepanel.plans.staging import STAGE_PRICES_SQL
from pricepanel.schemas import DIMENSION_COLUMNS, FACT_COLUMNS, SEED_COLUMNS

PAIR = ["estado_raw", "ciudad_raw"]


def city_dimension(staged: DataFrame, seed: DataFrame) -> DataFrame:
    """One row per observed (estado_raw, ciudad_raw) and matching lookup row.

    A pair matching k lookup rows gives k rows; unobserved lookup rows are
    absent. The distinct is a partial aggregation, so only distinct pairs
    cross the shuffle.
    """
    pairs = staged.select(*PAIR).distinct()
    dim = lookup_join(pairs, seed.select(*SEED_COLUMNS), PAIR, "left")
    return dim.withColumn("city_id", city_key()).select(*DIMENSION_COLUMNS)


def calendar_attributes(df: DataFrame, date_col: str = "fecha") -> DataFrame:
    """Add ``trimestre`` (quarter 1-4) and ``dia_semana`` (Sunday 0)."""
    return df.withColumns(
        {"trimestre": quarter(date_col), "dia_semana": weekday_sunday_zero(date_col)}
    )


def enriched_prices(staged: DataFrame, seed: DataFrame) -> DataFrame:
    """Staged rows with ``city_id`` and every lookup attribute, lookup flag as
    ``seed_is_metro``; the common input of the fact and the dispersion mart."""
    lookup = seed.select(
        *PAIR,
        "ciudad_canonical",
        "estado_canonical",
        "region",
        "inegi_state_code",
        "inegi_municipio_code",
        F.col("is_zona_metropolitana").alias("seed_is_metro"),
    )
    joined = lookup_join(staged, lookup, PAIR, "left")
    return calendar_attributes(joined.withColumn("city_id", city_key()))


def daily_fact(staged: DataFrame, seed: DataFrame) -> DataFrame:
    """The daily price fact: staged rows with city key, canonical names,
    region, state code and calendar attributes. The metro flag is staging's."""
    return enriched_prices(staged, seed).select(*FACT_COLUMNS)


# Expected-result SQL (DuckDB), written from the model definitions: the fact joins
# the dimension, as defined, rather than the lookup.

CITY_DIMENSION_SQL = f"""
SELECT md5(p.estado_raw || '-' || p.ciudad_raw) AS city_id, p.estado_raw, p.ciudad_raw,
       s.estado_canonical, s.ciudad_canonical, s.inegi_state_code, s.inegi_municipio_code,
       s.region, s.population_2020, s.is_zona_metropolitana
FROM (SELECT DISTINCT estado_raw, ciudad_raw FROM ({STAGE_PRICES_SQL})) p
LEFT JOIN city_seed s ON p.estado_raw = s.estado_raw AND p.ciudad_raw = s.ciudad_raw
"""

CALENDAR_ATTRIBUTES_SQL = f"""
SELECT price_id, fecha, CAST(quarter(fecha) AS BIGINT) AS trimestre,
       CAST(dayofweek(fecha) AS BIGINT) AS dia_semana
FROM ({STAGE_PRICES_SQL})
"""

DAILY_FACT_SQL = f"""
SELECT s.price_id, d.city_id, d.ciudad_canonical, d.estado_canonical, d.region, d.inegi_state_code,
       s.fecha, s.canal, s.precio_kg, s.is_zona_metropolitana, s.anio, s.mes,
       CAST(quarter(s.fecha) AS BIGINT) AS trimestre, CAST(dayofweek(s.fecha) AS BIGINT) AS dia_semana,
       s.scraped_at, s.source_url
FROM ({STAGE_PRICES_SQL}) s
JOIN ({CITY_DIMENSION_SQL}) d ON s.estado_raw = d.estado_raw AND s.ciudad_raw = d.ciudad_raw
"""
