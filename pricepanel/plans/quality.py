"""The declared data checks over the lookup and every model, and the
diagnostics that explain their failures (unknown cities, series gaps)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions.dates import months_between_starts
from pricepanel.operators import checks
from pricepanel.operators.joins import lookup_join
from pricepanel.plans.marts import MONTHLY_PRICES_SQL
from pricepanel.plans.staging import CONFORM_TYPES_SQL, STAGE_PRICES_SQL
from pricepanel.plans.star import CITY_DIMENSION_SQL, DAILY_FACT_SQL

REGIONS = ["Norte", "Centro-Norte", "Centro", "Occidente", "Sur"]
CHANNELS = ["tortillerias", "autoservicios"]

# (model, check, column, arguments): the 38 declared checks, in declaration order.
DECLARED_CHECKS = [
    ("seed", "not_null", "estado_raw", None),
    ("seed", "not_null", "ciudad_raw", None),
    ("seed", "not_null", "ciudad_canonical", None),
    ("seed", "not_null", "inegi_state_code", None),
    ("seed", "not_null", "region", None),
    ("seed", "not_null", "inegi_municipio_code", None),
    ("seed", "accepted_values", "region", REGIONS),
    ("seed", "unique_combination", "estado_raw,ciudad_raw", None),
    ("staging", "not_null", "price_id", None),
    ("staging", "not_null", "estado_raw", None),
    ("staging", "not_null", "ciudad_raw", None),
    ("staging", "not_null", "fecha", None),
    ("staging", "not_null", "precio_kg", None),
    ("staging", "not_null", "canal", None),
    ("staging", "unique", "price_id", None),
    ("staging", "accepted_values", "canal", CHANNELS),
    ("city", "not_null", "city_id", None),
    ("city", "not_null", "estado_raw", None),
    ("city", "not_null", "ciudad_raw", None),
    ("city", "not_null", "ciudad_canonical", None),
    ("city", "not_null", "inegi_state_code", None),
    ("city", "unique", "city_id", None),
    ("prices_daily", "not_null", "price_id", None),
    ("prices_daily", "not_null", "city_id", None),
    ("prices_daily", "not_null", "fecha", None),
    ("prices_daily", "not_null", "canal", None),
    ("prices_daily", "not_null", "precio_kg", None),
    ("prices_daily", "unique", "price_id", None),
    ("prices_daily", "relationship", "city_id", ("city", "city_id")),
    ("prices_daily", "between", "precio_kg", (1.0, 100.0)),
    ("inflation", "not_null", "city_id", None),
    ("inflation", "not_null", "mes", None),
    ("inflation", "not_null", "precio_mensual", None),
    ("dispersion", "not_null", "mes", None),
    ("dispersion", "not_null", "canal", None),
    ("dispersion", "not_null", "n_ciudades", None),
    ("channel_gap", "not_null", "city_id", None),
    ("channel_gap", "not_null", "mes", None),
]


def _row_check_counts(model: str, df: DataFrame, specs: list) -> DataFrame:
    """All not-null, between and accepted-values checks of one model in a
    single pass; an accepted-values failure count is the number of distinct
    values outside the list, the rows its check returns."""
    aggs = []
    for _, check, column, args in specs:
        c = F.col(column)
        if check == "not_null":
            agg = F.count_if(c.isNull())
        elif check == "between":
            lo, hi = args
            agg = F.count_if(c.isNotNull() & ((c < F.lit(lo)) | (c > F.lit(hi))))
        else:
            agg = F.count_distinct(F.when(c.isNotNull() & ~c.isin(list(args)), c))
        aggs.append(agg.cast("bigint").alias(f"{check}|{column}"))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{check}', '{column}', `{check}|{column}`" for _, check, column, _ in specs)
    return wide.selectExpr(
        f"'{model}' AS model", f"stack({len(specs)}, {stack}) AS (check, column, failures)"
    )


def _group_check_count(model: str, check: str, column: str, violations: DataFrame) -> DataFrame:
    return violations.agg(F.count("*").cast("bigint").alias("failures")).select(
        F.lit(model).alias("model"), F.lit(check).alias("check"), F.lit(column).alias("column"), "failures"
    )


def quality_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """One row per declared check: model, check, column and failure count.

    ``models`` maps seed, staging, city, prices_daily, inflation, dispersion
    and channel_gap to their DataFrames. Row and accepted-values checks of a
    model share one scan; key checks are grouped counts.
    """
    parts = []
    order = {(m, c, col): i for i, (m, c, col, _) in enumerate(DECLARED_CHECKS)}
    for model in dict.fromkeys(m for m, *_ in DECLARED_CHECKS):
        specs = [s for s in DECLARED_CHECKS if s[0] == model]
        row_specs = [s for s in specs if s[1] in ("not_null", "between", "accepted_values")]
        df = models[model]
        if row_specs:
            parts.append(_row_check_counts(model, df, row_specs))
        for _, check, column, args in specs:
            if check == "unique":
                v = checks.check_unique(df, column)
            elif check == "unique_combination":
                v = checks.check_unique_combination(df, column.split(","))
            elif check == "relationship":
                parent, field = args
                v = checks.check_relationship(df, column, models[parent], field)
            else:
                continue
            parts.append(_group_check_count(model, check, column, v))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rank = F.create_map(*[x for k, i in order.items() for x in (F.lit("|".join(k)), F.lit(i))])
    key = F.concat_ws("|", "model", "check", "column")
    return out.withColumn("_o", rank[key]).orderBy("_o").drop("_o")


def unmatched_cities(staged: DataFrame, seed: DataFrame) -> DataFrame:
    """Observed (state, city) pairs the lookup does not know, with row count,
    date span and distinct channels. Aggregated before the anti-join, so only
    one row per pair meets the lookup."""
    pairs = staged.groupBy("estado_raw", "ciudad_raw").agg(
        F.count("*").alias("n_rows"),
        F.min("fecha").alias("first_fecha"),
        F.max("fecha").alias("last_fecha"),
        F.count_distinct("canal").alias("n_canales"),
    )
    known = seed.select("estado_raw", "ciudad_raw").distinct()
    return lookup_join(pairs, known, ["estado_raw", "ciudad_raw"], "left_anti")


def series_gaps(monthly: DataFrame) -> DataFrame:
    """Monthly rows whose previous row in the series is two or more calendar
    months earlier: there lag-based changes span more than their nominal period."""
    w = Window.partitionBy("city_id", "canal").orderBy("mes")
    prev = monthly.select("city_id", "canal", "mes", F.lag("mes").over(w).alias("prev_mes"))
    gap = months_between_starts(F.col("mes"), F.col("prev_mes"))
    return prev.withColumn("months_gap", gap).where(F.col("months_gap") > 1)


# Expected-result SQL (DuckDB) of the check instances and diagnostics.

CHECK_NOT_NULL_SQL = f"SELECT * FROM ({CITY_DIMENSION_SQL}) WHERE ciudad_canonical IS NULL"

CHECK_UNIQUE_SQL = f"""
SELECT price_id AS value, count(*) AS n FROM ({STAGE_PRICES_SQL})
WHERE price_id IS NOT NULL GROUP BY price_id HAVING count(*) > 1
"""

CHECK_UNIQUE_COMBINATION_SQL = """
SELECT estado_raw, ciudad_raw, count(*) AS n FROM city_seed
GROUP BY estado_raw, ciudad_raw HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = f"""
SELECT canal AS value, count(*) AS n FROM ({STAGE_PRICES_SQL})
WHERE canal IS NOT NULL AND canal NOT IN ('tortillerias', 'autoservicios') GROUP BY canal
"""

CHECK_RELATIONSHIP_SQL = f"""
SELECT f.city_id AS value, count(*) AS n FROM ({DAILY_FACT_SQL}) f
WHERE f.city_id IS NOT NULL AND f.city_id NOT IN (
    SELECT city_id FROM ({CITY_DIMENSION_SQL}) WHERE city_id IS NOT NULL
)
GROUP BY f.city_id
"""

CHECK_BETWEEN_SQL = f"""
SELECT * FROM ({CONFORM_TYPES_SQL})
WHERE precio_kg IS NOT NULL AND (precio_kg < 1 OR precio_kg > 100)
"""

UNMATCHED_CITIES_SQL = f"""
SELECT s.estado_raw, s.ciudad_raw, count(*) AS n_rows, min(s.fecha) AS first_fecha,
       max(s.fecha) AS last_fecha, count(DISTINCT s.canal) AS n_canales
FROM ({STAGE_PRICES_SQL}) s
WHERE NOT EXISTS (
    SELECT 1 FROM city_seed k WHERE k.estado_raw = s.estado_raw AND k.ciudad_raw = s.ciudad_raw
)
GROUP BY s.estado_raw, s.ciudad_raw
"""

SERIES_GAPS_SQL = f"""
SELECT city_id, canal, mes, prev_mes,
       CAST(date_diff('month', prev_mes, mes) AS INTEGER) AS months_gap
FROM (
    SELECT city_id, canal, mes, lag(mes) OVER (PARTITION BY city_id, canal ORDER BY mes) AS prev_mes
    FROM ({MONTHLY_PRICES_SQL})
)
WHERE date_diff('month', prev_mes, mes) > 1
"""
