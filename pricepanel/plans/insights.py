"""Dashboard and ad-hoc queries over the published marts.

"Latest" is the greatest month of the whole mart, taken before any channel
filter, as an uncorrelated scalar subquery (``DataFrame.scalar``): nothing is
collected to the driver. "Named" rows are those with a canonical city name.
Inputs are passed as column literals, never spliced into SQL text.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.operators.joins import lookup_join
from pricepanel.plans.coverage import SKETCH_SIZE
from pricepanel.plans.marts import (
    CHANNEL_GAP_MART_SQL,
    INFLATION_MART_SQL,
    MONTHLY_PRICES_SQL,
    NON_METRO_CITY_MONTHS_SQL,
)
from pricepanel.plans.star import CITY_DIMENSION_SQL, DAILY_FACT_SQL

DEFAULT_CHANNEL = "tortillerias"
TOP_K = 10


def _named(df: DataFrame) -> DataFrame:
    return df.where(F.col("ciudad_canonical").isNotNull())


def _latest(df: DataFrame):
    """Scalar subquery: the greatest ``mes`` of ``df``."""
    return df.agg(F.max("mes")).scalar()


def national_monthly_price(inflation: DataFrame) -> DataFrame:
    """Unweighted mean monthly price over named cities per month and channel."""
    return (
        _named(inflation)
        .groupBy("mes", "canal")
        .agg(F.avg("precio_mensual").alias("precio"))
        .orderBy("mes", "canal")
    )


def latest_kpis(inflation: DataFrame) -> DataFrame:
    """Latest mean price and mean non-NULL year-on-year change per channel."""
    latest = _named(inflation).where(F.col("mes") == _latest(inflation))
    return latest.groupBy("canal").agg(
        F.avg("precio_mensual").alias("precio"), F.avg("inflacion_yoy").alias("inflacion_yoy")
    )


def municipality_prices(inflation: DataFrame, dim: DataFrame, canal: str = DEFAULT_CHANNEL) -> DataFrame:
    """Latest shop price per municipality code and city name, for a map.

    A code shared by a city and its metro area appears once per name.
    """
    rows = inflation.where(
        (F.col("mes") == _latest(inflation)) & (F.col("canal") == F.lit(canal))
    ).select("city_id", "precio_mensual")
    codes = dim.where(F.col("inegi_municipio_code").isNotNull()).select(
        "city_id", F.col("inegi_municipio_code").alias("cvegeo"), "ciudad_canonical"
    )
    return (
        lookup_join(rows, codes, ["city_id"], "inner")
        .groupBy("cvegeo", "ciudad_canonical")
        .agg(F.avg("precio_mensual").alias("precio"))
    )


def smoothed_national_yoy(inflation: DataFrame, canal: str = DEFAULT_CHANNEL) -> DataFrame:
    """Monthly mean city YoY (unnamed cities count), smoothed by a trailing
    mean over this and the two previous result rows."""
    monthly = (
        inflation.where((F.col("canal") == F.lit(canal)) & F.col("inflacion_yoy").isNotNull())
        .groupBy("mes", "canal")
        .agg(F.avg("inflacion_yoy").alias("yoy_raw"))
    )
    w = Window.partitionBy("canal").orderBy("mes").rowsBetween(-2, 0)
    return monthly.withColumn("inflacion_yoy_nacional", F.avg("yoy_raw").over(w)).orderBy("mes")


def peak_inflation(inflation: DataFrame, canal: str = DEFAULT_CHANNEL, k: int = TOP_K) -> DataFrame:
    """Each named city's highest YoY month, then the ``k`` highest of those.

    Per name the tie goes to the earliest month, then the smallest state;
    across names to the name first in code-point order.
    """
    rows = _named(inflation).where(
        (F.col("canal") == F.lit(canal)) & F.col("inflacion_yoy").isNotNull()
    )
    w = Window.partitionBy("ciudad_canonical").orderBy(
        F.desc("inflacion_yoy"), F.asc("mes"), F.asc_nulls_last("estado_canonical")
    )
    peaks = rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return (
        peaks.orderBy(F.desc("inflacion_yoy"), F.asc("ciudad_canonical"))
        .limit(k)
        .select("ciudad_canonical", "estado_canonical", "mes", "canal", "precio_mensual", "inflacion_yoy")
    )


def city_list(inflation: DataFrame) -> DataFrame:
    """Distinct named cities in code-point order."""
    return (
        _named(inflation)
        .select(F.col("ciudad_canonical").alias("value"))
        .distinct()
        .orderBy("value")
    )


def city_trends(
    inflation: DataFrame, cities: Sequence[str] | DataFrame | None = None, canal: str = DEFAULT_CHANNEL
) -> DataFrame:
    """Monthly series of the chosen cities, ordered by month and name.

    Cities are names, or rows of :func:`city_list` (default: its first three).
    """
    rows = inflation.where(F.col("canal") == F.lit(canal))
    if cities is None:
        cities = city_list(inflation).limit(3)
    if isinstance(cities, DataFrame):
        chosen = cities.withColumnRenamed("value", "ciudad_canonical")
        rows = rows.join(chosen, "ciudad_canonical", "left_semi")
    else:
        rows = rows.where(F.col("ciudad_canonical").isin(list(cities)))
    return rows.select("mes", "ciudad_canonical", "precio_mensual").orderBy("mes", "ciudad_canonical")


def city_ranking(inflation: DataFrame, canal: str = DEFAULT_CHANNEL) -> DataFrame:
    """All named cities of ``canal`` in the latest month, dearest first."""
    rows = _named(inflation).where(
        (F.col("mes") == _latest(inflation)) & (F.col("canal") == F.lit(canal))
    )
    return rows.select(
        "ciudad_canonical", "estado_canonical", "region", "precio_mensual", "inflacion_yoy"
    ).orderBy(F.desc("precio_mensual"), F.asc("ciudad_canonical"))


def dearest_cities_with_inflation(
    inflation: DataFrame, canal: str = DEFAULT_CHANNEL, k: int = TOP_K
) -> DataFrame:
    """The ``k`` dearest named cities this month with their YoY and MoM change."""
    rows = _named(inflation).where(
        (F.col("mes") == _latest(inflation)) & (F.col("canal") == F.lit(canal))
    )
    return (
        rows.orderBy(F.desc("precio_mensual"), F.asc("ciudad_canonical"))
        .limit(k)
        .select(
            "ciudad_canonical",
            "estado_canonical",
            "region",
            "precio_mensual",
            "inflacion_yoy",
            "inflacion_mom",
        )
    )


def most_expensive_cities(inflation: DataFrame, canal: str = DEFAULT_CHANNEL, k: int = TOP_K) -> DataFrame:
    """The ``k`` highest prices of ``canal`` in the latest month; names may be NULL."""
    rows = inflation.where((F.col("mes") == _latest(inflation)) & (F.col("canal") == F.lit(canal)))
    return (
        rows.orderBy(F.desc("precio_mensual"), F.asc_nulls_last("ciudad_canonical"))
        .limit(k)
        .select("ciudad_canonical", "precio_mensual")
    )


def channel_trend(gap: DataFrame) -> DataFrame:
    """Monthly means of both prices and of the relative gap (a mean of ratios)."""
    return (
        gap.groupBy("mes")
        .agg(
            F.avg("precio_tortilleria").alias("precio_tortilleria"),
            F.avg("precio_autoservicio").alias("precio_autoservicio"),
            F.avg("gap_relativo").alias("gap_promedio"),
        )
        .orderBy("mes")
    )


def gap_over_time(gap: DataFrame) -> DataFrame:
    """Monthly mean of the non-NULL relative gaps."""
    return (
        gap.where(F.col("gap_relativo").isNotNull())
        .groupBy("mes")
        .agg(F.avg("gap_relativo").alias("gap_promedio"))
        .orderBy("mes")
    )


def latest_gap_by_city(gap: DataFrame) -> DataFrame:
    """Every city of the gap mart's latest month, widest relative gap first."""
    rows = gap.where(F.col("mes") == _latest(gap))
    return rows.select(
        "ciudad_canonical",
        "estado_canonical",
        "region",
        "precio_tortilleria",
        "precio_autoservicio",
        "gap_absoluto",
        "gap_relativo",
    ).orderBy(F.desc_nulls_last("gap_relativo"), F.asc("ciudad_canonical"))


def city_history(
    fact: DataFrame,
    city: str | None = None,
    month: date | None = None,
    n: int | None = None,
    inflation: DataFrame | None = None,
) -> DataFrame:
    """Daily fact rows of one city, optionally one month, optionally the first ``n``.

    Without ``city`` the first name of :func:`city_list` over ``inflation`` is
    used. The filters reach the scan of a stored fact; the order is date,
    channel, then price key, so a limit is deterministic.
    """
    if city is None:
        if inflation is None:
            raise ValueError("city_history needs a city or the inflation mart to pick one")
        target = _named(inflation).agg(F.min("ciudad_canonical")).scalar()
    else:
        target = F.lit(city)
    rows = fact.where(F.col("ciudad_canonical") == target)
    if month is not None:
        start = F.lit(month).cast("date")
        rows = rows.where((F.col("fecha") >= start) & (F.col("fecha") < F.add_months(start, 1)))
    rows = rows.orderBy("fecha", "canal", "price_id")
    return rows.limit(n) if n is not None else rows


def approx_city_price_quantiles(city_months: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles and quartiles of monthly city prices per channel and
    month; each result is a price of the group, rank error about 1/accuracy."""
    qs = F.percentile_approx("precio", [0.1, 0.25, 0.5, 0.75, 0.9], accuracy)
    out = city_months.groupBy("canal", "mes").agg(F.count("*").alias("n"), qs.alias("_q"))
    return out.select(
        "canal",
        "mes",
        "n",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p10", "p25", "p50", "p75", "p90"])],
    )


def approx_distinct_cities(fact: DataFrame) -> DataFrame:
    """Approximate distinct reporting cities per channel and month, with the exact
    number of fact rows. The sketch is about 1% off, and counts a few cities one by one."""
    return fact.groupBy("canal", F.trunc("fecha", "month").alias("mes")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("city_id", F.lit(SKETCH_SIZE))).alias("n_cities_approx"),
        F.count("*").alias("n_rows"),
    )


# Expected-result SQL (DuckDB) with the default parameters; the latest month is
# taken over the whole mart before any channel filter.

_INFL = f"({INFLATION_MART_SQL})"
_GAP = f"({CHANNEL_GAP_MART_SQL})"

NATIONAL_MONTHLY_PRICE_SQL = f"""
SELECT mes, canal, avg(precio_mensual) AS precio
FROM {_INFL} WHERE ciudad_canonical IS NOT NULL
GROUP BY mes, canal ORDER BY mes, canal
"""

LATEST_KPIS_SQL = f"""
WITH m AS {_INFL}
SELECT canal, avg(precio_mensual) AS precio, avg(inflacion_yoy) AS inflacion_yoy
FROM m WHERE ciudad_canonical IS NOT NULL AND mes = (SELECT max(mes) FROM m)
GROUP BY canal
"""

MUNICIPALITY_PRICES_SQL = f"""
WITH m AS {_INFL}
SELECT d.inegi_municipio_code AS cvegeo, d.ciudad_canonical, avg(m.precio_mensual) AS precio
FROM m JOIN ({CITY_DIMENSION_SQL}) d ON m.city_id = d.city_id
WHERE m.mes = (SELECT max(mes) FROM m) AND m.canal = 'tortillerias' AND d.inegi_municipio_code IS NOT NULL
GROUP BY d.inegi_municipio_code, d.ciudad_canonical
"""

SMOOTHED_NATIONAL_YOY_SQL = f"""
SELECT mes, canal, yoy_raw,
       avg(yoy_raw) OVER (ORDER BY mes ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS inflacion_yoy_nacional
FROM (
    SELECT mes, canal, avg(inflacion_yoy) AS yoy_raw FROM {_INFL}
    WHERE canal = 'tortillerias' AND inflacion_yoy IS NOT NULL GROUP BY mes, canal
)
ORDER BY mes
"""

PEAK_INFLATION_SQL = f"""
SELECT ciudad_canonical, estado_canonical, mes, canal, precio_mensual, inflacion_yoy
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ciudad_canonical ORDER BY inflacion_yoy DESC, mes ASC, estado_canonical ASC NULLS LAST
    ) AS rn
    FROM {_INFL}
    WHERE canal = 'tortillerias' AND ciudad_canonical IS NOT NULL AND inflacion_yoy IS NOT NULL
)
WHERE rn = 1
ORDER BY inflacion_yoy DESC, ciudad_canonical ASC
LIMIT 10
"""

CITY_LIST_SQL = f"""
SELECT DISTINCT ciudad_canonical AS value FROM {_INFL}
WHERE ciudad_canonical IS NOT NULL ORDER BY value
"""

CITY_TRENDS_SQL = f"""
WITH m AS {_INFL}
SELECT mes, ciudad_canonical, precio_mensual FROM m
WHERE canal = 'tortillerias' AND ciudad_canonical IN (
    SELECT DISTINCT ciudad_canonical FROM m WHERE ciudad_canonical IS NOT NULL ORDER BY 1 LIMIT 3
)
ORDER BY mes, ciudad_canonical
"""

CITY_RANKING_SQL = f"""
WITH m AS {_INFL}
SELECT ciudad_canonical, estado_canonical, region, precio_mensual, inflacion_yoy FROM m
WHERE mes = (SELECT max(mes) FROM m) AND canal = 'tortillerias' AND ciudad_canonical IS NOT NULL
ORDER BY precio_mensual DESC, ciudad_canonical ASC
"""

DEAREST_CITIES_WITH_INFLATION_SQL = f"""
WITH m AS {_INFL}
SELECT ciudad_canonical, estado_canonical, region, precio_mensual, inflacion_yoy, inflacion_mom FROM m
WHERE mes = (SELECT max(mes) FROM m) AND canal = 'tortillerias' AND ciudad_canonical IS NOT NULL
ORDER BY precio_mensual DESC, ciudad_canonical ASC
LIMIT 10
"""

MOST_EXPENSIVE_CITIES_SQL = f"""
WITH m AS {_INFL}
SELECT ciudad_canonical, precio_mensual FROM m
WHERE mes = (SELECT max(mes) FROM m) AND canal = 'tortillerias'
ORDER BY precio_mensual DESC, ciudad_canonical ASC NULLS LAST
LIMIT 10
"""

CHANNEL_TREND_SQL = f"""
SELECT mes, avg(precio_tortilleria) AS precio_tortilleria, avg(precio_autoservicio) AS precio_autoservicio,
       avg(gap_relativo) AS gap_promedio
FROM {_GAP} GROUP BY mes ORDER BY mes
"""

GAP_OVER_TIME_SQL = f"""
SELECT mes, avg(gap_relativo) AS gap_promedio FROM {_GAP}
WHERE gap_relativo IS NOT NULL GROUP BY mes ORDER BY mes
"""

LATEST_GAP_BY_CITY_SQL = f"""
WITH g AS {_GAP}
SELECT ciudad_canonical, estado_canonical, region, precio_tortilleria, precio_autoservicio,
       gap_absoluto, gap_relativo
FROM g WHERE mes = (SELECT max(mes) FROM g)
ORDER BY gap_relativo DESC NULLS LAST, ciudad_canonical ASC
"""

CITY_HISTORY_SQL = f"""
SELECT * FROM ({DAILY_FACT_SQL})
WHERE ciudad_canonical = (SELECT min(ciudad_canonical) FROM {_INFL})
ORDER BY fecha, canal, price_id
"""

APPROX_DISTINCT_CITIES_SQL = f"""
SELECT canal, CAST(date_trunc('month', fecha) AS DATE) AS mes,
       count(DISTINCT city_id) AS n_cities_approx, count(*) AS n_rows
FROM ({DAILY_FACT_SQL}) GROUP BY ALL
"""


def regional_monthly_price(city_months: DataFrame) -> DataFrame:
    """Unweighted mean monthly price per region, channel and month over named
    non-metro cities, with the number of cities averaged: the regional
    breakdown of the national series, free of metro double counting."""
    named = city_months.where(F.col("ciudad_canonical").isNotNull())
    return (
        named.groupBy("region", "canal", "mes")
        .agg(F.avg("precio").alias("precio"), F.count_distinct("ciudad_canonical").alias("n_ciudades"))
        .orderBy("mes", "region", "canal")
    )


def price_change_calendar(monthly: DataFrame) -> DataFrame:
    """Per channel and month: how many series reported, how many changed
    price against their previous observed month, and how many of those rose
    or fell. Shows when price moves spread across cities."""
    w = Window.partitionBy("city_id", "canal").orderBy("mes")
    prev = F.lag("precio_mensual").over(w)
    moved = monthly.select("canal", "mes", (F.col("precio_mensual") - prev).alias("_delta"))
    d = F.col("_delta")
    return (
        moved.groupBy("canal", "mes")
        .agg(
            F.count("*").alias("n_series"),
            F.count_if(d != 0).alias("n_changed"),
            F.count_if(d > 0).alias("n_up"),
            F.count_if(d < 0).alias("n_down"),
        )
        .orderBy("mes", "canal")
    )


REGIONAL_MONTHLY_PRICE_SQL = f"""
SELECT region, canal, mes, avg(precio) AS precio, count(DISTINCT ciudad_canonical) AS n_ciudades
FROM ({NON_METRO_CITY_MONTHS_SQL})
WHERE ciudad_canonical IS NOT NULL
GROUP BY region, canal, mes
ORDER BY mes, region, canal
"""

PRICE_CHANGE_CALENDAR_SQL = f"""
SELECT canal, mes, count(*) AS n_series, count(*) FILTER (WHERE d != 0) AS n_changed,
       count(*) FILTER (WHERE d > 0) AS n_up, count(*) FILTER (WHERE d < 0) AS n_down
FROM (
    SELECT canal, mes,
           precio_mensual - lag(precio_mensual) OVER (PARTITION BY city_id, canal ORDER BY mes) AS d
    FROM ({MONTHLY_PRICES_SQL})
)
GROUP BY canal, mes
ORDER BY mes, canal
"""
