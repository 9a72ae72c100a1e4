"""Analytical marts: inflation, dispersion and channel gap.

A price series is one (city_id, canal) ordered by month. Every series window
shares one partitioning, so the change flag, warm-up trim, lags and trailing
mean run after a single shuffle of the monthly table, which is small next to
the fact (cities x months x channels).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions.dates import month_start
from pricepanel.functions.numbers import exact_mean, mean_of, micros, safe_ratio
from pricepanel.operators.joins import lookup_join
from pricepanel.plans.star import CITY_DIMENSION_SQL, DAILY_FACT_SQL
from pricepanel.schemas import CITY_ATTRIBUTES, DISPERSION_COLUMNS, GAP_COLUMNS, INFLATION_COLUMNS

SHOPS = "tortillerias"
SUPERMARKETS = "autoservicios"

# Months a series waits after its first price change before it enters the
# inflation mart.
WARMUP_MONTHS = 12


def series_window(key: tuple[str, ...] = ("city_id", "canal"), order: str = "mes"):
    return Window.partitionBy(*key).orderBy(order)


def monthly_prices(fact: DataFrame) -> DataFrame:
    """One exact mean price per city, channel and month (``mes`` = first day).

    Repeated fact rows count each time. The names are the city's, NULL for
    cities missing from the lookup; where the lookup names a city twice, the
    names first in order are taken. Sums per name are small, so settling the
    names afterwards moves little data.
    """
    per_name = fact.groupBy(
        "city_id", *CITY_ATTRIBUTES, "canal", month_start("fecha").alias("mes")
    ).agg(F.sum(micros("precio_kg")).alias("total"), F.count("precio_kg").alias("n"))
    names = F.struct(F.isnull(CITY_ATTRIBUTES[0]).alias("unnamed"), *CITY_ATTRIBUTES)
    return (
        per_name.groupBy("city_id", "canal", "mes")
        .agg(F.min(names).alias("names"), mean_of(F.sum("total"), F.sum("n")).alias("precio_mensual"))
        .select("city_id", *[f"names.{c}" for c in CITY_ATTRIBUTES], "canal", "mes", "precio_mensual")
    )


def _changed(price: str, w) -> Column:
    return F.when(F.col(price) != F.lag(price).over(w), 1).otherwise(0)


def flag_price_changes(monthly: DataFrame, price: str = "precio_mensual") -> DataFrame:
    """``changed`` is 1 when the price differs from the series' previous
    observed month, however far back; a series' first row is 0."""
    w = series_window()
    return monthly.select("city_id", "canal", "mes", price, _changed(price, w).alias("changed"))


def first_price_change(flagged: DataFrame) -> DataFrame:
    """Earliest changed month per series; a constant series has no row."""
    return (
        flagged.where(F.col("changed") == 1)
        .groupBy("city_id", "canal")
        .agg(F.min("mes").alias("primera_observacion_real"))
    )


def trim_warmup(monthly: DataFrame, months: int = WARMUP_MONTHS) -> DataFrame:
    """Keep months on or after the first price change plus ``months``.

    Written as two windows over the series instead of a join back to the
    first-change table, so the partitioning is shared with the lags.
    Series that never change vanish.
    """
    w = series_window()
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = monthly.columns
    flagged = monthly.withColumn("_changed", _changed("precio_mensual", w))
    first = F.min(F.when(F.col("_changed") == 1, F.col("mes"))).over(whole)
    return (
        flagged.withColumn("_first", first)
        .where(F.col("mes") >= F.add_months("_first", months))
        .select(*cols)
    )


def lagged_prices(eligible: DataFrame) -> DataFrame:
    """Prices 1 and 12 rows earlier in the series, after the trim.

    Lags count rows, not months: after a missing month the "previous month"
    is older and the "previous year" spans 13 months or more.
    """
    w = series_window()
    return eligible.withColumns(
        {
            "precio_mes_anterior": F.lag("precio_mensual", 1).over(w),
            "precio_ano_anterior": F.lag("precio_mensual", 12).over(w),
        }
    )


def trailing_mean(eligible: DataFrame, n: int = 12) -> DataFrame:
    """``precio_promedio_12m``: mean of this row and up to ``n - 1`` rows before."""
    w = series_window().rowsBetween(-(n - 1), 0)
    return eligible.withColumn("precio_promedio_12m", F.avg("precio_mensual").over(w))


def inflation_from_monthly(monthly: DataFrame, months: int = WARMUP_MONTHS) -> DataFrame:
    """The inflation mart from monthly prices: trim, lags, 12-row mean and
    month-on-month and year-on-year change as fractions."""
    eligible = trim_warmup(monthly, months)
    out = trailing_mean(lagged_prices(eligible))
    p = F.col("precio_mensual")
    return out.withColumns(
        {
            "inflacion_mom": safe_ratio(p - F.col("precio_mes_anterior"), F.col("precio_mes_anterior")),
            "inflacion_yoy": safe_ratio(p - F.col("precio_ano_anterior"), F.col("precio_ano_anterior")),
        }
    ).select(*INFLATION_COLUMNS)


def inflation_mart(fact: DataFrame, months: int = WARMUP_MONTHS) -> DataFrame:
    """Inflation mart: one row per (city_id, canal, mes) after the warm-up."""
    return inflation_from_monthly(monthly_prices(fact), months)


def non_metro_city_months(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Monthly exact mean per region, channel and canonical city name, without
    metro areas by the lookup's flag (NULL flag and unknown cities excluded).

    Grouping is by name, so two cities sharing a name and region merge.
    """
    lookup = dim.select(
        "city_id",
        "region",
        "ciudad_canonical",
        F.col("is_zona_metropolitana").alias("seed_is_metro"),
    )
    rows = fact.select("city_id", "canal", "fecha", "precio_kg")
    return non_metro_from_enriched(lookup_join(rows, lookup, ["city_id"], "inner"))


def non_metro_from_enriched(enriched: DataFrame) -> DataFrame:
    """:func:`non_metro_city_months` over fact rows that already carry the
    lookup's metro flag as ``seed_is_metro``."""
    return (
        enriched.where(F.col("seed_is_metro") == F.lit(False))
        .groupBy("region", "canal", month_start("fecha").alias("mes"), "ciudad_canonical")
        .agg(exact_mean("precio_kg").alias("precio"))
    )


def _cheapest(name: str, price: str) -> Column:
    named = F.col(name).isNotNull()
    return F.min_by(F.col(name), F.when(named, F.struct(F.col(price), F.col(name))))


def _dearest(name: str, price: str) -> Column:
    named = F.col(name).isNotNull()
    return F.min_by(F.col(name), F.when(named, F.struct(-F.col(price), F.col(name))))


def extreme_cities(city_months: DataFrame) -> DataFrame:
    """Cheapest and dearest named city per channel and month; ties go to the
    name first in code-point order, NULL names are ignored."""
    return city_months.groupBy("canal", "mes").agg(
        _cheapest("ciudad_canonical", "precio").alias("ciudad_mas_barata"),
        _dearest("ciudad_canonical", "precio").alias("ciudad_mas_cara"),
    )


def dispersion_from_city_months(city_months: DataFrame) -> DataFrame:
    """Spread of monthly city prices per channel and month."""
    p = F.col("precio")
    agg = city_months.groupBy("canal", "mes").agg(
        F.count_distinct("ciudad_canonical").alias("n_ciudades"),
        F.avg(p).alias("precio_promedio"),
        F.min(p).alias("precio_minimo"),
        F.max(p).alias("precio_maximo"),
        F.stddev_samp(p).alias("desviacion_estandar"),
        _cheapest("ciudad_canonical", "precio").alias("ciudad_mas_barata"),
        _dearest("ciudad_canonical", "precio").alias("ciudad_mas_cara"),
    )
    sd, mean = F.col("desviacion_estandar"), F.col("precio_promedio")
    return agg.withColumns(
        {
            "rango": F.col("precio_maximo") - F.col("precio_minimo"),
            "desviacion_estandar": F.when(~F.isnan(sd), sd),
            "coeficiente_variacion": F.when(
                sd.isNotNull() & ~F.isnan(sd) & mean.isNotNull() & (mean != 0), sd / mean
            ),
        }
    ).select(*DISPERSION_COLUMNS)


def dispersion_mart(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Dispersion mart over :func:`non_metro_city_months`."""
    return dispersion_from_city_months(non_metro_city_months(fact, dim))


def pivot_channels(monthly: DataFrame) -> DataFrame:
    """Shop and supermarket price side by side per city and month.

    A conditional ``max`` per channel takes one aggregation; other channels
    are ignored, so a month seen only there has both prices NULL.
    """
    p, c = F.col("precio_mensual"), F.col("canal")
    return monthly.groupBy("city_id", *CITY_ATTRIBUTES, "mes").agg(
        F.max(F.when(c == SHOPS, p)).alias("precio_tortilleria"),
        F.max(F.when(c == SUPERMARKETS, p)).alias("precio_autoservicio"),
    )


def gap_from_pivot(pivot: DataFrame) -> DataFrame:
    """Keep city-months with both prices; absolute and relative gap."""
    shop, market = F.col("precio_tortilleria"), F.col("precio_autoservicio")
    both = pivot.where(shop.isNotNull() & market.isNotNull())
    gap = shop - market
    return both.withColumns(
        {"gap_absoluto": gap, "gap_relativo": safe_ratio(gap, market)}
    ).select(*GAP_COLUMNS)


def channel_gap_mart(fact: DataFrame) -> DataFrame:
    """Channel-gap mart: metro areas stay and no warm-up applies."""
    return gap_from_pivot(pivot_channels(monthly_prices(fact)))


# Expected-result SQL (DuckDB), written from the model definitions. Means of
# prices are exact: an integer sum of millionths over the count.


def _exact_mean_sql(col: str) -> str:
    return (
        f"CAST(sum(CAST(floor({col} * 1e6 + 0.5) AS BIGINT)) AS DOUBLE)"
        f" / (CAST(count({col}) AS DOUBLE) * 1e6)"
    )


MONTHLY_PRICES_SQL = f"""
SELECT city_id, ciudad_canonical, estado_canonical, region, canal,
       CAST(date_trunc('month', fecha) AS DATE) AS mes, {_exact_mean_sql('precio_kg')} AS precio_mensual
FROM ({DAILY_FACT_SQL})
GROUP BY ALL
"""

FLAG_PRICE_CHANGES_SQL = f"""
SELECT city_id, canal, mes, precio_mensual,
       CAST(CASE WHEN precio_mensual != lag(precio_mensual) OVER (PARTITION BY city_id, canal ORDER BY mes)
            THEN 1 ELSE 0 END AS INTEGER) AS changed
FROM ({MONTHLY_PRICES_SQL})
"""

FIRST_PRICE_CHANGE_SQL = f"""
SELECT city_id, canal, min(mes) AS primera_observacion_real
FROM ({FLAG_PRICE_CHANGES_SQL})
WHERE changed = 1
GROUP BY city_id, canal
"""

TRIM_WARMUP_SQL = f"""
SELECT m.*
FROM ({MONTHLY_PRICES_SQL}) m
JOIN ({FIRST_PRICE_CHANGE_SQL}) f ON m.city_id = f.city_id AND m.canal = f.canal
WHERE m.mes >= f.primera_observacion_real + INTERVAL 12 MONTH
"""

LAGGED_PRICES_SQL = f"""
SELECT *, lag(precio_mensual, 1) OVER w AS precio_mes_anterior,
       lag(precio_mensual, 12) OVER w AS precio_ano_anterior
FROM ({TRIM_WARMUP_SQL})
WINDOW w AS (PARTITION BY city_id, canal ORDER BY mes)
"""

TRAILING_MEAN_12M_SQL = f"""
SELECT *, avg(precio_mensual) OVER (
    PARTITION BY city_id, canal ORDER BY mes ROWS BETWEEN 11 PRECEDING AND CURRENT ROW
) AS precio_promedio_12m
FROM ({TRIM_WARMUP_SQL})
"""

INFLATION_MART_SQL = f"""
SELECT city_id, ciudad_canonical, estado_canonical, region, canal, mes, precio_mensual,
       precio_mes_anterior, precio_ano_anterior, precio_promedio_12m,
       CASE WHEN precio_mes_anterior > 0
            THEN (precio_mensual - precio_mes_anterior) / precio_mes_anterior END AS inflacion_mom,
       CASE WHEN precio_ano_anterior > 0
            THEN (precio_mensual - precio_ano_anterior) / precio_ano_anterior END AS inflacion_yoy
FROM (
    SELECT *, lag(precio_mensual, 1) OVER w AS precio_mes_anterior,
           lag(precio_mensual, 12) OVER w AS precio_ano_anterior,
           avg(precio_mensual) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS precio_promedio_12m
    FROM ({TRIM_WARMUP_SQL})
    WINDOW w AS (PARTITION BY city_id, canal ORDER BY mes)
)
"""

NON_METRO_CITY_MONTHS_SQL = f"""
SELECT d.region, f.canal, CAST(date_trunc('month', f.fecha) AS DATE) AS mes, d.ciudad_canonical,
       {_exact_mean_sql('f.precio_kg')} AS precio
FROM ({DAILY_FACT_SQL}) f
JOIN ({CITY_DIMENSION_SQL}) d ON f.city_id = d.city_id
WHERE d.is_zona_metropolitana = false
GROUP BY ALL
"""

_EXTREMES_SQL = f"""
SELECT canal, mes,
       min(ciudad_canonical) FILTER (WHERE ciudad_canonical IS NOT NULL AND precio = lo) AS ciudad_mas_barata,
       min(ciudad_canonical) FILTER (WHERE ciudad_canonical IS NOT NULL AND precio = hi) AS ciudad_mas_cara
FROM (
    SELECT *, min(precio) FILTER (WHERE ciudad_canonical IS NOT NULL) OVER (PARTITION BY canal, mes) AS lo,
           max(precio) FILTER (WHERE ciudad_canonical IS NOT NULL) OVER (PARTITION BY canal, mes) AS hi
    FROM ({NON_METRO_CITY_MONTHS_SQL})
)
GROUP BY canal, mes
"""

EXTREME_CITIES_SQL = _EXTREMES_SQL

DISPERSION_MART_SQL = f"""
SELECT a.canal, a.mes, a.n_ciudades, a.precio_promedio, a.precio_minimo, a.precio_maximo,
       a.precio_maximo - a.precio_minimo AS rango, a.desviacion_estandar,
       CASE WHEN a.precio_promedio != 0 THEN a.desviacion_estandar / a.precio_promedio END AS coeficiente_variacion,
       e.ciudad_mas_barata, e.ciudad_mas_cara
FROM (
    SELECT canal, mes, count(DISTINCT ciudad_canonical) AS n_ciudades, avg(precio) AS precio_promedio,
           min(precio) AS precio_minimo, max(precio) AS precio_maximo,
           stddev_samp(precio) AS desviacion_estandar
    FROM ({NON_METRO_CITY_MONTHS_SQL})
    GROUP BY canal, mes
) a
JOIN ({_EXTREMES_SQL}) e ON a.canal = e.canal AND a.mes = e.mes
"""

PIVOT_CHANNELS_SQL = f"""
SELECT city_id, ciudad_canonical, estado_canonical, region, mes,
       max(CASE WHEN canal = 'tortillerias' THEN precio_mensual END) AS precio_tortilleria,
       max(CASE WHEN canal = 'autoservicios' THEN precio_mensual END) AS precio_autoservicio
FROM ({MONTHLY_PRICES_SQL})
GROUP BY city_id, ciudad_canonical, estado_canonical, region, mes
"""

CHANNEL_GAP_MART_SQL = f"""
SELECT *, precio_tortilleria - precio_autoservicio AS gap_absoluto,
       CASE WHEN precio_autoservicio > 0
            THEN (precio_tortilleria - precio_autoservicio) / precio_autoservicio END AS gap_relativo
FROM ({PIVOT_CHANNELS_SQL})
WHERE precio_tortilleria IS NOT NULL AND precio_autoservicio IS NOT NULL
"""
