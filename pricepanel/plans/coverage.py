"""How many cities reported in any period, from small monthly summaries kept once.

A summary holds a sketch of the city ids per channel and month. Sketches merge,
so a city that reports in several months of a period counts once, and daily
prices are not read again.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.functions.dates import month_start
from pricepanel.functions.keys import city_key
from pricepanel.sources.raw_store import read_if_present

# Sketches of 2^14 cells are off by about 1% where cities are many; few are counted exactly.
SKETCH_SIZE = 14


def month_summaries(staged: DataFrame) -> DataFrame:
    """``canal, month, n_rows, cities``: the rows and a sketch of the cities of every month."""
    return staged.groupBy("canal", month_start("fecha").alias("month")).agg(
        F.count("*").alias("n_rows"), F.hll_sketch_agg(city_key(), F.lit(SKETCH_SIZE)).alias("cities")
    )


def update_summaries(
    spark: SparkSession, staged: DataFrame, root: str, months: Sequence[date] | None = None
) -> None:
    """Add summaries of the months after the last one kept at ``root``, or make those of ``months`` anew.

    The months become a filter on the dates, so earlier prices are not read. Give
    the months of late rows explicitly. A month is a folder of its own, and one
    that is written again replaces the old summary.
    """
    if months is not None:
        wanted = F.lit(False)
        for month in months:
            first = F.lit(month.replace(day=1))
            wanted = wanted | ((F.col("fecha") >= first) & (F.col("fecha") < F.add_months(first, 1)))
        staged = staged.where(wanted)
    else:
        kept = read_if_present(lambda: spark.read.parquet(root))
        last = None if kept is None else kept.agg(F.max(F.col("month").cast("date"))).first()[0]
        if last is not None:
            staged = staged.where(F.col("fecha") >= F.add_months(F.lit(last), 1))
    (
        month_summaries(staged)
        .coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(root)
    )


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    kept = read_if_present(lambda: spark.read.parquet(root))
    if kept is None:
        return spark.createDataFrame([], "canal string, month date, n_rows long, cities binary")
    return kept.select("canal", F.col("month").cast("date").alias("month"), "n_rows", "cities")


def default_periods(summaries: DataFrame) -> list[tuple[date, date]]:
    """Every calendar year with summaries, and the whole span."""
    first, last = summaries.agg(F.min("month"), F.max("month")).first()
    if first is None:
        return []
    return [(date(y, 1, 1), date(y, 12, 1)) for y in range(first.year, last.year + 1)] + [(first, last)]


def cities_by_period(summaries: DataFrame, periods: Sequence[tuple[date, date]] | None = None) -> DataFrame:
    """About how many cities reported in each period (first and last month, both included) per channel."""
    spark = summaries.sparkSession
    wanted = {(a.replace(day=1), b.replace(day=1)) for a, b in periods or default_periods(summaries)}
    frame = spark.createDataFrame(sorted(wanted), "from_month date, to_month date").where("from_month <= to_month")
    months = frame.withColumn("month", F.explode(F.expr("sequence(from_month, to_month, interval 1 month)")))
    return (
        summaries.join(months, "month")
        .groupBy("canal", "from_month", "to_month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("cities")).alias("n_cities_approx"),
        )
    )
