"""What later fetches and batches changed: the versions of every reported price, and
the published figures that a new batch adds, removes or revises.

The history is one table, in folders by the report's year and month. Beside the
versions it holds a mark for every fetch it has taken in, so a fetch is parsed
once, and a run that brings nothing new changes nothing. New fetches of a report
may be later or earlier than those known: the report's known versions are spread
over its fetches again, joined by the new ones, and put together anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricepanel.plans import extraction, marts, staging, star
from pricepanel.schemas import RAW_COLUMNS
from pricepanel.sources.raw_store import finish_swap, merged_path, note_swap, read_if_present

HISTORY_FOLDERS = ["anio", "mes"]
PRICE_KEY = ["source_url", "estado", "ciudad", "fecha"]
REPORT_COLUMNS = ["source_url", "canal", *HISTORY_FOLDERS]
# Landed rows that one task compares with the archived ones of the same reports.
LANDED_PER_TASK = 500_000


def _write_history(rows: DataFrame, root: str) -> None:
    """Replace the months of the history that ``rows`` fall in."""
    (
        rows.hint("rebalance", *HISTORY_FOLDERS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*HISTORY_FOLDERS)
        .parquet(root)
    )


def counted_fetches(marks: DataFrame) -> DataFrame:
    """The accepted fetches of each report in order: their number, and when the next one came.

    Of several fetched at one time only the one with the largest id counts.
    """
    order = Window.partitionBy("source_url").orderBy("fetched_at")
    return (
        marks.where("accepted")
        .groupBy("source_url", "fetched_at")
        .agg(F.max("report_id").alias("report_id"))
        .withColumns({"number": F.row_number().over(order), "next_at": F.lead("fetched_at").over(order)})
    )


def price_versions(prices: DataFrame, fetches: DataFrame) -> DataFrame:
    """One row per run of consecutive fetches that list a price with the same value.

    ``prices`` holds the price rows of each fetch (``source_url``,
    ``fetched_at``), ``fetches`` is :func:`counted_fetches`. Prices are equal to
    6 decimals, NULL only to NULL. Prices are gathered by report address, with a
    bounded number of fetches in each task.
    """
    tasks = extraction.tasks_for_reports(prices.sparkSession, fetches.count())
    numbered = prices.join(fetches.drop("report_id"), ["source_url", "fetched_at"]).repartition(tasks, "source_url")
    order = Window.partitionBy(*PRICE_KEY).orderBy("number")
    same = F.round("precio_kg", 6).eqNullSafe(F.lag(F.round("precio_kg", 6)).over(order))
    follows = F.coalesce(F.lag("number").over(order) == F.col("number") - 1, F.lit(False))
    runs = numbered.withColumn("_starts", F.when(same & follows, 0).otherwise(1)).withColumn(
        "_run", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        runs.groupBy(*PRICE_KEY, "canal", *HISTORY_FOLDERS, "_run")
        .agg(
            F.min_by("precio_kg", "number").alias("precio_kg"),
            F.min("fetched_at").alias("valid_from"),
            F.max_by("next_at", "number").alias("valid_to"),
        )
        .drop("_run")
    )


def extend_history(spark: SparkSession, reports: DataFrame, root: str, work_dir: str) -> None:
    """Take the fetches of ``reports`` that the history at ``root`` does not know into it.

    Only months with new fetches are read and rewritten. They are first written
    beside the table and then swapped in; a run after a stop finishes the swap.
    """
    finish_swap(spark, root, _write_history)
    known = read_if_present(lambda: spark.read.parquet(root))
    if known is not None:
        seen = known.where(F.col("report_id").isNotNull()).select("report_id")
        reports = reports.join(seen, "report_id", "left_anti")
    if reports.isEmpty():
        return
    extraction.parse_reports(reports).write.mode("overwrite").parquet(f"{work_dir}/parsed")
    parsed = spark.read.parquet(f"{work_dir}/parsed")
    outcomes = extraction.report_outcomes(reports, parsed).select("report_id", F.isnull("reason").alias("accepted"))
    reports.select("report_id", "fetched_at", *REPORT_COLUMNS).join(outcomes, "report_id").write.mode(
        "overwrite"
    ).parquet(f"{work_dir}/marks")
    marks = new_marks = spark.read.parquet(f"{work_dir}/marks")
    prices = (
        parsed.where(F.col("error").isNull())
        .select("report_id", *PRICE_KEY, "canal", *HISTORY_FOLDERS, "precio_kg", F.col("scraped_at").alias("fetched_at"))
    )
    untouched = None
    if known is not None:
        months = known.join(new_marks.select(*HISTORY_FOLDERS).distinct(), HISTORY_FOLDERS, "left_semi")
        old_marks = months.where(F.col("report_id").isNotNull()).withColumnRenamed("valid_from", "fetched_at")
        marks = marks.unionByName(old_marks.select(*new_marks.columns))
        versions = months.where(F.col("report_id").isNull())
        changed = new_marks.select("source_url").distinct()
        untouched = versions.join(changed, "source_url", "left_anti")
        # What each known fetch listed: the versions that stood at its time.
        counted = counted_fetches(old_marks).select("source_url", "fetched_at", F.col("report_id").alias("_report"))
        stood = (F.col("fetched_at") >= F.col("valid_from")) & (
            F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))
        )
        listed = (
            versions.drop("report_id")
            .join(changed, "source_url", "left_semi")
            .join(counted, "source_url")
            .where(stood)
            .withColumnRenamed("_report", "report_id")
        )
        prices = prices.unionByName(listed.select(*prices.columns))
    fetches = counted_fetches(marks)
    prices = prices.join(fetches.select("source_url", "report_id"), ["source_url", "report_id"], "left_semi")
    merged = price_versions(prices.drop("report_id"), fetches)
    if untouched is not None:
        merged = merged.unionByName(untouched.select(*merged.columns))
    merged = merged.unionByName(marks.withColumnRenamed("fetched_at", "valid_from"), allowMissingColumns=True)
    merged.write.mode("overwrite").parquet(merged_path(root))
    note_swap(spark, root, True)
    finish_swap(spark, root, _write_history)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every price: it stood from ``valid_from`` until before ``valid_to`` (NULL: still)."""
    return (
        spark.read.parquet(root)
        .where(F.col("report_id").isNull())
        .select("source_url", "canal", "estado", "ciudad", "fecha", "precio_kg", "valid_from", "valid_to")
    )


def published_revisions(raw: DataFrame, updates: DataFrame, seed: DataFrame) -> DataFrame:
    """How merging ``updates`` into the landed ``raw`` rows changes the inflation mart.

    Only series with a row in a replaced or new report can change, so both
    states are computed for these alone. One row per month that is 'added',
    'removed' or 'revised' (its price, or the price a year before, differs).
    """
    reports = updates.select("source_url").distinct()
    series = ["estado_raw", "ciudad_raw", "canal"]
    moved = raw.join(reports, "source_url", "left_semi").select(*RAW_COLUMNS).unionByName(updates.select(*RAW_COLUMNS))
    touched = staging.normalize_names(moved).select(*series).distinct()
    merged = (
        raw.join(reports, "source_url", "left_anti").select(*RAW_COLUMNS).unionByName(updates.select(*RAW_COLUMNS))
    )

    def mart(rows: DataFrame, side: str) -> DataFrame:
        staged = staging.stage_prices(rows).join(touched, series, "left_semi")
        found = marts.inflation_mart(star.daily_fact(staged, seed))
        values = F.struct("ciudad_canonical", "precio_mensual", "precio_ano_anterior", "inflacion_yoy")
        return found.select("city_id", "canal", "mes", values.alias(side))

    both = mart(raw, "antes").join(mart(merged, "despues"), ["city_id", "canal", "mes"], "full_outer")
    same = F.lit(True)
    for column in ("precio_mensual", "precio_ano_anterior"):
        same = same & F.col(f"antes.{column}").eqNullSafe(F.col(f"despues.{column}"))
    kind = (
        F.when(F.col("antes").isNull(), "added").when(F.col("despues").isNull(), "removed").when(~same, "revised")
    )
    return (
        both.withColumn("cambio", kind)
        .where(F.col("cambio").isNotNull())
        .select(
            "city_id",
            F.coalesce("despues.ciudad_canonical", "antes.ciudad_canonical").alias("ciudad_canonical"),
            "canal",
            "mes",
            "cambio",
            F.col("antes.precio_mensual").alias("precio_antes"),
            F.col("despues.precio_mensual").alias("precio_despues"),
            F.col("antes.inflacion_yoy").alias("yoy_antes"),
            F.col("despues.inflacion_yoy").alias("yoy_despues"),
        )
    )


def reconcile_landed_prices(landed: DataFrame, archived: DataFrame) -> DataFrame:
    """Per report, how its landed prices agree with those of its newest archived payload.

    Both sides are raw rows. Names are cleaned first; repeated rows of one price
    count as their mean. Prices at most a millionth apart are equal. The rows of both
    sides are gathered by report once, a bounded number in each task, and compared there.
    """
    key = ["source_url", "estado_raw", "ciudad_raw", "fecha"]

    def prices(rows: DataFrame, is_landed: bool) -> DataFrame:
        value = F.nanvl("precio_kg", F.lit(None)).alias("precio")
        return staging.normalize_names(rows).select(*key, value, "scraped_at", F.lit(is_landed).alias("is_landed"))

    spark = landed.sparkSession
    tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        landed.count() // LANDED_PER_TASK,
    )
    rows = prices(landed, True).unionByName(prices(archived, False)).repartition(tasks, "source_url")

    def side(is_in: Column, name: str) -> Column:
        price = F.avg(F.when(is_in, F.col("precio")))
        at = F.max(F.when(is_in, F.col("scraped_at")))
        return F.struct(F.count_if(is_in).alias("n"), price.alias("precio"), at.alias("at")).alias(name)

    both = rows.groupBy(*key).agg(side(F.col("is_landed"), "landed"), side(~F.col("is_landed"), "archived"))
    a, b = F.col("landed.precio"), F.col("archived.precio")
    equal = F.coalesce(F.abs(a - b) <= 1.0000001e-6, a.isNull() & b.isNull())
    in_landed, in_archived = F.col("landed.n") > 0, F.col("archived.n") > 0
    matched = in_landed & in_archived
    for column in key:
        matched = matched & F.col(column).isNotNull()
    return both.groupBy("source_url").agg(
        F.count_if(in_landed).alias("n_landed"),
        F.count_if(in_archived).alias("n_archived"),
        F.count_if(matched & equal).alias("n_equal"),
        F.count_if(matched & ~equal).alias("n_different"),
        F.max("landed.at").alias("landed_at"),
        F.max("archived.at").alias("archived_at"),
    )
