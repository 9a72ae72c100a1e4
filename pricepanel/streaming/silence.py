"""Alerts for cities and channels that have stopped sending prices.

A small table holds the latest price date of every series. Each batch lifts the
dates it brings and then looks at all series again, so a series is reported
although it sends nothing more, and an alert goes when the series resumes. The
table is a maximum per series: late and repeated rows, and any order of arrival,
end in the same table.

Two copies are written in turn. A batch reads the copy of the batch before it and
writes the other, so one replayed after a stop starts from the same state again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricepanel.plans.staging import STAGE_PRICES_SQL, stage_prices
from pricepanel.schemas import RAW_LANDED
from pricepanel.sources.raw_store import read_if_present

SERIES = ["estado_raw", "ciudad_raw", "canal"]
MAX_DAYS = 60


def silent_series(last_dates: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    """The series whose last price is over ``max_days`` older than the latest of all."""
    latest = last_dates.agg(F.max("last_fecha")).scalar()
    return (
        last_dates.withColumn("days_silent", F.datediff(latest, F.col("last_fecha")))
        .where(F.col("days_silent") > max_days)
        .select(*SERIES, "last_fecha", "days_silent")
    )


def _copy(state_dir: str, batch_id: int) -> str:
    return f"{state_dir}/last-dates-{batch_id % 2}"


def _last_dates(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame:
    """The latest date per series after a batch; no rows before the first one."""
    kept = read_if_present(lambda: spark.read.parquet(_copy(state_dir, batch_id))) if batch_id >= 0 else None
    empty = "estado_raw string, ciudad_raw string, canal string, last_fecha date"
    return spark.createDataFrame([], empty) if kept is None else kept


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str, max_days: int) -> None:
    """Lift the dates of a batch and write which alerts it raised and withdrew."""
    before = _last_dates(spark, state_dir, batch_id - 1)
    arrived = stage_prices(batch).groupBy(*SERIES).agg(F.max("fecha").alias("last_fecha"))
    lifted = before.unionByName(arrived).groupBy(*SERIES).agg(F.max("last_fecha").alias("last_fecha"))
    lifted.write.mode("overwrite").parquet(_copy(state_dir, batch_id))
    after = _last_dates(spark, state_dir, batch_id)
    old, new = silent_series(before, max_days), silent_series(after, max_days)
    raised = new.join(old, SERIES, "left_anti").withColumn("change", F.lit("raised"))
    withdrawn = old.join(new, SERIES, "left_anti").withColumn("change", F.lit("withdrawn"))
    raised.unionByName(withdrawn).coalesce(1).write.mode("overwrite").parquet(f"{state_dir}/changes/batch={batch_id}")
    spark.createDataFrame([(str(batch_id),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{state_dir}/finished"
    )


def watch_series(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    max_days: int = MAX_DAYS,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Watch raw price files arriving in ``source_dir``; ``state_dir`` must be kept between restarts.

    :func:`read_alerts` gives the alerts that stand, ``state_dir/changes`` those
    each batch raised and withdrew.
    """
    stream = spark.readStream.schema(RAW_LANDED).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, state_dir, max_days)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{state_dir}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_alerts(spark: SparkSession, state_dir: str, max_days: int = MAX_DAYS) -> DataFrame:
    """The series that are silent after the last finished batch."""
    finished = read_if_present(lambda: spark.read.text(f"{state_dir}/finished"))
    batch_id = -1 if finished is None else int(finished.first()["value"])
    return silent_series(_last_dates(spark, state_dir, batch_id), max_days)


# Expected-result SQL (DuckDB): the alerts that stand once all rows have arrived.
SILENT_SERIES_SQL = f"""
SELECT *, CAST(date_diff('day', last_fecha, (SELECT max(fecha) FROM ({STAGE_PRICES_SQL}))) AS INTEGER) AS days_silent
FROM (
    SELECT estado_raw, ciudad_raw, canal, max(fecha) AS last_fecha
    FROM ({STAGE_PRICES_SQL}) GROUP BY estado_raw, ciudad_raw, canal
)
WHERE days_silent > 60
"""
