"""Streaming landing of report rows into the partitioned raw store.

A version table beside the store holds the same rows with the batch they came
in and what orders the versions of a report. Each micro-batch is merged into
the partitions it touches: per report address, the rows of its newest version
win and rows of an equal version are kept together, older rows go. So the
table grows with the store, not with the number of batches, and a batch reads
only what it touches. A batch replayed after a restart first takes out the
rows it brought before, so no row is doubled. The store is therefore a
function of the set of rows that have arrived, whatever the order or batch
sizes, and a restart from the checkpoint converges to the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pricepanel.operators.joins import lookup_join
from pricepanel.plans import extraction
from pricepanel.plans.staging import conform_types
from pricepanel.schemas import PRICE_REPORTS, RAW_COLUMNS, RAW_LANDED
from pricepanel.sources.raw_store import (
    PARTITION_COLUMNS,
    finish_swap,
    merged_path,
    note_swap,
    read_if_present,
    write_raw_partitions,
)


class ReportVersions:
    """The version table and the store kept equal to it; ``version`` columns order report versions."""

    def __init__(self, spark: SparkSession, store: str, root: str, version: Sequence[str]):
        self.spark, self.store, self.root, self.version = spark, store, root, list(version)

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Merge ``rows`` (raw columns plus version) into the partitions they fall in."""
        cols = RAW_COLUMNS + [c for c in self.version if c not in RAW_COLUMNS]
        incoming = f"{self.root}-incoming"
        rows.select(*cols).withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(incoming)
        arrived = self.spark.read.parquet(incoming)
        if arrived.isEmpty():
            return
        finish_swap(self.spark, self.root, write_versions)
        known = read_if_present(lambda: self.spark.read.parquet(self.root))
        if known is not None:
            touched = arrived.select(*PARTITION_COLUMNS).distinct()
            earlier = lookup_join(known, touched, PARTITION_COLUMNS, "left_semi")
            arrived = arrived.unionByName(earlier.where(F.col("batch") != batch_id))
        # Newest version per report: a map-side-combined aggregate, so a report
        # holding a large share of the rows is never gathered into one task.
        order = F.struct(*self.version)
        newest = arrived.groupBy("source_url").agg(F.max(order).alias("_newest"))
        resolved = lookup_join(arrived.withColumn("_order", order), newest, ["source_url"], "inner")
        resolved = resolved.where(F.col("_order") == F.col("_newest")).drop("_order", "_newest")
        # Gathered by partition once: both tables are then written from these files as they are.
        write_versions(resolved.hint("rebalance", *PARTITION_COLUMNS), merged_path(self.root), "static")
        note_swap(self.spark, self.root, True)
        finish_swap(self.spark, self.root, write_versions)
        merged = self.spark.read.parquet(merged_path(self.root)).select(*RAW_COLUMNS)
        write_raw_partitions(merged, self.store, gathered=True)


def write_versions(rows: DataFrame, root: str, replaced: str = "dynamic") -> None:
    """Replace the partitions of the version table that ``rows``, gathered by partition, fall in.

    With ``replaced`` "static" the whole table is replaced.
    """
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", replaced)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(root)
    )


def _run(stream_writer, available_now: bool) -> StreamingQuery:
    if available_now:
        stream_writer = stream_writer.trigger(availableNow=True)
    query = stream_writer.start()
    if available_now:
        query.awaitTermination()
    return query


def land_raw_stream(
    spark: SparkSession,
    source_dir: str,
    store: str,
    state_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    schema: StructType = RAW_LANDED,
) -> StreamingQuery:
    """Land raw price files arriving in ``source_dir`` into ``store``.

    Per report the newest ``scraped_at`` wins; an equal one joins the landed
    rows; older rows are ignored. ``state_dir`` holds the checkpoint and the
    version table, and must be kept between restarts.
    """
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    versions = ReportVersions(spark, store, f"{state_dir}/versions", ["scraped_at"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        versions.merge(conform_types(batch.select(*RAW_COLUMNS)), batch_id)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{state_dir}/checkpoint")
    return _run(writer, available_now)


def ingest_report_stream(
    spark: SparkSession,
    source_dir: str,
    store: str,
    state_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse report payloads arriving in ``source_dir`` and land their rows.

    A report address is replaced by a later accepted fetch (fetch time, then
    report id); a rejected or older fetch leaves the landed rows alone.
    Rejects go to ``state_dir/rejects`` (report_id, source_url, reason), one
    folder per batch, rewritten when a batch is replayed.
    """
    stream = (
        spark.readStream.schema(PRICE_REPORTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    versions = ReportVersions(spark, store, f"{state_dir}/versions", ["scraped_at", "report_id"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed_path = f"{state_dir}/parsed"
        extraction.parse_reports(batch).write.mode("overwrite").parquet(parsed_path)
        parsed = spark.read.parquet(parsed_path)
        outcomes = extraction.report_outcomes(batch.select("report_id", "source_url"), parsed)
        (
            outcomes.where(F.col("reason").isNotNull())
            .write.mode("overwrite")
            .parquet(f"{state_dir}/rejects/batch={batch_id}")
        )
        accepted = parsed.where(F.col("error").isNull())
        versions.merge(accepted.select(*RAW_COLUMNS, "report_id"), batch_id)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{state_dir}/checkpoint")
    return _run(writer, available_now)
