"""Monthly prices kept current from a stream of raw rows.

Rows are staged and keyed by city as they arrive (a stream-static join with
the lookup), then aggregated per city, channel and month into a count and an
exact integer sum of price millionths. The state is kept in the checkpoint
with no watermark: a row years late still updates its month, and the state
is bounded by cities x months x channels, not by the number of rows.

Each trigger emits only the keys it updated, with their running totals, and
the result table (partitioned by month) has just those months rewritten:
kept rows of the month plus the updated keys. A batch replayed after a
restart carries the same totals, so it cannot count a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pricepanel.functions.dates import month_start
from pricepanel.functions.keys import city_key
from pricepanel.functions.numbers import MICRO, micros
from pricepanel.operators.joins import bounded_side, lookup_join
from pricepanel.plans.staging import STAGE_PRICES_SQL, stage_prices
from pricepanel.schemas import RAW_LANDED
from pricepanel.sources.raw_store import finish_swap, merged_path, note_swap, read_if_present


def monthly_state(raw_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: n_obs and the exact monthly mean per city, channel and month.

    Keyed by the city's id alone, so a corrected name never starts a second total.
    """
    staged = stage_prices(raw_stream).withColumn("city_id", city_key())
    agg = staged.groupBy("city_id", "canal", month_start("fecha").alias("mes")).agg(
        F.count("*").alias("n_obs"), F.sum(micros("precio_kg")).alias("_micros")
    )
    mean = F.col("_micros").cast("double") / (F.col("n_obs").cast("double") * F.lit(MICRO))
    return agg.select("city_id", "canal", "mes", F.col("n_obs").cast("bigint"), mean.alias("precio_mensual"))


def name_cities(months: DataFrame, seed: DataFrame) -> DataFrame:
    """Add the lookup's name of each city, NULL where it has none."""
    names = seed.groupBy(city_key().alias("city_id")).agg(F.min("ciudad_canonical").alias("ciudad_canonical"))
    return months.join(bounded_side(names), "city_id", "left").select(
        "city_id", "ciudad_canonical", "canal", "mes", "n_obs", "precio_mensual"
    )


KEY = ["city_id", "canal", "mes"]


def merge_monthly(spark: SparkSession, updates: DataFrame, result_dir: str, batch_id: int) -> None:
    """Replace the updated keys in the month partitions they fall in."""
    staged_dir = f"{result_dir}/_staging/batch={batch_id}"
    updates.write.mode("overwrite").parquet(staged_dir)
    batch = spark.read.parquet(staged_dir)
    table = f"{result_dir}/table"
    finish_swap(spark, table, write_months)
    current = read_if_present(lambda: spark.read.parquet(table))
    if current is None:
        write_months(batch, table)
    else:
        months = batch.select("mes").distinct()
        touched = lookup_join(current, months, ["mes"], "left_semi")
        kept = lookup_join(touched, batch.select(*KEY), KEY, "left_anti")
        merged = kept.unionByName(batch.select(*current.columns))
        merged.write.mode("overwrite").parquet(merged_path(table))
        note_swap(spark, table, True)
        finish_swap(spark, table, write_months)


def write_months(rows: DataFrame, table: str) -> None:
    """Replace the month partitions that ``rows`` fall in."""
    (
        rows.hint("rebalance", "mes")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("mes")
        .parquet(table)
    )


def read_monthly(spark: SparkSession, result_dir: str) -> DataFrame:
    """The maintained monthly table."""
    df = spark.read.parquet(f"{result_dir}/table")
    return df.select(
        "city_id", "ciudad_canonical", "canal", F.col("mes").cast("date").alias("mes"), "n_obs", "precio_mensual"
    )


def run_monthly_prices(
    spark: SparkSession,
    source_dir: str,
    seed: DataFrame,
    result_dir: str,
    state_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    schema: StructType = RAW_LANDED,
) -> StreamingQuery:
    """Maintain the monthly table under ``result_dir`` (read it with
    :func:`read_monthly`) from raw files arriving in ``source_dir``."""
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        merge_monthly(spark, name_cities(batch, seed), result_dir, batch_id)

    writer = (
        monthly_state(stream)
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# Expected-result SQL (DuckDB): the batch result the drained stream must equal.
STREAMING_MONTHLY_PRICES_SQL = f"""
SELECT md5(s.estado_raw || '-' || s.ciudad_raw) AS city_id, k.ciudad_canonical, s.canal,
       CAST(date_trunc('month', s.fecha) AS DATE) AS mes, count(*) AS n_obs,
       CAST(sum(CAST(floor(s.precio_kg * 1e6 + 0.5) AS BIGINT)) AS DOUBLE)
           / (CAST(count(*) AS DOUBLE) * 1e6) AS precio_mensual
FROM ({STAGE_PRICES_SQL}) s
LEFT JOIN (
    SELECT estado_raw, ciudad_raw, min(ciudad_canonical) AS ciudad_canonical
    FROM city_seed GROUP BY estado_raw, ciudad_raw
) k ON s.estado_raw = k.estado_raw AND s.ciudad_raw = k.ciudad_raw
GROUP BY ALL
"""
