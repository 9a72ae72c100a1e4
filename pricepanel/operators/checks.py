"""Data checks. Each returns its violations; an empty result means pass.

NULL handling follows the usual declarative data tests: NULL passes the
uniqueness, accepted-values, relationship and range checks; for a composite
key NULLs group together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.session import new_work_dir

# Up to this many hashes of repeated values are broadcast; with more, all values are counted whole.
REPEATED_MAX_HASHES = 5_000_000


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL (an empty string is not NULL)."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` occurring more than once, with counts ``n``.

    The count is a partial aggregation, so a hot value costs one row per map
    task in the shuffle, not one per occurrence. Short hashes are counted first,
    so that only values whose hash occurs again are shuffled whole.
    """
    spark = df.sparkSession
    values = df.where(F.col(col).isNotNull()).select(F.col(col).alias("value"), F.xxhash64(col).alias("_hash"))
    path = f"{new_work_dir(spark, 'repeated')}/hashes"
    values.groupBy("_hash").agg(F.count("*").alias("n")).where("n > 1").select("_hash").write.parquet(path)
    repeated = spark.read.parquet(path)
    if repeated.count() <= REPEATED_MAX_HASHES:
        values = values.join(F.broadcast(repeated), "_hash", "left_semi")
    return (
        values.groupBy("value")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > 1)
    )


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Combinations of ``cols`` occurring more than once; NULLs group together."""
    return df.groupBy(*cols).agg(F.count("*").alias("n")).where(F.col("n") > 1)


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``values``, compared exactly, with counts."""
    c = F.col(col)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(c.alias("value"))
        .agg(F.count("*").alias("n"))
    )


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL child keys without an equal parent key, with their child row counts.

    Child keys are counted first, so only distinct keys meet the parent.
    """
    keys = (
        child.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count("*").alias("n"))
    )
    parents = parent.select(F.col(field).alias("value")).where(F.col("value").isNotNull()).distinct()
    return keys.join(parents, "value", "left_anti")


def check_between(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows with a non-NULL ``col`` outside ``[lo, hi]``."""
    c = F.col(col)
    return df.where(c.isNotNull() & ((c < F.lit(lo)) | (c > F.lit(hi))))
