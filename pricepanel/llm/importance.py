"""Importance resampling: keep documents in proportion to how much likelier good text makes them.

Two models count hashed words and word pairs, one over documents labelled
good, one over all documents. A document's weight is the ratio of its
probabilities under both. Adding Gumbel noise to the log weights and keeping
the k largest samples k documents without replacement by weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.words import shingles, word_hashes
from pricepanel.session import new_work_dir, ship_package

BUCKETS = 1 << 14
SEED = 7
KEEP_SHARE = 0.85
# Labelled documents the target model is fitted on at most, chosen by a hash of their id.
MAX_TARGET_DOCS = 20_000
# Parts a range of keys is split into while looking for the k-th largest.
RANGES = 4096


def features(text: str | None) -> np.ndarray:
    """Buckets of a text's words and word pairs."""
    words = word_hashes((text or "").lower())
    pairs = shingles(words, 2) if len(words) > 1 else words[:0]
    return (np.concatenate([words, pairs]) >> np.uint64(50)).astype(np.int64)


def feature_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(features(text.as_py()), minlength=BUCKETS)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": some, "n": counts[some]})

    totals = np.zeros(BUCKETS, dtype=np.int64)
    rows = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in rows.collect():
        totals[bucket] = n
    return totals


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log probability of each bucket in good text over that in all text, each count plus one."""
    return np.log((target + 1) / (target + 1).sum()) - np.log((raw + 1) / (raw + 1).sum())


def target_documents(docs: DataFrame, labels: DataFrame, most: int = MAX_TARGET_DOCS) -> DataFrame:
    """Texts of documents labelled good, at most ``most`` labels, by a hash of the id."""
    good = (
        labels.where("quality = 1 AND doc_id IS NOT NULL")
        .select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id", F.lit(SEED)), "doc_id")
        .limit(most)
    )
    return docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left_semi")


def kth_largest(keys: DataFrame, k: int) -> float:
    """The k-th largest value of the column ``key``, by counting in ever narrower ranges."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    above = 0
    while low < high:
        step = (high - low) / RANGES
        if low + step == low or not step:
            break
        part = F.least(F.floor((F.col("key") - low) / step), F.lit(RANGES - 1))
        counted = (
            keys.where(F.col("key").between(low, high))
            .groupBy(part.alias("part"))
            .agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
            .orderBy(F.desc("part"))
            .collect()
        )
        for row in counted:
            if above + row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            above += row["n"]
    return high


def resample(docs: DataFrame, labels: DataFrame, keep_share: float = KEEP_SHARE) -> DataFrame:
    """``doc_id, log_weight, key, kept`` for every row; ``keep_share`` of the rows are kept.

    Noise depends on the id alone, so reruns agree. Rows that tie with the
    last key kept are kept too. Null and empty texts weigh 0 in logs. Without
    good labels all documents weigh alike; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    target = feature_counts(target_documents(docs, labels))
    ratios = log_ratios(target, feature_counts(docs)) if target.any() else np.zeros(BUCKETS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [float(ratios[features(text.as_py())].sum()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(weights, pa.float64())], ["doc_id", "log_weight"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    folder = new_work_dir(spark, "importance")
    (
        docs.select("doc_id", "text")
        .mapInArrow(run, f"doc_id {kind}, log_weight double")
        .withColumn("key", F.col("log_weight") - F.log(-F.log(uniform)))
        .write.parquet(folder)
    )
    keys = spark.read.parquet(folder)
    n = keys.count()
    if not n:
        return keys.withColumn("kept", F.lit(False))
    threshold = kth_largest(keys, max(1, round(keep_share * n)))
    return keys.withColumn("kept", F.col("key") >= threshold)


def importance_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents importance resampling towards good text keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return resample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
