"""Hard negatives: rows of other labels that score almost as high as an anchor's positives.

Scores are exact integer inner products, found by table lookups (the method of
Four Russians). Vectors become integers, and a candidate is stored as bit
planes: one byte holds the same bit of eight neighbouring dimensions. For every
eight dimensions an anchor has a table of all 256 sums of its components, so a
byte looks up what its eight bits add. Lookups of one plane are summed, shifted
by the plane's weight and added.

Anchors are taken in blocks of a fixed number, which every task receives; the
candidates are read in place and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricepanel.session import new_work_dir, ship_package

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative's score lies between these shares, in hundredths, of the positive's score.
LEAST_SHARE, MOST_SHARE = 30, 90

# Larger components could take a score of 64 dimensions out of 64 bits.
MAX_COMPONENT = 1 << 28
ANCHORS_PER_BLOCK = 4096
# Lookup tables of so many anchors stay in a core's cache.
ANCHORS_AT_ONCE = 64
CANDIDATES_AT_ONCE = 16_384
CANDIDATES_PER_PARTITION = 50_000


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """``rows x planes x dimensions/8`` bytes of an integer matrix in two's complement."""
    shifts = np.arange(planes, dtype=np.int64)[:, None]
    return np.packbits(((values[:, None, :] >> shifts) & 1).astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``dimensions/8 x 256 x anchors``: what each byte of candidates' bits adds to a score."""
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
    groups = anchors.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    return bits @ groups


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all candidates (rows) with the anchors of the tables (columns)."""
    rows, n_planes, n_groups = planes.shape
    total = np.zeros((rows, tables.shape[2]), dtype=np.int64)
    if tables.size and np.abs(tables).max() * n_groups < 1 << 31:
        tables = tables.astype(np.int32)
    part, looked_up = (np.empty(total.shape, dtype=tables.dtype) for _ in range(2))
    for plane in range(n_planes):
        part[:] = 0
        for group in range(n_groups):
            np.take(tables[group], planes[:, plane, group], axis=0, out=looked_up, mode="clip")
            part += looked_up
        shifted = part.astype(np.int64) << plane
        # The last plane holds the signs.
        total += -shifted if plane == n_planes - 1 else shifted
    return total


def whole_numbers(vectors: DataFrame, partitions: int) -> DataFrame:
    """``vec_id, label, v``: one row per id that takes part, its components as integers."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    usable = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * SCALE) < MAX_COMPONENT)
    )
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
        .select("vec_id", F.col("label").cast("long").alias("label"), scaled.alias("v"))
        .repartition(partitions, "vec_id")
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "v")).alias("row"))
        .select("vec_id", "row.label", "row.v")
    )


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The lists as rows of one matrix; missing dimensions are 0."""
    flat, sizes = column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), dtype=np.int64)
    if len(flat):
        rows = np.repeat(np.arange(len(sizes)), sizes)
        out[rows, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def packed_candidates(numbers: DataFrame, width: int, planes: int) -> DataFrame:
    """``vec_id, label, planes``: the bit planes of every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = bit_planes(matrix(batch.column(2), width), planes)
            values = [row.tobytes() for row in packed]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(values, pa.binary())], ["vec_id", "label", "planes"]
            )

    return numbers.select("vec_id", "label", "v").mapInArrow(run, "vec_id long, label long, planes binary")


def chunks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches of a task in larger pieces."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            yield pa.Table.from_batches(held)
            held, count = [], 0
    if count:
        yield pa.Table.from_batches(held)


def highest(found: np.ndarray, ids: np.ndarray, at: np.ndarray, k: int) -> np.ndarray:
    """Up to ``k`` of the places ``at``, by falling score, then rising id."""
    if len(at) > k:
        values = found[at]
        at = at[values >= np.partition(values, len(at) - k)[len(at) - k]]
    return at[np.lexsort((ids[at], -found[at]))][:k]


def best_candidates(
    candidates: DataFrame, anchors: list, width: int, same_label: bool, k: int, bounds: dict | None = None
) -> DataFrame:
    """``anchor_id, positive_id, positive_score, vec_id, score`` of the best candidates.

    With ``same_label`` they are the best other rows of the anchor's label.
    Otherwise they are rows of other labels, for every positive in ``bounds``
    those with a score in its range. Each task gives its own best; the window
    at the end picks among these.
    """
    spark = candidates.sparkSession
    labels = np.array([a["label"] for a in anchors], dtype=np.int64)
    names = np.array([a["vec_id"] for a in anchors], dtype=np.int64)
    values = np.zeros((len(anchors), width), dtype=np.int64)
    for i, anchor in enumerate(anchors):
        values[i, : len(anchor["v"])] = anchor["v"]
    sent = spark.sparkContext.broadcast((names, labels, values, bounds))

    def picks(column, ids, own):
        """The wanted places for one anchor: (positive, its score, places)."""
        anchor_id, label, mine, positives = own
        if same_label:
            yield anchor_id, 0, highest(column, ids, np.flatnonzero((mine == label) & (ids != anchor_id)), k)
            return
        other = mine != label
        for positive_id, score in positives:
            inside = (100 * column >= LEAST_SHARE * score) & (100 * column <= MOST_SHARE * score)
            yield positive_id, score, highest(column, ids, np.flatnonzero(inside & other), k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, labels, values, bounds = sent.value
        for table in chunks(batches, CANDIDATES_AT_ONCE):
            ids, mine = (table.column(c).to_numpy() for c in ("vec_id", "label"))
            packed = np.frombuffer(b"".join(table.column("planes").to_pylist()), dtype=np.uint8)
            packed = packed.reshape(len(ids), -1, width // 8)
            # Anchors of one label together, so that only rows of that label are scored for positives.
            order = np.argsort(labels, kind="stable")
            parts = [order]
            if same_label:
                parts = np.split(order, np.flatnonzero(np.diff(labels[order])) + 1)
            for part in parts:
                rows = np.flatnonzero(mine == labels[part[0]]) if same_label else np.arange(len(ids))
                for start in range(0, len(part) if len(rows) else 0, ANCHORS_AT_ONCE):
                    at = part[start : start + ANCHORS_AT_ONCE]
                    block = np.ascontiguousarray(scores(subset_sums(values[at]), packed[rows]).T)
                    found = []
                    for i, column in zip(at, block):
                        own = (names[i], labels[i], mine[rows], bounds.get(int(names[i]), []) if bounds else None)
                        for positive_id, score, places in picks(column, ids[rows], own):
                            found.append(
                                (
                                    np.full(len(places), names[i]),
                                    np.full(len(places), positive_id),
                                    np.full(len(places), score),
                                    ids[rows][places],
                                    column[places],
                                )
                            )
                    if found:
                        columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)]
                        yield pa.RecordBatch.from_arrays(columns, schema_names)

    schema_names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
    found = candidates.mapInArrow(run, ", ".join(f"{c} long" for c in schema_names))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding``; ``is_anchor`` picks the rows
    to mine for. An anchor's positives are its best-scoring other rows of the
    same label. Each has the best-scoring rows of other labels whose score lies
    within the given shares of its own. Equal scores go by the lesser id.

    Rows with a null id, label, vector or component take no part, nor do those
    with a component that is not finite or is a million or more in size. Of
    rows with one id the least counts. Shorter vectors are filled up with
    zeros. Without anchors, positives or fitting negatives there are no rows;
    other columns are ignored.
    """
    spark: SparkSession = vectors.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "hard-negatives")
    # Scoring takes far longer than reading, so even a small table goes to all cores.
    partitions = max(spark.sparkContext.defaultParallelism, vectors.count() // CANDIDATES_PER_PARTITION)
    whole_numbers(vectors, partitions).write.parquet(f"{folder}/numbers")
    numbers = spark.read.parquet(f"{folder}/numbers")
    size = F.max(F.array_max(F.transform("v", lambda x: F.abs(x))))
    widest, largest = numbers.agg(F.max(F.size("v")), size).first()
    width = max(8, -(-(widest or 0) // 8) * 8)
    packed_candidates(numbers, width, int(largest or 0).bit_length() + 1).write.parquet(f"{folder}/planes")
    candidates = spark.read.parquet(f"{folder}/planes")

    chosen = numbers.where(is_anchor)
    blocks = -(-chosen.count() // ANCHORS_PER_BLOCK)
    chosen = chosen.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks))))
    for block in range(blocks):
        anchors = chosen.where(F.col("block") == block).collect()
        if not anchors:
            continue
        bounds: dict[int, list] = {}
        for row in best_candidates(candidates, anchors, width, True, positives).collect():
            bounds.setdefault(row["anchor_id"], []).append((row["vec_id"], row["score"]))
        found = best_candidates(candidates, anchors, width, False, negatives, bounds)
        found.write.mode("append").parquet(f"{folder}/found")
    if not blocks:
        return spark.createDataFrame(
            [],
            "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
        )
    return spark.read.parquet(f"{folder}/found").select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
