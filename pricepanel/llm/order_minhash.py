"""Near duplicates by order MinHash and banded alignment.

A sketch of a text takes the word runs with the least hashes, each labelled
with how often it occurred before, and keeps them in text order. Two texts
agree in a sketch about as often as their wording agrees in order, which edits
change little. Texts count as copies only if a banded alignment finds them
alike; copies of copies form one class.

Texts that share a sketch form a group. First a text is compared with one center
only, the one it shares most groups with, which joins most copies at a cost that
grows with the number of texts. Then, where a group still holds different
classes, its texts are compared across them, so no pair that shares a sketch is
left out. Large groups are cut into blocks for that, and pairs that differ in too
many words are told apart by word counts alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricepanel.llm.components import connected_components
from pricepanel.llm.edit_distance import edit_similarity
from pricepanel.llm.words import mix, shingles, word_hashes
from pricepanel.session import new_work_dir, ship_package

RUN_WORDS = 5
MIN_SIMILARITY = 0.8
# With 16 sketches a pair whose word runs agree by 0.8 is missed once in ten
# million times; one that agrees by 0.5 once in a hundred.
SKETCHES = 16
RUNS_PER_SKETCH = 2
# Groups are cut into blocks of about this many words, where every text counts as some words more.
BLOCK_WORDS = 200_000
WORDS_PER_TEXT = 200
# Word counts are compared over this many bins of word hashes.
COUNT_BINS = 256
SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def occurrence_labels(runs: np.ndarray) -> np.ndarray:
    """How many equal runs stand before each run."""
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(runs)), 0))
    labels = np.empty(len(runs), dtype=np.uint64)
    labels[order] = np.arange(len(runs)) - first
    return labels


def sketches(words: np.ndarray) -> np.ndarray:
    """Order-MinHash values of a text; a text without words has none."""
    if not len(words):
        return np.zeros(0, dtype=np.int64)
    runs = shingles(words, RUN_WORDS)
    keys = mix(runs + occurrence_labels(runs) * np.uint64(0x9E3779B97F4A7C15))
    values = np.empty(SKETCHES, dtype=np.uint64)
    for i, seed in enumerate(SEEDS):
        drawn = keys * seed
        drawn ^= drawn >> np.uint64(32)
        least = []
        for _ in range(min(RUNS_PER_SKETCH, len(runs))):
            at = int(drawn.argmin())
            least.append(at)
            drawn[at] = np.uint64(0xFFFFFFFFFFFFFFFF)
        value = seed
        for run in runs[sorted(least)]:
            value = mix(np.array([value * np.uint64(31) + run], dtype=np.uint64))[0]
        values[i] = value
    return values.view(np.int64)


def text_key(text: Column) -> Column:
    """A 128-bit key of a text; null and empty texts share one."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")))).alias("text_key")


def text_words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").lower())


def sketch_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_words, sketches`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                words = [text_words(text.as_py()) for text in batch.column(2)]
                found = pa.array([sketches(w) for w in words], pa.list_(pa.int64()))
                counts = pa.array([len(w) for w in words], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), counts, found],
                    ["doc_id", "text_key", "n_words", "sketches"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_key(F.col("text")), "text").mapInArrow(
        run, f"doc_id {kind}, text_key binary, n_words long, sketches array<long>"
    )


def sketch_groups(sketched: DataFrame) -> DataFrame:
    """``sketch, text_key, n_words, shared`` of the texts that share a sketch with another one.

    ``shared`` counts the texts met over all sketches. An original meets more
    texts than each of its copies does.
    """
    members = (
        sketched.where(F.size("sketches") > 0)
        .dropDuplicates(["text_key"])
        .select("text_key", "n_words", F.explode(F.array_distinct("sketches")).alias("sketch"))
    )
    sizes = members.groupBy("sketch").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    grouped = members.join(sizes, "sketch")
    met = grouped.groupBy("text_key").agg(F.sum("size").alias("shared"))
    return grouped.join(met, "text_key").select("sketch", "text_key", "n_words", "shared")


def center_pairs(groups: DataFrame) -> DataFrame:
    """Every text ``a`` with one center ``b``, the one that it shares most groups with.

    The center of a group is the text that meets most others. Texts whose
    lengths alone put them too far apart are left out.
    """
    centers = groups.groupBy("sketch").agg(F.max(F.struct("shared", "text_key", "n_words")).alias("center"))
    shorter, longer = (f("n_words", "center.n_words") for f in (F.least, F.greatest))
    return (
        groups.join(centers, "sketch")
        .where(F.col("text_key") != F.col("center.text_key"))
        .where(shorter >= MIN_SIMILARITY * longer)
        .groupBy(F.col("text_key").alias("a"), F.col("center.text_key").alias("b"))
        .agg(F.count(F.lit(1)).alias("groups"), F.first("center.shared").alias("shared"))
        .groupBy("a")
        .agg(F.max(F.struct("groups", "shared", "b")).alias("best"))
        .select("a", "best.b")
    )


def unsettled(groups: DataFrame, classes: DataFrame) -> DataFrame:
    """The groups whose texts are in different classes, with each text's ``root``.

    ``apart`` tells the texts outside the class of the group's best-known text.
    """
    members = groups.join(classes.withColumnRenamed("node", "text_key"), "text_key", "left").withColumn(
        "root", F.coalesce("root", "text_key")
    )
    mixed = (
        members.groupBy("sketch")
        .agg(
            F.min("root").alias("least"),
            F.max("root").alias("greatest"),
            F.max(F.struct("shared", "root")).alias("main"),
        )
        .where("least <> greatest")
    )
    return members.join(mixed, "sketch").select(
        "sketch", "text_key", "n_words", "root", (F.col("root") != F.col("main.root")).alias("apart")
    )


def block_pairs(mixed: DataFrame) -> DataFrame:
    """The texts of unsettled groups, once for every pair of blocks (``one, other``) to compare.

    Blocks 0, 1, ... hold the texts ``apart``; they are compared with each other
    and with the blocks -1, -2, ... of the main class, which is not compared
    with itself. ``block`` is the text's own.
    """
    weight = F.col("n_words") + WORDS_PER_TEXT

    def blocks(part: Column) -> Column:
        return F.ceil(F.sum(F.when(part, weight).otherwise(0)) / BLOCK_WORDS)

    sizes = mixed.groupBy("sketch").agg(blocks(F.col("apart")).alias("rest"), blocks(~F.col("apart")).alias("main"))
    place = F.xxhash64("text_key", "sketch")
    block = F.when(F.col("apart"), F.pmod(place, "rest")).otherwise(-1 - F.pmod(place, "main"))
    rest = F.sequence(F.lit(0).cast("long"), F.col("rest") - 1)
    main = F.sequence(F.lit(-1).cast("long"), -F.col("main"), F.lit(-1).cast("long"))
    tasks = F.when(
        F.col("apart"),
        F.concat(
            F.transform(
                rest, lambda i: F.struct(F.greatest("block", i).alias("one"), F.least("block", i).alias("other"))
            ),
            F.transform(main, lambda i: F.struct(F.col("block").alias("one"), i.alias("other"))),
        ),
    ).otherwise(F.transform(rest, lambda i: F.struct(i.alias("one"), F.col("block").alias("other"))))
    placed = mixed.join(sizes, "sketch").withColumn("block", block)
    return placed.select("sketch", "text_key", "root", "block", F.inline(tasks))


def texts_of(keys: DataFrame, sketched: DataFrame, docs: DataFrame) -> DataFrame:
    """``text_key, text, sketches`` for the wanted keys, read from one document each."""
    holders = (
        sketched.join(keys, "text_key", "left_semi")
        .groupBy("text_key")
        .agg(F.min("doc_id").alias("holder"), F.first("sketches").alias("sketches"))
    )
    texts = docs.select("doc_id", text_key(F.col("text")), "text")
    same = texts.doc_id.eqNullSafe(holders.holder) & (texts.text_key == holders.text_key)
    return texts.join(holders, same).select(texts.text_key, "text", "sketches").dropDuplicates(["text_key"])


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose texts align with at least the least similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                similarity = [
                    edit_similarity(text_words(a.as_py()), text_words(b.as_py()), MIN_SIMILARITY)
                    for a, b in zip(batch.column(2), batch.column(3))
                ]
                found = pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(similarity, pa.float64())],
                    ["a", "b", "similarity"],
                )
                yield found.filter(pa.array([s >= MIN_SIMILARITY for s in similarity], pa.bool_()))

    first = texts.select(F.col("text_key").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("text_key").alias("b"), F.col("text").alias("text_b"))
    return (
        pairs.join(first, "a")
        .join(second, "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(run, "a binary, b binary, similarity double")
    )


def link_blocks(members: pa.Table) -> pa.Table:
    """Links ``a, b`` between the classes of two blocks of one group.

    A pair that shares several sketches is compared in the group of the first
    one only, and not at all if links found here join its classes already.
    """
    sketch, one, other = (members.column(c)[0].as_py() for c in ("sketch", "one", "other"))
    block = members.column("block").to_numpy()
    names, roots = np.unique(np.array(members.column("root").to_pylist(), dtype=object), return_inverse=True)
    drawn = np.array(members.column("sketches").to_pylist(), dtype=np.int64)
    links = []
    with np.errstate(over="ignore"):
        words = [text_words(text.as_py()) for text in members.column("text")]
        bins = [np.bincount((w % np.uint64(COUNT_BINS)).astype(np.int64), minlength=COUNT_BINS) for w in words]
        counts, sizes = np.array(bins, dtype=np.int32), np.array([len(w) for w in words])
        for i in np.flatnonzero(block == one):
            partners = np.flatnonzero((block == other) & (roots != roots[i]))
            if one == other:
                partners = partners[partners > i]
            longer = np.maximum(sizes[i], sizes[partners])
            most = ((1 - MIN_SIMILARITY) * longer + 1e-9).astype(np.int64)
            near = np.abs(sizes[i] - sizes[partners]) <= most
            partners, most = partners[near], most[near]
            common = drawn[partners] == drawn[i]
            first = drawn[i][common.argmax(axis=1)] == sketch
            partners, most = partners[first], most[first]
            # Words that only one of the texts has must all be edited.
            more = counts[i] - counts[partners]
            partners = partners[np.maximum(np.maximum(more, 0).sum(axis=1), np.maximum(-more, 0).sum(axis=1)) <= most]
            for j in partners:
                if roots[i] != roots[j] and edit_similarity(words[i], words[j], MIN_SIMILARITY) >= MIN_SIMILARITY:
                    links.append((names[roots[i]], names[roots[j]]))
                    roots[roots == roots[j]] = roots[i]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})


def copy_classes(sketched: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """``node, root`` for every text with near copies."""
    spark = docs.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    groups = stored(sketch_groups(sketched), "groups")
    texts = stored(texts_of(groups.select("text_key").distinct(), sketched, docs), "texts")
    classes = connected_components(stored(similar_pairs(center_pairs(groups), texts), "center-links"))
    mixed = stored(unsettled(groups, classes), "unsettled")
    if mixed.isEmpty():
        return classes
    blocks = block_pairs(mixed).join(texts, "text_key").groupBy("sketch", "one", "other")
    links = stored(blocks.applyInArrow(link_blocks, "a binary, b binary"), "class-links")
    if links.isEmpty():
        return classes
    # These links join whole classes, so only their roots are grouped again.
    joined = connected_components(links)
    moved = classes.join(joined.select(F.col("node").alias("root"), F.col("root").alias("top")), "root", "left")
    alone = joined.join(classes, "node", "left_anti")
    return moved.select("node", F.coalesce("top", "root").alias("root")).unionByName(alone)


def classify_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, class_key`` of every row; rows of one class are copies."""
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "near-duplicates")
    sketch_texts(docs).write.parquet(f"{folder}/sketches")
    sketched = spark.read.parquet(f"{folder}/sketches")
    classes = copy_classes(sketched, docs, folder)
    return sketched.join(
        classes.withColumnRenamed("node", "text_key"), "text_key", "left"
    ).select("doc_id", "text_key", F.coalesce("root", "text_key").alias("class_key"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id`` for every row; ``class_id`` is the least document id among its copies.

    A document without copies is its own class. Texts are compared whole,
    without regard to case and blanks. Null and empty texts are copies of each
    other; repeated rows each give a row; null ids count only where a class has
    no other. Other columns are ignored.
    """
    classed = classify_texts(docs)
    least = classed.groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
    return classed.join(least, "class_key").select("doc_id", "class_id")


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` per class of copies, all columns unchanged: the one with the least id."""
    classed = classify_texts(docs)
    keepers = (
        classed.groupBy("class_key")
        .agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key")).alias("keeper"))
        .select(F.col("keeper.doc_id").alias("keeper_id"), F.col("keeper.text_key").alias("keeper_key"))
    )
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rows = rows.select("row", F.col("row.doc_id").alias("doc_id"), text_key(F.col("row.text")))
    # Rows equal in id and text are numbered, so one of them stays.
    same_row = Window.partitionBy("keeper_id", "keeper_key").orderBy("keeper_id", "keeper_key")
    return (
        rows.join(
            keepers,
            rows.doc_id.eqNullSafe(keepers.keeper_id) & (rows.text_key == keepers.keeper_key),
        )
        .withColumn("number", F.row_number().over(same_row))
        .where("number = 1")
        .select("row.*")
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
