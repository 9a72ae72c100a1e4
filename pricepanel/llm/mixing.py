"""Mix sources to target shares, in blocks of a fixed number of words.

Each source's documents stand in a pseudorandom order and are packed into
blocks. The mix is a list of slots. Every output shard draws how many slots
each source gets, and a source's slots, counted over all shards, run through
its blocks by a keyed permutation of their indexes: all blocks once, then all
again in another order, until the source has given its share. So no block
comes up more than one time oftener than another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricepanel.llm.words import WORD, WORD_PATTERN, mix
from pricepanel.operators.joins import bounded_side
from pricepanel.session import new_work_dir, ship_package

BLOCK_WORDS = 2048
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SEED = 20240229

# An output shard holds about so many slots; slots are dealt to groups of shards first.
SHARD_SLOTS = 1024
SHARDS_PER_GROUP = 1024
# Documents of a source are ordered within groups of about this many.
GROUP_DOCS = 10_000
ROWS_PER_BATCH = 50_000
TEXT_PER_BATCH = 8_000_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def share_out(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, most: float = MAX_REPEATS) -> list[float]:
    """Targets that add up to all sizes, by weight, none above ``most`` times its source's size.

    What a full source cannot take goes to the others by weight, which may fill more.
    """
    weight = np.resize(np.array(weights, dtype=float), len(sizes))
    limit = most * np.array(sizes, dtype=float)
    targets, free = np.zeros(len(sizes)), np.ones(len(sizes), dtype=bool)
    left = float(sum(sizes))
    while free.any():
        targets[free] = left * weight[free] / weight[free].sum()
        over = free & (targets > limit)
        if not over.any():
            break
        targets[over] = limit[over]
        left -= limit[over].sum()
        free &= ~over
    return targets.tolist()


def _half_bits(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    half = np.ceil(np.log2(np.maximum(n, 2)) / 2).astype(np.uint64)
    return half, (np.uint64(1) << half) - np.uint64(1)


def permute(index: np.ndarray, n: np.ndarray, key: np.ndarray, back: bool = False) -> np.ndarray:
    """A pseudorandom permutation of ``0..n-1`` for every key, applied to ``index``, or its inverse.

    Four Feistel rounds permute the next power of four; indexes that land
    beyond ``n`` go through them again until they land inside.
    """
    half, mask = _half_bits(n)
    value, todo = index.astype(np.uint64), np.ones(len(index), dtype=bool)
    while todo.any():
        left, right = value[todo] >> half[todo], value[todo] & mask[todo]
        for turn in reversed(range(4)) if back else range(4):
            drawn = mix((left if back else right) ^ mix(key[todo] + np.uint64(turn))) & mask[todo]
            left, right = (right ^ drawn, left) if back else (right, left ^ drawn)
        value[todo] = (left << half[todo]) | right
        todo &= value >= n
    return value.astype(np.int64)


def source_plan(sizes: list, block_words: int, weights=WEIGHTS, most=MAX_REPEATS) -> list[dict]:
    """Per source: its number, size, target, blocks, slots and how the last slot is cut."""
    rows = sorted(sizes, key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = share_out([r["words"] for r in rows], weights, most)
    plan = []
    for number, (row, target) in enumerate(zip(rows, targets)):
        size = row["words"]
        blocks = -(-size // block_words)
        entry = {"source": row["source"], "source_no": number, "source_size": size, "target": target}
        slots, last_words = 0, block_words
        if size and round(target):
            passes, rest = divmod(min(round(target), round(most * size)), size)
            if rest:
                # Where this pass reaches the source's last block, which may be short.
                missing = blocks * block_words - size
                short = int(permute_pass(np.array([blocks - 1]), blocks, number, passes, back=True)[0])
                taken = -(-rest // block_words)
                if short < taken and taken * block_words - missing < rest:
                    taken += 1
                words = taken * block_words - (missing if short < taken else 0)
                length = block_words - (missing if short == taken - 1 else 0)
                slots, last_words = taken, length - (words - rest)
            slots += passes * blocks
        plan.append({**entry, "blocks": blocks, "slots": slots, "last_words": last_words})
    return plan


def permute_pass(index: np.ndarray, blocks: int | np.ndarray, source_no, turn, back: bool = False) -> np.ndarray:
    """The block at each ``index`` of a source's pass ``turn`` over its blocks, or the index of each block."""
    key = np.asarray(source_no, np.uint64) * np.uint64(1 << 32) + np.asarray(turn, np.uint64) + np.uint64(SEED)
    return permute(index, np.broadcast_to(blocks, index.shape), np.broadcast_to(key, index.shape), back)


def shard_counts(slots: int, source_no: int, shards: int, group: int) -> tuple[int, np.ndarray]:
    """How many slots of a source go to each shard of a group, and how many go to groups before it.

    Multinomial draws, first over the groups and then over the group's shards,
    that every task repeats alike.
    """
    sizes = np.full(-(-shards // SHARDS_PER_GROUP), SHARDS_PER_GROUP)
    sizes[-1] = shards - SHARDS_PER_GROUP * (len(sizes) - 1)
    groups = np.random.default_rng([SEED, source_no]).multinomial(slots, sizes / shards)
    drawn = np.random.default_rng([SEED, source_no, group + 1])
    return int(groups[:group].sum()), drawn.multinomial(groups[group], np.full(sizes[group], 1 / sizes[group]))


def slot_table(spark: SparkSession, plan: list[dict], block_words: int) -> DataFrame:
    """Every slot of the mix: ``shard``, its place ``slot`` there, ``source_no, block`` and the words it takes at most."""
    ship_package(spark)
    shards = max(1, -(-sum(p["slots"] for p in plan) // SHARD_SLOTS))
    groups = -(-shards // SHARDS_PER_GROUP)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                for source, blocks, slots, last_words, group in zip(*(c.to_pylist() for c in batch.columns)):
                    first, counts = shard_counts(slots, source, shards, group)
                    ends = first + np.cumsum(counts)
                    for start in range(first, int(ends[-1]), ROWS_PER_BATCH):
                        index = np.arange(start, min(start + ROWS_PER_BATCH, int(ends[-1])))
                        shard = group * SHARDS_PER_GROUP + np.searchsorted(ends, index, side="right")
                        place = mix(index.astype(np.uint64) ^ mix(np.full(1, source + 1, np.uint64)))
                        yield pa.RecordBatch.from_pydict(
                            {
                                "shard": shard,
                                "slot": place.view(np.int64),
                                "source_no": np.full(len(index), source, np.int32),
                                "block": permute_pass(index % blocks, blocks, source, index // blocks),
                                "slot_words": np.where(index == slots - 1, last_words, block_words),
                            }
                        )

    rows = [(p["source_no"], p["blocks"], p["slots"], p["last_words"]) for p in plan if p["slots"]]
    sources = spark.createDataFrame(rows, "source_no int, blocks long, slots long, last_words long")
    dealt = sources.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    return dealt.mapInArrow(run, "shard long, slot long, source_no int, block long, slot_words long")


def place_documents(docs: DataFrame, plan: list[dict], n_docs: int) -> DataFrame:
    """Add ``source_no`` and ``at``, the words of the same source before each document.

    ``docs`` has ``source``, ``doc_id``, ``size`` and any columns to carry along.
    Every row has a place of its own, repeated ones too.
    """
    spark = docs.sparkSession
    numbers = bounded_side(
        spark.createDataFrame(
            [(p["source"], p["source_no"]) for p in plan], "source_name string, source_no int"
        )
    )
    groups = max(1, n_docs // GROUP_DOCS)
    order = F.xxhash64("doc_id", "size", F.lit(SEED))
    numbered = docs.join(numbers, F.col("source").eqNullSafe(F.col("source_name")), "left").withColumns(
        {"order": order, "group": F.pmod(order, F.lit(groups))}
    )
    group = Window.partitionBy("source_no", "group").orderBy("order", "doc_id", "size")
    so_far = F.sum("size").over(group.rowsBetween(Window.unboundedPreceding, 0))
    before = F.sum("words").over(Window.partitionBy("source_no").orderBy("group")) - F.col("words")
    totals = (
        numbered.groupBy("source_no", "group")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", before)
        .drop("words")
    )
    return (
        numbered.withColumn("at", so_far - F.col("size"))
        .join(totals, ["source_no", "group"])
        .withColumn("at", F.col("at") + F.col("before"))
        .drop("group", "order", "before", "source_name")
    )


def block_pieces(placed: DataFrame, block_words: int) -> DataFrame:
    """Cut documents where blocks end: ``block``, the piece's place in it, and its words."""
    end = F.col("at") + F.col("size")
    blocks = F.sequence(F.floor(F.col("at") / block_words), F.floor((end - 1) / block_words))
    starts = F.greatest(F.col("at"), F.col("block") * block_words)
    return (
        placed.where("size > 0")
        .withColumn("block", F.explode(blocks))
        .withColumns(
            {
                "in_block": starts - F.col("block") * block_words,
                "first_word": starts - F.col("at"),
                "words": F.least(end, (F.col("block") + 1) * block_words) - starts,
            }
        )
    )


def taken_words() -> Column:
    """Words of a piece that a slot takes; only a source's last slot stops short."""
    return F.greatest(F.lit(0), F.least(F.col("words"), F.col("slot_words") - F.col("in_block")))


def planned(sized: DataFrame, block_words: int, weights, most) -> tuple[list[dict], int]:
    """The plan of all sources, and the number of documents."""
    rows = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()
    return source_plan(rows, block_words, weights, most), sum(r["n"] for r in rows)


def mix_report(docs: DataFrame, block_words: int = BLOCK_WORDS, weights=WEIGHTS, most=MAX_REPEATS) -> DataFrame:
    """One row per document: its size in words, its source's size and target, and the words taken.

    A null text has size 0, a null source is a source of its own that comes
    last, and other columns are ignored. Repeated rows each take their own
    share. The mix takes each source's target to the word. An empty table
    gives no rows; without any words nothing is taken.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "document-sizes")
    docs.select(
        "doc_id", F.col("source").cast("string"), word_count(F.col("text")).alias("size")
    ).write.parquet(folder)
    sized = spark.read.parquet(folder)
    plan, n_docs = planned(sized, block_words, weights, most)
    placed = place_documents(sized, plan, n_docs)
    taken = (
        block_pieces(placed, block_words)
        .join(slot_table(spark, plan, block_words), ["source_no", "block"])
        .groupBy("source_no", "at")
        .agg(F.sum(taken_words()).alias("taken"))
    )
    shares = spark.createDataFrame(
        [(p["source_no"], p["source_size"], float(p["target"])) for p in plan],
        "source_no int, source_size long, target double",
    )
    has_words = F.when(F.col("size") > 0, F.col("at"))
    return (
        placed.withColumn("at", has_words)
        .join(taken, ["source_no", "at"], "left")
        .join(bounded_side(shares), "source_no")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def cut_words(text: str, pieces: list[dict]) -> Iterator[str]:
    """Pieces of a text, each ``count`` words from word number ``first`` on, with the blanks between them."""
    words = None
    for piece in pieces:
        if piece["whole"]:
            yield text
            continue
        if words is None:
            words = np.array([word.span() for word in WORD.finditer(text)])
        yield text[words[piece["first"], 0] : words[piece["first"] + piece["count"] - 1, 1]]


def cut_documents(docs: DataFrame) -> DataFrame:
    """One row per piece: the new ``text``, its place in the mix, and the document's other columns.

    ``docs`` has ``text, pieces, kept``. All pieces of a text are cut at once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, places, owners, held = [], [], [], 0

            def packed() -> pa.RecordBatch:
                columns = [pa.array([p[c] for p in places], pa.int64()) for c in ("shard", "slot", "in_block")]
                return pa.RecordBatch.from_arrays(
                    [pa.array(texts, pa.string()), *columns, batch.column(2).take(pa.array(owners))],
                    ["text", "shard", "slot", "in_block", "kept"],
                )

            for row, (text, pieces) in enumerate(zip(batch.column(0), batch.column(1))):
                pieces = pieces.as_py()
                for piece, part in zip(pieces, cut_words(text.as_py(), pieces)):
                    texts.append(part)
                    places.append(piece)
                    owners.append(row)
                    held += len(part)
                    if held >= TEXT_PER_BATCH:
                        yield packed()
                        texts, places, owners, held = [], [], [], 0
            if texts:
                yield packed()

    kept = docs.schema["kept"].dataType.simpleString()
    return docs.select("text", "pieces", "kept").mapInArrow(
        run, f"text string, shard long, slot long, in_block long, kept {kept}"
    )


def mix_documents(docs: DataFrame, block_words: int = BLOCK_WORDS, weights=WEIGHTS, most=MAX_REPEATS) -> DataFrame:
    """The mix itself, in the columns of ``docs``: one row per piece of a document in a slot.

    Rows of one shard are written together in slot order. A document inside
    one block stays whole; ``n_chars``, where present, follows the new text.
    Documents without words are left out, so an empty table gives no rows.
    Repeated rows each take their own share; where only other columns differ,
    their pieces carry those of one of them. Places are worked out on narrow
    rows, and every text is read and cut once, however long it is.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "mixed-pieces")
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in ("doc_id", "source", "text")]
    row_key = F.unhex(F.md5(F.concat_ws("\n", *parts))).alias("row_key")
    docs.select(
        row_key, "doc_id", F.col("source").cast("string"), word_count(F.col("text")).alias("size")
    ).write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")
    plan, n_docs = planned(sized, block_words, weights, most)
    piece = F.struct(
        "shard",
        "slot",
        "in_block",
        F.col("first_word").alias("first"),
        F.col("taken").alias("count"),
        (F.col("taken") == F.col("size")).alias("whole"),
    )
    (
        block_pieces(place_documents(sized, plan, n_docs), block_words)
        .join(slot_table(spark, plan, block_words), ["source_no", "block"])
        .withColumn("taken", taken_words())
        .where("taken > 0")
        .groupBy("row_key")
        .agg(F.collect_list(piece).alias("pieces"))
        .write.parquet(f"{folder}/pieces")
    )
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("kept")
    one_each = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    texts = docs.select(row_key, "text", kept).withColumn("number", one_each).where("number = 1")
    mixed = cut_documents(texts.join(spark.read.parquet(f"{folder}/pieces"), "row_key"))
    columns = [F.col("text") if c == "text" else F.col(f"kept.`{c}`") for c in docs.columns]
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        columns[docs.columns.index("n_chars")] = F.length("text").cast(kind).alias("n_chars")
    return mixed.repartition("shard").sortWithinPartitions("shard", "slot", "in_block").select(*columns)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document the mix of all sources takes."""
    return mix_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
