"""Find benchmark items in documents: exact, edited and paraphrased copies.

Short word runs of an item seed the search. Within every few neighbouring runs
of an item only the one rarest in the corpus is a seed, so frequent phrases
start few searches, yet any ``SEED_WORDS + SEED_WINDOW - 1`` words in a row that
a document shares with an item hold a seed. Around each seed found in a document the
item is aligned with the words there (Smith-Waterman, over words).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.words import PUNCTUATION, shingles, word_hashes
from pricepanel.session import ship_package

SEED_WORDS = 3
SEED_WINDOW = 3
MATCH, MISMATCH, GAP = 1.0, -1.0, -1.0
# Alignment score over that of a perfect copy, and the score it must have at least.
MIN_SIMILARITY = 0.5
MIN_SCORE = 7.0
# So many words quoted in a row are a copy, however small a part of the item they are.
QUOTE_SCORE = 30.0
# Benchmark text searched for in one pass over the documents.
BLOCK_CHARS = 16_000_000


def text_words(text: str | None) -> np.ndarray:
    """Hashes of a text's words, without regard to case and punctuation."""
    return word_hashes((text or "").lower(), PUNCTUATION)


class SeedIndex:
    """Seeds of benchmark items, sorted for search, with where in which item each stands."""

    def __init__(self, items: list[np.ndarray], counts: dict[int, int]):
        self.items = items
        places = defaultdict(set)
        for item, words in enumerate(items):
            runs = shingles(words, SEED_WORDS).tolist() if len(words) >= SEED_WORDS else []
            for at in range(max(1, len(runs) - SEED_WINDOW + 1) if runs else 0):
                near = range(at, min(at + SEED_WINDOW, len(runs)))
                rarest = min(near, key=lambda i: (counts.get(runs[i], 0), runs[i]))
                places[runs[rarest]].add((item, rarest))
        self.seeds = np.array(sorted(places), dtype=np.uint64)
        self.places = [sorted(places[seed]) for seed in self.seeds.tolist()]

    def windows(self, words: np.ndarray) -> dict[int, list[tuple[int, int]]]:
        """Stretches of a document to align with each item, as (first, end) word positions."""
        found = defaultdict(set)
        for at, seed in lookup(shingles(words, SEED_WORDS), self.seeds):
            for item, place in self.places[seed]:
                # Seeds of one copy start it at nearly one point: round to share a stretch.
                slack = max(4, len(self.items[item]) // 3)
                found[item].add((at - place) // slack)
        spans = {}
        for item, starts in found.items():
            length = len(self.items[item])
            slack = max(4, length // 3)
            spans[item] = [
                (max(0, s * slack - slack), min(len(words), (s + 2) * slack + length))
                for s in sorted(starts)
            ]
        return spans


def lookup(values: np.ndarray, known: np.ndarray) -> Iterator[tuple[int, int]]:
    """Positions in ``values`` of members of the sorted array ``known``, with their index there."""
    if not len(known) or not len(values):
        return iter(())
    index = np.minimum(np.searchsorted(known, values), len(known) - 1)
    hits = np.flatnonzero(known[index] == values)
    return zip(hits.tolist(), index[hits].tolist())


def align(item: np.ndarray, stretches: list[np.ndarray]) -> list[tuple[float, int]]:
    """Best local alignment score of an item in each stretch, and the word where it ends."""
    width = max(map(len, stretches))
    words = np.zeros((len(stretches), width), dtype=np.uint64)
    inside = np.zeros((len(stretches), width), dtype=bool)
    for row, stretch in enumerate(stretches):
        words[row, : len(stretch)] = stretch
        inside[row, : len(stretch)] = True
    steps = np.arange(width) * -GAP
    above = np.zeros((len(stretches), width + 1))
    best, end = np.zeros(len(stretches)), np.zeros(len(stretches), dtype=int)
    for word in item:
        pair = np.where((words == word) & inside, MATCH, MISMATCH)
        row = np.maximum(above[:, :-1] + pair, above[:, 1:] + GAP)
        row = np.maximum(row, 0)
        # A gap in the item costs its length: a running maximum finds the best start.
        row = np.maximum.accumulate(row + steps, axis=1) - steps
        above[:, 1:] = row
        at = row.argmax(axis=1)
        top = row[np.arange(len(row)), at]
        better = top > best
        best[better], end[better] = top[better], at[better]
    return list(zip(best.tolist(), end.tolist()))


def matches(text: str | None, index: SeedIndex) -> list[tuple[int, float, int]]:
    """Items found in a text: item number, similarity, and the word where the copy ends."""
    words = text_words(text)
    found = []
    for item, spans in index.windows(words).items():
        target = index.items[item]
        scored = align(target, [words[a:b] for a, b in spans])
        (score, end), (first, _) = max(zip(scored, spans), key=lambda s: s[0][0])
        enough = max(MIN_SIMILARITY * MATCH * len(target), min(MIN_SCORE, len(target)))
        if score >= min(enough, QUOTE_SCORE):
            found.append((item, score / (MATCH * len(target)), first + end + 1))
    return found


def seed_counts(docs: DataFrame, runs: np.ndarray) -> dict[int, int]:
    """How often each of a benchmark's word runs occurs in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(runs), dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                hits = [i for _, i in lookup(shingles(text_words(text.as_py()), SEED_WORDS), runs)]
                np.add.at(counts, hits, 1)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"run": some, "n": counts[some]})

    totals = docs.select("text").mapInArrow(run, "run long, n long").groupBy("run").agg(F.sum("n"))
    return {int(runs[i]): n for i, n in totals.collect()}


def benchmark_blocks(docs: DataFrame, benchmark: DataFrame) -> Iterator[tuple[list, SeedIndex]]:
    """The benchmark in parts of bounded size, each with its item ids and seeds."""
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = chars // BLOCK_CHARS + 1
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    for block in range(n_blocks):
        part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        rows = sorted(items.where(part).distinct().collect(), key=lambda r: (str(r[0]), r[1]))
        words = [text_words(row["text"]) for row in rows]
        runs = [shingles(w, SEED_WORDS) for w in words if len(w) >= SEED_WORDS]
        if runs:
            counts = seed_counts(docs, np.unique(np.concatenate(runs)))
            yield [row["item_id"] for row in rows], SeedIndex(words, counts)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, end_word``: the best copy of each item in each document.

    Null and empty texts hold nothing. Items of fewer than ``SEED_WORDS`` words
    are too short to tell a copy from chance and are not searched for. Repeated
    rows of a document each report what they hold.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kinds = [frame.schema[c].dataType.simpleString() for frame, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double, end_word long"
    found = spark.createDataFrame([], schema)
    for ids, index in benchmark_blocks(docs, benchmark):

        def run(batches: Iterator[pa.RecordBatch], ids=ids, index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (doc, ids[item], similarity, end)
                    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for item, similarity, end in matches(text.as_py(), index)
                ]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column) for column in zip(*rows)],
                        ["doc_id", "item_id", "similarity", "end_word"],
                    )

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(run, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, all columns unchanged, without a shuffle."""
    ship_package(docs.sparkSession)
    at = docs.columns.index("text")
    clean = docs
    for _, index in benchmark_blocks(docs, benchmark):

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = [not matches(text.as_py(), index) for text in batch.column(at)]
                yield batch.filter(pa.array(keep, pa.bool_()))

        clean = clean.mapInArrow(run, docs.schema)
    return clean


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how alike the copy is."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
