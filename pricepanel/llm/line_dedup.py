"""Delete runs of lines that stand earlier in the corpus.

A line here ends at a line break or after a sentence, so a passage is found
also inside longer lines. From every stretch of lines with ``WINDOW_WORDS``
words the line of least hash is a fingerprint (winnowing): two texts that share
so many words in whole lines are sure to share one. A fingerprint is joined with
other places together with the lines before or after it, ``MIN_WORDS`` words at
least, so a common line alone is no match. From there matches are extended both
ways: each shortest stretch of ``MIN_WORDS`` words around is looked up in the
whole corpus, and goes if it stands earlier. Stretches overlap, so together they cover a repeated run
from its first line to its last, whichever earlier places its parts match.
Stretches are compared by 128-bit digests of their lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.session import new_work_dir, ship_package

# A line break, or a mark before white space, with all white space after it. Led by
# one set of characters, which the search for a match skips to.
LINE_END = re.compile(r"[.!?\n](?:(?<=\n)|(?=\s))\s*")
WINDOW_WORDS = 50
# A repeated run of fewer words stays.
MIN_WORDS = 12
DIGEST_BYTES = 16

# Keys with more than this share of all rows are joined by broadcast, so at most
# as many keys are; a key with few rows never is.
HOT_SHARE = 1 / 10_000
HOT_ROWS = 1000


def split_lines(text: str) -> list[str]:
    """The lines of a text with the blanks after them; joined they give the text back."""
    ends = [m.end() for m in LINE_END.finditer(text)]
    if text and (not ends or ends[-1] < len(text)):
        ends.append(len(text))
    return [text[a:b] for a, b in zip([0, *ends], ends)]


def line_digests(lines: list[str]) -> bytes:
    """The digests of all lines, each without the blanks at its ends."""
    digest = xxhash.xxh3_128_digest
    return b"".join([digest(line.strip().encode("utf-8", "surrogatepass")) for line in lines])


def fingerprints(hashes: np.ndarray, words: np.ndarray, window: int) -> np.ndarray:
    """The winnowed lines: those of least hash in any stretch of ``window`` words."""
    total = np.append(0, np.cumsum(words))
    ends = np.searchsorted(total, total[:-1] + window)
    full = max(1, int((ends <= len(hashes)).sum()))
    bounds = np.stack([np.arange(len(hashes)), np.minimum(ends, len(hashes))], axis=1)[:full].ravel()
    # Every other result belongs to a stretch; the value at the end only closes the last one.
    if not len(hashes):
        return np.zeros(0, dtype=np.int64)
    least = np.sort(np.minimum.reduceat(np.append(hashes, 0), bounds)[::2])
    return np.flatnonzero(least[np.searchsorted(least[:-1], hashes)] == hashes)


def shortest(total: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """The shortest stretches (first line, end) of ``MIN_WORDS`` words from each line forwards and backwards."""
    n = len(total) - 1
    ends = np.searchsorted(total, total[lines] + MIN_WORDS)
    begins = np.searchsorted(total, total[lines + 1] - MIN_WORDS, side="right") - 1
    return np.concatenate(
        [np.stack([lines, ends], axis=1)[ends <= n], np.stack([begins, lines + 1], axis=1)[begins >= 0]]
    )


def stretch_keys(digests: bytes, found: np.ndarray) -> list[bytes]:
    digest = xxhash.xxh3_128_digest
    return [digest(digests[a * DIGEST_BYTES : b * DIGEST_BYTES]) for a, b in found.tolist()]


def stretches(words: np.ndarray, seeds: np.ndarray, window: int) -> np.ndarray:
    """The shortest stretches (first line, end) of ``MIN_WORDS`` words around the lines ``seeds``.

    Taken forwards and backwards from every line up to ``window`` words
    away, which reaches the next fingerprint of any run that two texts share.
    """
    total = np.append(0, np.cumsum(words))
    n = len(words)
    first = np.maximum(np.searchsorted(total, total[seeds] - window, side="right") - 1, 0)
    last = np.minimum(np.searchsorted(total, total[seeds + 1] + window), n)
    edges = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, last, -1)
    near = np.flatnonzero(np.cumsum(edges)[:n] > 0)
    # Sorted as single numbers, which takes far less time than as pairs.
    found = np.unique(shortest(total, near) @ np.array([1 << 32, 1]))
    return np.stack([found >> 32, found & 0xFFFFFFFF], axis=1)


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and a 128-bit key that rows share only if both are equal."""
    doc_id, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("doc_id", "text"))
    return docs.select("doc_id", F.unhex(F.md5(F.concat(doc_id, F.lit("\n"), text))).alias("doc_key"), "text")


def document_lines(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, doc_key``, the ``digests`` and ``words`` of its lines, and the stretches at its ``fingerprints``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, places, keys = [], [], []
            for text in batch.column(2):
                lines = split_lines(text.as_py() or "")
                digests = line_digests(lines)
                words = np.array([len(line.split()) for line in lines], dtype=np.int32)
                hashes = np.frombuffer(digests, dtype=np.int64)[::2]
                around = shortest(np.append(0, np.cumsum(words)), fingerprints(hashes, words, window))
                found.append((digests, words.tobytes()))
                places.append(around[:, 0])
                keys += stretch_keys(digests, around)
            if not found:
                continue
            chosen = pa.StructArray.from_arrays(
                [pa.array(np.concatenate(places), pa.int32()), pa.array(keys, pa.binary())], ["line", "fingerprint"]
            )
            offsets = pa.array(np.append(0, np.cumsum([len(p) for p in places])), pa.int32())
            columns = [pa.array(c, pa.binary()) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *columns, pa.ListArray.from_arrays(offsets, chosen)], names
            )

    names = ["doc_id", "doc_key", "digests", "words", "fingerprints"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed(docs).mapInArrow(
        run,
        f"doc_id {kind}, doc_key binary, digests binary, words binary,"
        " fingerprints array<struct<line: int, fingerprint: binary>>",
    )


def first_places(places: DataFrame, key: str, line: str, path: str) -> DataFrame:
    """The first place of every key that stands in more than one, and its number of rows; written to ``path``."""
    place = F.struct("doc_id", "doc_key", F.col(line).alias("line"))
    (
        places.groupBy(key)
        .agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("rows"))
        .where(~F.col("first").eqNullSafe(F.col("last")))
        .drop("last")
        .write.parquet(path)
    )
    return places.sparkSession.read.parquet(path)


def join_places(places: DataFrame, firsts: DataFrame, key: str) -> DataFrame:
    """The places whose key stands in several, with the first one.

    A very frequent line is not gathered into one task: the few keys that hold
    much of the table go to its rows instead.
    """
    hot = F.col("rows") > max(HOT_ROWS, int(places.count() * HOT_SHARE))
    frequent = F.broadcast(firsts.where(hot))
    others = places.join(frequent.select(key), key, "left_anti").join(firsts.where(~hot), key)
    return places.join(frequent, key).unionByName(others)


def repeated_surroundings(lines: DataFrame, seeds: DataFrame, window: int) -> DataFrame:
    """``stretch, doc_id, doc_key, begin, end``: every stretch around the lines ``seeds`` of a document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owners, keys = [], [], []
            for row, (digests, words, at) in enumerate(zip(*(batch.column(c).to_pylist() for c in (2, 3, 4)))):
                around = stretches(np.frombuffer(words, dtype=np.int32), np.array(at), window)
                found.append(around)
                owners.append(np.full(len(around), row))
                keys += stretch_keys(digests, around)
            if keys:
                begins, ends = np.concatenate(found).astype(np.int32).T
                documents = [batch.column(c).take(pa.array(np.concatenate(owners))) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.binary()), *documents, pa.array(begins), pa.array(ends)],
                    ["stretch", "doc_id", "doc_key", "begin", "end"],
                )

    kind = lines.schema["doc_id"].dataType.simpleString()
    return (
        lines.join(seeds, "doc_key")
        .select("doc_id", "doc_key", "digests", "words", "seeds")
        .mapInArrow(run, f"stretch binary, doc_id {kind}, doc_key binary, begin int, end int")
    )


def delete_runs(text: str | None, runs: list[dict] | None) -> tuple[str | None, int]:
    """The text without the lines of its repeated runs, and how many lines went."""
    if not runs or not text:
        return text, 0
    lines = split_lines(text)
    gone = np.zeros(len(lines), dtype=bool)
    for run in runs:
        gone[run["begin"] : run["end"]] = True
    return "".join([line for line, out in zip(lines, gone.tolist()) if not out]), int(gone.sum())


def delete_repeated_lines(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, text, deleted_lines`` for every row, repeated runs of lines deleted from the text.

    Runs of ``window`` words are sure to be found, shorter ones from
    ``MIN_WORDS`` words where a fingerprint stands at one of their ends.

    The copy in the row with the least id stays (null ids first), within a
    document the first one; rows equal in id and text are one document and
    stay alike. Null texts stay null; other columns are ignored. Work grows
    with the length of a text, however long.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "line-fingerprints")
    document_lines(docs, window).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    places = lines.select("doc_id", "doc_key", F.inline("fingerprints"))
    shared = first_places(places, "fingerprint", "line", f"{folder}/shared")
    seeds = join_places(places, shared, "fingerprint").groupBy("doc_key").agg(F.collect_set("line").alias("seeds"))
    repeated_surroundings(lines, seeds, window).write.parquet(f"{folder}/stretches")
    found = spark.read.parquet(f"{folder}/stretches")
    firsts = first_places(found, "stretch", "begin", f"{folder}/firsts")
    own = F.struct("doc_id", "doc_key", F.col("begin").alias("line"))
    runs = (
        join_places(found, firsts, "stretch")
        .where(~own.eqNullSafe(F.col("first")))
        .groupBy("doc_key")
        .agg(F.collect_set(F.struct("begin", "end")).alias("runs"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [delete_runs(t.as_py(), r.as_py()) for t, r in zip(batch.column(1), batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([text for text, _ in kept], pa.string()),
                    pa.array([n for _, n in kept], pa.int64()),
                ],
                ["doc_id", "text", "deleted_lines"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        keyed(docs)
        .join(runs, "doc_key", "left")
        .select("doc_id", "text", "runs")
        .mapInArrow(run, f"doc_id {kind}, text string, deleted_lines long")
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return delete_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
