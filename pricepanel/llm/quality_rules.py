"""Quality rules: word counts, repetition and compression bands.

Prose compresses within a narrow band that depends on its length. Text that
shrinks far more repeats itself (menus, templates, filler); text that hardly
shrinks is encoded or random. Each document is compressed whole, and documents
longer than a chunk also in chunks of one size, so a repetitive or encoded
stretch shows however long the rest is.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.words import WORD
from pricepanel.session import ship_package

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
SEPARATORS = " \t\n\v\f\r"

LEVEL = 3
CHUNK_BYTES = 4096
# Raw size over compressed size that prose stays within: (from this many bytes,
# lowest ratio, highest ratio). Ratios rise with length, as more text repeats
# what stood before it.
DOCUMENT_BANDS = (
    (0, 0.0, 2.05),
    (400, 1.25, 2.08),
    (800, 1.40, 2.17),
    (1600, 1.55, 2.26),
    (3200, 1.65, 2.42),
    (6400, 1.70, 2.49),
    (12800, 1.75, 2.57),
    (25600, 1.80, 2.68),
    (102400, 1.80, 3.00),
)
CHUNK_BAND = (1.55, 2.33)
# A document goes when more than this share of its chunks is out of the band, or
# more than so many in a row: 20 KB of encoded text are too much in any length.
MAX_BAD_CHUNKS = 0.25
MAX_BAD_RUN = 5

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, bad_chunks double, bad_run long, base_failed boolean, kept boolean"
)


def repeated_words(words: list[str]) -> int:
    """Words that lie in a three-word window found twice or more in the text."""
    first: dict[tuple[str, str, str], int] = {}
    covered = bytearray(len(words))
    for i, window in enumerate(zip(words, words[1:], words[2:])):
        j = first.setdefault(window, i)
        if j != i:
            covered[i : i + 3] = covered[j : j + 3] = b"\1\1\1"
    return covered.count(1)


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


def compression(
    data: bytes, compressor: zstandard.ZstdCompressor, chunk_band: tuple[float, float]
) -> tuple[float, float, int]:
    """Ratio of the whole text, the share of its chunks outside the chunk band, and their longest run.

    The last chunk reaches back to full size, so all chunks compare alike.
    """
    if not data:
        return 1.0, 0.0, 0
    ratio = len(data) / len(compressor.compress(data))
    if len(data) <= CHUNK_BYTES:
        return ratio, 0.0, 0
    starts = [*range(0, len(data) - CHUNK_BYTES, CHUNK_BYTES), len(data) - CHUNK_BYTES]
    low, high = chunk_band
    bad = [
        not low <= CHUNK_BYTES / len(compressor.compress(data[at : at + CHUNK_BYTES])) <= high
        for at in starts
    ]
    longest = max(sum(run) for _, run in groupby(bad))
    return ratio, sum(bad) / len(bad), longest


def measure(text: str | None, compressor, bands=DOCUMENT_BANDS, chunk_band=CHUNK_BAND) -> tuple:
    """All measures of one text and the verdicts drawn from them."""
    text = text or ""
    words = WORD.findall(text)
    n = len(words)
    repeated = repeated_words(words)
    base_failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
    data = text.encode("utf-8", "surrogatepass")
    ratio, bad_chunks, bad_run = compression(data, compressor, chunk_band)
    _, low, high = bands[bisect_right(bands, len(data), key=lambda band: band[0]) - 1]
    return (
        n,
        len(text) - sum(map(text.count, SEPARATORS)),
        sum(map(text.count, SYMBOLS)),
        duplicate_lines(text),
        repeated,
        ratio,
        bad_chunks,
        bad_run,
        base_failed,
        not base_failed
        and low <= ratio <= high
        and bad_chunks <= MAX_BAD_CHUNKS
        and bad_run <= MAX_BAD_RUN,
    )


def quality_measures(docs: DataFrame, bands=DOCUMENT_BANDS, chunk_band=CHUNK_BAND) -> DataFrame:
    """One row per document with its measures and whether the rules keep it.

    A null text counts as empty and fails. Repeated rows each give a row, a
    null id stays null, and other columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        for batch in batches:
            rows = [measure(t.as_py(), compressor, bands, chunk_band) for t in batch.column(1)]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns)], ["doc_id", *names]
            )

    names = [part.split()[0] for part in MEASURES.split(", ")]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {MEASURES}")


def keep_good_documents(docs: DataFrame, bands=DOCUMENT_BANDS, chunk_band=CHUNK_BAND) -> DataFrame:
    """The rows of ``docs`` that the rules keep, all columns unchanged, without a shuffle."""
    ship_package(docs.sparkSession)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        for batch in batches:
            kept = [
                measure(t.as_py(), compressor, bands, chunk_band)[-1] for t in batch.column(at)
            ]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Measures and verdicts of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return quality_measures(docs).withColumn("ratio", F.round("ratio", 4))
