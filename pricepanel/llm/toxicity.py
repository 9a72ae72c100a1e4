"""Toxicity by compression distance.

Two zstandard dictionaries are trained on labelled documents: one on windows of
ordinary text, one on windows of toxic text. Most of a toxic document reads like
any other, so its windows are short, and only those found in clearly more toxic
than ordinary documents train the toxic dictionary. A window of text that gets
shorter when the toxic dictionary stands before the ordinary one shares
wording with toxic text. How many bytes a document's windows save is turned
into a probability by a curve fitted on the training documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.session import ship_package

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
WINDOW_BYTES = 100
LEVEL = 12
MIN_MATCH = 6
ORDINARY_BYTES = 32768
TOXIC_BYTES = 2048
# Windows of ordinary text its dictionary is trained on.
ORDINARY_WINDOWS = 60_000
# Words in a row that a window of toxic text has at most.
PHRASE_WORDS = 3
# A window trains the toxic dictionary if at least this many toxic documents hold
# it (also as a share of them), at twice the rate expected or more, and with a
# likelihood ratio against chance of at least this much.
MIN_DOCUMENTS = 3
MIN_DOCUMENT_SHARE = 0.02
MIN_LIKELIHOOD_RATIO = 25.0
# Labelled documents the dictionaries and the curve are fitted on at most, and
# the longest of them; scoring has no such bounds.
MAX_TRAINING_DOCS = 8_000
MAX_TRAINING_CHARS = 50_000
THRESHOLD = 0.3


def windows(data: bytes) -> Iterator[bytes]:
    """Windows of about ``WINDOW_BYTES`` bytes that end at blanks where they can."""
    at = 0
    while at < len(data):
        end = at + WINDOW_BYTES
        if end < len(data):
            blank = data.rfind(b" ", at + 1, end + 1)
            end = blank if blank > at else end
        yield data[at:end]
        at = end


def lowered(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "surrogatepass")


def content(dictionary: zstd.ZstdCompressionDict) -> bytes:
    """The text of a trained dictionary, without the tables ahead of it."""
    data = dictionary.as_bytes()
    # The tables end with the first three match distances.
    distances = b"".join(n.to_bytes(4, "little") for n in (1, 4, 8))
    at = data.find(distances)
    return data[at + len(distances) :] if at >= 0 else data


def phrases(data: bytes) -> dict[bytes, tuple[bytes, bytes]]:
    """Windows of a few words in a text, each with the words around its first place."""
    words = [b"", *WORD.findall(data), b""]
    found: dict[bytes, tuple[bytes, bytes]] = {}
    for n in range(1, PHRASE_WORDS + 1):
        for at in range(1, len(words) - n):
            found.setdefault(b" ".join(words[at : at + n]), (words[at - 1], words[at + n]))
    return found


def documents_with(known: set[bytes], texts: list[bytes]) -> Counter[bytes]:
    """How many texts hold each known window; copies, with the same words around it, count once."""
    places = {(phrase, around) for data in texts for phrase, around in phrases(data).items() if phrase in known}
    return Counter(phrase for phrase, _ in places)


def likelihood_ratio(n_toxic: int, n_ordinary: int, share: float) -> float:
    """How much better own rates explain the counts than one common rate; 0 below twice that rate.

    ``share`` is that of toxic text in all text.
    """
    toxic, ordinary = float(n_toxic), n_ordinary + 0.5
    expected = (toxic + ordinary) * share
    if toxic < 2 * expected:
        return 0.0
    rest = toxic + ordinary - expected
    return 2 * (toxic * math.log(toxic / expected) + ordinary * math.log(ordinary / rest))


def toxic_windows(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Windows of toxic text that set it apart from ordinary text, once per document with them."""
    least = max(MIN_DOCUMENTS, MIN_DOCUMENT_SHARE * len(toxic))
    counts = Counter(phrase for data in toxic for phrase in phrases(data))
    known = {phrase for phrase, n in counts.items() if n >= least}
    in_toxic, in_ordinary = documents_with(known, toxic), documents_with(known, ordinary)
    n_bytes = sum(map(len, toxic)) + 1
    share = n_bytes / (n_bytes + sum(map(len, ordinary)) + 1)
    return [
        b" " + phrase + b" "
        for phrase, n in sorted(in_toxic.items())
        if n >= least and likelihood_ratio(n, in_ordinary[phrase], share) >= MIN_LIKELIHOOD_RATIO
        for _ in range(n)
    ]


def train_dictionaries(toxic: list[bytes], ordinary: list[bytes]) -> tuple[bytes, bytes]:
    """The text of the ordinary and of the toxic dictionary."""
    plain = [window for data in ordinary for window in windows(data)]
    step = max(1, len(plain) // ORDINARY_WINDOWS)
    # Training wants far more text than the dictionary holds, so the windows are repeated.
    marked = toxic_windows(toxic, ordinary) * 5
    return train(plain[::step], ORDINARY_BYTES), train(marked, TOXIC_BYTES, k=24, d=6)


def train(samples: list[bytes], size: int, **options: int) -> bytes:
    """A dictionary's text; with too few samples to train on, the samples themselves."""
    try:
        return content(zstd.train_dictionary(size, samples, **options))
    except (zstd.ZstdError, ValueError):
        return b"".join(dict.fromkeys(samples))[:size]


class Scorer:
    """Scores texts from the trained dictionaries and curve; plain values, so Spark can ship it."""

    def __init__(self, ordinary: bytes, toxic: bytes, curve: np.ndarray | None = None):
        self.ordinary, self.toxic, self.curve = ordinary, toxic, curve

    def compressors(self) -> tuple[zstd.ZstdCompressor, zstd.ZstdCompressor]:
        return self._compressor(self.ordinary), self._compressor(self.toxic + self.ordinary)

    @staticmethod
    def _compressor(text: bytes) -> zstd.ZstdCompressor:
        settings = zstd.ZstdCompressionParameters.from_level(
            LEVEL,
            dict_size=len(text),
            source_size=WINDOW_BYTES,
            min_match=MIN_MATCH,
            write_content_size=0,
            write_checksum=0,
            write_dict_id=0,
        )
        if len(text) < 8:
            return zstd.ZstdCompressor(compression_params=settings)
        dictionary = zstd.ZstdCompressionDict(text, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        return zstd.ZstdCompressor(compression_params=settings, dict_data=dictionary)

    def savings(self, text: str | None, plain, toxic) -> tuple[float, ...]:
        """What the curve is fitted on: bytes saved in the best window and in all, and the length."""
        saved = [len(plain.compress(w)) - len(toxic.compress(w)) for w in windows(lowered(text))]
        beyond = sum(s - 1 for s in saved if s > 1)
        return (
            1.0,
            float(max(saved, default=0)),
            float(np.log1p(beyond)),
            float(np.log1p(len(saved))),
        )

    def probability(self, found: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(found @ self.curve, -30, 30)))


def fit_curve(found: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, slightly pulled towards zero."""
    curve = np.zeros(found.shape[1])
    for _ in range(30):
        share = 1 / (1 + np.exp(-np.clip(found @ curve, -30, 30)))
        slope = found.T @ (toxic - share) - 0.1 * curve
        bend = (found.T * (share * (1 - share))) @ found + 0.1 * np.eye(len(curve))
        curve = curve + np.linalg.solve(bend, slope)
    return curve


def fit(rows: list[tuple[str | None, int]]) -> Scorer:
    """Train on texts with labels. Half of them train dictionaries, the rest fit the curve."""
    learn, tune = rows[::2], rows[1::2]
    toxic = [lowered(text) for text, label in learn if label == 1]
    ordinary = [lowered(text) for text, label in learn if label == 0]
    scorer = Scorer(*train_dictionaries(toxic, ordinary))
    plain, marked = scorer.compressors()
    found = np.array([scorer.savings(text, plain, marked) for text, _ in tune]).reshape(-1, 4)
    scorer.curve = fit_curve(found, np.array([label for _, label in tune], dtype=float))
    return scorer


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of documents, whose labels are never used for training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame) -> list[tuple[str | None, int]]:
    """A bounded, fixed sample of labelled documents outside the held-out quarter."""
    sample = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .where(~is_held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MAX_TRAINING_DOCS)
    )
    rows = (
        docs.select("doc_id", "text")
        .where(F.length("text") <= MAX_TRAINING_CHARS)
        .join(F.broadcast(sample), "doc_id")
        .select("text", "toxic")
        .distinct()
        .orderBy(F.xxhash64("text"), "text", "toxic")
        .limit(MAX_TRAINING_DOCS)
    )
    return [(row["text"], row["toxic"]) for row in rows.collect()]


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row; only the text decides the score.

    Null and empty texts score like text without any toxic wording. Without
    labels all documents score 0.5. Repeated rows each give a row. Other columns
    are ignored.
    """
    ship_package(docs.sparkSession)
    scorer = fit(training_rows(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, toxic = scorer.compressors()
        for batch in batches:
            found = [scorer.savings(text.as_py(), plain, toxic) for text in batch.column(1)]
            scores = scorer.probability(np.array(found).reshape(-1, 4))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select("doc_id", "text")
        .mapInArrow(run, f"doc_id {kind}, score double")
        .select(
            "doc_id",
            is_held_out(F.col("doc_id")).alias("held_out"),
            "score",
            (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        )
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
