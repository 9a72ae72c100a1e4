"""Group spelling variants: words one edit apart, each led to its commonest form.

A word is a path in a trie, and read backwards one in a second trie. Cutting a
word somewhere gives a pair of nodes, one of each trie; cutting a letter out
gives the pair on either side of it. Two words of equal length with one letter
replaced share the pair around that letter, and a word with a letter too many
has the pair of the other word's cut there. So one grouping by pairs of node
numbers finds all neighbours at one edit, and no others. A group holds at most
one word per letter of the alphabet, however many words there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.words import mix
from pricepanel.session import new_work_dir, ship_package

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 6
MIN_COUNT = 5
# A word is a variant of a neighbour that is at least so many times as frequent.
FORM_RATIO = 5
# Each form is FORM_RATIO times as frequent as the word before it, so a chain of
# forms has at most 26 steps before counts leave 64 bits; 5 doublings cover 32.
DOUBLINGS = 5

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BASE = 0x9E3779B97F4A7C15
ROWS_PER_BATCH = 200_000


def word_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of letters in the texts, A to Z in lower case."""
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _UPPER.lower()), F.lit(f"({LETTERS})"), F.lit(1))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def trie_nodes(word: str) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the nodes on a word's path in the forward trie, and in the reversed one.

    Entry ``i`` belongs to the first ``i`` letters, and to all letters from
    ``i`` on. A node's number is a hash of its path, so every task gives a node
    the same number without a table of nodes.
    """
    letters = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    depth = np.arange(len(letters) + 1, dtype=np.uint64)

    def path_numbers(path: np.ndarray) -> np.ndarray:
        powers = np.cumprod(np.full(len(path), _BASE, dtype=np.uint64))
        sums = np.zeros(len(path) + 1, dtype=np.uint64)
        np.cumsum(mix(path) * powers, out=sums[1:])
        return mix(sums ^ mix(depth))

    return path_numbers(letters), path_numbers(letters[::-1])[::-1]


def node_pairs(word: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of a word: prefix nodes, suffix nodes, and what each pair stands for.

    ``0``: the whole word cut in two. ``1``: one letter left out. ``2``: the
    same, where the next letter is equal; leaving that one out gives the same
    shorter word, which must count once.
    """
    prefix, suffix = trie_nodes(word)
    again = np.array([a == b for a, b in zip(word, word[1:])] + [False], dtype=bool)
    kinds = np.concatenate([np.zeros(len(prefix), np.int8), np.where(again, 2, 1).astype(np.int8)])
    return np.append(prefix, prefix[:-1]), np.append(suffix, suffix[1:]), kinds


def pair_table(words: DataFrame) -> DataFrame:
    """``prefix, suffix, kind, word_id, n`` for every node pair of every word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(found: list) -> pa.RecordBatch:
            prefix, suffix, kind, word_id, n = (np.concatenate(c) for c in zip(*found))
            columns = [prefix.view(np.int64), suffix.view(np.int64), kind, word_id, n]
            return pa.RecordBatch.from_arrays(
                [pa.array(c) for c in columns], ["prefix", "suffix", "kind", "word_id", "n"]
            )

        with np.errstate(over="ignore"):
            for batch in batches:
                found, rows = [], 0
                for word_id, word, n in zip(*(c.to_pylist() for c in batch.columns)):
                    pairs = node_pairs(word)
                    size = len(pairs[0])
                    found.append((*pairs, np.full(size, word_id), np.full(size, n)))
                    rows += size
                    if rows >= ROWS_PER_BATCH:
                        yield packed(found)
                        found, rows = [], 0
                if found:
                    yield packed(found)

    return words.select("word_id", "word", "n").mapInArrow(
        run, "prefix long, suffix long, kind byte, word_id long, n long"
    )


def nearest_forms(pairs: DataFrame) -> DataFrame:
    """``word_id, n_near, best`` for every word with neighbours; ``best`` is the commonest of them.

    Every member of a group learns how many of the others are its neighbours
    and which is the commonest, so a group gives as many rows as it has
    members. Two words meet in one group only.
    """
    member = F.struct((-F.col("n")).alias("less"), "word_id", "kind")
    groups = (
        pairs.groupBy("prefix", "suffix")
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .where("size(members) > 1")
    )
    met = groups.select(F.explode("members").alias("me"), "members").select(
        F.col("me.word_id").alias("word_id"),
        # A cut word meets those with one letter more; two of these differ in that letter.
        F.filter(
            "members",
            lambda m: (m.word_id != F.col("me.word_id"))
            & F.when(F.col("me.kind") == 0, m.kind == 1)
            .when(m.kind == 0, F.col("me.kind") == 1)
            .otherwise(True),
        ).alias("near"),
    )
    return (
        met.where("size(near) > 0")
        .groupBy("word_id")
        .agg(
            F.sum(F.size("near")).alias("n_near"),
            F.min(F.struct(F.col("near")[0].less.alias("less"), F.col("near")[0].word_id.alias("word_id"))).alias("best"),
        )
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """``word_id, root_id``: where following ``word_id, form_id`` ends."""
    roots = forms.select("word_id", F.col("form_id").alias("root_id"))
    for _ in range(DOUBLINGS):
        further = roots.select(F.col("word_id").alias("root_id"), F.col("root_id").alias("further"))
        roots = (
            roots.join(further, "root_id", "left")
            .select("word_id", F.coalesce("further", "root_id").alias("root_id"))
            .checkpoint()
        )
    return roots


def spelling_variants(runs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every frequent word among the column ``word``.

    ``n_near`` counts the words one inserted, deleted or replaced letter away.
    ``form`` is the commonest of them (of equals the first in code-point order)
    if it is ``FORM_RATIO`` times as frequent as the word, else null; ``root``
    is the end of the chain of forms, the word itself where it has none.
    Null and short words, and words seen fewer than ``min_count`` times, are
    left out; repeated rows each count; an empty table gives no rows. Very long
    words cost in proportion to their length. Other columns are ignored.
    """
    spark = runs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "spelling")
    counted = (
        runs.where(F.length("word") >= min_letters)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count)
    )
    # Numbered in the order of the words, so the lesser number is the word first in code-point order.
    counted.orderBy("word").select(F.monotonically_increasing_id().alias("word_id"), "word", "n").write.parquet(
        f"{folder}/words"
    )
    words = spark.read.parquet(f"{folder}/words")
    nearest_forms(pair_table(words)).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    known = words.select("word_id", "n").join(near, "word_id")
    forms = known.where(-F.col("best.less") >= FORM_RATIO * F.col("n")).select(
        "word_id", F.col("best.word_id").alias("form_id"), (-F.col("best.less")).alias("form_n")
    )
    form_words = words.select(F.col("word_id").alias("form_id"), F.col("word").alias("form"))
    root_words = words.select(F.col("word_id").alias("root_id"), F.col("word").alias("root"))
    return (
        words.join(near.select("word_id", "n_near"), "word_id", "left")
        .join(forms.join(form_words, "form_id"), "word_id", "left")
        .join(last_forms(forms).join(root_words, "root_id"), "word_id", "left")
        .select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            "form",
            "form_n",
            F.coalesce("root", "word").alias("root"),
        )
    )
