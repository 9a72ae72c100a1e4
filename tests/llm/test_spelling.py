"""Spelling variants against a comparison of all words with each other."""

import random
from collections import Counter

from pricepanel.llm import spelling


def one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def all_variants(words):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 6 and n >= 5}
    forms, found = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit_apart(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
        found[word] = len(near)
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        rows.add((word, n, found[word], form, counts[form] if form else None, root))
    return rows


def variants(spark, words):
    return {tuple(r) for r in spelling.spelling_variants(spark.createDataFrame(words, "word string")).collect()}


def test_variants_equal_a_comparison_of_all_words(spark):
    # Made-up words of few letters, so that runs of equal letters and chains of forms are common.
    rng = random.Random(5)
    words = []
    for _ in range(260):
        word = "".join(rng.choice("abñ") for _ in range(rng.randint(5, 8)))
        words += [word] * rng.choice([1, 4, 5, 6, 30, 170, 900])
    words += ["aaaaaa"] * 5 + ["aaaaaaa"] * 25 + ["aaaaaaab"] * 125 + ["árbolé"] * 5 + ["arbolé"] * 25
    expected = all_variants(words)
    assert any(row[3] and row[3] != row[5] for row in expected)
    assert variants(spark, [(w,) for w in words]) == expected


def test_odd_words(spark):
    long = "ab" * 50_000
    rows = [(None,)] * 9 + [("",)] * 9 + [(long,)] * 5 + [(long + "b",)] * 25 + [("single",)] * 4
    assert variants(spark, rows) == {
        (long, 5, 1, long + "b", 25, long + "b"),
        (long + "b", 25, 1, None, None, long + "b"),
    }
    assert variants(spark, []) == set()


def test_runs_of_letters(spark):
    docs = spark.createDataFrame(
        [(1, "ÁRBOL Über-cat_x9", "w"), (2, None, "w"), (3, "", "w")], "doc_id long, text string, word string"
    )
    assert [tuple(r) for r in spelling.word_runs(docs).collect()] == [
        (1, "Árbol"),
        (1, "Über"),
        (1, "cat"),
        (1, "x"),
    ]
