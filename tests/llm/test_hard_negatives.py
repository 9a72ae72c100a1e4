"""Hard negatives against scores of all rows computed one by one."""

import math

import numpy as np
from pyspark.sql import functions as F

from pricepanel.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, rank string, score int"


def all_negatives(rows, every):
    usable = {}
    for vec_id, label, vector in rows:
        if label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable[vec_id] = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
    found = set()
    for anchor, (label, own) in usable.items():
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, l) for i, (l, v) in usable.items() if i != anchor)
        for less, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and 30 * -less <= 100 * -s[0] <= 90 * -less]
            for rank, (value, negative, _) in enumerate(fitting[:10], 1):
                found.add((anchor, positive, rank, negative, -less, -value))
    return found


def mined(spark, rows, every):
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    return [tuple(r) for r in hn.hard_negatives(frame, F.col("vec_id") % every == 0).collect()]


def test_negatives_equal_scores_of_all_rows(spark, monkeypatch):
    rng = np.random.default_rng(3)
    # Few different values, so that many scores are equal.
    rows = [(i, int(rng.integers(3)), rng.integers(-2, 3, 11).astype(float).tolist()) for i in range(400)]
    rows[7] = (7, None, rows[7][2])
    rows[14] = (14, 1, None)
    rows[21] = (21, 1, [None] + rows[21][2][1:])
    rows[28] = (28, 1, [math.nan] + rows[28][2][1:])
    rows[40] = (40, 1, [math.inf] + rows[40][2][1:])
    rows[50] = (50, 2, rows[50][2][:5])
    rows[60] = (60, 0, [])
    rows[70] = (70, 0, [300.25] * 11)
    expected = all_negatives(rows, 10)
    monkeypatch.setattr(hn, "ANCHORS_PER_BLOCK", 16)
    found = mined(spark, rows, 10)
    assert len(found) == len(set(found)) and set(found) == expected and expected


def test_no_rows_and_no_anchors(spark):
    assert mined(spark, [], 10) == []
    assert mined(spark, [(1, 1, [1.0])], 10) == []
    assert mined(spark, [(10, 1, [1.0]), (10, 1, [1.0]), (11, 1, [1.0])], 10) == []


def test_lookups_give_inner_products():
    rng = np.random.default_rng(4)
    a, b = rng.integers(-5000, 5000, (9, 24)), rng.integers(-300, 300, (50, 24))
    assert (hn.scores(hn.subset_sums(a), hn.bit_planes(b, 10)) == b @ a.T).all()
