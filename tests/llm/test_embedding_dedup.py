"""Near-duplicate vectors against cosines of all pairs."""

import math

import numpy as np

from pricepanel.llm import embedding_dedup as ed

SCHEMA = "vec_id long, label int, embedding array<float>, node long, n_links string"


def all_links(rows):
    """Rows by brute force; ids are unique here."""
    ok = [r for r in rows if r[1] is not None and r[2] and all(x is not None and math.isfinite(x) for x in r[2]) and any(r[2])]
    width = max((len(r[2]) for r in ok), default=1)
    units = np.array([np.pad(np.array(r[2], np.float32).astype(float), (0, width - len(r[2]))) for r in ok]).reshape(-1, width)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[1] for r in ok])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    ids = [r[0] for r in ok]
    root = {r[0]: r[0] for r in rows}
    changed = True
    while changed:
        changed = False
        for a, b in zip(*np.nonzero(linked)):
            low = min(root[ids[a]], root[ids[b]])
            changed |= root[ids[a]] != low
            root[ids[a]] = low
    n = dict(zip(ids, linked.sum(axis=1).tolist()))
    return {(r[0], n.get(r[0], 0), root[r[0]], root[r[0]] == r[0]) for r in rows}


def found(spark, rows):
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    return [tuple(r) for r in ed.near_duplicate_vectors(frame).collect()]


def test_links_equal_those_of_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(11)
    vectors = rng.standard_normal((900, 32))
    # A large tight group, a looser one near it, chains, and pairs.
    vectors[100:350] = vectors[100] + 0.1 * rng.standard_normal((250, 32))
    vectors[350:380] = vectors[100] + 0.3 * rng.standard_normal((30, 32))
    for i in range(400, 440):
        vectors[i] = vectors[i - 1] + 0.25 * rng.standard_normal(32)
    vectors[500:600] = vectors[600:700] + 0.2 * rng.standard_normal((100, 32))
    vectors[700:760] = vectors[701] * 2
    order = rng.permutation(900)
    rows = [(int(i), int(i) % 2 if i > 480 else 0, vectors[i].tolist()) for i in order]
    rows += [(1000, None, vectors[100].tolist()), (1001, 0, None), (1002, 0, [0.0] * 32), (1003, 0, [])]
    rows += [(1004, 0, [None, *vectors[100][1:].tolist()]), (1005, 0, [math.nan] * 32), (1006, 0, [math.inf] * 32)]
    # Small blocks, so that groups are cut and lists fill up.
    monkeypatch.setattr(ed, "COMPARED_AT_ONCE", 64)
    monkeypatch.setattr(ed, "EXACT_BLOCK", 100)
    assert set(found(spark, rows)) == all_links(rows)


def test_odd_rows(spark):
    assert found(spark, []) == []
    rows = [(None, 1, [1.0, 0.0]), (4, 1, [1.0, 0.0]), (4, 1, [1.0, 0.0]), (3, 1, [2.0]), (5, 2, [1.0, 0.0])]
    assert sorted(found(spark, rows), key=str) == [
        (3, 2, 3, True),
        (4, 2, 3, False),
        (4, 2, 3, False),
        (5, 0, 5, True),
        (None, 0, None, True),
    ]
