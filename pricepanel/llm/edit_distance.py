"""Edit similarity of two word sequences by banded alignment between common anchors."""

from __future__ import annotations

import numpy as np

from pricepanel.llm.words import shingles

ANCHOR_WORDS = 5
# Texts with more edits than this are aligned row by row.
FEW_EDITS = 8


def edit_distance(a: list[int], b: list[int], most: int) -> int:
    """Words to insert, delete or replace to turn ``a`` into ``b``; ``most + 1`` if more are needed.

    Walks the diagonals near the main one first, and on each keeps the furthest
    point reached, so the work for a few edits grows with the edits alone.
    """
    n, m = len(a), len(b)
    if abs(n - m) > most:
        return most + 1
    reached: dict[int, int] = {}
    for edits in range(min(most, FEW_EDITS) + 1):
        now = {}
        for diagonal in range(-edits, edits + 1):
            x = max(
                reached.get(diagonal, -1) + 1,
                reached.get(diagonal - 1, -2) + 1,
                reached.get(diagonal + 1, -1),
            ) if edits else 0
            x = min(x, n, m + diagonal)
            y = x - diagonal
            if x < 0 or y < 0:
                continue
            while x < n and y < m and a[x] == b[y]:
                x += 1
                y += 1
            now[diagonal] = x
            if x == n and y == m:
                return edits
        reached = now
    return most + 1 if most <= FEW_EDITS else min(_distance_by_rows(a, b), most + 1)


def _distance_by_rows(a: list[int], b: list[int]) -> int:
    """The edit distance by Myers' method: the bits of two integers hold a row's steps up and down."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full, last = (1 << len(a)) - 1, 1 << len(a) >> 1
    up, down, distance = full, 0, len(a)
    for word in b:
        equal = places.get(word, 0)
        across = (((equal & up) + up) ^ up) | equal
        more = down | (full & ~(across | up))
        less = up & across
        distance += bool(more & last) - bool(less & last)
        more, less, steep = more << 1 | 1, less << 1, equal | down
        up, down = full & (less | ~(steep | more)), full & more & steep
    return distance if a else len(b)


def anchors(a: np.ndarray, b: np.ndarray, band: int) -> list[tuple[int, int]]:
    """Word runs that occur once in each text, near one diagonal, in the order of both."""
    runs_a, runs_b = shingles(a, ANCHOR_WORDS), shingles(b, ANCHOR_WORDS)
    once_a, at_a, times_a = np.unique(runs_a, return_index=True, return_counts=True)
    once_b, at_b, times_b = np.unique(runs_b, return_index=True, return_counts=True)
    _, i, j = np.intersect1d(
        once_a[times_a == 1], once_b[times_b == 1], assume_unique=True, return_indices=True
    )
    x, y = at_a[times_a == 1][i], at_b[times_b == 1][j]
    near = np.abs(x - y) <= band
    x, y = x[near], y[near]
    order = np.argsort(x)
    x, y = x[order], y[order]
    if not len(x):
        return []
    # Drop runs that cross another one.
    before = np.maximum.accumulate(np.append(-1, y[:-1]))
    after = np.minimum.accumulate(np.append(y[1:], len(b))[::-1])[::-1]
    straight = (y > before) & (y < after)
    return list(zip(x[straight].tolist(), y[straight].tolist()))


def edit_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """One minus edits over the longer length; 0.0 if below ``least``.

    Anchors cut the texts into short stretches that are aligned one by one, so
    long texts cost little more than their length. The edits counted are those
    of an actual alignment: the similarity is never overstated.
    """
    longer = max(len(a), len(b))
    if not longer:
        return 1.0
    most = int((1 - least) * longer + 1e-9)
    if abs(len(a) - len(b)) > most or _surely_apart(a, b, most):
        return 0.0
    list_a, list_b = a.tolist(), b.tolist()
    edits, x, y = 0, 0, 0
    for next_x, next_y in [*anchors(a, b, most), (len(a), len(b))]:
        if next_x - x == next_y - y and list_a[x:next_x] == list_b[y:next_y]:
            x, y = next_x, next_y
            continue
        edits += edit_distance(list_a[x:next_x], list_b[y:next_y], most - edits)
        if edits > most:
            return 0.0
        x, y = next_x, next_y
    return 1 - edits / longer


def _surely_apart(a: np.ndarray, b: np.ndarray, most: int) -> bool:
    """Whether more than ``most`` words of one text have no partner anywhere in the other."""
    words, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    more = np.bincount(places[: len(a)], minlength=len(words)) - np.bincount(
        places[len(a) :], minlength=len(words)
    )
    return max(more[more > 0].sum(), -more[more < 0].sum()) > most
