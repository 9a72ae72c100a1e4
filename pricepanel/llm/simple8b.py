"""Simple-8b coding: small integers packed into 64-bit words.

The top four bits of a word select how many values it holds and how wide each
is; the other sixty hold the values, first value lowest. A value too wide for
sixty bits follows its escape selector as a word of its own.
"""

from __future__ import annotations

import numpy as np

# Selector i packs COUNTS[i] values of WIDTHS[i] bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
ESCAPE = 15
_STEPS = bytes([*COUNTS.tolist(), *[1] * 242])


def _widest_ahead(bits: np.ndarray, n: int) -> dict[int, np.ndarray]:
    """For each packing count, the widest of that many values from every position on."""
    widest = {1: bits}
    for count in COUNTS[::-1][1:].tolist():
        half = max(c for c in widest if 2 * c >= count or c == max(widest))
        known = widest[half]
        widest[count] = np.maximum(known[: n + 60 - count], known[count - half :][: n + 60 - count])
    return widest


def encode(values: np.ndarray) -> np.ndarray:
    """Pack unsigned integers; the reader needs their number to drop the last word's padding."""
    n = len(values)
    padded = np.zeros(n + 60, dtype=np.uint64)
    padded[:n] = values
    bits = np.frexp(padded.astype(np.float64))[1].astype(np.uint8)
    selectors = np.full(n, ESCAPE, dtype=np.uint8)
    widest = _widest_ahead(bits, n)
    for selector in range(len(COUNTS) - 1, -1, -1):
        fits = widest[int(COUNTS[selector])][:n] <= np.uint8(WIDTHS[selector])
        np.copyto(selectors, np.uint8(selector), where=fits)
    jumps, at, i = selectors.tobytes().translate(_STEPS), [], 0
    while i < n:
        at.append(i)
        i += jumps[i]
    starts = np.array(at, dtype=np.int64)
    chosen = selectors[starts]
    escaped = chosen == ESCAPE
    place = np.arange(len(starts)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(starts) + int(escaped.sum()), dtype=np.uint64)
    words[place] = chosen.astype(np.uint64) << np.uint64(60)
    words[place[escaped] + 1] = padded[starts[escaped]]
    for selector in np.unique(chosen[~escaped]):
        mine = chosen == selector
        first = starts[mine]
        packed = padded[first]
        for k in range(1, COUNTS[selector]):
            packed |= padded[first + k] << np.uint64(k * WIDTHS[selector])
        words[place[mine]] |= packed
    return words


def decode(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values packed in ``words``."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words) + 1, dtype=bool)
    for i in np.flatnonzero(selectors == ESCAPE):
        if not raw[i]:
            raw[i + 1] = True
    raw = raw[:-1]
    counts = np.append(COUNTS, [0, 0])[selectors]
    counts[raw] = 1
    offsets = np.cumsum(counts) - counts
    values = np.zeros(int(counts.sum()), dtype=np.uint64)
    values[offsets[raw]] = words[raw]
    for selector in np.unique(selectors[~raw]):
        if selector == ESCAPE:
            continue
        mine = (selectors == selector) & ~raw
        packed, target = words[mine], offsets[mine]
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for k in range(COUNTS[selector]):
            values[target + k] = (packed >> np.uint64(k * WIDTHS[selector])) & mask
    return values[:n]
