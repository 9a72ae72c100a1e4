"""Words of a text, and 64-bit hashes of them computed without a loop over words."""

from __future__ import annotations

import re

import numpy as np

# A word is a run of anything but space, tab, newline, vertical tab, form feed and return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD = re.compile(WORD_PATTERN)

# Texts are hashed in pieces of about this many bytes, so a very long text
# needs no more memory for intermediate arrays than a short one.
PIECE_BYTES = 1 << 20

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(2 * PIECE_BYTES + 1, _PRIME, dtype=np.uint64))
_INVERSES = np.cumprod(
    np.full(2 * PIECE_BYTES + 1, pow(int(_PRIME), -1, 1 << 64), dtype=np.uint64)
)

BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True

# Every ASCII character but letters and digits parts words.
PUNCTUATION = np.array(
    [i < 128 and not chr(i).isalnum() for i in range(256)], dtype=bool
)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole word (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str, separators: np.ndarray = BLANKS) -> np.ndarray:
    """One hash per word, in text order.

    A word's hash is the polynomial of its bytes, read off a running sum, so
    equal words have equal hashes wherever they stand.
    """
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    found = []
    start = 0
    while start < len(data):
        end = min(len(data), start + PIECE_BYTES)
        if end < len(data):
            gaps = np.flatnonzero(separators[data[start:end]])
            if len(gaps):
                end = start + int(gaps[-1]) + 1
            else:
                # One word longer than a piece: take it whole.
                rest = separators[data[end:]]
                end = end + int(np.argmax(rest)) + 1 if rest.any() else len(data)
        found.append(_hash_piece(data[start:end], separators))
        start = end
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def _hash_piece(data: np.ndarray, separators: np.ndarray) -> np.ndarray:
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if len(data) > 2 * PIECE_BYTES:
        return np.array(
            [_long_word(data[a:b]) for a, b in zip(starts, ends)], dtype=np.uint64
        )
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _INVERSES[starts])


def _long_word(word: np.ndarray) -> np.uint64:
    """The same hash for a word too long for the tables of powers."""
    total, shift = 0, 1
    for at in range(0, len(word), PIECE_BYTES):
        part = word[at : at + PIECE_BYTES].astype(np.uint64) + np.uint64(1)
        piece = int((part * _POWERS[: len(part)]).sum(dtype=np.uint64))
        total = (total + piece * shift) % (1 << 64)
        shift = shift * pow(int(_PRIME), PIECE_BYTES, 1 << 64) % (1 << 64)
    return mix(np.array([total], dtype=np.uint64) * _INVERSES[:1])[0]


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; a shorter text is one run of all its words."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = total * _PRIME + hashes[i : i + n]
    return mix(total)
