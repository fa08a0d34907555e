"""Word shingles of whole texts as 64-bit hashes, and MinHash signatures of their sets."""

from __future__ import annotations

import numpy as np

WORDS = 5
HASHES = 128
_RNG = np.random.default_rng(20240817)
BYTE_CODE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_CODE[ord("A") : ord("Z") + 1] = BYTE_CODE[ord("a") : ord("z") + 1]
BLANK = np.zeros(256, bool)
BLANK[[32, *range(9, 14)]] = True
PLACE = _RNG.integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)
FACTORS = _RNG.integers(1, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _RNG.integers(0, 1 << 32, HASHES, dtype=np.uint32)
RADIX = 0x9E3779B97F4A7C15
AT_ONCE = 2048
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _radix_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the radix and of its inverse modulo 2**64; kept and grown as needed."""
    global _powers
    if len(_powers[0]) < size:
        size = 1 << (size - 1).bit_length()
        made = []
        for base in (RADIX, pow(RADIX, -1, 1 << 64)):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            made.append(np.multiply.accumulate(row))
        _powers = tuple(made)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums and high bits behave like random ones."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A hash for each word of a text's bytes; A-Z counts as a-z, blanks and tabs to carriage returns divide words."""
    if not len(data):
        return np.zeros(0, np.uint64)
    blank = BLANK.take(data)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], blank, [True]))))
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _radix_powers(len(data))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_CODE.take(data) * powers[: len(data)], dtype=np.uint64)))
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def shingle_set(data: np.ndarray) -> np.ndarray:
    """Distinct hashes of the five-word shingles, sorted; a shorter text is one shingle, an empty one has none."""
    words = word_hashes(data)
    if not len(words):
        return words
    if len(words) < WORDS:
        return mix((words * PLACE[: len(words)]).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(words)))
    last = len(words) - WORDS + 1
    joined = words[:last] * PLACE[0]
    for i in range(1, WORDS):
        joined += words[i : last + i] * PLACE[i]
    joined = np.sort(mix(joined))
    return joined[np.concatenate(([True], joined[1:] != joined[:-1]))]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a non-empty set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), AT_ONCE):
        np.minimum(least, (values[at : at + AT_ONCE, None] * FACTORS + OFFSETS).min(axis=0), out=least)
    return least


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 times the common part of two sorted sets is at least ``percent`` times their union."""
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    common = len(a) + len(b) - len(np.union1d(a, b))
    return common > 0 and 100 * common >= percent * (len(a) + len(b) - common)
