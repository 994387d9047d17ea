"""Fuzzy keys from the binary Golay code.

The extended code of length 24 has 4,096 words, any two at least 8 bits apart. A
23-bit segment, extended to even parity, is 0, 2 or 4 bits from its nearest code
words: one of them in the first two cases, six in the last. Two segments that
differ in up to two bits always share a nearest code word, so its number is a key
under which they meet.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the cyclic code of length 23.
GENERATOR = 0b101011100011
SEGMENT_BITS = 23


def _remainder(word: int) -> int:
    """The remainder of a 23-bit polynomial over the generator."""
    for shift in range(SEGMENT_BITS - 12, -1, -1):
        if word >> (shift + 11) & 1:
            word ^= GENERATOR << shift
    return word


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The remainder of each low and high part of a segment, and for each remainder
    and parity the error patterns that lead to nearest code words, one or six."""
    bits = np.array([_remainder(1 << i) for i in range(SEGMENT_BITS)])
    part = np.arange(1 << 12)
    low = np.zeros(1 << 12, np.int64)
    high = np.zeros(1 << 12, np.int64)
    for i in range(12):
        low ^= np.where(part >> i & 1, bits[i], 0)
        if i < 11:
            high ^= np.where(part >> i & 1, bits[i + 12], 0)
    found: dict[int, list[int]] = {}
    # The parity bit is bit 23; it doesn't take part in the remainder.
    for weight in (0, 2, 4):
        fresh: dict[int, list[int]] = {}
        for places in combinations(range(SEGMENT_BITS + 1), weight):
            rest = 0
            for i in places:
                rest ^= int(bits[i]) if i < SEGMENT_BITS else 0
            if rest not in found:
                fresh.setdefault(rest, []).append(sum(1 << i for i in places if i < SEGMENT_BITS))
        found |= fresh
    errors = np.full((1 << 11, 6), -1, np.int64)
    for rest, patterns in found.items():
        errors[rest, :len(patterns)] = patterns
    return low, high, errors


def nearest_code_words(segments: np.ndarray) -> np.ndarray:
    """For each 23-bit segment the numbers (0 to 4,095) of its nearest code words, in
    six columns; -1 fills a row that has one."""
    low, high, errors = _tables()
    rest = low[segments & 0xFFF] ^ high[segments >> 12]
    patterns = errors[rest]
    return np.where(patterns < 0, -1, (segments[:, None] ^ patterns) >> 11)
