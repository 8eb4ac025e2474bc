"""The binary Golay code of 23 bits, used as a hash that tolerates bit errors.

Every 23-bit word lies within three bits of exactly one of the 4096 codewords. Listing the
codewords within four bits of a word gives one or six of them, and two words that differ in at
most one bit always share one: the codeword nearest to either lies within four bits of the other.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH = 23
CHECK_BITS = 11
GENERATOR = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of the words modulo the generator polynomial; equal ones share error patterns."""
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        words = np.where(words >> bit & 1, words ^ (GENERATOR << (bit - CHECK_BITS)), words)
    return words


@cache
def error_patterns() -> np.ndarray:
    """For each syndrome, the patterns of up to four flipped bits that lead to it: one row of six,
    in which a lone pattern is repeated."""
    patterns = np.array([sum(1 << bit for bit in flipped)
                         for weight in range(5) for flipped in combinations(range(LENGTH), weight)])
    found = [[] for _ in range(1 << CHECK_BITS)]
    for pattern, syndrome in zip(patterns.tolist(), syndromes(patterns).tolist()):
        found[syndrome].append(pattern)
    return np.array([(row * 6)[:6] for row in found])


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Indices (0 to 4095) of the codewords within four bits of each word, six to a row."""
    return (words[:, None] ^ error_patterns()[syndromes(words)]) >> CHECK_BITS
