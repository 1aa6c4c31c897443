"""Fuzzy keys from the binary Golay code: fingerprints within Hamming distance 3 always share a key.

The (23, 12) code is perfect: every 23-bit word lies within three bits of exactly one codeword. That
codeword is within four bits of any word one bit away, and a word has one or six codewords within
four bits. Their 12-bit indices are therefore keys that tolerate one bit error in a segment.

Each fingerprint is split into three segments. Three bit errors either leave one segment intact and
another with at most one error, or affect each segment once and leave half of each intact. Every key
concatenates a codeword index with these intact bits. Keys are therefore about 33 bits wide, so
unrelated fingerprints rarely collide, even among billions.
"""

from functools import cache
from itertools import combinations, permutations, product

import numpy as np

MAX_DISTANCE = 3
WORD_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
# The (bit offset, width) of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
HALF_BITS = 11
MAX_CODEWORDS = 6


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial. Codewords have syndrome zero."""
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


@cache
def _build_error_patterns() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of up to four bits, padded with -1."""
    bit_positions = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in bit_positions])
    table = np.full((1 << CHECK_BITS, MAX_CODEWORDS), -1)
    counts = [0] * (1 << CHECK_BITS)
    for pattern, syndrome in zip(patterns, _compute_syndromes(patterns)):
        table[syndrome, counts[syndrome]] = pattern
        counts[syndrome] += 1
    return table


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (word indices, codeword indices) for all codewords within Hamming distance 4 of each word."""
    errors = _build_error_patterns()[_compute_syndromes(words)]
    rows, columns = np.nonzero(errors >= 0)
    return rows, (words[rows] ^ errors[rows, columns]) >> CHECK_BITS


def compute_fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (fingerprint indices, keys), with 10 to 60 keys per 64-bit fingerprint."""
    segments = [fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS]
    codewords = [find_nearby_codewords(segment) for segment in segments]
    halves = [np.divmod(segment, 1 << HALF_BITS) for segment in segments[1:]]
    cases = [
        (codewords[fuzzy], segments[intact])
        for fuzzy, intact in permutations(range(3), 2)
    ]
    cases += [
        (codewords[0], second << HALF_BITS | third)
        for second, third in product(*halves)
    ]
    keys = [
        (case << WORD_BITS | intact[rows]) << INDEX_BITS | indices
        for case, ((rows, indices), intact) in enumerate(cases)
    ]
    return np.concatenate([rows for (rows, _), _ in cases]), np.concatenate(keys)
