"""Keys that 64-bit fingerprints share when at most four of their bits differ.

The extended binary Golay code has 4096 codewords of 24 bits, at least 8 bits
apart. A word of odd weight lies within 3 bits of exactly one codeword; a word
of even weight lies within 2 bits of one or 4 bits away from six. If two words
differ in one bit, the codeword near the odd one is among those of the even one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
BLOCKS = 5


def _check_bits(message: int) -> int:
    """The 11 remainder bits and the parity bit that follow a 12-bit message."""
    rest = message << 11
    for bit in range(22, 10, -1):
        if rest >> bit & 1:
            rest ^= GENERATOR << (bit - 11)
    return rest << 1 | (message.bit_count() + rest.bit_count()) & 1


def decoding_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Check bits by message, and by syndrome the lightest error patterns and their number."""
    checks = np.array([_check_bits(m) for m in range(4096)], dtype=np.uint32)
    patterns, counts = np.zeros((4096, 6), np.uint32), np.zeros(4096, np.int64)
    weight = np.full(4096, 9)
    for w in range(5):
        for bits in combinations(range(24), w):
            error = sum(1 << b for b in bits)
            syndrome = int(checks[error >> 12]) ^ error & 0xFFF
            if weight[syndrome] >= w:
                weight[syndrome] = w
                patterns[syndrome, counts[syndrome]] = error
                counts[syndrome] += 1
    return checks, patterns, counts


def _codewords(segment: np.ndarray, tables) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the codewords nearest to each word (up to six), and which places hold one."""
    checks, patterns, counts = tables
    word = segment.astype(np.uint32)
    syndrome = checks[word >> 12] ^ (word & 0xFFF)
    near = (word[:, None] ^ patterns[syndrome]) >> 12
    return near.astype(np.uint64), np.arange(6) < counts[syndrome][:, None]


def shared_keys(fingerprints: np.ndarray, tables) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint (rows) and which places hold one.

    The two lowest bits of a key are its side. Two fingerprints at 4 or fewer
    differing bits share a key without regard to its side, and there are either
    both on side 2 or on sides 0 and 1. Over three segments the errors fall in
    one of two ways:

    * a segment has none: it is equal, and of the other bits, cut in five
      blocks, one block is equal too;
    * every segment has one: then two segments have exactly one, so both share
      a codeword index and change their parity: the side is the first one's
      parity, and whether the two parities agree stays the same.
    """
    fingerprints = fingerprints.astype(np.uint64)
    part = [fingerprints >> np.uint64(at) & np.uint64((1 << n) - 1) for at, n in SEGMENTS]
    near = [_codewords(p, tables) for p in part]
    parity = [np.bitwise_count(p).astype(np.uint64) & np.uint64(1) for p in part]
    keys, held = [], []
    for i, j, k in ((0, 1, 2), (1, 2, 0), (2, 0, 1)):
        rest = part[j] << np.uint64(SEGMENTS[k][1]) | part[k]
        length = SEGMENTS[j][1] + SEGMENTS[k][1]
        cuts = [length * b // BLOCKS for b in range(BLOCKS + 1)]
        for b in range(BLOCKS):
            block = rest >> np.uint64(cuts[b]) & np.uint64((1 << cuts[b + 1] - cuts[b]) - 1)
            tag = np.uint64(i * 8 + b)
            keys.append(((part[i] << np.uint64(9) | block) << np.uint64(7) | tag << np.uint64(2) | np.uint64(2))[:, None])
            held.append(np.ones((len(block), 1), bool))
        (a, has_a), (b, has_b) = near[i], near[j]
        pair = (a[:, :, None] << np.uint64(12) | b[:, None, :]).reshape(len(a), 36)
        keys.append((pair << np.uint64(1) | (parity[i] ^ parity[j])[:, None]) << np.uint64(7)
                    | np.uint64((i * 8 + BLOCKS) << 2) | parity[i][:, None])
        held.append((has_a[:, :, None] & has_b[:, None, :]).reshape(len(a), 36))
    return np.hstack(keys).astype(np.int64), np.hstack(held)
