"""Words of many texts at once, as numbers: tokens and their hashes by array operations."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on together up to this many bytes, which bounds the memory of a task.
CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
INVERSE = pow(BASE, -1, 1 << 64)

#: Byte by byte: letters, digits and all bytes beyond ASCII are kept, others separate words.
WORD_BYTES = np.array([b if b >= 128 or chr(b).isalnum() else 0 for b in range(256)], np.uint64)


@dataclass(frozen=True)
class Tokens:
    """Hashes of the tokens of consecutive texts, and the text that each belongs to."""

    first: int
    texts: int
    hashes: np.ndarray
    text: np.ndarray

    def runs(self, *steps: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every token with those ``steps`` tokens later, within one text, and their texts."""
        n = max(len(self.hashes) - steps[-1], 0)
        mixed = self.hashes[:n] + np.uint64(sum(steps))
        for step in steps:
            mixed = scramble(mixed * np.uint64(3) + self.hashes[step:step + n])
        inside = self.text[:n] == self.text[steps[-1]:steps[-1] + n]
        return mixed[inside], self.text[:n][inside]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all bits (the finalizer of splitmix64)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2^64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def windows(hashes: np.ndarray, length: int, up: np.ndarray, down: np.ndarray) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``length`` hashes, whatever their place, from one running sum."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:len(hashes)], dtype=np.uint64)])
    n = max(len(hashes) - length + 1, 0)
    return (sums[length:length + n] - sums[:n]) * down[:n]


def _tokens(data: np.ndarray, ends: np.ndarray, first: int, up: np.ndarray, down: np.ndarray) -> Tokens:
    """``data``: bytes of texts, one after another; ``ends``: where each text ends."""
    letters = WORD_BYTES[data]
    inside = letters > 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    begins = np.concatenate([[0], ends[:-1]])
    begins = begins[begins < len(data)]
    opens[begins] = inside[begins]
    closes = np.zeros(len(data) + 1, bool)
    closes[1:] = inside
    closes[1:-1] &= ~inside[1:] | opens[1:]
    at, to = np.flatnonzero(opens), np.flatnonzero(closes)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * up[:len(data)], dtype=np.uint64)])
    hashes = scramble((sums[to] - sums[at]) * down[at])
    return Tokens(first, len(ends), hashes, np.searchsorted(ends, at, side="right"))


def tokenized(texts: pa.Array) -> Iterator[Tokens]:
    """Tokens of ``texts`` in lower case, in chunks of consecutive texts. Null and empty texts have none.

    A token's hash is a polynomial of its bytes, taken from one running sum
    over the chunk, so no Python code runs per word.
    """
    texts = pc.utf8_lower(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int32 if pa.types.is_string(texts.type) else np.int64)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    up = down = np.zeros(0, np.uint64)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1)
        chunk = data[offsets[first]:offsets[last]]
        if len(chunk) > len(up):
            up = powers(BASE, max(len(chunk), CHUNK_BYTES))
            down = powers(INVERSE, len(up))
        yield _tokens(chunk, offsets[first + 1:last + 1] - offsets[first], first, up, down)
        first = last
