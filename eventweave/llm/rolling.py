"""Hashes of words, word shingles and byte ranges, computed for many texts at once with numpy.

Texts are laid end to end in one byte buffer. A polynomial prefix hash modulo 2**64 then gives
the hash of any byte range from two of its entries, so neither words nor windows are ever cut
out as Python objects. Equal ranges always have equal hashes; different ones collide with a
probability of about 2**-64 (shingles: 2**-48, as they are only compared within one text or
between two texts).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
CHUNK_BYTES = 1 << 19
SPACES = b" \t\n\v\f\r"

_random = np.random.RandomState(20_011)
_BYTE_VALUES = _random.randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)
_FOLDED_VALUES = _BYTE_VALUES[np.frombuffer(bytes(range(256)).lower(), np.uint8)]
_SHINGLE_FACTORS = _random.randint(1, 2**63 - 1, 64, dtype=np.int64).astype(np.uint64) | np.uint64(1)
IS_SPACE = np.isin(np.arange(256), list(SPACES))

_powers = {"size": 0, "up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for exponents below ``size`` at least."""
    if _powers["size"] < size:
        inverse = pow(BASE, -1, 2**64)
        for name, factor in (("up", BASE), ("down", inverse)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
        _powers["size"] = size
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scrambles 64-bit values, so that every bit of the result depends on every bit given."""
    x = values + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(values: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit values as numbers above 0 and up to 1."""
    return ((values >> np.uint64(11)).astype(np.float64) + 1.0) / 2.0**53


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Few rows at a time, so that few texts exist as Python objects at once."""
    return (b.slice(i, rows) for b in batches for i in range(0, b.num_rows, rows))


def chunks(texts: list[bytes] | list[str], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together hold about ``limit`` bytes or characters; a longer text comes alone."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if i > first and held + len(text) > limit:
            yield first, i
            first, held = i, 0
        held += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


class Buffer:
    """Some texts end to end, a line feed after each, with their prefix hashes."""

    def __init__(self, texts: list[bytes], fold_case: bool = False):
        self.bytes = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        lengths = np.fromiter((len(t) for t in texts), np.int64, len(texts))
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        up, self._down = powers(len(self.bytes) + 1)
        values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[self.bytes]
        self.prefix = np.zeros(len(self.bytes) + 1, np.uint64)
        np.cumsum(values * up[:len(values)], out=self.prefix[1:])

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.prefix[ends] - self.prefix[starts]) * self._down[starts]

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every word, a run of bytes without ASCII white space."""
        space = IS_SPACE[self.bytes]
        edges = np.flatnonzero(np.diff(np.concatenate(([True], space)).view(np.int8)))
        starts, ends = edges[0::2], edges[1::2]
        return starts, ends, np.searchsorted(self.ends, starts)


def shingles(buffer: Buffer, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of ``size`` words; a shorter text is one run of all its words."""
    starts, ends, owner = buffer.words()
    words = mix(buffer.hash_ranges(starts, ends))
    n_words = np.bincount(owner, minlength=len(buffer.ends))
    total = np.zeros(len(words), np.uint64)
    first = np.cumsum(n_words) - n_words
    left = (first + n_words)[owner] - np.arange(len(words))
    for k in range(size):
        reach = np.flatnonzero(left > k)
        total[reach] += words[reach + k] * _SHINGLE_FACTORS[k]
    whole = (left >= size) | ((np.arange(len(words)) == first[owner]) & (n_words[owner] < size))
    return mix(total[whole]), owner[whole]
