"""Words of many texts at once, as numpy arrays over Arrow's UTF-8 buffers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE_BYTES = b"\x20\x09\x0a\x0b\x0c\x0d"
CHUNK_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that its powers have inverses modulo 2**64


def byte_values(fold_case: bool) -> np.ndarray:
    """A random-looking 64-bit value for each byte; with ``fold_case`` A-Z count as a-z."""
    values = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Texts(NamedTuple):
    """Texts laid end to end: their bytes and where each begins (one more entry for the end)."""

    data: np.ndarray
    starts: np.ndarray

    def counts(self, marked: np.ndarray) -> np.ndarray:
        """Number of marked bytes in each text."""
        return np.diff(np.concatenate([[0], np.cumsum(marked)])[self.starts])


class Words(NamedTuple):
    """Words of several texts: hash, first byte and end in the chunk, and where
    each text's words begin (one more entry for the end)."""

    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    starts: np.ndarray


def chunks(column: pa.Array) -> Iterator[Texts]:
    """The column's texts in order, about a megabyte at a time; a longer text is a chunk of its own."""
    offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1 + column.offset)[column.offset :]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        yield Texts(data[offsets[at] : offsets[to]], (offsets[at : to + 1] - offsets[at]).astype(np.int64))
        at = to


class WordHasher:
    """Hashes the words of a chunk: runs of anything but ``separators``, ASCII white space by default.

    A word's hash comes from differences of one running sum over the chunk, so
    no word is handled by itself.
    """

    def __init__(self, fold_case: bool = False, separators: bytes = SPACE_BYTES):
        self.values = byte_values(fold_case)
        self.space = np.zeros(256, bool)
        self.space[list(separators)] = True
        self.up = self.down = np.zeros(0, np.uint64)

    def __call__(self, texts: Texts) -> Words:
        n = len(texts.data)
        if len(self.up) <= n:
            self.up = powers(BASE, n + 1)
            self.down = powers(np.uint64(pow(int(BASE), -1, 2**64)), n + 1)
        inside = np.zeros(n + 2, bool)
        np.logical_not(self.space[texts.data], out=inside[1:-1])
        first = inside[1:] & ~inside[:-1]
        last = ~inside[1:] & inside[:-1]
        edges = texts.starts[1:-1]
        cut = edges[inside[edges] & inside[edges + 1]]  # a word never runs on into the next text
        first[cut] = last[cut] = True
        begin, end = np.flatnonzero(first), np.flatnonzero(last)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[texts.data] * self.up[:n], out=sums[1:])
        self.sums = sums
        return Words(self.between(begin, end), begin, end, np.searchsorted(begin, texts.starts))

    def between(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of stretches of the chunk hashed last, equal for equal bytes."""
        raw = (self.sums[end] - self.sums[begin]) * self.down[begin]
        return mixed(raw + (end - begin).astype(np.uint64))


def sums_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the rows of ``values`` that belong to each text; 0 where it has none."""
    zero = np.zeros((1, *values.shape[1:]), np.float64)
    return np.diff(np.concatenate([zero, np.cumsum(values, 0, np.float64)])[starts], axis=0)
