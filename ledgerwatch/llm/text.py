"""Word boundaries and word hashes of a text column, for whole Arrow batches.

Texts stay UTF-8 bytes.  A running polynomial sum over the bytes gives the
64-bit hash of every word by one subtraction, so no Python string is made per
word.  ASCII capitals hash as small letters.  Hashes are the same on every
machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in pieces of about this many bytes, which bounds memory.
PIECE_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_FOLD = np.arange(256)
_FOLD[65:91] += 32

# True for bytes that belong to a word.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[32, *range(9, 14)]] = False
LETTER_OR_DIGIT = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUE = mix(_FOLD.astype(np.uint64) + np.uint64(1))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(n: int) -> list[np.ndarray]:
    """Powers 0..n of the base and of its inverse."""
    if len(_powers[0]) <= n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, PIECE_BYTES) + 1, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


class Words(NamedTuple):
    """Words of some texts; those of text ``i`` are ``first[i]:first[i + 1]``."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    sums: np.ndarray
    data: np.ndarray

    def prefix(self, size: int) -> np.ndarray:
        """Hash of each word's first ``size`` bytes."""
        end = np.minimum(self.start + size, self.end)
        return (self.sums[end] - self.sums[self.start]) * _powers[1][self.start]

    def row(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def pieces(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that each piece has about ``PIECE_BYTES`` of text."""
    size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(size, dtype=np.int64) // PIECE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(size)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def words(texts: pa.Array, belongs: np.ndarray = NOT_BLANK) -> Words:
    """Find and hash the words of ``texts``; NULL counts as empty."""
    texts = pc.fill_null(texts, "")
    _, offsets, raw = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(raw, np.uint8)[at[0]:at[-1]] if raw is not None else np.zeros(0, np.uint8)
    at = at - at[0]
    inside = belongs[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    power, inverse = _power(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * power[:len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))
    return Words(np.searchsorted(start, at), start, end, hashes, sums, data)


def ngrams(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the index of each run's first word.

    Runs never cross from one text into the next.
    """
    n = len(found.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    row = found.row()
    at = np.flatnonzero(row[:n] == row[size - 1:])
    total = np.full(len(at), size, np.uint64)
    for j in range(size):
        total = total * np.uint64(_BASE) + found.hash[at + j]
    return mix(total), at
