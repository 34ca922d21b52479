"""Latent-semantic vectors of texts: weighted term counts on a few singular directions.

Terms are words and word shapes (capitals, trailing symbols, a word repeated
at once), hashed into ``TERMS`` columns.  The directions are fitted on labelled
texts (``fit``) or on a whole corpus (``fit_corpus``); every text is then placed
among them from its whole content.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.text import LETTER_OR_DIGIT, mix, pieces, words

TERMS = 4096
_SHAPES = 1024
DIRECTIONS = 48
# Texts whose term counts are held at a time.
_TOGETHER = 512


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count of every term in every text, and the number of words in each text."""
    found = words(texts)
    n, row = len(texts), found.row()
    first, last = found.data[found.start], found.data[found.end - 1]
    second = found.data[np.minimum(found.start + 1, found.end - 1)]
    before_last = found.data[np.maximum(found.end - 2, found.start)]
    symbol = lambda b: np.where(LETTER_OR_DIGIT[b], 0, b).astype(np.uint64)
    capital = lambda b: ((b >= 65) & (b <= 90)).astype(np.uint64)
    again = np.zeros(len(row), np.uint64)
    again[1:] = (found.hash[1:] == found.hash[:-1]) & (row[1:] == row[:-1])
    shape = mix(symbol(last) + symbol(before_last) * 256 + capital(first) * 65536 + capital(second) * 131072
                + again * 262144)
    ids = np.concatenate([found.hash % np.uint64(TERMS - _SHAPES), TERMS - _SHAPES + shape % np.uint64(_SHAPES)])
    counts = np.bincount(np.tile(row, 2) * TERMS + ids.astype(np.int64), minlength=n * TERMS)
    return counts.reshape(n, TERMS), np.diff(found.first)


def _weights(texts: int, with_term: np.ndarray) -> np.ndarray:
    return np.log((1 + texts) / (1 + with_term)).astype(np.float32) + 0.1


def _scaled(counts: np.ndarray, weight: np.ndarray) -> np.ndarray:
    scaled = np.log1p(counts).astype(np.float32) * weight
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-9)


class Space(NamedTuple):
    """Term weights and the directions that texts are projected on."""

    weight: np.ndarray
    basis: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of texts; a text without words gets the zero vector."""
        placed = _scaled(counts, self.weight) @ self.basis
        return placed / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-9)


def fit(counts: np.ndarray) -> Space:
    """Fit term weights and directions on the term counts of a sample of texts."""
    weight = _weights(len(counts), (counts > 0).sum(0))
    scaled = _scaled(counts, weight)
    basis = np.random.default_rng(7).standard_normal((TERMS, DIRECTIONS + 8)).astype(np.float32)
    for _ in range(5):  # subspace iteration
        basis, _ = np.linalg.qr(scaled.T @ (scaled @ basis))
    _, _, turn = np.linalg.svd(scaled @ basis, full_matrices=False)
    return Space(weight, (basis @ turn.T)[:, :DIRECTIONS].copy())


def blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece has bounded text and few rows, as a row of term counts is long."""
    for piece in pieces(batch):
        for i in range(0, len(piece), _TOGETHER):
            yield piece.slice(i, _TOGETHER)


def _texts_with_term(batches):
    """For each term the number of texts that have it; term -1 counts all texts with words."""
    total = np.zeros(TERMS + 1, np.int64)
    for batch in batches:
        for piece in blocks(batch):
            counts, size = term_counts(piece["text"])
            total += np.append((counts > 0).sum(0), (size > 0).sum())
    term = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.where(term == TERMS, -1, term), pa.int32()), pa.array(total[term])],
                                     ["term", "n"])


def _turned(weight: np.ndarray, basis: np.ndarray):
    """Multiply the basis by the products of all terms, summed over texts, without forming these products."""
    def run(batches):
        total = np.zeros(basis.shape)
        for batch in batches:
            for piece in blocks(batch):
                scaled = _scaled(term_counts(piece["text"])[0], weight)
                total += scaled.T @ (scaled @ basis)
        # Multiples of one small unit add up to the same total in any order.
        parts = (np.rint(total * 2**20) / 2**20).astype(np.float32).reshape(-1, 256, basis.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
                                         ["part", "sums"])
    return run


def _added(batches):
    """One row for each part of the basis, with its sums over all tasks."""
    total = {}
    for batch in batches:
        for part, sums in zip(*(column.to_pylist() for column in batch.columns)):
            total[part] = total.get(part, 0) + np.frombuffer(sums, np.float32).astype(float)
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())],
                                     ["part", "sums"])


def fit_corpus(docs: DataFrame, directions: int = DIRECTIONS, rounds: int = 3) -> Space | None:
    """Fit term weights and directions on all texts of ``docs``; None if there are no words.

    Each round reads all texts and turns a small basis towards their leading
    directions.  Only the basis is gathered, whose size does not depend on the corpus.
    """
    texts = docs.select("text").filter("text IS NOT NULL")
    found = texts.mapInArrow(_texts_with_term, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    if not found.num_rows:
        return None
    with_term = np.zeros(TERMS + 1, np.int64)
    with_term[np.array(found["term"])] = np.array(found["n"])  # -1 is the last place
    weight = _weights(with_term[-1], with_term[:-1])
    basis, _ = np.linalg.qr(np.random.default_rng(7).standard_normal((TERMS, directions + 8)))
    for _ in range(rounds):  # subspace iteration
        rows = (texts.mapInArrow(_turned(weight, basis.astype(np.float32)), "part int, sums binary").repartition("part")
                .mapInArrow(_added, "part int, sums binary").toArrow().sort_by("part"))
        turned = np.frombuffer(b"".join(rows["sums"].to_pylist())).reshape(basis.shape)
        _, turn = np.linalg.eigh(basis.T @ turned)  # the basis is still orthonormal here
        basis, _ = np.linalg.qr(turned @ turn[:, ::-1])
    return Space(weight, basis[:, :directions].astype(np.float32))


def sample_counts(docs: DataFrame, columns: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Term counts of a bounded sample of texts, and the given integer columns beside them."""
    def run(batches):
        for batch in batches:
            for piece in blocks(batch):
                counts, _ = term_counts(piece["text"])
                row, term = np.nonzero(counts)
                ends = np.searchsorted(row, np.arange(len(piece) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, x.astype(np.int32)) for x in (term, counts[row, term])]
                yield pa.RecordBatch.from_arrays([*lists, *(piece[c] for c in columns)], ["term", "n", *columns])

    schema = "term array<int>, n array<int>" + "".join(f", {c} int" for c in columns)
    found = docs.select("text", *(F.col(c).cast("int") for c in columns)).mapInArrow(run, schema).toArrow()
    counts = np.zeros((found.num_rows, TERMS), np.uint16)
    row = np.repeat(np.arange(found.num_rows), np.array(found["term"].combine_chunks().value_lengths()))
    counts[row, np.array(found["term"].combine_chunks().flatten())] = np.minimum(
        np.array(found["n"].combine_chunks().flatten()), 65535)
    return counts, [np.array(found[c]) for c in columns]
