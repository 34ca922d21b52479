"""Ranked lexical search: the documents that score best for each of many texts.

A document is a vector of term impacts and a query one of term weights; the
score is their product.  Documents are ordered by the length of their vectors
and cut into buckets.  By the Cauchy-Schwarz inequality no product exceeds the
product of both lengths, so a bucket whose longest vector is too short for a
query is skipped along with all later ones.  Within a bucket the heaviest terms
of the query are multiplied out, and the inequality bounds the rest.  What may
still be among the best is scored exactly, in integers.

Every task keeps the best of its own documents; these are ranked in the end.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.text import LETTER_OR_DIGIT, pieces, words
from ledgerwatch.operators.execution import frozen
from ledgerwatch.operators.order import with_positions

BEST = 10
# Queries that are searched for together, documents in a bucket, and terms of a query that are multiplied out first.
TOGETHER, BUCKET, HEAVY = 1000, 256, 8
# Term impacts of the documents that a task orders at a time.
HELD = 2_000_000


class Queries(NamedTuple):
    """Some queries: their ids, the hashes of all their terms, and which query has which term."""

    ids: list
    terms: np.ndarray
    has: np.ndarray


def _queries(rows: pa.Table) -> Queries:
    texts = rows["text"].combine_chunks()
    found = words(texts, LETTER_OR_DIGIT)
    terms = np.unique(found.hash)
    has = np.zeros((len(texts), len(terms)), bool)
    has[found.row(), np.searchsorted(terms, found.hash)] = True
    return Queries(rows["item_id"].to_pylist(), terms, has)


def _frequencies(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, term and occurrences for every text that has one of ``terms``, and the length of each text."""
    found = words(texts, LETTER_OR_DIGIT)
    at = np.minimum(np.searchsorted(terms, found.hash), max(len(terms) - 1, 0))
    hit = terms[at] == found.hash if len(terms) else np.zeros(len(at), bool)
    both, n = np.unique(found.row()[hit] * max(len(terms), 1) + at[hit], return_counts=True)
    return both // max(len(terms), 1), both % max(len(terms), 1), n, np.diff(found.first)


def _statistics(terms: np.ndarray) -> Callable:
    """Documents with each term; term -1 counts all documents with terms, and -2 all terms in them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for piece in pieces(batch):
                _, term, _, length = _frequencies(piece["text"], terms)
                total[:len(terms)] += np.bincount(term, minlength=len(terms))
                total[-2:] += length.sum(), (length > 0).sum()
        place = np.append(np.arange(len(terms)), [-2, -1])
        yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array(total)], ["term", "n"])
    return run


def term_weights(documents: int, with_term: np.ndarray) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in with_term.tolist()], np.int64)


def impacts(tf: np.ndarray, length: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What one term adds to a document's score for each unit of its weight."""
    size = 100 - 90 + 90 * length * documents // max(terms, 1)
    return 1_000_000_000 * tf // (1000 * tf + 8 * size)


class Best:
    """The ``most`` best documents of every query so far; equal scores go to the smaller id."""

    def __init__(self, queries: int, most: int):
        self.most, self.rows = most, [[] for _ in range(queries)]
        self.least = np.ones(queries, np.int64)  # a score that counts must reach this

    def add(self, query: int, scores: np.ndarray, ids: list) -> None:
        found = self.rows[query] + [(-s, i is None, i) for s, i in zip(scores.tolist(), ids)]
        self.rows[query] = found = sorted(found)[:self.most]
        if len(found) == self.most:
            self.least[query] = -found[-1][0]


def search(weights: np.ndarray, ids: np.ndarray, text: np.ndarray, term: np.ndarray, impact: np.ndarray, best: Best) -> None:
    """Add to ``best`` what it needs of documents whose impacts are given as triples, ordered by document."""
    length = np.sqrt(np.bincount(text, impact.astype(float) ** 2, len(ids)))
    order = np.argsort(-length, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    order_of = np.argsort(place[text], kind="stable")
    text, term, impact = place[text][order_of], term[order_of], impact[order_of]
    size = np.sqrt((weights.astype(float) ** 2).sum(1))
    heavy = np.argsort(-weights, axis=1, kind="stable")[:, :HEAVY]
    rest = np.sqrt(np.maximum(size**2 - (np.take_along_axis(weights, heavy, 1).astype(float) ** 2).sum(1), 0))
    slack = 1 + 1e-9  # far above the rounding errors of the bounds
    for first in range(0, int((length > 0).sum()), BUCKET):
        rows = order[first:first + BUCKET]
        alive = np.flatnonzero((size * length[rows[0]] * slack >= best.least) & (size > 0))
        if not len(alive):
            break
        a, b = np.searchsorted(text, [first, first + len(rows)])
        dense = np.zeros((len(rows), weights.shape[1]), np.int64)
        dense[text[a:b] - first, term[a:b]] = impact[a:b]
        for query in alive.tolist():
            columns = dense[:, heavy[query]]
            left = np.sqrt(np.maximum(length[rows] ** 2 - (columns.astype(float) ** 2).sum(1), 0))
            bound = columns @ weights[query, heavy[query]] + rest[query] * left
            may = np.flatnonzero(bound * slack + 1 >= best.least[query])
            used = np.flatnonzero(weights[query])
            scores = dense[np.ix_(may, used)] @ weights[query, used]
            good = scores >= best.least[query]
            if good.any():
                best.add(query, scores[good], ids[rows[may[good]]].tolist())


def _searched(queries: Queries, weights: np.ndarray, documents: int, terms: int, most: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, held, count = Best(len(queries.ids), most), [], 0

        def flush():
            ids, lengths = np.concatenate([h[0] for h in held]), [len(h[0]) for h in held]
            text = np.concatenate([h[1] + before for h, before in zip(held, np.cumsum([0, *lengths]))])
            search(weights, ids, text, *(np.concatenate([h[i] for h in held]) for i in (2, 3)), best)

        for batch in batches:
            for piece in pieces(batch):
                text, term, tf, length = _frequencies(piece["text"], queries.terms)
                held.append((np.array(piece["doc_id"].to_pylist(), object), text, term, impacts(tf, length[text], documents, terms)))
                count += len(text) + len(piece)
                if count > HELD:
                    flush()
                    held, count = [], 0
        if held:
            flush()
        rows = [(query, i, -s) for query, found in enumerate(best.rows) for s, _, i in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(3)], ["query", "doc_id", "score"])
    return run


def best_documents(docs: DataFrame, items: DataFrame, most: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``most`` best documents for the text of each item.

    Terms are runs of letters and digits; only A to Z are lower-cased.  A
    document's score adds up over the different terms of the item; rare terms
    weigh more, and repeated ones less each time.  Items and documents without
    text have no terms and are not listed.  A row counts each time it is
    repeated, and rows without id come last among equals.
    """
    spark, texts = docs.sparkSession, docs.select("doc_id", "text")
    numbered = frozen(with_positions(items.select("item_id", "text"), [F.col("item_id"), F.col("text")]))
    found = spark.createDataFrame([], "item_id long, position long, doc_id long, score long")
    for first in range(0, numbered.count(), TOGETHER):
        block = numbered.filter(F.col("position").between(first + 1, first + TOGETHER)).orderBy("position")
        queries = _queries(block.toArrow())
        sums = {r["term"]: r["n"] for r in texts.mapInArrow(_statistics(queries.terms), "term int, n long")
                .groupBy("term").agg(F.sum("n").alias("n")).collect()}
        documents, terms = sums.get(-1, 0), sums.get(-2, 0)
        weights = queries.has * term_weights(documents, np.array([sums.get(i, 0) for i in range(len(queries.terms))], np.int64))
        best = texts.mapInArrow(_searched(queries, weights, documents, terms, most), "query long, doc_id long, score long")
        items_of = block.select("item_id", "position")
        found = found.unionByName(best.withColumn("position", F.col("query") + first + 1).join(F.broadcast(items_of), "position")
                                  .select("item_id", "position", "doc_id", "score"))
    rank = F.row_number().over(Window.partitionBy("position").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).filter(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
