"""Exact search for the largest inner products, with a KD-tree for every shard.

The vectors are dealt into shards of bounded size.  Each gets a tree of median
splits whose nodes keep tight boxes.  A box bounds the inner product of a query
with all points inside, so a search visits the most promising leaf first and
stops where no box can reach its k-th score.  Queries go to one shard first;
the k-th score found there goes with them to all others.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.execution import frozen

SHARD, BLOCK, LEAF = 8192, 1024, 128


class BoxTree:
    """A KD-tree packed into arrays; node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    def __init__(self, points: np.ndarray):
        depth = max(0, int(np.ceil(np.log2(max(1, len(points)) / LEAF))))
        self.order, self.range = np.arange(len(points)), [(0, len(points))]
        self.inner = 2**depth - 1
        for i in range(self.inner):
            a, b = self.range[i]
            part, middle = points[self.order[a:b]], (b - a) // 2
            widest = np.argmax(part.max(0) - part.min(0))
            self.order[a:b] = self.order[a:b][np.argpartition(part[:, widest], middle)]
            self.range += [(a, a + middle), (a + middle, b)]
        self.points = points[self.order]
        self.low, self.high = (np.array([f(self.points[a:b], axis=0) for a, b in self.range]) for f in (np.min, np.max))

    def search(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray) -> list:
        """For each query the ids and scores of its ``k`` best points that score at least ``least``."""
        bound = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        names, found = ids[self.order], []
        for query, me, reach, kth in zip(queries, own, bound, least):
            best_ids, best, queue = np.zeros(0, np.int64), np.zeros(0, queries.dtype), [(-reach[0], 0)]
            while queue and -queue[0][0] >= kth:
                _, node = heapq.heappop(queue)
                if node < self.inner:
                    for child in (2 * node + 1, 2 * node + 2):
                        heapq.heappush(queue, (-reach[child], child))
                    continue
                a, b = self.range[node]
                score = self.points[a:b] @ query
                good = (score >= kth) & (names[a:b] != me)
                best_ids, best = np.append(best_ids, names[a:b][good]), np.append(best, score[good])
                first = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[first], best[first]
                if len(best) == k:
                    kth = max(kth, best[-1])
            found.append((best_ids, best))
        return found


def _packed(batches):
    """One row for each partition: its number, ids, vectors and their width."""
    parts = [b for b in batches if len(b)]
    if parts:
        rows = pa.Table.from_batches(parts).combine_chunks()
        vectors = rows["vector"].combine_chunks()
        width = int(np.max(np.array(vectors.value_lengths())))
        flat = np.zeros((len(vectors), width), np.int64)
        size = np.array(vectors.value_lengths())
        flat[np.arange(width) < size[:, None]] = np.array(vectors.flatten())
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "width": pa.array([width], pa.int32()),
            "ids": pa.array([np.array(rows["vec_id"])], pa.list_(pa.int64())),
            "vectors": pa.array([flat.ravel()], pa.list_(pa.int64()))})


def _blocks(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    count = -(-rows.count() // size)
    packed = rows.repartition(max(1, count)).mapInArrow(_packed, "part int, width int, ids array<long>, vectors array<long>")
    return frozen(packed.select(*(F.col(c).alias(f"{name}_{c}") for c in packed.columns))), max(1, count)


def _matrix(row: dict, name: str, width: int) -> np.ndarray:
    vectors = np.array(row[f"{name}_vectors"]).reshape(-1, row[f"{name}_width"])
    vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    # Floating-point products of integers are exact below 2^53, and much faster.
    return vectors.astype(float) if np.abs(vectors).max(initial=0) < 2**26 / max(1, width) ** 0.5 else vectors


def _searched(k: int):
    def run(pair: pa.Table) -> pa.Table:
        row = {c: pair[c][0].values.to_numpy() if pa.types.is_list(pair[c].type) and pair[c][0].is_valid
               else pair[c][0].as_py() for c in pair.column_names}
        width = max(row["query_width"], row["shard_width"])
        queries, points = _matrix(row, "query", width), _matrix(row, "shard", width)
        if queries.dtype != points.dtype:
            queries, points = queries.astype(np.int64), points.astype(np.int64)
        least = row["least"] if row["least"] is not None else np.full(len(queries), np.iinfo(np.int64).min)
        found = BoxTree(points).search(queries, row["query_ids"], row["shard_ids"], k, least)
        size = [len(ids) for ids, _ in found]
        kth = [int(s[-1]) if len(s) == k else np.iinfo(np.int64).min for _, s in found]
        lists = [np.repeat(row["query_ids"], size), np.concatenate([f[0] for f in found]),
                 np.concatenate([f[1] for f in found]).astype(np.int64), np.array(kth, np.int64)]
        return pa.table({"part": pa.array([row["query_part"]], pa.int32()),
                         **{c: pa.array([x], pa.list_(pa.int64())) for c, x in zip(("q", "v", "s", "least"), lists)}})
    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` largest inner products.

    Both tables have ``vec_id`` and an integer ``vector``.  Ties go to the
    smaller id, a query is no candidate for itself, and fewer candidates give
    fewer rows.  A shorter vector counts as filled up with zeros.  Repeated
    rows are candidates each; a repeated query is taken once, with its smallest
    vector.  Rows with NULL take no part.
    """
    vectors = vectors.select("vec_id", "vector").dropna()
    queries = queries.select("vec_id", "vector").dropna().groupBy("vec_id").agg(F.min("vector").alias("vector"))
    shards, n = _blocks(vectors, SHARD, "shard")
    blocks, _ = _blocks(queries, BLOCK, "query")
    schema = "part int, q array<long>, v array<long>, s array<long>, least array<long>"
    pairs = blocks.withColumn("least", F.lit(None).cast("array<long>")).withColumn("shard_part", F.col("query_part") % n)
    first = frozen(pairs.join(shards, "shard_part").groupBy("query_part", "shard_part").applyInArrow(_searched(k), schema))
    others = F.filter(F.sequence(F.lit(0), F.lit(n - 1)), lambda s: s != F.col("query_part") % n)
    pairs = (blocks.join(first.select(F.col("part").alias("query_part"), "least"), "query_part", "left")
             .withColumn("shard_part", F.explode(others)))
    rest = pairs.join(shards, "shard_part").groupBy("query_part", "shard_part").applyInArrow(_searched(k), schema)
    found = first.union(rest).select(F.explode(F.arrays_zip("q", "v", "s")).alias("x")).select(
        F.col("x.q").alias("query_id"), F.col("x.v").alias("vec_id"), F.col("x.s").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and the 64-fold components, rounded down; unusable vectors are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.filter(usable & (F.size("embedding") > 0)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
