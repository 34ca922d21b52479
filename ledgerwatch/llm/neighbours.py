"""Near copies among embeddings, found with navigable small-world graphs.

Vectors with the same label are dealt into shards of bounded size.  Each shard
gets a hierarchical graph: every vector is joined to near ones in different
directions, and sparser layers above lead a search to the right region.  All
vectors of a label are searched for in all of its shards.  A search keeps a
beam of the best vectors so far; beams are widened until an audit against brute
force misses nothing.  Where a whole beam is near, the query is compared with
the whole shard instead.  Candidates are verified by their exact cosine, and
links are united into components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.components import components
from ledgerwatch.operators.execution import frozen

SHARD, DEGREE, BEAM, AUDITED = 8192, 16, 48, 64


class Graph:
    """A hierarchical navigable small-world graph over unit vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, n = vectors, len(vectors)
        order = np.random.default_rng(11).permutation(n)
        sizes = [n]
        while sizes[-1] > 64:
            sizes.append(sizes[-1] // 16)
        self.layers: list[np.ndarray] = []
        self.entry = order[:1]
        for size in reversed(sizes):
            near = np.full((n, 2 * DEGREE), -1)
            self.layers.append(near)
            done = 1
            while done < size:
                new = order[done:min(size, 2 * done, done + 256)]
                self._insert(near, new)
                done += len(new)

    def _diverse(self, around: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
        """Of each row's candidates the nearest that are not nearer to one already taken."""
        around, ids = around[:, None], np.where(ids == around[:, None], -1, ids)
        near = np.where(ids >= 0, np.einsum("bmd,bkd->bm", self.vectors[ids], self.vectors[around]), -9)
        order = np.argsort(-near, axis=1)
        ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
        between = np.einsum("bid,bjd->bij", self.vectors[ids], self.vectors[ids])
        taken = np.zeros(ids.shape, bool)
        for j in range(ids.shape[1]):
            hidden = (taken[:, :j] & (between[:, j, :j] > near[:, j, None])).any(1)
            taken[:, j] = (ids[:, j] >= 0) & ~hidden & (taken.sum(1) < most)
        first = np.argsort(~taken, axis=1, kind="stable")[:, :most]
        return np.take_along_axis(ids, first, 1)  # places left over go to the nearest of the others

    def _insert(self, near: np.ndarray, new: np.ndarray) -> None:
        found, _ = self.search(self.vectors[new], BEAM)
        # Vectors of one batch do not find each other in the graph yet.
        inside = self.vectors[new] @ self.vectors[new].T
        np.fill_diagonal(inside, -9)
        found = np.concatenate([found, new[np.argsort(-inside, axis=1)[:, :8]]], 1)
        links = self._diverse(new, found, DEGREE)
        near[new, :DEGREE] = links
        source, target = np.repeat(new, DEGREE)[links.ravel() >= 0], links[links >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        back, first, count = np.unique(target, return_index=True, return_counts=True)
        for i in range(0, len(back), 64):
            some = slice(i, i + 64)
            more = np.full((len(back[some]), count[some].max()), -1)
            for row, (a, c) in enumerate(zip(first[some], count[some])):
                more[row, :c] = source[a:a + c]
            kept = self._diverse(back[some], np.concatenate([near[back[some]], more], 1), 2 * DEGREE)
            near[back[some]] = -1
            near[back[some], :kept.shape[1]] = kept

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of about the ``beam`` nearest vectors of each query."""
        at = np.repeat(self.entry[None], len(queries), 0)
        for near in self.layers:
            ids, score = self._beam(queries, at, near, beam if near is self.layers[-1] else 8)
            at = ids[:, :1]
        return ids, score

    def _beam(self, queries, start, near, width):
        rows = np.arange(len(queries))[:, None]
        ids = np.full((len(queries), width), -1)
        score = np.full(ids.shape, -9.0, np.float32)
        opened = np.ones(ids.shape, bool)
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)
        ids[:, :1], opened[:, 0] = start, False
        score[:, 0] = (self.vectors[start[:, 0]] * queries).sum(1)
        seen[rows, start], seen[:, -1] = True, True
        while not opened.all():
            step = np.argsort(np.where(opened, 9, -score), axis=1)[:, :4]  # the best that are not yet opened
            chosen = np.where(np.take_along_axis(opened, step, 1), -1, np.take_along_axis(ids, step, 1))
            np.put_along_axis(opened, step, True, 1)
            busy = np.flatnonzero((chosen >= 0).any(1))
            next_ids = np.where(chosen[busy, :, None] >= 0, near[chosen[busy]], -1).reshape(len(busy), -1)
            next_ids = np.sort(next_ids, axis=1)
            next_ids[:, 1:][next_ids[:, 1:] == next_ids[:, :-1]] = -1
            next_ids[seen[busy[:, None], next_ids]] = -1
            seen[busy[:, None], next_ids] = True
            close = np.einsum("bmd,bd->bm", self.vectors[next_ids], queries[busy])
            all_ids = np.concatenate([ids[busy], next_ids], 1)
            all_scores = np.concatenate([score[busy], np.where(next_ids >= 0, close, -9)], 1)
            all_opened = np.concatenate([opened[busy], next_ids < 0], 1)
            best = np.argsort(-all_scores, axis=1)[:, :width]
            for into, values in ((ids, all_ids), (score, all_scores), (opened, all_opened)):
                into[busy] = np.take_along_axis(values, best, 1)
        return ids, score


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that links within one task reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


class Links:
    """Links between queries and points: how many each has, and the smallest node that they reach.

    Nodes are the queries, then the points; if both are the ``same`` vectors, they are counted once.
    """

    def __init__(self, queries: np.ndarray, points: np.ndarray, least: float, same: bool, copies: np.ndarray, other_copies: np.ndarray):
        self.queries, self.points, self.least, self.same = queries, points, least, same
        self.copies, self.other_copies = copies, other_copies
        self.shift = 0 if same else len(queries)
        self.root = np.arange(self.shift + len(points))
        self.links, self.exact = np.zeros(len(self.root), np.int64), np.zeros(len(queries), bool)
        self.mirrored: list[np.ndarray] = []

    def _join(self, q: np.ndarray, p: np.ndarray) -> None:
        every = np.arange(len(self.root))
        self.root = _roots(len(every), np.concatenate([q, every]), np.concatenate([p + self.shift, self.root]))

    def compare(self, rows: np.ndarray) -> np.ndarray:
        """Compare some queries with all points, as one matrix product; returns their numbers of near points."""
        self.exact[rows] = True
        near = self.queries[rows] @ self.points.T >= self.least
        count = near.sum(1)
        if self.same:
            near[np.arange(len(rows)), rows] = False
        at, p = np.nonzero(near)
        q = rows[at]
        self.links[:len(self.queries)] += np.bincount(q, self.other_copies[p], len(self.queries)).astype(np.int64)
        if self.same:  # the other side may not see this link
            self.mirrored.append(np.stack([p, q])[:, ~self.exact[p]])
        else:
            self.links[self.shift:] += np.bincount(p, self.copies[q], len(self.points)).astype(np.int64)
        self._join(q, p)
        return count

    def add(self, pairs: np.ndarray) -> None:
        """Add what searches found for the queries that were not compared with everything."""
        pairs = pairs[:, ~self.exact[pairs[0]]]
        if self.same:
            both = np.concatenate([pairs, pairs[::-1], *self.mirrored], 1)
            pairs = np.unique(both[:, ~self.exact[both[0]] & (both[0] != both[1])], axis=1)
        q, p = pairs
        self.links[:len(self.queries)] += np.bincount(q, self.other_copies[p], len(self.queries)).astype(np.int64)
        if not self.same:
            self.links[self.shift:] += np.bincount(p, self.copies[q], len(self.points)).astype(np.int64)
        self._join(q, p)


def _search(graph: Graph, links: Links) -> None:
    """Find all links of ``links.queries`` in the graph.

    Beams are widened until an audit has seen enough true links and missed none.
    A query whose whole beam is near belongs to a dense group, which is compared
    with everything instead of searched with ever wider beams.
    """
    least, low, beam = links.least - 1e-4, links.queries.astype(np.float32), BEAM
    order = np.random.default_rng(5).permutation(len(low))
    done = seen = 0
    while done < len(order) and seen < AUDITED:
        rows = order[done:done + 256]
        true = links.compare(rows)
        while beam < len(links.points):
            _, score = graph.search(low[rows], beam)
            if ((score >= least).sum(1) >= np.minimum(true, beam)).all():
                break
            beam *= 2
        seen += int(true.sum()) - len(rows) * links.same
        done += len(rows)
    found, dense = [np.zeros((2, 0), int)], [np.zeros(0, int)]
    for i in range(done, len(order), 256):
        rows = order[i:i + 256]
        if beam >= len(links.points):
            dense.append(rows)
            continue
        ids, score = graph.search(low[rows], beam)
        full = score[:, -1] >= least
        dense.append(rows[full])
        at, place = np.nonzero((score >= least) & ~full[:, None])
        q, p = rows[at], ids[at, place]
        sure = np.einsum("ij,ij->i", links.queries[q], links.points[p]) >= links.least
        found.append(np.stack([q, p])[:, sure])
    found, dense = np.concatenate(found, 1), np.concatenate(dense)
    count = np.bincount(found[0], minlength=len(order))
    most = np.argsort(-count, kind="stable")[:AUDITED]
    most = most[count[most] > 0]
    links.exact[dense] = True
    if len(most) and (links.compare(most) > count[most]).any():  # the audit of the densest places failed
        dense = np.concatenate([dense, np.flatnonzero((count > 0) & ~links.exact)])
        links.exact[dense] = True
    for i in range(0, len(dense), 256):
        links.compare(dense[i:i + 256])
    links.add(found)


def _linked(least: float):
    """Links between the members of two shards, or within one."""
    def run(pair: pa.Table) -> pa.Table:
        def side(name):
            rows = pair.filter(pair[name])
            flat = np.array(rows["vector"].combine_chunks().flatten(), float).reshape(rows.num_rows, -1)
            return np.array(rows["vec_id"]), np.array(rows["n"]), flat / np.linalg.norm(flat, axis=1, keepdims=True)

        (ids, copies, queries), (other, other_copies, points) = side("left"), side("right")
        same = np.array_equal(ids, other)
        links = Links(queries, points, least, same, copies, other_copies)
        _search(Graph(points.astype(np.float32)), links)
        node = ids if same else np.concatenate([ids, other])
        return pa.table({"a": node, "b": node[links.root], "links": links.links})
    return run


def near_copies(embeddings: DataFrame, least: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings(vec_id, embedding, label)``.

    Two vectors are linked if they have the same label and a cosine of at least
    ``least``.  Vectors that are NULL, all zero, without label or with NULL or
    non-finite components are linked with nothing, as are vectors of unlike
    length.  ``kept`` marks the smallest id of each component.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = usable & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = embeddings.select("vec_id", "embedding", "label", F.coalesce(usable, F.lit(False)).alias("usable"))
    vector = F.transform("embedding", lambda x: x.cast("double"))
    good = rows.filter("usable").select("vec_id", "label", vector.alias("vector"), F.xxhash64("label", vector).alias("content"))
    # Equal vectors are searched for once.
    distinct = frozen(good.groupBy("content", "label").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("n"),
                                                           F.min("vector").alias("vector")))
    width = F.size("vector")
    shards = frozen(distinct.groupBy("label", width.alias("width")).agg(F.ceil(F.count(F.lit(1)) / SHARD).cast("int").alias("shards")))
    shard = F.pmod("content", F.col("shards")).cast("int")
    dealt = (distinct.withColumn("width", width).join(shards, ["label", "width"]).withColumn("shard", shard)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
             .select("label", "width", "vec_id", "n", "vector", F.least("shard", "other").alias("i"),
                     F.greatest("shard", "other").alias("j"), (F.col("shard") <= F.col("other")).alias("left"),
                     (F.col("shard") >= F.col("other")).alias("right")))
    found = frozen(dealt.groupBy("label", "width", "i", "j").applyInArrow(_linked(least), "a long, b long, links long"))
    joined = components(found.select("a", "b"))
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    known = frozen(distinct.select("content", "n", F.col("vec_id").alias("a")).join(links, "a")
                   .join(joined.withColumnRenamed("node", "a"), "a", "left")
                   .select("content", (F.col("links") + F.col("n") - 1).alias("n_links"),
                           F.coalesce("component", "a").alias("component_id")))
    linked = good.select("vec_id", "content").join(known, "content").select("vec_id", "n_links", "component_id")
    alone = rows.filter("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
