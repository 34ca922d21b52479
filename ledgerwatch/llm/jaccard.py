"""Similarity join of texts on word n-grams, with count-vector R-trees.

Two texts are linked when the Jaccard similarity of their sets of n-grams
reaches a given percentage.  A set is summed up as a point: its n-grams are
hashed into ``COORDINATES`` groups and each coordinate counts one group.  Two
sets share at most the sum of the coordinate minima, which also holds for a
box of an R-tree in place of one of the points.

Texts of unlike content have points at much the same distance from each other,
so one tree over a whole corpus would prune little.  The trees are therefore
small: sets of similar size are cut into so many parts that a linked pair must
agree in one part at least, and each such agreement (a cell) gets its own tree.
No linked pair is lost by this.

1. Texts with equal sets are taken together.
2. Every set is compared with the smallest one of its cells that the bound
   admits, which joins large groups of near copies at a cost that grows with
   their number only.
3. A tree is built for each cell whose members are still apart, and searched
   for pairs that are apart.  Cells with very many members are dealt out in
   blocks, so that no task holds a whole one.
4. Pairs that pass the bound are verified on the exact sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.components import components
from ledgerwatch.llm.text import mix, ngrams, pieces, words
from ledgerwatch.operators.execution import frozen

COORDINATES = 256
# Trees look at sums of so many coordinates first, and at all of them for what is left.
FOLD = 4
LEAF = 32
# Members of a cell that one task compares with as many others.
BLOCK = 4096
# Sizes within a factor of 1.5 share a band and are cut into equally many parts.
_BANDS = [1]
while _BANDS[-1] < 2**40:
    _BANDS.append(max(_BANDS[-1] + 1, _BANDS[-1] * 3 // 2))
_BANDS = np.array(_BANDS)


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct n-gram, by row; a shorter text is one n-gram."""
    found = words(texts)
    grams, at = ngrams(found, size)
    row = found.row()[at]
    count = np.diff(found.first)
    short = np.flatnonzero((count > 0) & (count < size))
    whole = np.array([int(mix(np.cumsum(found.hash[found.first[r]:found.first[r + 1]])).sum()) % 2**64
                      for r in short], np.uint64)
    row, grams = np.concatenate([row, short]), np.concatenate([grams, whole])
    order = np.lexsort((grams, row))
    row, grams = row[order], grams[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (grams[1:] != grams[:-1])
    return row[new], grams[new]


def _summed(index: np.ndarray, values: np.ndarray, length: int) -> np.ndarray:
    total = np.zeros(length, np.uint64)
    np.add.at(total, index, values)
    return total


def _part_count(percent: int) -> np.ndarray:
    """Into how many parts the sets of each band are cut.

    Two linked sets below size U differ in at most D = 2 (U - 1) (100 - p) / (100 + p)
    n-grams, so with D + 1 parts one part is equal in both.  Large sets need
    fewer: D hashed n-grams leave about m exp(-D / m) of m parts untouched, and
    if that is 25, the chance that they leave none is below 1e-10.
    """
    differ = 2 * (_BANDS[1:].astype(float) - 1) * (100 - percent) // (100 + percent)
    few = np.ceil(np.maximum(differ, 1) / 4)
    for _ in range(60):
        few = np.where(few * np.exp(-differ / few) < 25, np.ceil(few * 1.05), few)
    return np.minimum(differ + 1, few).astype(np.int64)


def _first_places(row: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each row's n-grams begin, and how many it has."""
    count = np.bincount(row, minlength=length)
    return np.cumsum(count) - count, count


def _parts(row: np.ndarray, grams: np.ndarray, band: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The cells of each row's set, one for each part with n-grams, and the row that each belongs to."""
    parts = np.where(band < 0, 0, _part_count(percent)[band])
    first = np.concatenate([[0], np.cumsum(parts)])
    keep = parts[row] > 0
    row, grams = row[keep], grams[keep]
    slot = first[row] + ((grams >> np.uint64(16)) % parts[row].astype(np.uint64)).astype(np.int64)
    content = _summed(slot, mix(grams ^ np.uint64(0x5DEECE66D)), first[-1])
    owner = np.repeat(np.arange(len(parts)), parts)
    label = (np.arange(first[-1]) - first[owner]) * 1000 + band[owner]
    told = content != 0
    cells, owner_of = mix(content + mix(label.astype(np.uint64)))[told], owner[told]
    # Among many parts others are equal too.  Two sets with few parts may agree only in one without
    # n-grams, which says nothing about them; such sets also meet in the first of their n-grams.
    bare = np.zeros(len(parts), bool)
    bare[owner[~told]] = True
    bare &= parts < 16
    start, count = _first_places(row, len(parts))
    # Linked sets share ``percent`` of either, so they share one of these in the order of hashes.
    leading = bare[row] & (np.arange(len(row)) - start[row] <= count[row] - -(-count[row] * percent // 100))
    more = mix(mix(grams[leading]) + mix(band[row[leading]].astype(np.uint64) + np.uint64(500)))
    return np.concatenate([cells, more]), np.concatenate([owner_of, row[leading]])


def _written(points: np.ndarray) -> pa.Array:
    """Count vectors as bytes, one for each coordinate unless a count needs more."""
    small = points.max(1, initial=0) < 256
    return pa.array([row.astype(np.uint8 if s else np.uint32).tobytes() for row, s in zip(points, small)], pa.binary())


def _read(column: pa.Array) -> np.ndarray:
    rows = [np.frombuffer(b, np.uint8 if len(b) == COORDINATES else np.uint32) for b in column.to_pylist()]
    return np.array(rows, np.int64).reshape(-1, COORDINATES)


def _cells(row: np.ndarray, grams: np.ndarray, count: np.ndarray, percent: int) -> pa.Array:
    """The cells that each row's set belongs to."""
    own = np.searchsorted(_BANDS, np.maximum(count, 1), "right") - 1
    # The largest set that can be linked with this one may lie some bands higher.
    up = np.searchsorted(_BANDS, np.maximum(count, 1) * 100 // percent, "right") - 1
    found = [_parts(row, grams, np.where((count > 0) & (own + higher <= up), own + higher, -1), percent)
             for higher in range((up - own).max(initial=0) + 1)]
    cells, owner = (np.concatenate(side) for side in zip(*found))
    order = np.argsort(owner, kind="stable")
    ends = np.searchsorted(owner[order], np.arange(len(count) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(ends, cells[order].view(np.int64))


def _features(size: int, percent: int):
    """Size, content hash, count vector and cells of every text's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                n = len(piece)
                row, grams = _sets(piece["text"], size)
                point = np.bincount(row * COORDINATES + (grams % np.uint64(COORDINATES)).astype(np.int64),
                                    minlength=n * COORDINATES).reshape(n, COORDINATES)
                count = np.bincount(row, minlength=n)
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.array(count, pa.int64()), pa.array(_summed(row, mix(grams), n).view(np.int64)),
                     _written(point), _cells(row, grams, count, percent)],
                    ["doc_id", "n_shingles", "content", "point", "cells"])
    return run


def _contents(size: int, whole: bool):
    """The sets themselves, with whole hashes or the upper half of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                row, grams = _sets(piece["text"], size)
                ends = np.searchsorted(row, np.arange(len(piece) + 1)).astype(np.int32)
                content = _summed(row, mix(grams), len(piece)).view(np.int64)
                kept = grams.view(np.int64) if whole else (grams >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(content), pa.ListArray.from_arrays(ends, kept)],
                                                 ["content", "grams"])
    return run


class CountTree:
    """An R-tree over count vectors, packed by median splits of the widest coordinate."""

    def __init__(self, points: np.ndarray):
        self.depth = max(0, int(np.ceil(np.log2(max(1, len(points)) / LEAF))))
        self.order = np.arange(len(points))
        for level in range(self.depth):
            cuts = self._cuts(level)
            for a, b in zip(cuts, cuts[1:]):
                part = points[self.order[a:b]]
                widest = np.argmax(part.max(0) - part.min(0))
                self.order[a:b] = self.order[a:b][np.argsort(part[:, widest], kind="stable")]
        self.points = points[self.order]
        self.size = self.points.sum(1)
        # Of each box: its upper corner and the size of its smallest set.
        self.boxes = [(np.maximum.reduceat(self.points, self._cuts(d)[:-1]),
                       np.minimum.reduceat(self.size, self._cuts(d)[:-1])) for d in range(self.depth + 1)]

    def _cuts(self, level: int) -> np.ndarray:
        return np.arange(2**level + 1) * len(self.order) // 2**level

    def search(self, queries: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Indices of queries and points whose overlap may be large enough for a link."""
        size = queries.sum(1)

        def reach(q, corner, smallest):
            keep = [np.minimum(queries[q[i:i + 8192]], corner(slice(i, i + 8192))).sum(1) for i in range(0, len(q), 8192)]
            return np.concatenate([*keep, np.zeros(0)]) * (100 + percent) >= percent * (size[q] + smallest)

        q, box = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        for level, (corner, smallest) in enumerate(self.boxes):
            near = reach(q, lambda s: corner[box[s]], smallest[box])
            q, box = q[near], box[near]
            if level < self.depth:
                q, box = np.repeat(q, 2), np.repeat(box * 2, 2) + np.tile([0, 1], len(box))
        cuts = self._cuts(self.depth)
        width = cuts[box + 1] - cuts[box]
        q, at = np.repeat(q, width), np.repeat(cuts[box] - np.concatenate([[0], np.cumsum(width)[:-1]]), width)
        at = at + np.arange(len(at))
        near = reach(q, lambda s: self.points[at[s]], self.size[at])
        return q[near], self.order[at[near]]


def _tree_pairs(percent: int):
    def run(group: pa.Table) -> pa.Table:
        points = _read(group["point"])
        left, right = (np.flatnonzero(np.array(group[side])) for side in ("left", "right"))
        rough = points.reshape(len(points), -1, FOLD).sum(2)
        tree, found, size = CountTree(rough[right]), [], points.sum(1)
        content, apart = np.array(group["content"]), np.array(group["component"])
        for i in range(0, len(left), 256):
            a, b = tree.search(rough[left[i:i + 256]], percent)
            a, b = left[i:i + 256][a], right[b]
            new = apart[a] != apart[b]
            a, b = a[new], b[new]
            for j in range(0, len(a), 4096):
                x, y = a[j:j + 4096], b[j:j + 4096]
                near = np.minimum(points[x], points[y]).sum(1) * (100 + percent) >= (size[x] + size[y]) * percent
                found.append(np.sort([content[x[near]], content[y[near]]], axis=0))
        a, b = np.unique(np.concatenate(found, 1), axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table({"a": a, "b": b})
    return run


def _may_link(percent: int):
    """Pairs whose overlap may be large enough for a link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = _read(batch["point_a"]), _read(batch["point_b"])
            near = np.minimum(a, b).sum(1) * (100 + percent) >= (a.sum(1) + b.sum(1)) * percent
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(near))
    return run


def _joined(pairs: DataFrame, side: str, table: DataFrame, columns: dict[str, str]) -> DataFrame:
    return pairs.join(table.select(F.col("content").alias(side), *(F.col(c).alias(n) for c, n in columns.items())), side)


def _compared(pairs: DataFrame, docs: DataFrame, sets: DataFrame, size: int, percent: int, whole: bool) -> DataFrame:
    """``pairs(a, b)`` with ``spare``, the n-grams shared beyond those that a link needs, and ``doubt``.

    ``doubt`` bounds how many n-grams can seem equal because half of their hashes are.
    """
    wanted = frozen(pairs.select(F.explode(F.array("a", "b")).alias("content")).distinct()
                    .join(sets.select("content", "doc_id"), "content"))
    texts = docs.join(wanted.select("doc_id"), "doc_id", "left_semi").select("text")
    grams = frozen(texts.mapInArrow(_contents(size, whole), f"content long, grams array<{'long' if whole else 'int'}>")
                   .dropDuplicates(["content"]))
    both = _joined(_joined(pairs, "a", grams, {"grams": "grams_a"}), "b", grams, {"grams": "grams_b"})
    shared, n, m = F.size(F.array_intersect("grams_a", "grams_b")), F.size("grams_a"), F.size("grams_b")
    largest = F.greatest(n, m).cast("double")
    return both.select("a", "b", (shared - (n + m) * percent / (100 + percent)).alias("spare"),
                       (4 + largest * largest / 2**28).alias("doubt"),
                       (shared * (100 + percent) >= (n + m) * percent).alias("linked"))


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose exact sets are similar enough.

    Half of each hash tells most pairs; those near the line are compared on whole hashes.
    """
    rough = frozen(_compared(pairs, docs, sets, size, percent, False))
    close = F.abs("spare") <= F.col("doubt")
    sure, unsure = rough.filter(~close & F.col("linked")).select("a", "b"), rough.filter(close).select("a", "b")
    if unsure.isEmpty():
        return sure
    return frozen(sure.union(_compared(unsure, docs, sets, size, percent, True).filter("linked").select("a", "b")))


def jaccard_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs(doc_id, text)`` that links connect.

    Returns ``doc_id``, ``n_shingles`` (distinct n-grams of ``size`` words) and
    ``component_id``, the smallest ``doc_id`` that links reach.  A text with
    fewer words is one n-gram; NULL, empty and blank texts have none and are
    linked with nothing.  Repeated rows stay.  A row without ``doc_id`` belongs
    to the rows with the same set of n-grams, and brings in no others.  Other
    columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    rows = frozen(docs.mapInArrow(_features(size, percent),
                                  "doc_id long, n_shingles long, content long, point binary, cells array<long>"))
    # Copies leave here, so cells hold each set once.
    sets = frozen(rows.filter("n_shingles > 0").groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.min("point").alias("point"), F.first("cells").alias("cells")))

    placed = sets.select(F.explode("cells").alias("cell"), "content")
    shared = placed.groupBy("cell").agg(F.min("content").alias("a"), F.max("content").alias("z")).filter("a < z")
    members = frozen(placed.join(shared.select("cell", "a"), "cell"))
    pairs = members.filter("a != content").select("a", F.col("content").alias("b")).distinct()
    for side in "ab":
        pairs = _joined(pairs, side, sets, {"point": f"point_{side}"})
    # One pair for each set is enough to join a group; the trees find what it leaves apart.
    nearest = frozen(pairs.mapInArrow(_may_link(percent), "a long, b long").groupBy("b")
                     .agg(F.min("a").alias("a")).select("a", "b"))
    links = _verified(nearest, docs, sets, size, percent)
    joined = components(links)

    known = members.join(joined.withColumnRenamed("node", "content"), "content", "left").select(
        "cell", "content", F.coalesce("component", "content").alias("component"))
    known = frozen(known)
    # Cells with the same members need one tree between them.
    apart = (known.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"),
                                       F.max("component").alias("high"), F.bit_xor(F.xxhash64("content")).alias("who"))
             .filter("low < high").groupBy("n", "who").agg(F.min("cell").alias("cell")))
    apart = frozen(apart.select("cell", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int")
    dealt = known.join(apart, "cell").withColumn("block", block).select(
        "cell", "content", "component", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = _joined(dealt.withColumnRenamed("content", "a"), "a", sets, {"point": "point"}).select(
        "cell", F.col("a").alias("content"), "component", "point", F.least("block", "other").alias("i"),
        F.greatest("block", "other").alias("j"), (F.col("block") <= F.col("other")).alias("left"),
        (F.col("block") >= F.col("other")).alias("right"))
    more = frozen(dealt.groupBy("cell", "i", "j").applyInArrow(_tree_pairs(percent), "a long, b long").distinct())
    if not more.isEmpty():
        links = links.union(_verified(more, docs, sets, size, percent))
        joined = components(links)

    group = F.coalesce("component", "content")
    smallest = (sets.join(joined.withColumnRenamed("node", "content"), "content", "left")
                .select("content", "doc_id", group.alias("group")))
    smallest = frozen(smallest)
    first = frozen(smallest.groupBy("group").agg(F.min("doc_id").alias("component_id")))
    named = frozen(smallest.join(first, "group").select("content", "component_id"))
    alone = rows.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (rows.filter("n_shingles > 0").select("doc_id", "n_shingles", "content").join(named, "content")
            .select("doc_id", "n_shingles", "component_id").union(alone))


def first_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The row of ``docs`` with the smallest ``doc_id`` of each group, all columns kept.

    Rows are told apart by id and text together, so different texts under one
    ``doc_id`` stay, and so do texts without ``doc_id`` that are no copies; of
    rows with the same id and text one stays.  Rows with neither ``doc_id`` nor
    words all stay.
    """
    empty = F.col("doc_id").isNull() & ~F.coalesce("text", F.lit("")).rlike(r"\S")
    keyed = docs.filter(~empty).withColumn("__key", F.xxhash64("doc_id", "text"))
    groups = jaccard_groups(keyed.select(F.col("__key").alias("doc_id"), "text"), size, percent)
    groups = groups.select(F.col("doc_id").alias("__key"), "component_id").distinct()
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "__key")
    first = (keyed.select("doc_id", "__key").join(groups, "__key").groupBy("component_id")
             .agg(F.min_by("__key", rank).alias("__key")).select("__key"))
    return keyed.join(first, "__key", "left_semi").dropDuplicates(["__key"]).drop("__key").union(docs.filter(empty))
