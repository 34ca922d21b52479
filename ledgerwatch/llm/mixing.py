"""Sampling a corpus so that its sources, languages and topics meet target shares.

Documents are counted into cells of source, language and topic.  Iterative
proportional fitting (raking) scales the tokens of the cells to each target in
turn until all marginals agree.  The ratio of a cell's new to its old tokens is
how often its documents are taken on average: the whole part for certain, and
once more with the remainder as probability.  A rare cell is thus repeated, and
does not thin out the others.

A document's topic is the latent-semantic direction that it leans to most.  The
directions come from all documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.llm import latent
from ledgerwatch.operators.execution import dimension as broadcast_if_small
from ledgerwatch.operators.execution import frozen, is_bounded, scratch_dir

TOPICS = 8
# Up to so many cells are raked in one process, which is faster than a Spark table for few of them.
CELLS_HERE = 200_000
# Raking ends after so many rounds, or when no cell changes by more than this part of all tokens.
ROUNDS, CLOSE = 200, 1e-9
DIMENSIONS = ("source", "lang", "topic")
# Without given targets, shares are raised to this power, which lifts small strata.
TEMPER = 0.9


def with_topics(docs: DataFrame, topic: str = "topic", tokens: str = "n_tokens") -> DataFrame:
    """Add a topic number and the number of words to every row; wordless texts get topic -1."""
    space = latent.fit_corpus(docs, TOPICS + 1)

    def run(batches):
        for batch in batches:
            for piece in latent.blocks(batch):
                found, size = latent.term_counts(piece["text"])
                lean = np.full(len(piece), -1)
                if space:  # the first direction is common to all texts
                    lean = np.argmax(np.abs(space.vectors(found)[:, 1:TOPICS + 1]), 1)
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns, pa.array(np.where(size > 0, lean, -1), pa.int32()), pa.array(size, pa.int64())],
                    [*piece.schema.names, topic, tokens])

    more = [T.StructField(topic, T.IntegerType()), T.StructField(tokens, T.LongType())]
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *more]))


def _rake_here(cells: pd.DataFrame, aims: dict[str, pd.DataFrame]) -> pd.DataFrame:
    """``rake`` for cells that fit into one process."""
    places = {d: pd.Index(aims[d][d]).get_indexer(cells[d]) for d in DIMENSIONS}
    fitted, total = cells["n"].to_numpy(float), float(cells["n"].sum())
    for _ in range(ROUNDS):
        before = fitted
        for dimension, place in places.items():
            aim = aims[dimension]["aim"].to_numpy(float)
            sums = np.bincount(place, fitted, len(aim))
            aim = np.where(sums > 0, aim, 0)
            aim = aim / max(aim.sum(), 1e-300) * total
            fitted = fitted * np.divide(aim, sums, out=np.zeros(len(sums)), where=sums > 0)[place]
        if np.abs(fitted - before).max(initial=0) <= CLOSE * total:
            break
    return cells.assign(fitted=fitted)


def rake(cells: DataFrame, aims: dict[str, DataFrame], here: int = CELLS_HERE) -> DataFrame:
    """Add ``fitted`` to ``cells(source, lang, topic, n)``, whose sums follow ``aims``.

    ``aims`` has a table of ``value, aim`` for each dimension, the first column
    named like the dimension.  The tokens ``n`` are scaled until the sums of
    each dimension are in proportion to its aims.  A value without tokens
    cannot be filled; its aim is shared by the others.  More than ``here``
    cells are scaled as a Spark table.
    """
    if is_bounded(cells, here):
        raked = _rake_here(cells.toPandas(), {d: aims[d].toPandas() for d in DIMENSIONS})
        return cells.sparkSession.createDataFrame(raked, T.StructType([*cells.schema.fields, T.StructField("fitted", T.DoubleType())]))
    total = cells.agg(F.sum("n")).first()[0]
    scaled = {}
    for dimension in DIMENSIONS:
        whole = aims[dimension].agg(F.sum("aim")).first()[0] or 1e-300
        scaled[dimension] = frozen(aims[dimension].select(dimension, (F.col("aim") / whole * total).alias("aim")))
    fitted = cells.withColumn("fitted", F.col("n").cast("double"))
    folder = scratch_dir(cells.sparkSession, "raking")
    for number in range(ROUNDS):
        fitted = fitted.withColumn("before", F.col("fitted"))
        for dimension in DIMENSIONS:
            sums = fitted.groupBy(dimension).agg(F.sum("fitted").alias("sum")).filter("sum > 0")
            factor = sums.join(scaled[dimension], dimension).select(dimension, (F.col("aim") / F.col("sum")).alias("factor"))
            fitted = fitted.join(factor, dimension, "left").withColumn(
                "fitted", F.col("fitted") * F.coalesce("factor", F.lit(0.0))).drop("factor")
        # Files, as checkpoints hand on what the optimiser knows of each column, which doubles with every round.
        fitted.write.parquet(f"{folder}/{number}")
        fitted = cells.sparkSession.read.parquet(f"{folder}/{number}")
        reached, change = fitted.agg(F.sum("fitted"), F.max(F.abs(F.col("fitted") - F.col("before")))).first()
        if change <= CLOSE * total:
            break
    # Aims of values without tokens are missing from the sum, so the others share them.
    return fitted.select(*cells.columns, (F.col("fitted") * (total / max(reached, 1e-300))).alias("fitted"))


def mixing_weights(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None,
                   columns: dict[str, str] | None = None, tokens: str = "n_tokens") -> DataFrame:
    """Add ``weight`` to ``docs`` by its source, language and topic.

    ``targets`` gives wanted shares by dimension and value, NULL being the
    value ``(none)``; values that it leaves out get no share.  A dimension
    without targets keeps tempered shares of the corpus.  ``weight`` is the
    factor that a token's share grows by.  Texts without tokens have the weight
    of their cell, or 1 if the whole cell has none.
    """
    targets, columns = targets or {}, columns or {d: d for d in DIMENSIONS}
    spark = docs.sparkSession
    keys = {f"__{d}": F.coalesce(F.col(columns[d]).cast("string"), F.lit("(none)")) for d in DIMENSIONS}
    coded = docs.withColumns(keys)
    cells = frozen(coded.groupBy(*(F.col(k).alias(k[2:]) for k in keys)).agg(F.sum(tokens).alias("n")))
    aims = {}
    for dimension in DIMENSIONS:
        aims[dimension] = cells.groupBy(dimension).agg(F.pow(F.sum("n"), F.lit(TEMPER)).alias("aim"))
        if wanted := targets.get(dimension):
            given = spark.createDataFrame([(v, float(s)) for v, s in wanted.items()], f"{dimension} string, given double")
            aims[dimension] = aims[dimension].join(given, dimension, "left").select(
                dimension, F.coalesce("given", F.lit(0.0)).alias("aim"))
    ratio = F.when(F.col("n") > 0, F.col("fitted") / F.col("n")).otherwise(1.0)
    table = frozen(rake(cells, aims).select(*(F.col(d).alias(f"__{d}") for d in DIMENSIONS), ratio.alias("weight")))
    return coded.join(broadcast_if_small(table), [*keys]).drop(*keys)


def chance(seed: int = 0):
    """A number from 0 to 1 that depends on the document's id and text alone."""
    return F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(2**40)) / float(2**40)


def _copies(chance: Column, size: float) -> Column:
    """How often the sample takes a document."""
    wanted = F.col("weight") * size
    return (F.floor(wanted) + (chance < wanted - F.floor(wanted)).cast("int")).cast("int")


def mixture(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, size: float = 1.0) -> DataFrame:
    """Each document's cell and weight, and how many copies of it the sample has.

    The sample has ``size`` times as many tokens as ``docs``.
    """
    docs = docs.select("doc_id", "source", "lang", "text")
    topics = frozen(with_topics(docs).withColumn("chance", chance()).drop("text"))
    return mixing_weights(topics, targets).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "weight", _copies(F.col("chance"), size).alias("copies"))


def sampled(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, size: float = 1.0) -> DataFrame:
    """The documents that the sample takes, each as often as it does, with their columns as they were."""
    columns = docs.columns
    own = {"source": "source", "lang": "lang", "topic": "__leaning"}
    topics = frozen(with_topics(docs, "__leaning", "__size"))
    plain = topics.select(*(F.col(c).alias(f"_{i}") for i, c in enumerate(topics.columns)))
    own = {k: f"_{topics.columns.index(v)}" for k, v in own.items()}
    taken = mixing_weights(plain.withColumns({"doc_id": F.col(f"_{columns.index('doc_id')}"),
                                              "text": F.col(f"_{columns.index('text')}")}), targets, own,
                           f"_{len(columns) + 1}").withColumn("copies", _copies(chance(), size))
    return (taken.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(columns))))
