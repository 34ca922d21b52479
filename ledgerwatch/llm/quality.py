"""Quality scores by the votes of the nearest labelled texts.

A bounded sample of labelled texts is placed in a latent-semantic space and
sent to all tasks.  For every document the cosines with all of these texts are
computed exactly, as one matrix product for a block of documents, and the
labels of the nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.llm import latent
from ledgerwatch.llm.labelled import labelled_sample, remainder

# Labelled texts that are sent to all tasks, and how many of them vote.
VOTERS = 4000
NEIGHBOURS = 15
FOLDS = 5
# Documents that score less are rejected.
ACCEPT = 0.3


def quality_scores(docs: DataFrame, labels: DataFrame, voters: int = VOTERS,
                   neighbours: int = NEIGHBOURS) -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher is better) to every row of ``docs``.

    Learns only from labels outside fold 0 of ``FOLDS``, at most ``voters`` of
    them, and looks at nothing but the text.  NULL and empty texts score 0.
    Without any usable label all other texts score 0.5.  All columns stay; one
    named ``quality_score`` is replaced.
    """
    docs = docs.drop("quality_score")
    counts, (label,) = latent.sample_counts(
        labelled_sample(docs, labels, "quality", remainder(FOLDS) != 0, voters), ["label"])
    space = latent.fit(counts) if len(counts) else None
    known = space.vectors(counts).T.copy() if space else None

    def run(batches):
        for batch in batches:
            for piece in latent.blocks(batch):
                found, size = latent.term_counts(piece["text"])
                score = np.full(len(piece), 0.5)
                if space:
                    near = space.vectors(found) @ known
                    k = min(neighbours, near.shape[1])
                    best = np.argpartition(near, near.shape[1] - k, axis=1)[:, -k:]
                    weight = np.maximum(np.take_along_axis(near, best, 1), 1e-6).astype(float) ** 4
                    score = (weight * label[best]).sum(1) / weight.sum(1)
                score[size == 0] = 0
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(np.clip(score, 0, 1))],
                                                 [*piece.schema.names, "quality_score"])

    score = T.StructField("quality_score", T.DoubleType())
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, score]))


def quality_predictions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    scored = quality_scores(docs.select("doc_id", "text"), labels)
    return scored.select("doc_id", F.coalesce(remainder(FOLDS) == 0, F.lit(False)).alias("held_out"),
                         F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= ACCEPT).cast("int").alias("predicted"))


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose quality is good enough, with their columns as they were."""
    text = docs.columns.index("text")
    own = docs.toDF(*(c if i == text else f"_{i}" for i, c in enumerate(docs.columns)))  # no name can clash now
    ids = own.withColumn("doc_id", F.col(f"_{docs.columns.index('doc_id')}"))
    kept = quality_scores(ids, labels).filter(F.col("quality_score") >= ACCEPT)
    return kept.select(*own.columns).toDF(*docs.columns)
