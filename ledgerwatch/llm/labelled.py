"""Bounded samples of labelled documents, on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, allowed: Column, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents that ``allowed`` admits.

    The rows are those with the smallest hash of their id, so a rerun takes the
    same ones.  Rows without id or label are left out, as are labels other than 0 and 1.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & allowed)
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # At most ``rows`` small rows, so the broadcast is bounded.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label").limit(2 * rows)
