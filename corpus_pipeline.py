"""Turns raw documents into token ids for training, in five stages.

Every stage takes the documents that the one before it kept, written to the
shared folder in between, so a restarted stage does not repeat earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import bpe, jaccard, mixing, pii, quality
from ledgerwatch.llm.queries import table, tokenizer_path
from ledgerwatch.operators.execution import scratch_dir


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.accepted(docs, table(spark, folder, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return jaccard.first_of_each_group(docs)


def private_data_masked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    return pii.masked(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample the documents to the target shares of source, language and topic."""
    return mixing.sampled(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts; decoding the ids gives them back."""
    return bpe.encode(docs, tokenizer_path())


STAGES = [
    ("quality", good_quality),
    ("near copies", one_of_each),
    ("personal data", private_data_masked),
    ("mixture", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs, out = table(spark, folder, "documents"), scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
