"""One function per corpus job: reads its tables from a folder and returns the whole result.

``folder`` holds the tables as ``<name>.parquet``.  Tokenizer files are looked
up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.llm import (bpe, jaccard, languages, licences, mixing, neighbours, phrases, pii, quality, ranking, search,
                             toxicity)

TOKENIZER_FILE = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity.toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_predictions(table(spark, folder, "documents"), table(spark, folder, "labels"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return bpe.round_trip_digest(table(spark, folder, "documents"), tokenizer_path())


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    return mixing.mixture(table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word triples."""
    return jaccard.jaccard_groups(table(spark, folder, "documents"), size=3, percent=90)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    return pii.pii_digest(table(spark, folder, "documents"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return neighbours.near_copies(table(spark, folder, "embeddings"))


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = search.whole_vectors(table(spark, folder, "embeddings"))
    return search.top_products(vectors, vectors.filter("vec_id % 20 = 0"))


def licences_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    return licences.licence_labels(table(spark, folder, "documents"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    return phrases.collocations(table(spark, folder, "documents"))


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    return languages.language_predictions(table(spark, folder, "documents"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest in words to every benchmark item."""
    return ranking.best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
