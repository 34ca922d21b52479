"""Declared schemas and strict readers for the ledger tables.

Readers check the stored types of the columns they use against the declared
ones before planning anything: a column of another type fails the read instead
of being coerced.  They select only the columns a job needs, so Parquet scans
read just those (column pruning) and filters placed above them reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PERCENT = T.DecimalType(10, 2)
NTZ = T.TimestampNTZType()

POSTINGS_SCHEMA = T.StructType([
    T.StructField("posting_id", T.LongType()),
    T.StructField("journal_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("account_number", T.StringType()),
    T.StructField("posted_at", NTZ),
    T.StructField("debit", MONEY),
    T.StructField("credit", MONEY),
    T.StructField("memo", T.StringType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("document_ref", T.StringType()),
    T.StructField("loaded_at", NTZ),
])

ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("account_number", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("parent_account_id", T.LongType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("created_at", NTZ),
])

SETTINGS_SCHEMA = T.StructType([
    T.StructField("setting_key", T.StringType()),
    T.StructField("setting_value", T.StringType()),
    T.StructField("setting_description", T.StringType()),
])

FINDINGS_SCHEMA = T.StructType([
    T.StructField("anomaly_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("account_number", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("posted_at", NTZ),
    T.StructField("amount", MONEY),
    T.StructField("avg_amount", MONEY),
    T.StructField("deviation_pct", PERCENT),
    T.StructField("threshold_pct", PERCENT),
    T.StructField("detected_at", NTZ),
    T.StructField("company", T.StringType()),
    T.StructField("created_at", NTZ),
])

RECIPIENTS_SCHEMA = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("added_at", NTZ),
])

SCHEDULE_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("as_of", NTZ),
    T.StructField("kind", T.StringType()),
    T.StructField("requested_at", NTZ),
    T.StructField("note", T.StringType()),
])

# Table name -> declared schema, for the tables a ledger folder holds.
SCHEMAS = {
    "gl_postings": POSTINGS_SCHEMA,
    "gl_accounts": ACCOUNTS_SCHEMA,
    "ledger_settings": SETTINGS_SCHEMA,
    "anomaly_history": FINDINGS_SCHEMA,
    "recent_findings": FINDINGS_SCHEMA,
    "alert_recipients": RECIPIENTS_SCHEMA,
    "run_schedule": SCHEDULE_SCHEMA,
}

# Columns of the journal the detector reads.
JOURNAL_COLUMNS = ("account_id", "account_number", "posted_at", "debit", "credit")


class SchemaMismatch(ValueError):
    """A stored column is missing or has another type than declared."""


def check_schema(df: DataFrame, declared: T.StructType, columns: tuple[str, ...] | None = None) -> None:
    """Raise unless every wanted declared column is stored with its declared type."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if columns is not None and field.name not in columns:
            continue
        if field.name not in stored:
            raise SchemaMismatch(f"column {field.name} is missing")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"column {field.name} is stored as {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def read_table(spark: SparkSession, path: str, declared: T.StructType,
               columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read a Parquet table, check its declared columns, keep the wanted ones."""
    df = spark.read.parquet(path)
    check_schema(df, declared, columns)
    names = [f.name for f in declared.fields if columns is None or f.name in columns]
    return df.select(*names)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_named(spark: SparkSession, folder: str, name: str,
               columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` tables."""
    return read_table(spark, table_path(folder, name), SCHEMAS[name], columns)


def journal(postings: DataFrame) -> DataFrame:
    """The five posting columns the detector uses, every stored row kept."""
    return postings.select(*JOURNAL_COLUMNS)


def account_names(accounts: DataFrame) -> DataFrame:
    """Catalog id and its description as the account name, rows unchanged."""
    return accounts.select("account_id", accounts["description"].alias("account_name"))


class Ledger:
    """The tables of one ledger, read lazily from a folder of Parquet tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str, columns: tuple[str, ...] | None = None) -> DataFrame:
        return read_named(self.spark, self.folder, name, columns)

    @property
    def postings(self) -> DataFrame:
        return self.table("gl_postings")

    @property
    def accounts(self) -> DataFrame:
        return self.table("gl_accounts")

    @property
    def settings(self) -> DataFrame:
        return self.table("ledger_settings")

    @property
    def history(self) -> DataFrame:
        return self.table("anomaly_history")

    @property
    def recipients(self) -> DataFrame:
        return self.table("alert_recipients")

    @property
    def schedule(self) -> DataFrame:
        return self.table("run_schedule")
