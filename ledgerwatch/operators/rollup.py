"""The posting rollup: signed net sums per account, number, name and time.

The rollup is a plain grouped sum over the last calendar year, with no sign
filter, so zero and negative sums stay.  Spark aggregates partially in every
scan task before the shuffle, which keeps hot accounts cheap.  Publishing
registers it as a replaceable view; the smoke check and listings read that view.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.config import (LATEST_ROLLUP_ROWS, ROLLUP_LOOKBACK_YEARS, ROLLUP_VIEW_NAME,
                                SMOKE_ROLLUP_ROWS)
from ledgerwatch.functions.columns import net_amount, ts_lit, years_before
from ledgerwatch.operators.ledger import with_accounts
from ledgerwatch.operators.order import first_rows

ROLLUP_KEYS = ("account_id", "account_number", "account_name", "posted_at")


def rollup_lines(postings: DataFrame, accounts: DataFrame, as_of: datetime,
                 years: int = ROLLUP_LOOKBACK_YEARS) -> DataFrame:
    """Catalogued postings of the rollup window with their net amount."""
    lines = (postings
             .where(F.col("account_id").isNotNull()
                    & (F.col("posted_at") >= ts_lit(years_before(as_of, years))))
             .select("account_id", "account_number", "posted_at", net_amount().alias("amount")))
    return with_accounts(lines, accounts)


def aggregate(lines: DataFrame, grain: str = "timestamp") -> DataFrame:
    """Sum net amounts per account, number, name and exact time (or calendar day)."""
    if grain == "day":
        return (lines.groupBy("account_id", "account_number", "account_name",
                              F.to_date("posted_at").alias("posted_day"))
                .agg(F.sum("amount").cast("decimal(29,2)").alias("amount")))
    return lines.groupBy(*ROLLUP_KEYS).agg(F.sum("amount").cast("decimal(29,2)").alias("amount"))


def posting_rollup(postings: DataFrame, accounts: DataFrame, as_of: datetime,
                   grain: str = "timestamp") -> DataFrame:
    return aggregate(rollup_lines(postings, accounts, as_of), grain)


def publish(rollup: DataFrame, name: str = ROLLUP_VIEW_NAME) -> DataFrame:
    """Publish the rollup under ``name`` as a replaceable view and return the view."""
    rollup.createOrReplaceTempView(name)
    return rollup.sparkSession.table(name)


def is_published(spark: SparkSession, name: str = ROLLUP_VIEW_NAME) -> bool:
    return spark.catalog.tableExists(name)


def rollup_status(spark: SparkSession, name: str = ROLLUP_VIEW_NAME) -> DataFrame:
    """One row: whether the rollup is published and, if so, its row count."""
    if not is_published(spark, name):
        return spark.range(1).select(F.lit(False).alias("view_exists"),
                                     F.lit(None).cast("long").alias("total_rows"))
    return spark.table(name).agg(F.count(F.lit(1)).alias("total_rows")).select(
        F.lit(True).alias("view_exists"), "total_rows")


def _latest_order():
    return [F.col("posted_at").desc_nulls_last(), F.col("account_id").asc_nulls_first(),
            F.col("account_number").asc_nulls_first(), F.col("account_name").asc_nulls_first(),
            F.col("amount").asc_nulls_first()]


def latest_rows(rollup: DataFrame, n: int = LATEST_ROLLUP_ROWS) -> DataFrame:
    """The ``n`` latest rollup rows by posting time (future-dated rows first)."""
    return first_rows(rollup.select(*ROLLUP_KEYS, "amount"), _latest_order(), n)


def smoke_lines(spark: SparkSession, name: str = ROLLUP_VIEW_NAME,
                n: int = SMOKE_ROLLUP_ROWS) -> DataFrame:
    """The smoke listing: view status, row count and the ``n`` latest rows as text."""
    if not is_published(spark, name):
        return spark.range(1).select(F.lit(False).alias("view_exists"),
                                     F.lit(None).cast("long").alias("total_rows"),
                                     F.lit(None).cast("int").alias("rank"),
                                     F.lit(None).cast("string").alias("line"))
    view = spark.table(name)
    total = view.agg(F.count(F.lit(1))).scalar()
    top = first_rows(view, _latest_order(), n, name="rank")
    line = F.concat(
        F.lit("ID: "), F.col("account_id").cast("string"),
        F.lit(" | Cuenta: "), F.coalesce(F.col("account_number"), F.lit("")),
        F.lit(" | "), F.rpad(F.coalesce(F.col("account_name"), F.lit("")), 30, " "),
        F.lit(" | Fecha: "), F.left(F.col("posted_at").cast("string"), F.lit(19)),
        F.lit(" | Monto: $"), F.format_number("amount", 2))
    return top.select(F.lit(True).alias("view_exists"), total.cast("long").alias("total_rows"),
                      F.col("rank").cast("int").alias("rank"), line.alias("line"))


_LINES = """
SELECT p.account_id, p.account_number, a.description AS account_name, p.posted_at,
       coalesce(p.debit, 0) - coalesce(p.credit, 0) AS amount
FROM gl_postings p JOIN gl_accounts a ON p.account_id = a.account_id
WHERE p.posted_at >= TIMESTAMP '2023-06-30 09:00:00'
"""

POSTING_ROLLUP_SQL = f"""
SELECT account_id, account_number, account_name, posted_at,
       CAST(sum(amount) AS DECIMAL(29,2)) AS amount
FROM ({_LINES}) GROUP BY account_id, account_number, account_name, posted_at
"""

POSTING_ROLLUP_BY_DAY_SQL = f"""
SELECT account_id, account_number, account_name, CAST(posted_at AS DATE) AS posted_day,
       CAST(sum(amount) AS DECIMAL(29,2)) AS amount
FROM ({_LINES}) GROUP BY account_id, account_number, account_name, CAST(posted_at AS DATE)
"""

LATEST_ROLLUP_ROWS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY posted_at DESC, account_id NULLS FIRST,
           account_number NULLS FIRST, account_name NULLS FIRST, amount NULLS FIRST) AS position, *
  FROM ({POSTING_ROLLUP_SQL})) WHERE position <= 10
"""

ROLLUP_ROW_COUNT_SQL = f"""
SELECT true AS view_exists, count(*) AS total_rows FROM ({POSTING_ROLLUP_SQL})
"""
