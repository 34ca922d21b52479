"""Reviews of the findings history: latest findings, runs, repeated reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.config import LATEST_FINDINGS_ROWS
from ledgerwatch.operators.findings import STORED_COLUMNS
from ledgerwatch.operators.order import first_rows

REPEAT_KEYS = ("company", "account_id", "account_number", "account_name", "posted_at", "amount")


def latest_findings(history: DataFrame, n: int = LATEST_FINDINGS_ROWS) -> DataFrame:
    """The ``n`` latest findings: newest run first, largest deviation first within it."""
    order = [F.col("detected_at").desc_nulls_last(), F.col("deviation_pct").desc_nulls_last(),
             F.col("anomaly_id").asc_nulls_first()]
    return first_rows(history.select(*STORED_COLUMNS), order, n)


def findings_by_run(history: DataFrame) -> DataFrame:
    """One line per stored run (company, detected_at), to spot partial or repeated runs."""
    return history.groupBy("company", "detected_at").agg(
        F.count(F.lit(1)).alias("findings"),
        F.min("anomaly_id").alias("first_id"), F.max("anomaly_id").alias("last_id"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.max("threshold_pct").alias("threshold_pct"),
        F.min("created_at").alias("first_created"), F.max("created_at").alias("last_created"))


def repeat_findings(history: DataFrame) -> DataFrame:
    """How often each reported posting appears, and in how many runs."""
    return history.groupBy(*REPEAT_KEYS).agg(
        F.count(F.lit(1)).alias("times_reported"),
        F.countDistinct("detected_at").alias("runs"),
        F.min("detected_at").alias("first_detected_at"),
        F.max("detected_at").alias("last_detected_at"))


LATEST_FINDINGS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY detected_at DESC, deviation_pct DESC, anomaly_id) AS position, *
  FROM anomaly_history) WHERE position <= 100
"""

FINDINGS_BY_RUN_SQL = """
SELECT company, detected_at, count(*) AS findings, min(anomaly_id) AS first_id,
       max(anomaly_id) AS last_id, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       max(threshold_pct) AS threshold_pct, min(created_at) AS first_created,
       max(created_at) AS last_created
FROM anomaly_history GROUP BY company, detected_at
"""

REPEAT_FINDINGS_SQL = """
SELECT company, account_id, account_number, account_name, posted_at, amount,
       count(*) AS times_reported, count(DISTINCT detected_at) AS runs,
       min(detected_at) AS first_detected_at, max(detected_at) AS last_detected_at
FROM anomaly_history
GROUP BY company, account_id, account_number, account_name, posted_at, amount
"""
