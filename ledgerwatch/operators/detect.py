"""Account baselines, scoring and the flagship anomaly detection.

The baseline of an account is computed with a grouped aggregation, which Spark
runs as a partial aggregate in every scan task and a small final aggregate per
account, so an account that holds a third of all postings costs no more than
any other.  The per-account rows are then joined back to the transactions:
broadcast when the catalog (an upper bound on the number of accounts) is
proven small, otherwise a shuffle join in which adaptive execution splits the
hot accounts.  A window over ``account_id`` gives the same result
(``method="window"``) but sends each account to one task, so it is offered only
for ledgers without hot accounts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.config import DEFAULT_COMPANY, DEFAULT_LOOKBACK_DAYS
from ledgerwatch.functions.columns import flag_test, ts_lit
from ledgerwatch.operators.execution import dimension, is_bounded
from ledgerwatch.operators.ledger import TRANSACTION_COLUMNS, transactions

STATS_COLUMNS = ("txn_count", "total_amount", "avg_amount", "std_amount", "min_amount", "max_amount")

SCORED_COLUMNS = ("account_id", "account_number", "account_name", "posted_at", "amount",
                  "avg_amount", "std_amount", "min_amount", "max_amount", "txn_count",
                  "deviation_pct", "is_anomaly")

ANOMALY_COLUMNS = SCORED_COLUMNS + ("detected_at", "threshold_pct", "company")


def _stat_exprs(amount: str = "amount"):
    n = F.count(F.lit(1))
    total = F.sum(amount)
    return [n.alias("txn_count"), total.alias("total_amount"),
            (total.cast("double") / n).alias("avg_amount"),
            F.stddev_samp(amount).alias("std_amount"),
            F.min(amount).alias("min_amount"), F.max(amount).alias("max_amount")]


def account_stats(txns: DataFrame) -> DataFrame:
    """One row per account: count, exact sum, mean, sample std, min and max.

    The mean is ``double(total) / count``; the standard deviation is NULL for
    an account with a single transaction.
    """
    return txns.groupBy("account_id").agg(*_stat_exprs())


def _deviation() -> F.Column:
    avg = F.col("avg_amount")
    return (F.col("amount").cast("double") - avg) / avg * F.lit(100.0)


def with_baseline(txns: DataFrame, accounts: DataFrame | None = None,
                  method: str = "aggregate") -> DataFrame:
    """Attach each transaction's account baseline (including itself and later rows)."""
    if method == "window":
        w = Window.partitionBy("account_id")
        n = F.count(F.lit(1)).over(w)
        total = F.sum("amount").over(w)
        return txns.select(
            *txns.columns, n.alias("txn_count"), total.alias("total_amount"),
            (total.cast("double") / n).alias("avg_amount"),
            F.stddev_samp("amount").over(w).alias("std_amount"),
            F.min("amount").over(w).alias("min_amount"),
            F.max("amount").over(w).alias("max_amount"))
    stats = account_stats(txns)
    bounded = is_bounded(accounts.select("account_id")) if accounts is not None else None
    return txns.join(dimension(stats, bounded), "account_id", "left")


def score(baselined: DataFrame, threshold: float) -> DataFrame:
    """Signed percentage deviation and the exact, inclusive high-side flag."""
    flag = flag_test(F.col("amount"), F.col("txn_count"), F.col("total_amount"), threshold)
    return baselined.select(*TRANSACTION_COLUMNS, "avg_amount", "std_amount", "min_amount",
                            "max_amount", "txn_count", _deviation().alias("deviation_pct"),
                            flag.alias("is_anomaly"))


def scored_transactions(postings: DataFrame, accounts: DataFrame, threshold: float,
                        as_of: datetime, days: int = DEFAULT_LOOKBACK_DAYS,
                        method: str = "aggregate") -> DataFrame:
    txns = transactions(postings, accounts, as_of, days)
    return score(with_baseline(txns, accounts, method), threshold)


def stamp(scored: DataFrame, detected_at: datetime, threshold: float, company: str) -> DataFrame:
    """Run metadata, equal on every row."""
    return scored.select(*SCORED_COLUMNS, ts_lit(detected_at).alias("detected_at"),
                         F.lit(float(threshold)).alias("threshold_pct"),
                         F.lit(company).alias("company"))


def anomalies(postings: DataFrame, accounts: DataFrame, threshold: float, as_of: datetime,
              days: int = DEFAULT_LOOKBACK_DAYS, detected_at: datetime | None = None,
              company: str = DEFAULT_COMPANY, method: str = "aggregate") -> DataFrame:
    """Transactions at or above ``threshold`` percent over their account mean.

    Repeated postings are all flagged.  No value is rounded.  The result does
    not depend on partitioning or row order.
    """
    scored = scored_transactions(postings, accounts, threshold, as_of, days, method)
    return stamp(scored.where(F.col("is_anomaly")), detected_at or as_of, threshold, company)


_TXNS = """
txns AS (
  SELECT p.account_id, p.account_number, a.description AS account_name, p.posted_at,
         coalesce(p.debit, 0) - coalesce(p.credit, 0) AS amount
  FROM gl_postings p JOIN gl_accounts a ON p.account_id = a.account_id
  WHERE p.posted_at >= TIMESTAMP '2023-07-01 09:00:00'
    AND coalesce(p.debit, 0) - coalesce(p.credit, 0) > 0),
stats AS (
  SELECT account_id, count(*) AS txn_count, sum(amount) AS total_amount,
         CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount,
         stddev_samp(amount) AS std_amount, min(amount) AS min_amount, max(amount) AS max_amount
  FROM txns GROUP BY account_id),
scored AS (
  SELECT t.*, s.avg_amount, s.std_amount, s.min_amount, s.max_amount, s.txn_count,
         (CAST(t.amount AS DOUBLE) - s.avg_amount) / s.avg_amount * 100 AS deviation_pct,
         t.amount * s.txn_count * 100 >= s.total_amount * 150 AS is_anomaly
  FROM txns t JOIN stats s ON t.account_id = s.account_id)
"""

ACCOUNT_STATS_SQL = "WITH " + _TXNS + """
SELECT account_id, txn_count, total_amount, avg_amount, std_amount, min_amount, max_amount FROM stats
"""

SCORED_TRANSACTIONS_SQL = "WITH " + _TXNS + "SELECT * FROM scored"

ANOMALIES_SQL = "WITH " + _TXNS + """
SELECT *, TIMESTAMP '2024-06-30 09:00:00' AS detected_at, 50.0::DOUBLE AS threshold_pct,
       'Alderbank Holdings' AS company
FROM scored WHERE is_anomaly
"""
