"""Posting filters, the catalog join and the detector's working set.

``transactions`` is one lazy plan: the lookback bound and the NULL-id filter
are pushed into the Parquet scan, the net amount is computed and filtered right
above it, and the catalog is joined last (broadcast when its size is proven
small).  Nothing is sorted; order is applied only by the output operators.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.config import DEFAULT_LOOKBACK_DAYS, ROLLUP_LOOKBACK_YEARS
from ledgerwatch.functions.columns import days_before, net_amount, ts_lit, years_before
from ledgerwatch.operators.execution import dimension
from ledgerwatch.sources.tables import account_names

TRANSACTION_COLUMNS = ("account_id", "account_number", "account_name", "posted_at", "amount")


def net_amounts(postings: DataFrame) -> DataFrame:
    """Every posting with its exact net amount; no row is dropped."""
    return postings.select("posting_id", "account_id", "posted_at",
                           net_amount().alias("amount"))


def net_debit_postings(postings: DataFrame) -> DataFrame:
    """Postings whose net amount is strictly positive (net debits)."""
    return net_amounts(postings).where(F.col("amount") > 0)


def within_days(postings: DataFrame, as_of: datetime, days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Postings from ``days`` days before ``as_of`` on, inclusive, no upper bound."""
    return postings.where(F.col("posted_at") >= ts_lit(days_before(as_of, days)))


def within_years(postings: DataFrame, as_of: datetime, years: int = ROLLUP_LOOKBACK_YEARS) -> DataFrame:
    """Postings from ``years`` calendar years before ``as_of`` on, inclusive."""
    return postings.where(F.col("posted_at") >= ts_lit(years_before(as_of, years)))


def with_accounts(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Inner join to the catalog on ``account_id``, adding ``account_name``.

    Orphan and NULL ids drop out; a catalog id listed twice gives two rows.
    """
    return postings.join(dimension(account_names(accounts)), "account_id", "inner")


def postings_with_accounts(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    joined = with_accounts(postings.select("posting_id", "account_id", "account_number",
                                           "posted_at", "debit", "credit"), accounts)
    return joined.select("posting_id", "account_id", "account_number", "account_name",
                         "posted_at", "debit", "credit")


def transactions(postings: DataFrame, accounts: DataFrame, as_of: datetime,
                 days: int = DEFAULT_LOOKBACK_DAYS, *, until: datetime | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """The detector's working set.

    Catalogued postings with ``posted_at >= as_of - days`` (clock time kept, no
    upper bound unless ``until`` is given) and a positive net amount.  Repeated
    rows all count.  ``keep`` carries extra posting columns through.
    """
    bound = F.col("posted_at") >= ts_lit(days_before(as_of, days))
    if until is not None:
        bound = bound & (F.col("posted_at") <= ts_lit(until))
    lines = (postings
             .where(F.col("account_id").isNotNull() & bound)
             .select("account_id", "account_number", "posted_at", *keep,
                     net_amount().alias("amount"))
             .where(F.col("amount") > 0))
    return with_accounts(lines, accounts).select(*TRANSACTION_COLUMNS, *keep)


def dropped_postings(postings: DataFrame, accounts: DataFrame, as_of: datetime,
                     days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Every posting the working set leaves out, with the first reason.

    Reasons in order: ``null_account``, ``orphan_account``, ``null_time``,
    ``before_lookback``, ``not_positive``.  The catalog is reduced to its
    distinct ids and left-joined, so each posting stays one row.
    """
    ids = accounts.select("account_id").distinct().withColumn("_known", F.lit(True))
    cutoff = ts_lit(days_before(as_of, days))
    amount = net_amount()
    reason = (F.when(F.col("account_id").isNull(), "null_account")
              .when(F.col("_known").isNull(), "orphan_account")
              .when(F.col("posted_at").isNull(), "null_time")
              .when(F.col("posted_at") < cutoff, "before_lookback")
              .when(amount <= 0, "not_positive"))
    return (postings.select("posting_id", "loaded_at", "account_id", "posted_at", "debit", "credit")
            .join(dimension(ids), "account_id", "left")
            .select("posting_id", "loaded_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


TRANSACTIONS_SQL = """
SELECT p.account_id, p.account_number, a.description AS account_name, p.posted_at,
       coalesce(p.debit, 0) - coalesce(p.credit, 0) AS amount
FROM gl_postings p JOIN gl_accounts a ON p.account_id = a.account_id
WHERE p.posted_at >= TIMESTAMP '2023-07-01 09:00:00'
  AND coalesce(p.debit, 0) - coalesce(p.credit, 0) > 0
"""

NET_AMOUNTS_SQL = """
SELECT posting_id, account_id, posted_at,
       CAST(coalesce(debit, 0) - coalesce(credit, 0) AS DECIMAL(19,2)) AS amount
FROM gl_postings
"""

NET_DEBIT_POSTINGS_SQL = """
SELECT posting_id, account_id, posted_at,
       CAST(coalesce(debit, 0) - coalesce(credit, 0) AS DECIMAL(19,2)) AS amount
FROM gl_postings WHERE coalesce(debit, 0) - coalesce(credit, 0) > 0
"""

POSTINGS_WITHIN_DAYS_SQL = """
SELECT * FROM gl_postings WHERE posted_at >= TIMESTAMP '2023-07-01 09:00:00'
"""

POSTINGS_WITHIN_YEAR_SQL = """
SELECT * FROM gl_postings WHERE posted_at >= TIMESTAMP '2023-06-30 09:00:00'
"""

POSTINGS_WITH_ACCOUNTS_SQL = """
SELECT p.posting_id, p.account_id, p.account_number, a.description AS account_name,
       p.posted_at, p.debit, p.credit
FROM gl_postings p JOIN gl_accounts a ON p.account_id = a.account_id
"""

DROPPED_POSTINGS_SQL = """
SELECT p.posting_id, p.loaded_at,
  CASE WHEN p.account_id IS NULL THEN 'null_account'
       WHEN k.account_id IS NULL THEN 'orphan_account'
       WHEN p.posted_at IS NULL THEN 'null_time'
       WHEN p.posted_at < TIMESTAMP '2023-07-01 09:00:00' THEN 'before_lookback'
       WHEN coalesce(p.debit, 0) - coalesce(p.credit, 0) <= 0 THEN 'not_positive' END AS reason
FROM gl_postings p LEFT JOIN (SELECT DISTINCT account_id FROM gl_accounts) k
  ON p.account_id = k.account_id
WHERE p.account_id IS NULL OR k.account_id IS NULL OR p.posted_at IS NULL
   OR p.posted_at < TIMESTAMP '2023-07-01 09:00:00'
   OR coalesce(p.debit, 0) - coalesce(p.credit, 0) <= 0
"""

JOURNAL_SCAN_SQL = """
SELECT account_id, account_number, posted_at, debit, credit FROM gl_postings
"""

ACCOUNT_SCAN_SQL = """
SELECT account_id, description AS account_name FROM gl_accounts
"""
