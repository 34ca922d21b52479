"""The clean journal: current versions of postings, and reports on them.

An extract holds copies and re-sent versions of a posting.  The journal keeps
the latest version of each and sets aside those without a usable account or time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import net_amount
from ledgerwatch.operators.execution import dimension

JOURNAL_COLUMNS = ("posting_id", "journal_id", "line_no", "account_id", "account_number", "posted_at", "debit",
                   "credit", "memo", "source_system", "document_ref", "loaded_at")


def judged(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``reject_reason``, NULL for postings with a known account and a time."""
    known = accounts.where("account_id IS NOT NULL").select("account_id", F.lit(True).alias("known")).distinct()
    reason = (F.when(F.col("account_id").isNull(), "null_account").when(F.col("known").isNull(), "orphan_account")
              .when(F.col("posted_at").isNull(), "null_time"))
    return postings.join(dimension(known), "account_id", "left").select(*postings.columns, reason.alias("reject_reason"))


def current_postings(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """The latest version of every posting, with its ``versions`` and ``reject_reason``."""
    rest = [c for c in JOURNAL_COLUMNS if c not in ("posting_id", "loaded_at")]
    latest = postings.groupBy("posting_id").agg(F.max(F.struct("loaded_at", *rest)).alias("row"),
                                                F.size(F.collect_set("loaded_at")).cast("long").alias("versions"))
    return judged(latest.select("posting_id", "row.*", "versions").select(*JOURNAL_COLUMNS, "versions"), accounts)


def accepted(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    return current_postings(postings, accounts).where("reject_reason IS NULL")


def double_entries(journal: DataFrame) -> DataFrame:
    """Postings entered more than once under different ids, and the money they count twice."""
    keys = ("account_id", "posted_at", "amount", "source_system", "document_ref")
    groups = journal.withColumn("amount", net_amount()).where("amount != 0").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("postings"), F.array_sort(F.collect_list("posting_id")).alias("posting_ids"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
    excess = (F.col("amount") * (F.col("postings") - 1)).cast("decimal(29,2)")
    return groups.where("postings > 1").select(*keys, "postings", "posting_ids", excess.alias("excess_amount"),
                                               "first_loaded_at", "last_loaded_at")


def monthly_trial_balance(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Opening balance, both sides and closing balance of each account and month with postings."""
    side = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(f"{c}s")
    months = journal.groupBy("account_id", F.trunc(F.to_date("posted_at"), "month").alias("month")).agg(side("debit"), side("credit"))
    # An account has one row for each month by now, so its window stays small.
    earlier = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.col("debits") - F.col("credits")).over(earlier), F.lit(0)).cast("decimal(29,2)")
    names = accounts.groupBy("account_id").agg(F.min(F.struct("account_number", F.col("description").alias("account_name"))).alias("name"))
    return (months.withColumn("opening", opening).join(dimension(names), "account_id")
            .select("account_id", "month", "name.*", "opening", "debits", "credits",
                    (F.col("opening") + F.col("debits") - F.col("credits")).cast("decimal(29,2)").alias("closing")))


CLEAN_JOURNAL_SQL = """
SELECT posting_id, journal_id, line_no, account_id, account_number, posted_at, debit, credit, memo, source_system,
       document_ref, loaded_at, versions,
       CASE WHEN account_id IS NULL THEN 'null_account'
            WHEN account_id NOT IN (SELECT account_id FROM gl_accounts WHERE account_id IS NOT NULL) THEN 'orphan_account'
            WHEN posted_at IS NULL THEN 'null_time' END AS reject_reason
FROM (SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY loaded_at DESC NULLS LAST) AS place,
             count(DISTINCT loaded_at) OVER (PARTITION BY posting_id) AS versions FROM gl_postings)
WHERE place = 1
"""

_ACCEPTED = f"WITH j AS (SELECT * FROM ({CLEAN_JOURNAL_SQL}) WHERE reject_reason IS NULL)"

DOUBLE_ENTRIES_SQL = _ACCEPTED + """
SELECT account_id, posted_at, coalesce(debit, 0) - coalesce(credit, 0) AS amount, source_system, document_ref,
       count(*) AS postings, list(posting_id ORDER BY posting_id) AS posting_ids,
       CAST((coalesce(debit, 0) - coalesce(credit, 0)) * (count(*) - 1) AS DECIMAL(29,2)) AS excess_amount,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM j WHERE coalesce(debit, 0) - coalesce(credit, 0) != 0
GROUP BY account_id, posted_at, coalesce(debit, 0) - coalesce(credit, 0), source_system, document_ref HAVING count(*) > 1
"""

MONTHLY_TRIAL_BALANCE_SQL = _ACCEPTED + """,
m AS (SELECT account_id, CAST(date_trunc('month', posted_at) AS DATE) AS month,
             coalesce(sum(debit), 0) AS debits, coalesce(sum(credit), 0) AS credits FROM j GROUP BY ALL),
b AS (SELECT *, sum(debits - credits) OVER (PARTITION BY account_id ORDER BY month) AS closing FROM m),
a AS (SELECT DISTINCT account_id, account_number, description AS account_name FROM gl_accounts)
SELECT account_id, month, account_number, account_name, closing - debits + credits AS opening, debits, credits, closing
FROM b JOIN a USING (account_id)
"""
