"""Daily detection on the lasting journal, with baselines carried from run to run.

The journal's day sums tell how many net debits an account had on a day, and
how much they came to.  A baseline is a sum over the days of the lookback, so
the next run takes the stored baseline, adds what was loaded since and takes
away the days that expired.  Postings are read once, to compare them with
their baseline, and not for the baseline itself.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.config import DEFAULT_LOOKBACK_DAYS
from ledgerwatch.functions.columns import days_before, flag_test, ts_lit
from ledgerwatch.operators.execution import dimension
from ledgerwatch.operators.journal import CLEAN_JOURNAL_SQL
from ledgerwatch.operators.ledger import TRANSACTION_COLUMNS, transactions
from ledgerwatch.plans.nightly import Books, day_sums
from ledgerwatch.sources.versions import PART, Versions

# The books up to ``change`` are in the stored baselines, with all days from ``first_day`` on.
REACH_SCHEMA = T.StructType([T.StructField("first_day", T.DateType()), T.StructField("change", T.LongType())])
BASELINE_SCHEMA = T.StructType([T.StructField("account_id", T.LongType()), T.StructField("txn_count", T.LongType()),
                                T.StructField("total_amount", T.DecimalType(29, 2))])


def _added(*sums: DataFrame) -> DataFrame:
    every = sums[0].select(*BASELINE_SCHEMA.names)
    for more in sums[1:]:
        every = every.union(more.select(*BASELINE_SCHEMA.names))
    return every.groupBy("account_id").agg(
        F.sum("txn_count").alias("txn_count"), F.sum("total_amount").cast("decimal(29,2)").alias("total_amount")).where("txn_count != 0")


def _months(first: date, end: date) -> list[str]:
    """The months with days from ``first`` to before ``end``."""
    last = end - timedelta(days=1)
    return [f"{m // 12:04}-{m % 12 + 1:02}" for m in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)]


class Baselines:
    """Account baselines of the ``books``, stored beside them."""

    def __init__(self, books: Books):
        self.books = books
        self.stored = Versions(books.tables.spark, f"{books.tables.path}/baselines", REACH_SCHEMA)

    def _move(self, first: date) -> None:
        """Let the stored baselines begin on ``first`` and take in all loads so far."""
        reach, change = self.stored.last_said(), self.books.tables.last_change()
        if reach is None:
            rows = [self.books.day_sums(self.books.months_from(first)).where(F.col("day") >= F.lit(first))]
        elif (reach.first_day, reach.change) == (first, change):
            return
        else:
            early, late = sorted([reach.first_day, first])
            between = self.books.day_sums(_months(early, late)).where(F.col("day").between(F.lit(early), F.lit(late - timedelta(days=1))))
            sign = -1 if first > reach.first_day else 1
            signed = between.withColumns({"txn_count": F.col("txn_count") * sign, "total_amount": F.col("total_amount") * sign})
            rows = [self.stored.read("baselines", BASELINE_SCHEMA), signed,
                    self.books.moves(reach.change).where(F.col("day") >= F.lit(reach.first_day))]
        said = self.stored.spark.createDataFrame([(first, change)], REACH_SCHEMA)
        self.stored.change({"baselines": _added(*rows).withColumn(PART, F.lit("all"))}, ["all"], said)

    def at(self, as_of: datetime, days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
        """``account_id, txn_count, total_amount, avg_amount`` of the lookback before ``as_of``.

        Equals the statistics of the journal's working set.  The lookback may
        begin within a day; the rest of that day is read from the journal.
        """
        start = days_before(as_of, days)
        first = start.date() + timedelta(days=1)
        self._move(first)
        begun = self.books.journal([start.strftime("%Y-%m")]).where(
            (F.col("posted_at") >= ts_lit(start)) & (F.col("posted_at") < ts_lit(datetime(first.year, first.month, first.day))))
        return _added(self.stored.read("baselines", BASELINE_SCHEMA), day_sums(begun)).withColumn(
            "avg_amount", F.col("total_amount").cast("double") / F.col("txn_count"))


def standing_detection(books: Books, accounts: DataFrame, threshold: float, as_of: datetime,
                       days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """The journal's postings at or above ``threshold`` percent over their account's baseline.

    ``accounts`` lists every account once.
    """
    lines = transactions(books.journal(books.months_from(days_before(as_of, days))), accounts, as_of, days, keep=("posting_id",))
    scored = lines.join(dimension(Baselines(books).at(as_of, days)), "account_id")
    deviation = (F.col("amount").cast("double") - F.col("avg_amount")) / F.col("avg_amount") * 100.0
    return (scored.where(flag_test(F.col("amount"), F.col("txn_count"), F.col("total_amount"), threshold))
            .select("posting_id", *TRANSACTION_COLUMNS, "txn_count", "avg_amount", deviation.alias("deviation_pct")))


# What a run at the standard time flags if it knows the extracts of all days before.
STANDING_DETECTION_SQL = f"""
WITH j AS ({CLEAN_JOURNAL_SQL.replace("FROM gl_postings", "FROM gl_postings WHERE loaded_at < TIMESTAMP '2024-06-30'")}),
t AS (SELECT posting_id, j.account_id, j.account_number, a.description AS account_name, posted_at,
             coalesce(debit, 0) - coalesce(credit, 0) AS amount
      FROM j JOIN gl_accounts a ON j.account_id = a.account_id
      WHERE posted_at >= TIMESTAMP '2023-07-01 09:00:00' AND coalesce(debit, 0) - coalesce(credit, 0) > 0),
s AS (SELECT account_id, count(*) AS txn_count, sum(amount) AS total FROM t GROUP BY account_id)
SELECT t.*, txn_count, CAST(total AS DOUBLE) / txn_count AS avg_amount,
       (CAST(amount AS DOUBLE) - CAST(total AS DOUBLE) / txn_count) / (CAST(total AS DOUBLE) / txn_count) * 100 AS deviation_pct
FROM t JOIN s USING (account_id) WHERE amount * txn_count * 100 >= total * 150
"""
