"""Detection against each account's median, which one huge posting barely moves.

Medians are exact.  The amounts of an account are first counted in value
ranges; only the amounts in the range that holds the middle are then sorted,
in ranges of about equal size, so an account with very many postings is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import flag_test
from ledgerwatch.operators.detect import score, with_baseline
from ledgerwatch.operators.execution import dimension, frozen
from ledgerwatch.operators.order import running_totals

# Value ranges for each doubling of the amount.
RANGES = 8


def middle_amounts(txns: DataFrame) -> DataFrame:
    """``account_id, low, high``: the two middle amounts of each account, equal if its number of rows is odd."""
    ranged = txns.select("account_id", "amount", F.floor(F.log2(F.col("amount").cast("double")) * RANGES).alias("range"))
    counts = ranged.groupBy("account_id", "range").agg(F.count(F.lit(1)).alias("n"))
    account = Window.partitionBy("account_id")  # a few hundred ranges at most
    before = F.coalesce(F.sum("n").over(account.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("n").over(account)
    middle = (counts.select("account_id", "range", "n", before.alias("before"), F.floor((total + 1) / 2).alias("first"),
                            (F.floor(total / 2) + 1).alias("second"))
              .where((F.col("before") < F.col("second")) & (F.col("before") + F.col("n") >= F.col("first"))).drop("n"))
    inside = ranged.join(dimension(frozen(middle)), ["account_id", "range"]).groupBy("account_id", "amount", "first", "second", "before").agg(
        F.count(F.lit(1)).alias("n"))
    placed = frozen(running_totals(inside, [F.col("account_id"), F.col("amount")], {"place": "n"}))
    # Places count on from account to account; an account begins after the rows below its first range.
    start = placed.groupBy("account_id").agg(F.min(F.col("place") - F.col("n")).alias("start"), F.min("before").alias("below"))
    own = placed.join(dimension(start), "account_id").withColumn("last", F.col("place") - F.col("start") + F.col("below"))
    holds = lambda rank: F.when((F.col("last") - F.col("n") < F.col(rank)) & (F.col("last") >= F.col(rank)), F.col("amount"))
    return own.groupBy("account_id").agg(F.max(holds("first")).alias("low"), F.max(holds("second")).alias("high"))


def median_detection(txns: DataFrame, accounts: DataFrame, threshold: float) -> DataFrame:
    """Transactions at or above ``threshold`` percent over their account's median, its mean, or both.

    ``by_median`` and ``by_mean`` say which; both tests are exact.
    """
    txns = frozen(txns)
    scored = score(with_baseline(txns, accounts), threshold)
    both = F.col("low") + F.col("high")
    median = (both / 2).cast("decimal(20,3)")
    return (scored.join(dimension(frozen(middle_amounts(txns))), "account_id")
            .withColumn("by_median", flag_test(F.col("amount"), F.lit(2), both, threshold)).withColumnRenamed("is_anomaly", "by_mean")
            .where("by_median OR by_mean").withColumn("median_amount", median)
            .withColumn("deviation_pct", (F.col("amount").cast("double") - median.cast("double")) / median.cast("double") * 100.0)
            .select("account_id", "account_number", "account_name", "posted_at", "amount", "median_amount", "avg_amount", "deviation_pct",
                    "by_median", "by_mean"))


MEDIAN_DETECTION_SQL = """
WITH t AS (
  SELECT p.account_id, p.account_number, a.description AS account_name, p.posted_at,
         CAST(coalesce(p.debit, 0) - coalesce(p.credit, 0) AS DECIMAL(19,2)) AS amount
  FROM gl_postings p JOIN gl_accounts a ON p.account_id = a.account_id
  WHERE p.posted_at >= TIMESTAMP '2023-07-01 09:00:00' AND coalesce(p.debit, 0) - coalesce(p.credit, 0) > 0),
o AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY amount) AS place, count(*) OVER (PARTITION BY account_id) AS n,
             sum(amount) OVER (PARTITION BY account_id) AS total FROM t),
m AS (SELECT account_id, sum(amount) * (CASE WHEN n % 2 = 1 THEN 2 ELSE 1 END) AS pair FROM o
      WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY account_id, n),
f AS (SELECT o.*, m.pair, CAST(pair * 0.5 AS DECIMAL(20,3)) AS median_amount, CAST(total AS DOUBLE) / n AS avg_amount,
             CAST(amount * 200 AS HUGEINT) * 100 >= CAST(pair * 100 AS HUGEINT) * 150 AS by_median,
             CAST(amount * 100 AS HUGEINT) * n * 100 >= CAST(total * 100 AS HUGEINT) * 150 AS by_mean FROM o JOIN m USING (account_id))
SELECT account_id, account_number, account_name, posted_at, amount, median_amount, avg_amount,
       (CAST(amount AS DOUBLE) - CAST(median_amount AS DOUBLE)) / CAST(median_amount AS DOUBLE) * 100 AS deviation_pct, by_median, by_mean
FROM f WHERE by_median OR by_mean
"""
