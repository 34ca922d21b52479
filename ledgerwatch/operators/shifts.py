"""Business changes: when the posting level of an account shifted most.

Every posting time but the first can split an account into two sides.  With
running counts and totals, the fall in squared differences of every split
follows at once.  The running totals are taken over equal ranges of the sorted
postings, so an account with very many of them is split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import flag_test
from ledgerwatch.operators.detect import score, with_baseline
from ledgerwatch.operators.execution import dimension, frozen
from ledgerwatch.operators.order import running_totals


def level_shifts(txns: DataFrame) -> DataFrame:
    """The split of each account that leaves the least squared differences from the means of both sides.

    Of equal splits the earliest is taken.  Accounts with one posting time or
    one amount have none.
    """
    times = txns.groupBy("account_id", "posted_at").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    placed = frozen(running_totals(times, [F.col("account_id"), F.col("posted_at")], {"n_here": "n", "total_here": "total"}))
    # Totals run on from account to account.  Counts and amounts are positive, so the smallest ones are those an account begins with.
    start = placed.groupBy("account_id").agg(F.min(F.col("n_here") - F.col("n")).alias("n_start"),
                                             F.min(F.col("total_here") - F.col("total")).alias("total_start"))
    whole = frozen(txns.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_all"), F.sum("amount").alias("total_all"),
                                           (F.var_pop("amount") * F.count(F.lit(1))).alias("squares"),
                                           F.min("amount").alias("least"), F.max("amount").alias("most")).where("least < most"))
    sides = (placed.join(dimension(start), "account_id").join(dimension(whole), "account_id")
             .withColumn("n_before", F.col("n_here") - F.col("n") - F.col("n_start"))
             .withColumn("total_before", (F.col("total_here") - F.col("total") - F.col("total_start")).cast("decimal(25,2)")).where("n_before > 0"))
    n_after = F.col("n_all") - F.col("n_before")
    apart = (F.col("total_before") * F.col("n_all").cast("decimal(12,0)")
             - F.col("total_all").cast("decimal(25,2)") * F.col("n_before").cast("decimal(12,0)")).cast("double")
    gain = apart * apart / (F.col("n_before").cast("double") * n_after.cast("double"))
    best = sides.groupBy("account_id").agg(F.min(F.struct(
        (-gain).alias("loss"), F.col("posted_at").alias("shift_at"), "n_before", "total_before", "n_all", "total_all", "squares")).alias("best")).select("account_id", "best.*")
    return best.select("account_id", "shift_at", "n_before", "total_before", (F.col("n_all") - F.col("n_before")).alias("n_after"),
                       (F.col("total_all") - F.col("total_before")).cast("decimal(25,2)").alias("total_after"),
                       (-F.col("loss") / F.col("n_all") / F.col("squares") * 100.0).alias("explained_pct"))


def business_changes(txns: DataFrame, accounts: DataFrame, threshold: float) -> DataFrame:
    """Each account's largest shift, its anomalies, and those that remain against the mean of their own side."""
    txns = frozen(txns)
    shifts = frozen(level_shifts(txns))
    flagged = score(with_baseline(txns, accounts), threshold).where("is_anomaly").select("account_id", "posted_at", "amount")
    before = F.col("posted_at") < F.col("shift_at")
    side = lambda c: F.when(before, F.col(f"{c}_before")).otherwise(F.col(f"{c}_after"))
    still = flag_test(F.col("amount"), side("n"), side("total"), threshold)
    counts = flagged.join(dimension(shifts), "account_id").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("anomalies"), F.count_if(still).alias("remaining"))
    counts = frozen(counts)
    mean = lambda s: (F.col(f"total_{s}").cast("double") / F.col(f"n_{s}")).alias(f"avg_{s}")
    return shifts.join(dimension(counts), "account_id", "left").select(
        "account_id", "shift_at", F.col("n_before").alias("txns_before"), F.col("n_after").alias("txns_after"), mean("before"), mean("after"),
        "explained_pct", F.coalesce("anomalies", F.lit(0)).alias("anomalies"), F.coalesce("remaining", F.lit(0)).alias("remaining"))


BUSINESS_CHANGES_SQL = """
WITH t AS (
  SELECT p.account_id, p.posted_at, coalesce(p.debit, 0) - coalesce(p.credit, 0) AS amount
  FROM gl_postings p JOIN gl_accounts a ON p.account_id = a.account_id
  WHERE p.posted_at >= TIMESTAMP '2023-07-01 09:00:00' AND coalesce(p.debit, 0) - coalesce(p.credit, 0) > 0),
w AS (SELECT account_id, count(*) AS n, sum(amount) AS total, var_pop(amount) * count(*) AS squares FROM t GROUP BY account_id
      HAVING min(amount) < max(amount)),
d AS (SELECT account_id, posted_at, count(*) AS k, sum(amount) AS s FROM t GROUP BY account_id, posted_at),
c AS (SELECT account_id, posted_at, sum(k) OVER before AS k1, sum(s) OVER before AS s1 FROM d
      WINDOW before AS (PARTITION BY account_id ORDER BY posted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
g AS (SELECT *, pow(CAST(s1 * n - total * k1 AS DOUBLE), 2) / (CAST(k1 AS DOUBLE) * (n - k1)) AS gain FROM c JOIN w USING (account_id) WHERE k1 > 0),
b AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY gain DESC, posted_at) = 1),
f AS (SELECT t.account_id, count(*) AS anomalies,
             count(*) FILTER (CASE WHEN t.posted_at < b.posted_at THEN amount * k1 * 100 >= s1 * 150
                                   ELSE amount * (n - k1) * 100 >= (total - s1) * 150 END) AS remaining
      FROM t JOIN b USING (account_id) WHERE amount * n * 100 >= total * 150 GROUP BY t.account_id)
SELECT account_id, posted_at AS shift_at, CAST(k1 AS BIGINT) AS txns_before, CAST(n - k1 AS BIGINT) AS txns_after, CAST(s1 AS DOUBLE) / k1 AS avg_before,
       CAST(total - s1 AS DOUBLE) / (n - k1) AS avg_after, gain / n / squares * 100 AS explained_pct,
       coalesce(anomalies, 0) AS anomalies, coalesce(remaining, 0) AS remaining
FROM b LEFT JOIN f USING (account_id)
"""
