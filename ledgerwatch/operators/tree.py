"""Totals of every account together with all accounts below it.

Each account names one parent.  Following parents ends at a top account or goes
round in a cycle, whose members all have the same accounts below them.  So each
cycle is first treated as one account, and totals are then handed up in steps
that double in length: the number of joins grows with the logarithm of the
longest chain, and no list of all pairs of accounts is made.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.execution import dimension, frozen


def cycles(parents: DataFrame) -> DataFrame:
    """``node, head`` for every node of ``parents(node, up)`` on a cycle; ``head`` is its smallest node."""
    jumps, ends = frozen(parents.where("up IS NOT NULL")), -1
    while True:
        ahead = jumps.select(F.col("node").alias("up"), F.col("up").alias("next"))
        jumps = frozen(jumps.join(dimension(ahead), "up").select("node", F.col("next").alias("up")))
        reached = jumps.select("up").distinct()
        # As many ends as after half the way: what is reached now lies on cycles only.
        if (count := reached.count()) in (0, ends):
            break
        ends = count
    round_ = frozen(parents.join(dimension(reached.withColumnRenamed("up", "node")), "node").select("node", "up", F.col("node").alias("head")))
    while True:
        ahead = round_.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("head").alias("other"))
        stepped = frozen(round_.join(dimension(ahead), "up").select(
            "node", F.col("next").alias("up"), F.least("head", "other").alias("head"), (F.col("other") < F.col("head")).alias("moved")))
        round_ = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return round_.select("node", "head")


def totals_below(parents: DataFrame, values: DataFrame, sums: list[str]) -> DataFrame:
    """``node`` and, for each of ``sums``, its total over the node and all nodes below it.

    ``parents(node, up)`` has every node once; a parent that is no node leads
    nowhere.  ``values`` has one row for each node.
    """
    known = parents.select(F.col("node").alias("up"), F.lit(True).alias("known"))
    parents = frozen(parents.join(dimension(known), "up", "left").select("node", F.when(F.col("known"), F.col("up")).alias("up")))
    heads = frozen(parents.join(dimension(cycles(parents)), "node", "left").select("node", "up", F.coalesce("head", "node").alias("head"),
                                                                                 F.col("head").isNotNull().alias("round")))
    above = heads.select(F.col("node").alias("up"), F.col("head").alias("up_head"))
    jumps = frozen(heads.where("NOT round").join(dimension(above), "up").select("node", F.col("up_head").alias("up")))
    whole = lambda c: F.sum(c).alias(c)
    total = frozen(values.join(dimension(heads.select("node", "head")), "node").groupBy(F.col("head").alias("node")).agg(*map(whole, sums)))
    while not jumps.isEmpty():
        # A node's total reaches as far down as its jump reaches up, so nothing is added twice.
        handed = total.join(dimension(jumps), "node").select(F.col("up").alias("node"), *sums)
        total = frozen(total.unionByName(handed).groupBy("node").agg(*map(whole, sums)))
        ahead = jumps.select(F.col("node").alias("up"), F.col("up").alias("next"))
        jumps = frozen(jumps.join(dimension(ahead), "up").select("node", F.col("next").alias("up")))
    return heads.select("node", "head").join(dimension(total.withColumnRenamed("node", "head")), "head").select("node", *sums)


def account_tree_anomalies(accounts: DataFrame, scored: DataFrame) -> DataFrame:
    """Transactions and anomalies of every account and all accounts below it in the chart of accounts.

    ``scored`` has the transactions with ``is_anomaly``.  Each account counts
    once, also in a cycle of parents.
    """
    money = lambda c: F.coalesce(F.sum(c), F.lit(Decimal("0.00"))).cast("decimal(29,2)")
    flagged = F.when(F.col("is_anomaly"), F.col("amount"))
    own = scored.groupBy(F.col("account_id").alias("node")).agg(
        F.count(F.lit(1)).alias("transactions"), money("amount").alias("total_amount"), F.count(flagged).alias("anomalies"), money(flagged).alias("anomaly_amount"))
    own = frozen(own)
    parents = accounts.groupBy(F.col("account_id").alias("node")).agg(F.max("parent_account_id").alias("up"))
    sums = ["accounts", "transactions", "total_amount", "anomalies", "anomaly_amount"]
    values = parents.join(dimension(own), "node", "left").fillna(0).withColumn("accounts", F.lit(1).cast("long")).select(
        "node", *sums[:2], F.coalesce("total_amount", F.lit(Decimal("0.00"))).alias("total_amount"), "anomalies",
        F.coalesce("anomaly_amount", F.lit(Decimal("0.00"))).alias("anomaly_amount"))
    below = frozen(totals_below(parents, values, sums))
    rate = F.try_divide(F.col("anomalies") * 100.0, F.col("transactions"))
    kind = {"total_amount": "decimal(29,2)", "anomaly_amount": "decimal(29,2)"}
    return (accounts.select("account_id", F.col("description").alias("account_name")).join(dimension(below.withColumnRenamed("node", "account_id")), "account_id")
            .select("account_id", "account_name", *(F.col(c).cast(kind.get(c, "long")).alias(c) for c in sums), rate.alias("rate_pct")))


ACCOUNT_TREE_SQL = """
WITH RECURSIVE up AS (
  SELECT account_id AS node, account_id AS head FROM gl_accounts
  UNION SELECT up.node, a.parent_account_id FROM up JOIN gl_accounts a ON a.account_id = up.head
        WHERE a.parent_account_id IN (SELECT account_id FROM gl_accounts)),
t AS (
  SELECT p.account_id, coalesce(p.debit, 0) - coalesce(p.credit, 0) AS amount
  FROM gl_postings p JOIN gl_accounts a ON p.account_id = a.account_id
  WHERE p.posted_at >= TIMESTAMP '2023-07-01 09:00:00' AND coalesce(p.debit, 0) - coalesce(p.credit, 0) > 0),
s AS (SELECT account_id, count(*) AS n, sum(amount) AS total FROM t GROUP BY account_id),
f AS (SELECT account_id, n, total, count(*) FILTER (amount * n * 100 >= total * 150) AS flagged,
             coalesce(sum(amount) FILTER (amount * n * 100 >= total * 150), 0) AS flagged_total
      FROM t JOIN s USING (account_id) GROUP BY ALL)
SELECT a.account_id, a.description AS account_name, count(*) AS accounts, CAST(coalesce(sum(n), 0) AS BIGINT) AS transactions,
       CAST(coalesce(sum(total), 0) AS DECIMAL(29,2)) AS total_amount, CAST(coalesce(sum(flagged), 0) AS BIGINT) AS anomalies,
       CAST(coalesce(sum(flagged_total), 0) AS DECIMAL(29,2)) AS anomaly_amount, 100.0 * sum(flagged) / sum(n) AS rate_pct
FROM gl_accounts a JOIN up ON up.head = a.account_id LEFT JOIN f ON f.account_id = up.node GROUP BY a.account_id, a.description
"""
