"""Debits that were later reversed, each paired with the credit that cancels it.

Within an account and amount, a credit cancels the last debit that is still
open, like a closing bracket.  The number of open debits after each posting is
a running total, and a credit belongs to the debit before it on the same level.
Both steps run over equal ranges of the sorted postings, so an amount that an
account posts all the time is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import net_amount
from ledgerwatch.operators.order import running_totals, with_previous


def reversed_postings(journal: DataFrame) -> DataFrame:
    """One row for each pair of a debit and the credit that cancels it.

    ``journal`` has each posting once.  Postings are taken by time, at equal
    times debits first, then by id.  A credit without an open debit before it
    stays unpaired.
    """
    signed = (journal.select("posting_id", "account_id", "posted_at", net_amount().alias("net")).where("net != 0")
              .select("posting_id", "account_id", "posted_at", F.abs("net").alias("amount"), F.signum("net").cast("int").alias("sign")))
    in_time = [F.col("posted_at"), F.col("sign").desc(), F.col("posting_id")]
    open_debits = running_totals(signed, [F.col("account_id"), F.col("amount"), *in_time], {"open": "sign"})
    level = F.when(F.col("sign") > 0, F.col("open")).otherwise(F.col("open") + 1)
    group = ["account_id", "amount", "level"]
    placed = with_previous(open_debits.withColumn("level", level).drop("open"), [*map(F.col, group), *in_time],
                           [*group, "sign", "posting_id", "posted_at"])
    same = F.lit(True)
    for c in group:
        same &= F.col(c) == F.col(f"previous.{c}")
    return placed.where(same & (F.col("sign") < 0) & (F.col("previous.sign") > 0)).select(
        "previous.posting_id", F.col("posting_id").alias("reversed_by"), "account_id", F.col("amount").cast("decimal(19,2)").alias("amount"),
        "previous.posted_at", F.col("posted_at").alias("reversed_at"))
