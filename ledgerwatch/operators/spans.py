"""The runs of a schedule that each posting takes part in.

A run at ``as_of`` looks at postings from ``as_of - days`` to ``as_of``.  With
the run times numbered in order, a posting takes part in one unbroken span of
runs.  Everything that a replay needs follows from the two ends of these spans:

- An account's baseline changes only where a span of its postings begins or
  ends, so it is a running sum over these places.
- A posting is compared with its account's baselines where they are, packed in
  blocks of runs, and its flags are kept as spans too.

Neither postings nor flags are copied to every run.  Where a result lists the
findings of each run, they stay packed until it is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import flag_test, net_amount, ts_lit
from ledgerwatch.operators.execution import broadcast_max_rows, dimension, frozen, is_bounded
from ledgerwatch.operators.ledger import with_accounts

# Runs whose baselines are packed into one row.
BLOCK = 64

# Runs whose findings are packed into one row.  Days of the findings history are
# written in groups of this size.
PACK = 16


def _may(cut: Column) -> Column:
    """Whether ``amount`` may reach ``cut``.  Margins are far above the rounding errors of doubles; in between, decimals decide."""
    return F.col("amount").cast("double") >= cut - F.abs(cut) * 1e-9


def _surely(cut: Column) -> Column:
    """Whether ``amount`` is above ``cut`` beyond doubt."""
    return F.col("amount").cast("double") >= cut + F.abs(cut) * 1e-9


def deviation_pct(amount: Column, average: Column) -> Column:
    return (amount.cast("double") - average) / average * 100.0


class Schedule:
    """Run times, numbered from 0 in order.  ``runs`` has the ``number`` of every run."""

    def __init__(self, runs: DataFrame, days: int):
        self.spark, self.days = runs.sparkSession, days
        in_order = Window.orderBy("as_of")
        # One row for each run time, which is the length of the schedule.
        self.times = frozen(runs.select("as_of").distinct().withColumn("number", F.row_number().over(in_order).cast("long") - 1))
        self.first, self.last, self.size = self.times.agg(F.min("as_of"), F.max("as_of"), F.count(F.lit(1))).first()
        # Tables with a row for each run, run time or day of the schedule are as small as it is.
        self.small = is_bounded(runs)
        self.runs = runs.select("run_id", "as_of").join(dimension(self.times, self.small), "as_of")
        if self.size:
            stamps = self.times.groupBy(F.to_date("as_of").alias("day")).agg(
                F.array_sort(F.collect_list("as_of")).alias("stamps"), F.min("number").alias("next"))
            days_of = self.times.agg(F.explode(F.sequence(F.to_date(F.min("as_of")), F.to_date(F.max("as_of")))).alias("day"))
            later = Window.orderBy("day").rowsBetween(0, Window.unboundedFollowing)
            self.by_day = frozen(days_of.join(stamps, "day", "left").select(
                "day", "stamps", F.first("next", ignorenulls=True).over(later).alias("next")))

    def numbered(self, rows: DataFrame, at: Column, name: str) -> DataFrame:
        """Add the number of the first run at or after ``at``; it is ``size`` if there is none."""
        keyed = rows.withColumn("_at", at).withColumn("day", F.to_date("_at"))
        before = F.size(F.filter(F.coalesce("stamps", F.array().cast("array<timestamp_ntz>")), lambda s: s < F.col("_at")))
        number = F.when(F.col("_at") > ts_lit(self.last), F.lit(self.size)).otherwise(F.coalesce(F.col("next") + before, F.lit(0)))
        return (keyed.join(dimension(self.by_day, self.small), "day", "left").withColumn(name, number.cast("long"))
                .drop("_at", "day", "stamps", "next"))

    def lines(self, postings: DataFrame, accounts: DataFrame, keep: tuple[str, ...] = (), known: bool = False) -> DataFrame:
        """The working set of all runs, with the span of runs ``first`` to before ``until`` of each posting.

        If ``known``, a posting takes part only from the first run after it was loaded.
        """
        low = ts_lit(self.first) - F.expr(f"INTERVAL '{self.days}' DAY")
        rows = (postings.where(F.col("account_id").isNotNull() & (F.col("posted_at") >= low) & (F.col("posted_at") <= ts_lit(self.last)))
                .withColumn("amount", net_amount()).where("amount > 0"))
        since = F.greatest("posted_at", "loaded_at") if known else F.col("posted_at")
        left_behind = F.expr(f"posted_at + INTERVAL '{self.days}' DAY + INTERVAL '0.000001' SECOND")
        rows = self.numbered(rows.select("account_id", "account_number", "posted_at", "amount", since.alias("since"), *keep), F.col("since"), "first")
        return with_accounts(self.numbered(rows, left_behind, "until").where("first < until").drop("since"), accounts)

    def moves(self, lines: DataFrame) -> DataFrame:
        """Per account and run: postings that entered and that expired, and their amounts."""
        end = lambda at, entered: F.struct(F.col(at).alias("number"), F.lit(entered).alias("enters"))
        ends = lines.select("account_id", "amount", F.explode(F.array(end("first", True), end("until", False))).alias("end")).select(
            "account_id", "amount", "end.*").where(F.col("number") < self.size)
        side = lambda enters, value: F.coalesce(F.sum(F.when(F.col("enters") == enters, value)), F.lit(0))
        return ends.groupBy("account_id", "number").agg(
            side(True, F.lit(1)).alias("entered"), side(True, F.col("amount")).cast("decimal(29,2)").alias("entered_amount"),
            side(False, F.lit(1)).alias("expired"), side(False, F.col("amount")).cast("decimal(29,2)").alias("expired_amount"))

    def baselines(self, moves: DataFrame) -> DataFrame:
        """Count and total of each account from run ``number`` until before run ``next``, where they change again."""
        account = Window.partitionBy("account_id").orderBy("number")  # at most one row for each run
        so_far = account.rowsBetween(Window.unboundedPreceding, 0)
        return moves.select(
            "account_id", "number", F.coalesce(F.lead("number").over(account), F.lit(self.size)).alias("next"),
            F.sum(F.col("entered") - F.col("expired")).over(so_far).alias("txn_count"),
            F.sum(F.col("entered_amount") - F.col("expired_amount")).over(so_far).cast("decimal(29,2)").alias("total_amount"))

    def _candidates(self, lines: DataFrame, baselines: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame, bool]:
        """Baselines with the least amount that they flag, the ``lines`` that one of them may flag, and whether accounts are few."""
        cut = F.col("total_amount").cast("double") * ((100.0 + float(threshold)) / 100.0) / F.col("txn_count")
        cuts = frozen(baselines.where("txn_count > 0").withColumn("cut", cut))
        lowest = cuts.groupBy("account_id").agg(F.min("cut").alias("lowest"))
        few_accounts = is_bounded(lowest)
        return cuts, lines.join(dimension(lowest, few_accounts), "account_id").where(_may(F.col("lowest"))).drop("lowest"), few_accounts

    def flagged(self, lines: DataFrame, baselines: DataFrame, threshold: float) -> DataFrame:
        """The spans of runs, ``begin`` to before ``end``, in which each posting is flagged.

        Spans may touch each other, but never overlap.
        """
        cuts, candidates, few_accounts = self._candidates(lines, baselines, threshold)
        blocks = lambda a, b: F.explode(F.sequence(F.floor(F.col(a) / BLOCK), F.floor((F.col(b) - 1) / BLOCK)))
        packed = cuts.withColumn("block", blocks("number", "next")).groupBy("account_id", "block").agg(
            F.collect_list(F.struct("number", "next", "txn_count", "total_amount")).alias("known"), F.min("cut").alias("low"), F.max("cut").alias("high"))
        small = few_accounts and is_bounded(cuts, broadcast_max_rows(self.spark))
        pairs = candidates.withColumn("block", blocks("first", "until")).join(dimension(packed, small), ["account_id", "block"]).where(_may(F.col("low")))
        begin = F.greatest(F.col("first"), F.col("block") * BLOCK)
        end = F.least(F.col("until"), (F.col("block") + 1) * BLOCK)
        exact = lambda b: flag_test(F.col("amount"), b["txn_count"], b["total_amount"], threshold)
        span = lambda b: F.struct(F.greatest(begin, b["number"]).alias("begin"), F.least(end, b["next"]).alias("end"))
        there = lambda b: (b["number"] < end) & (b["next"] > begin)
        spans = F.when(_surely(F.col("high")), F.array(F.struct(begin.alias("begin"), end.alias("end")))).otherwise(
            F.transform(F.filter("known", lambda b: there(b) & exact(b)), span))
        return pairs.withColumn("span", F.explode(spans)).select(*lines.columns, "span.*")

    def packed(self, lines: DataFrame, baselines: DataFrame, threshold: float) -> DataFrame:
        """Flagged postings with their baselines, one row for each posting and ``block`` of ``PACK`` runs.

        ``averages`` has a place for each run of the block, NULL where the
        posting is not flagged; ``counts`` has the sizes of these baselines.
        """
        cuts, candidates, few_accounts = self._candidates(lines, baselines, threshold)
        number, places = F.col("number"), F.sequence(F.lit(0), F.lit(PACK - 1))
        baseline = F.struct("cut", "txn_count", "total_amount", (F.col("total_amount").cast("double") / F.col("txn_count")).alias("avg_amount"))
        known = (cuts.withColumn("number", F.explode(F.sequence("number", F.col("next") - 1)))
                 .groupBy("account_id", F.floor(number / PACK).alias("block"))
                 .agg(F.map_from_entries(F.collect_list(F.struct((number % PACK).cast("int"), baseline))).alias("at"), F.min("cut").alias("low"))
                 .select("account_id", "block", "low", F.transform(places, lambda k: F.col("at")[k]).alias("known"))
                 .withColumn("counts", F.transform("known", lambda b: b["txn_count"])))
        small = few_accounts and is_bounded(cuts, broadcast_max_rows(self.spark) // PACK)
        blocks = F.explode(F.sequence(F.floor(F.col("first") / PACK), F.floor((F.col("until") - 1) / PACK)))
        pairs = candidates.withColumn("block", blocks).join(dimension(known, small), ["account_id", "block"]).where(_may(F.col("low")))
        run = lambda k: F.col("block") * PACK + k
        exact = lambda b: flag_test(F.col("amount"), b["txn_count"], b["total_amount"], threshold)
        over = lambda b: _surely(b["cut"]) | (_may(b["cut"]) & exact(b))
        averages = F.transform("known", lambda b, k: F.when((run(k) >= F.col("first")) & (run(k) < F.col("until")) & over(b), b["avg_amount"]))
        return pairs.select("account_id", "account_number", "account_name", "posted_at", "amount", "block", "counts", averages.alias("averages"))

    def unpacked(self, packed: DataFrame) -> DataFrame:
        """One row for each run and flagged posting of ``packed``, with the posting's ``place`` in its block of runs."""
        return (packed.select("*", F.posexplode("averages").alias("place", "avg_amount")).where("avg_amount IS NOT NULL")
                .withColumn("number", F.col("block") * PACK + F.col("place")).join(dimension(self.runs, self.small), "number")
                .withColumn("txn_count", F.col("counts")[F.col("place")])
                .withColumn("deviation_pct", deviation_pct(F.col("amount"), F.col("avg_amount"))))

    def per_run(self, spans: DataFrame, begin: str, end: str, n: str, amount: str) -> DataFrame:
        """For every run time the number of ``spans`` over it and the sum of their amounts."""
        step = lambda at, sign: F.struct(F.col(at).alias("number"), F.lit(sign).alias("sign"))
        steps = (spans.select("amount", F.explode(F.array(step(begin, 1), step(end, -1))).alias("step"))
                 .groupBy("step.number").agg(F.sum("step.sign").alias("n"), F.sum(F.col("amount") * F.col("step.sign")).alias("total")))
        so_far = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)  # one row for each run time
        total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
        return self.times.join(dimension(steps, self.small), "number", "left").select(
            "number", total("n").cast("long").alias(n), total("total").cast("decimal(29,2)").alias(amount))
