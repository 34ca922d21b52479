"""Detection over many lookback windows in one job.

A replay of daily runs, a lookback sweep and a point-in-time backfill all score
the same postings against several windows ``[lo, hi]``.  Copying every posting
once per window would multiply the data by the number of runs before any
aggregation.  Instead the timeline is cut at every window bound into disjoint
slices; postings are aggregated per (account, slice) with map-side partial
aggregation, and a window's account baseline is the sum of its slices.  Only
the per-slice aggregates are copied to the windows that cover them, and their
number depends on accounts and runs, not on postings.

Flags still need each posting per covering window, because the output has one
row per (run, flagged posting).  That copy happens against a broadcast table of
(slice, window) pairs whose size is bounded by the run schedule, immediately
followed by the exact flag test, in one pipelined stage.

Each slice is found for a posting by an equi-join on its calendar day to a small
(day, slice) table followed by a range check: an interval join without a
nested-loop or cross join.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.functions.columns import flag_test, net_amount, ts_lit
from ledgerwatch.operators.execution import broadcast_max_rows, dimension, is_bounded
from ledgerwatch.operators.ledger import with_accounts

ONE_MICRO = timedelta(microseconds=1)


@dataclass(frozen=True)
class WindowSpec:
    """Lookback window ``[lo, hi]``, inclusive; ``hi`` None means no upper bound."""

    window_id: int
    lo: datetime
    hi: datetime | None


def windows_frame(spark: SparkSession, windows: list[WindowSpec]) -> DataFrame:
    schema = T.StructType([T.StructField("window_id", T.LongType()),
                           T.StructField("lo", T.TimestampNTZType()),
                           T.StructField("hi", T.TimestampNTZType())])
    return spark.createDataFrame([(w.window_id, w.lo, w.hi) for w in windows], schema)


class SlicedLedger:
    """Working-set postings assigned to the disjoint slices of a set of windows."""

    def __init__(self, postings: DataFrame, accounts: DataFrame, windows: list[WindowSpec],
                 keep: tuple[str, ...] = ()):
        if not windows:
            raise ValueError("at least one window is needed")
        self.spark = postings.sparkSession
        self.windows = windows
        self.accounts = accounts
        cuts = sorted({w.lo for w in windows} | {w.hi + ONE_MICRO for w in windows if w.hi is not None})
        self.cuts = cuts
        self.open_ended = any(w.hi is None for w in windows)
        index = {c: i for i, c in enumerate(cuts)}
        last = len(cuts) - 1
        # (window, slice) pairs: slice i spans [cuts[i], cuts[i+1]); the last
        # slice is open-ended and used only by windows without an upper bound.
        pairs = []
        for w in windows:
            top = last if w.hi is None else index[w.hi + ONE_MICRO] - 1
            pairs.append((w.window_id, index[w.lo], top))
        self.window_slices = dimension(
            self.spark.createDataFrame(pairs, "window_id long, first int, last int").where("first <= last")
            .select("window_id", F.explode(F.sequence("first", "last")).alias("slice_id")))
        days = []
        for i in range(last):
            d = cuts[i].date()
            end = (cuts[i + 1] - ONE_MICRO).date()
            while d <= end:
                days.append((d, i, cuts[i], cuts[i + 1]))
                d += timedelta(days=1)
        self.day_slices = self.spark.createDataFrame(
            days, "day date, slice_id int, slice_start timestamp_ntz, slice_end timestamp_ntz")
        self.keep = keep
        self.lines = self._lines(postings)

    def _lines(self, postings: DataFrame) -> DataFrame:
        bound = F.col("posted_at") >= ts_lit(self.cuts[0])
        if not self.open_ended:
            bound = bound & (F.col("posted_at") < ts_lit(self.cuts[-1]))
        lines = (postings.where(F.col("account_id").isNotNull() & bound)
                 .select("account_id", "account_number", "posted_at", *self.keep,
                         net_amount().alias("amount"))
                 .where(F.col("amount") > 0))
        txns = with_accounts(lines, self.accounts)
        inner = (txns.where(F.col("posted_at") < ts_lit(self.cuts[-1]))
                 .join(dimension(self.day_slices), F.to_date("posted_at") == F.col("day"))
                 .where((F.col("posted_at") >= F.col("slice_start"))
                        & (F.col("posted_at") < F.col("slice_end")))
                 .drop("day", "slice_start", "slice_end"))
        if self.open_ended:
            tail = (txns.where(F.col("posted_at") >= ts_lit(self.cuts[-1]))
                    .withColumn("slice_id", F.lit(len(self.cuts) - 1)))
            inner = inner.unionByName(tail)
        return inner

    def _stats_bounded(self) -> bool:
        per_window = max(1, broadcast_max_rows(self.spark) // max(1, len(self.windows)))
        return is_bounded(self.accounts.select("account_id"), per_window)

    def window_stats(self, lines: DataFrame | None = None) -> DataFrame:
        """Per (window, account): transaction count and exact total, from slice aggregates."""
        src = self.lines if lines is None else lines
        per_slice = src.groupBy("account_id", "slice_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
        return (per_slice.join(self.window_slices, "slice_id")
                .groupBy("window_id", "account_id")
                .agg(F.sum("n").alias("txn_count"),
                     F.sum("total").cast("decimal(29,2)").alias("total_amount")))

    def pairs(self, lines: DataFrame | None = None) -> DataFrame:
        """Every (window, working-set posting) pair: postings copied to covering windows."""
        src = self.lines if lines is None else lines
        return src.join(self.window_slices, "slice_id")

    def candidates(self, threshold: float, stats: DataFrame, lines: DataFrame | None = None) -> DataFrame:
        """Working-set rows that could be flagged in at least one window.

        A row is flagged in a window only if its amount reaches that window's
        cutoff ``total * (100 + threshold) / (100 * count)``.  Rows below the
        account's lowest cutoff over all windows are dropped before they are
        copied to windows.  The bound is taken in doubles with a relative
        margin far above their rounding error, so no flaggable row is lost;
        the exact decimal test still decides every flag.
        """
        src = self.lines if lines is None else lines
        factor = (100.0 + float(threshold)) / 100.0
        cut = stats.groupBy("account_id").agg(
            F.min(F.col("total_amount").cast("double") * F.lit(factor) / F.col("txn_count"))
            .alias("_cut"))
        margin = F.when(F.col("_cut") > 0, F.lit(1 - 1e-9)).otherwise(F.lit(1 + 1e-9))
        return (src.join(dimension(cut, self._accounts_bounded()), "account_id")
                .where(F.col("amount").cast("double") >= F.col("_cut") * margin)
                .drop("_cut"))

    def _accounts_bounded(self) -> bool:
        return is_bounded(self.accounts.select("account_id"))

    def flagged_pairs(self, threshold: float, stats: DataFrame | None = None,
                      lines: DataFrame | None = None, pair_filter=None) -> DataFrame:
        """Flagged (window, posting) pairs, copying only candidate rows to windows."""
        st = self.window_stats() if stats is None else stats
        pairs = self.pairs(self.candidates(threshold, st, lines))
        if pair_filter is not None:
            pairs = pair_filter(pairs)
        return self.scored_pairs(threshold, stats=st, pairs=pairs).where(F.col("is_anomaly"))

    def scored_pairs(self, threshold: float, stats: DataFrame | None = None,
                     pairs: DataFrame | None = None) -> DataFrame:
        """Pairs with their window baseline, deviation and exact flag."""
        st = self.window_stats() if stats is None else stats
        pr = self.pairs() if pairs is None else pairs
        joined = pr.join(dimension(st, self._stats_bounded()), ["window_id", "account_id"])
        avg = F.col("total_amount").cast("double") / F.col("txn_count")
        return joined.select(
            "*", avg.alias("avg_amount"),
            ((F.col("amount").cast("double") - avg) / avg * F.lit(100.0)).alias("deviation_pct"),
            flag_test(F.col("amount"), F.col("txn_count"), F.col("total_amount"),
                      threshold).alias("is_anomaly"))
