"""Replays of scheduled runs, point-in-time backfills and lookback tuning.

A replayed run at ``as_of`` scores the transactions with ``as_of - days <=
posted_at <= as_of`` against baselines taken within that run only.  Runs that
share an ``as_of`` get the same rows under their own ids.  A schedule may have
any number of runs: postings and flags are kept as spans of runs.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.config import DEFAULT_LOOKBACK_DAYS, SWEEP_LOOKBACK_DAYS, SWEEP_THRESHOLDS
from ledgerwatch.functions.columns import whole_factors
from ledgerwatch.operators import findings
from ledgerwatch.operators.execution import dimension, frozen
from ledgerwatch.operators.order import ledger_sort
from ledgerwatch.operators.spans import PACK, Schedule, deviation_pct
from ledgerwatch.operators.windows import SlicedLedger, WindowSpec

REPLAY_SCHEMA = ("run_id long, as_of timestamp_ntz, account_id long, account_number string, account_name string, "
                 "posted_at timestamp_ntz, amount decimal(19,2), avg_amount double, txn_count long, deviation_pct double")
COUNTS_SCHEMA = "run_id long, as_of timestamp_ntz, transactions long, anomalies long, anomaly_amount decimal(29,2)"
LATE_SCHEMA = "run_id long, as_of timestamp_ntz, late_transactions long, late_amount decimal(29,2)"
CHANGES_SCHEMA = ("run_id long, as_of timestamp_ntz, posting_id long, loaded_at timestamp_ntz, account_id long, "
                  "change string")
# Findings that one task numbers and writes.
FINDINGS_PER_TASK = 2_000_000

MOVES_SCHEMA = ("as_of timestamp_ntz, account_id long, entered long, entered_amount decimal(29,2), expired long, "
                "expired_amount decimal(29,2), txn_count long, total_amount decimal(29,2), avg_amount double, previous_avg double")


def _columns(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _zero_money(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(Decimal("0.00"))).cast("decimal(29,2)")


class Replay:
    """The findings of every run of ``schedule``, each run with its own baseline."""

    def __init__(self, postings: DataFrame, accounts: DataFrame, schedule: DataFrame,
                 threshold: float, days: int = DEFAULT_LOOKBACK_DAYS):
        self.runs, self.threshold = Schedule(schedule, days), threshold
        if self.runs.size:
            lines = self.runs.lines(postings, accounts)
            self.packed = self.runs.packed(lines, self.runs.baselines(self.runs.moves(lines)), threshold)

    def rows(self) -> DataFrame:
        """One row per (run, flagged transaction)."""
        if not self.runs.size:
            return self.runs.spark.createDataFrame([], REPLAY_SCHEMA)
        return self.runs.unpacked(self.packed).select(*_columns(REPLAY_SCHEMA))

    def numbered(self, company: str, start: int) -> DataFrame:
        """All findings of ``company``, numbered from ``start`` + 1 by run time, then in ledger order.

        ``anomaly_id`` is NULL for rows that the findings history cannot hold.
        Only packed rows are sorted: running counts give the place of each
        finding within its run.  The packed rows are kept, so that all results
        agree.  Unpacked, each task has the findings of few days.
        """
        packed = frozen(self.packed.withColumn("company", F.lit(company)))
        found = packed.agg(F.sum(F.size(F.array_compact("averages")))).first()[0] or 0
        tasks = max(packed.sparkSession.sparkContext.defaultParallelism, found // FINDINGS_PER_TASK + 1)
        ranged = packed.repartitionByRange(tasks, "block", *ledger_sort()).withColumn("chunk", F.spark_partition_id())
        so_far = Window.partitionBy("chunk", "block").orderBy(*ledger_sort()).rowsBetween(Window.unboundedPreceding, 0)

        def stored(average: Column) -> Column:
            return average.isNotNull() & findings.storable(average, deviation_pct(F.col("amount"), average))
        in_block = range(PACK)
        upto = F.array(*[F.sum(F.when(stored(F.col("averages")[k]), 1).otherwise(0)).over(so_far) for k in in_block])
        # Ranges of chunks are even; by its hash one task might get several chunks.
        self.packed = frozen(ranged.repartitionByRange(tasks, "chunk").withColumn("upto", upto))

        # Runs at the same time have the same findings, which follow each other.
        twin = Window.partitionBy("number").orderBy("run_id")
        self.runs.runs = frozen(self.runs.runs.withColumn("twin", F.row_number().over(twin)).withColumn("twins", F.count(F.lit(1)).over(Window.partitionBy("number"))))
        twins = self.runs.runs.groupBy("number").agg(F.count(F.lit(1)).alias("twins"))
        sizes = self.packed.groupBy("chunk", "block").agg(F.array(*[F.max(F.col("upto")[k]) for k in in_block]).alias("sizes"))
        earlier = Window.orderBy("number", "chunk").rowsBetween(Window.unboundedPreceding, -1)  # one row for each run and task
        before = (sizes.select("chunk", "block", F.posexplode("sizes").alias("place", "n")).withColumn("number", F.col("block") * PACK + F.col("place"))
                  .join(dimension(twins, self.runs.small), "number", "left")
                  .withColumn("before", F.coalesce(F.sum(F.col("n") * F.coalesce("twins", F.lit(0))).over(earlier), F.lit(0)))
                  .groupBy("chunk", "block").agg(F.array_sort(F.collect_list(F.struct("place", "before"))).alias("before")))
        rows = self.runs.unpacked(self.packed.join(dimension(frozen(before), bounded=True), ["chunk", "block"]))
        at = F.col("place")
        number = F.col("before")[at]["before"] + (F.col("upto")[at] - 1) * F.col("twins") + F.col("twin") + F.lit(start).cast("long")
        return rows.withColumns({"threshold_pct": F.lit(float(self.threshold)), "detected_at": F.col("as_of"),
                                 "anomaly_id": F.when(findings.storable(F.col("avg_amount"), F.col("deviation_pct")), number)})


def scheduled_replay(postings: DataFrame, accounts: DataFrame, schedule: DataFrame,
                     threshold: float, days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """One row per (run, flagged transaction), each run with its own baseline."""
    return Replay(postings, accounts, schedule, threshold, days).rows()


def _run_counts(schedule: DataFrame, postings: DataFrame, accounts: DataFrame, threshold: float, days: int, known: bool) -> DataFrame:
    runs = Schedule(schedule, days)
    if not runs.size:
        return runs.spark.createDataFrame([], COUNTS_SCHEMA)
    lines = runs.lines(postings, accounts, known=known)
    moves = frozen(runs.moves(lines))
    entered = moves.groupBy("number").agg(F.sum(F.col("entered") - F.col("expired")).alias("n"))
    so_far = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)  # one row for each run time
    sizes = runs.times.join(dimension(entered, runs.small), "number", "left").select(
        "number", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("transactions"))
    hits = runs.per_run(runs.flagged(lines, runs.baselines(moves), threshold), "begin", "end", "anomalies", "anomaly_amount")
    return runs.runs.join(dimension(sizes, runs.small), "number").join(dimension(hits, runs.small), "number").select(*_columns(COUNTS_SCHEMA))


def replay_run_counts(postings: DataFrame, accounts: DataFrame, schedule: DataFrame,
                      threshold: float, days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Per run: working-set size, anomalies flagged and their exact amount."""
    return _run_counts(schedule, postings, accounts, threshold, days, known=False)


def replay_as_known(postings: DataFrame, accounts: DataFrame, schedule: DataFrame,
                    threshold: float, days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """As ``replay_run_counts``, but each run sees only rows loaded by its run time."""
    return _run_counts(schedule, postings, accounts, threshold, days, known=True)


def late_arrivals(postings: DataFrame, accounts: DataFrame, schedule: DataFrame,
                  days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Per run: rows of its window that were loaded only after it ran."""
    runs = Schedule(schedule, days)
    if not runs.size:
        return runs.spark.createDataFrame([], LATE_SCHEMA)
    lines = runs.lines(postings, accounts, keep=("loaded_at",)).where("loaded_at > posted_at")
    missing = runs.numbered(lines, F.col("loaded_at"), "loaded").withColumn("loaded", F.least("loaded", "until")).where("first < loaded")
    late = runs.per_run(missing, "first", "loaded", "late_transactions", "late_amount")
    return runs.runs.join(dimension(late, runs.small), "number").select(*_columns(LATE_SCHEMA))


def flag_changes(postings: DataFrame, accounts: DataFrame, schedule: DataFrame,
                 threshold: float, days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Between consecutive scheduled runs: posting rows newly flagged or cleared.

    Rows are identified by ``(posting_id, loaded_at)`` as a multiset.  A change
    is where a span of flagged runs begins or ends; spans that touch cancel out.
    """
    runs = Schedule(schedule.where(F.col("kind") == "scheduled"), days)
    if not runs.size:
        return runs.spark.createDataFrame([], CHANGES_SCHEMA)
    lines = runs.lines(postings, accounts, keep=("posting_id", "loaded_at"))
    found = runs.flagged(lines, runs.baselines(runs.moves(lines)), threshold)
    keys = ("posting_id", "loaded_at", "account_id")
    step = lambda at, sign: F.struct(F.col(at).alias("number"), F.lit(sign).alias("sign"))
    net = (found.select(*keys, F.explode(F.array(step("begin", 1), step("end", -1))).alias("step"))
           .where((F.col("step.number") > 0) & (F.col("step.number") < runs.size))
           .groupBy("step.number", *keys).agg(F.sum("step.sign").alias("more")).where("more != 0"))
    # Of runs at one time only the first can differ from the run before it.
    first = runs.runs.groupBy("number", "as_of").agg(F.min("run_id").alias("run_id"))
    change = F.when(F.col("more") > 0, F.lit("new")).otherwise(F.lit("cleared"))
    return (net.join(dimension(first, runs.small), "number")
            .withColumn("change", F.explode(F.array_repeat(change, F.abs("more").cast("int")))).select(*_columns(CHANGES_SCHEMA)))


def baseline_moves(postings: DataFrame, accounts: DataFrame, schedule: DataFrame,
                   days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """How account baselines move from one run time to the next: what entered the lookback and what expired.

    One row per run time and account with a change.  The totals are carried on,
    so no run reads its whole lookback again.
    """
    runs = Schedule(schedule, days)
    if not runs.size:
        return runs.spark.createDataFrame([], MOVES_SCHEMA)
    moves = frozen(runs.moves(runs.lines(postings, accounts)))
    average = F.when(F.col("txn_count") > 0, F.col("total_amount").cast("double") / F.col("txn_count"))
    before = F.lag("avg_amount").over(Window.partitionBy("account_id").orderBy("number"))
    return (moves.join(runs.baselines(moves), ["account_id", "number"]).withColumn("avg_amount", average)
            .withColumn("previous_avg", before).join(dimension(runs.times, runs.small), "number").select(*_columns(MOVES_SCHEMA)))


def lookback_sweep(postings: DataFrame, accounts: DataFrame, as_of: datetime, threshold: float,
                   lookbacks: tuple[int, ...] = SWEEP_LOOKBACK_DAYS) -> DataFrame:
    """Per lookback length: working-set size, anomalies and their amount.

    Windows share ``as_of`` and have no upper bound, so they nest; the slices
    are the rings between consecutive lookback bounds.
    """
    specs = [WindowSpec(i, as_of - timedelta(days=d), None) for i, d in enumerate(lookbacks)]
    sliced = SlicedLedger(postings, accounts, specs)
    stats = sliced.window_stats()
    flagged = sliced.flagged_pairs(threshold, stats=stats)
    sizes = stats.groupBy("window_id").agg(F.sum("txn_count").alias("transactions"))
    hits = flagged.groupBy("window_id").agg(F.count(F.lit(1)).alias("anomalies"),
                                            F.sum("amount").alias("anomaly_amount"))
    spans = postings.sparkSession.createDataFrame(
        [(i, d) for i, d in enumerate(lookbacks)], "window_id long, days int")
    return (spans.join(sizes, "window_id", "left").join(hits, "window_id", "left")
            .select("days",
                    F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
                    F.coalesce("anomalies", F.lit(0)).cast("long").alias("anomalies"),
                    _zero_money("anomaly_amount").alias("anomaly_amount")))


def threshold_sweep(baselined: DataFrame,
                    thresholds: tuple[float, ...] = SWEEP_THRESHOLDS) -> DataFrame:
    """Per candidate threshold: rows the exact test flags, their amount and rate.

    The test is monotone in the threshold, so each row passes a prefix of the
    ascending list.  One pass counts, per row, how many thresholds it passes;
    the counts are then accumulated over at most ``len(thresholds)`` groups.
    """
    ts = sorted(float(t) for t in thresholds)
    avg = F.col("total_amount").cast("double") / F.col("txn_count")
    dev = (F.col("amount").cast("double") - avg) / avg * F.lit(100.0)
    grid = F.array(*[F.lit(t) for t in ts])
    scale, whole = whole_factors(ts)
    factors = F.array(*[F.lit(f) for f in whole])
    lhs = F.col("amount") * F.col("txn_count") * F.lit(100 * scale)
    exact = F.size(F.filter(factors, lambda f: lhs >= F.col("total_amount") * f))
    fast = F.size(F.filter(grid, lambda t: t <= dev))
    near = F.exists(grid, lambda t: F.abs(dev - t) <= F.greatest(F.lit(1.0), F.abs(t)) * F.lit(1e-6))
    # Far from every threshold the double deviation decides like the exact
    # test; only rows within 1e-6 of one pay for the decimal arithmetic.
    passes = F.when(near, exact).otherwise(fast)
    per_k = baselined.groupBy(passes.alias("k")).agg(F.count(F.lit(1)).alias("n"),
                                                     F.sum("amount").alias("amt"))
    total = per_k.agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    grid = baselined.sparkSession.createDataFrame(
        [(i + 1, t) for i, t in enumerate(ts)], "k int, threshold_pct double")
    at_least = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    dense = grid.join(F.broadcast(per_k), "k", "left")
    anomalies = F.coalesce(F.sum("n").over(at_least), F.lit(0)).cast("long")
    amount = F.coalesce(F.sum("amt").over(at_least), F.lit(Decimal("0.00"))).cast("decimal(29,2)")
    out = dense.select("threshold_pct", anomalies.alias("anomalies"), amount.alias("total_amount"))
    rate = F.try_divide(F.col("anomalies").cast("double") * 100.0, total.cast("double"))
    return out.select("threshold_pct", "anomalies", "total_amount", rate.alias("rate_pct"))


_BASE = """
WITH base AS (
  SELECT p.posting_id, p.loaded_at, p.account_id, p.account_number, a.description AS account_name,
         p.posted_at, coalesce(p.debit, 0) - coalesce(p.credit, 0) AS amount
  FROM gl_postings p JOIN gl_accounts a ON p.account_id = a.account_id
  WHERE coalesce(p.debit, 0) - coalesce(p.credit, 0) > 0 AND p.posted_at IS NOT NULL),
"""


def _run_windows(runs: str, known: bool) -> str:
    loaded = " AND b.loaded_at <= r.as_of" if known else ""
    return f"""
w AS (SELECT r.run_id, r.as_of, b.* FROM ({runs}) r JOIN base b
      ON b.posted_at >= r.as_of - INTERVAL 365 DAY AND b.posted_at <= r.as_of{loaded}),
s AS (SELECT run_id, account_id, count(*) AS n, sum(amount) AS tot FROM w GROUP BY run_id, account_id),
f AS (SELECT w.*, s.n AS txn_count, CAST(s.tot AS DOUBLE) / s.n AS avg_amount,
             (CAST(w.amount AS DOUBLE) - CAST(s.tot AS DOUBLE) / s.n) / (CAST(s.tot AS DOUBLE) / s.n) * 100
               AS deviation_pct
      FROM w JOIN s USING (run_id, account_id)
      WHERE CAST(w.amount * 100 AS HUGEINT) * s.n * 100 >= CAST(s.tot * 100 AS HUGEINT) * 150)
"""


_COUNTS = """
SELECT r.run_id, r.as_of, coalesce(t.n, 0) AS transactions, coalesce(a.n, 0) AS anomalies,
       CAST(coalesce(a.amt, 0) AS DECIMAL(29,2)) AS anomaly_amount
FROM run_schedule r
LEFT JOIN (SELECT run_id, count(*) AS n FROM w GROUP BY run_id) t USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS n, sum(amount) AS amt FROM f GROUP BY run_id) a USING (run_id)
"""

REPLAY_RUN_COUNTS_SQL = _BASE + _run_windows("SELECT run_id, as_of FROM run_schedule", False) + _COUNTS

REPLAY_AS_KNOWN_SQL = _BASE + _run_windows("SELECT run_id, as_of FROM run_schedule", True) + _COUNTS

SCHEDULED_REPLAY_SQL = _BASE + _run_windows("SELECT run_id, as_of FROM run_schedule", False) + """
SELECT run_id, as_of, account_id, account_number, account_name, posted_at, amount, avg_amount,
       txn_count, deviation_pct FROM f
"""

BASELINE_MOVES_SQL = _BASE + """
t AS (SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS before FROM (SELECT DISTINCT as_of FROM run_schedule)),
w AS (SELECT t.as_of, b.account_id, b.amount,
             b.posted_at >= t.as_of - INTERVAL 365 DAY AND b.posted_at <= t.as_of AS here,
             coalesce(b.posted_at >= t.before - INTERVAL 365 DAY AND b.posted_at <= t.before, false) AS there
      FROM t JOIN base b ON b.posted_at <= t.as_of),
m AS (SELECT as_of, account_id, count(*) FILTER (here AND NOT there) AS entered,
             CAST(coalesce(sum(amount) FILTER (here AND NOT there), 0) AS DECIMAL(29,2)) AS entered_amount,
             count(*) FILTER (there AND NOT here) AS expired,
             CAST(coalesce(sum(amount) FILTER (there AND NOT here), 0) AS DECIMAL(29,2)) AS expired_amount,
             count(*) FILTER (here) AS txn_count, CAST(coalesce(sum(amount) FILTER (here), 0) AS DECIMAL(29,2)) AS total_amount,
             CAST(sum(amount) FILTER (here) AS DOUBLE) / nullif(count(*) FILTER (here), 0) AS avg_amount,
             CAST(sum(amount) FILTER (there) AS DOUBLE) / nullif(count(*) FILTER (there), 0) AS previous_avg
      FROM w GROUP BY as_of, account_id)
SELECT * FROM m WHERE entered + expired > 0
"""

LATE_ARRIVALS_SQL = _BASE + """
late AS (SELECT r.run_id, b.amount FROM run_schedule r JOIN base b
         ON b.posted_at >= r.as_of - INTERVAL 365 DAY AND b.posted_at <= r.as_of AND b.loaded_at > r.as_of)
SELECT r.run_id, r.as_of, count(l.amount) AS late_transactions,
       CAST(coalesce(sum(l.amount), 0) AS DECIMAL(29,2)) AS late_amount
FROM run_schedule r LEFT JOIN late l USING (run_id) GROUP BY r.run_id, r.as_of
"""

FLAG_CHANGES_SQL = _BASE + _run_windows(
    "SELECT run_id, as_of FROM run_schedule WHERE kind = 'scheduled'", False) + """,
runs AS (SELECT run_id, as_of, lag(run_id) OVER (ORDER BY as_of, run_id) AS prev_id
         FROM run_schedule WHERE kind = 'scheduled'),
c AS (SELECT run_id, posting_id, loaded_at, account_id, count(*) AS k FROM f
      GROUP BY run_id, posting_id, loaded_at, account_id)
SELECT x.run_id, r.as_of, x.posting_id, x.loaded_at, x.account_id,
       CASE WHEN x.diff > 0 THEN 'new' ELSE 'cleared' END AS change
FROM (
  SELECT run_id, posting_id, loaded_at, account_id, sum(sgn) AS diff FROM (
    SELECT r.run_id, c.posting_id, c.loaded_at, c.account_id, c.k AS sgn
    FROM runs r JOIN c ON c.run_id = r.run_id WHERE r.prev_id IS NOT NULL
    UNION ALL
    SELECT r.run_id, c.posting_id, c.loaded_at, c.account_id, -c.k AS sgn
    FROM runs r JOIN c ON c.run_id = r.prev_id)
  GROUP BY run_id, posting_id, loaded_at, account_id) x
JOIN runs r USING (run_id), range(CAST(abs(x.diff) AS BIGINT)) AS rep(i)
WHERE x.diff <> 0
"""

THRESHOLD_SWEEP_SQL = _BASE + """
w AS (SELECT * FROM base WHERE posted_at >= TIMESTAMP '2023-07-01 09:00:00'),
s AS (SELECT account_id, count(*) AS n, sum(amount) AS tot FROM w GROUP BY account_id),
x AS (SELECT w.amount, s.n, s.tot FROM w JOIN s USING (account_id)),
t AS (SELECT CAST(v AS DOUBLE) AS threshold_pct FROM range(0, 201, 10) r(v)),
total AS (SELECT count(*) AS n FROM w)
SELECT t.threshold_pct, count(x.amount) AS anomalies,
       CAST(coalesce(sum(x.amount), 0) AS DECIMAL(29,2)) AS total_amount,
       CASE WHEN (SELECT n FROM total) = 0 THEN NULL
            ELSE CAST(count(x.amount) AS DOUBLE) * 100 / CAST((SELECT n FROM total) AS DOUBLE) END AS rate_pct
FROM t LEFT JOIN x
  ON CAST(x.amount * 100 AS HUGEINT) * x.n * 100 >= CAST(x.tot * 100 AS HUGEINT) * CAST(100 + t.threshold_pct AS HUGEINT)
GROUP BY t.threshold_pct
"""

LOOKBACK_SWEEP_SQL = _BASE + """
l AS (SELECT CAST(unnest([30, 90, 180, 365, 730]) AS INTEGER) AS days),
w AS (SELECT l.days, b.* FROM l JOIN base b
      ON b.posted_at >= TIMESTAMP '2024-06-30 09:00:00' - to_days(l.days)),
s AS (SELECT days, account_id, count(*) AS n, sum(amount) AS tot FROM w GROUP BY days, account_id),
f AS (SELECT w.days, w.amount FROM w JOIN s USING (days, account_id)
      WHERE CAST(w.amount * 100 AS HUGEINT) * s.n * 100 >= CAST(s.tot * 100 AS HUGEINT) * 150)
SELECT l.days, coalesce(t.n, 0) AS transactions, coalesce(a.n, 0) AS anomalies,
       CAST(coalesce(a.amt, 0) AS DECIMAL(29,2)) AS anomaly_amount
FROM l
LEFT JOIN (SELECT days, count(*) AS n FROM w GROUP BY days) t USING (days)
LEFT JOIN (SELECT days, count(*) AS n, sum(amount) AS amt FROM f GROUP BY days) a USING (days)
"""
