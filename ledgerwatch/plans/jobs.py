"""Composite jobs: what a daily run, a restart or a setup actually does.

Each job reads its inputs as DataFrames, runs the operators as one lazy plan,
and writes only through the sinks in ``ledgerwatch.sources``.  Findings are
validated and frozen in a checkpoint before any write, so a failed check
writes nothing, and the write itself is one committed job.
"""

from __future__ import annotations

import logging
from urllib.parse import quote

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.config import ROLLUP_VIEW_NAME, RunParams
from ledgerwatch.functions.columns import net_amount, ts_lit
from ledgerwatch.operators import alerts, detect, findings, journal, ledger, replay, reversals, rollup, settings
from ledgerwatch.operators.execution import dimension, frozen
from ledgerwatch.operators.order import ledger_sort, with_positions
from ledgerwatch.plans.nightly import ROLLUP_SCHEMA, Books, nightly_load
from ledgerwatch.sources import export
from ledgerwatch.sources.store import STORED, FindingsStore
from ledgerwatch.sources.tables import FINDINGS_SCHEMA
from ledgerwatch.sources.versions import PART, Versions, month_part

log = logging.getLogger(__name__)

# What a stored rollup records of every load merged into it.
MERGED_LOAD = T.StructType([T.StructField("load", T.StringType())])

BACKFILL_SCHEMA = "as_of timestamp_ntz, removed long, saved long, quarantined long, first_id long, last_id long"


@dataclass
class Inputs:
    """The ledger tables a run reads."""

    postings: DataFrame
    accounts: DataFrame
    settings: DataFrame
    recipients: DataFrame | None = None


class ConstraintBreach(RuntimeError):
    """A flagged row does not fit the findings history."""


def run_anomalies(inp: Inputs, params: RunParams) -> tuple[float, DataFrame]:
    """Threshold from settings (its errors fail the run), then the flagged rows."""
    threshold = settings.threshold_value(inp.settings, params.setting_key)
    flagged = detect.anomalies(inp.postings, inp.accounts, threshold, params.as_of, params.days,
                               params.detected, params.company)
    return threshold, flagged


def require_storable(fixed: DataFrame) -> None:
    """Raise, naming the broken rules and their row counts, if any row cannot be stored."""
    broken = findings.violations(fixed).groupBy("rule").count().collect()
    if broken:
        detail = ", ".join(f"{r['rule']}: {r['count']}" for r in sorted(broken))
        raise ConstraintBreach(f"flagged rows break the findings history constraints ({detail}); "
                               "nothing written")


def checked_findings(flagged: DataFrame, history: DataFrame, params: RunParams) -> DataFrame:
    """Findings with ids after ``history``, validated and frozen; raises on a breach."""
    fixed = frozen(flagged)
    require_storable(fixed)
    return frozen(findings.findings(fixed, history, params.created))


def split_findings(flagged: DataFrame, strict: bool) -> tuple[DataFrame, DataFrame]:
    """Frozen rows that the history can hold, and the others with the rules they break.

    If ``strict``, one row of the second kind raises an error.
    """
    fixed = frozen(flagged.withColumn("broken_rules", findings.broken_rules()))
    if strict:
        require_storable(fixed)
    fits = F.size("broken_rules") == 0
    return fixed.where(fits).drop("broken_rules"), fixed.where(~fits)


def detection_run(inp: Inputs, store: FindingsStore, params: RunParams) -> DataFrame:
    """Daily run: threshold, detection, append to the history with new ids.

    Returns the appended rows as read back from the store.  Flagged rows that
    the history cannot hold go to its quarantine.  With nothing to store the
    history stays as it is and the result is empty.  Running twice appends twice.
    """
    _, flagged = run_anomalies(inp, params)
    history = store.read()
    start = history.agg(F.coalesce(F.max("anomaly_id"), F.lit(0))).collect()[0][0]
    good, bad = split_findings(flagged, params.strict)
    store.quarantine(bad)  # first, so that a run that fails here leaves the history as it was
    written = store.append(frozen(findings.findings(good, history, params.created)))
    if written == 0:
        return store.spark.createDataFrame([], FINDINGS_SCHEMA)
    return store.read().where(F.col("anomaly_id") > F.lit(start))


def detection_restart(inp: Inputs, store: FindingsStore, params: RunParams) -> DataFrame:
    """Replace whatever the run at ``detected_at`` already wrote; return the history.

    Ids continue after the largest id left once the run's rows are removed, so
    repeating the restart gives the same history.
    """
    _, flagged = run_anomalies(inp, params)
    same_run = ((F.col("detected_at") == ts_lit(params.detected))
                & (F.col("company") == F.lit(params.company)))
    remaining = store.read().where(~same_run)
    good, bad = split_findings(flagged, params.strict)
    rows = frozen(findings.findings(good, remaining, params.created))
    this_run = store.spark.range(1).select(ts_lit(params.detected).alias("detected_at"))
    store.replace_quarantined(bad.hint("rebalance"), this_run, params.company)
    store.replace_runs(rows.hint("rebalance"), this_run, params.company)
    return store.read()


def findings_table_setup(store: FindingsStore, table: str, stored_settings: DataFrame,
                         settings_path: str) -> tuple[DataFrame, DataFrame]:
    """Create the findings table if absent (keeping its rows) and seed the threshold.

    Returns the table's rows and the new settings snapshot.
    """
    store.register(table)
    seeded = settings.write_settings(settings.seed_settings(stored_settings), settings_path)
    return store.spark.table(table).select(*[f.name for f in FINDINGS_SCHEMA.fields]), seeded


def alert_row(flagged: DataFrame, recipients: DataFrame, params: RunParams) -> DataFrame:
    """The run's outbox row, frozen."""
    stamp = params.detected.strftime("%Y%m%d_%H%M%S")
    return frozen(alerts.outbox(flagged, recipients, params.company, stamp,
                                params.alerts_enabled, params.preview_rows))


def hand_over(row: DataFrame, flagged: DataFrame, params: RunParams, outbox_path: str, attachments: str) -> None:
    """For a ready alert write the CSV and append the row to the outbox.

    Every company has its own folder, and a repeated run replaces its file.
    """
    ready = row.where(F.col("status") == "ready")
    if not ready.isEmpty():
        folder = f"{attachments}/{quote(params.company, safe=' ')}"
        export.export_csv(flagged, folder, params.detected)
        ready.write.mode("append").parquet(outbox_path)


def alert_step(flagged: DataFrame, recipients: DataFrame, params: RunParams, outbox_path: str,
               attachments: str) -> DataFrame:
    """Build the run's outbox row and hand a ready alert over."""
    flagged = frozen(flagged)
    row = alert_row(flagged, recipients, params)
    hand_over(row, flagged, params, outbox_path, attachments)
    return row


def _run_and_alert(inp: Inputs, store: FindingsStore, params: RunParams, outbox_path: str,
                   attachments: str) -> dict:
    """Detection run, then the alert step; what both did.

    Findings are saved before alerting.  If the alert cannot be handed over, the
    error is logged and the findings stay saved.
    """
    threshold, flagged = run_anomalies(inp, params)
    flagged = frozen(flagged)
    good, bad = split_findings(flagged, params.strict)
    quarantined = store.quarantine(bad)  # first, so that a run that fails here leaves the history as it was
    saved = store.append(frozen(findings.findings(good, store.read(), params.created)))
    txns = ledger.transactions(inp.postings, inp.accounts, params.as_of, params.days).count()
    row = alert_row(flagged, inp.recipients, params)
    status = row.select("status").collect()[0][0]
    try:
        hand_over(row, flagged, params, outbox_path, attachments)
    except Exception:
        log.exception("the alert of %s at %s was not handed over", params.company, params.detected)
    return {"as_of": params.as_of, "threshold_pct": float(threshold), "transactions": txns,
            "anomalies": saved + quarantined, "records_saved": saved, "records_quarantined": quarantined,
            "alert_status": status, "completed_at": params.created}


def _summary(spark: SparkSession, done: dict, schema: str) -> DataFrame:
    return spark.createDataFrame([tuple(done[c.split()[0]] for c in schema.split(", "))], schema)


def main_run(inp: Inputs, store: FindingsStore, params: RunParams, outbox_path: str,
             attachments: str) -> DataFrame:
    """Detection run, then the alert step; one summary row."""
    return _summary(store.spark, _run_and_alert(inp, store, params, outbox_path, attachments),
                    "threshold_pct double, transactions long, anomalies long, records_saved long, "
                    "alert_status string, completed_at timestamp_ntz")


def daily_run(inp: Inputs, store: FindingsStore, outbox_path: str, attachments: str,
              now: datetime | None = None, params: RunParams = RunParams()) -> DataFrame:
    """Today's run on a lasting history: detection at the present time, then the alert step.

    Every call appends to what ``store`` holds.  Returns one summary row with
    the size of the history afterwards.
    """
    params = params.with_(as_of=now or datetime.now(), detected_at=None, created_at=None)
    done = _run_and_alert(inp, store, params, outbox_path, attachments)
    return _summary(store.spark, done | {"history_rows": store.read().count()},
                    "as_of timestamp_ntz, threshold_pct double, transactions long, anomalies long, records_saved long, "
                    "records_quarantined long, alert_status string, history_rows long")


def load_journal(postings: DataFrame, accounts: DataFrame, folder: str) -> DataFrame:
    """Bring the clean journal and its quarantine at ``folder`` up to date; return both.

    An extract that is already in them changes nothing.
    """
    books = Books(postings.sparkSession, folder)
    nightly_load(postings, accounts, books)
    return books.everything()


def review_worklist(inp: Inputs, params: RunParams) -> DataFrame:
    """Flagged postings of the clean journal, with what a reviewer looks up first.

    Shows for each whether a credit cancels it, how many other entries are
    equal to it, and the balance of its journal entry.
    """
    threshold = settings.threshold_value(inp.settings, params.setting_key)
    books = frozen(journal.accepted(inp.postings, inp.accounts))
    txns = ledger.transactions(books, inp.accounts, params.as_of, params.days, keep=("posting_id", "journal_id"))
    flag = detect.flag_test(F.col("amount"), F.col("txn_count"), F.col("total_amount"), threshold)
    flagged = frozen(detect.with_baseline(txns, inp.accounts).where(flag))
    # Few postings are flagged; the lookups keep only rows that concern these.
    entries = (books.join(dimension(flagged.select("journal_id").distinct()), "journal_id").groupBy("journal_id")
               .agg(F.count(F.lit(1)).alias("entry_postings"), F.sum(net_amount()).cast("decimal(29,2)").alias("entry_balance")))
    entries = frozen(entries)
    cancelled = reversals.reversed_postings(books).select("posting_id", "reversed_by")
    twice = journal.double_entries(books).select(F.explode("posting_ids").alias("posting_id"), (F.col("postings") - 1).alias("copies"))
    return (flagged.join(cancelled, "posting_id", "left").join(twice, "posting_id", "left").join(dimension(entries), "journal_id", "left")
            .select("posting_id", "journal_id", "account_id", "account_number", "account_name", "posted_at", "amount", "avg_amount",
                    ((F.col("amount").cast("double") - F.col("avg_amount")) / F.col("avg_amount") * 100.0).alias("deviation_pct"), "reversed_by",
                    F.coalesce("copies", F.lit(0)).cast("long").alias("copies"), "entry_postings", "entry_balance"))


def publish_rollup(inp: Inputs, as_of: datetime, name: str = ROLLUP_VIEW_NAME) -> DataFrame:
    return rollup.publish(rollup.posting_rollup(inp.postings, inp.accounts, as_of), name)


def connection_smoke(inp: Inputs, as_of: datetime, name: str = ROLLUP_VIEW_NAME) -> DataFrame:
    """Publish the rollup, then list its status, count and five latest rows as text."""
    publish_rollup(inp, as_of, name)
    return rollup.smoke_lines(inp.postings.sparkSession, name)


def _rollups(spark: SparkSession, path: str) -> Versions:
    return Versions(spark, path, MERGED_LOAD)


def store_rollup(rollup_df: DataFrame, path: str, load: str) -> None:
    """Start a stored rollup, kept by posting month, with the postings of ``load``."""
    _add_to_rollup(rollup_df, path, load)


def merge_into_rollup(new_lines: DataFrame, accounts: DataFrame, as_of: datetime, path: str, load: str) -> None:
    """Add newly loaded postings to a stored rollup instead of rebuilding it.

    Only the months that they touch are read back and rewritten.  ``load``
    names these postings; it is recorded with the data, so merging it again
    changes nothing.
    """
    _add_to_rollup(rollup.aggregate(rollup.rollup_lines(new_lines, accounts, as_of)), path, load)


def _add_to_rollup(sums: DataFrame, path: str, load: str) -> None:
    spark = sums.sparkSession
    stored = _rollups(spark, path)
    if not stored.log().where(F.col("load") == load).isEmpty():
        return
    delta = frozen(sums.select(*ROLLUP_SCHEMA.names))
    touched = sorted(r[0] for r in delta.select(month_part()).distinct().collect())  # months are few
    merged = (stored.read("rollup", ROLLUP_SCHEMA, touched).unionByName(delta).groupBy(*rollup.ROLLUP_KEYS)
              .agg(F.sum("amount").cast("decimal(29,2)").alias("amount")))
    stored.change({"rollup": frozen(merged.withColumn(PART, month_part()))}, touched, spark.createDataFrame([(load,)], MERGED_LOAD))


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    return _rollups(spark, path).read("rollup", ROLLUP_SCHEMA)


def _split_numbered(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the history stores of numbered findings, and what its quarantine does."""
    fits = findings.storable(F.col("avg_amount"), F.col("deviation_pct"))
    good = findings.projection(rows.where(fits), F.col("detected_at"), keep=("anomaly_id",)).select(*STORED)
    bad = rows.where(~fits).select(
        "account_id", "account_number", "account_name", "posted_at", "amount", "avg_amount", "deviation_pct", "threshold_pct",
        "detected_at", "company", findings.broken_rules().alias("broken_rules"))
    return good, frozen(bad)


def _last_id(history: DataFrame) -> int:
    return history.agg(F.coalesce(F.max("anomaly_id"), F.lit(0))).first()[0]


def _add_numbered(rows: DataFrame, store: FindingsStore) -> None:
    good, bad = _split_numbered(rows)
    store.quarantine(bad)
    store.append(good)


def replay_to_history(replayed: DataFrame, store: FindingsStore, threshold: float,
                      company: str) -> DataFrame:
    """Append any replayed rows with ``detected_at`` equal to their run time; return ``replayed``.

    Rows that the history cannot hold go to its quarantine.  They come last in
    the order, so the others are numbered without a gap.
    """
    fits = findings.storable(F.col("avg_amount"), F.col("deviation_pct"))
    stamped = replayed.withColumns({"threshold_pct": F.lit(float(threshold)), "detected_at": F.col("as_of"), "company": F.lit(company)})
    placed = with_positions(stamped, [~fits, F.col("detected_at").asc()] + ledger_sort(), name="anomaly_id", start=_last_id(store.read()))
    _add_numbered(placed, store)
    return placed.select(*replayed.columns)


def scheduled_runs(inp: Inputs, schedule: DataFrame, store: FindingsStore, params: RunParams) -> DataFrame:
    """Detect every run of ``schedule``, add its findings to the history as ``replay_to_history`` does, and return them.

    The findings stay packed until they are written, so none is sorted or kept on its own.
    """
    threshold = settings.threshold_value(inp.settings, params.setting_key)
    found = replay.Replay(inp.postings, inp.accounts, schedule, threshold, params.days)
    if found.runs.size:
        _add_numbered(found.numbered(params.company, _last_id(store.read())), store)
    return found.rows()


def findings_backfill(inp: Inputs, schedule: DataFrame, store: FindingsStore, params: RunParams) -> DataFrame:
    """Detect every run of ``schedule`` again and store the result in place of what its history holds.

    Corrects runs that stopped midway, were written twice, or missed late
    postings.  Only rows of ``params.company`` at the run times are replaced.
    Doing it again gives the same history.  Returns one row for each run time.
    """
    threshold = settings.threshold_value(inp.settings, params.setting_key)
    times = frozen(schedule.groupBy("as_of").agg(F.min("run_id").alias("run_id")))
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    found = replay.Replay(inp.postings, inp.accounts, times, threshold, params.days)
    if not found.runs.size:
        return store.spark.createDataFrame([], BACKFILL_SCHEMA)
    own = times.select(F.col("as_of").alias("detected_at"), F.lit(params.company).alias("company"))
    history = store.read()
    removed = frozen(history.join(dimension(own), ["detected_at", "company"], "left_semi").groupBy("detected_at").agg(F.count(F.lit(1)).alias("removed")))
    rows = found.numbered(params.company, _last_id(history.join(dimension(own), ["detected_at", "company"], "left_anti")))
    written = frozen(rows.groupBy("detected_at").agg(F.count("anomaly_id").alias("saved"), F.count_if(F.col("anomaly_id").isNull()).alias("quarantined"),
                                                     F.min("anomaly_id").alias("first_id"), F.max("anomaly_id").alias("last_id")))
    good, bad = _split_numbered(rows)
    store.replace_quarantined(bad.hint("rebalance", "detected_at"), own, params.company)
    store.replace_runs(good, own, params.company)
    return (times.withColumnRenamed("as_of", "detected_at").join(dimension(removed), "detected_at", "left").join(dimension(written), "detected_at", "left")
            .select(F.col("detected_at").alias("as_of"), none("removed"), none("saved"), none("quarantined"), "first_id", "last_id"))
