"""Ready-made jobs over a ledger folder, each a function of ``(spark, folder)``.

``folder`` holds the ledger tables as ``<name>.parquet``: ``gl_postings``,
``gl_accounts``, ``ledger_settings``, ``anomaly_history``, ``alert_recipients``
and ``run_schedule``.  Every job uses the standard run parameters (``DEFAULTS``:
run time 2024-06-30 09:00:00, 365-day lookback, threshold from the settings
table, company Alderbank Holdings) and returns a DataFrame.  Jobs that write
(findings, outbox, exports, snapshots) write into a new folder under the
session's shared checkpoint folder, never into ``folder``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.config import DEFAULTS, RunParams
from ledgerwatch.functions.columns import ts_lit
from ledgerwatch.operators import (alerts, detect, findings, history, journal as books, ledger, medians, replay, report,
                                   reversals, rollup, settings, shifts, tree)
from ledgerwatch.operators.execution import frozen, path_exists, scratch_dir
from ledgerwatch.plans import jobs, nightly, standing
from ledgerwatch.sources import export
from ledgerwatch.sources.store import FindingsStore, import_history
from ledgerwatch.sources.tables import Ledger, account_names, journal

P = DEFAULTS


def _ledger(spark: SparkSession, folder: str) -> Ledger:
    return Ledger(spark, folder)


def _inputs(lg: Ledger) -> jobs.Inputs:
    return jobs.Inputs(lg.postings, lg.accounts, lg.settings, lg.recipients)


def _threshold(lg: Ledger, params: RunParams = P) -> float:
    return settings.threshold_value(lg.settings, params.setting_key)


def _txns(lg: Ledger, params: RunParams = P) -> DataFrame:
    return ledger.transactions(lg.postings, lg.accounts, params.as_of, params.days)


def _anomalies(lg: Ledger, params: RunParams = P) -> DataFrame:
    return detect.anomalies(lg.postings, lg.accounts, _threshold(lg, params), params.as_of,
                            params.days, params.detected, params.company)


def _store(spark: SparkSession, lg: Ledger, label: str) -> FindingsStore:
    """A writable findings history holding the ledger's stored findings."""
    return import_history(lg.history, scratch_dir(spark, label))


# Scans and filters.

def journal_scan(spark: SparkSession, folder: str) -> DataFrame:
    return journal(_ledger(spark, folder).postings)


def account_scan(spark: SparkSession, folder: str) -> DataFrame:
    return account_names(_ledger(spark, folder).accounts)


def net_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.net_amounts(_ledger(spark, folder).postings)


def net_debit_postings(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.net_debit_postings(_ledger(spark, folder).postings)


def postings_within_days(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.within_days(_ledger(spark, folder).postings, P.as_of, P.days)


def postings_within_year(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.within_years(_ledger(spark, folder).postings, P.as_of)


def postings_with_accounts(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    return ledger.postings_with_accounts(lg.postings, lg.accounts)


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return _txns(_ledger(spark, folder))


def dropped_postings(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    return ledger.dropped_postings(lg.postings, lg.accounts, P.as_of, P.days)


# Settings.

def threshold_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return settings.threshold_frame(_ledger(spark, folder).settings, P.setting_key)


def settings_seed(spark: SparkSession, folder: str) -> DataFrame:
    seeded = settings.seed_settings(_ledger(spark, folder).settings)
    return settings.write_settings(seeded, scratch_dir(spark, "settings"))


def settings_update(spark: SparkSession, folder: str) -> DataFrame:
    changes = [(P.setting_key, "60"), ("no such key", "1")]
    updated = settings.update_settings(_ledger(spark, folder).settings, changes)
    return settings.write_settings(updated, scratch_dir(spark, "settings"))


# Detection.

def account_stats(spark: SparkSession, folder: str) -> DataFrame:
    return detect.account_stats(_txns(_ledger(spark, folder)))


def scored_transactions(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    return detect.scored_transactions(lg.postings, lg.accounts, _threshold(lg), P.as_of, P.days)


def anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return _anomalies(_ledger(spark, folder))


def detection_rate(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    return report.detection_rate(
        detect.scored_transactions(lg.postings, lg.accounts, _threshold(lg), P.as_of, P.days))


def load_profile(spark: SparkSession, folder: str) -> DataFrame:
    return report.load_profile(_txns(_ledger(spark, folder)))


def load_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    return report.load_profile_approx(_txns(_ledger(spark, folder)))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    return replay.threshold_sweep(detect.with_baseline(_txns(lg), lg.accounts))


def lookback_sweep(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    return replay.lookback_sweep(lg.postings, lg.accounts, P.as_of, _threshold(lg))


# Reports on a run's anomalies.

def alert_totals(spark: SparkSession, folder: str) -> DataFrame:
    return report.alert_totals(_anomalies(_ledger(spark, folder)))


def anomalies_by_account(spark: SparkSession, folder: str) -> DataFrame:
    return report.anomalies_by_account(_anomalies(_ledger(spark, folder)))


def ledger_order(spark: SparkSession, folder: str) -> DataFrame:
    return report.ledger_order(_anomalies(_ledger(spark, folder)))


def alert_preview(spark: SparkSession, folder: str) -> DataFrame:
    return report.alert_preview(_anomalies(_ledger(spark, folder)), P.preview_rows)


def alert_preview_lines(spark: SparkSession, folder: str) -> DataFrame:
    return report.preview_lines(alert_preview(spark, folder))


def alert_recipient_list(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.recipient_list(_ledger(spark, folder).recipients)


def alert_digest(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.digest(_anomalies(_ledger(spark, folder)), P.preview_rows)


def alert_outbox(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    base = scratch_dir(spark, "alerts")
    return jobs.alert_step(_anomalies(lg), lg.recipients, P, f"{base}/outbox", f"{base}/attachments")


def anomalies_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    path = export.export_csv(_anomalies(_ledger(spark, folder)), scratch_dir(spark, "export"),
                             P.detected)
    return export.read_csv(spark, path)


# Findings history.

def findings_projection(spark: SparkSession, folder: str) -> DataFrame:
    return findings.projection(_anomalies(_ledger(spark, folder)), P.created)


def findings_violations(spark: SparkSession, folder: str) -> DataFrame:
    return findings.violations(_anomalies(_ledger(spark, folder)))


def assign_finding_ids(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    return findings.assign_finding_ids(_anomalies(lg), lg.history)


def findings_append(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    store = _store(spark, lg, "findings")
    rows = jobs.checked_findings(_anomalies(lg), store.read(), P)
    written = store.append(rows)
    return spark.createDataFrame([(written,)], "rows_written long")


def detection_run(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    return jobs.detection_run(_inputs(lg), _store(spark, lg, "findings"), P)


def detection_restart(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    return jobs.detection_restart(_inputs(lg), _store(spark, lg, "findings"), P)


def main_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    base = scratch_dir(spark, "run")
    return jobs.main_run(_inputs(lg), _store(spark, lg, "findings"), P, f"{base}/outbox",
                         f"{base}/attachments")


def daily_run(spark: SparkSession, folder: str, history: str | None = None,
              now: datetime | None = None) -> DataFrame:
    """Today's run on the findings history at ``history``, which starts with the folder's stored findings."""
    lg = _ledger(spark, folder)
    base = scratch_dir(spark, "today")
    path = history or f"{base}/findings"
    store = FindingsStore(spark, path) if path_exists(spark, path) else import_history(lg.history, path)
    return jobs.daily_run(_inputs(lg), store, f"{base}/outbox", f"{base}/attachments", now)


def findings_table_setup(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    store = _store(spark, lg, "findings")
    table = f"anomaly_detections_{abs(hash(store.path)) % 10**8}"
    rows, _ = jobs.findings_table_setup(store, table, lg.settings, scratch_dir(spark, "settings"))
    return rows


def latest_findings(spark: SparkSession, folder: str) -> DataFrame:
    return history.latest_findings(_ledger(spark, folder).history)


def findings_by_run(spark: SparkSession, folder: str) -> DataFrame:
    return history.findings_by_run(_ledger(spark, folder).history)


def repeat_findings(spark: SparkSession, folder: str) -> DataFrame:
    return history.repeat_findings(_ledger(spark, folder).history)


# Clean journal.

def clean_journal_load(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    return jobs.load_journal(lg.postings, lg.accounts, scratch_dir(spark, "journal"))


def nightly_load(spark: SparkSession, folder: str, books_path: str | None = None) -> DataFrame:
    """Load the extracts that the lasting journal at ``books_path`` lacks; its whole log."""
    lg = _ledger(spark, folder)
    return nightly.nightly_load(lg.postings, lg.accounts, nightly.Books(spark, books_path or scratch_dir(spark, "books")))


def standing_detection(spark: SparkSession, folder: str, books_path: str | None = None) -> DataFrame:
    """The runs of two days in a row on the lasting journal at ``books_path``; what the second one flags.

    Each run is preceded by the load of all extracts of earlier days.
    """
    lg = _ledger(spark, folder)
    lasting = nightly.Books(spark, books_path or scratch_dir(spark, "books"))
    for as_of in (P.as_of - timedelta(days=1), P.as_of):
        arrived = F.col("loaded_at") < ts_lit(datetime(as_of.year, as_of.month, as_of.day))
        nightly.nightly_load(lg.postings.where(arrived), lg.accounts, lasting)
        flagged = standing.standing_detection(lasting, lg.accounts, _threshold(lg), as_of, P.days)
    return flagged


def double_entries(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    return books.double_entries(books.accepted(lg.postings, lg.accounts))


def monthly_trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    return books.monthly_trial_balance(books.accepted(lg.postings, lg.accounts), lg.accounts)


def reversed_postings(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    return reversals.reversed_postings(books.accepted(lg.postings, lg.accounts))


def review_worklist(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.review_worklist(_inputs(_ledger(spark, folder)), P)


# Other views of a run.

def median_detection(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    return medians.median_detection(_txns(lg), lg.accounts, _threshold(lg))


def business_changes(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    return shifts.business_changes(_txns(lg), lg.accounts, _threshold(lg))


def account_tree_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    scored = detect.scored_transactions(lg.postings, lg.accounts, _threshold(lg), P.as_of, P.days)
    return tree.account_tree_anomalies(lg.accounts, scored)


# Posting rollup.

def posting_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.publish_rollup(_inputs(_ledger(spark, folder)), P.as_of)


def posting_rollup_by_day(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    return rollup.posting_rollup(lg.postings, lg.accounts, P.as_of, grain="day")


def rollup_row_count(spark: SparkSession, folder: str) -> DataFrame:
    jobs.publish_rollup(_inputs(_ledger(spark, folder)), P.as_of)
    return rollup.rollup_status(spark)


def latest_rollup_rows(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    return rollup.latest_rows(rollup.posting_rollup(lg.postings, lg.accounts, P.as_of))


def connection_smoke(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.connection_smoke(_inputs(_ledger(spark, folder)), P.as_of)


def rollup_incremental_merge(spark: SparkSession, folder: str,
                             cut: datetime = datetime(2024, 6, 1)) -> DataFrame:
    lg = _ledger(spark, folder)
    path = scratch_dir(spark, "rollup")
    before = lg.postings.where(F.col("loaded_at") < F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz"))
    after = lg.postings.where(F.col("loaded_at") >= F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz"))
    jobs.store_rollup(rollup.posting_rollup(before, lg.accounts, P.as_of), path, f"before {cut}")
    jobs.merge_into_rollup(after, lg.accounts, P.as_of, path, f"from {cut}")
    return jobs.read_rollup(spark, path)


# Replays of the run schedule.

def scheduled_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replayed findings of every scheduled run, which are also appended to a findings history."""
    lg = _ledger(spark, folder)
    return jobs.scheduled_runs(_inputs(lg), lg.schedule, _store(spark, lg, "replay"), P)


def findings_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Detect all scheduled runs again and correct a copy of the folder's recent findings."""
    lg = _ledger(spark, folder)
    store = import_history(lg.table("recent_findings"), scratch_dir(spark, "backfill"))
    return jobs.findings_backfill(_inputs(lg), lg.schedule, store, P)


def replay_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    return replay.replay_run_counts(lg.postings, lg.accounts, lg.schedule, _threshold(lg), P.days)


def replay_as_known(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    return replay.replay_as_known(lg.postings, lg.accounts, lg.schedule, _threshold(lg), P.days)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    return replay.late_arrivals(lg.postings, lg.accounts, lg.schedule, P.days)


def flag_changes_between_runs(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    return replay.flag_changes(lg.postings, lg.accounts, lg.schedule, _threshold(lg), P.days)


def baseline_moves(spark: SparkSession, folder: str) -> DataFrame:
    lg = _ledger(spark, folder)
    return replay.baseline_moves(lg.postings, lg.accounts, lg.schedule, P.days)
