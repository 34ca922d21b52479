from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import detect, ledger, replay, rollup, settings
from tests import fixtures as fx


def flagged_accounts(df):
    return sorted(r.account_id for r in df.collect())


@pytest.mark.parametrize("threshold,expected", [(75.0, [5]), (0.0, [1, 2, 3, 4, 5, 6]), (101.0, [])])
def test_threshold_variations(spark, threshold, expected):
    an = detect.anomalies(fx.postings(spark), fx.accounts(spark), threshold, fx.AS_OF)
    assert flagged_accounts(an) == expected


def test_lone_posting_has_null_std(spark):
    st = {r.account_id: r for r in detect.account_stats(
        ledger.transactions(fx.postings(spark), fx.accounts(spark), fx.AS_OF)).collect()}
    assert st[3].std_amount is None and st[3].txn_count == 1
    assert st[1].txn_count == 3 and st[1].total_amount == Decimal("3000.00")


def test_window_and_aggregate_baselines_agree(spark):
    args = (fx.postings(spark), fx.accounts(spark), 50.0, fx.AS_OF)
    a = detect.scored_transactions(*args, method="aggregate")
    w = detect.scored_transactions(*args, method="window")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, w.collect()))


def test_higher_threshold_gives_subset_and_scaling_changes_nothing(spark):
    p, a = fx.postings(spark), fx.accounts(spark)
    keys = lambda df: sorted((r.account_id, r.posted_at, r.amount) for r in df.collect())
    low = keys(detect.anomalies(p, a, 10.0, fx.AS_OF))
    high = keys(detect.anomalies(p, a, 60.0, fx.AS_OF))
    assert set(high) <= set(low)
    scaled = p.select(*[(F.col(c) * 3).cast("decimal(18,2)").alias(c) if c in ("debit", "credit")
                        else F.col(c) for c in p.columns])
    base = flagged_accounts(detect.anomalies(p, a, 50.0, fx.AS_OF))
    assert flagged_accounts(detect.anomalies(scaled, a, 50.0, fx.AS_OF)) == base
    assert flagged_accounts(detect.anomalies(p.repartition(7), a, 50.0, fx.AS_OF)) == base


def test_rollup(spark):
    p, a = fx.postings(spark), fx.accounts(spark)
    ts = rollup.posting_rollup(p, a, fx.AS_OF)
    rows = ts.collect()
    assert len(rows) == 15
    assert sum(r.amount for r in rows) == Decimal("17700.40")
    assert rollup.posting_rollup(p, a, fx.AS_OF, grain="day").count() == 13
    neg = [r for r in rows if r.account_id == 5 and r.posted_at == datetime(2024, 5, 1)]
    assert neg[0].amount == Decimal("-800.00")


def test_dropped_reasons_partition_the_journal(spark):
    p, a = fx.postings(spark), fx.accounts(spark)
    dropped = ledger.dropped_postings(p, a, fx.AS_OF).collect()
    txns = ledger.transactions(p, a, fx.AS_OF).count()
    assert len(dropped) + txns == len(fx.LINES)
    reasons = sorted(r.reason for r in dropped)
    assert reasons == sorted(["null_time", "not_positive", "not_positive", "not_positive",
                              "before_lookback", "before_lookback", "orphan_account"])


def test_threshold_sweep_matches_direct_detection(spark):
    p, a = fx.postings(spark), fx.accounts(spark)
    base = detect.with_baseline(ledger.transactions(p, a, fx.AS_OF), a)
    sweep = {r.threshold_pct: r for r in replay.threshold_sweep(base, (0.0, 50.0, 75.0, 101.0)).collect()}
    for t in (0.0, 50.0, 75.0, 101.0):
        direct = detect.anomalies(p, a, t, fx.AS_OF).collect()
        assert sweep[t].anomalies == len(direct)
        assert sweep[t].total_amount == sum((r.amount for r in direct), Decimal("0.00"))


@pytest.mark.parametrize("value", ["50", " 50 ", "5e1", "+50.0"])
def test_threshold_parses(spark, value):
    assert settings.threshold_value(fx.settings(spark, value)) == 50.0


@pytest.mark.parametrize("value", [None, "50%", "50,5", "nan", "inf", ""])
def test_threshold_rejects(spark, value):
    with pytest.raises(Exception):
        settings.threshold_value(fx.settings(spark, value))


def test_threshold_missing_and_conflicting(spark):
    with pytest.raises(Exception):
        settings.threshold_value(fx.settings(spark, "50", key="Percentage Anomalias"))
    both = fx.settings(spark, "50").unionByName(fx.settings(spark, "60"))
    with pytest.raises(Exception):
        settings.threshold_value(both)
    same = fx.settings(spark, "50").unionByName(fx.settings(spark, "5e1"))
    assert settings.threshold_value(same) == 50.0


def test_seed_and_update(spark):
    stored = fx.settings(spark, "75")
    seeded = settings.seed_settings(stored).collect()
    assert [(r.setting_key, r.setting_value) for r in seeded] == [("percentage Anomalias", "75")]
    empty = stored.limit(0)
    again = settings.seed_settings(settings.seed_settings(empty))
    assert again.count() == 1
    updated = settings.update_settings(stored, [("percentage Anomalias", "60"), ("nope", "1")]).collect()
    assert [(r.setting_key, r.setting_value) for r in updated] == [("percentage Anomalias", "60")]
    with pytest.raises(ValueError):
        settings.update_settings(stored, [("a", "1"), ("a", "2")])
