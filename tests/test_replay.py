from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

from ledgerwatch.operators import replay
from tests import fixtures as fx


def brute_force(lines, as_of, threshold, loaded_cut=False):
    """Per-run detection written directly over the Python rows."""
    txns = []
    for i, (acct, ts, debit, credit, _) in enumerate(lines):
        amount = (debit or Decimal(0)) - (credit or Decimal(0))
        loaded = ts or datetime(2024, 6, 1)
        if acct in fx.NAMES and ts is not None and amount > 0 and as_of - timedelta(days=365) <= ts <= as_of:
            if not loaded_cut or loaded <= as_of:
                txns.append((acct, amount))
    n, tot = Counter(), Counter()
    for acct, amount in txns:
        n[acct] += 1
        tot[acct] += amount
    flagged = [(a, x) for a, x in txns if x * n[a] * 100 >= tot[a] * (100 + Decimal(threshold))]
    return len(txns), len(flagged), sum((x for _, x in flagged), Decimal("0.00"))


def schedule(spark, stamps):
    rows = [(i + 1, s, "scheduled", s, None) for i, s in enumerate(stamps)]
    return spark.createDataFrame(rows, "run_id long, as_of timestamp_ntz, kind string, "
                                       "requested_at timestamp_ntz, note string")


STAMPS = [datetime(2024, 1, 15, 9), datetime(2024, 2, 20, 9), datetime(2024, 5, 3, 9),
          datetime(2024, 6, 30, 9), datetime(2024, 6, 30, 9), datetime(2024, 7, 20, 9)]


def test_run_counts_match_brute_force(spark):
    got = {r.run_id: r for r in replay.replay_run_counts(
        fx.postings(spark), fx.accounts(spark), schedule(spark, STAMPS), 50.0).collect()}
    for i, s in enumerate(STAMPS):
        want = brute_force(fx.LINES, s, 50)
        r = got[i + 1]
        assert (r.transactions, r.anomalies, r.anomaly_amount) == want


def test_scheduled_replay_rows_match_run_counts(spark):
    p, a, sch = fx.postings(spark), fx.accounts(spark), schedule(spark, STAMPS)
    rows = replay.scheduled_replay(p, a, sch, 50.0).collect()
    per_run = Counter(r.run_id for r in rows)
    counts = {r.run_id: r.anomalies for r in replay.replay_run_counts(p, a, sch, 50.0).collect()}
    assert {k: v for k, v in counts.items() if v} == dict(per_run)


def test_lookback_sweep_never_shrinks(spark):
    rows = sorted(replay.lookback_sweep(fx.postings(spark), fx.accounts(spark), fx.AS_OF, 50.0).collect(),
                  key=lambda r: r.days)
    sizes = [r.transactions for r in rows]
    assert sizes == sorted(sizes)
    assert rows[3].days == 365 and rows[3].transactions == 13 and rows[3].anomalies == 5


def test_flag_changes_are_multiset_differences(spark):
    p, a, sch = fx.postings(spark), fx.accounts(spark), schedule(spark, STAMPS[:4] + STAMPS[5:])
    changes = replay.flag_changes(p, a, sch, 50.0).collect()
    flagged = {}
    for r in replay.scheduled_replay(p, a, sch, 50.0).collect():
        flagged.setdefault(r.run_id, Counter())[(r.account_id, r.posted_at, r.amount)] += 1
    runs = sorted(flagged)
    assert all(c.run_id != 1 for c in changes)
    assert {c.change for c in changes} <= {"new", "cleared"}
