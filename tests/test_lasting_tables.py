"""Lasting tables: nightly loads, corrected runs, and writes that fail midway."""

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerwatch.config import RunParams
from ledgerwatch.operators import detect, journal, ledger, rollup
from ledgerwatch.operators.execution import frozen
from ledgerwatch.plans.nightly import Books, nightly_load
from ledgerwatch.plans.standing import Baselines, standing_detection
from ledgerwatch.sources.tables import POSTINGS_SCHEMA
from tests import fixtures as fx
from tests.test_replay import schedule

P = RunParams(as_of=fx.AS_OF)


def extracts(spark, days=6, seed=3):
    """Made-up postings that are sent again later, with other accounts, times or amounts."""
    rng, rows = random.Random(seed), []
    for day in range(days):
        for _ in range(40):
            posting, loaded = rng.randint(1, 60), datetime(2024, 5, 1) + timedelta(days=day, hours=rng.randint(0, 23))
            row = (posting, posting, 1, rng.choice([1, 2, 3, 99, None]), "n", rng.choice([None, datetime(2024, rng.randint(1, 6), 5)]),
                   Decimal(rng.randint(0, 900)), rng.choice([None, Decimal(5)]), None, "GL", None, loaded)
            if not any(r[0] == posting and r[-1] == loaded for r in rows):
                rows += [row] * rng.choice([1, 1, 2])
    return spark.createDataFrame(rows, POSTINGS_SCHEMA), rows


def log_by_loop(rows, names):
    """What every load brings, one day after the other."""
    current, log = {}, []
    for day in sorted({r[-1].date() for r in rows}):
        here, before = [r for r in rows if r[-1].date() == day], set(current)
        for r in sorted(here, key=lambda r: r[-1]):
            current[r[0]] = r
        fits = lambda r: r[3] in names and r[5] is not None
        ids = {r[0] for r in here}
        books = [r for r in current.values() if fits(r)]
        log.append((day, len(here), len(ids - before), len(ids & before), sum(not fits(current[i]) for i in ids), len(books),
                    sum((r[6] - (r[7] or 0) for r in books), Decimal(0))))
    return log


def contents(df):
    return Counter(map(tuple, df.collect()))


def test_nightly_loads_keep_the_books_up_to_date(spark, scratch):
    postings, rows = extracts(spark)
    accounts, books = fx.accounts(spark), Books(spark, f"{scratch}/books")
    early = postings.where("loaded_at < TIMESTAMP '2024-05-04'")
    assert nightly_load(early, accounts, books).count() == 3
    log = nightly_load(postings, accounts, books)
    assert sorted(map(tuple, log.collect())) == log_by_loop(rows, fx.NAMES)
    for _ in range(2):  # nothing new the second time
        current = journal.current_postings(postings, accounts)
        assert contents(books.everything()) == contents(current)
        assert contents(books.rollup(fx.AS_OF)) == contents(rollup.posting_rollup(books.journal(), accounts, fx.AS_OF))
        assert contents(nightly_load(postings, accounts, books)) == contents(log)


def test_baselines_follow_loads_and_expired_days(spark, scratch):
    postings, _ = extracts(spark)
    accounts, books = fx.accounts(spark), Books(spark, f"{scratch}/books")
    # Runs go on, stand still, and go back; the loads before them change older days too.
    for loaded, as_of in [(2, datetime(2024, 3, 1, 9)), (4, datetime(2024, 3, 7, 9)), (4, datetime(2024, 3, 7, 9)),
                          (9, datetime(2024, 6, 3, 0)), (9, datetime(2024, 4, 2, 15))]:
        nightly_load(postings.where(F.col("loaded_at") < F.lit(datetime(2024, 5, loaded))), accounts, books)
        stats = detect.account_stats(ledger.transactions(books.journal(), accounts, as_of, 30))
        expected = contents(stats.select("account_id", "txn_count", "total_amount", "avg_amount"))
        assert contents(Baselines(books).at(as_of, 30)) == expected and expected
    flagged = standing_detection(books, accounts, 50.0, datetime(2024, 4, 2, 15), 30)
    same = detect.anomalies(books.journal(), accounts, 50.0, datetime(2024, 4, 2, 15), 30)
    columns = ["account_id", "posted_at", "amount", "txn_count", "avg_amount", "deviation_pct"]
    assert contents(flagged.select(columns)) == contents(same.select(columns)) and flagged.count()


def test_a_load_that_fails_midway_is_not_seen(spark, scratch, monkeypatch):
    postings, _ = extracts(spark)
    accounts, books = fx.accounts(spark), Books(spark, f"{scratch}/books")
    nightly_load(postings.where("loaded_at < TIMESTAMP '2024-05-04'"), accounts, books)
    before = [contents(x) for x in (books.journal(), books.quarantine(), books.rollup(fx.AS_OF), books.log())]
    with monkeypatch.context() as patch:
        # The journal is written by then, the rollup is not.
        patch.setattr(rollup, "aggregate", lambda lines: lines.withColumn("amount", F.raise_error(F.lit("disk full")).cast("decimal(29,2)")))
        with pytest.raises(Exception, match="disk full"):
            nightly_load(postings, accounts, books)
    assert [contents(x) for x in (books.journal(), books.quarantine(), books.rollup(fx.AS_OF), books.log())] == before
    nightly_load(postings, accounts, books)
    assert contents(books.everything()) == contents(journal.current_postings(postings, accounts))


def test_a_first_load_puts_postings_aside_only_twice(spark, scratch, monkeypatch):
    postings, _ = extracts(spark, days=1)
    sizes = []

    def counted(df):
        kept = frozen(df)
        sizes.append(kept.count())
        return kept
    monkeypatch.setattr("ledgerwatch.plans.nightly.frozen", counted)
    nightly_load(postings, fx.accounts(spark), Books(spark, f"{scratch}/books"))
    assert sum(sizes) == 2 * postings.select("posting_id").distinct().count()
