"""Repeated and restarted runs, checks that cannot be skipped, and exact thresholds."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerwatch.config import RunParams
from ledgerwatch.functions.columns import flag_test
from ledgerwatch.operators import replay, settings
from ledgerwatch.plans import jobs
from tests import fixtures as fx
from tests.test_replay import schedule

P = RunParams(as_of=fx.AS_OF)


def inputs(spark, threshold="50", names=fx.NAMES, recipients=None):
    return jobs.Inputs(fx.postings(spark), fx.accounts(spark, names), fx.settings(spark, threshold), recipients)


def test_flags_are_exact_for_decimal_thresholds(spark):
    rng = random.Random(5)
    rows = [(Decimal("4.43"), 3, Decimal("9.97"))]
    rows += [(Decimal(rng.randint(1, 900)) / 100, rng.randint(1, 9), Decimal(rng.randint(1, 2000)) / 100) for _ in range(300)]
    df = spark.createDataFrame(rows, "amount decimal(19,2), n long, total decimal(29,2)")
    for text in ("33.3", "50", "0.000001", "12.345678", "0", "150.25"):
        share = 1 + Fraction(text) / 100
        got = df.select(flag_test(F.col("amount"), F.col("n"), F.col("total"), float(text))).collect()
        assert [r[0] for r in got] == [Fraction(a) * n >= Fraction(t) * share for a, n, t in rows]


def test_replays_of_an_empty_schedule_are_empty(spark):
    args = fx.postings(spark), fx.accounts(spark), schedule(spark, [fx.AS_OF]).limit(0)
    for job in (replay.scheduled_replay, replay.replay_run_counts, replay.replay_as_known, replay.flag_changes):
        assert job(*args, 50.0).count() == 0
    assert replay.late_arrivals(*args).count() == 0
