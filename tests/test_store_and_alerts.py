import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ledgerwatch.operators import detect, order
from ledgerwatch.plans import jobs
from ledgerwatch.sources import export
from tests import fixtures as fx
from tests.test_replay import schedule


def _inputs(spark, names=fx.NAMES):
    return jobs.Inputs(fx.postings(spark), fx.accounts(spark, names), fx.settings(spark))


def test_positions_match_a_sort(spark):
    random.seed(7)
    rows = [(random.choice([None, 1, 2, 3]), datetime(2024, 1, 1) + timedelta(hours=random.randint(0, 50)),
             Decimal(random.randint(1, 5)), random.choice(["a", "b", None]), "n") for _ in range(500)]
    df = spark.createDataFrame(rows, "account_id long, posted_at timestamp_ntz, amount decimal(19,2), "
                                     "account_number string, account_name string").repartition(5)
    placed = order.with_positions(df, order.ledger_sort(), start=100).collect()
    assert sorted(r.position for r in placed) == list(range(101, 601))
    key = lambda r: tuple((v is not None, v) for v in (r.account_id, r.posted_at, r.amount,
                                                        r.account_number, r.account_name))
    got = [key(r) for r in sorted(placed, key=lambda r: r.position)]
    assert got == sorted(got)


def test_csv_round_trip_keeps_odd_text(spark, scratch):
    # Names made up for the test: HTML-special characters, quotes, commas,
    # a line break, blanks around the text, Unicode, an empty string and NULL.
    odd = {1: 'R&D <"x">, café', 2: "  two\nlines  ", 4: "", 5: None, 6: "Payroll", 3: "Travel"}
    inp = _inputs(spark, odd)
    an = detect.anomalies(inp.postings, inp.accounts, 50.0, fx.AS_OF)
    path = export.export_csv(an, scratch, fx.AS_OF)
    assert path.endswith("anomalies_20240630_090000.csv")
    back = sorted(map(tuple, export.read_csv(spark, path).collect()), key=str)
    want = sorted(map(tuple, an.select(*export.CSV_COLUMNS).collect()), key=str)
    assert back == want
