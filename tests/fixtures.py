"""A small hand-computed ledger with one row for every edge case.

Run time 2024-06-30 09:00:00, 365 days, threshold 50.  2024 is a leap year, so
the detection cutoff is 2023-07-01 09:00:00 and the rollup cutoff is
2023-06-30 09:00:00.  Account names and numbers are made up for the test.
"""

from datetime import datetime
from decimal import Decimal

from ledgerwatch.sources.tables import ACCOUNTS_SCHEMA, POSTINGS_SCHEMA, SETTINGS_SCHEMA

AS_OF = datetime(2024, 6, 30, 9, 0, 0)
D = Decimal

# (account_id, posted_at, debit, credit, expected outcome)
LINES = [
    (1, datetime(2024, 1, 10), D("700.00"), None, "normal"),
    (1, datetime(2024, 1, 10), D("700.00"), None, "normal"),           # duplicate counts
    (1, datetime(2024, 2, 10), D("1600.00"), None, "flagged"),         # 60% over 1,000
    (2, datetime(2024, 3, 1, 8), D("100.00"), None, "normal"),
    (2, datetime(2024, 3, 1, 17), D("300.00"), None, "flagged"),       # exactly 50%
    (3, datetime(2024, 4, 1), D("5000.00"), None, "normal"),           # lone posting
    (3, None, D("1.00"), None, "dropped"),                             # NULL time
    (4, datetime(2024, 4, 2), D("0.10"), None, "normal"),
    (4, datetime(2024, 4, 3), D("0.30"), None, "flagged"),             # 50% that floats miss
    (5, datetime(2024, 5, 1), D("100.00"), None, "normal"),
    (5, datetime(2024, 5, 1), None, D("900.00"), "dropped"),           # net credit
    (5, datetime(2024, 5, 2), D("150.00"), D("50.00"), "normal"),      # both sides
    (5, datetime(2024, 5, 3), D("40.00"), D("40.00"), "dropped"),      # nets to zero
    (5, datetime(2024, 5, 4), None, None, "dropped"),                  # both NULL
    (5, datetime(2024, 5, 5), None, D("-400.00"), "flagged"),          # negative credit
    (6, datetime(2023, 6, 30, 8, 59, 59), D("8000.00"), None, "dropped"),
    (6, datetime(2023, 7, 1, 8, 59, 59), D("9000.00"), None, "dropped"),  # rollup only
    (6, datetime(2023, 7, 1, 9, 0, 0), D("100.00"), None, "normal"),   # on the cutoff
    (6, datetime(2024, 7, 15), D("500.00"), None, "flagged"),          # future-dated
    (99, datetime(2024, 6, 1), D("7000.00"), None, "dropped"),         # orphan
]

NAMES = {1: "Cash", 2: "Rent", 3: "Travel", 4: "Fees", 5: "Supplies", 6: "Payroll", 7: "Unused"}


def postings(spark, lines=LINES):
    rows = []
    for i, (acct, ts, debit, credit, _) in enumerate(lines):
        loaded = ts or datetime(2024, 6, 1)
        rows.append((i + 1, i + 1, 1, acct, f"GL-{acct}", ts, debit, credit, None, "GL", None, loaded))
    return spark.createDataFrame(rows, POSTINGS_SCHEMA)


def accounts(spark, names=NAMES):
    rows = [(k, f"GL-{k}", v, "expense", None, True, datetime(2022, 1, 1)) for k, v in names.items()]
    return spark.createDataFrame(rows, ACCOUNTS_SCHEMA)


def settings(spark, value="50", key="percentage Anomalias"):
    return spark.createDataFrame([(key, value, "threshold")], SETTINGS_SCHEMA)
