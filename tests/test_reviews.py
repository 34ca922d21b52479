"""Reversals, account trees and the review list against plain loops, on small made-up ledgers."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from ledgerwatch.config import RunParams
from ledgerwatch.operators import journal, medians, reversals, tree
from ledgerwatch.plans import jobs
from tests import fixtures as fx


def pairs_by_loop(rows):
    """Debits and the credits that cancel them, by keeping a list of open debits."""
    still_open, pairs = defaultdict(list), set()
    for posting, account, at, net in sorted(rows, key=lambda r: (r[2], r[3] < 0, r[0])):
        waiting = still_open[account, abs(net)]
        if net > 0:
            waiting.append((posting, at))
        elif net < 0 and waiting:
            debit, since = waiting.pop()
            pairs.add((debit, posting, account, -net, since, at))
    return pairs


def test_each_credit_cancels_the_last_open_debit(spark):
    rng = random.Random(2)
    # One account posts a single amount all the time.
    rows = [(i, rng.choice([1, 1, 1, 2, 3]), datetime(2024, 1, 1) + timedelta(hours=rng.randint(0, 300)),
             rng.choice([1, -1]) * Decimal(rng.choice(["5.00", "5.00", "5.00", "7.50", "0.00"]))) for i in range(1500)]
    frame = spark.createDataFrame([(i, a, at, max(x, Decimal(0)), -min(x, Decimal(0)) if i % 2 else max(-x, Decimal(0)) or None) for i, a, at, x in rows],
                                  "posting_id long, account_id long, posted_at timestamp_ntz, debit decimal(18,2), credit decimal(18,2)")
    found = reversals.reversed_postings(frame.repartition(7)).collect()
    assert {tuple(r) for r in found} == pairs_by_loop(rows) and len(found) > 300
    assert reversals.reversed_postings(frame.limit(0)).count() == 0


@pytest.mark.parametrize("parents", [
    {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 99},                            # a chain, and a parent that does not exist
    {1: 1, 2: 1, 3: 2, 4: 4},                                                  # accounts that are their own parents
    {1: 2, 2: 3, 3: 1, 4: 3, 5: 4, 6: 7, 7: 6, 8: None, 9: 8, 10: 9, 11: 5},   # cycles with accounts below them
    {i: (i + 1) % 13 for i in range(13)} | {20 + i: 19 + i for i in range(1, 9)} | {20: 0},
])
def test_totals_below_follow_every_parent_once(spark, parents):
    below = defaultdict(set)
    for node in parents:
        at = node
        while at in parents and node not in below[at]:
            below[at].add(node)
            at = parents[at]
    frame = spark.createDataFrame([*parents.items()], "node long, up long")
    found = tree.totals_below(frame, frame.selectExpr("node", "node * node AS square"), ["square"]).collect()
    assert {r.node: r.square for r in found} == {n: sum(x * x for x in below[n]) for n in parents}


def test_medians_are_exact_and_barely_move(spark):
    rng = random.Random(4)
    amounts = {a: [Decimal(rng.randint(1, 10 ** rng.randint(1, 9))) / 100 for _ in range(n)] for a, n in ((1, 1), (2, 2), (3, 501), (4, 500), (5, 7))}
    amounts[5] = [Decimal("3.00")] * 6 + [Decimal("9999999999999.99")]
    frame = spark.createDataFrame([(a, x) for a, xs in amounts.items() for x in xs], "account_id long, amount decimal(19,2)")
    middle = lambda xs: (sorted(xs)[(len(xs) - 1) // 2], sorted(xs)[len(xs) // 2])
    assert {r.account_id: (r.low, r.high) for r in medians.middle_amounts(frame).collect()} == {a: middle(xs) for a, xs in amounts.items()}


def test_review_list_ignores_copies_and_shows_reversals(spark):
    day = lambda d: datetime(2024, 1, d)
    D = Decimal
    lines = [(1, day(2), D("10.00"), None, ""), (1, day(3), D("10.00"), None, ""), (1, day(4), D("100.00"), None, ""),
             (1, day(5), None, D("100.00"), ""), (1, day(6), D("90.00"), None, ""), (1, day(6), D("90.00"), None, "")] + [(1, day(7), D("10.00"), None, "")] * 9
    postings = fx.postings(spark, lines)
    inp = jobs.Inputs(postings.union(postings.limit(4)), fx.accounts(spark), fx.settings(spark))
    found = {r.posting_id: r for r in jobs.review_worklist(inp, RunParams(as_of=fx.AS_OF)).collect()}
    assert {i: (r.reversed_by, r.copies, r.entry_postings, r.entry_balance) for i, r in found.items()} == {
        3: (4, 0, 1, D("100.00")), 5: (None, 1, 1, D("90.00")), 6: (None, 1, 1, D("90.00"))}
    total = sum(x[2] or 0 for x in lines)
    assert found[3].avg_amount == pytest.approx(float(total) / 14)
    assert journal.accepted(inp.postings, inp.accounts).count() == len(lines)
