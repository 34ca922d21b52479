"""Plan shape: filters reach the scan, columns are pruned, nothing runs in Python."""

import os
from datetime import date

from ledgerwatch.operators import rollup
from ledgerwatch.plans import entrypoints as ep
from ledgerwatch.plans import jobs
from tests import fixtures as fx


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detection_plan_pushes_filters_and_stays_in_the_jvm(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(ep.anomalies(spark, folder))
    assert "GreaterThanOrEqual(posted_at,2023-07-01T09:00)" in plan
    assert "IsNotNull(account_id)" in plan
    assert "memo" not in plan and "document_ref" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_replay_plan_has_no_nested_loop_join(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(ep.replay_run_counts(spark, folder))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "PythonUDF" not in plan


def test_only_the_wanted_parts_of_a_stored_table_are_read(spark, scratch):
    path = f"{scratch}/rollup"
    jobs.store_rollup(rollup.posting_rollup(fx.postings(spark), fx.accounts(spark), fx.AS_OF), path, "first")
    old = jobs._rollups(spark, path).read("rollup", jobs.ROLLUP_SCHEMA, ["2024-03"])
    assert {(r.posted_at.year, r.posted_at.month) for r in old.collect()} == {(2024, 3)}
    files = {r[0] for r in old.select("_metadata.file_path").collect()}
    assert files and all("part=2024-03" in f for f in files)


def test_rollup_merge_adds_to_old_groups_and_keeps_other_months(spark, scratch):
    path = f"{scratch}/rollup"
    whole, accounts = fx.postings(spark), fx.accounts(spark)
    late = "posting_id % 2 = 0"
    jobs.store_rollup(rollup.posting_rollup(whole.where(f"NOT {late}"), accounts, fx.AS_OF), path, "first")
    for _ in range(2):  # merging one load twice changes nothing
        jobs.merge_into_rollup(whole.where(late), accounts, fx.AS_OF, path, "second")
    expected = rollup.posting_rollup(whole, accounts, fx.AS_OF).select(*rollup.ROLLUP_KEYS, "amount")
    assert sorted(map(tuple, jobs.read_rollup(spark, path).collect())) == sorted(map(tuple, expected.collect()))
