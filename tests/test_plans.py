"""Physical plan checks: shuffles, broadcasts, pruning and Python evaluation."""

import pytest

from macropanel.plans import panels, releases


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _raw_shuffles(plan: str) -> int:
    """Hash exchanges whose input reaches a scan without any aggregate."""
    lines = plan.splitlines()
    raw = 0
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" not in line:
            continue
        for below in lines[i + 1 :]:
            if "Aggregate" in below:
                break
            if "Scan " in below or "FileScan" in below:
                raw += 1
                break
    return raw


def test_current_values_reads_only_needed_columns(spark, sf_small):
    df = releases.release_current_values(spark, sf_small)
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "landed_at" not in scan and "subject_name" not in scan and "unit" not in scan


def test_master_sheets_are_broadcast(spark, sf_small):
    plan = _plan(panels.leading_long_frame(spark, sf_small))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_dataset_filter_reaches_the_scan(spark, sf_small):
    rows = releases.latest_release_of(releases.read_table(spark, sf_small, "release_rows"), "leading")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(dataset), EqualTo(dataset,leading)" in plan
