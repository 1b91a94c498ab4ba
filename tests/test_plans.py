"""Physical plans: pushdown, no Python in the data path, no cartesian products."""

import pytest

from conftest import data_dir
from feedwatch.plans import jobs
from feedwatch.sources.tables import read_table, run_batch_rows

PLANNED = ["run_monitor", "open_batch_status", "delayed_batches", "missing_summary", "rank_batches",
           "feed_status_report", "exception_alerts", "union_alerts", "exception_envelope", "validate_json", "late_receipts", "alert_counts_by_tick"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_or_cartesian(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"), **({"as_of": "2026-07-01 00:00:00"} if name in (
        "run_monitor", "delayed_batches", "feed_status_report", "exception_alerts", "union_alerts", "exception_envelope") else {}))
    text = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name}: {bad}"


def test_receipt_scan_is_pruned(spark):
    df = jobs.missing_files(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "batch_txn_json_dtl" not in text
    assert "PushedFilters: [IsNotNull(batch_txn_sts_sk), EqualTo(batch_txn_sts_sk,100011)" in text


@pytest.mark.parametrize("name", ["open_batch_status", "union_alerts", "alert_counts_by_tick", "delay_alert_changes", "feed_status_report"])
def test_batches_are_read_a_few_times_only(spark, name):
    """Once their open and latest batches are staged, checks leave the batch table alone."""
    root = data_dir("sf0.001")
    staging = run_batch_rows(read_table(spark, root, "batch_txn"))
    scans = lambda df: plan_text(df).count("/batch_txn.parquet]")
    own = scans(getattr(jobs, name)(spark, root))
    assert scans(staging) == 3 and own == (1 if name == "feed_status_report" else 0)
