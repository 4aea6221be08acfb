"""Plan properties: pushdown, partition pruning, no Python UDFs, partitioned windows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from ledgerline import jobs
from ledgerline.reference_sql import BY_JOB
from ledgerline.session import new_work_dir
from ledgerline.sources.store import Store
from tests.conftest import data_dir


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_cursor_filter_reaches_the_scan(spark, small):
    text = plan_text(jobs.extract_incremental(spark, small))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("GreaterThan(txn_time" in line for line in pushed), text


def test_named_parameters_reach_the_scan(spark, small):
    text = plan_text(jobs.table_scan(spark, small))
    pushed = " ".join(line for line in text.splitlines() if "PushedFilters" in line)
    assert "EqualTo(pipeline_name,transactions)" in pushed
    assert "GreaterThanOrEqual(start_time" in pushed


def test_scans_read_only_needed_columns(spark, small):
    # KPIs need the rule inputs and the measures; the raw scan must not read
    # the customer id or the load lineage.
    text = plan_text(jobs.kpi_by_source(spark, small))
    txn_scans = [
        line for line in text.splitlines() if "ReadSchema" in line and "txn_id" in line
    ]
    assert txn_scans
    for line in txn_scans:
        for unused in ("customer_id", "ingestion_time", "run_id"):
            assert unused not in line, line


def test_run_partitions_are_pruned(spark, small):
    store = Store(spark, new_work_dir(spark, "test-plan"), raw_source=small)
    text = plan_text(store.run_rows("quarantine_transactions", "some-run"))
    assert "PartitionFilters: [isnotnull(run_id" in text and "(run_id#" in text


@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_no_python_udf_in_read_only_jobs(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")), "extended")
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


WINDOWED = ["latest_per_key", "dim_customer", "dim_account", "stage_transactions", "dq_summary", "run_dq_status"]


@pytest.mark.parametrize("name", WINDOWED)
def test_windows_over_data_are_partitioned(spark, name):
    # Windows over the data must name partition keys; the only unpartitioned
    # windows allowed are over the bucket-offset tables of bounded size.
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")), "simple")
    for m in re.finditer(r"Window \[(.*?)\], \[(.*?)\], \[", text):
        assert m.group(2).strip(), m.group(0)


def test_rule_scoring_uses_one_pass_over_the_batch(spark, small):
    # Both repeat counts and the three key lookups are joins on the one scan of
    # the batch: every aggregate below them reads a plain scan.
    text = plan_text(jobs.dq_summary(spark, small), "simple")
    assert text.count("SortMergeJoin") == 0


@pytest.mark.parametrize("name", ["dq_required", "dq_amount_range", "dq_currency", "dq_not_future"])
def test_rules_on_one_row_are_a_filter_on_the_scan(spark, small, name):
    text = plan_text(getattr(jobs, name)(spark, small), "simple")
    assert "Join" not in text and "Exchange" not in text


@pytest.mark.parametrize("name", ["dq_account_fk", "dq_channel_fk", "dq_merchant_fk"])
def test_key_rules_are_one_anti_join(spark, small, name):
    text = plan_text(getattr(jobs, name)(spark, small), "simple")
    assert text.count("Join") == 1 and "LeftAnti" in text


def test_batch_scan_is_not_repartitioned(spark, small):
    assert "Repartition" not in plan_text(jobs.extract_full(spark, small), "extended")
    assert "REPARTITION" not in plan_text(jobs.dq_summary(spark, small), "simple")
