"""Audited runs over a store: laws of a full run, replay, failure, upserts, cursors."""

from __future__ import annotations

import time
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators import quality as q
from ledgerline.plans.runs import InjectedFailure, read_cursor, run, store_cursor
from ledgerline.session import new_work_dir
from ledgerline.sources.store import RUN_BUCKETS, Store
from tests.conftest import data_dir

UTC = timezone.utc
AS_OF = datetime(2026, 3, 2, tzinfo=UTC)
FIXED = ["txn_id", "source_system", "txn_time", "amount", "currency_std", "txn_type", "status"]


@pytest.fixture(scope="module")
def full(spark):
    folder = data_dir("odd")
    store = Store(spark, new_work_dir(spark, "test-full"), raw_source=folder)
    result = run(store, mode="full", as_of=AS_OF)
    return store, result


def test_full_run_balances(spark, full):
    store, result = full
    raw_rows = store.raw("raw_transactions").count()
    fact = store.fact()
    quarantine = store.run_rows("quarantine_transactions", result.run_id).count()
    assert result.counts["rows_raw"] == raw_rows
    assert quarantine + fact.count() == raw_rows
    assert fact.count() == result.counts["rows_mart"]
    assert fact.select(*q.TXN_KEY).distinct().count() == fact.count()
    assert store.run_rows("dq_results", result.run_id).count() == 8


def test_full_run_log_and_no_cursor(spark, full):
    store, result = full
    log = store.run_log().collect()
    assert len(log) == 1
    row = log[0]
    assert row.status == "success" and row.watermark_start is None
    assert row.watermark_end is not None and row.end_time >= row.start_time
    assert read_cursor(store, "transactions") is None


def test_surrogates_null_exactly_for_unknown_keys(spark, full):
    store, _ = full
    folder = data_dir("odd")
    fact = store.fact()
    resolved = jobs.resolve_surrogates(spark, folder)
    assert resolved.count() == fact.count()
    assert resolved.where(F.col("account_sk").isNull() | F.col("channel_sk").isNull()).count() == 0
    customers = spark.read.parquet(f"{folder}/raw_customers.parquet").select("customer_id").distinct()
    unknown = resolved.where(F.col("customer_id").isNotNull()).join(customers, "customer_id", "left_anti")
    assert unknown.where(F.col("customer_sk").isNotNull()).count() == 0
    assert resolved.where(F.col("customer_sk").isNull()).count() == (
        resolved.where(F.col("customer_id").isNull()).count() + unknown.count()
    )


def test_replay_replaces_instead_of_duplicating(spark):
    folder = data_dir("sf0.001")
    store = Store(spark, new_work_dir(spark, "test-replay"), raw_source=folder)
    first = run(store, mode="full", as_of=AS_OF, run_id="replayed-run")
    fact1 = {tuple(r) for r in store.fact().select(*FIXED, "account_sk", "customer_sk").collect()}
    second = run(store, mode="full", as_of=AS_OF, run_id="replayed-run")
    fact2 = {tuple(r) for r in store.fact().select(*FIXED, "account_sk", "customer_sk").collect()}
    assert fact1 == fact2
    assert first.counts == second.counts
    assert store.run_rows("stg_transactions", "replayed-run").count() == first.counts["rows_raw"]
    assert store.run_rows("quarantine_transactions", "replayed-run").count() == first.counts["rows_quarantine"]
    assert store.run_rows("dq_results", "replayed-run").count() == 8
    log = store.run_log().collect()
    assert len(log) == 1 and log[0].status == "success"


def test_failure_publishes_nothing(spark):
    folder = data_dir("sf0.001")
    out = jobs.run_failure_audit(spark, folder).collect()
    assert len(out) == 1
    row = out[0]
    assert row.status == "failed"
    assert row.error_message == "loading stopped after staging"
    assert row.cursor_before == row.cursor_after
    assert row.published_fact_rows == 0


def test_long_errors_are_cut(spark):
    folder = data_dir("sf0.001")
    store = Store(spark, new_work_dir(spark, "test-error"), raw_source=folder)
    with pytest.raises(InjectedFailure):
        run(store, mode="full", as_of=AS_OF, fail_after_staging="é" * 5000)
    assert len(store.run_log().collect()[0].error_message) == 4000


def test_incremental_twice_keeps_cursor_and_writes_no_results(spark):
    folder = data_dir("sf0.001")
    store = Store(spark, new_work_dir(spark, "test-incr"), raw_source=folder)
    r1 = run(store, mode="incremental", as_of=AS_OF)
    cursor = read_cursor(store, "transactions")
    r2 = run(store, mode="incremental", as_of=AS_OF)
    assert r1.counts["rows_raw"] > 0
    assert r2.counts == {"rows_raw": 0, "rows_stg": 0, "rows_quarantine": 0, "rows_mart": 0}
    assert read_cursor(store, "transactions") == cursor
    assert store.run_rows("dq_results", r2.run_id).count() == 0


def test_full_then_incremental_reads_everything(spark):
    folder = data_dir("sf0.001")
    store = Store(spark, new_work_dir(spark, "test-full-incr"), raw_source=folder)
    r1 = run(store, mode="full", as_of=AS_OF)
    rows = store.fact().count()
    r2 = run(store, mode="incremental", as_of=AS_OF)
    assert r2.counts["rows_raw"] == r1.counts["rows_raw"]
    assert store.fact().count() == rows


def test_fact_upsert_latest_run_wins_and_keeps_surrogates(spark):
    folder = data_dir("sf0.001")
    store = Store(spark, new_work_dir(spark, "test-upsert"), raw_source=folder)
    raw = store.raw("raw_transactions")
    cut = F.lit(datetime(2025, 9, 1, tzinfo=UTC))
    r1 = run(store, mode="full", as_of=AS_OF, batch=raw.where(F.col("ingestion_time") < cut))
    dims1 = {r.account_id: r.account_sk for r in store.mart("dim_account").collect()}
    fact1 = {(r.txn_id, r.source_system): r for r in store.fact().collect()}
    r2 = run(store, mode="full", as_of=AS_OF, batch=raw.where(F.col("ingestion_time") >= cut))
    dims2 = {r.account_id: r.account_sk for r in store.mart("dim_account").collect()}
    fact2 = {(r.txn_id, r.source_system): r for r in store.fact().collect()}
    assert all(dims2[k] == v for k, v in dims1.items())
    assert len(set(dims2.values())) == len(dims2)
    assert set(fact1) <= set(fact2)
    for key, row in fact2.items():
        assert row.run_id in (r1.run_id, r2.run_id)
        if row.run_id == r1.run_id:
            assert row == fact1[key]


def test_assign_surrogates_is_stable(spark):
    folder = data_dir("odd")
    out = jobs.assign_surrogates(spark, folder).collect()
    keys = [r.customer_id for r in out]
    sks = [r.customer_sk for r in out]
    assert len(keys) == len(set(keys)) and None not in keys
    assert len(sks) == len(set(sks)) and None not in sks
    customers = spark.read.parquet(f"{folder}/raw_customers.parquet")
    cut = F.lit(datetime(2025, 9, 1, tzinfo=UTC))
    from ledgerline.operators.dimensional import assign_surrogates

    step1 = {r.customer_id: r.customer_sk for r in assign_surrogates(
        customers.where(F.col("ingestion_time") < cut), "customer_id", "customer_sk"
    ).collect()}
    got = dict(zip(keys, sks))
    assert all(got[k] == v for k, v in step1.items())


def test_append_of_nothing_writes_no_files(spark):
    import glob

    store = Store(spark, new_work_dir(spark, "test-append"))
    before = sorted(glob.glob(store.path("tables", "raw_customers") + "/*"))
    store.append_raw("raw_customers", spark.read.parquet(f"{data_dir('sf0.001')}/raw_customers.parquet").limit(0))
    assert sorted(glob.glob(store.path("tables", "raw_customers") + "/*")) == before


def test_create_layers_leaves_existing_tables(spark):
    store = Store(spark, new_work_dir(spark, "test-layers"))
    store.append_raw("raw_channels", spark.read.parquet(f"{data_dir('sf0.001')}/raw_channels.parquet"))
    n = store.raw("raw_channels").count()
    store.create_layers()
    assert store.raw("raw_channels").count() == n > 0


def test_replay_of_a_clamped_run_reads_its_future_rows_again(spark):
    store = Store(spark, new_work_dir(spark, "test-clamped-replay"), raw_source=data_dir("odd"))
    first = run(store, as_of=AS_OF, run_id="clamped", clamp_watermark=True)
    late = store.run_rows("stg_transactions", "clamped").where(F.col("txn_time") > F.lit(AS_OF)).count()
    second = run(store, as_of=AS_OF, run_id="clamped", clamp_watermark=True)
    assert late > 0
    assert second.counts == first.counts
    assert second.watermark_end == first.watermark_end <= AS_OF


def test_cursor_keeps_its_instant_where_local_hours_repeat(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        store = Store(spark, new_work_dir(spark, "test-zone"), raw_source=data_dir("odd"))
        for hour in (5, 6):
            instant = datetime(2025, 11, 2, hour, 30, 0, 123456, tzinfo=UTC)
            store_cursor(store, "transactions", instant)
            assert read_cursor(store, "transactions") == instant
    finally:
        monkeypatch.undo()
        time.tzset()


def test_runs_taken_over_share_folders_and_are_purged_alone(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    made = F.current_timestamp().alias("created_at")
    rows = spark.range(3000).select(F.concat(F.lit("run-"), F.col("id") % 1000).alias("run_id"), F.lit("R001").alias("rule_id"), made)
    store.take_over_runs("dq_results", rows)
    assert len(list(tmp_path.glob("tables/dq_results*/*=*"))) <= RUN_BUCKETS
    store.purge_run("dq_results", "run-7")
    store.purge_run("dq_results", "run-of-nobody")
    assert store.run_rows("dq_results", "run-7").isEmpty() and store.table("dq_results").count() == 2997
    store.replace_run("dq_results", rows.where("run_id = 'run-8'").limit(1))
    assert store.run_rows("dq_results", "run-8").count() == 1 and store.table("dq_results").count() == 2995


def test_emptying_the_raw_layer_keeps_a_history_of_many_runs_in_few_folders(spark, small, tmp_path):
    store = Store(spark, str(tmp_path))
    jobs._load_history(store, small)
    store.empty_raw()
    for name, delivered in (("dq_results", "dq_results"), ("quarantine_transactions", "quarantine")):
        assert len(list(tmp_path.glob(f"tables/{name}*/*=*"))) <= RUN_BUCKETS
        assert store.table(name).count() == spark.read.parquet(f"{small}/{delivered}.parquet").count()
