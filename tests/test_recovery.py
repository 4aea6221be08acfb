"""Jobs that start again: a failed backfill, and quarantined rows tested anew."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import sequences
from ledgerline.plans.runs import retry_quarantine, run
from ledgerline.session import new_work_dir
from ledgerline.sources.store import Store

FIXED = ["txn_id", "source_system", "txn_time", "amount", "currency_std", "txn_type", "status"]


def fixed(fact) -> list:
    return sorted(map(tuple, fact.select(*FIXED).collect()), key=str)


def test_backfill_goes_on_where_it_failed(spark, small):
    store = Store(spark, new_work_dir(spark, "recovery"), raw_source=small)
    sequences.recover_loads(store, sequences.FAILING_SINCE)
    log = store.run_log("load_time", "load_id", "attempt").collect()
    raw = spark.read.parquet(f"{small}/raw_transactions.parquet")
    loads = {(r.ingestion_time, r.run_id): r for r in raw.groupBy("ingestion_time", "run_id").agg(F.count("*").alias("n"), F.max("txn_time").alias("last")).collect()}
    done = {(r.load_time, r.load_id): r for r in log if r.status == "success"}
    failed = [r for r in log if r.status == "failed"]
    assert set(done) == set(loads) and len(log) == len(loads) + 1 == len({r.run_id for r in log})
    assert [(r.load_time, r.attempt) for r in failed] == [(min(t for t, _ in loads if t.strftime("%Y-%m") >= "2025-09"), 1)]
    assert failed[0].error_message and failed[0].rows_raw == failed[0].rows_mart == 0 and failed[0].watermark_end is None
    for load, r in done.items():
        assert r.attempt == 1 + (load == (failed[0].load_time, failed[0].load_id))
        assert r.rows_raw == r.rows_stg == r.rows_quarantine + r.rows_mart == loads[load].n
        assert r.watermark_end == loads[load].last
    assert failed[0].run_id not in {r.run_id for r in store.fact().select("run_id").distinct().collect()}
    assert fixed(store.fact()) == fixed(sequences.load_sequence_run(spark, small))
    # Nothing is left to do.
    assert sequences.resume_loads(store, raw, as_of=sequences.AS_OF) == 0


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_quarantine_retry_equals_a_later_run(spark, request, scale):
    folder = request.getfixturevalue(scale)
    store = Store(spark, new_work_dir(spark, "retry"), raw_source=folder)
    first = run(store, mode="full", as_of=jobs.AS_OF)
    later = jobs.AS_OF + timedelta(days=14)
    second, tested = retry_quarantine(store, first.run_id, later)
    rows = tested.collect()
    assert len(rows) == first.counts["rows_quarantine"] == second.counts["rows_raw"]
    assert all(r.rule_after == r.rule_before or r.rule_before == "R004" for r in rows)
    held = store.table("quarantine_transactions").groupBy("run_id", "rule_id").count().collect()
    assert {r.run_id for r in held} == {second.run_id}
    assert sum(r["count"] for r in held) == sum(r.rule_after is not None for r in rows) < len(rows)

    whole = Store(spark, new_work_dir(spark, "later"), raw_source=folder)
    run(whole, mode="full", as_of=later)
    assert fixed(store.fact()) == fixed(whole.fact())
