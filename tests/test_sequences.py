"""Set-based multi-load plans equal a literal load-by-load simulation."""

from __future__ import annotations

import pandas as pd
import pytest

from ledgerline.plans import sequences
from ledgerline.session import new_work_dir
from ledgerline.sources.store import Store
from tests.brute import simulate
from tests.conftest import data_dir


def _masters(folder: str):
    def keys(name, col):
        s = pd.read_parquet(f"{folder}/{name}.parquet", columns=[col])[col]
        return set(s.dropna())

    return keys("raw_accounts", "account_id"), keys("raw_channels", "channel_id"), keys(
        "raw_merchants", "merchant_id"
    )


def _spark_fact(df) -> dict:
    out = {}
    for r in df.collect():
        out[(r.txn_id, r.source_system)] = (
            pd.Timestamp(r.txn_time, tz="UTC"),
            r.amount,
            r.currency_std,
            r.txn_type,
            r.status,
        )
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,mode",
    [
        (sequences.cursor_sequence_run, "clamped"),
        (sequences.default_cursor_sequence_run, "default"),
        (sequences.load_sequence_run, "loads"),
    ],
)
def test_sequence_matches_simulation(spark, scale, job, mode):
    folder = data_dir(scale)
    raw = pd.read_parquet(f"{folder}/raw_transactions.parquet")
    expected = simulate(raw, *_masters(folder), mode)
    got = _spark_fact(job(spark, folder))
    assert set(got) == set(expected)
    for key, values in expected.items():
        assert got[key] == values[:5], key


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cursor_audit_matches_simulation(spark, scale):
    folder = data_dir(scale)
    raw = pd.read_parquet(f"{folder}/raw_transactions.parquet")
    audit = []
    simulate(raw, *_masters(folder), "clamped", audit)
    def ts(v):
        return None if v is None else pd.Timestamp(v, tz="UTC")

    got = {}
    for r in sequences.cursor_sequence_audit_job(spark, folder).collect():
        got[(r.run_id, ts(r.ingestion_time))] = (
            r.rows_read, r.rows_loaded, ts(r.cursor_before), ts(r.cursor_after),
            r.rows_read - r.rows_loaded == r.rows_quarantine,
        )
    want = {
        (lid, ing): (n, loaded, None if b is None else b, None if a is None else a, True)
        for lid, ing, n, loaded, b, a in audit
    }
    assert got == want


def test_cursor_job_logs_each_run_and_stores_its_cursors(spark, small):
    store = Store(spark, new_work_dir(spark, "audited"), raw_source=small)
    sequences.run_cursor_sequence(store, clamped=True)
    wanted = sequences.cursor_sequence_audit_job(spark, small).orderBy("ingestion_time", "run_id").collect()
    events = store.run_log_events()
    assert events.where("status = 'running'").count() == len(wanted)
    log = store.run_log()
    assert log.where("status <> 'success'").isEmpty()
    assert sorted((r.rows_raw, r.rows_quarantine, r.rows_mart) for r in log.collect()) == sorted(
        (r.rows_read, r.rows_quarantine, r.rows_loaded) for r in wanted
    )
    assert [r.last_watermark for r in store.etl_state().collect()] == [wanted[-1].cursor_after]
    assert store.state_events().count() == sum(r.rows_read > 0 for r in wanted)


def test_failed_backfill_is_logged_and_publishes_nothing(spark, small, monkeypatch):
    store = Store(spark, new_work_dir(spark, "failing"), raw_source=small)

    def broken(*args, **kwargs):
        raise RuntimeError("no dimensions today")

    monkeypatch.setattr(sequences, "write_dimensions", broken)
    with pytest.raises(RuntimeError):
        sequences.process_loads(store, store.raw("raw_transactions"), as_of=sequences.AS_OF)
    outcomes = {(r.status, r.error_message, r.rows_raw) for r in store.run_log().collect()}
    assert outcomes == {("failed", "no dimensions today", 0)}
    assert store.published_snapshot() is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_drift_is_the_difference_of_both_simulations(spark, scale):
    folder = data_dir(scale)
    raw = pd.read_parquet(f"{folder}/raw_transactions.parquet")

    def first_seen(name, col):
        master = pd.read_parquet(f"{folder}/{name}.parquet", columns=[col, "ingestion_time"])
        return master.dropna(subset=[col]).groupby(col).ingestion_time.min().to_dict()

    since = [
        first_seen(*m)
        for m in (("raw_accounts", "account_id"), ("raw_channels", "channel_id"), ("raw_merchants", "merchant_id"))
    ]
    scheduled = simulate(raw, *since, "clamped")
    backfill = simulate(raw, *_masters(folder), "loads")
    expected = {}
    for key in scheduled.keys() | backfill.keys():
        s, b = scheduled.get(key), backfill.get(key)
        if s is None or b is None or s[:5] != b[:5]:
            kind = "missing" if s is None else "extra" if b is None else "changed"
            expected[key] = (kind, s and s[1], b and b[1], s and s[4], b and b[4])
    drift = sequences.mart_drift(spark, folder).collect()
    assert expected and len(drift) == len(expected)
    assert {
        (r.txn_id, r.source_system): (
            r.difference, r.scheduled_amount, r.backfill_amount, r.scheduled_status, r.backfill_status
        )
        for r in drift
    } == expected
