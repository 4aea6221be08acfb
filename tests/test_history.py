"""Versioned dimensions and run-by-run reports equal plain simulations."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict

import pandas as pd
import pytest

from ledgerline import jobs
from ledgerline.functions.columns import standardize_name
from ledgerline.operators import dimensional as dm
from ledgerline.plans import history
from ledgerline.session import new_work_dir
from ledgerline.sources.store import Store
from tests.brute import ALLOWED, _none, currency_std
from tests.conftest import data_dir

MASTERS = {"customer": "raw_customers", "account": "raw_accounts", "merchant": "raw_merchants", "channel": "raw_channels"}


def utc(t):
    return None if t is None else pd.Timestamp(t, tz="UTC")


def master_versions(spark, folder: str, name: str) -> dict[str, list[tuple]]:
    """Per key its versions ``(ingestion_time, row)`` in time order, one per time."""
    key = f"{name}_id"
    df = spark.read.parquet(f"{folder}/{MASTERS[name]}.parquet")
    if name == "customer":
        df = df.withColumn("std", standardize_name(df["name"]))
    out = defaultdict(dict)
    for row in (r.asDict() for r in df.collect()):
        if row[key] is not None:
            ties = [(v is None, v if v is not None else "") for c, v in row.items() if c not in (key, "ingestion_time", "std")]
            at = utc(row["ingestion_time"])
            if at not in out[row[key]] or ties < out[row[key]][at][0]:
                out[row[key]][at] = (ties, row)
    return {k: sorted((t, row) for t, (_, row) in v.items()) for k, v in out.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_attributes_valid_at_the_event_s_time(spark, scale):
    folder = data_dir(scale)
    shown = {
        "customer": {"customer_name": "std", "risk_level": "risk_level"},
        "account": {"owner_id": "customer_id", "account_type": "account_type", "account_status": "status"},
        "merchant": {"merchant_name": "merchant_name", "mcc": "mcc", "merchant_status": "status"},
        "channel": {"channel_name": "channel_name", "channel_type": "channel_type"},
    }
    versions = {name: master_versions(spark, folder, name) for name in shown}
    raw = pd.read_parquet(f"{folder}/raw_transactions.parquet")
    keys = {(_none(r.txn_id), _none(r.source_system)): r for r in raw.itertuples()}
    got = history.versioned_mart_run(spark, folder).collect()
    fact = {(r.txn_id, r.source_system, r.txn_time, r.amount) for r in jobs.full_run(spark, folder).collect()}
    assert len(got) == len(fact) and {(r.txn_id, r.source_system, r.txn_time, r.amount) for r in got} == fact
    for r in got:
        row = keys[r.txn_id, r.source_system]
        for name, columns in shown.items():
            found = versions[name].get(_none(getattr(row, f"{name}_id")))
            if found:
                place = bisect.bisect_right([t for t, _ in found], row.txn_time)
                assert all(r[c] == found[max(place - 1, 0)][1][s] for c, s in columns.items()), r
            else:
                assert all(r[c] is None for c in columns), r


def simulated_runs(raw: pd.DataFrame):
    """Every run of the scheduled job: its load, and the rows it reads."""
    cursor = None
    loads = raw[["ingestion_time", "run_id"]].drop_duplicates().sort_values(["ingestion_time", "run_id"])
    for time, load in loads.itertuples(index=False):
        seen = raw[raw.ingestion_time <= time]
        batch = seen if cursor is None else seen[seen.txn_time > cursor]
        past = batch.txn_time[batch.txn_time <= time]
        cursor = past.max() if len(past) else cursor
        yield time, load, batch


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_dimension_changes_equal_a_run_by_run_simulation(spark, scale):
    folder = data_dir(scale)
    raw = pd.read_parquet(f"{folder}/raw_transactions.parquet")
    sources = {"name_std": "std"}
    want, touched = {}, {}
    state: dict[tuple, dict] = {}
    masters = {name: master_versions(spark, folder, name) for name in MASTERS}
    for time, load, batch in simulated_runs(raw):
        for name in MASTERS:
            attributes = dm.DIMENSIONS[f"dim_{name}"].attributes
            touched[load, time, name] = 0
            for key in set(batch[f"{name}_id"].dropna()):
                known = [row for t, row in masters[name].get(key, []) if t <= time]
                if not known:
                    continue
                touched[load, time, name] += 1
                old = state.get((name, key))
                new = {a: known[-1][sources.get(a, a)] for a in attributes}
                for a in attributes:
                    if old is None or old[a] != new[a]:
                        want[load, time, name, key, a] = ("update" if old else "insert", old and old[a], new[a])
                state[name, key] = new
    changes, counts = history.write_dimension_history(Store(spark, new_work_dir(spark, "history"), raw_source=folder))
    rows = changes.collect()
    got = {(r.run_id, utc(r.ingestion_time), r.dimension, r.natural_key, r.attribute): (r.change, r.old_value, r.new_value) for r in rows}
    assert len(rows) == len(got)
    assert got == want
    assert {(r.run_id, utc(r.ingestion_time), r.dimension): r.keys_touched for r in counts.collect()} == touched


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_failures_equal_a_run_by_run_simulation(spark, scale):
    folder = data_dir(scale)
    raw = pd.read_parquet(f"{folder}/raw_transactions.parquet")
    known = {}
    for name in ("account", "channel", "merchant"):
        versions = pd.read_parquet(f"{folder}/{MASTERS[name]}.parquet")
        known[name] = versions.groupby(f"{name}_id").ingestion_time.min().to_dict()
    required = ["txn_id", "txn_time", "amount", "account_id", "channel_id", "source_system"]
    runs_of = Counter()
    want = {}
    for time, load, batch in simulated_runs(raw):
        if not len(batch):
            continue
        keys = Counter((_none(a), _none(b)) for a, b in zip(batch.txn_id, batch.source_system))
        failing = defaultdict(list)
        for i, row in zip(batch.index, batch.to_dict("records")):
            row = {c: _none(v) for c, v in row.items()}
            runs_of[i] += 1

            def unknown(name, row=row):
                since = known[name].get(row[f"{name}_id"])
                return since is None or since > time

            card = row["source_system"] == "CC" or row["txn_type"] == "purchase"
            fails = {
                "R001": any(row[c] is None for c in required),
                "R002": row["amount"] is None or not 0 < row["amount"] < 5_000_000,
                "R003": currency_std(row["currency"]) not in ALLOWED,
                "R004": row["txn_time"] is None or row["txn_time"] > time,
                "R005": unknown("account"),
                "R006": unknown("channel"),
                "R007": card and unknown("merchant"),
                "R008": keys[row["txn_id"], row["source_system"]] > 1,
            }
            for rule, bad in fails.items():
                if bad:
                    failing[rule].append(runs_of[i])
        for rule in (f"R00{i}" for i in range(1, 9)):
            runs = failing[rule]
            want[load, time, rule] = (len(batch), len(runs), sum(n > 1 for n in runs), max(runs, default=None))
    got = history.dq_daily_failures_by_load(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r.total_cnt, r.fail_cnt, r.reread_fail_cnt, r.max_runs) == want[r.run_id, utc(r.ingestion_time), r.rule_id], r


def test_rows_without_a_key_are_counted_before_a_master_is_joined(spark):
    read = spark.range(5000).selectExpr("if(id < 4000, NULL, 'M1') AS merchant_id", "1 AS v", "CAST(2 + id % 2 AS BIGINT) AS K")
    counted = {tuple(r) for r in history.mentioned_keys(read, "merchant_id").collect()}
    assert counted == {(None, 1, 2, 2000), (None, 1, 3, 2000), ("M1", 1, 2, 500), ("M1", 1, 3, 500)}
