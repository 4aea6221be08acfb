"""Repair of repeated keys: outcomes equal a plain pass over the rows, and nothing sound stays out."""

from __future__ import annotations

from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators import quality as q
from ledgerline.operators.staging import with_currency_std
from ledgerline.plans import repair
from ledgerline.plans.repair import copies_by_load, judge_keys, repair_duplicates
from ledgerline.plans.runs import run
from ledgerline.plans.sequences import load_sequence_run
from ledgerline.session import new_work_dir
from ledgerline.sources.store import Store

SOUND_BUT_REPEATED = 1 << q.RULE_IDS.index("R008")


def keys_of(fact) -> set:
    return {tuple(r) for r in fact.select("txn_id", "source_system").collect()}


def expected_outcomes(scored: list) -> dict:
    """Per repeated key: copies, sound copies, outcome and the row kept."""
    copies = defaultdict(list)
    for r in scored:
        if r.fail_mask & SOUND_BUT_REPEATED:
            copies[r.txn_id, r.source_system].append(r)
    out = {}
    for key, rows in copies.items():
        loads = defaultdict(set)
        for r in rows:
            if r.fail_mask == SOUND_BUT_REPEATED:
                content = {k: v for k, v in r.asDict().items() if k not in ("currency", "fail_mask", "rule_id", "fail_reason")}
                loads[r.ingestion_time, r.run_id].add(tuple(content.items()))
        agreed = {load: dict(next(iter(c))) for load, c in loads.items() if len(c) == 1}
        outcome = "recovered" if agreed else "conflict" if loads else "rejected"
        sound = sum(r.fail_mask == SOUND_BUT_REPEATED for r in rows)
        out[key] = (len(rows), sound, outcome, agreed[max(agreed)] if agreed else None, set(agreed))
    return out


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_repair_loads_one_agreed_copy(spark, request, scale):
    folder = request.getfixturevalue(scale)
    store = Store(spark, new_work_dir(spark, "repair"), raw_source=folder)
    first = run(store, mode="full", as_of=jobs.AS_OF)
    before = keys_of(store.fact())
    second, found = repair_duplicates(store, first.run_id, jobs.AS_OF)

    scored = jobs._scored(spark, folder).collect()
    expected = expected_outcomes(scored)
    rows = found.collect()
    assert {(r.txn_id, r.source_system) for r in rows} == set(expected) and len(rows) == len(expected)
    for r in rows:
        copies, sound, outcome, kept, _ = expected[r.txn_id, r.source_system]
        assert (r.copies, r.sound_copies, r.outcome) == (copies, sound, outcome)
        if kept is None:
            assert r.kept is None
        else:
            assert (r.kept.ingestion_time, r.kept.run_id) == (kept["ingestion_time"], kept["run_id"])
            assert all(r.kept.agreed[c] == kept[c] for c in ("txn_time", "amount", "currency_std", "status"))

    recovered = {k for k, v in expected.items() if v[2] == "recovered"}
    assert recovered and second.counts["rows_mart"] == second.counts["rows_raw"] == len(recovered)
    assert store.fact().count() == len(before) + len(recovered) and keys_of(store.fact()) == before | recovered
    assert keys_of(load_sequence_run(spark, folder)) <= before | recovered

    held = Counter((r.txn_id, r.source_system) for r in store.run_rows("quarantine_transactions", first.run_id).collect())
    left = Counter(
        (r.txn_id, r.source_system)
        for r in scored
        if r.fail_mask
        and not (r.fail_mask == SOUND_BUT_REPEATED and (r.ingestion_time, r.run_id) in expected[r.txn_id, r.source_system][4])
    )
    assert held == left
    assert {r.run_id: r.status for r in store.run_log().collect()} == {first.run_id: "success", second.run_id: "success"}


def test_a_row_sent_twice_is_no_conflict(spark, small):
    """Made-up deliveries: a key sent twice alike, one with two amounts, one that a later load sends alone."""
    copies = [("a", "x", 1, "TWD"), ("a", "x", 1, " ntd"), ("b", "x", 1, "TWD"), ("b", "x", 2, "TWD")]
    copies += [("c", "x", 1, "TWD"), ("c", "x", 2, "TWD"), ("c", "y", 3, "TWD")]
    made = spark.createDataFrame(copies, "txn_id string, run_id string, amount int, currency string")
    other = spark.read.parquet(f"{small}/raw_transactions.parquet").limit(1).drop(*made.columns)
    scored = with_currency_std(made.crossJoin(other)).withColumn("fail_mask", F.lit(SOUND_BUT_REPEATED))
    got = {r.txn_id: (r.outcome, r.kept and r.kept.run_id) for r in judge_keys(copies_by_load(scored)).collect()}
    assert got == {"a": ("recovered", "x"), "b": ("conflict", None), "c": ("recovered", "y")}


def test_the_raw_layer_is_scored_once(spark, small, monkeypatch):
    store = Store(spark, new_work_dir(spark, "scored-once"), raw_source=small)
    first = run(store, mode="full", as_of=jobs.AS_OF)
    rows = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    def score(*args):
        scored = q.score(*args)
        return scored.mapInArrow(counted, scored.schema)

    monkeypatch.setattr(repair, "q", SimpleNamespace(**(vars(q) | {"score": score})))
    repair_duplicates(store, first.run_id, jobs.AS_OF)
    assert rows.value == first.counts["rows_raw"]
