"""One batch of hand-built boundary rows through the rules, staging and KPIs."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from ledgerline import schemas
from ledgerline.operators import quality as q
from ledgerline.operators import reports as rp
from ledgerline.operators.staging import with_duplicate_suspect

UTC = timezone.utc
AS_OF = datetime(2024, 2, 1, tzinfo=UTC)
BASE = datetime(2024, 1, 10, tzinfo=UTC)

# Row n: overrides of the default row, and the rules it must fail (first = reason).
EDGE = {
    1: ({}, []),
    2: ({"currency": " ntd "}, []),
    3: ({"currency": "\tusd"}, []),
    4: ({"currency": ""}, ["R003"]),
    5: ({"currency": None}, ["R003"]),
    6: ({"amount": Decimal("0")}, ["R002"]),
    7: ({"amount": Decimal("4999999.99")}, []),
    8: ({"amount": Decimal("5000000")}, ["R002"]),
    9: ({"amount": None}, ["R001", "R002"]),
    10: ({"txn_time": datetime(2024, 2, 1, tzinfo=UTC)}, []),
    11: ({"txn_time": datetime(2024, 2, 1, 0, 0, 1, tzinfo=UTC)}, ["R004"]),
    12: ({"txn_time": None}, ["R001", "R004"]),
    13: ({"account_id": None}, ["R001", "R005"]),
    14: ({"account_id": "AX"}, ["R005"]),
    15: ({"channel_id": "CHX"}, ["R006"]),
    16: ({"source_system": "CC"}, ["R007"]),
    17: ({"txn_type": "purchase", "merchant_id": "MX"}, ["R007"]),
    18: ({"merchant_id": "MX"}, []),
    19: ({"customer_id": "CX"}, []),
    20: ({"txn_type": None, "status": None}, []),
    21: ({"txn_id": "D"}, ["R008"]),
    22: ({"txn_id": "D", "amount": Decimal("-1")}, ["R002", "R008"]),
    23: ({"txn_id": "D", "source_system": "IB"}, []),
    24: ({"txn_time": datetime(2024, 1, 11, tzinfo=UTC)}, []),
    25: ({"txn_time": datetime(2024, 1, 11, tzinfo=UTC), "status": "failed"}, []),
    26: ({"txn_id": None}, ["R001", "R008"]),
    27: ({"txn_id": None}, ["R001", "R008"]),
    28: ({"source_system": None}, ["R001"]),
}


def _row(n: int, over: dict) -> tuple:
    row = {
        "txn_id": f"E{n}",
        "txn_time": BASE + timedelta(minutes=n),
        "amount": Decimal("100.00"),
        "currency": "TWD",
        "account_id": "A1",
        "customer_id": "C1",
        "channel_id": "CH1",
        "merchant_id": None,
        "txn_type": "withdraw",
        "status": "success",
        "source_system": "ATM",
        "ingestion_time": datetime(2024, 1, 31, tzinfo=UTC),
        "run_id": "load-1",
    }
    row.update(over)
    return tuple(row[c] for c in schemas.RAW_TXN_COLUMNS)


@pytest.fixture(scope="module")
def scored(spark):
    # Made-up boundary rows for the test; masters hold only A1, CH1 and M1.
    raw = spark.createDataFrame(
        [_row(n, over) for n, (over, _f) in EDGE.items()], schemas.loose(schemas.RAW_TRANSACTIONS)
    )
    keys = q.MasterKeys(
        spark.createDataFrame([("A1",)], "account_id string"),
        spark.createDataFrame([("CH1",)], "channel_id string"),
        spark.createDataFrame([("M1",)], "merchant_id string"),
    )
    return with_duplicate_suspect(q.score(raw, keys, AS_OF)).cache()


def _by_n(scored):
    out = {}
    for r in scored.collect():
        minutes = None if r.txn_time is None else int((r.txn_time.replace(tzinfo=UTC) - BASE).total_seconds() // 60)
        out.setdefault((r.txn_id, r.source_system, minutes, r.amount), []).append(r)
    return out


def test_every_edge_row_fails_exactly_its_rules(scored):
    rows = scored.collect()
    assert len(rows) == len(EDGE)
    got = sorted(
        (tuple(r for r in q.RULE_IDS if row.fail_mask & (1 << q.RULE_IDS.index(r))), row.rule_id)
        for row in rows
    )
    want = sorted((tuple(f), f[0] if f else None) for _o, f in EDGE.values())
    assert got == want


def test_totals_and_suspects(scored):
    rows = scored.collect()
    assert sum(1 for r in rows if r.fail_mask != 0) == 17
    assert sum(1 for r in rows if r.fail_mask == 0) == 11
    assert sum(1 for r in rows if r.is_duplicate_suspect) == 2


def test_currency_repair(scored):
    std = {r.currency: r.currency_std for r in scored.collect()}
    assert std[" ntd "] == "TWD"
    assert std["\tusd"] == "USD"
    assert std[""] == ""
    assert std[None] is None


def test_fail_rate_of_loaded_rows(scored):
    loaded = scored.where(q.passed_all())
    kpi = rp.kpi_overview(loaded).collect()[0]
    assert kpi.txn_cnt == 11
    assert kpi.fail_rate_pct == Decimal("9.09")


def test_summary_counts_each_rule_on_its_own(scored):
    summary = {r.rule_id: r for r in q.summary(scored).collect()}
    assert len(summary) == 8
    expected = {r: sum(1 for _o, f in EDGE.values() if r in f) for r in q.RULE_IDS}
    assert {r: s.fail_cnt for r, s in summary.items()} == expected
    assert all(s.total_cnt == 28 for s in summary.values())


def test_empty_batch_has_no_summary_rows(spark):
    empty = spark.createDataFrame([], schemas.loose(schemas.RAW_TRANSACTIONS))
    keys = q.MasterKeys(
        spark.createDataFrame([], "account_id string"),
        spark.createDataFrame([], "channel_id string"),
        spark.createDataFrame([], "merchant_id string"),
    )
    assert q.summary(q.score(empty, keys, AS_OF)).count() == 0
    assert rp.kpi_overview(empty.withColumn("amount", empty.amount)).collect()[0].txn_cnt == 0


def test_keyed_upsert_overwrites_listed_columns_only(spark):
    from ledgerline.operators.dimensional import keyed_upsert

    # Made-up rows: keys differ only by case or spaces, so they are distinct keys.
    target = spark.createDataFrame(
        [("M1", 10, "old", "keep-1"), ("m1", 11, "old", "keep-2"), ("M2", 12, "old", "keep-3")],
        "k string, sk long, name string, note string",
    )
    rows = spark.createDataFrame(
        [("M1", None, "new", "ignored"), (" M1", None, "fresh", "inserted")],
        "k string, sk long, name string, note string",
    )
    out = {r.k: r for r in keyed_upsert(target, rows, "k", ["name"]).collect()}
    assert set(out) == {"M1", "m1", "M2", " M1"}
    assert (out["M1"].sk, out["M1"].name, out["M1"].note) == (10, "new", "keep-1")
    assert (out["m1"].name, out["M2"].name) == ("old", "old")
    assert (out[" M1"].name, out[" M1"].note) == ("fresh", "inserted")
