"""Brute-force, load-by-load simulations of the ETL in plain pandas.

They follow the job literally (one batch per run, a cursor carried from run to
run) on small inputs, to check the set-based Spark plans against.
"""

from __future__ import annotations

import re

import pandas as pd

AS_OF = pd.Timestamp("2026-03-02", tz="UTC")
_EDGE = "[ \t\n\x0b\f\r\x85\xa0  -     　]+"
_EDGE_RE = re.compile(f"^{_EDGE}|{_EDGE}$")
ALLOWED = {"TWD", "USD", "JPY", "EUR"}


def currency_std(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    s = _EDGE_RE.sub("", v).upper()
    return "TWD" if s == "NTD" else s


def _none(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def passes(row, as_of, accounts, channels, merchants, key_count) -> bool:
    req = ["txn_id", "txn_time", "amount", "account_id", "channel_id", "source_system"]
    if any(_none(row[c]) is None for c in req):
        return False
    if not (0 < row["amount"] < 5_000_000):
        return False
    if currency_std(_none(row["currency"])) not in ALLOWED:
        return False
    if not row["txn_time"] <= as_of:
        return False
    if row["account_id"] not in accounts or row["channel_id"] not in channels:
        return False
    needs = _none(row["source_system"]) == "CC" or _none(row["txn_type"]) == "purchase"
    if needs and _none(row["merchant_id"]) not in merchants:
        return False
    return key_count[(_none(row["txn_id"]), _none(row["source_system"]))] == 1


def simulate(raw: pd.DataFrame, accounts, channels, merchants, mode: str, audit: list | None = None) -> dict:
    """Final fact {key: (txn_time, amount, currency_std, txn_type, status, run k)}.

    mode: 'loads' (each load is a batch), 'clamped' or 'default' (cursor job).
    ``audit``, when given, receives one (load run_id, ingestion_time, rows read,
    rows loaded, cursor before, cursor after) tuple per run.  The master keys are
    sets, or dicts from key to first delivery, which a run knows from then on.
    """
    masters = (accounts, channels, merchants)
    loads = raw[["ingestion_time", "run_id"]].drop_duplicates().sort_values(["ingestion_time", "run_id"])
    fact = {}
    cursor = None
    for k, (ing, lid) in enumerate(loads.itertuples(index=False), start=1):
        if mode == "loads":
            batch = raw[(raw.ingestion_time == ing) & (raw.run_id == lid)]
            as_of = AS_OF
        else:
            visible = raw[raw.ingestion_time <= ing]
            batch = visible if cursor is None else visible[visible.txn_time > cursor]
            as_of = ing
        known = [{m for m, t in keys.items() if t <= ing} if isinstance(keys, dict) else keys for keys in masters]
        before = cursor
        loaded = 0
        keys = [(_none(a), _none(b)) for a, b in zip(batch.txn_id, batch.source_system)]
        key_count = pd.Series(keys, dtype=object).value_counts().to_dict() if keys else {}
        for row in batch.to_dict("records"):
            if passes(row, as_of, *known, key_count):
                loaded += 1
                fact[(row["txn_id"], row["source_system"])] = (
                    row["txn_time"],
                    row["amount"],
                    currency_std(_none(row["currency"])),
                    _none(row["txn_type"]),
                    _none(row["status"]),
                    k,
                )
        if mode != "loads" and len(batch):
            times = batch.txn_time.dropna()
            if mode == "clamped":
                times = times[times <= as_of]
            if len(times):
                cursor = times.max()
        if audit is not None:
            audit.append((lid, ing, len(batch), loaded, before, cursor))
    return fact
