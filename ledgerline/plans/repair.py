"""Recovering transactions that a run lost because their key was delivered twice.

The rule against repeated keys rejects every copy, also where a source only sent
the same row again.  The repair loads one copy of each key on which a delivery
agrees with itself, and leaves real conflicts in the quarantine.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import quality as q
from ledgerline.operators.staging import RAW_COLUMNS, extract_full
from ledgerline.plans.mart import Masters
from ledgerline.plans.runs import RunResult, logged_run, run
from ledgerline.sources.store import Store
from ledgerline.sources.tables import write_and_read

LOAD = ("ingestion_time", "run_id")
#: What the copies of a key must agree on; currencies are compared in standard form.
CONTENT = [c for c in RAW_COLUMNS if c not in (*q.TXN_KEY, *LOAD, "currency")] + ["currency_std"]


def _only_repeated() -> Column:
    """True for rows whose sole fault is a repeated key."""
    return F.col("fail_mask") == (1 << q.RULE_IDS.index("R008"))


def copies_by_load(scored: DataFrame) -> DataFrame:
    """Per repeated key and load: its copies, the sound ones, and their content where all agree.

    A key may hold any share of the rows: its copies collapse before the shuffle.
    """
    content = F.when(_only_repeated(), F.struct(*CONTENT))
    per_load = scored.where(q.failed("R008")).groupBy(*q.TXN_KEY, *LOAD).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(_only_repeated()).alias("sound_copies"),
        F.min(content).alias("least"),
        F.max(content).alias("greatest"),
    )
    return per_load.select(
        *q.TXN_KEY, *LOAD, "copies", "sound_copies", F.when(F.col("least") == F.col("greatest"), F.col("least")).alias("agreed")
    )


def judge_keys(by_load: DataFrame) -> DataFrame:
    """Per repeated key its ``outcome``, and ``kept``: load and content of the latest load that agrees."""
    kept = F.when(F.col("agreed").isNotNull(), F.struct(*LOAD, "agreed"))
    keys = by_load.groupBy(*q.TXN_KEY).agg(
        F.sum("copies").alias("copies"), F.sum("sound_copies").alias("sound_copies"), F.max(kept).alias("kept")
    )
    outcome = F.when(F.col("kept").isNotNull(), "recovered").when(F.col("sound_copies") > 0, "conflict").otherwise("rejected")
    return keys.withColumn("outcome", outcome)


def repair_duplicates(store: Store, run_id: str, as_of: datetime, pipeline: str = "transactions") -> tuple[RunResult, DataFrame]:
    """Loads one agreed copy of every key that full run ``run_id`` rejected as repeated.

    The copies are loaded by a logged run of its own.  Only then do the sound copies
    in agreeing loads leave the quarantine, so a repair that fails loses nothing
    and may be repeated.  The raw layer must hold the rows that the run read.
    Returns the repairing run and the repeated keys with their outcome.
    """
    first = logged_run(store, run_id)
    raw = extract_full(store.raw("raw_transactions"))
    if first is None or first["rows_raw"] != raw.count():
        raise ValueError(f"run {run_id} did not read the raw layer as it stands")
    masters = Masters(*[store.raw(f"raw_{name}") for name in ("customers", "accounts", "merchants", "channels")])
    # Only the rejected rows are needed, twice; scoring all rows again would take far longer.
    rejected = write_and_read(q.score(raw, masters.keys(), as_of).where(~q.passed_all()), "rejected")
    by_load = write_and_read(copies_by_load(rejected), "repeated-keys")
    keys = write_and_read(judge_keys(by_load), "repaired-keys")

    copy = {c: F.col(f"kept.agreed.{c}") for c in CONTENT if c != "currency_std"}
    copy |= {c: F.col(f"kept.{c}") for c in LOAD} | {"currency": F.col("kept.agreed.currency_std")}
    recovered = keys.where("outcome = 'recovered'")
    batch = recovered.select(*[copy.get(c, F.col(c)).alias(c) for c in RAW_COLUMNS])
    done = run(store, pipeline=pipeline, mode="full", as_of=as_of, batch=batch)

    agreed = by_load.where("agreed IS NOT NULL").select(*[F.col(c).alias(f"_{c}") for c in (*q.TXN_KEY, *LOAD)])
    loaded = [F.col(c) == F.col(f"_{c}") for c in (*q.TXN_KEY, *LOAD)] + [_only_repeated()]
    held = write_and_read(
        q.quarantine_rows(rejected.join(agreed, loaded, "left_anti"), run_id, first["start_time"]), "held"
    )
    if held.isEmpty():
        store.purge_run("quarantine_transactions", run_id)
    else:
        store.replace_run("quarantine_transactions", held)
    return done, keys
