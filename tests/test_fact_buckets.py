"""A run reads and writes only the parts of the fact that hold its keys."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from ledgerline.plans.runs import run
from ledgerline.plans.sequences import AS_OF, process_loads
from ledgerline.session import new_work_dir
from ledgerline.sources.store import FACT_BUCKETS, Store


def buckets_written(store: Store) -> set[str]:
    newest = max(glob.glob(store.path("mart", "fact_transactions", "*")), key=os.path.getmtime)
    return {os.path.basename(path) for path in glob.glob(f"{newest}/bucket=*")}


def test_small_batches_write_their_buckets_only(spark, small):
    store = Store(spark, new_work_dir(spark, "buckets"), raw_source=small)
    raw = store.raw("raw_transactions")
    run(store, mode="full", as_of=AS_OF)
    assert len(buckets_written(store)) == FACT_BUCKETS
    before = {tuple(r) for r in store.fact().drop("created_at").collect()}
    keys = store.fact().select("txn_id", "source_system").orderBy("txn_id").limit(3)
    some = raw.join(keys, ["txn_id", "source_system"], "left_semi").select(*raw.columns)
    expected = {f"bucket={b}" for b in store.fact_buckets(keys)}

    # The made-up batches deliver three known transactions again with another amount.
    one = run(store, mode="full", as_of=AS_OF, batch=some.withColumn("amount", F.lit(5).cast("decimal(18,2)")))
    assert buckets_written(store) == expected
    after = {tuple(r) for r in store.fact().drop("created_at").collect()}
    assert len(after) == len(before) and len(after - before) == 3
    assert {r.amount for r in store.fact().where(F.col("run_id") == one.run_id).collect()} == {5}

    process_loads(store, some.withColumn("amount", F.lit(6).cast("decimal(18,2)")), as_of=AS_OF)
    assert buckets_written(store) == expected
    assert store.fact().where("amount = 6").count() == 3 and store.fact().count() == len(before)


def test_new_transactions_leave_older_files_alone(spark, small, monkeypatch):
    store = Store(spark, new_work_dir(spark, "added"), raw_source=small)
    run(store, mode="full", as_of=AS_OF)
    before = {tuple(r) for r in store.fact().collect()}
    keys = store.fact().select("txn_id", "source_system").orderBy("txn_id").limit(4)
    raw = store.raw("raw_transactions")
    some = raw.join(keys, ["txn_id", "source_system"], "left_semi").select(*raw.columns)

    # The ids are made up: no such transactions were delivered.
    def unseen(mark: str):
        return some.withColumn("txn_id", F.concat(F.lit(mark), "txn_id"))

    def rows_written() -> int:
        newest = max(glob.glob(store.path("mart", "fact_transactions", "*")), key=os.path.getmtime)
        return spark.read.parquet(newest).count()

    run(store, mode="full", as_of=AS_OF, batch=unseen("new-"))
    assert rows_written() == 4
    after = {tuple(r) for r in store.fact().collect()}
    assert before < after and len(after) == len(before) + 4

    # Known and new keys together: a bucket where a row is replaced is written anew.
    both = unseen("more-").unionByName(unseen("new-").withColumn("amount", F.lit(7).cast("decimal(18,2)")))
    run(store, mode="full", as_of=AS_OF, batch=both)
    assert store.fact().where("amount = 7").count() == 4 and store.fact().count() == len(before) + 8

    monkeypatch.setattr("ledgerline.sources.store.MOST_FOLDERS", 1)
    run(store, mode="full", as_of=AS_OF, batch=unseen("last-"))
    assert rows_written() > 4 and store.fact().count() == len(before) + 12
