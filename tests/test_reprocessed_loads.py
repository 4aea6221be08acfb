"""A load whose rows arrive in parts ends as if it had arrived at once."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from ledgerline.plans.sequences import process_loads
from ledgerline.session import new_work_dir
from ledgerline.sources.store import Store

AS_OF = datetime(2026, 3, 2, tzinfo=timezone.utc)


def test_key_repeated_by_a_later_part_leaves_the_fact(spark, small):
    raw = spark.read.parquet(f"{small}/raw_transactions.parquet")
    store = Store(spark, new_work_dir(spark, "test-parts"), raw_source=small)
    times = [r[0] for r in raw.select("ingestion_time").distinct().orderBy("ingestion_time").limit(2).collect()]
    first = raw.where(F.col("ingestion_time") == times[0])
    process_loads(store, first, as_of=AS_OF)
    key = store.fact().select("txn_id", "source_system", "amount").first()
    same = (F.col("txn_id") == key.txn_id) & (F.col("source_system") == key.source_system)

    # The made-up second load delivers the key again, with another amount, first once and then twice.
    load = first.where(same).withColumn("ingestion_time", F.lit(times[1])).withColumn("run_id", F.lit("second-load"))
    load = load.withColumn("amount", F.lit(77).cast("decimal(18,2)"))
    process_loads(store, load, as_of=AS_OF)
    assert [r.amount for r in store.fact().where(same).collect()] == [77]
    process_loads(store, load.union(load), as_of=AS_OF)
    assert [r.amount for r in store.fact().where(same).collect()] == [key.amount]
