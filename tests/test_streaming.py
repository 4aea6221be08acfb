"""The file stream survives stops and retries and ends where the backfill ends."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ledgerline.plans import sequences
from ledgerline.session import new_work_dir
from ledgerline.sources.store import Store
from ledgerline.streaming import ingest
from tests.conftest import data_dir

FIXED = ["txn_id", "source_system", "txn_time", "amount", "currency_std", "txn_type", "status"]


def _write_files(spark, raw, folder: str, parts: list) -> None:
    """Writes each group of loads as its own file, as separate deliveries."""
    for i, cond in enumerate(parts):
        raw.where(cond).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))


def _fact(store):
    return {
        tuple(r)
        for r in store.fact()
        .select(*FIXED, F.col("customer_sk").isNull(), F.col("merchant_sk").isNull())
        .collect()
    }


def test_restarted_stream_equals_backfill(spark):
    src = data_dir("sf0.001")
    raw = spark.read.parquet(f"{src}/raw_transactions.parquet")
    cut1 = "2025-06-01"
    cut2 = "2025-10-01"
    # One load split over two files, so a load's rows arrive in two micro-batches.
    split_load = raw.select("ingestion_time").distinct().orderBy("ingestion_time").limit(40).agg(
        F.max("ingestion_time")
    ).collect()[0][0]
    landing = tempfile.mkdtemp(prefix="landing-")
    first = [
        (F.col("ingestion_time") < F.lit(split_load)),
        (F.col("ingestion_time") == F.lit(split_load)) & (F.col("txn_id") < "T000000000500"),
    ]
    second = [
        (F.col("ingestion_time") == F.lit(split_load)) & ~(F.col("txn_id") < "T000000000500")
        | (F.col("ingestion_time") == F.lit(split_load)) & F.col("txn_id").isNull(),
        (F.col("ingestion_time") > F.lit(split_load)) & (F.col("ingestion_time") < F.lit(cut1)),
        (F.col("ingestion_time") >= F.lit(cut1)) & (F.col("ingestion_time") < F.lit(cut2)),
        F.col("ingestion_time") >= F.lit(cut2),
    ]
    # Files are written in two rounds; the second round arrives after a stop.
    os.makedirs(os.path.join(landing, "in"))
    inbox = os.path.join(landing, "in")
    store = Store(spark, new_work_dir(spark, "test-stream"), raw_source=src)
    checkpoint = store.path("checkpoints", "ingest")
    _write_files(spark, raw, inbox, first)
    ingest.start_ingest(store, inbox, checkpoint, max_files=1, recursive=True).awaitTermination()
    after_first = store.fact().count()
    for i, cond in enumerate(second):
        raw.where(cond).coalesce(1).write.mode("overwrite").parquet(os.path.join(inbox, f"late{i}"))
    ingest.start_ingest(store, inbox, checkpoint, max_files=2, recursive=True).awaitTermination()
    # A restart with nothing new changes nothing.
    ingest.start_ingest(store, inbox, checkpoint, recursive=True).awaitTermination()

    backfill = Store(spark, new_work_dir(spark, "test-backfill"), raw_source=src)
    sequences.process_loads(backfill, backfill.raw("raw_transactions"), as_of=ingest.AS_OF)
    assert after_first > 0
    assert _fact(store) == _fact(backfill)
    loads = raw.select("ingestion_time", "run_id").distinct().count()
    assert store.table("dq_results").count() == 8 * loads
    assert store.table("quarantine_transactions").count() == backfill.table("quarantine_transactions").count()
    assert store.run_log().count() == loads


def test_retried_micro_batch_is_idempotent(spark):
    src = data_dir("sf0.001")
    store = Store(spark, new_work_dir(spark, "test-retry"), raw_source=src)
    rows = sequences.extract_full(store.raw("raw_transactions"))
    sequences.process_loads(store, rows, as_of=ingest.AS_OF)
    once = (_fact(store), store.table("quarantine_transactions").count(), store.table("dq_results").count())
    sequences.process_loads(store, rows, as_of=ingest.AS_OF)
    twice = (_fact(store), store.table("quarantine_transactions").count(), store.table("dq_results").count())
    assert once == twice


def test_delivery_in_several_files_is_streamed(spark, small, tmp_path):
    for name in ("raw_customers", "raw_accounts", "raw_merchants", "raw_channels"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    raw = spark.read.parquet(f"{small}/raw_transactions.parquet").where("ingestion_time < '2025-03-06'")
    raw.repartition(3).write.parquet(f"{tmp_path}/raw_transactions.parquet")
    loads = raw.select("run_id").distinct().count()
    results = ingest.stream_dq_results(spark, str(tmp_path))
    assert loads > 1 and results.count() == 8 * loads
    assert results.where("rule_id = 'R001'").agg(F.sum("total_cnt")).collect()[0][0] == raw.count()
    assert ingest.stream_ingest(spark, str(tmp_path)).count() > 0
