"""Whole transactions are moved between tasks as rarely as the answer allows."""

from __future__ import annotations

import contextlib
import glob
import io
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import dimensional as dm
from ledgerline.operators import quality as q
from ledgerline.operators.activity import preceding_activity
from ledgerline.operators.staging import extract_full
from ledgerline.operators.versions import with_valid_versions, with_validity
from ledgerline.plans.mart import Masters
from ledgerline.plans.sequences import AS_OF, latest_passing, process_loads
from ledgerline.session import new_work_dir
from ledgerline.sources.store import Store, by_fact_bucket
from ledgerline.sources.tables import in_moving_order, read_raw


@pytest.fixture
def large_tables(spark):
    """Plans as for tables that are too large to broadcast."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def moves(df, column: str) -> int:
    """How many exchanges of the plan carry ``column``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return len(re.findall(rf"\) Exchange\nInput \[\d+\]: \[[^\n]*\b{column}#", out.getvalue()))


def test_activity_moves_transactions_once(spark, small, large_tables):
    assert moves(preceding_activity(read_raw(spark, small, "raw_transactions")), "txn_id") == 1


def test_accounts_and_customers_are_resolved_in_one_join(spark, small, large_tables):
    rows = read_raw(spark, small, "raw_transactions")
    dims = {
        dim: rows.select(key, F.xxhash64(key).alias(sk)).where(F.col(key).isNotNull()).distinct()
        for key, dim, sk in dm.NATURAL_KEYS.values()
    }
    assert moves(dm.resolve_surrogates(rows, dims), "txn_id") == 3


def test_only_rows_at_fault_need_joins(spark, small):
    raw, keys = read_raw(spark, small, "raw_transactions"), Masters.read(spark, small).keys()
    sound = q.score(raw, keys, AS_OF, suspects=True).where("fail_mask = 0 AND NOT is_duplicate_suspect")
    joined = q._doubtful(raw, keys, (), True).where("__doubtful").count()
    assert 0 < joined <= raw.count() - sound.count()


def test_a_full_summary_changes_no_outcome(spark, odd, monkeypatch):
    raw, keys = read_raw(spark, odd, "raw_transactions"), Masters.read(spark, odd).keys()
    columns = [*raw.columns, "is_duplicate_suspect", "fail_mask", "rule_id"]
    usual = q.score(raw, keys, AS_OF, suspects=True).select(*columns)
    monkeypatch.setattr(q, "SUMMARY_BITS", q.BLOCK_BITS)
    full = q.score(raw, keys, AS_OF, suspects=True).select(*columns)
    assert usual.count() == raw.count()
    assert usual.exceptAll(full).isEmpty() and full.exceptAll(usual).isEmpty()


def test_old_and_new_fact_rows_move_once(spark, small, large_tables):
    raw = read_raw(spark, small, "raw_transactions")
    fact = raw.select(*[F.col(c) if c in raw.columns else F.lit(None).alias(c) for c in dm.FACT_COLUMNS])
    assert moves(dm.fact_upsert(fact, fact, by_fact_bucket, ["bucket"]), "txn_id") == 1


def test_latest_rows_are_found_where_they_are_written(spark, small, large_tables):
    rows = by_fact_bucket(read_raw(spark, small, "raw_transactions"))
    assert moves(latest_passing(rows, [F.col("ingestion_time").desc()], ["bucket"]), "txn_id") == 1


def test_customers_and_accounts_find_their_versions_in_one_join(spark, small, large_tables):
    rows = read_raw(spark, small, "raw_transactions")
    versions = {
        "customer_id": (with_validity(read_raw(spark, small, "raw_customers"), "customer_id"), ["risk_level"]),
        "account_id": (with_validity(read_raw(spark, small, "raw_accounts"), "account_id"), ["account_type"]),
    }
    assert moves(with_valid_versions(rows, versions, F.col("txn_time")), "txn_id") == 1


def test_moving_order_keeps_every_column(spark, small):
    rows = read_raw(spark, small, "raw_transactions")
    ordered = in_moving_order(rows)
    assert sorted(ordered.columns) == sorted(rows.columns)
    assert ordered.columns[0] == "txn_time" and ordered.columns[-2:] == ["txn_id", "merchant_id"]


def test_stored_rows_are_packed_tightly(spark, small):
    store = Store(spark, new_work_dir(spark, "packed"), raw_source=small)
    process_loads(store, extract_full(store.raw("raw_transactions")).limit(500), as_of=AS_OF)
    for table in ("tables/stg_transactions", "mart/fact_transactions", "mart/dim_account"):
        files = glob.glob(store.path(table, "**", "*.parquet"), recursive=True)
        assert files and {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
