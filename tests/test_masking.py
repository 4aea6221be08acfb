"""The masked copy: reports stay the same, keys join, and nothing original is left."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans.masking import MASKED, Masker, check_copy, write_masked_copy
from ledgerline.session import new_work_dir, use_utc
from tests.compare import as_multiset, spark_rows


def test_replacements_are_keyed_digests(spark):
    secret = b"made up for this test"
    values = spark.createDataFrame([("A1",), (" a1",), ("",), ("é",), (None,)], "account_id string")
    masked = values.select("account_id", Masker(spark, secret).replace("account_id").alias("new"))
    for value, new in masked.collect():
        mac = hmac.new(secret, f"account_id:{value}".encode(), hashlib.sha256).hexdigest()
        assert new == (None if value is None else mac[:40])
    plan = masked._jdf.queryExecution().toString()
    inner = bytes(b ^ 0x36 for b in secret)
    assert not any(text in plan for text in (secret.decode(), secret.hex().upper(), inner.hex().upper(), inner.decode("latin-1")))


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_reports_over_the_copy_are_the_same(spark, request, scale):
    folder = request.getfixturevalue(scale)
    use_utc(spark)
    target = new_work_dir(spark, "masked-test")
    copy = write_masked_copy(spark, folder, target)
    for job in (jobs.dq_summary, jobs.kpi_overview, jobs.kpi_daily_trend):
        assert as_multiset(spark_rows(job(spark, target))) == as_multiset(spark_rows(job(spark, folder)))
    for name, rows in copy.items():
        original = spark.read.parquet(f"{folder}/{name}.parquet")
        same = [c for c in rows.columns if c not in MASKED.get(name, ())]
        assert as_multiset(spark_rows(rows.select(*same))) == as_multiset(spark_rows(original.select(*same)))
        for c in MASKED.get(name, ()):
            sizes = [sorted(r[0] for r in df.groupBy(F.col(c).isNull(), c).count().select("count").collect()) for df in (rows, original)]
            assert sizes[0] == sizes[1]


def test_a_copy_with_an_original_id_is_refused(spark, small):
    tables = {name: spark.read.parquet(f"{small}/{name}.parquet") for name in ("raw_transactions", "raw_accounts", "raw_customers")}
    with pytest.raises(ValueError):
        check_copy(tables, tables)
