from __future__ import annotations

import corpus_pipeline


def test_stages_on_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = stage(spark, before, odd)
        if name != "sharding":
            assert docs.columns == columns
        assert docs.count() > 0.5 * before.count()
    assert {"shard", "slot"} <= set(docs.columns)


def test_run(spark, small):
    got = corpus_pipeline.run(spark, small)
    slots = [(r.shard, r.slot) for r in got.select("shard", "slot").collect()]
    assert len(slots) == len(set(slots)) > 0


def test_empty_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small)
    assert docs.count() == 0
