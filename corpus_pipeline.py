"""A corpus pipeline: from raw documents to numbered training shards.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written and read again before the next stage starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import decontamination, language, mixing, sharding, simhash
from ledgerline.llm.common import read_corpus, settle

SHARDS = 24


def keep_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a main language."""
    return language.with_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: three-word shingles, at most two differing bits."""
    return simhash.one_per_group(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items of five words or more."""
    return decontamination.without_items(docs, read_corpus(spark, folder, "benchmark", "item_id", "text"), least_words=5)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources weigh 5, 2, 1 in turn."""
    return mixing.mixed_documents(docs)


def number_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard and place in it."""
    return sharding.assign_shards(docs, shards=SHARDS)


STAGES = [
    ("language", keep_known_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", number_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``."""
    docs = read_corpus(spark, folder, "documents", "*")
    for name, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
