"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir
from ledgerline.sources.tables import table_path

#: Characters that separate words: the ASCII blanks.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Whether Spark removes the shuffle files of a query once it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a delivered corpus table."""
    return spark.read.parquet(table_path(folder, name)).select(*columns)


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` as Parquet under the shared checkpoint folder and reads it back.

    This cuts the lineage at a result that is costly to compute and read more
    than once, and survives the loss of any executor.  The shuffle files behind
    it are of no more use, so Spark is told to remove them after the write.
    """
    path = new_work_dir(df.sparkSession, purpose) + "/rows"
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sum_before(
    rows: DataFrame,
    group: str,
    bucket: Column,
    order: list[Column],
    weight: Column,
    name: str,
) -> DataFrame:
    """Adds column ``name``: the sum of ``weight`` over the rows that come before in the group.

    Rows stand by ``bucket`` and inside a bucket by ``order``.  Only the sums
    per bucket are brought together for a whole group, so one group may hold
    any share of all rows.  ``group`` must not be NULL.
    """
    rows = rows.withColumn("_bucket", bucket)
    sums = rows.groupBy(group, "_bucket").agg(F.sum(weight).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        group, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")
    )
    inside = (
        Window.partitionBy(group, "_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.join(offsets, [group, "_bucket"])
        .withColumn(name, F.col("_offset") + F.coalesce(F.sum(weight).over(inside), F.lit(0)))
        .drop("_bucket", "_offset")
    )
