"""Profiles of stored tables: what each column holds, as the basis for new rules.

Every table is laid out as (column, value) cells and counted once; fill, range,
distinct and most frequent values all follow from those counts.  Repeated values
collapse before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import UNICODE_WHITE_SPACE

RANK = "decimal(38,2)"


def _cell(field: T.StructField) -> Column:
    """A column's value as text, with the number that orders it (0 for text, which orders itself)."""
    value = F.col(field.name)
    blank = F.lit(False)
    if isinstance(field.dataType, T.TimestampType):
        rank, text = F.unix_micros(value), F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    elif isinstance(field.dataType, T.DateType):
        rank, text = F.unix_date(value), value.cast("string")
    elif isinstance(field.dataType, T.NumericType):
        rank, text = value, value.cast("string")
    else:
        rank, text = F.lit(0), value
        blank = F.coalesce(F.btrim(value, F.lit(UNICODE_WHITE_SPACE)) == "", F.lit(False))
    return F.struct(
        F.lit(field.name).alias("column_name"), rank.cast(RANK).alias("rank"), text.alias("text"), blank.alias("blank")
    )


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column; those of empty tables have counts of 0 and no values.

    ``top_value`` is the most frequent value, the least one in a tie.
    """
    spark = next(iter(tables.values())).sparkSession
    cells = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("table_name"), F.inline(F.array(*map(_cell, df.schema)))) for name, df in tables.items()],
    )
    column = ["table_name", "column_name"]
    counted = cells.groupBy(*column, "rank", "text", "blank").agg(F.count(F.lit(1)).alias("n"))
    value = F.when(F.col("text").isNotNull(), F.struct("rank", "text"))
    ranked = F.when(F.col("text").isNotNull(), F.struct((-F.col("n")).alias("n"), "rank", "text"))
    found = counted.groupBy(*column).agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("text").isNull(), F.col("n"))).alias("null_cnt"),
        F.sum(F.when(F.col("blank"), F.col("n"))).alias("blank_cnt"),
        F.count("text").alias("distinct_cnt"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
        F.min(ranked).alias("top"),
    )
    names = spark.createDataFrame([(t, c) for t, df in tables.items() for c in df.columns], "table_name string, column_name string")
    zero = F.lit(0).cast("long")
    return names.join(found, column, "left").select(
        *column,
        *[F.coalesce(c, zero).alias(c) for c in ("rows", "null_cnt", "blank_cnt", "distinct_cnt")],
        F.col("least.text").alias("min_value"),
        F.col("greatest.text").alias("max_value"),
        F.col("top.text").alias("top_value"),
        F.coalesce(-F.col("top.n"), zero).alias("top_cnt"),
    )
