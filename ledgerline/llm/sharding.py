"""Sharding by jump consistent hashing.

A key walks through ever larger shard numbers: from shard ``b`` it jumps to
``floor((b + 1) / u)``, where ``u`` in (0, 1] is drawn from the key and ``b``.
The last number below the shard count is its shard.  The walk does not depend
on the shard count, so one more shard takes its fair part of the keys and no
key moves between old shards.  Nothing but the count is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards - 1``) of ``key``; a NULL key has a shard like any other.

    The key counts as text, so an integer key keeps its shard when its column
    is widened.  Costs at most ``shards`` small steps a row, about ln(shards)
    of which change anything.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    text = F.coalesce(key.cast("string"), F.lit(""))

    def jump(last: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(text, last), 33) + 1
        return F.floor((last + 1) * F.lit(float(1 << 31)) / draw).cast("long")

    def step(state: Column, _: Column) -> Column:
        ahead = state["ahead"]
        return F.when(
            ahead < shards, F.struct(ahead.alias("at"), jump(ahead).alias("ahead"))
        ).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("at"), jump(F.lit(0).cast("long")).alias("ahead"))
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step)
    return walk["at"].cast("int")


def assign_shards(
    docs: DataFrame, key: str = "doc_id", shards: int = 24, buckets: int = 256, rounds: int = 8
) -> DataFrame:
    """Adds ``shard`` and ``slot``, the place of the row in its shard (gapless from 0).

    Rows of a shard stand in an order drawn from their keys.  Rows with equal
    keys share a shard and lie evenly apart in it, so that copies of a document
    are not read one after another; more than ``rounds`` of them share places.
    Input columns named ``shard`` or ``slot`` are replaced.  An empty input gives
    an empty result.
    """
    draw = F.xxhash64(F.col(key), F.lit("slot"))

    def placed(rows: DataFrame) -> DataFrame:
        """Adds the parts of a shard's order: a bucket, and which of its rows with equal keys stand there."""
        drawn = rows.withColumn("shard", jump_shard(F.col(key), shards)).withColumn("_drawn", F.pmod(draw, F.lit(buckets)))
        # All windows below keep within these groups, so rows move once.
        drawn = drawn.repartition("shard", "_drawn")
        same = Window.partitionBy("shard", "_drawn", key)
        copies = F.least(F.count(F.lit(1)).over(same), F.lit(rounds))
        turn = (F.row_number().over(same.orderBy(draw)) - 1) % copies
        return drawn.withColumn("_turn", F.struct(copies.alias("of"), turn.alias("at"))).withColumn(
            "_bucket", F.pmod(F.col("_drawn") + F.floor(F.col("_turn.at") * buckets / F.col("_turn.of")), F.lit(buckets))
        )

    part = ["shard", "_drawn", "_turn"]
    sizes = placed(docs.select(key)).groupBy("_bucket", *part).count()
    earlier = Window.partitionBy("shard").orderBy("_bucket", "_drawn", "_turn").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_first")
    inside = Window.partitionBy(*part).orderBy(draw, key)
    # The sizes number shards * buckets * rounds * (rounds + 1) / 2 at most, whatever the number of rows.
    return (
        placed(docs)
        .join(F.broadcast(sizes.select(*part, first)), part)
        .withColumn("slot", F.col("_first") + F.row_number().over(inside) - 1)
        .select(*[c for c in docs.columns if c not in ("shard", "slot")], "shard", "slot")
    )
