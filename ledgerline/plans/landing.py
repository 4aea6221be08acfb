"""Landing raw deliveries into a store's raw layer.

Each raw table is read with its declared schema.  Rows without lineage (NULL
``ingestion_time`` or ``run_id``) cannot be attributed to a load, so they are
refused into a reject table beside the raw layer; every other row is appended
unchanged, repeats, NULL keys and dirty values included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.sources.store import Store
from ledgerline.sources.tables import read_raw


def has_lineage() -> F.Column:
    return F.col("ingestion_time").isNotNull() & F.col("run_id").isNotNull()


def land(store: Store, folder: str, names=tuple(schemas.RAW)) -> None:
    """Appends the delivered raw tables of ``folder`` to the store's raw layer."""
    for name in names:
        delivered = read_raw(store.spark, folder, name)
        rejected = delivered.where(~has_lineage())
        if not rejected.isEmpty():
            rejected.write.mode("append").parquet(store.path("rejects", name))
        store.append_raw(name, delivered.where(has_lineage()))


def landed_loads(store: Store, names=tuple(schemas.RAW)) -> DataFrame:
    """Rows per (table, load) in the store's raw layer."""
    parts = [
        store.raw(name)
        .groupBy("run_id", "ingestion_time")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .select(F.lit(name).alias("table_name"), "run_id", "ingestion_time", "rows")
        for name in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
