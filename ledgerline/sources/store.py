"""The on-disk store: raw, staging, mart and meta tables under one root folder.

Layout and write patterns:

* raw layer      ``raw_*``                  appended Parquet tables
* staging/meta   ``stg_transactions``,      Parquet tables partitioned by
                 ``dq_results``,            ``run_id``; a run replaces exactly
                 ``quarantine_transactions`` its own partition (dynamic
                                            partition overwrite) and a purge
                                            overwrites that partition with
                                            nothing
* taken over     ``dq_results_before``,     results of runs made elsewhere, in
                 ``quarantine_transactions_before``
                                            buckets of many runs each; a purge
                                            rewrites the run's bucket.  Reads of
                                            the two tables include them
* run log/state  ``run_log``, ``etl_state`` append-only change rows with a
                                            sequence number; readers keep the
                                            latest row per key
* mart           ``dim_*``, ``fact``        immutable snapshots, one folder per
                                            successful run; the run's success
                                            row names the snapshot, so a failed
                                            run never publishes mart output.  The
                                            fact lies in buckets by key: a snapshot
                                            holds the buckets its run changed and
                                            lists where the others lie.  A run that
                                            only adds rows to a bucket leaves the
                                            older ones where they are

The staging and meta tables are registered as external tables of a catalog
database private to the store, so run partitions are pruned by the catalog.
The store never deletes files itself: replacing or emptying a partition is a
Spark ``INSERT OVERWRITE``.
"""

from __future__ import annotations

import hashlib
import itertools
import time
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.sources.tables import COMPRESSION, empty, in_moving_order, read_raw, write_and_read

# Staging rows keep the rule outcome next to the staged columns.
STG_STORED = T.StructType(
    [f for f in schemas.STG_TRANSACTIONS.fields if f.name != "run_id"]
    + [
        T.StructField("fail_mask", T.IntegerType(), True),
        T.StructField("rule_id", T.StringType(), True),
        # Identity of the delivered load a backfill run processed (NULL otherwise).
        T.StructField("load_time", T.TimestampType(), True),
        T.StructField("load_id", T.StringType(), True),
        T.StructField("run_id", T.StringType(), True),
    ]
)

DQ_STORED = T.StructType(
    [f for f in schemas.DQ_RESULTS.fields if f.name != "run_id"]
    + [T.StructField("run_id", T.StringType(), True)]
)

QUARANTINE_STORED = T.StructType(
    [f for f in schemas.QUARANTINE.fields if f.name != "run_id"]
    + [T.StructField("run_id", T.StringType(), True)]
)

RUN_LOG_STORED = T.StructType(
    schemas.ETL_RUN_LOG.fields
    + [
        T.StructField("seq", T.LongType(), True),
        T.StructField("mart_snapshot", T.StringType(), True),
        T.StructField("read_until", T.TimestampType(), True),
        # The delivered load that a run processed, and the how manieth run for it this is.
        T.StructField("load_time", T.TimestampType(), True),
        T.StructField("load_id", T.StringType(), True),
        T.StructField("attempt", T.IntegerType(), True),
    ]
)

STATE_STORED = T.StructType(
    schemas.ETL_STATE.fields
    + [
        T.StructField("seq", T.LongType(), True),
        T.StructField("run_id", T.StringType(), True),
        T.StructField("is_reset", T.BooleanType(), True),
    ]
)

PARTITIONED = {
    "stg_transactions": STG_STORED,
    "dq_results": DQ_STORED,
    "quarantine_transactions": QUARANTINE_STORED,
}

#: Run tables that can take over the rows of any number of earlier runs.
TAKES_OVER = ("dq_results", "quarantine_transactions")

MART = {
    "dim_customer": schemas.DIM_CUSTOMER,
    "dim_account": schemas.DIM_ACCOUNT,
    "dim_merchant": schemas.DIM_MERCHANT,
    "dim_channel": schemas.DIM_CHANNEL,
    "fact_transactions": schemas.FACT_TRANSACTIONS,
}

#: Buckets of the fact by key, fixed for the life of a store.
FACT_BUCKETS = 64
#: Buckets by run of rows taken over, fixed as well.
RUN_BUCKETS = 64
#: A bucket of the fact that lies in so many folders is written anew.
MOST_FOLDERS = 16

_seq_counter = itertools.count()


def next_seq() -> int:
    """A strictly increasing sequence number for change rows written by this process."""
    return time.time_ns() // 1000 * 1000 + next(_seq_counter) % 1000


def _fact_bucket() -> Column:
    return F.pmod(_key_hash(), F.lit(FACT_BUCKETS)).cast("int").alias("bucket")


def _key_hash() -> Column:
    return F.xxhash64("txn_id", "source_system")


def by_fact_bucket(rows: DataFrame) -> DataFrame:
    """Adds ``bucket`` and brings the rows of each bucket of the fact together.

    Rows that are then compared by bucket and key can be written as they lie.
    """
    return in_moving_order(rows).select("*", _fact_bucket()).repartition("bucket")


def _run_bucket() -> Column:
    return F.pmod(F.xxhash64("run_id"), F.lit(RUN_BUCKETS)).cast("int").alias("bucket")


def _with_bucket(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType(), True)])


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _quote(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Store:
    """Tables of one deployment under ``root``.

    ``raw_source``, when given, is a folder of delivered ``<name>.parquet``
    tables that serves as the raw layer instead of the store's own appended
    raw tables.
    """

    def __init__(self, spark: SparkSession, root: str, raw_source: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw_source = raw_source
        self.db = "ledgerline_" + hashlib.md5(self.root.encode()).hexdigest()[:12]
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.db}")
        self.create_layers()

    def create_layers(self) -> list[str]:
        """Creates every missing table with its typed schema; existing tables are left alone.

        Tables are registered in the store's catalog database over their
        folders; a table whose folder holds no files yet reads as empty, so
        creating the layers writes no data.  Returns the table locations.
        """
        made = []
        plain = {"run_log": RUN_LOG_STORED, "etl_state": STATE_STORED}
        if self.raw_source is None:
            plain.update(schemas.RAW)
        for name, schema in plain.items():
            self._register(name, schema)
            made.append(self.path("tables", name))
        for name, schema in PARTITIONED.items():
            self._register(name, schema, "run_id")
            made.append(self.path("tables", name))
        for name in TAKES_OVER:
            self._register(f"{name}_before", _with_bucket(PARTITIONED[name]), "bucket")
            made.append(self.path("tables", f"{name}_before"))
        return made

    # ------------------------------------------------------------ layout
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _register(self, name: str, schema: T.StructType, partition: str | None = None) -> None:
        location = self.path("tables", name)
        part = f"PARTITIONED BY ({partition})" if partition else ""
        # Partitions are discovered from the folder layout (and pruned by path),
        # so a store reopened by a later session needs no catalog repair.
        key = "spark.sql.hive.manageFilesourcePartitions"
        previous = self.spark.conf.get(key, "true")
        self.spark.conf.set(key, "false")
        try:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.db}.{name} ({_ddl(schemas.loose(schema))}) "
                f"USING parquet OPTIONS (compression '{COMPRESSION}') {part} LOCATION {_quote(location)}"
            )
        finally:
            self.spark.conf.set(key, previous)

    def table(self, name: str) -> DataFrame:
        rows = self.spark.table(f"{self.db}.{name}")
        return rows.unionByName(self._taken_over(name).drop("bucket")) if name in TAKES_OVER else rows

    def _taken_over(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.db}.{name}_before")

    def _insert(self, name: str, schema: T.StructType, rows: DataFrame, overwrite: bool) -> None:
        rows.select(
            *[
                (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schema.fields
            ]
        ).write.insertInto(f"{self.db}.{name}", overwrite=overwrite)

    # ------------------------------------------------------------ raw layer
    def raw(self, name: str) -> DataFrame:
        if self.raw_source is not None:
            return read_raw(self.spark, self.raw_source, name)
        return self.table(name)

    def append_raw(self, name: str, rows: DataFrame) -> None:
        """Appends rows to a raw table; an empty batch writes nothing."""
        if self.raw_source is not None:
            raise ValueError("the raw layer of this store is read-only")
        if rows.isEmpty():
            return
        self._insert(name, schemas.RAW[name], rows, overwrite=False)

    def empty_raw(self, names: Iterable[str] = tuple(schemas.RAW)) -> None:
        """Empties raw tables, keeping their schemas (an overwrite with no rows)."""
        if self.raw_source is not None:
            raise ValueError("the raw layer of this store is read-only")
        for name in names:
            cols = ", ".join(
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in schemas.RAW[name].fields
            )
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.db}.{name} SELECT {cols} WHERE false")

    # ------------------------------------------------------------ run partitions
    def replace_run(self, name: str, rows: DataFrame) -> None:
        """Writes ``rows`` as the run partitions they carry, replacing earlier attempts."""
        if name in TAKES_OVER and not self._taken_over(name).isEmpty():
            rows = write_and_read(rows, "replacing")
            self._drop_taken_over(name, rows.select("run_id").distinct())
        self._insert(name, PARTITIONED[name], rows, overwrite=True)

    def take_over_runs(self, name: str, rows: DataFrame) -> None:
        """Adds the rows of runs made elsewhere, however many runs they are.

        A folder per run would cost more than its few rows, so runs share buckets.
        """
        bucketed = rows.withColumn("bucket", _run_bucket()).hint("rebalance", "bucket")
        self._insert(f"{name}_before", _with_bucket(PARTITIONED[name]), bucketed, overwrite=False)

    def _drop_taken_over(self, name: str, runs: DataFrame) -> None:
        """Removes runs (``run_id``) from the rows taken over, rewriting only their buckets."""
        before = self._taken_over(name)
        hit = before.join(runs.withColumn("bucket", _run_bucket()), ["bucket", "run_id"], "left_semi")
        for (bucket,) in hit.select("bucket").distinct().collect():
            kept = write_and_read(before.where(F.col("bucket") == bucket).join(runs, "run_id", "left_anti"), "kept-runs")
            table = f"{self.db}.{name}_before PARTITION (bucket = {bucket})"
            columns = ", ".join(PARTITIONED[name].fieldNames())
            self.spark.sql(f"INSERT OVERWRITE TABLE {table} SELECT {columns} FROM {{kept}}", kept=kept)

    def purge_run(self, name: str, run_id: str) -> None:
        """Removes one run's rows: its partition is overwritten with no rows."""
        if name in TAKES_OVER:
            self._drop_taken_over(name, self.spark.range(1).select(F.lit(run_id).alias("run_id")))
        cols = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in PARTITIONED[name].fields
            if f.name != "run_id"
        )
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.db}.{name} PARTITION (run_id = {_quote(run_id)}) "
            f"SELECT {cols} WHERE false"
        )

    def run_rows(self, name: str, run_id: str | None = None) -> DataFrame:
        df = self.table(name)
        return df if run_id is None else df.where(F.col("run_id") == F.lit(run_id))

    # ------------------------------------------------------------ change rows
    def append_event(self, name: str, rows: list[dict]) -> None:
        """Appends change rows (dicts) to the run log or the cursor table."""
        schema = RUN_LOG_STORED if name == "run_log" else STATE_STORED
        df = self.spark.createDataFrame(
            [tuple(r.get(f.name) for f in schema.fields) for r in rows], schemas.loose(schema)
        )
        self._insert(name, schema, df.coalesce(1), overwrite=False)

    def append_log_rows(self, rows: DataFrame) -> None:
        """Appends run-log change rows computed as a DataFrame (no driver round trip)."""
        self._insert("run_log", RUN_LOG_STORED, rows, overwrite=False)

    def append_cursor_rows(self, rows: DataFrame) -> None:
        """Appends cursor change rows computed as a DataFrame."""
        self._insert("etl_state", STATE_STORED, rows, overwrite=False)

    def run_log_events(self) -> DataFrame:
        return self.table("run_log")

    def state_events(self) -> DataFrame:
        return self.table("etl_state")

    def run_log(self, *more: str) -> DataFrame:
        """The audit log as it stands: the latest change row of every run, with ``more`` stored columns."""
        w = Window.partitionBy("run_id").orderBy(F.col("seq").desc())
        return (
            self.run_log_events()
            .withColumn("__rn", F.row_number().over(w))
            .where("__rn = 1")
            .select(*schemas.ETL_RUN_LOG.fieldNames(), *more)
        )

    def etl_state(self) -> DataFrame:
        """Stored cursors: the latest change row per pipeline, resets removed."""
        w = Window.partitionBy("pipeline_name").orderBy(F.col("seq").desc())
        return (
            self.state_events()
            .withColumn("__rn", F.row_number().over(w))
            .where("__rn = 1 AND NOT coalesce(is_reset, false)")
            .select(*schemas.ETL_STATE.fieldNames())
        )

    # ------------------------------------------------------------ mart snapshots
    def published_snapshot(self) -> str | None:
        """The mart snapshot named by the latest successful run, if any."""
        rows = (
            self.run_log_events()
            .where((F.col("status") == "success") & F.col("mart_snapshot").isNotNull())
            .orderBy(F.col("seq").desc())
            .select("mart_snapshot")
            .limit(1)
            .collect()
        )
        return rows[0][0] if rows else None

    def mart(self, name: str, snapshot: str | None = "published") -> DataFrame:
        """A mart table at a snapshot (default: the published one); empty before any run."""
        if snapshot == "published":
            snapshot = self.published_snapshot()
        if snapshot is None:
            return empty(self.spark, MART[name])
        if name == "fact_transactions":
            return self.fact_in(snapshot, range(FACT_BUCKETS))
        return self.spark.read.schema(schemas.loose(MART[name])).parquet(
            self.path("mart", name, snapshot)
        )

    def write_mart(self, name: str, snapshot: str, rows: DataFrame) -> None:
        cols = MART[name].fieldNames()
        rows.select(*cols).write.mode("errorifexists").parquet(self.path("mart", name, snapshot), compression=COMPRESSION)

    def _fact_folders(self, snapshot: str) -> dict[int, list[str]]:
        """Where each bucket of a snapshot's fact lies; buckets without rows are not listed."""
        listed = self.spark.read.schema("bucket int, folder string").parquet(self.path("mart", "fact_buckets", snapshot))
        folders: dict[int, list[str]] = {}
        for bucket, folder in listed.collect():
            folders.setdefault(bucket, []).append(folder)
        return folders

    def fact_in(self, snapshot: str | None, buckets: Iterable[int]) -> DataFrame:
        """The fact's rows in some buckets at a snapshot, reading nothing else."""
        folders = {} if snapshot is None else self._fact_folders(snapshot)
        paths = [f"{folder}/bucket={b}" for b in buckets for folder in folders.get(b, ())]
        schema = MART["fact_transactions"]
        return self.spark.read.schema(schemas.loose(schema)).parquet(*paths) if paths else empty(self.spark, schema)

    def fact_buckets(self, keys: DataFrame) -> list[int]:
        """The buckets of the fact that hold the given (txn_id, source_system) keys."""
        return sorted(r[0] for r in keys.select(_fact_bucket()).distinct().collect())

    def buckets_to_rewrite(self, published: str, keys: DataFrame) -> list[int]:
        """The buckets in which rows with the given keys may take the place of the fact's own.

        To the others of their buckets such rows can be added.  A batch that is not
        small beside the fact changes most buckets, so then all of its buckets are named.
        """
        buckets = self.fact_buckets(keys)
        fact = self.fact_in(published, buckets)
        if keys.count() * 10 > fact.count():
            return buckets
        # Hashes are small enough to be sent to where the fact's rows lie.
        hashes = write_and_read(keys.select(_key_hash().alias("hash")).distinct(), "new-keys")
        known = fact.select(_fact_bucket(), _key_hash().alias("hash")).join(hashes, "hash", "left_semi")
        scattered = {b for b, folders in self._fact_folders(published).items() if len(folders) >= MOST_FOLDERS}
        return sorted({r[0] for r in known.select("bucket").distinct().collect()} | scattered & set(buckets))

    def write_fact(
        self, snapshot: str, rows: DataFrame, buckets: Iterable[int] | None = None, published: str | None = None
    ) -> None:
        """Writes ``rows`` as the content of ``buckets`` (default: all).

        The others stay as published, with those of ``rows`` that belong there added.

        Rows from :func:`by_fact_bucket` are written where they are, others are moved first.
        """
        path = self.path("mart", "fact_transactions", snapshot)
        columns = MART["fact_transactions"].fieldNames()
        if "bucket" in rows.columns:
            bucketed = rows.select(*columns, "bucket")
        else:
            bucketed = in_moving_order(rows.select(*columns)).select("*", _fact_bucket()).hint("rebalance", "bucket")
            bucketed = bucketed.select(*columns, "bucket")
        bucketed.write.mode("errorifexists").partitionBy("bucket").parquet(path, compression=COMPRESSION)
        folders = {}
        if buckets is not None and published is not None:
            folders = {b: f for b, f in self._fact_folders(published).items() if b not in set(buckets)}
        written = self.spark.read.schema(schemas.loose(MART["fact_transactions"]).add("bucket", T.IntegerType())).parquet(path)
        for (bucket,) in written.select("bucket").distinct().collect():
            folders[bucket] = [*folders.get(bucket, ()), path]
        places = [(bucket, folder) for bucket, lie in sorted(folders.items()) for folder in lie]
        listed = self.spark.createDataFrame(places, "bucket int, folder string")
        listed.coalesce(1).write.mode("errorifexists").parquet(self.path("mart", "fact_buckets", snapshot))

    def write_history(self, name: str, snapshot: str, rows: DataFrame) -> DataFrame:
        """Writes a table that keeps history beside a mart snapshot, and reads it back."""
        path = self.path("history", name, snapshot)
        rows.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        return self.spark.read.schema(schemas.loose(rows.schema)).parquet(path)

    def fact(self) -> DataFrame:
        return self.mart("fact_transactions")
