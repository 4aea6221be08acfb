"""The streaming form of the job: raw transaction files processed as they arrive.

``readStream`` watches a folder of raw transaction files (declared schema, no
inference); progress is tracked per file in the checkpoint, so late rows and
re-deliveries in new files are loaded.  Each micro-batch goes to
``foreachBatch``:

1. its rows are landed under the micro-batch id (an overwrite, so a retried
   micro-batch lands the same rows again rather than twice);
2. every load it touches is re-processed from all landed rows of that load,
   so a load whose rows arrive over several micro-batches is still one batch
   for the duplicate rule and one audited run;
3. the run partitions of those loads are replaced and the mart is re-derived
   for the keys they touch (latest load wins), so the result does not depend
   on micro-batch boundaries, retries or restarts.

``trigger(availableNow=True)`` drains what is there and stops, which suits a
scheduled job; a processing-time trigger keeps it running.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline import schemas
from ledgerline.operators import quality as q
from ledgerline.operators.staging import extract_full
from ledgerline.plans.mart import Masters
from ledgerline.plans.sequences import LOAD, process_loads
from ledgerline.session import new_work_dir, use_utc
from ledgerline.sources.store import Store
from ledgerline.sources.tables import table_path

UTC = timezone.utc
AS_OF = datetime(2026, 3, 2, tzinfo=UTC)


def raw_file_stream(
    spark: SparkSession,
    source: str,
    glob: str | None = None,
    max_files: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Raw transaction files under ``source`` as a stream (declared schema).

    ``recursive`` also picks up files in sub-folders, for landing areas with
    one folder per delivery.
    """
    reader = spark.readStream.schema(schemas.loose(schemas.RAW_TRANSACTIONS))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def _land(store: Store, name: str, batch: DataFrame, batch_id: int) -> str:
    """Lands one micro-batch idempotently, partitioned by load id and micro-batch.

    Overwriting exactly the (load, micro-batch) partitions it carries means a
    retried micro-batch replaces its own rows instead of adding them twice.
    """
    path = store.path("landed", name)
    batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("run_id", "batch_id").parquet(path)
    return path


def _touched(store: Store, path: str, batch: DataFrame) -> DataFrame:
    """Every landed row of the loads this micro-batch touched.

    The touched load ids (one per delivery in the micro-batch) filter the
    landed table by its partition column, so only those loads' folders are
    read, however long the stream has run.
    """
    loads = batch.select(*LOAD).distinct()
    ids = [r[0] for r in loads.select("run_id").distinct().collect()]
    landed = store.spark.read.schema(
        schemas.loose(schemas.RAW_TRANSACTIONS).add("batch_id", "long")
    ).parquet(path)
    return landed.where(F.col("run_id").isin(ids)).join(loads, list(LOAD), "left_semi").drop(
        "batch_id"
    )


def start_ingest(
    store: Store,
    source: str,
    checkpoint: str,
    *,
    glob: str | None = None,
    max_files: int | None = None,
    as_of: datetime = AS_OF,
    available_now: bool = True,
    recursive: bool = False,
) -> StreamingQuery:
    """Starts the ingest stream from ``source`` into ``store``."""
    spark = store.spark
    use_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        landed = _land(store, "raw_transactions", batch, batch_id)
        process_loads(store, extract_full(_touched(store, landed, batch)), as_of=as_of)

    writer = (
        raw_file_stream(spark, source, glob, max_files, recursive)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .queryName(f"ingest_{store.db}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def load_rule_results(rows: DataFrame, masters: Masters, as_of) -> DataFrame:
    """Eight rule rows per load: (load run_id, ingestion_time, rule) with counts and ratio."""
    scored = q.score(rows, masters.keys(), as_of, scope=LOAD)
    return q.summary(scored, scope=list(LOAD)).select(
        "run_id", "ingestion_time", "rule_id", "rule_name", "total_cnt", "fail_cnt", "fail_ratio"
    )


def start_rule_results(
    store: Store,
    source: str,
    checkpoint: str,
    *,
    glob: str | None = None,
    max_files: int | None = None,
    as_of: datetime = AS_OF,
) -> StreamingQuery:
    """Starts the stream that keeps one eight-row rule result per load."""
    spark = store.spark
    use_utc(spark)
    out = store.path("stream", "load_rule_results")
    masters = Masters(
        store.raw("raw_customers"),
        store.raw("raw_accounts"),
        store.raw("raw_merchants"),
        store.raw("raw_channels"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        landed = _land(store, "raw_transactions_for_rules", batch, batch_id)
        results = load_rule_results(_touched(store, landed, batch), masters, as_of)
        results.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "run_id"
        ).parquet(out)

    return (
        raw_file_stream(spark, source, glob, max_files)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .queryName(f"rules_{store.db}")
        .trigger(availableNow=True)
        .start()
    )


RULE_RESULT_COLUMNS = [
    "run_id",
    "ingestion_time",
    "rule_id",
    "rule_name",
    "total_cnt",
    "fail_cnt",
    "fail_ratio",
]


RULE_RESULT_SCHEMA = (
    "ingestion_time timestamp, rule_id string, rule_name string, total_cnt bigint, "
    "fail_cnt bigint, fail_ratio decimal(6,3), run_id string"
)


def read_rule_results(store: Store) -> DataFrame:
    """The per-load rule results written so far (partition values read as declared)."""
    return store.spark.read.schema(RULE_RESULT_SCHEMA).parquet(
        store.path("stream", "load_rule_results")
    ).select(*RULE_RESULT_COLUMNS)


# ---------------------------------------------------------------- jobs over delivered tables


def delivered_transactions(folder: str) -> str:
    """A pattern for the delivered raw transactions, one file or a folder of files.

    A stream takes a plain path for a folder; only a pattern may also name a file.
    """
    return table_path(folder, "{raw_transactions}")


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the delivered raw transactions through the job, restarts once; returns the fact."""
    store = Store(spark, new_work_dir(spark, "stream-ingest"), raw_source=folder)
    checkpoint = store.path("checkpoints", "ingest")
    for _attempt in range(2):
        start_ingest(store, delivered_transactions(folder), checkpoint).awaitTermination()
    return store.fact()


def stream_dq_results(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the delivered raw transactions into per-load rule results, restarts once."""
    store = Store(spark, new_work_dir(spark, "stream-rules"), raw_source=folder)
    checkpoint = store.path("checkpoints", "rules")
    for _attempt in range(2):
        start_rule_results(store, delivered_transactions(folder), checkpoint).awaitTermination()
    return read_rule_results(store)
