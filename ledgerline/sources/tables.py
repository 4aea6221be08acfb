"""Reading stored tables with their declared schemas.

Every job reads its inputs through :func:`read_table`: an explicit schema (no
inference), so a missing column fails fast and types are the declared ones.
Filters and projections applied afterwards are pushed into the Parquet scan by
Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.session import new_work_dir


#: Ids and amounts take a quarter less space than with Spark's default.
COMPRESSION = "zstd"
#: Strings that differ from row to row; those that are often missing last, as they shift what follows.
_VARIED = ("account_id", "customer_id", "txn_id", "merchant_id")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema of ``name``.

    Integer counters stored as 32-bit are widened to BIGINT.
    """
    declared = schema or schemas.ALL[name]
    df = spark.read.parquet(table_path(folder, name))
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields]
    )


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw delivery with an explicit reader schema (no inference)."""
    return spark.read.schema(schemas.loose(schemas.RAW[name])).parquet(table_path(folder, name))


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty, typed frame: a table that does not exist yet reads as this."""
    return spark.createDataFrame([], schemas.loose(schema))


def in_moving_order(rows: DataFrame) -> DataFrame:
    """The same columns, ordered so that rows take less space while they move between tasks.

    Rows are compressed as they lie in memory.  With numbers first and ids last, the
    few values that most rows share stand side by side and are found as one piece.
    """
    strings = [name for name, kind in rows.dtypes if kind == "string"]
    few = [c for c in strings if c not in _VARIED]
    return rows.select(*[c for c in rows.columns if c not in strings], *few, *[c for c in _VARIED if c in strings])


def write_and_read(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` as Parquet under the shared checkpoint folder and reads it back.

    Later plans start from the files.  They also know their size, so a small
    table is broadcast from the start instead of meeting shuffled rows.
    """
    path = new_work_dir(df.sparkSession, purpose) + "/rows"
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scan(
    spark: SparkSession,
    folder: str,
    name: str,
    where: str | Column | None = None,
    args: dict | None = None,
) -> DataFrame:
    """Read a table and filter it with a named-parameter predicate.

    ``where`` may be a Column or a SQL predicate using ``:name`` markers bound
    from ``args``; either way the predicate reaches the Parquet scan.
    """
    df = read_table(spark, folder, name)
    if where is None:
        return df
    if isinstance(where, Column):
        return df.where(where)
    view = f"scan_{name}"
    df.createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view} WHERE {where}", args=args or {})


def run_log_since(
    spark: SparkSession, folder: str, pipeline: str, since
) -> DataFrame:
    """Run-log rows of one pipeline (exact name) started at or after ``since``."""
    return scan(
        spark,
        folder,
        "run_log",
        "pipeline_name = :pipeline AND start_time >= :since",
        {"pipeline": pipeline, "since": since},
    )
