"""Extraction and staging of raw transactions.

Staging keeps one row per raw row (repeats included), adds the standardized
currency and the advisory duplicate-suspect flag, and stamps the run's id and
time.  Nothing here shuffles except the duplicate-suspect count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.columns import standardize_currency

RAW_COLUMNS = schemas.RAW_TXN_COLUMNS
STAGED_COLUMNS = schemas.STG_TRANSACTIONS.fieldNames()
SUSPECT_KEY = ("account_id", "txn_time", "amount")


def extract_full(raw: DataFrame) -> DataFrame:
    """The whole raw table as one batch, 13 columns, repeats and NULL times kept."""
    return raw.select(*RAW_COLUMNS)


def extract_incremental(raw: DataFrame, cursor) -> DataFrame:
    """Rows whose event time is strictly after ``cursor``; every row when it is None.

    The predicate is a plain comparison on ``txn_time`` so it is pushed into the
    Parquet scan and prunes row groups by their statistics.
    """
    batch = extract_full(raw)
    if cursor is None:
        return batch
    return batch.where(F.col("txn_time") > F.lit(cursor).cast("timestamp"))


def with_currency_std(df: DataFrame) -> DataFrame:
    """Adds ``currency_std`` beside the raw ``currency``."""
    return df.withColumn("currency_std", standardize_currency(F.col("currency")))


def currency_profile(raw: DataFrame) -> DataFrame:
    """One row per distinct raw currency value (NULL included) with its standard form."""
    return (
        raw.groupBy("currency")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "currency",
            standardize_currency(F.col("currency")).alias("currency_std"),
            "rows",
        )
    )


def flag_repeats(
    df: DataFrame,
    keys: Sequence[str],
    flag: str,
    scope: Sequence[str] = (),
    source: DataFrame | None = None,
) -> DataFrame:
    """Adds boolean ``flag``: another row shares ``scope + keys`` (NULL equals NULL).

    The count is a grouped aggregate (partial aggregation absorbs hot keys
    before the shuffle); only keys seen more than once are joined back, so the
    join side is small and adaptive execution can broadcast it or split skewed
    partitions.  ``source`` is the batch to count in when ``df`` is that batch
    with columns added by joins; counting in the plain batch keeps the
    aggregate a simple scan.
    """
    cols = list(scope) + list(keys)
    tmp = [f"__rk{i}" for i in range(len(cols))]
    repeated = (
        (source if source is not None else df).groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
        .select(*[F.col(c).alias(t) for c, t in zip(cols, tmp)])
        .withColumn(flag, F.lit(True))
    )
    cond = [F.col(c).eqNullSafe(F.col(t)) for c, t in zip(cols, tmp)]
    return (
        df.join(repeated, cond, "left")
        .drop(*tmp)
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    )


def with_duplicate_suspect(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Rows sharing (account_id, txn_time, amount) with another batch row."""
    return flag_repeats(df, SUSPECT_KEY, "is_duplicate_suspect", scope)


def duplicate_suspect_groups(batch: DataFrame) -> DataFrame:
    """One row per (account_id, txn_time, amount) held by two or more batch rows."""
    return (
        batch.groupBy(*SUSPECT_KEY)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= 2)
    )


def to_staging(
    scored: DataFrame, run_id: str | Column, created_at, keep: Sequence[str] = ()
) -> DataFrame:
    """Shapes a standardized batch into staging rows of one run (plus ``keep`` columns)."""
    rid = run_id if isinstance(run_id, Column) else F.lit(run_id)
    return scored.select(
        rid.alias("run_id"),
        *[c for c in STAGED_COLUMNS if c not in ("run_id", "created_at")],
        F.lit(created_at).cast("timestamp").alias("created_at"),
        *keep,
    )


def stamp_lineage(df: DataFrame, source_system: str, ingestion_time, run_id: str) -> DataFrame:
    """Tags a delivered batch with its source system, ingestion time and load id."""
    return df.withColumns(
        {
            "source_system": F.lit(source_system),
            "ingestion_time": F.lit(ingestion_time).cast("timestamp"),
            "run_id": F.lit(run_id),
        }
    )
