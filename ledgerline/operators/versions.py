"""Master versions over time: when each was valid, and which one a row falls under."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_validity(master: DataFrame, key: str, time_col: str = "ingestion_time") -> DataFrame:
    """Every version of each non-NULL key with its range ``valid_from`` to before ``valid_to``.

    A version holds until the key's next one; NULL bounds are open, so the first
    version also holds for all time before it was delivered.  Of versions
    delivered at the same time one counts, by the tie rule of
    :func:`~ledgerline.operators.dimensional.latest_per_key`.
    """
    ties = [F.col(c).asc_nulls_last() for c in master.columns if c not in (key, time_col)]
    same_time = Window.partitionBy(key, time_col).orderBy(*ties)
    by_time = Window.partitionBy(key).orderBy(time_col)
    return (
        master.where(F.col(key).isNotNull())
        .withColumn("__rn", F.row_number().over(same_time))
        .where("__rn = 1")
        .drop("__rn")
        .withColumn("valid_from", F.when(F.lag(time_col).over(by_time).isNotNull(), F.col(time_col)))
        .withColumn("valid_to", F.lead(time_col).over(by_time))
    )


def _with_history(rows: DataFrame, versions: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Adds ``__<key>_versions``: all versions of the row's ``key`` with ``columns``, oldest first."""
    history = versions.groupBy(F.col(key).alias("__key")).agg(
        F.sort_array(F.collect_list(F.struct("valid_from", *columns))).alias(f"__{key}_versions")
    )
    return rows.join(history, F.col(key) == F.col("__key"), "left").drop("__key")


def with_valid_versions(rows: DataFrame, versions: dict[str, tuple[DataFrame, list[str]]], at: Column) -> DataFrame:
    """Adds columns of the versions that are valid ``at`` the row's time; NULL for an unknown key.

    ``versions`` has the versions of each key and the columns to show.  A key has
    at most one version per delivery of its master, so its versions fit in one
    array, and no row is ever paired with more than one version.  Several keys
    should be such that few combinations occur: each combination meets the
    versions once, and the rows, which are many more, are joined with the combinations.
    """
    keys = list(versions)
    if len(keys) == 1:
        found = _with_history(rows, versions[keys[0]][0], keys[0], versions[keys[0]][1])
    else:
        known = rows.select(*keys).distinct()
        for key, (table, columns) in versions.items():
            known = _with_history(known, table, key, columns)
        known = known.withColumnsRenamed({key: f"__{key}" for key in keys})
        found = rows.join(known, [F.col(key).eqNullSafe(F.col(f"__{key}")) for key in keys], "left")
    for key in keys:
        begun = F.filter(f"__{key}_versions", lambda v: v["valid_from"].isNull() | (v["valid_from"] <= at))
        found = found.withColumn(f"__{key}_valid", F.try_element_at(begun, F.lit(-1)))
    shown = [F.col(f"__{key}_valid.{c}").alias(c) for key, (_, columns) in versions.items() for c in columns]
    return found.select(*rows.columns, *shown)
