"""Dimension and fact maintenance: latest master versions, surrogate keys, upserts.

Dimensions are SCD type 1: one row per natural key, attributes overwritten on
every refresh that touches the key, never deleted.  A refresh touches only the
keys the staged batch mentions (quarantined rows included).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import standardize_name
from ledgerline.sources.tables import in_moving_order

# Hash buckets used to number new surrogate keys without a single-task sort.
SURROGATE_BUCKETS = 256


def masters_in_batch(master: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Master rows (all versions) whose key some batch row mentions, compared exactly.

    The batch keys are de-duplicated first (partial aggregation collapses hot
    keys), then used as a semi join; NULL keys match nothing.
    """
    mentioned = batch.select(key).where(F.col(key).isNotNull()).distinct()
    return master.join(mentioned, on=key, how="left_semi")


def latest_per_key(master: DataFrame, key: str, time_col: str = "ingestion_time") -> DataFrame:
    """The newest version of each non-NULL key, whole row.

    Ties on ``time_col`` go to the smallest remaining columns in table order,
    compared by code point with NULL after every value, so the choice is
    deterministic.  ``row_number() == 1`` lets Spark insert a per-partition
    group limit before the shuffle, which keeps hot keys cheap.
    """
    ties = [c for c in master.columns if c not in (key, time_col)]
    w = Window.partitionBy(key).orderBy(
        F.col(time_col).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in ties]
    )
    return (
        master.where(F.col(key).isNotNull())
        .withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") == 1)
        .drop("__rn")
    )


def assign_surrogates(
    new_keys: DataFrame, key: str, sk: str, start_after: int = 0
) -> DataFrame:
    """Numbers distinct natural keys above ``start_after`` without a global sort.

    Keys are hashed into ``SURROGATE_BUCKETS`` buckets and ranked by value
    within their bucket; key number r of bucket b gets
    ``start_after + 1 + b + SURROGATE_BUCKETS * (r - 1)``.  Different keys get
    different numbers, the result does not depend on partitioning, and every
    number is above ``start_after``, so later runs never collide with earlier
    keys.  Numbers are not dense.
    """
    keys = new_keys.select(key).where(F.col(key).isNotNull()).distinct()
    bucketed = keys.withColumn(
        "__b", F.pmod(F.xxhash64(F.col(key)), F.lit(SURROGATE_BUCKETS)).cast("long")
    )
    ranked = bucketed.withColumn("__r", F.row_number().over(Window.partitionBy("__b").orderBy(key)))
    return ranked.select(
        key,
        (
            F.lit(start_after + 1)
            + F.col("__b")
            + F.lit(SURROGATE_BUCKETS) * (F.col("__r") - F.lit(1))
        ).cast("long").alias(sk),
    )


def keyed_upsert(
    target: DataFrame,
    rows: DataFrame,
    key: str | Sequence[str],
    overwrite: Sequence[str],
) -> DataFrame:
    """Inserts new keys, overwrites ``overwrite`` columns of existing keys, keeps the rest.

    One full outer join on the key.  Columns not listed keep the target's value
    for existing keys (a surrogate key, for instance) and take the new row's
    value for inserted keys.
    """
    keys = [key] if isinstance(key, str) else list(key)
    t = target.withColumn("__in_t", F.lit(True)).alias("t")
    u = rows.withColumn("__in_u", F.lit(True)).alias("u")
    joined = t.join(u, on=keys, how="full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in overwrite:
            out.append(
                F.when(F.col("u.__in_u"), F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
            )
        else:
            u_val = F.col(f"u.{c}") if c in rows.columns else F.lit(None)
            out.append(
                F.when(F.col("t.__in_t"), F.col(f"t.{c}")).otherwise(u_val).alias(c)
            )
    return joined.select(*out)


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is refreshed from its master table."""

    name: str
    key: str
    sk: str
    # Attribute name -> expression over the master row, built when needed.
    attributes: dict[str, Callable[[], Column]]

    @property
    def columns(self) -> list[str]:
        return [self.sk, self.key, *self.attributes, "updated_at"]


DIMENSIONS: dict[str, DimensionSpec] = {
    "dim_customer": DimensionSpec(
        "dim_customer",
        "customer_id",
        "customer_sk",
        {
            "name_std": lambda: standardize_name(F.col("name")),
            "risk_level": lambda: F.col("risk_level"),
        },
    ),
    "dim_account": DimensionSpec(
        "dim_account",
        "account_id",
        "account_sk",
        {
            "customer_id": lambda: F.col("customer_id"),
            "account_type": lambda: F.col("account_type"),
            "status": lambda: F.col("status"),
        },
    ),
    "dim_merchant": DimensionSpec(
        "dim_merchant",
        "merchant_id",
        "merchant_sk",
        {
            "merchant_name": lambda: F.col("merchant_name"),
            "mcc": lambda: F.col("mcc"),
            "status": lambda: F.col("status"),
        },
    ),
    "dim_channel": DimensionSpec(
        "dim_channel",
        "channel_id",
        "channel_sk",
        {"channel_name": lambda: F.col("channel_name"), "channel_type": lambda: F.col("channel_type")},
    ),
}

# Which master feeds which dimension.
DIMENSION_MASTERS = {
    "dim_customer": "raw_customers",
    "dim_account": "raw_accounts",
    "dim_merchant": "raw_merchants",
    "dim_channel": "raw_channels",
}


def refresh_dimension(
    spec: DimensionSpec,
    dim: DataFrame | None,
    master: DataFrame,
    batch: DataFrame,
    updated_at,
    max_sk: int,
) -> DataFrame:
    """Upserts the latest master version of every key the batch mentions.

    ``max_sk`` is the greatest surrogate already in ``dim`` (0 when empty); new
    keys are numbered after it, existing keys keep theirs.  ``dim=None`` means
    the dimension is empty, which needs no upsert join.
    """
    latest = latest_per_key(masters_in_batch(master, batch, spec.key), spec.key)
    rows = latest.select(
        spec.key,
        *[expr().alias(name) for name, expr in spec.attributes.items()],
        F.lit(updated_at).cast("timestamp").alias("updated_at"),
    )
    if dim is None:
        numbered = assign_surrogates(rows, spec.key, spec.sk, max_sk)
        return rows.join(numbered, on=spec.key, how="inner").select(*spec.columns)
    new = rows.join(dim.select(spec.key), on=spec.key, how="left_anti")
    numbered = assign_surrogates(new, spec.key, spec.sk, max_sk)
    # Existing keys get a NULL surrogate here; the upsert keeps the stored one.
    upserts = rows.join(numbered, on=spec.key, how="left").select(*spec.columns)
    overwrite = [*spec.attributes, "updated_at"]
    return keyed_upsert(dim.select(*spec.columns), upserts, spec.key, overwrite)


FACT_KEY = ("txn_id", "source_system")
NATURAL_KEYS = {
    "account": ("account_id", "dim_account", "account_sk"),
    "customer": ("customer_id", "dim_customer", "customer_sk"),
    "channel": ("channel_id", "dim_channel", "channel_sk"),
    "merchant": ("merchant_id", "dim_merchant", "merchant_sk"),
}


def _with_surrogates(rows: DataFrame, dims: dict[str, DataFrame], kinds: Sequence[str]) -> DataFrame:
    for kind in kinds:
        key, dim_name, sk = NATURAL_KEYS[kind]
        d = dims[dim_name].select(F.col(key).alias(f"__{sk}_k"), sk)
        rows = rows.join(d, F.col(key) == F.col(f"__{sk}_k"), "left").drop(f"__{sk}_k")
    return rows


def resolve_surrogates(rows: DataFrame, dims: dict[str, DataFrame], source: DataFrame | None = None) -> DataFrame:
    """Adds the four surrogate keys by left joins; an unknown or NULL key gives NULL.

    An account is used by few customers, so each pair of the two is resolved once
    and the rows, which are many more, are joined with the pairs.  ``source`` holds
    the pairs of ``rows`` (or more) where it is cheaper to read.
    """
    pair = ["account_id", "customer_id"]
    pairs = _with_surrogates((rows if source is None else source).select(*pair).distinct(), dims, ("account", "customer"))
    pairs = pairs.withColumnsRenamed({c: f"__{c}" for c in pair})
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in pair]
    # Channels and merchants are few, and their numbers shorter than their ids when the rows move.
    out = in_moving_order(_with_surrogates(rows, dims, ("channel", "merchant")))
    return out.join(pairs, same, "left").drop(*[f"__{c}" for c in pair])


FACT_COLUMNS = [
    "txn_id",
    "source_system",
    "txn_time",
    "amount",
    "currency_std",
    "account_sk",
    "customer_sk",
    "channel_sk",
    "merchant_sk",
    "txn_type",
    "status",
    "run_id",
    "created_at",
]


def fact_rows(
    passing: DataFrame, dims: dict[str, DataFrame], run_id: str | Column, created_at, source: DataFrame | None = None
) -> DataFrame:
    """Fact rows of one run from its passing staged rows; ``source`` as for :func:`resolve_surrogates`."""
    rid = run_id if isinstance(run_id, Column) else F.lit(run_id)
    return resolve_surrogates(passing, dims, source).select(
        *[
            rid.alias("run_id")
            if c == "run_id"
            else F.lit(created_at).cast("timestamp").alias("created_at")
            if c == "created_at"
            else F.col(c)
            for c in FACT_COLUMNS
        ]
    )


def fact_upsert(
    fact: DataFrame,
    new_rows: DataFrame,
    lay_out: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    place: Sequence[str] = (),
) -> DataFrame:
    """The latest run wins on (txn_id, source_system) in every column; nothing is deleted.

    Old and new rows move together, once.  ``lay_out`` may say where to, by adding columns
    ``place`` that follow from the key; the result lies there and has them too.
    """
    both = fact.select(*FACT_COLUMNS, F.lit(False).alias("__new")).unionByName(
        new_rows.select(*FACT_COLUMNS, F.lit(True).alias("__new"))
    )
    newest = F.max("__new").over(Window.partitionBy(*place, *FACT_KEY))
    no_key = F.col("txn_id").isNull() | F.col("source_system").isNull()
    return lay_out(both).withColumn("__newest", newest).where((F.col("__new") == F.col("__newest")) | no_key).drop("__new", "__newest")
