"""The batch plan of one run, as a lazy DataFrame graph.

``BatchPlan`` wires staging, rules, dimensions and fact rows together for one
batch against given dimensions.  It writes nothing; the audited runs in
:mod:`ledgerline.plans.runs` materialize its outputs and the jobs use it
directly for read-only answers.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import dimensional as dm
from ledgerline.operators import quality as q
from ledgerline.operators.staging import to_staging
from ledgerline.sources.tables import empty, read_raw


@dataclass
class Masters:
    """The four master tables, every version."""

    customers: DataFrame
    accounts: DataFrame
    merchants: DataFrame
    channels: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Masters":
        return cls(
            read_raw(spark, folder, "raw_customers"),
            read_raw(spark, folder, "raw_accounts"),
            read_raw(spark, folder, "raw_merchants"),
            read_raw(spark, folder, "raw_channels"),
        )

    def for_dimension(self, dim_name: str) -> DataFrame:
        return {
            "dim_customer": self.customers,
            "dim_account": self.accounts,
            "dim_merchant": self.merchants,
            "dim_channel": self.channels,
        }[dim_name]

    def keys(self) -> q.MasterKeys:
        return q.MasterKeys.from_masters(self.accounts, self.channels, self.merchants)


DIM_SCHEMAS = {
    "dim_customer": schemas.DIM_CUSTOMER,
    "dim_account": schemas.DIM_ACCOUNT,
    "dim_merchant": schemas.DIM_MERCHANT,
    "dim_channel": schemas.DIM_CHANNEL,
}


def empty_dims(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: empty(spark, s) for name, s in DIM_SCHEMAS.items()}


@dataclass
class BatchPlan:
    """Everything one run derives from its batch, lazily.

    ``scored`` holds the raw columns, ``currency_std``, the duplicate-suspect
    flag, ``fail_mask`` and the first failed rule.
    """

    batch: DataFrame
    masters: Masters
    as_of: datetime
    run_id: str
    created_at: datetime
    # Dimensions before the run; None (or a missing name) means empty.
    dims_before: dict[str, DataFrame] | None
    max_sk: dict[str, int] = field(default_factory=dict)
    scored: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.scored is None:
            self.scored = q.score(self.batch, self.masters.keys(), self.as_of, suspects=True)

    def staging(self) -> DataFrame:
        return to_staging(self.scored, self.run_id, self.created_at)

    def rule_results(self) -> DataFrame:
        return q.summary(self.scored).select(
            F.lit(self.run_id).alias("run_id"),
            "rule_id",
            "rule_name",
            "total_cnt",
            "fail_cnt",
            "fail_ratio",
            F.lit(self.created_at).cast("timestamp").alias("created_at"),
        )

    def quarantine(self) -> DataFrame:
        return q.quarantine_rows(self.scored, self.run_id, self.created_at)

    def passing(self) -> DataFrame:
        return self.scored.where(q.passed_all())

    def dims_after(self) -> dict[str, DataFrame]:
        out = {}
        for name, spec in dm.DIMENSIONS.items():
            out[name] = dm.refresh_dimension(
                spec,
                (self.dims_before or {}).get(name),
                self.masters.for_dimension(name),
                self.batch,
                self.created_at,
                self.max_sk.get(name, 0),
            )
        return out

    def fact_rows(self, dims: dict[str, DataFrame]) -> DataFrame:
        return dm.fact_rows(self.passing(), dims, self.run_id, self.created_at)
