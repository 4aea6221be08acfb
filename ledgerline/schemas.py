"""Declared schemas of every table, grouped by layer.

Raw tables carry no key: NULLs, repeated keys and repeated rows are legal.
Counters are widened to BIGINT so that they cannot overflow at scale.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
MONEY = T.DecimalType(18, 2)
RATIO = T.DecimalType(6, 3)
L = T.LongType()


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# ---------------------------------------------------------------- raw layer
RAW_TRANSACTIONS = _struct(
    ("txn_id", S, True),
    ("txn_time", TS, True),
    ("amount", MONEY, True),
    ("currency", S, True),
    ("account_id", S, True),
    ("customer_id", S, True),
    ("channel_id", S, True),
    ("merchant_id", S, True),
    ("txn_type", S, True),
    ("status", S, True),
    ("source_system", S, True),
    ("ingestion_time", TS, True),
    ("run_id", S, True),
)

RAW_CUSTOMERS = _struct(
    ("customer_id", S, True),
    ("name", S, True),
    ("id_hash", S, True),
    ("phone", S, True),
    ("email", S, True),
    ("risk_level", S, True),
    ("source_system", S, True),
    ("ingestion_time", TS, True),
    ("run_id", S, True),
)

RAW_ACCOUNTS = _struct(
    ("account_id", S, True),
    ("customer_id", S, True),
    ("account_type", S, True),
    ("open_date", T.DateType(), True),
    ("status", S, True),
    ("source_system", S, True),
    ("ingestion_time", TS, True),
    ("run_id", S, True),
)

RAW_MERCHANTS = _struct(
    ("merchant_id", S, True),
    ("merchant_name", S, True),
    ("mcc", S, True),
    ("status", S, True),
    ("source_system", S, True),
    ("ingestion_time", TS, True),
    ("run_id", S, True),
)

RAW_CHANNELS = _struct(
    ("channel_id", S, True),
    ("channel_name", S, True),
    ("channel_type", S, True),
    ("source_system", S, True),
    ("ingestion_time", TS, True),
    ("run_id", S, True),
)

# ---------------------------------------------------------------- staging
STG_TRANSACTIONS = _struct(
    ("run_id", S, False),
    ("txn_id", S, True),
    ("txn_time", TS, True),
    ("amount", MONEY, True),
    ("currency_std", S, True),
    ("account_id", S, True),
    ("customer_id", S, True),
    ("channel_id", S, True),
    ("merchant_id", S, True),
    ("txn_type", S, True),
    ("status", S, True),
    ("source_system", S, True),
    ("is_duplicate_suspect", T.BooleanType(), False),
    ("created_at", TS, False),
)

# ---------------------------------------------------------------- mart
DIM_CUSTOMER = _struct(
    ("customer_sk", L, False),
    ("customer_id", S, False),
    ("name_std", S, True),
    ("risk_level", S, True),
    ("updated_at", TS, False),
)

DIM_ACCOUNT = _struct(
    ("account_sk", L, False),
    ("account_id", S, False),
    ("customer_id", S, True),
    ("account_type", S, True),
    ("status", S, True),
    ("updated_at", TS, False),
)

DIM_MERCHANT = _struct(
    ("merchant_sk", L, False),
    ("merchant_id", S, False),
    ("merchant_name", S, True),
    ("mcc", S, True),
    ("status", S, True),
    ("updated_at", TS, False),
)

DIM_CHANNEL = _struct(
    ("channel_sk", L, False),
    ("channel_id", S, False),
    ("channel_name", S, True),
    ("channel_type", S, True),
    ("updated_at", TS, False),
)

FACT_TRANSACTIONS = _struct(
    ("txn_id", S, False),
    ("source_system", S, False),
    ("txn_time", TS, True),
    ("amount", MONEY, True),
    ("currency_std", S, True),
    ("account_sk", L, True),
    ("customer_sk", L, True),
    ("channel_sk", L, True),
    ("merchant_sk", L, True),
    ("txn_type", S, True),
    ("status", S, True),
    ("run_id", S, True),
    ("created_at", TS, False),
)

# ---------------------------------------------------------------- meta
ETL_STATE = _struct(
    ("pipeline_name", S, False),
    ("last_watermark", TS, True),
    ("updated_at", TS, False),
)

ETL_RUN_LOG = _struct(
    ("run_id", S, False),
    ("pipeline_name", S, False),
    ("start_time", TS, False),
    ("end_time", TS, True),
    ("status", S, False),
    ("watermark_start", TS, True),
    ("watermark_end", TS, True),
    ("rows_raw", L, True),
    ("rows_stg", L, True),
    ("rows_mart", L, True),
    ("rows_quarantine", L, True),
    ("error_message", S, True),
    ("created_at", TS, False),
)

DQ_RESULTS = _struct(
    ("run_id", S, False),
    ("rule_id", S, False),
    ("rule_name", S, False),
    ("total_cnt", L, False),
    ("fail_cnt", L, False),
    ("fail_ratio", RATIO, False),
    ("created_at", TS, False),
)

QUARANTINE = _struct(
    ("run_id", S, False),
    ("rule_id", S, False),
    ("fail_reason", S, False),
    ("txn_id", S, True),
    ("txn_time", TS, True),
    ("amount", MONEY, True),
    ("currency", S, True),
    ("account_id", S, True),
    ("customer_id", S, True),
    ("channel_id", S, True),
    ("merchant_id", S, True),
    ("txn_type", S, True),
    ("status", S, True),
    ("source_system", S, True),
    ("ingestion_time", TS, True),
    ("created_at", TS, False),
)

# Stored table names (as delivered) and their schemas.
RAW = {
    "raw_transactions": RAW_TRANSACTIONS,
    "raw_customers": RAW_CUSTOMERS,
    "raw_accounts": RAW_ACCOUNTS,
    "raw_merchants": RAW_MERCHANTS,
    "raw_channels": RAW_CHANNELS,
}

META = {
    "run_log": ETL_RUN_LOG,
    "dq_results": DQ_RESULTS,
    "quarantine": QUARANTINE,
    "etl_state": ETL_STATE,
}

ALL = {**RAW, **META}

RAW_TXN_COLUMNS = RAW_TRANSACTIONS.fieldNames()


def loose(schema: T.StructType) -> T.StructType:
    """The same schema with every column nullable, as Parquet readers need."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
