"""A copy of the raw layer for test environments, in which nobody can be recognized.

Ids and personal details are replaced by keyed digests (HMAC-SHA-256).  Equal
values stay equal, so keys still join and the rules reject the same rows, but
without the secret no replacement can be computed from a known id.
"""

from __future__ import annotations

import hashlib
import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.sources.tables import read_raw, table_path

#: The columns replaced in each table; the other columns and tables are copied as they are.
MASKED = {
    "raw_transactions": ("txn_id", "account_id", "customer_id"),
    "raw_accounts": ("account_id", "customer_id"),
    "raw_customers": ("customer_id", "name", "phone", "email", "id_hash"),
}
#: Columns of any table whose original values must not come back as replacements.
ORIGINALS = ("txn_id", "account_id", "customer_id", "merchant_id", "channel_id", "phone", "email", "id_hash")
REPLACEMENT = "^[0-9a-f]{40}$"
BLOCK = 64


class Masker:
    """Replaces values by digests under one secret.

    The secret reaches the executors as the result of a subquery, so that
    neither plans nor event logs show it.
    """

    def __init__(self, spark: SparkSession, secret: bytes | None = None):
        secret = secret or secrets.token_bytes(32)
        key = (secret if len(secret) <= BLOCK else hashlib.sha256(secret).digest()).ljust(BLOCK, b"\0")
        pads = [(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))]
        row = spark.createDataFrame(pads, "inner binary, outer binary")
        self.inner, self.outer = row.select("inner").scalar(), row.select("outer").scalar()

    def replace(self, column: str) -> Column:
        """The replacement of a column's value, the same in every table; NULL stays NULL."""
        message = F.concat(F.lit(f"{column}:"), F.col(column)).cast("binary")
        digest = F.unhex(F.sha2(F.concat(self.inner, message), 256))
        return F.substring(F.sha2(F.concat(self.outer, digest), 256), 1, 40)


def _values(tables: dict[str, DataFrame], columns: dict[str, tuple[str, ...]]) -> DataFrame:
    parts = [tables[t].select(F.explode(F.array(*names)).alias("value")) for t, names in columns.items() if names]
    return reduce(DataFrame.union, parts).where("value IS NOT NULL")


def check_copy(originals: dict[str, DataFrame], copy: dict[str, DataFrame]) -> None:
    """Raises ValueError if a masked column of ``copy`` holds a value of an original id or detail.

    All replacements have one form.  So only originals of that form, as a rule
    none, need to be looked up.
    """
    masked = _values(copy, MASKED)
    alike = _values(originals, {t: tuple(c for c in ORIGINALS if c in df.columns) for t, df in originals.items()})
    left = masked.where(~F.col("value").rlike(REPLACEMENT)).union(
        masked.join(alike.where(F.col("value").rlike(REPLACEMENT)), "value", "left_semi")
    )
    if not left.isEmpty():
        raise ValueError("the masked copy holds original values")


def write_masked_copy(spark: SparkSession, folder: str, target: str, secret: bytes | None = None) -> dict[str, DataFrame]:
    """Writes masked copies of the five raw tables in ``folder`` into ``target`` and reads them back.

    Without a ``secret`` a random one is used and forgotten.  With the same one,
    later copies fit earlier ones.  The copy is checked before it is returned.
    """
    mask = Masker(spark, secret)
    originals = {name: read_raw(spark, folder, name) for name in schemas.RAW}
    for name, rows in originals.items():
        rows.withColumns({c: mask.replace(c) for c in MASKED.get(name, ())}).write.parquet(table_path(target, name))
    copy = {name: read_raw(spark, target, name) for name in originals}
    check_copy(originals, copy)
    return copy
