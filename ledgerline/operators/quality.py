"""The eight ordered data-quality rules and what is derived from them.

A rule is an id, a stored name and a Boolean pass condition that is never
NULL.  Table order is priority order: a failing row is quarantined under the
lowest-numbered rule it fails.  ``score`` evaluates all eight in one plan and
adds

* ``fail_mask``  an INT with bit i set when rule i+1 fails,
* ``rule_id`` / ``fail_reason`` the first failed rule (NULL when all pass),

so that the per-rule summary, the quarantine and the passing rows all come from
one scored batch.  The three foreign-key rules are left joins against the
distinct master keys, and the duplicate rule is a grouped count joined back;
adaptive execution broadcasts whichever side its measured size allows.  Only few
rows have a repeated key or an unknown master, so a summary of such keys first
tells the rows that need these joins from all others (see :func:`_doubtful`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import fail_ratio, utc_day
from ledgerline.operators.staging import SUSPECT_KEY, flag_repeats, with_currency_std

# Rule ids and the names stored with their results, in priority order.
RULES: list[tuple[str, str]] = [
    ("R001", "Required fields not null"),
    ("R002", "Amount within valid range"),
    ("R003", "Currency in allowlist"),
    ("R004", "Transaction time not in future"),
    ("R005", "Account FK exists"),
    ("R006", "Channel FK exists"),
    ("R007", "Merchant FK exists for card purchase"),
    ("R008", "No duplicate txn_id+source in batch"),
]
RULE_NAMES = dict(RULES)
RULE_IDS = [r for r, _ in RULES]

# Accepted currency codes after standardization.
CURRENCY_ALLOWLIST = ["TWD", "USD", "JPY", "EUR"]
# Amounts must lie strictly between these bounds, in any currency.
AMOUNT_LOWER = Decimal("0")
AMOUNT_UPPER = Decimal("5000000.00")
# Columns that must be present (empty strings count as present).
REQUIRED = ["txn_id", "txn_time", "amount", "account_id", "channel_id", "source_system"]
# The batch key that must be unique.
TXN_KEY = ("txn_id", "source_system")

#: Bits in the summary of keys that are repeated or unknown, and bits in one of its rows.
#: Its size does not grow with the batch; a fuller summary only sends more rows to the joins.
SUMMARY_BITS = 1 << 27
BLOCK_BITS = 1 << 11


@dataclass(frozen=True)
class MasterKeys:
    """Distinct non-NULL keys of the account, channel and merchant masters."""

    accounts: DataFrame
    channels: DataFrame
    merchants: DataFrame

    @classmethod
    def from_masters(
        cls, accounts: DataFrame, channels: DataFrame, merchants: DataFrame
    ) -> "MasterKeys":
        return cls(
            distinct_key(accounts, "account_id"),
            distinct_key(channels, "channel_id"),
            distinct_key(merchants, "merchant_id"),
        )


def distinct_key(master: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL values of ``key`` over every version of a master."""
    return master.select(key).where(F.col(key).isNotNull()).distinct()


def distinct_keys_report(
    accounts: DataFrame, channels: DataFrame, merchants: DataFrame
) -> DataFrame:
    """(key_kind, key_value) for every distinct non-NULL master key."""
    parts = [
        distinct_key(m, k).select(F.lit(kind).alias("key_kind"), F.col(k).alias("key_value"))
        for kind, m, k in (
            ("account", accounts, "account_id"),
            ("channel", channels, "channel_id"),
            ("merchant", merchants, "merchant_id"),
        )
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _mark_in(batch: DataFrame, keys: DataFrame, col: str, flag: str) -> DataFrame:
    """Adds ``flag``: the row's ``col`` equals some key exactly; never NULL."""
    marked = keys.select(F.col(col).alias(f"__{flag}"), F.lit(True).alias(flag))
    return (
        batch.join(marked, F.col(col) == F.col(f"__{flag}"), "left")
        .drop(f"__{flag}")
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    )


def fk_exists(batch: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per distinct batch account_id (NULL one value): in_master and row count."""
    per_key = batch.groupBy("account_id").agg(F.count(F.lit(1)).alias("rows"))
    return _mark_in(per_key, distinct_key(accounts, "account_id"), "account_id", "in_master").select(
        "account_id", "in_master", "rows"
    )


def required_ok() -> Column:
    """True where no required field is NULL."""
    ok = F.lit(True)
    for c in REQUIRED:
        ok = ok & F.col(c).isNotNull()
    return ok


def amount_ok() -> Column:
    """True for amounts inside the valid range."""
    a = F.col("amount")
    return F.coalesce((a > F.lit(AMOUNT_LOWER)) & (a < F.lit(AMOUNT_UPPER)), F.lit(False))


def currency_ok() -> Column:
    """True for allowed currencies, by ``currency_std``."""
    return F.coalesce(F.col("currency_std").isin(CURRENCY_ALLOWLIST), F.lit(False))


def _not_future_ok(as_of: Column) -> Column:
    return F.coalesce(F.col("txn_time") <= as_of, F.lit(False))


def needs_merchant() -> Column:
    """True for card and purchase rows, which must name a known merchant."""
    return F.col("source_system").eqNullSafe(F.lit("CC")) | F.col("txn_type").eqNullSafe(
        F.lit("purchase")
    )


def _merchant_ok() -> Column:
    return ~needs_merchant() | F.col("__merchant_ok")


def _short_hash(kind: str, columns: Sequence[str]) -> Column:
    """40 bits that stand for these values: few others share them, and they move in less space than 64."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(kind), *columns), 24)


def _bit(kind: str, columns: Sequence[str]) -> Column:
    """The bit that stands for these values in the summary; others may share it."""
    return _short_hash(kind, columns) % SUMMARY_BITS


def _summarized(bits: DataFrame) -> DataFrame:
    """``block, words``: the given ``bit`` numbers as 64-bit words, by their place in the block."""
    word = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))
    words = bits.groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(F.bit_or(word).alias("bits"))
    per_block = BLOCK_BITS // 64
    placed = F.struct((F.col("word") % per_block).alias("place"), "bits")
    return words.groupBy(F.floor(F.col("word") / per_block).alias("block")).agg(
        F.map_from_entries(F.collect_list(placed)).alias("words")
    )


def _doubtful(batch: DataFrame, keys: MasterKeys, scope: Sequence[str], suspects: bool) -> DataFrame:
    """Adds ``__doubtful``: false where no row shares the row's keys and its account and merchant are known or NULL.

    It may be true for other rows too.  Joining every row with all repeated keys
    and masters would move whole rows once for each.
    """
    repeats = {"key": [*scope, *TXN_KEY]} | ({"suspect": [*scope, *SUSPECT_KEY]} if suspects else {})
    masters = {"account_id": keys.accounts, "merchant_id": keys.merchants}
    hashes = F.explode(F.array(*[_short_hash(kind, columns) for kind, columns in repeats.items()]))
    found = (
        batch.select(hashes.alias("hash"))
        .groupBy("hash")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where("rows > 1")
        .select((F.col("hash") % SUMMARY_BITS).alias("bit"))
    )
    for key, known in masters.items():
        unknown = distinct_key(batch, key).join(known, key, "left_anti")
        found = found.unionByName(unknown.select(_bit(key, [key]).alias("bit")))
    summary = _summarized(found)
    marked, doubtful = batch, F.lit(False)
    for kind, columns in (repeats | {key: [key] for key in masters}).items():
        bit, words = _bit(kind, columns), f"__{kind}_words"
        block = F.broadcast(summary.select(F.col("block").alias(f"__{kind}_block"), F.col("words").alias(words)))
        marked = marked.join(block, F.floor(bit / BLOCK_BITS) == F.col(f"__{kind}_block"), "left")
        word = F.col(words)[F.floor(bit / 64) % (BLOCK_BITS // 64)]
        doubtful = doubtful | F.coalesce(F.getbit(word, (bit % 64).cast("int")) == 1, F.lit(False))
    return marked.select(*batch.columns, doubtful.alias("__doubtful"))


def _as_of_col(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("timestamp")


def _looked_up(batch: DataFrame, keys: MasterKeys, scope: Sequence[str], suspects: bool) -> DataFrame:
    """Adds what other rows and the masters say of each row, by joins."""
    found = flag_repeats(batch, TXN_KEY, "__key_repeated", scope, source=batch)
    if suspects:
        found = flag_repeats(found, SUSPECT_KEY, "is_duplicate_suspect", scope, source=batch)
    found = _mark_in(found, keys.accounts, "account_id", "__account_ok")
    return _mark_in(found, keys.merchants, "merchant_id", "__merchant_ok")


def rule_flags(
    batch: DataFrame,
    keys: MasterKeys,
    as_of,
    scope: Sequence[str] = (),
    key_repeated: str | None = None,
    suspects: bool = False,
) -> DataFrame:
    """Adds ``ok_R001`` .. ``ok_R008`` (never NULL) and ``currency_std`` to a raw batch.

    ``scope`` names columns that split the input into separate batches (for
    example one per load); R008 then counts keys within each batch only.
    ``as_of`` may be a literal instant or a column (a per-batch instant).
    ``key_repeated`` names an existing boolean column to use for R008 instead
    of counting keys here (for batches that overlap, counted elsewhere).
    """
    if key_repeated is None:
        marked = _doubtful(batch, keys, scope, suspects)
        plain = {"__key_repeated": F.lit(False)} | ({"is_duplicate_suspect": F.lit(False)} if suspects else {})
        plain |= {f"__{kind}_ok": F.col(f"{kind}_id").isNotNull() for kind in ("account", "merchant")}
        doubtful = marked.where("__doubtful").drop("__doubtful")
        flagged = marked.where("NOT __doubtful").drop("__doubtful").withColumns(plain)
        flagged = flagged.unionByName(_looked_up(doubtful, keys, scope, suspects))
    else:
        flagged = batch.withColumn("__key_repeated", F.col(key_repeated))
        flagged = _mark_in(flagged, keys.accounts, "account_id", "__account_ok")
        flagged = _mark_in(flagged, keys.merchants, "merchant_id", "__merchant_ok")
    flagged = with_currency_std(_mark_in(flagged, keys.channels, "channel_id", "__channel_ok"))
    checks = {
        "ok_R001": required_ok(),
        "ok_R002": amount_ok(),
        "ok_R003": currency_ok(),
        "ok_R004": _not_future_ok(_as_of_col(as_of)),
        "ok_R005": F.col("__account_ok"),
        "ok_R006": F.col("__channel_ok"),
        "ok_R007": _merchant_ok(),
        "ok_R008": ~F.col("__key_repeated"),
    }
    return flagged.withColumns(checks).drop(
        "__account_ok", "__channel_ok", "__merchant_ok", "__key_repeated"
    )


def _first_failure(prefix: str = "ok_") -> tuple[Column, Column]:
    rid = F.lit(None).cast("string")
    for r in reversed(RULE_IDS):
        rid = F.when(~F.col(prefix + r), F.lit(r)).otherwise(rid)
    reason = F.lit(None).cast("string")
    for r, name in reversed(RULES):
        reason = F.when(~F.col(prefix + r), F.lit(name)).otherwise(reason)
    return rid, reason


def _mask() -> Column:
    m = F.lit(0)
    for i, r in enumerate(RULE_IDS):
        m = m + F.when(~F.col("ok_" + r), F.lit(1 << i)).otherwise(F.lit(0))
    return m.cast("int")


def score(
    batch: DataFrame,
    keys: MasterKeys,
    as_of,
    scope: Sequence[str] = (),
    key_repeated: str | None = None,
    suspects: bool = False,
) -> DataFrame:
    """Standardizes and scores a raw batch: rule flags, ``fail_mask``, first failure.

    ``suspects`` also adds the advisory ``is_duplicate_suspect`` flag.
    """
    flagged = rule_flags(batch, keys, as_of, scope, key_repeated, suspects)
    rid, reason = _first_failure()
    return flagged.withColumns(
        {"fail_mask": _mask(), "rule_id": rid, "fail_reason": reason}
    ).drop(*["ok_" + r for r in RULE_IDS])


def failed(rule_id: str) -> Column:
    """True for rows of a scored batch that fail ``rule_id`` (on its own)."""
    bit = 1 << RULE_IDS.index(rule_id)
    return (F.col("fail_mask").bitwiseAND(F.lit(bit))) != 0


def failing_rows(batch: DataFrame, keys: MasterKeys, as_of, rule_id: str) -> DataFrame:
    """The rows of a raw batch that fail one rule, with ``currency_std``.

    Plans that rule alone: a filter for R001 to R004, one anti join for a
    foreign key, and only the key count for R008.
    """
    staged = with_currency_std(batch)
    if rule_id == "R008":
        return flag_repeats(staged, TXN_KEY, "__key_repeated", source=batch).where("__key_repeated")
    if rule_id in ("R005", "R006"):
        known, key = (keys.accounts, "account_id") if rule_id == "R005" else (keys.channels, "channel_id")
        return staged.join(known, key, "left_anti")
    if rule_id == "R007":
        return staged.where(needs_merchant()).join(keys.merchants, "merchant_id", "left_anti")
    checks = {
        "R001": required_ok(),
        "R002": amount_ok(),
        "R003": currency_ok(),
        "R004": _not_future_ok(_as_of_col(as_of)),
    }
    return staged.where(~checks[rule_id])


def passed_all() -> Column:
    return F.col("fail_mask") == 0


def summary(scored: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per-rule results of one or more batches: total, failures and failure ratio.

    Each rule counts its failures independently.  One row per rule and batch,
    rules without failures included; an empty batch gives no rows.  All eight
    counts come from a single aggregation pass over the scored batch.
    """
    aggs = [F.count(F.lit(1)).alias("total_cnt")] + [
        F.count_if(failed(r)).alias(f"f_{r}") for r in RULE_IDS
    ]
    per_batch = scored.groupBy(*scope).agg(*aggs).where(F.col("total_cnt") > 0)
    rules = F.array(
        *[
            F.struct(
                F.lit(r).alias("rule_id"),
                F.lit(name).alias("rule_name"),
                F.col(f"f_{r}").alias("fail_cnt"),
            )
            for r, name in RULES
        ]
    )
    return (
        per_batch.select(*scope, "total_cnt", F.inline(rules))
        .select(
            *scope,
            "rule_id",
            "rule_name",
            F.col("total_cnt").cast("long").alias("total_cnt"),
            F.col("fail_cnt").cast("long").alias("fail_cnt"),
            fail_ratio(F.col("fail_cnt"), F.col("total_cnt")).alias("fail_ratio"),
        )
    )


def daily_failures(scored: DataFrame) -> DataFrame:
    """Failures per UTC event day and rule (NULL times form one day-NULL group).

    One row per (day, rule) with at least one failure; total_cnt is that day's
    batch rows.
    """
    by_day = scored.groupBy(utc_day(F.col("txn_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("total_cnt"),
        *[F.count_if(failed(r)).alias(f"f_{r}") for r in RULE_IDS],
    )
    rules = F.array(
        *[F.struct(F.lit(r).alias("rule_id"), F.col(f"f_{r}").alias("fail_cnt")) for r in RULE_IDS]
    )
    return (
        by_day.select("day", "total_cnt", F.inline(rules))
        .where(F.col("fail_cnt") > 0)
        .select(
            "day",
            "rule_id",
            F.col("total_cnt").cast("long").alias("total_cnt"),
            F.col("fail_cnt").cast("long").alias("fail_cnt"),
        )
    )


def quarantine_rows(scored: DataFrame, run_id: str | Column, created_at) -> DataFrame:
    """Rows failing any rule, shaped as quarantine records of one run.

    ``currency`` carries the standardized value and ``ingestion_time`` is NULL.
    """
    rid = run_id if isinstance(run_id, Column) else F.lit(run_id)
    return scored.where(~passed_all()).select(
        rid.alias("run_id"),
        "rule_id",
        "fail_reason",
        "txn_id",
        "txn_time",
        "amount",
        F.col("currency_std").alias("currency"),
        "account_id",
        "customer_id",
        "channel_id",
        "merchant_id",
        "txn_type",
        "status",
        "source_system",
        F.lit(None).cast("timestamp").alias("ingestion_time"),
        F.lit(created_at).cast("timestamp").alias("created_at"),
    )
