"""Laws of the column functions: idempotence, invariances, exact half-up rounding."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    fail_ratio,
    pct_half_up,
    standardize_currency,
    standardize_name,
    utc_day,
)
from tests.conftest import data_dir

# Made-up values around the edges: Unicode spaces, full-width letters, inner spaces.
ODD_TEXT = [
    " ntd ",
    "\tusd",
    "twd ",
    "　jpy",
    "ＴＷＤ",
    "US D",
    "",
    "   ",
    " eur ",
    "Ntd",
    "  Ann  \t Lee ",
    "Zoë  Ng",
    "名前 \n 太郎",
]


def _values(spark, table: str, col: str):
    delivered = spark.read.parquet(f"{data_dir('odd')}/{table}.parquet").select(F.col(col).alias("v"))
    made_up = spark.createDataFrame([(v,) for v in ODD_TEXT] + [(None,)], "v string")
    return delivered.unionByName(made_up).distinct()


def test_currency_standardization_is_idempotent(spark):
    df = _values(spark, "raw_transactions", "currency").withColumn("s", standardize_currency(F.col("v")))
    twice = df.withColumn("s2", standardize_currency(F.col("s")))
    assert twice.where(~F.col("s").eqNullSafe(F.col("s2"))).count() == 0


def test_currency_ignores_case_and_edge_whitespace(spark):
    df = _values(spark, "raw_transactions", "currency").where(F.col("v").isNotNull())
    variants = df.select(
        standardize_currency(F.col("v")).alias("a"),
        standardize_currency(F.concat(F.lit(" \t "), F.lower(F.col("v")), F.lit("　 "))).alias("b"),
        standardize_currency(F.upper(F.col("v"))).alias("c"),
    )
    assert variants.where((F.col("a") != F.col("b")) | (F.col("a") != F.col("c"))).count() == 0


def test_currency_examples(spark):
    got = dict(
        spark.createDataFrame([(v,) for v in ODD_TEXT], "v string")
        .select("v", standardize_currency(F.col("v")).alias("s"))
        .collect()
    )
    assert got[" ntd "] == "TWD" and got["Ntd"] == "TWD" and got["\tusd"] == "USD"
    assert got["twd "] == "TWD" and got["　jpy"] == "JPY" and got[" eur "] == "EUR"
    assert got["ＴＷＤ"] == "ＴＷＤ" and got["US D"] == "US D" and got["   "] == ""


def test_name_standardization_is_idempotent_and_keeps_case(spark):
    df = _values(spark, "raw_customers", "name").withColumn("s", standardize_name(F.col("v")))
    twice = df.withColumn("s2", standardize_name(F.col("s")))
    assert twice.where(F.col("s") != F.col("s2")).count() == 0
    got = dict(df.collect())
    assert got[None] == ""
    assert got["  Ann  \t Lee "] == "Ann Lee"
    assert got["Zoë  Ng"] == "Zoë  Ng"
    assert got["名前 \n 太郎"] == "名前 太郎"


def _half_up(num: int, den: int, places: int) -> Decimal:
    return (Decimal(num) / Decimal(den)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_rounding_is_exact_half_up(spark):
    pairs = [(f, t) for t in (1, 2, 3, 7, 8, 16, 40, 125, 2001, 100000, 99999) for f in range(0, t + 1, max(1, t // 50))]
    pairs += [(1, 2001), (842, 100000), (5, 8), (1, 16), (1, 80), (3, 400), (1, 2000)]
    df = spark.createDataFrame(pairs, "f long, t long").select(
        "f", "t", fail_ratio(F.col("f"), F.col("t")).alias("r"), pct_half_up(F.col("f"), F.col("t")).alias("p")
    )
    for f, t, r, p in df.collect():
        assert r == _half_up(int(_half_up(f, t, 6).scaleb(6)), 10**6, 3), (f, t, r)
        assert p == _half_up(100 * f, t, 2), (f, t, p)


def test_utc_day_ignores_the_session_zone(spark):
    # 2024-01-31 20:00:00 UTC is already 2024-02-01 in Taipei.
    spark.conf.set("spark.sql.session.timeZone", "Asia/Taipei")
    try:
        ts = F.timestamp_seconds(F.lit(1706731200))
        row = spark.range(1).select(utc_day(ts).alias("utc"), F.to_date(ts).alias("local")).collect()[0]
        assert str(row.utc) == "2024-01-31"
        assert str(row.local) == "2024-02-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
