"""Rounding and days stay exact at counts and dates far beyond the delivered ones."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.columns import fail_ratio, pct_half_up, utc_day

COUNTS = [(1500, 30_000_001), (1500, 30_000_000), (1499, 30_000_000), (1, 3), (0, 7), (10**11 // 8 + 1, 10**11), (7, 7)]


@pytest.mark.parametrize("part, whole", COUNTS)
def test_ratios_near_a_tie(spark, part, whole):
    row = spark.range(1).select(
        pct_half_up(F.lit(part).cast("long"), F.lit(whole).cast("long")).alias("pct"),
        fail_ratio(F.lit(part).cast("long"), F.lit(whole).cast("long")).alias("ratio"),
    ).first()
    exact = Decimal(part) / Decimal(whole)
    assert row.pct == (100 * exact).quantize(Decimal("0.01"), ROUND_HALF_UP)
    six = exact.quantize(Decimal("0.000001"), ROUND_HALF_UP)
    assert row.ratio == six.quantize(Decimal("0.001"), ROUND_HALF_UP)


def test_days_at_both_ends(spark):
    times = ["9999-12-31 23:59:59.999999", "1969-12-31 23:59:59.999999", "1970-01-01 00:00:00", "1900-03-01 00:00:00"]
    got = spark.createDataFrame([(t,) for t in times], "t string").select(
        utc_day(F.to_timestamp(F.concat("t", F.lit("+00:00")))).cast("string").alias("d")
    )
    assert [r.d for r in got.collect()] == [t[:10] for t in times]
