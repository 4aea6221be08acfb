"""Column expressions shared by the operators.  All are JVM built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, stripped from both ends of a currency
# code: tab, LF, VT, FF, CR, space, NEL, no-break space, ogham space mark,
# en quad .. hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space, ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# ASCII whitespace runs collapsed inside customer names: space, tab, LF, CR, FF, VT.
_ASCII_SPACE_RUN = r"[ \t\n\r\f\x0B]+"

MICROS_PER_DAY = 86_400_000_000


def standardize_currency(c: Column) -> Column:
    """Trim Unicode whitespace at both ends, upper-case, map the legacy NTD to TWD."""
    up = F.upper(F.btrim(c, F.lit(UNICODE_WHITE_SPACE)))
    return F.when(up == F.lit("NTD"), F.lit("TWD")).otherwise(up)


def standardize_name(c: Column) -> Column:
    """NULL becomes ''; ASCII whitespace runs become one space; end spaces are trimmed."""
    return F.trim(F.regexp_replace(F.coalesce(c, F.lit("")), _ASCII_SPACE_RUN, " "))


def _whole_div(num: Column, den: Column) -> Column:
    """The whole part of num/den, without passing through a rounded quotient."""
    return F.call_function("div", num, den)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    micros = F.unix_micros(ts)
    into_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(_whole_div(micros - into_day, F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds, microseconds kept as a fraction."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def ratio_half_up(num: Column, den: Column, scale: int) -> Column:
    """num/den rounded half up to ``scale`` places, exactly, as a long of 10^-scale units.

    Works in DECIMAL(38,0) integer arithmetic so no floating point is involved.
    NULL when den is 0.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    factor = F.lit(2 * 10**scale).cast("decimal(38,0)")
    return F.when(d == 0, F.lit(None)).otherwise(
        _whole_div(n * factor + d, F.lit(2).cast("decimal(38,0)") * d)
    )


def units_to_decimal(units: Column, precision: int, scale: int) -> Column:
    """A long count of 10^-scale units as DECIMAL(precision, scale), exactly."""
    return (units.cast("decimal(38,0)") / F.lit(10**scale).cast("decimal(38,0)")).cast(
        f"decimal({precision},{scale})"
    )


def pct_half_up(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to 2 places, as DECIMAL(5,2); NULL for whole 0."""
    return units_to_decimal(ratio_half_up(part * F.lit(100), whole, 2), 5, 2)


def fail_ratio(fail_cnt: Column, total_cnt: Column) -> Column:
    """fail/total rounded half up to 6 places, then half up to 3, as DECIMAL(6,3)."""
    micro = ratio_half_up(fail_cnt, total_cnt, 6)
    milli = F.floor((micro + F.lit(500)) / F.lit(1000)).cast("long")
    return units_to_decimal(milli, 6, 3)


def is_failed(status: Column) -> Column:
    """Transaction status exactly 'failed'; NULL and any other value count as not failed."""
    return F.coalesce(status == F.lit("failed"), F.lit(False))


def unit_draw(seed: int, purpose: str, *cols: Column) -> Column:
    """A uniform draw in [0, 1) from a hash of seed, purpose and row identity.

    Deterministic and independent of partitioning: the same row gets the same
    draw whatever the plan.
    """
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def int_draw(seed: int, purpose: str, n: int, *cols: Column) -> Column:
    """A uniform integer in [0, n) from a hash of seed, purpose and row identity."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), *cols), F.lit(n)).cast("int")
