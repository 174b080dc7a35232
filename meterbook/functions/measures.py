"""Shared measures: token totals, the three costs, rounding, trimming and local time.

Costs stay decimal end to end. Sums are widened to ``decimal(38,10)`` so that a
long range over a whole fleet cannot overflow the stored ``decimal(20,10)``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,10)"
BALANCE = "decimal(38,8)"
PRICE = "decimal(20,12)"
MULT = "decimal(10,4)"

# Default zone of usage dashboards; ops buckets are UTC.
DEFAULT_TZ = "Asia/Shanghai"

# White space that request ids are trimmed of: space, tab, CR and LF.
REQUEST_ID_BLANKS = " \t\r\n"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts(text: str) -> Column:
    """A UTC timestamp literal, e.g. ``ts('2025-03-01')``."""
    value = _dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value.astimezone(_dt.timezone.utc)).cast("timestamp")


def tokens(prefix: str = "") -> Column:
    """input + output + cache creation + cache read, as a long."""
    return (
        F.col(prefix + "input_tokens").cast("long")
        + F.col(prefix + "output_tokens").cast("long")
        + F.col(prefix + "cache_creation_tokens").cast("long")
        + F.col(prefix + "cache_read_tokens").cast("long")
    )


def account_cost() -> Column:
    """Supplier-side cost: coalesce(account_stats_cost, total_cost) x coalesce(account_rate_multiplier, 1)."""
    return F.coalesce(F.col("account_stats_cost"), F.col("total_cost")) * F.coalesce(
        F.col("account_rate_multiplier"), F.lit(1).cast(MULT)
    )


def money_sum(c: str | Column) -> Column:
    return F.sum(col(c)).cast(MONEY)


def money_sum0(c: str | Column) -> Column:
    """Sum that is 0, not null, over no rows."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(MONEY)


def round_half_away(c: str | Column, digits: int = 0) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on magnitude)."""
    return F.round(col(c), digits)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def trim_blanks(c: str | Column, chars: str = REQUEST_ID_BLANKS) -> Column:
    """Trim the given characters from both ends; empty becomes null."""
    trimmed = F.btrim(col(c), F.lit(chars))
    return F.when(trimmed == "", None).otherwise(trimmed)


def trim_or_null(c: str | Column) -> Column:
    """``nullif(trim(c), '')`` with tabs and line breaks trimmed too."""
    return trim_blanks(c, " \t\r\n\f\v")


def local_time(c: str | Column, tz: str) -> Column:
    """Wall-clock time in ``tz`` of a UTC instant (UTC session)."""
    return F.from_utc_timestamp(col(c), tz)


def local_date(c: str | Column, tz: str) -> Column:
    return F.to_date(local_time(c, tz))


def local_floor(c: str | Column, unit: str, tz: str) -> Column:
    """Start of the local ``unit`` ('hour', 'day', ...) containing an instant, as a UTC instant."""
    return F.to_utc_timestamp(F.date_trunc(unit, local_time(c, tz)), tz)


def local_midnight(c: str | Column, tz: str) -> Column:
    return local_floor(c, "day", tz)


def in_range(c: str | Column, start: Column, end: Column) -> Column:
    """Half-open ``[start, end)``."""
    return (col(c) >= start) & (col(c) < end)
