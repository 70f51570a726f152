"""Date and time column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0


def parse_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Strict date parse: text that does not parse raises (ANSI mode)."""
    return F.to_date(F.col(c) if isinstance(c, str) else c, fmt)


def parse_timestamp(c: Column | str) -> Column:
    """Lenient zone-less timestamp parse: text that does not parse becomes null."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast("timestamp_ntz")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed fractional days from ``start`` to ``end`` (microsecond precision); null if either is null."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e) / F.lit(MICROS_PER_DAY)


def year_week(d: Column | str) -> tuple[Column, Column]:
    """Calendar year and ISO week of a date (2010-01-01 is year 2010, week 53)."""
    col = F.col(d) if isinstance(d, str) else d
    return F.year(col), F.weekofyear(col)


def weekday_monday0(ts: Column | str) -> Column:
    """Day of week with Monday as 0 and Sunday as 6."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.weekday(col)


def sunday_week_start(d: Column | str) -> Column:
    """The Sunday on or before the date (a Sunday maps to itself)."""
    col = F.col(d) if isinstance(d, str) else d
    return F.date_sub(col, F.dayofweek(col) - 1)


def purchase_calendar(ts: Column | str) -> dict[str, Column]:
    """Weekday (Monday 0), month, weekend flag and December flag of a purchase time."""
    col = F.col(ts) if isinstance(ts, str) else ts
    wd = F.weekday(col)
    return {
        "order_weekday": wd,
        "order_month": F.month(col),
        "is_weekend_purchase": F.when(wd.isin(5, 6), 1).otherwise(0),
        "is_holiday_period": F.when(F.month(col) == 12, 1).otherwise(0),
    }
