"""Calendar column functions of a date: parts, period boundaries, flags, cycles and Fourier terms.

All are built-in scalar expressions (no window, no Python), so they run inside generated code.
Weekdays count from Monday = 0; weeks are ISO-8601 weeks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewell.functions.numeric import col

CYCLE_PERIODS = {"weekday": 5, "day": 21, "fin_day_of_year": 260, "week": 52, "month": 12,
                 "quarter": 4}
"""Periods of the trading-calendar cycles: 5 weekdays, day of month on 21, 260 trading days a
year, 52 weeks, 12 months, 4 quarters."""

TRADING_DAYS_PER_YEAR = 260
FIRST_WEEK_MAX_DAY = 5
LAST_WEEK_MIN_DAY = 16


def parse_date(text: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Date from text after trimming spaces; NULL when the text is not a valid date."""
    return F.try_to_date(F.trim(col(text)), fmt)


def calendar_parts(d: str | Column) -> dict[str, Column]:
    """year, month, day, weekday (Monday 0), quarter and ISO week of a date, as integers."""
    x = col(d)
    return {
        "year": F.year(x).cast("int"),
        "month": F.month(x).cast("int"),
        "day": F.dayofmonth(x).cast("int"),
        "weekday": F.weekday(x).cast("int"),
        "quarter": F.quarter(x).cast("int"),
        "week": F.weekofyear(x).cast("int"),
    }


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def period_boundary_flags(d: str | Column) -> dict[str, Column]:
    """0/1 flags for the first and last *calendar* day of a month and of a quarter."""
    x = col(d)
    month_end = x == F.last_day(x)
    first = F.dayofmonth(x) == 1
    return {
        "is_month_start": _flag(first),
        "is_month_end": _flag(month_end),
        "is_quarter_start": _flag(first & (F.month(x) % 3 == 1)),
        "is_quarter_end": _flag(month_end & (F.month(x) % 3 == 0)),
    }


def seasonal_flags(d: str | Column) -> dict[str, Column]:
    """0/1 flags: Monday, Friday, January, December and quarter-end month."""
    x = col(d)
    return {
        "is_monday": _flag(F.weekday(x) == 0),
        "is_friday": _flag(F.weekday(x) == 4),
        "is_january": _flag(F.month(x) == 1),
        "is_december": _flag(F.month(x) == 12),
        "is_quarter_end_month": _flag(F.month(x).isin(3, 6, 9, 12)),
    }


def cyclical(x: str | Column, period: float, name: str) -> dict[str, Column]:
    """``{name}_sin`` and ``{name}_cos`` of 2 pi x / period."""
    angle = F.lit(2.0 * math.pi) * col(x).cast("double") / F.lit(float(period))
    return {f"{name}_sin": F.sin(angle), f"{name}_cos": F.cos(angle)}


def year_fraction(d: str | Column) -> Column:
    """(day of year - 1) / number of days in that calendar year."""
    x = col(d)
    days = F.dayofyear(F.make_date(F.year(x), F.lit(12), F.lit(31)))
    return (F.dayofyear(x) - 1).cast("double") / days.cast("double")


def calendar_fourier(d: str | Column, order: int = 6) -> dict[str, Column]:
    """Annual Fourier terms ``fourier_sin_k`` / ``fourier_cos_k`` for k = 1..order."""
    f = year_fraction(d)
    out = {}
    for k in range(1, order + 1):
        angle = F.lit(2.0 * math.pi * k) * f
        out[f"fourier_sin_{k}"] = F.sin(angle)
        out[f"fourier_cos_{k}"] = F.cos(angle)
    return out


def nth_weekday_after(d: str | Column, n: str | Column) -> Column:
    """The n-th Monday-to-Friday date after ``d`` (n >= 1); weekend dates count from Friday."""
    x = col(d)
    wd = F.weekday(x)
    base = F.when(wd > 4, F.date_sub(x, wd - 4)).otherwise(x)
    wb = F.weekday(base)
    t = wb + col(n)
    return F.date_add(base, (F.floor(t / 5) * 7 + t % 5 - wb).cast("int"))
