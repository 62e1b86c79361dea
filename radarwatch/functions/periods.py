"""Calendar labels the charts group by."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS: tuple[str, ...] = ("till_now", "daily", "weekly", "monthly", "yearly")
ROLLUP_PERIODS: tuple[str, ...] = ("monthly", "weekly", "yearly")
ALL_TIME_LABEL = "All Time"


def iso_week_label(ts: Column) -> Column:
    """ISO week-numbering year, '-', two-digit ISO week (2024-12-30 -> '2025-01')."""
    year = F.extract(F.lit("YEAROFWEEK"), ts)
    return F.concat(
        F.lpad(year.cast("string"), 4, "0"), F.lit("-"),
        F.lpad(F.weekofyear(ts).cast("string"), 2, "0"),
    )


def period_label(ts: Column, period: str) -> Column:
    """Label of `ts` for a period type; NULL for a NULL time except for 'till_now'."""
    if period == "daily":
        return F.date_format(ts, "yyyy-MM-dd")
    if period == "weekly":
        return iso_week_label(ts)
    if period == "monthly":
        return F.date_format(ts, "yyyy-MM")
    if period == "yearly":
        return F.date_format(ts, "yyyy")
    if period == "till_now":
        return F.lit(ALL_TIME_LABEL)
    raise ValueError(f"unknown period {period!r}")


def chart_period(period: str | None) -> str:
    """Trend charts: anything but a known period type means all time."""
    return period if period in PERIODS else "till_now"


def rollup_period(period: str | None) -> str:
    """Bar charts: anything but monthly, weekly or yearly means monthly."""
    return period if period in ROLLUP_PERIODS else "monthly"
