"""Time literals and display formatting."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from radarwatch.schema import DISPLAY_OFFSET_MINUTES


def ts_literal(value: datetime | date | str) -> Column:
    """A timestamp_ntz literal (wall-clock time, no zone)."""
    if isinstance(value, datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def parse_user_time(text: str) -> datetime:
    """Parse a form value such as '2025-01-15T08:00' or '2025-01-15 08:00:00'.

    'T' is read as a space; missing seconds or a missing time are zero.
    """
    value = text.strip().replace("T", " ")
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d %H", "%Y-%m-%d"):
        try:
            return datetime.strptime(value, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a date-time: {text!r}")


def display_time(end: Column, start: Column, minutes: int = DISPLAY_OFFSET_MINUTES) -> Column:
    """End time, else start time, shifted by `minutes`, as 'yyyy-MM-dd HH:mm:ss' (fraction dropped)."""
    shifted = F.coalesce(end, start) + F.make_dt_interval(mins=F.lit(minutes))
    return F.substring(shifted.cast("timestamp_ntz").cast("string"), 1, 19)  # date_format would apply the session's zone


def utc_now() -> datetime:
    """Current UTC wall-clock time, whole seconds, without a zone (as timestamp_ntz)."""
    from datetime import timezone
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
