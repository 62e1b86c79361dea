"""Status tests behind the KPI counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPLETED = "completed"
COMPLETED_EXACT = "Completed"
NOT_COMPLETED = "not completed"


def status_is(c: Column, value: str, fold_case: bool) -> Column:
    """`lower(c) = value` when folding case (no trimming), else exact equality."""
    return (F.lower(c) == F.lit(value)) if fold_case else (c == F.lit(value))


def completion_code(status: Column) -> Column:
    """Integer stand-in for `lower(status)` ordered around 'completed'.

    2 if it sorts after 'completed', 1 if equal, 0 if before, NULL if NULL. The greatest
    lower-cased status of a group equals 'completed' exactly when the greatest code is 1,
    so the check runs as an integer max instead of a string max.
    """
    s = F.lower(status)
    return (F.when(s > F.lit(COMPLETED), F.lit(2))
             .when(s == F.lit(COMPLETED), F.lit(1))
             .when(s.isNotNull(), F.lit(0)))
