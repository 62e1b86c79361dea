"""Dashboard filters: a map of form values compiled into one predicate over the fact table.

Every filter is a built-in column expression, so Catalyst pushes the comparisons (and the
prefix of a LIKE pattern) into the Parquet scan. On a written fact table that carries the
`start_year` / `start_date` helper columns, the start-time filter also bounds those, which
prunes year partitions and skips row groups by date.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radarwatch.functions.timefmt import parse_user_time, ts_literal

# Form field names, in the order the dashboard shows them.
FILTER_NAMES: tuple[str, ...] = ("cmd_start", "cmd_end", "Ob_id", "Session_id", "Rc_id", "L0_status", "cycle", "WO_id")

SESSION_PREFIX = "ssid_"
_INTEGER = re.compile(r"[+-]?\d+")


def like_pattern(value: str) -> str:
    """A user pattern as a LIKE pattern: trimmed, '*' as '%', '\\' escaping the next character.

    Spark only accepts the escape before '%', '_' or '\\'; before any other character the
    backslash is dropped (that character is literal either way). A trailing backslash is a
    literal backslash.
    """
    text = value.strip().replace("*", "%")
    out: list[str] = []
    i = 0
    while i < len(text):
        ch = text[i]
        if ch == "\\":
            if i + 1 == len(text):
                out.append("\\\\")
            elif text[i + 1] in "%_\\":
                out.append(text[i:i + 2])
            else:
                out.append(text[i + 1])
            i += 2
            continue
        out.append(ch)
        i += 1
    return "".join(out)


def session_pattern(value: str) -> str:
    """Session filter pattern: trimmed, lower-cased, `ssid_` added when missing, '*' as '%'."""
    text = value.strip().lower()
    if not text.startswith(SESSION_PREFIX):
        text = SESSION_PREFIX + text
    return like_pattern(text)


def cycle_number(value: str) -> int:
    text = value.strip()
    if not _INTEGER.fullmatch(text):
        raise ValueError(f"cycle must be an integer, got {value!r}")
    return int(text)


def filter_condition(name: str, value: str, columns: tuple[str, ...] = ()) -> Column | None:
    """The predicate of one form field, or None for an unknown name or an empty value."""
    if value is None or value == "" or name not in FILTER_NAMES:
        return None
    if name == "cmd_start":
        bound = parse_user_time(value)
        cond = F.col("cmd_ssar_start_datetime") >= ts_literal(bound)
        if "start_year" in columns:
            cond = cond & (F.col("start_year") >= F.lit(bound.year))
        if "start_date" in columns:
            cond = cond & (F.col("start_date") >= F.lit(bound.date()))
        return cond
    if name == "cmd_end":
        return F.col("cmd_ssar_end_datetime") <= ts_literal(parse_user_time(value))
    if name == "Ob_id":
        return F.col("observation_id").like(like_pattern(value))
    if name == "Session_id":
        return F.col("sess_id").like(session_pattern(value))
    if name == "Rc_id":
        return F.col("ssar_config_id") == F.lit(value.strip())
    if name == "L0_status":
        return F.lower(F.col("l0_status")) == F.lit(value.strip().lower())
    if name == "cycle":
        return F.col("cycle_no") == F.lit(cycle_number(value))
    return F.col("masterwork_order_id").like(like_pattern(value))


def filters_predicate(filters: Mapping[str, str] | None, columns: tuple[str, ...] = ()) -> Column | None:
    """AND of every applicable filter, or None when nothing applies."""
    conds = [c for c in (filter_condition(k, v, columns) for k, v in (filters or {}).items()) if c is not None]
    return reduce(lambda a, b: a & b, conds) if conds else None


def apply_filters(fact: DataFrame, filters: Mapping[str, str] | None) -> DataFrame:
    """Fact rows passing every given filter; unknown names and empty values are ignored."""
    cond = filters_predicate(filters, tuple(fact.columns))
    return fact if cond is None else fact.where(cond)
