"""Pre-aggregated tables published with each snapshot, and the bar-chart counts.

Every rollup here is a hash aggregate with map-side partial aggregation, so a hot
observation or configuration adds one partial row per task, never a skewed task.

The published tables can be made from the fact table or from its `fact_counts`, a much smaller
table that is kept by start year: a load then counts only the years it changed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radarwatch.functions.periods import ROLLUP_PERIODS, period_label, rollup_period
from radarwatch.functions.status import COMPLETED_EXACT
from radarwatch.functions.timefmt import ts_literal

START = "cmd_ssar_start_datetime"

# What the published tables tell fact rows apart by.
COUNTED_BY: tuple[str, ...] = (START, "observation_id", "datatake_id", "ssar_config_id", "sess_id", "l0_status", "cycle_no",
                               "product_name", "product_status")
ROWS = "fact_rows"


def fact_counts(fact: DataFrame) -> DataFrame:
    """Fact rows per distinct combination of COUNTED_BY, with the start year.

    Counts of different years add up, and ids that occur in several years are still known, so
    distinct counts over all years stay exact.
    """
    return fact.groupBy(*COUNTED_BY).agg(F.count(F.lit(1)).alias(ROWS)).withColumn("start_year", F.year(START))


def _rows(table: DataFrame, condition: Column | None = None) -> Column:
    """How many fact rows a group has, or how many meet a condition, in a fact table or its counts."""
    n = F.col(ROWS) if ROWS in table.columns else F.lit(1)
    return F.coalesce(F.sum(n if condition is None else F.when(condition, n)), F.lit(0)).cast("bigint")


def daily_config_counts(fact: DataFrame) -> DataFrame:
    """Fact rows per (start date, config); NULL starts skipped. Every chart label is a
    function of the date, so this small aggregate is all the rollup needs."""
    return (
        fact.where(F.col(START).isNotNull())
        .groupBy(F.to_date(F.col(START)).alias("day"), F.col("ssar_config_id").alias("rc_id"))
        .agg(_rows(fact).alias("n"))
    )


def rollup_from_daily(daily: DataFrame, now) -> DataFrame:
    """config_rollup from (day, rc_id, n) rows; `now` is a time or a column (e.g. per-row stamps)."""
    periods = F.array(*[F.struct(F.lit(p).alias("period_type"), period_label(F.col("day"), p).alias("period_label"))
                        for p in ROLLUP_PERIODS])
    stamped = "updated_at" in daily.columns
    grouped = (
        daily.select(F.inline(periods), "rc_id", "n", *(["updated_at"] if stamped else []))
        .groupBy("period_type", "period_label", "rc_id")
    )
    if stamped:
        return grouped.agg(F.sum("n").cast("bigint").alias("count"), F.max("updated_at").alias("updated_at"))
    return grouped.agg(F.sum("n").cast("bigint").alias("count")).withColumn("updated_at", ts_literal(now))


def config_rollup(fact: DataFrame, now: datetime | str) -> DataFrame:
    """Fact rows per (period_type, period_label, rc_id) for monthly, weekly and yearly labels.

    Rows are first counted per (start date, config), and the three period types are expanded
    on that small aggregate, not on the fact rows.
    """
    return rollup_from_daily(daily_config_counts(fact), now)


def period_counts_direct(fact: DataFrame, period: str | None = "monthly") -> DataFrame:
    """Fact rows per label of the commanded start, NULL starts skipped, ordered by label."""
    p = rollup_period(period)
    return (
        fact.where(F.col(START).isNotNull())
        .groupBy(period_label(F.col(START), p).alias("label"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("label")
    )


def period_counts(rollup: DataFrame, fact: DataFrame, period: str | None = "monthly") -> DataFrame:
    """Bar-chart counts summed from the rollup; computed from the fact table when the rollup
    holds no rows of that period type (checked with one small probe of the rollup)."""
    p = rollup_period(period)
    rows = rollup.where(F.col("period_type") == F.lit(p))
    if rows.isEmpty():
        return period_counts_direct(fact, p)
    return (
        rows.groupBy(F.col("period_label").alias("label"))
        .agg(F.sum("count").cast("bigint").alias("count"))
        .orderBy("label")
    )


def snapshot_summary(fact: DataFrame, now: datetime | str) -> DataFrame:
    """Stored summary: exact-text, row-grain counts and distinct ids, stamped `computed_at`.

    Rows are collapsed per (observation, datatake, config, session) before the four distinct
    counts, so the distinct expansion runs over that much smaller set.
    """
    exact = F.col("l0_status") == F.lit(COMPLETED_EXACT)
    done = F.col("product_status") == F.lit(COMPLETED_EXACT)
    collapsed = fact.groupBy("observation_id", "datatake_id", "ssar_config_id", "sess_id").agg(
        _rows(fact, exact).alias("l0_ok"),
        _rows(fact, ~exact).alias("l0_bad"),
        _rows(fact, done).alias("p_ok"),
        _rows(fact, ~done).alias("p_bad"),
    )
    return collapsed.agg(
        F.count_distinct("observation_id").alias("observation_count"),
        F.count_distinct("sess_id").alias("session_count"),
        F.count_distinct("datatake_id").alias("datatake_count"),
        F.count_distinct("ssar_config_id").alias("rc_count"),
        F.coalesce(F.sum("l0_ok"), F.lit(0)).cast("bigint").alias("l0_success_count"),
        F.coalesce(F.sum("l0_bad"), F.lit(0)).cast("bigint").alias("l0_failed_count"),
        F.coalesce(F.sum("p_ok"), F.lit(0)).cast("bigint").alias("dpgs_success_count"),
        F.coalesce(F.sum("p_bad"), F.lit(0)).cast("bigint").alias("dpgs_failed_count"),
    ).withColumn("computed_at", ts_literal(now))


def product_status_breakdown(fact: DataFrame) -> DataFrame:
    """Rows and distinct observations per (product, exact status); audit rows skipped."""
    return (
        fact.where(F.col("product_name").isNotNull())
        .groupBy("product_name", "product_status")
        .agg(_rows(fact).alias("count"), F.count_distinct("observation_id").alias("unique_observations"))
    )


def cycle_summary(fact: DataFrame) -> DataFrame:
    """Per non-NULL cycle: distinct observations and datatakes, rows with L0 exactly
    'Completed', and the first and last commanded start."""
    collapsed = (
        fact.where(F.col("cycle_no").isNotNull())
        .groupBy("cycle_no", "observation_id", "datatake_id")
        .agg(_rows(fact, F.col("l0_status") == F.lit(COMPLETED_EXACT)).alias("l0_ok"),
             F.min(START).alias("lo"), F.max(START).alias("hi"))
    )
    return collapsed.groupBy("cycle_no").agg(
        F.count_distinct("observation_id").alias("observations"),
        F.count_distinct("datatake_id").alias("datatakes"),
        F.sum("l0_ok").cast("bigint").alias("l0_completed"),
        F.min("lo").alias("cycle_start"),
        F.max("hi").alias("cycle_end"),
    )


def load_profile(fact: DataFrame) -> DataFrame:
    """Rows and start-time range per product (audit rows as NULL), plus one total row,
    also over an empty table."""
    per_product = fact.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("rows"), F.min(START).alias("min_start"), F.max(START).alias("max_start"))
    total = fact.agg(F.count(F.lit(1)).alias("rows"), F.min(START).alias("min_start"), F.max(START).alias("max_start"))
    return per_product.withColumn("is_total", F.lit(False)).unionByName(
        total.withColumn("is_total", F.lit(True)), allowMissingColumns=True).select("product_name", "is_total", "rows", "min_start", "max_start")


def example_monthly_rows(fact: DataFrame) -> DataFrame:
    """Sample question: fact rows per calendar month of the commanded start."""
    return period_counts_direct(fact, "monthly").select(F.col("label").alias("month"), "count")
