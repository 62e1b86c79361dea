"""Headline KPIs and KPI trends.

Grains: L0 counts are per fact row; DPGS counts, `observation_count` and `rc_count` are per
unit, a distinct (observation_id, track, frame) with NULL as a value (each audit row is a
unit of its own). A unit succeeds when the greatest lower-cased status of each required
product is exactly 'completed'.

Plan at scale: no multi-column COUNT(DISTINCT), which would expand every fact row once per
distinct column. Rows are first collapsed per (unit, config) with map-side partial
aggregation (the eight product rows of a scene fold into one), then per unit, then per
label; every step is a hash aggregate on integers, so a hot observation only ever ships one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radarwatch.functions.periods import period_label
from radarwatch.functions.status import COMPLETED, NOT_COMPLETED, completion_code, status_is
from radarwatch.schema import REQUIRED_PRODUCTS, UNIT_KEYS

KPI_COLUMNS: tuple[str, ...] = (
    "observation_count", "session_count", "datatake_count", "rc_count",
    "l0_success_count", "l0_failed_count", "dpgs_success_count", "dpgs_failed_count",
)
TREND_COLUMNS: tuple[str, ...] = (
    "label", "l0_success_count", "l0_failed_count", "dpgs_success_count", "dpgs_failed_count",
    "rc_count", "observation_count",
)


def _count_when(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def _code_col(p: str) -> str:
    return f"{p.lower()}_code"


def _row_measures(required: tuple[str, ...]) -> list[Column]:
    """Per-row values every KPI aggregate starts from."""
    return [
        *[F.when(F.col("product_name") == F.lit(p), completion_code(F.col("product_status"))).alias(_code_col(p))
          for p in required],
        _count_when(status_is(F.col("l0_status"), COMPLETED, True)).alias("l0_ok"),
        _count_when(status_is(F.col("l0_status"), NOT_COMPLETED, True)).alias("l0_bad"),
    ]


def _merge_measures(required: tuple[str, ...], count_config: bool) -> list[Column]:
    cols = [F.max(_code_col(p)).alias(_code_col(p)) for p in required]
    cols += [F.sum("l0_ok").alias("l0_ok"), F.sum("l0_bad").alias("l0_bad")]
    if count_config:
        cols.append(F.count("ssar_config_id").alias("n_config"))
    return cols


def _success(required: tuple[str, ...]) -> Column:
    ok = F.lit(True)
    for p in required:
        ok = ok & F.coalesce(F.col(_code_col(p)) == F.lit(1), F.lit(False))
    return ok


def _by_unit(fact: DataFrame, group_keys: tuple[str, ...], extra_keys: tuple[str, ...],
             required: tuple[str, ...], dashboard: bool = False) -> DataFrame:
    """First collapse: one row per (group keys, unit, config, extra keys); product rows fold here.
    With `dashboard`, also the row count and whether any row carries a footprint."""
    keys = (*group_keys, *UNIT_KEYS, "ssar_config_id", *extra_keys)
    measures = _row_measures(required)
    merged = _merge_measures(required, count_config=False)
    if dashboard:
        measures += [F.lit(1).alias("one"), F.col("wkt_polygon").isNotNull().alias("shape")]
        merged += [F.count(F.lit(1)).alias("n_rows"), F.max("shape").alias("has_shape")]
    return fact.select(*keys, *measures).groupBy(*keys).agg(*merged)


def _to_units(collapsed: DataFrame, group_keys: tuple[str, ...], required: tuple[str, ...],
              extra_keys: tuple[str, ...] = ()) -> DataFrame:
    if extra_keys:
        collapsed = (collapsed.groupBy(*group_keys, *UNIT_KEYS, "ssar_config_id")
                     .agg(*_merge_measures(required, count_config=False)))
    return (
        collapsed.groupBy(*group_keys, *UNIT_KEYS)
        .agg(*_merge_measures(required, count_config=True))
        .withColumn("dpgs_success", _success(required))
    )


def unit_rollup(fact: DataFrame, group_keys: tuple[str, ...] = (),
                required: tuple[str, ...] = REQUIRED_PRODUCTS) -> DataFrame:
    """One row per (group keys, unit): required-product codes, L0 row counts, distinct configs
    (`n_config`) and `dpgs_success`."""
    return _to_units(_by_unit(fact, group_keys, (), required), group_keys, required)


def _unit_totals() -> list[Column]:
    units = F.count(F.lit(1))
    ok = F.coalesce(F.sum(_count_when(F.col("dpgs_success"))), F.lit(0)).cast("bigint")
    return [
        units.alias("observation_count"),
        F.coalesce(F.sum("n_config"), F.lit(0)).cast("bigint").alias("rc_count"),
        F.sum("l0_ok").cast("bigint").alias("l0_success_count"),
        F.sum("l0_bad").cast("bigint").alias("l0_failed_count"),
        ok.alias("dpgs_success_count"),
        (units - ok).cast("bigint").alias("dpgs_failed_count"),
    ]


def unit_status(fact: DataFrame, required: tuple[str, ...] = REQUIRED_PRODUCTS) -> DataFrame:
    """One row per unit with the greatest lower-cased status of each required product and
    whether all of them are exactly 'completed'."""
    # Returning the status text needs a string max, which Spark runs as a sort-based
    # aggregate; collapse rows to distinct (unit, required product, lowered status) first with a
    # hash aggregate, so only that small set is sorted. Other products keep their unit alive.
    wanted = F.col("product_name").isin(*required)
    distinct = fact.select(
        *UNIT_KEYS,
        F.when(wanted, F.col("product_name")).alias("p"),
        F.when(wanted, F.lower("product_status")).alias("s"),
    ).distinct()
    status_cols = [F.max(F.when(F.col("p") == F.lit(p), F.col("s"))).alias(f"{p.lower()}_status") for p in required]
    units = distinct.groupBy(*UNIT_KEYS).agg(*status_cols)
    ok = F.lit(True)
    for p in required:
        ok = ok & F.coalesce(F.col(f"{p.lower()}_status") == F.lit(COMPLETED), F.lit(False))
    return units.withColumn("dpgs_success", ok)


def _kpi_plan(fact: DataFrame, required: tuple[str, ...], dashboard: bool) -> DataFrame:
    keys = (*UNIT_KEYS, "ssar_config_id", "datatake_id", "sess_id")
    collapsed = _by_unit(fact, (), ("datatake_id", "sess_id"), required, dashboard)
    sets = [list(UNIT_KEYS), [*UNIT_KEYS, "ssar_config_id"], ["datatake_id"], ["sess_id"]]
    extra = []
    if dashboard:
        sets.append(["observation_id"])
        extra = [F.sum("n_rows").alias("n_rows"), F.max("has_shape").alias("has_shape")]
    grouped = collapsed.groupingSets(sets, *keys).agg(
        *_merge_measures(required, count_config=False), *extra,
        F.grouping("observation_id").alias("g_obs"),
        F.grouping("track").alias("g_unit"),
        F.grouping("ssar_config_id").alias("g_config"),
        F.grouping("datatake_id").alias("g_datatake"),
        F.grouping("sess_id").alias("g_session"),
    )
    unit_row = (F.col("g_unit") == 0) & (F.col("g_config") == 1)
    pair_row = (F.col("g_unit") == 0) & (F.col("g_config") == 0) & F.col("ssar_config_id").isNotNull()
    units = F.count_if(unit_row)
    ok = F.count_if(unit_row & _success(required))
    cols = [
        units.alias("observation_count"),
        F.count_if((F.col("g_session") == 0) & F.col("sess_id").isNotNull()).alias("session_count"),
        F.count_if((F.col("g_datatake") == 0) & F.col("datatake_id").isNotNull()).alias("datatake_count"),
        F.count_if(pair_row).alias("rc_count"),
        F.sum(F.when(unit_row, F.col("l0_ok"))).cast("bigint").alias("l0_success_count"),
        F.sum(F.when(unit_row, F.col("l0_bad"))).cast("bigint").alias("l0_failed_count"),
        ok.alias("dpgs_success_count"),
        (units - ok).alias("dpgs_failed_count"),
    ]
    if dashboard:
        shape_row = (F.col("g_obs") == 0) & (F.col("g_unit") == 1) & F.col("has_shape")
        cols += [
            F.coalesce(F.sum(F.when(unit_row, F.col("n_rows"))), F.lit(0)).cast("bigint").alias("total_rows"),
            F.count_if(shape_row).alias("footprint_count"),
        ]
    return grouped.agg(*cols)


def summary_kpis(fact: DataFrame, required: tuple[str, ...] = REQUIRED_PRODUCTS) -> DataFrame:
    """The eight headline KPIs, one row. On no rows the L0 counts are NULL and the rest 0.

    One linear plan, so the fact rows are produced once: collapse per (unit, config,
    datatake, session); then one GROUPING SETS pass over that small set yields units,
    unit-config pairs, datatakes and sessions side by side; a final global aggregate counts
    each kind by its grouping flags.
    """
    return _kpi_plan(fact, required, dashboard=False).select(*KPI_COLUMNS)


def dashboard_counts(fact: DataFrame, page_size: int, required: tuple[str, ...] = REQUIRED_PRODUCTS) -> DataFrame:
    """One row for a dashboard load: total_rows and total_pages of the search, the eight KPIs,
    and footprint_count (observations with a footprint), from the same single plan as
    summary_kpis with two more measures."""
    out = _kpi_plan(fact, required, dashboard=True)
    pages = F.greatest(F.lit(1).cast("bigint"), F.ceil(F.col("total_rows") / F.lit(page_size)).cast("bigint"))
    return out.select("total_rows", pages.alias("total_pages"), *KPI_COLUMNS, "footprint_count")


def _labelled(fact: DataFrame, period: str) -> DataFrame:
    return (
        fact.where(F.col("cmd_ssar_start_datetime").isNotNull())
        .withColumn("label", period_label(F.col("cmd_ssar_start_datetime"), period))
    )


def kpi_trend(fact: DataFrame, period: str, required: tuple[str, ...] = REQUIRED_PRODUCTS) -> DataFrame:
    """Per label of the commanded start: L0 row counts, DPGS unit counts, unit-config pairs and
    units, units grouped within the label. NULL starts are skipped; ordered by label."""
    return (
        unit_rollup(_labelled(fact, period), ("label",), required)
        .groupBy("label").agg(*_unit_totals())
        .select(*TREND_COLUMNS)
        .orderBy("label")
    )


# HyperLogLog sketches (Apache DataSketches, 2^14 buckets: about 0.8% standard error) merge
# across units, so the approximate KPIs need one unit-level shuffle and no distinct shuffle.
SKETCH_LG_K = 14


def _pair_hash() -> Column:
    return F.when(F.col("ssar_config_id").isNotNull(),
                  F.xxhash64(*[F.col(k) for k in UNIT_KEYS], F.col("ssar_config_id")))


def _estimate(sketch_col: str) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketch_col)), F.lit(0)).cast("double")


def _sketched_units(fact: DataFrame, group_keys: tuple[str, ...], sketch_cols: dict[str, Column],
                    required: tuple[str, ...]) -> DataFrame:
    keys = (*group_keys, *UNIT_KEYS)
    return (
        fact.select(*keys, *_row_measures(required), *[c.alias(n) for n, c in sketch_cols.items()])
        .groupBy(*keys)
        .agg(*_merge_measures(required, count_config=False),
             *[F.hll_sketch_agg(n, SKETCH_LG_K).alias(n) for n in sketch_cols])
        .withColumn("dpgs_success", _success(required))
    )


def _sketched_totals(sketch_cols: tuple[str, ...]) -> list[Column]:
    units = F.count(F.lit(1))
    ok = F.coalesce(F.sum(_count_when(F.col("dpgs_success"))), F.lit(0))
    return [
        units.cast("double").alias("observation_count"),
        F.sum("l0_ok").cast("bigint").alias("l0_success_count"),
        F.sum("l0_bad").cast("bigint").alias("l0_failed_count"),
        ok.cast("double").alias("dpgs_success_count"),
        (units - ok).cast("double").alias("dpgs_failed_count"),
        *[_estimate(n).alias(n) for n in sketch_cols],
    ]


def approx_summary_kpis(fact: DataFrame, required: tuple[str, ...] = REQUIRED_PRODUCTS) -> DataFrame:
    """summary_kpis with datatake, session and unit-config counts estimated from merged
    HyperLogLog sketches; unit and DPGS counts come exactly from the same unit pass (success is
    a conjunction over a unit's rows, which a sketch cannot estimate)."""
    sketches = {"datatake_count": F.col("datatake_id"), "session_count": F.col("sess_id"),
                "rc_count": _pair_hash()}
    units = _sketched_units(fact, (), sketches, required)
    return units.agg(*_sketched_totals(tuple(sketches))).select(*KPI_COLUMNS)


def approx_kpi_trend(fact: DataFrame, period: str, required: tuple[str, ...] = REQUIRED_PRODUCTS) -> DataFrame:
    """kpi_trend with `rc_count` estimated per label from merged sketches, skipping the exact
    plan's (unit, config) level; DPGS and L0 counts stay exact."""
    sketches = {"rc_count": _pair_hash()}
    units = _sketched_units(_labelled(fact, period), ("label",), sketches, required)
    return (
        units.groupBy("label").agg(*_sketched_totals(tuple(sketches)))
        .select(*TREND_COLUMNS)
        .orderBy("label")
    )
