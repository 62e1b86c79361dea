"""Runnable jobs: each takes a session and the folder holding the source tables
(`<root>/<table>.parquet`) and returns its result as a DataFrame.

These are the entry points a scheduler or notebook calls. Request parameters (filters,
page, period, filter values) default to an example request shown in each signature; pass
your own for real use. Jobs that write (staging, snapshots, exports, run log, streaming
state) use a fresh folder below the session's shared checkpoint folder unless one is given.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radarwatch.functions.timefmt import ts_literal, utc_now
from radarwatch.functions.geometry import scene_footprint_wkt
from radarwatch.functions import ids
from radarwatch.functions import periods
from radarwatch.operators import adhoc, export, fact as factops, geo, metrics, reports, rollups, runs, search, timing
from radarwatch.operators import filters as filterops
from radarwatch.plans import refresh as refresh_plan
from radarwatch.plans import stored_fact
from radarwatch.plans.snapshots import SnapshotStore
from radarwatch.schema import DEFAULT_SINCE, FACT_COLUMNS, ID_COLUMNS, PAGE_SIZE
from radarwatch.session import SPLIT_HOT_KEYS, path_exists, work_dir, work_table
from radarwatch.sources import staging
from radarwatch.sources import tables as sourcetables
from radarwatch.sources.tables import Source, read_table

# Example filter sets used when a filtering job is run without its own.
EXAMPLE_FILTERS: dict[str, str] = {"cmd_start": "2026-01-01T00:00", "L0_status": "completed"}


# The upstream systems' tables that every load needs.
SOURCE_TABLES = ("cop_observation", "scene", "session_observation")


# -- inputs --------------------------------------------------------------------------------

def observations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cop_observation")


def scenes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scene")


def fact_table(spark: SparkSession, root: str, since: datetime | str = DEFAULT_SINCE) -> DataFrame:
    """The fact table: read if `root` is a snapshot folder, else built from the source tables below it.

    A full build joins all observations to all scenes with a sort-merge join: both sides are
    hashed by observation, so the unpivot and everything after it run spread over all tasks
    whatever the input file layout, and adaptive execution still splits a hot observation.
    """
    spark.conf.set(*SPLIT_HOT_KEYS)
    if (store := published(spark, root)) is not None:
        return store.read(stored_fact.FACT_TABLE).select(*FACT_COLUMNS).where(F.col("cmd_ssar_start_datetime") >= ts_literal(since))
    return factops.build_fact(observations(spark, root), scenes(spark, root), since, join_strategy="merge")


def published(spark: SparkSession, root: str) -> SnapshotStore | None:
    """The snapshots in the folder `root`, or None if it holds source tables.

    Every job that reads the fact table accepts either folder. Dashboards read the snapshots, so
    no request joins the sources again.
    """
    return SnapshotStore(spark, root) if path_exists(spark, f"{root}/_current") else None


def current_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The configuration rollup: the stored one of a snapshot folder, else computed and written once."""
    if (store := published(spark, root)) is not None:
        return store.read(stored_fact.ROLLUP_TABLE)
    rollup = rollups.config_rollup(fact_table(spark, root), data_as_of(spark, root))
    return work_table(rollup, "rollup")


def data_as_of(spark: SparkSession, root: str) -> datetime:
    """Latest change recorded in the observations: the stamp of tables built from them, so
    rebuilding unchanged input gives identical tables."""
    return latest_change(observations(spark, root))


def latest_change(obs: DataFrame) -> datetime:
    return obs.agg(F.max("modified_date")).first()[0] or datetime(1970, 1, 1)


# -- fact build ----------------------------------------------------------------------------

def build_fact(spark: SparkSession, root: str) -> DataFrame:
    return fact_table(spark, root)


def clean_observations(spark: SparkSession, root: str) -> DataFrame:
    return factops.clean_observations(observations(spark, root))


def attach_scenes(spark: SparkSession, root: str) -> DataFrame:
    return factops.attach_scenes(factops.clean_observations(observations(spark, root)), scenes(spark, root))


def unpivot_products(spark: SparkSession, root: str) -> DataFrame:
    return factops.unpivot_products(scenes(spark, root))


def audit_rows(spark: SparkSession, root: str) -> DataFrame:
    return factops.audit_rows(fact_table(spark, root))


def attach_sessions(spark: SparkSession, root: str) -> DataFrame:
    return factops.build_fact(observations(spark, root), scenes(spark, root), DEFAULT_SINCE,
                              sessions=read_table(spark, root, "session_observation"), join_strategy="merge")


def clean_id(spark: SparkSession, root: str) -> DataFrame:
    return observations(spark, root).select("id", "refobs_id", ids.clean_id(F.col("refobs_id")).alias("observation_id"))


def obs_key(spark: SparkSession, root: str) -> DataFrame:
    kept = factops.clean_observations(factops.since_watermark(observations(spark, root), DEFAULT_SINCE))
    joined = factops.attach_scenes(kept, scenes(spark, root))
    return joined.select("observation_id", "frame", "track",
                         ids.obs_key(F.col("observation_id"), F.col("frame"), F.col("track")).alias("obs_key"))


def footprint_wkt(spark: SparkSession, root: str) -> DataFrame:
    return scenes(spark, root).select("id", scene_footprint_wkt().alias("wkt_polygon"))


def since_watermark(spark: SparkSession, root: str, since: datetime | str = DEFAULT_SINCE) -> DataFrame:
    return factops.since_watermark(observations(spark, root), since).select("id", "refobs_id", "cmd_ssar_start_datetime")


def dropped_source_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantine report, written beside the snapshot (a fresh folder unless `out`)."""
    report = factops.dropped_source_rows(observations(spark, root), scenes(spark, root))
    path = out or work_dir(spark, "quarantine")
    report.write.parquet(path)
    return spark.read.parquet(path)


# -- filters and search --------------------------------------------------------------------

def _filtered(spark: SparkSession, root: str, name: str, value: str) -> DataFrame:
    return filterops.apply_filters(fact_table(spark, root), {name: value})


def filter_cmd_start(spark: SparkSession, root: str, value: str = "2026-06-01T00:00") -> DataFrame:
    return _filtered(spark, root, "cmd_start", value)


def filter_cmd_end(spark: SparkSession, root: str, value: str = "2026-03-31T23:59") -> DataFrame:
    return _filtered(spark, root, "cmd_end", value)


def filter_observation_id(spark: SparkSession, root: str, value: str = " 00000011* ") -> DataFrame:
    return _filtered(spark, root, "Ob_id", value)


def filter_session_id(spark: SparkSession, root: str, value: str = "0000001*") -> DataFrame:
    with_sessions = attach_sessions(spark, root)
    return filterops.apply_filters(with_sessions, {"Session_id": value})


def filter_rc_id(spark: SparkSession, root: str, value: str = "RC1000") -> DataFrame:
    return _filtered(spark, root, "Rc_id", value)


def filter_l0_status(spark: SparkSession, root: str, value: str = "COMPLETED") -> DataFrame:
    return _filtered(spark, root, "L0_status", value)


def filter_cycle(spark: SparkSession, root: str, value: str = "16") -> DataFrame:
    return _filtered(spark, root, "cycle", value)


def filter_master_work_order(spark: SparkSession, root: str, value: str = "MW00000012*") -> DataFrame:
    return _filtered(spark, root, "WO_id", value)


def apply_filters(spark: SparkSession, root: str, filters: dict[str, str] | None = None) -> DataFrame:
    chosen = filters if filters is not None else {**EXAMPLE_FILTERS, "Rc_id": "RC1000", "cycle": "", "unknown": "x"}
    return filterops.apply_filters(fact_table(spark, root), chosen)


def search_columns(spark: SparkSession, root: str) -> DataFrame:
    return search.search_columns(fact_table(spark, root))


def paginate(spark: SparkSession, root: str, page: int | str = 3, size: int = PAGE_SIZE) -> DataFrame:
    return search.paginate(fact_table(spark, root), page, size)


def find_by_id(spark: SparkSession, root: str, lookups: list[tuple[str, str]] | None = None) -> DataFrame:
    """Fact rows by exact ids, each lookup a column and an id (by default the smallest id of each column).
    A snapshot is searched where it lies; the fact table of source tables is stored first."""
    store = published(spark, root)
    fact = store.read(stored_fact.FACT_TABLE) if store else write_fact(spark, root)
    if lookups is None:
        smallest = fact.agg(*[F.min(c).alias(c) for c in ID_COLUMNS]).first().asDict()
        lookups = [(column, value) for column, value in smallest.items() if value is not None]
    return search.find_by_id(fact, lookups)


def search_page_index(spark: SparkSession, root: str, size: int = PAGE_SIZE, index: str | None = None) -> DataFrame:
    """Where each page of the unfiltered search begins. The index is written to the folder `index` (a
    fresh one by default), from which `open_page` finds a page."""
    path = index or work_dir(spark, "page_index")
    search.page_index(fact_table(spark, root), size).write.parquet(path)
    return spark.read.parquet(path).drop("skip")


def open_page(spark: SparkSession, root: str, index: str, page: int | str = 1) -> DataFrame:
    """The rows of one page, found through an index that `search_page_index` wrote for the same table."""
    return search.open_page(fact_table(spark, root), spark.read.parquet(index), page)


def page_info(spark: SparkSession, root: str, filters: dict[str, str] | None = None) -> DataFrame:
    return search.page_info(fact_table(spark, root), EXAMPLE_FILTERS if filters is None else filters)


def _write_search_page(spark: SparkSession, fact: DataFrame, filters: dict[str, str], page, out: str) -> DataFrame:
    """Write one search page (`<out>/rows`), its JSON records (`<out>/records`) and its page
    counts (`<out>/page_info`); return the page rows read back."""
    written, info = search.write_search_page(fact, filters, page, f"{out}/rows")
    order = search.search_order(tuple(written.columns), "REFOBS_ID")
    export.to_json_records(written, order).write.json(f"{out}/records")
    info.write.json(f"{out}/page_info")
    return written


def search_observations(spark: SparkSession, root: str, filters: dict[str, str] | None = None,
                        page: int | str = 2, out: str | None = None) -> DataFrame:
    """One search page (result layout). Alongside, the page is written as JSON records and the
    page counts (`page_info` with the same filters) to `out` (a fresh folder by default)."""
    chosen = EXAMPLE_FILTERS if filters is None else filters
    return _write_search_page(spark, fact_table(spark, root), chosen, page, out or work_dir(spark, "search"))


def to_json_records(spark: SparkSession, root: str, page: int | str = 1) -> DataFrame:
    rows = search.search_columns(search.paginate(fact_table(spark, root), page))
    return export.to_json_records(rows, search.search_order(tuple(rows.columns), "REFOBS_ID"))


# -- KPIs and trends -----------------------------------------------------------------------

def unit_status(spark: SparkSession, root: str) -> DataFrame:
    return metrics.unit_status(fact_table(spark, root))


def summary_kpis(spark: SparkSession, root: str) -> DataFrame:
    return metrics.summary_kpis(fact_table(spark, root))


def summary_kpis_filtered(spark: SparkSession, root: str, filters: dict[str, str] | None = None) -> DataFrame:
    return metrics.summary_kpis(filterops.apply_filters(fact_table(spark, root), EXAMPLE_FILTERS if filters is None else filters))


def dashboard_analytics(spark: SparkSession, root: str, filters: dict[str, str] | None = None,
                        csv_path: str | None = None) -> DataFrame:
    """KPIs over the filtered fact table; also written as the Metric/Value CSV."""
    kpis = metrics.summary_kpis(filterops.apply_filters(fact_table(spark, root), EXAMPLE_FILTERS if filters is None else filters))
    written = work_table(kpis, "kpis")
    export.export_summary_csv(written, csv_path or work_dir(spark, "analytics_csv"))
    return written


def export_summary_csv(spark: SparkSession, root: str, csv_path: str | None = None) -> DataFrame:
    path = csv_path or work_dir(spark, "summary_csv")
    export.export_summary_csv(metrics.summary_kpis(fact_table(spark, root)), path)
    return spark.read.option("header", True).schema("Metric string, Value bigint").csv(path)


def kpi_trend(spark: SparkSession, root: str, period: str = "monthly") -> DataFrame:
    return metrics.kpi_trend(fact_table(spark, root), periods.chart_period(period))


def kpi_trend_till_now(spark: SparkSession, root: str) -> DataFrame:
    return kpi_trend(spark, root, "till_now")


def kpi_trend_daily(spark: SparkSession, root: str) -> DataFrame:
    return kpi_trend(spark, root, "daily")


def kpi_trend_weekly(spark: SparkSession, root: str) -> DataFrame:
    return kpi_trend(spark, root, "weekly")


def kpi_trend_monthly(spark: SparkSession, root: str) -> DataFrame:
    return kpi_trend(spark, root, "monthly")


def kpi_trend_yearly(spark: SparkSession, root: str) -> DataFrame:
    return kpi_trend(spark, root, "yearly")


def analytics_chart(spark: SparkSession, root: str, period: str = "Weekly") -> DataFrame:
    """Chart data for a requested period type; anything unknown (here 'Weekly') means all time."""
    return kpi_trend(spark, root, period)


def kpi_trend_filtered(spark: SparkSession, root: str, period: str = "monthly",
                       filters: dict[str, str] | None = None) -> DataFrame:
    """The KPI trend over the rows that pass the dashboard filters, so the chart follows the
    same filter form as the table and the map."""
    chosen = EXAMPLE_FILTERS if filters is None else filters
    return metrics.kpi_trend(filterops.apply_filters(fact_table(spark, root), chosen), periods.chart_period(period))


def approx_summary_kpis(spark: SparkSession, root: str) -> DataFrame:
    return metrics.approx_summary_kpis(fact_table(spark, root))


def approx_kpi_trend_monthly(spark: SparkSession, root: str) -> DataFrame:
    return metrics.approx_kpi_trend(fact_table(spark, root), "monthly")


def dashboard_view(spark: SparkSession, root: str, filters: dict[str, str] | None = None) -> DataFrame:
    """Page counts, the eight KPIs and the footprint count of one filter set, in one row and
    one plan over the filtered rows; the first search page is written alongside as JSON
    records."""
    chosen = EXAMPLE_FILTERS if filters is None else filters
    rows = filterops.apply_filters(fact_table(spark, root), chosen)
    _write_search_page(spark, rows, {}, 1, work_dir(spark, "dashboard_page"))
    return metrics.dashboard_counts(rows, PAGE_SIZE)


# -- rollups -------------------------------------------------------------------------------

def config_rollup(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    return rollups.config_rollup(fact_table(spark, root), now or data_as_of(spark, root))


def period_counts(spark: SparkSession, root: str, period: str = "weekly") -> DataFrame:
    """Bar-chart counts from the rollup of the current data (fact table fallback)."""
    return rollups.period_counts(current_rollup(spark, root), fact_table(spark, root), period)


def rc_stats(spark: SparkSession, root: str, period: str = "monthly") -> DataFrame:
    """Bar chart of fact rows per label, from the rollup of the current data (the fact table
    is counted directly only when the rollup lacks the period)."""
    return period_counts(spark, root, period)


def period_counts_direct(spark: SparkSession, root: str, period: str = "monthly") -> DataFrame:
    return rollups.period_counts_direct(fact_table(spark, root), period)


def snapshot_summary(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    return rollups.snapshot_summary(fact_table(spark, root), now or data_as_of(spark, root))


def product_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return rollups.product_status_breakdown(fact_table(spark, root))


def cycle_summary(spark: SparkSession, root: str) -> DataFrame:
    return rollups.cycle_summary(fact_table(spark, root))


def load_profile(spark: SparkSession, root: str) -> DataFrame:
    return rollups.load_profile(fact_table(spark, root))


def period_label(spark: SparkSession, root: str) -> DataFrame:
    start = F.col("cmd_ssar_start_datetime")
    return observations(spark, root).select("id", *[periods.period_label(start, p).alias(p) for p in
                                                    ("daily", "weekly", "monthly", "yearly", "till_now")])


# -- processing reports --------------------------------------------------------------------

def config_completion_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.config_completion_rate(fact_table(spark, root))


def product_backlog_age(spark: SparkSession, root: str, days: int = 270) -> DataFrame:
    return reports.product_backlog_age(fact_table(spark, root), data_as_of(spark, root), days)


def product_failure_causes(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_failure_causes(scenes(spark, root))


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reports.coverage_gaps(scenes(spark, root))


def processing_turnaround(spark: SparkSession, root: str) -> DataFrame:
    return reports.processing_turnaround(scenes(spark, root))


def scene_shortfall(spark: SparkSession, root: str) -> DataFrame:
    return reports.scene_shortfall(observations(spark, root), scenes(spark, root))


def session_progress(spark: SparkSession, root: str) -> DataFrame:
    return reports.session_progress(fact_table(spark, root), read_table(spark, root, "session_observation"))


def command_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return timing.command_conflicts(observations(spark, root))


def load_delays(spark: SparkSession, root: str) -> DataFrame:
    return timing.load_delays(observations(spark, root), scenes(spark, root), run_log_table(spark, root))


# -- map -----------------------------------------------------------------------------------

def footprints(spark: SparkSession, root: str, filters: dict[str, str] | None = None) -> DataFrame:
    return geo.footprints(fact_table(spark, root), EXAMPLE_FILTERS if filters is None else filters)


def footprint_vertices(spark: SparkSession, root: str) -> DataFrame:
    return geo.footprint_vertices(geo.footprints(fact_table(spark, root)))


def unwrap_longitudes(spark: SparkSession, root: str) -> DataFrame:
    return geo.unwrap_longitudes(geo.footprints(fact_table(spark, root)))


def map_polygons(spark: SparkSession, root: str, filters: dict[str, str] | None = None) -> DataFrame:
    return geo.map_polygons(fact_table(spark, root), EXAMPLE_FILTERS if filters is None else filters)


def footprints_in_view(spark: SparkSession, root: str, west: float = 170, south: float = -60, east: float = -170, north: float = 60,
                       cells: str | None = None) -> DataFrame:
    """Footprints that touch a map section. They are read from the cells stored in the folder `cells`,
    which is written first if it doesn't exist (a fresh folder by default)."""
    path = cells or work_dir(spark, "footprint_cells")
    if not path_exists(spark, path):
        geo.footprint_cells(fact_table(spark, root)).hint("rebalance", "cell").write.partitionBy("cell").parquet(path)
    return geo.footprints_in_view(spark.read.parquet(path), west, south, east, north)


# -- run log -------------------------------------------------------------------------------

def run_log_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "etl_runs")


def read_watermark(spark: SparkSession, root: str) -> DataFrame:
    return runs.read_watermark(run_log_table(spark, root))


def next_watermark(spark: SparkSession, root: str, run_start: datetime | None = None) -> DataFrame:
    return runs.next_watermark(fact_table(spark, root), run_start or utc_now())


def latest_run(spark: SparkSession, root: str) -> DataFrame:
    return runs.latest_run(run_log_table(spark, root))


def etl_status(spark: SparkSession, root: str) -> DataFrame:
    return runs.etl_status(run_log_table(spark, root))


def display_time(spark: SparkSession, root: str) -> DataFrame:
    return runs.display_time(run_log_table(spark, root))


def stale_observations(spark: SparkSession, root: str) -> DataFrame:
    return runs.stale_observations(observations(spark, root), run_log_table(spark, root))


def record_run(spark: SparkSession, root: str, log_path: str | None = None, status: str = "SUCCESS",
               phase: str = "RAW_LOAD", start_time: datetime | None = None, rows_processed: int = 0,
               error_message: str | None = None, watermark: datetime | None = None,
               recorded_at: datetime | None = None) -> DataFrame:
    """Append one entry to a run log seeded from `etl_runs` (a fresh copy unless `log_path`)."""
    path = log_path
    if path is None:
        path = work_dir(spark, "run_log")
        refresh_plan.RunLog(spark, path).seed(run_log_table(spark, root))
    start = start_time or utc_now()
    return refresh_plan.record_run(spark, path, status, phase, start, rows_processed, error_message, watermark,
                                   recorded_at)


# -- sources, staging, snapshots, refresh --------------------------------------------------

def file_sources(spark: SparkSession, root: str) -> list[Source]:
    """The two upstream systems, both served from the folder `root`, which may hold other files too.

    Theirs are SOURCE_TABLES, of which a missing one fails the load, and every further table in the
    folder that `column_types` declares for them.
    """
    found = sourcetables.list_tables(spark, Source(name="folder", root=root))
    declared = read_table(spark, root, "column_types").where(F.col("table_name").isin(found)).select("source", "table_name").distinct().collect()
    further = lambda name: sorted({r["table_name"] for r in declared if r["source"] == name} - set(SOURCE_TABLES))
    return [Source(name=name, root=root, tables=(*SOURCE_TABLES, *further(name))) for name in ("mysql", "mariadb")]


def read_source(spark: SparkSession, root: str, table: str = "cop_observation") -> DataFrame:
    return sourcetables.read_source(spark, Source(name="mariadb", root=root), table)


def null_zero_dates(spark: SparkSession, root: str) -> DataFrame:
    return staging.null_zero_dates(observations(spark, root)).select("id", "ref_start_datetime", "ref_end_datetime")


def conform_types(spark: SparkSession, root: str, source: str = "mariadb") -> DataFrame:
    declared = staging.declared_types(read_table(spark, root, "column_types"), source, "cop_observation")
    return staging.conform_types(staging.null_zero_dates(observations(spark, root)), declared)


def write_staging(spark: SparkSession, root: str, staging_root: str | None = None) -> DataFrame:
    out = staging_root or work_dir(spark, "staging")
    n = staging.write_staging(scenes(spark, root), out, "scene_mariadb")
    return spark.createDataFrame([("scene_mariadb", n)], "table_name string, row_count bigint")


def stage_sources(spark: SparkSession, root: str, staging_root: str | None = None,
                  run_log_path: str | None = None) -> DataFrame:
    """Stage every declared table of both sources and log the RAW_LOAD entry."""
    out = staging_root or work_dir(spark, "staging")
    start = utc_now()
    result = staging.stage_source_tables(spark, file_sources(spark, root), read_table(spark, root, "column_types"), out)
    run_log = refresh_plan.RunLog(spark, run_log_path or work_dir(spark, "run_log"))
    if result.failed is not None:
        source, table, error = result.failed
        run_log.record("FAILED", "RAW_LOAD", start, 0, f"{table}_{source}: {error}")
    else:
        run_log.record("SUCCESS", "RAW_LOAD", start, result.total)
    return staging.stage_report(spark, result)


def write_fact(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    out = path or work_dir(spark, "fact")
    refresh_plan.write_fact(fact_table(spark, root), out)
    return spark.read.parquet(out).select(*FACT_COLUMNS, "start_year", "start_date")


def publish_snapshot(spark: SparkSession, root: str, snapshot_root: str | None = None) -> DataFrame:
    """Publish the fact table with its rollup and summaries as one new version."""
    return publish_table(spark, fact_table(spark, root), data_as_of(spark, root), snapshot_root)


def publish_table(spark: SparkSession, fact: DataFrame, as_of: datetime, snapshot_root: str | None = None) -> DataFrame:
    """Publish a given fact table as `publish_snapshot` does, so that selected source rows need no copy."""
    store = SnapshotStore(spark, snapshot_root or work_dir(spark, "snapshots"))
    version, rows = stored_fact.publish_fact(store, stored_fact.fact_layout(fact), as_of)
    shown = (stored_fact.FACT_TABLE, stored_fact.ROLLUP_TABLE, *stored_fact.SUMMARIES)
    return spark.createDataFrame([(name, rows[name], version) for name in shown if name in rows],
                                 "table_name string, row_count bigint, version string")


def verify_snapshot(spark: SparkSession, root: str, snapshot_root: str) -> DataFrame:
    """Compare each table of the current snapshot with what the sources below `root` give now."""
    store = SnapshotStore(spark, snapshot_root)
    version, now = store.current(), data_as_of(spark, root)
    fact = work_table(fact_table(spark, root), "expected_fact")
    expected = {stored_fact.FACT_TABLE: fact, stored_fact.ROLLUP_TABLE: rollups.config_rollup(fact, now), **stored_fact.summary_tables(fact, now)}
    stored = store.manifest(version)
    checks = [reports.compare_tables(store.read(name, version) if name in stored else None, table).select(
        F.lit("config_rollup" if name == stored_fact.ROLLUP_TABLE else name).alias("table_name"), "*") for name, table in expected.items()]
    return reduce(DataFrame.union, checks)


def dashboard_from_snapshot(spark: SparkSession, root: str, filters: dict[str, str] | None = None, period: str = "monthly",
                            snapshot_root: str | None = None, out: str | None = None) -> DataFrame:
    """Publish a snapshot and answer a whole dashboard load from its stored tables: one row per
    panel, label and metric. The first search page is written to `out` (a fresh folder by default)."""
    snapshots = snapshot_root or work_dir(spark, "snapshots")
    version = publish_snapshot(spark, root, snapshots).first()["version"]
    store = SnapshotStore(spark, snapshots)
    fact, rollup = store.read(stored_fact.FACT_TABLE, version), store.read(stored_fact.ROLLUP_TABLE, version)
    rows = filterops.apply_filters(fact, {"L0_status": "completed"} if filters is None else filters)
    _write_search_page(spark, rows, {}, 1, out or work_dir(spark, "dashboard_page"))

    def panel(name: str, table: DataFrame, label: str | None = None) -> DataFrame:
        metrics_of = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("bigint").alias("value")) for c in table.columns if c != label])
        return table.select(F.lit(name).alias("panel"), (F.col(label) if label else F.lit(None).cast("string")).alias("label"), F.inline(metrics_of))

    trend = metrics.kpi_trend(fact, periods.chart_period(period))
    return reduce(DataFrame.union, [
        panel("search", search.page_info(rows, {}).select("total_rows", "total_pages")),
        panel("analytics", metrics.summary_kpis(rows)),
        panel("map", geo.footprints(rows).agg(F.count("*").alias("footprint_count"))),
        panel("analytics_chart", trend, trend.columns[0]),
        panel("rc_stats", rollups.period_counts(rollup, fact, period), "label")])


def refresh_summaries(spark: SparkSession, root: str, snapshot_root: str | None = None) -> DataFrame:
    """Recompute the three summaries: from the current snapshot's fact table, which stays part of the
    new version with all other tables, or from the sources where nothing is published yet."""
    store = SnapshotStore(spark, snapshot_root or work_dir(spark, "snapshots"))
    before = store.current()
    has_fact = before is not None and stored_fact.FACT_TABLE in store.manifest(before)
    fact = store.read(stored_fact.FACT_TABLE, before) if has_fact else fact_table(spark, root)
    version = store.begin()
    report, written = refresh_plan.refresh_summaries(store, version, fact, data_as_of(spark, root))
    store.commit(version, written, keep_from=before)
    return report


def _warehouse(spark: SparkSession, root: str, warehouse_root: str | None) -> refresh_plan.Warehouse:
    wh = refresh_plan.Warehouse(warehouse_root or work_dir(spark, "warehouse"))
    run_log = refresh_plan.RunLog(spark, wh.run_log)
    if run_log.read().isEmpty():
        run_log.seed(run_log_table(spark, root))
    return wh


def refresh_full(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    wh = _warehouse(spark, root, warehouse_root)
    return refresh_plan.refresh_full(spark, file_sources(spark, root), read_table(spark, root, "column_types"), wh)


def refresh_incremental(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Incremental load into a warehouse; a warehouse without a snapshot gets a full load
    first, so the merge always starts from a complete fact table."""
    wh = _warehouse(spark, root, warehouse_root)
    column_types = read_table(spark, root, "column_types")
    if SnapshotStore(spark, wh.snapshots).current() is None:
        refresh_plan.refresh_full(spark, file_sources(spark, root), column_types, wh)
    return refresh_plan.refresh_incremental(spark, Source(name=wh.fact_source, root=root), column_types, wh)


def refresh_changed(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Load every observation whose source rows changed since the last load into a warehouse; one
    without a snapshot gets all of them."""
    wh = _warehouse(spark, root, warehouse_root)
    return refresh_plan.refresh_changed(spark, Source(name=wh.fact_source, root=root), read_table(spark, root, "column_types"), wh)


def refresh_rollups(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Load what has changed and return the rollup and the three summaries published with it, one row
    per table row and measure. Only the start years of changed observations are read."""
    wh = _warehouse(spark, root, warehouse_root)
    refresh_changed(spark, root, wh.root)
    store = SnapshotStore(spark, wh.snapshots)
    keys = {"config_rollup": ("period_type", "period_label", "rc_id"), "snapshot_summary": (),
            "product_status_breakdown": ("product_name", "product_status"), "cycle_summary": ("cycle_no",)}
    return reduce(DataFrame.union, [reports.measures(name, store.read(stored_fact.ROLLUP_TABLE if name == "config_rollup" else name), of)
                                    for name, of in keys.items()])


def expire_snapshots(spark: SparkSession, snapshot_root: str, keep: int = 2) -> DataFrame:
    """Let all but the newest `keep` snapshots expire. One row per snapshot ever published: its number,
    whether it is removed, and the fact rows that its readers get."""
    store = SnapshotStore(spark, snapshot_root)
    store.expire(keep)
    return spark.createDataFrame([(number, removed, None if removed else store.read(stored_fact.FACT_TABLE, version).count())
                                  for number, version, removed in store.history()], "snapshot_no int, removed boolean, fact_rows bigint")


def archive_old_years(spark: SparkSession, root: str, first_live_year: int = 2026, snapshot_root: str | None = None,
                      archive_root: str | None = None) -> DataFrame:
    """Move fact rows that start before `first_live_year` from the live snapshot to an archive, and
    return all fact rows with their `location`, 'live' or 'archive'.

    Without a snapshot in `snapshot_root` (a fresh folder by default) one is published first. The
    archive lies beside the snapshots unless `archive_root` names another place.
    """
    snapshots = snapshot_root or work_dir(spark, "snapshots")
    store = SnapshotStore(spark, snapshots)
    if store.current() is None:
        publish_snapshot(spark, root, snapshots)
    version = stored_fact.archive_years(store, archive_root or f"{snapshots.rstrip('/')}-archive", first_live_year, utc_now())
    tables = {"live": stored_fact.FACT_TABLE, "archive": stored_fact.ARCHIVE_TABLE}
    return reduce(DataFrame.union, [store.read(table, version).select(*FACT_COLUMNS, F.lit(location).alias("location"))
                                    for location, table in tables.items() if table in store.manifest(version)])


# -- ad-hoc SQL ----------------------------------------------------------------------------

def screen_sql(spark: SparkSession, root: str) -> DataFrame:
    return adhoc.screen_sql(read_table(spark, root, "sql_candidates"))


def _adhoc_views(spark: SparkSession, root: str, needs_rollup: bool, many: bool) -> dict[str, DataFrame]:
    """The tables that statements may name. The fact table of source tables is built once: inside the
    query of a single statement, else stored first. A rollup is made, from it, only if it is needed."""
    fact = fact_table(spark, root)
    if published(spark, root) is None and (needs_rollup or many):
        fact = work_table(fact, "fact")
    if not needs_rollup:
        return {adhoc.FACT_VIEW: fact}
    stored = published(spark, root) is not None
    return {adhoc.FACT_VIEW: fact, adhoc.ROLLUP_VIEW: current_rollup(spark, root) if stored else work_table(
        rollups.config_rollup(fact, data_as_of(spark, root)), "rollup")}


def run_select(spark: SparkSession, root: str,
               sql: str = "SELECT observation_id, product_name, product_status FROM analytic_table",
               max_rows: int = adhoc.DEFAULT_MAX_ROWS) -> DataFrame:
    return adhoc.run_select(spark, sql, _adhoc_views(spark, root, adhoc.ROLLUP_VIEW in sql.lower(), many=False), max_rows)


def ai_query(spark: SparkSession, root: str, max_rows: int = adhoc.DEFAULT_MAX_ROWS) -> DataFrame:
    """Screen every generated statement and run each distinct valid one (at most `max_rows`
    rows each) over the fact table and rollup; one JSON row per result row, keyed by the
    candidates that produced the statement."""
    candidates = read_table(spark, root, "sql_candidates")
    names_rollup = F.col("is_valid") & F.lower("sql").contains(adhoc.ROLLUP_VIEW)
    views = _adhoc_views(spark, root, not adhoc.screen_sql(candidates).where(names_rollup).isEmpty(), many=True)
    return adhoc.answer_candidates(spark, candidates, views, work_dir(spark, "answers"), max_rows)


def example_distinct_observations(spark: SparkSession, root: str) -> DataFrame:
    return adhoc.example_distinct_observations(fact_table(spark, root))


def example_rifg_l0_completed(spark: SparkSession, root: str) -> DataFrame:
    return adhoc.example_rifg_l0_completed(fact_table(spark, root))


def example_monthly_rows(spark: SparkSession, root: str) -> DataFrame:
    return rollups.example_monthly_rows(fact_table(spark, root))


def example_product_names(spark: SparkSession, root: str) -> DataFrame:
    return adhoc.example_product_names(fact_table(spark, root))


# -- streaming -----------------------------------------------------------------------------

def _observation_scene_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None):
    from radarwatch.streaming import sources, upserts
    obs_schema = observations(spark, root).schema
    scene_schema = scenes(spark, root).schema
    obs = sources.read_stream(spark, sources.stream_path(spark, root, "cop_observation"), obs_schema,
                              max_files_per_trigger).select(*upserts.OBSERVATION_COLUMNS)
    scn = sources.read_stream(spark, sources.stream_path(spark, root, "scene"), scene_schema,
                              max_files_per_trigger).select(*upserts.SCENE_COLUMNS)
    return sources.observation_scene_stream(obs, scn), obs_schema, scene_schema


def _run_rebuild_stream(spark: SparkSession, root: str, state_root: str | None, max_files_per_trigger: int | None):
    from radarwatch.streaming import upserts
    state = state_root or work_dir(spark, "stream_rebuild")
    stream, obs_schema, scene_schema = _observation_scene_stream(spark, root, max_files_per_trigger)
    handler = upserts.ObservationRebuild(spark, state, obs_schema, scene_schema)
    upserts.start_rebuild_stream(stream, handler, f"{state}/checkpoint").awaitTermination()
    return handler


def stream_fact_upsert(spark: SparkSession, root: str, state_root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every observation and scene file available now; return the fact table kept."""
    return _run_rebuild_stream(spark, root, state_root, max_files_per_trigger).fact_table()


def stream_config_rollup(spark: SparkSession, root: str, state_root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every observation and scene file available now; return the maintained rollup."""
    return _run_rebuild_stream(spark, root, state_root, max_files_per_trigger).config_rollup()


def stream_status_breakdown(spark: SparkSession, root: str, state_root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream scene files against the observation table; return the maintained breakdown."""
    from radarwatch.streaming import breakdown, sources
    state = state_root or work_dir(spark, "stream_status")
    scene_stream = sources.read_stream(spark, sources.stream_path(spark, root, "scene"), scenes(spark, root).schema,
                                       max_files_per_trigger)
    handler = breakdown.StatusCounts(spark, state, observations(spark, root))
    (scene_stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{state}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return handler.breakdown()


def stream_sql_screening(spark: SparkSession, root: str, state_root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Screen every statement file available now, exactly once; return the written verdicts."""
    from radarwatch.streaming import screening, sources
    state = state_root or work_dir(spark, "stream_screening")
    candidates = sources.read_stream(spark, sources.stream_path(spark, root, "sql_candidates"),
                                     read_table(spark, root, "sql_candidates").schema, max_files_per_trigger)
    screening.start_screening(candidates, f"{state}/verdicts", f"{state}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{state}/verdicts")
