"""The refresh job: stage sources, rebuild or merge the fact table, publish it with its rollups
as one snapshot, and log every phase in the run log.

Full refresh rebuilds every observation from the load floor. Incremental refresh rebuilds
only observations starting at or after the run log's watermark and replaces those
observations' rows in the current fact table (other observations keep their rows, even if
their sources changed; see `stale_observations`). All write a new snapshot version and
switch to it only when everything is written, so a failed or stopped run leaves the last
good snapshot current. A refresh by change rebuilds the observations whose source rows changed since
the last load, whatever their start.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from radarwatch.functions.timefmt import utc_now
from radarwatch.functions.ids import clean_id
from radarwatch.functions.timefmt import ts_literal
from radarwatch.operators.fact import build_fact, dropped_source_rows
from radarwatch.operators.runs import last_load_start, next_watermark, read_watermark, run_record
from radarwatch.plans.snapshots import SnapshotStore
from radarwatch.plans.stored_fact import (
    COUNTS_TABLE, FACT_TABLE, FILE_OPTIONS, fact_layout, publish_fact, replace_observations, summary_tables, write_tables,
)
from radarwatch.session import path_exists, small_tasks, work_table
from radarwatch.schema import DEFAULT_SINCE, FACT_COLUMNS, RUN_LOG_SCHEMA
from radarwatch.sources.staging import (
    StageResult, conform_types, declared_types, null_zero_dates, read_staging, stage_source_tables,
)
from radarwatch.sources.tables import Source, read_source

log = logging.getLogger(__name__)


class RefreshError(RuntimeError):
    pass


def write_fact(fact: DataFrame, path: str) -> int:
    """Write the fact table below `path`, partitioned by start_year; returns the rows written."""
    seen = Observation("fact_rows")
    with small_tasks(fact.sparkSession):
        (fact_layout(fact).observe(seen, F.count(F.lit(1)).alias("rows"))
         .write.options(**FILE_OPTIONS).partitionBy("start_year").parquet(path))
    return int(seen.get["rows"])


# -- run log -------------------------------------------------------------------------------

class RunLog:
    """Append-only run log stored as a Parquet folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], RUN_LOG_SCHEMA)
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.path)

    def seed(self, runs: DataFrame) -> None:
        runs.select(*[F.col(f.name).cast(f.dataType) for f in RUN_LOG_SCHEMA.fields]) \
            .coalesce(1).write.mode("append").parquet(self.path)

    def record(self, status: str, phase: str, start_time: datetime, rows_processed: int = 0,
               error_message: str | None = None, watermark: datetime | None = None,
               recorded_at: datetime | None = None) -> bool:
        """Append one entry; a failure to log is reported and swallowed, never raised."""
        try:
            row = run_record(self.spark, self.read(), status, phase, start_time, rows_processed,
                             error_message, watermark, recorded_at)
            row.coalesce(1).write.mode("append").parquet(self.path)
            return True
        except Exception as exc:
            log.warning("could not record run %s/%s: %s", status, phase, exc)
            return False


def record_run(spark: SparkSession, log_path: str, status: str, phase: str, start_time: datetime,
               rows_processed: int = 0, error_message: str | None = None,
               watermark: datetime | None = None, recorded_at: datetime | None = None) -> DataFrame:
    """Append one run-log entry (errors swallowed) and return the log afterwards."""
    run_log = RunLog(spark, log_path)
    run_log.record(status, phase, start_time, rows_processed, error_message, watermark, recorded_at)
    return run_log.read()


# -- summaries -----------------------------------------------------------------------------

def refresh_summaries(store: SnapshotStore, version: str, fact: DataFrame, now: datetime | str,
                      builders: dict[str, DataFrame] | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Write the three summaries into `version`. A summary that fails is logged and skipped.

    Returns (report with summary_name, row_count, refreshed; counts of those written).
    """
    tables = builders if builders is not None else summary_tables(fact, now)
    results = write_tables(store, version, tables)
    report: list[tuple[str, int | None, bool]] = []
    written: dict[str, int] = {}
    for name in tables:
        result = results[name]
        if isinstance(result, Exception):
            log.warning("summary %s skipped: %s", name, result)
            report.append((name, None, False))
        else:
            written[name] = result
            report.append((name, result, True))
    out = store.spark.createDataFrame(report, "summary_name string, row_count bigint, refreshed boolean")
    return out, written


# -- refresh flows -------------------------------------------------------------------------

@dataclass
class Warehouse:
    """Where a refresh keeps its staging tables, snapshots and run log."""

    root: str
    fact_source: str = "mariadb"
    staging: str = field(init=False)
    snapshots: str = field(init=False)
    run_log: str = field(init=False)

    def __post_init__(self):
        self.staging = os.path.join(self.root, "staging")
        self.snapshots = os.path.join(self.root, "snapshots")
        self.run_log = os.path.join(self.root, "run_log")


def _staged(spark: SparkSession, wh: Warehouse, table: str) -> DataFrame:
    return read_staging(spark, wh.staging, f"{table}_{wh.fact_source}")


def refresh_full(spark: SparkSession, sources: list[Source], column_types: DataFrame, wh: Warehouse,
                 tables=None, now: datetime | None = None) -> DataFrame:
    """Stage every source, rebuild the fact table from the load floor, publish it with its
    rollup and summaries as one snapshot, and log RAW_LOAD and COMPLETE (or FAILED) entries.
    Returns the fact table that is current afterwards."""
    start = now or utc_now()
    run_log = RunLog(spark, wh.run_log)
    try:
        staged: StageResult = stage_source_tables(spark, sources, column_types, wh.staging, tables)
    except Exception as exc:
        run_log.record("FAILED", "RAW_LOAD", start, 0, f"{type(exc).__name__}: {exc}")
        raise
    if staged.failed is not None:
        source, table, error = staged.failed
        run_log.record("FAILED", "RAW_LOAD", start, 0, f"{table}_{source}: {error}")
        raise RefreshError(f"staging failed at {table}_{source}: {error}")
    run_log.record("SUCCESS", "RAW_LOAD", start, staged.total)

    try:
        obs, scenes = _staged(spark, wh, "cop_observation"), _staged(spark, wh, "scene")
        fact = build_fact(obs, scenes, DEFAULT_SINCE, join_strategy="merge")
        store = SnapshotStore(spark, wh.snapshots)
        version, counts = publish_fact(store, fact_layout(fact), start, dropped_source_rows(obs, scenes, DEFAULT_SINCE))
        mark = next_watermark(store.read(COUNTS_TABLE, version), start).first()[0]
    except Exception as exc:
        run_log.record("FAILED", "TRANSFORM", start, 0, f"{type(exc).__name__}: {exc}")
        raise
    run_log.record("SUCCESS", "COMPLETE", start, counts[FACT_TABLE], watermark=mark)
    return store.read(FACT_TABLE, version).select(*FACT_COLUMNS)


def _load(spark: SparkSession, source: Source, column_types: DataFrame, wh: Warehouse, now: datetime | None, changes) -> DataFrame:
    """Merge the rows that `changes(observations, scenes, runs)` gives into the current fact table,
    publish the result and log the load.

    `changes` returns the ids of the observations to replace (None: those of the rebuilt rows) and
    their rebuilt fact rows. Source tables are read directly, not restaged. Without a published fact
    table all observations are built, whatever the run log says.
    """
    start = now or utc_now()
    run_log = RunLog(spark, wh.run_log)
    try:
        store = SnapshotStore(spark, wh.snapshots)
        obs, scenes = (conform_types(null_zero_dates(read_source(spark, source, table)), declared_types(column_types, source.name, table))
                       for table in ("cop_observation", "scene"))
        dropped = dropped_source_rows(obs, scenes, DEFAULT_SINCE)
        before = store.current()
        if before is None or FACT_TABLE not in store.manifest(before):
            version, counts = publish_fact(store, fact_layout(build_fact(obs, scenes, DEFAULT_SINCE, join_strategy="merge")), start, dropped)
        else:
            keys, rebuilt = changes(obs, scenes, run_log.read())
            rebuilt = work_table(rebuilt, "rebuilt-fact")
            keys = rebuilt.select("observation_id").distinct() if keys is None else keys
            rows, years = replace_observations(store, keys, rebuilt)
            version, counts = publish_fact(store, rows, start, dropped, before, years)
        mark = next_watermark(store.read(COUNTS_TABLE, version), start).first()[0]
    except Exception as exc:
        run_log.record("FAILED", "TRANSFORM", start, 0, f"{type(exc).__name__}: {exc}")
        raise
    run_log.record("SUCCESS", "COMPLETE", start, counts[FACT_TABLE], watermark=mark)
    return store.read(FACT_TABLE, version).select(*FACT_COLUMNS)


def refresh_incremental(spark: SparkSession, source: Source, column_types: DataFrame, wh: Warehouse,
                        now: datetime | None = None) -> DataFrame:
    """Rebuild observations starting at or after the run log's watermark and merge them into the
    current fact table by observation_id; publish and log COMPLETE with the new watermark.

    Observations that give no row now keep their old ones. The watermark filter reaches the scan of
    the observations, and adaptive execution may broadcast the few that pass.
    """
    def changes(obs: DataFrame, scenes: DataFrame, runs: DataFrame) -> tuple[None, DataFrame]:
        return None, build_fact(obs, scenes, read_watermark(runs).first()[0])

    return _load(spark, source, column_types, wh, now, changes)


def refresh_changed(spark: SparkSession, source: Source, column_types: DataFrame, wh: Warehouse,
                    now: datetime | None = None) -> DataFrame:
    """Rebuild every observation whose plan or scenes changed since the last completed load started,
    however old it is, and merge it into the current fact table.

    A change is an observation row modified or a scene row parsed at or after that time. All fact
    rows of such an observation are replaced by those that its rows in both tables give now, so late
    status updates arrive and audit rows go once scenes are there. Only the changed observations and
    their scenes are joined. Before any completed load everything counts as changed.
    """
    def changes(obs: DataFrame, scenes: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
        since = last_load_start(runs)
        recent = lambda rows, time: rows if since is None else rows.where(F.col(time) >= ts_literal(since))
        ids = recent(obs, "modified_date").select(clean_id(F.col("refobs_id")).alias("observation_id")).union(
            recent(scenes, "parsed_at").select("observation_id"))
        keys = work_table(ids.where(F.col("observation_id").isNotNull()).distinct(), "changed-observations")
        planned = obs.join(keys, clean_id(F.col("refobs_id")) == keys["observation_id"], "left_semi")
        return keys, build_fact(planned, scenes.join(keys, "observation_id", "left_semi"), DEFAULT_SINCE)

    return _load(spark, source, column_types, wh, now, changes)
