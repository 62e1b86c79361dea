"""The published fact table, stored by start year, with everything derived from it.

A version of the snapshot store holds

    analytic_table            the fact table, one folder per start year
    fact_counts               how many fact rows agree in what rollups look at, per start year
    rc_cache, summaries       the rollup and the three summaries, made from the counts alone
    dropped_source_rows       source rows that the fact build left out
    archived_analytic_table   past years, if they were archived: same rows, folders elsewhere

A load that changes some observations writes the years in which they have or had rows; every other
year keeps its folders and its counts, and isn't read. A year is live or archived, never both, and one
pointer switch publishes all tables, so no reader sees a row twice or misses it.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radarwatch.operators.rollups import (ROWS, config_rollup, cycle_summary, fact_counts, product_status_breakdown,
                                          snapshot_summary)
from radarwatch.plans.snapshots import NULL_FOLDER, SnapshotStore
from radarwatch.schema import FACT_COLUMNS, ID_COLUMNS
from radarwatch.session import COMPACT_FILES, small_tasks

log = logging.getLogger(__name__)

FACT_TABLE = "analytic_table"
COUNTS_TABLE = "fact_counts"
ARCHIVE_TABLE = "archived_analytic_table"
ROLLUP_TABLE = "rc_cache"
QUARANTINE_TABLE = "dropped_source_rows"
SUMMARIES = ("snapshot_summary", "product_status_breakdown", "cycle_summary")

# Files of fact rows carry a Bloom filter per id column with many values, so that a search for an exact id
# skips the row groups without it. Columns with few values have dictionaries that serve as well.
FILE_OPTIONS = {**COMPACT_FILES, "parquet.bloom.filter.adaptive.enabled": "true", "parquet.bloom.filter.max.bytes": str(4 << 20),
                **{f"parquet.bloom.filter.enabled#{c}": "true" for c in ID_COLUMNS}}


def with_partition_helpers(fact: DataFrame) -> DataFrame:
    """The fact columns plus `start_year` and `start_date` of the commanded start."""
    start = F.col("cmd_ssar_start_datetime")
    return fact.select(*FACT_COLUMNS, F.year(start).alias("start_year"), F.to_date(start).alias("start_date"))


def fact_layout(fact: DataFrame) -> DataFrame:
    """Fact rows laid out for writing: sorted within each task by start year, date and
    observation, so each task writes one file per year whose row groups cover narrow date
    ranges (min/max statistics then skip row groups for time filters).

    Rows keep the partitioning they were produced with (the scene join's), so the write adds
    no shuffle and no sampling pass over the data, and a hot day or observation is spread over
    as many tasks as produced it.
    """
    return with_partition_helpers(fact).sortWithinPartitions("start_year", "start_date", "observation_id", "obs_key")


def summary_tables(fact: DataFrame, now: datetime | str) -> dict[str, DataFrame]:
    """The three summaries of a fact table or of its counts."""
    return {
        "snapshot_summary": snapshot_summary(fact, now),
        "product_status_breakdown": product_status_breakdown(fact),
        "cycle_summary": cycle_summary(fact),
    }


def write_tables(store: SnapshotStore, version: str, tables: dict[str, DataFrame],
                 workers: int = 4) -> dict[str, int | Exception]:
    """Write independent tables of one version concurrently (Spark runs jobs submitted from
    several threads side by side). Returns each table's row count, or the error it raised."""
    def one(item):
        name, df = item
        try:
            return name, store.write(version, name, df)
        except Exception as exc:
            return name, exc
    with small_tasks(store.spark), ThreadPoolExecutor(max_workers=max(1, min(workers, len(tables)))) as pool:
        return dict(pool.map(one, tables.items()))


def year_folder(year: int | None) -> str:
    """The name under which a partition entry lists a start year."""
    return NULL_FOLDER if year is None else str(year)


def _some_years(entry: dict, wanted) -> dict:
    """A partition entry with those of its years that `wanted` accepts."""
    return {**entry, "paths": {year: path for year, path in entry["paths"].items() if wanted(year)}}


def write_derived(store: SnapshotStore, version: str, counts: DataFrame, now: datetime, quarantine: DataFrame | None = None) -> dict[str, int]:
    """Write the rollup and the summaries of the counted fact rows; returns their row counts.

    A summary that fails is logged and left out. The rollup and the quarantine must succeed.
    """
    required = {ROLLUP_TABLE: config_rollup(counts, now)}
    if quarantine is not None:
        required[QUARANTINE_TABLE] = quarantine
    written = write_tables(store, version, {**required, **summary_tables(counts, now)})
    for name, result in written.items():
        if isinstance(result, Exception):
            if name in required:
                raise result
            log.warning("summary %s skipped: %s", name, result)
    return {name: result for name, result in written.items() if not isinstance(result, Exception)}


def publish_fact(store: SnapshotStore, fact: DataFrame, now: datetime, quarantine: DataFrame | None = None,
                 before: str | None = None, years: set[str] | None = None) -> tuple[str, dict[str, int]]:
    """Write fact rows and what is derived from them as a new version and switch to it last.

    `fact` comes from `fact_layout`. Without `before` it is the whole table. Otherwise it holds all
    rows of the start years named by `years`, and the other years stay as they are in that version.
    Returns the version and the row count of each table.
    """
    version = store.begin()
    partitions: dict[str, dict] = {}

    def others(table: str) -> dict[str, str]:
        entry = store.partitions(table, before) if before else None
        return _some_years(entry, lambda year: year not in years)["paths"] if entry else {}

    archive = store.partitions(ARCHIVE_TABLE, before) if before else None
    if archive:
        archived = F.coalesce(F.col("start_year").cast("string"), F.lit(NULL_FOLDER)).isin(*archive["paths"])
        if years & set(archive["paths"]):
            cold = SnapshotStore(store.spark, archive["root"])
            _, entry = cold.write_partitioned(cold.begin(), FACT_TABLE, fact.where(archived), "start_year", others(ARCHIVE_TABLE), FILE_OPTIONS)
            archive = {**entry, "root": archive["root"]}
        partitions[ARCHIVE_TABLE] = archive
        fact = fact.where(~archived)

    _, partitions[FACT_TABLE] = store.write_partitioned(version, FACT_TABLE, fact, "start_year", others(FACT_TABLE), FILE_OPTIONS)
    stored = {year for entry in partitions.values() for year in entry["paths"]}
    counted = others(COUNTS_TABLE)
    fresh = None
    for entry in partitions.values():
        part = fact_counts(store.read_entry(_some_years(entry, lambda year: year not in counted)))
        fresh = part if fresh is None else fresh.union(part)
    _, partitions[COUNTS_TABLE] = store.write_partitioned(
        version, COUNTS_TABLE, fresh, "start_year", {year: path for year, path in counted.items() if year in stored}, COMPACT_FILES)
    return version, _publish_derived(store, version, partitions, now, quarantine)


def _publish_derived(store: SnapshotStore, version: str, partitions: dict[str, dict], now: datetime, quarantine: DataFrame | None,
                     keep_from: str | None = None) -> dict[str, int]:
    """Derive the other tables from the counts of the live years, record all and switch to the version."""
    live = partitions[FACT_TABLE]["paths"]
    rows = write_derived(store, version, store.read_entry(_some_years(partitions[COUNTS_TABLE], live.__contains__)), now, quarantine)
    per_year = store.read_entry(partitions[COUNTS_TABLE]).groupBy("start_year").agg(F.sum(ROWS), F.count("*")).collect()
    for table, entry in partitions.items():
        of_table = [r for r in per_year if year_folder(r[0]) in entry["paths"]]
        rows[table] = sum(r[2 if table == COUNTS_TABLE else 1] for r in of_table)
    store.commit(version, rows, partitions, keep_from, (QUARANTINE_TABLE,))
    return rows


def replace_observations(store: SnapshotStore, keys: DataFrame, rebuilt: DataFrame) -> tuple[DataFrame, set[str]]:
    """The current fact table after `rebuilt` took the place of all rows of the observations in `keys`.

    Returns the rows of the start years that this changes, laid out for writing, and the names of these
    years. They are found from the counts, so no other year is read. A table stored without years is
    read whole and comes back by year.
    """
    rebuilt = with_partition_helpers(rebuilt)
    entries = [e for e in (store.partitions(FACT_TABLE), store.partitions(ARCHIVE_TABLE)) if e]
    if entries:
        counts = store.partitions(COUNTS_TABLE)
        ids = store.read_entry(counts) if counts else store.read(FACT_TABLE)
        changed = ids.join(keys, "observation_id", "left_semi").select("start_year").union(rebuilt.select("start_year")).distinct()
        years = {year_folder(r[0]) for r in changed.collect()}  # a row per calendar year at most
        current = [store.read_entry(_some_years(e, years.__contains__)) for e in entries]
    else:
        current = [with_partition_helpers(store.read(FACT_TABLE))]
        years = set()
    for rows in current:
        rebuilt = rebuilt.unionByName(rows.join(keys, "observation_id", "left_anti").select(*rebuilt.columns))
    return rebuilt.sortWithinPartitions("start_year", "start_date", "observation_id", "obs_key"), years


def archive_years(store: SnapshotStore, archive_root: str, first_live_year: int, now: datetime) -> str:
    """Move the fact rows that start before `first_live_year` to files below `archive_root`.

    The rows are copied first. Then one new version lists their years as archived and no longer as live,
    with a rollup and summaries of the live rows. A run that stops before that leaves only files nobody
    refers to. Without earlier years nothing is published. Returns the version current afterwards.
    """
    before = store.current()
    fact, counts, archive = (store.partitions(t, before) for t in (FACT_TABLE, COUNTS_TABLE, ARCHIVE_TABLE))
    if fact is None or counts is None:
        raise ValueError("publish the fact table by start year before archiving")
    is_old = lambda year: year != NULL_FOLDER and int(year) < first_live_year
    old = _some_years(fact, is_old)
    if not old["paths"]:
        return before
    cold = SnapshotStore(store.spark, archive_root)
    rows = store.read_entry(old).sortWithinPartitions("start_year", "start_date", "observation_id", "obs_key")
    _, entry = cold.write_partitioned(cold.begin(), FACT_TABLE, rows, "start_year", archive["paths"] if archive else None, FILE_OPTIONS)
    version = store.begin()
    partitions = {FACT_TABLE: _some_years(fact, lambda year: not is_old(year)), COUNTS_TABLE: counts, ARCHIVE_TABLE: {**entry, "root": archive_root}}
    _publish_derived(store, version, partitions, now, None, keep_from=before)
    return version
