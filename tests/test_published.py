"""Loads never publish less than readers had, and dashboards read what is published."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from radarwatch import session
from radarwatch.functions.timefmt import display_time
from radarwatch.operators import adhoc, rollups
from radarwatch.plans import jobs, refresh, stored_fact
from radarwatch.plans.snapshots import SnapshotStore
from radarwatch.sources import tables as sources
from tests.compare import rows_of


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def snapshots(spark, root, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("published") / "snapshots")
    jobs.publish_snapshot(spark, root, path)
    return path


def plan(df) -> str:
    return df._jdf.queryExecution().toString()


def test_incremental_load_without_a_snapshot_starts_from_the_floor(spark, root, tmp_path):
    wh = refresh.Warehouse(str(tmp_path / "wh"))
    refresh.RunLog(spark, wh.run_log).seed(jobs.run_log_table(spark, root))
    source = sources.Source(name=wh.fact_source, root=root)
    loaded = refresh.refresh_incremental(spark, source, spark.read.parquet(f"{root}/column_types.parquet"), wh)
    assert loaded.count() == jobs.build_fact(spark, root).count()


def test_refreshed_summaries_keep_the_other_tables(spark, root, tmp_path):
    path = str(tmp_path / "snapshots")
    jobs.publish_snapshot(spark, root, path)
    store = SnapshotStore(spark, path)
    rows, before = store.manifest(), store.current()
    for _ in range(2):
        assert all(r["refreshed"] for r in jobs.refresh_summaries(spark, root, path).collect())
    assert store.current() != before and store.manifest() == rows
    assert store.read("analytic_table").count() == rows["analytic_table"]
    assert store.read("rc_cache").count() == rows["rc_cache"]


@pytest.mark.parametrize("name", ["summary_kpis", "kpi_trend_monthly", "rc_stats", "map_polygons", "run_select", "page_info"])
def test_reads_from_a_snapshot_join_no_sources(spark, root, snapshots, name):
    job = getattr(jobs, name)
    stored = job(spark, snapshots)
    assert "corner1_lat" not in plan(stored) and "cop_observation" not in plan(stored)
    if name != "run_select":  # any 500 rows
        assert rows_of(stored.collect()) == rows_of(job(spark, root).collect())


def test_unused_product_columns_are_not_read(spark, root):
    assert "produceRIFG" not in jobs.footprints(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "workorder_id" not in jobs.summary_kpis(spark, root)._jdf.queryExecution().executedPlan().toString()


def test_hot_observation_is_split(spark, root, tmp_path):
    """One observation owns most scenes; the aggregate above the join must not keep it in one task."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "500", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "500"}
    scenes = spark.read.parquet(f"{root}/scene.parquet")
    hot = scenes.where("observation_id = '9999999999'")
    many = scenes
    for _ in range(5):
        many = many.unionByName(hot)
    many.repartition(8).write.parquet(str(tmp_path / "scene.parquet"))
    spark.read.parquet(f"{root}/cop_observation.parquet").repartition(4).write.parquet(str(tmp_path / "cop_observation.parquet"))
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for job in (jobs.summary_kpis, jobs.footprints, jobs.snapshot_summary, jobs.cycle_summary):
            df = job(spark, str(tmp_path))
            df.collect()
            assert "skew=true" in df._jdf.queryExecution().executedPlan().toString(), job.__name__
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_load_profile_of_an_empty_table_has_its_total(spark, root):
    rows = rollups.load_profile(jobs.build_fact(spark, root).limit(0)).collect()
    assert [tuple(r) for r in rows] == [(None, True, 0, None, None)]


def test_served_tables_may_be_qualified(spark):
    served = {"analytic_table": spark.range(3).toDF("x")}
    assert adhoc.run_select(spark, "SELECT x FROM public.analytic_table", served).count() == 3


@pytest.mark.parametrize("url, schema", [("jdbc:postgresql://db/x", "current_schema()"), ("jdbc:mariadb://db/x", "DATABASE()")])
def test_tables_are_listed_from_the_connections_schema(url, schema):
    assert sources.database_schema(url) == schema


class Reader:
    """Stands in for a database connection: records options and returns made-up rows."""

    def __init__(self, key, log):
        self.key, self.log, self.options = key, log, {}

    def option(self, name, value):
        self.options[name] = value
        return self

    def orderBy(self, _):
        return self

    def first(self):
        if "key_column_usage" in self.options["query"]:
            return {"name": self.key} if self.key else None
        return {"lo": 3, "hi": 90}

    def load(self):
        self.log.append(self.options)
        return self


@pytest.mark.parametrize("key", ["file_id", None])
def test_database_tables_split_on_their_own_key(monkeypatch, key):
    log = []
    monkeypatch.setattr(sources, "_jdbc_reader", lambda spark, source: Reader(key, log))
    sources.read_source(None, sources.Source(name="mysql", url="jdbc:mariadb://db/x"), "session_observation")
    assert log[-1]["dbtable"] == "session_observation"
    assert log[-1].get("partitionColumn") == key and log[-1].get("upperBound") == ("91" if key else None)


def test_cycle_summary_by_hand(spark):
    t = dt.datetime(2026, 1, 1)
    fact = spark.createDataFrame(
        [(1, "a", "d1", "Completed", t), (1, "a", "d1", "completed", t.replace(day=3)), (1, "b", None, "Completed", None), (None, "c", "d2", "Completed", t)],
        "cycle_no int, observation_id string, datatake_id string, l0_status string, cmd_ssar_start_datetime timestamp_ntz")
    assert [tuple(r) for r in rollups.cycle_summary(fact).collect()] == [(1, 2, 1, 2, t, t.replace(day=3))]


def test_more_rows_make_more_tasks(spark, root, tmp_path, monkeypatch):
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "20k"}
    before = {key: spark.conf.get(key) for key in session.SMALL_TASKS if spark.conf.get(key, None)}
    files = {}
    for name, settings in (("large", {}), ("small", sizes)):
        monkeypatch.setattr(session, "SMALL_TASKS", {**session.SMALL_TASKS, **settings})
        written = jobs.write_fact(spark, root, str(tmp_path / name))
        store = SnapshotStore(spark, str(tmp_path / f"{name}-snapshots"))
        jobs.publish_snapshot(spark, root, store.root)
        files[name] = len(written.inputFiles()), len(store.read("analytic_table").inputFiles())
    assert min(files["small"]) > 2 * max(files["large"])
    assert before == {key: spark.conf.get(key) for key in before}


def test_archived_rows_are_read_in_small_pieces(spark, root, tmp_path, monkeypatch):
    seen = []
    write = SnapshotStore.write

    def noted(self, version, table, df, *args, **options):
        seen.append((table, spark.conf.get("spark.sql.files.maxPartitionBytes")))
        return write(self, version, table, df, *args, **options)

    monkeypatch.setattr(SnapshotStore, "write", noted)
    jobs.archive_old_years(spark, root, snapshot_root=str(tmp_path / "snapshots"))
    assert len(seen) > 8 and {size for _, size in seen} == {"8m"}


def test_rows_that_take_few_bytes_are_read_in_small_pieces_too(spark, tmp_path):
    similar = spark.range(0, 900_000, 1, 1).selectExpr("'completed' as product_status")
    similar.write.options(**stored_fact.FILE_OPTIONS).parquet(str(tmp_path / "rows"))
    with session.small_tasks(spark):
        in_task = [r["count"] for r in spark.read.parquet(str(tmp_path / "rows")).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(in_task) == 900_000 and max(in_task) <= 400_000
