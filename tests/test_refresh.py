"""Refresh, snapshot publishing and run-log behaviour, including failures."""

import os
import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from radarwatch.plans import jobs, refresh
from radarwatch.plans.snapshots import SnapshotStore, publish_snapshot
from tests.compare import rows_of

FACT = refresh.FACT_TABLE


@pytest.fixture(scope="module")
def source_root(data_dir):
    return f"{data_dir}/sf0.001"


def log_rows(spark, wh_root):
    return [(r.status, r.phase) for r in refresh.RunLog(spark, refresh.Warehouse(wh_root).run_log)
            .read().orderBy("id").collect()]


def test_failed_staging_keeps_snapshot_and_logs_failure(spark, source_root, tmp_path):
    wh = str(tmp_path / "wh")
    jobs.refresh_full(spark, source_root, wh)
    store = SnapshotStore(spark, refresh.Warehouse(wh).snapshots)
    before = store.current()
    broken = tmp_path / "broken"
    broken.mkdir()
    for name in os.listdir(source_root):
        if name != "scene.parquet":
            shutil.copyfile(os.path.join(source_root, name), broken / name)
    (broken / "scene.parquet").write_bytes(b"this is not parquet")  # made up for the test: a corrupt file
    with pytest.raises(refresh.RefreshError):
        jobs.refresh_full(spark, str(broken), wh)
    assert store.current() == before
    assert log_rows(spark, wh)[-1] == ("FAILED", "RAW_LOAD")


def test_failed_transform_keeps_snapshot(spark, source_root, tmp_path):
    wh = refresh.Warehouse(str(tmp_path / "wh"))
    jobs.refresh_full(spark, source_root, wh.root)
    store = SnapshotStore(spark, wh.snapshots)
    before = store.current()
    column_types = spark.read.parquet(f"{source_root}/column_types.parquet")

    def no_scene_columns(source):  # stages observations only, so the transform cannot find scenes
        return ["cop_observation"]
    empty_staging = refresh.Warehouse(str(tmp_path / "wh"))
    empty_staging.staging = str(tmp_path / "other_staging")
    with pytest.raises(Exception):
        refresh.refresh_full(spark, jobs.file_sources(spark, source_root), column_types, empty_staging,
                             no_scene_columns)
    assert store.current() == before
    assert log_rows(spark, wh.root)[-1] == ("FAILED", "TRANSFORM")


def test_incremental_merge_is_idempotent(spark, source_root, tmp_path):
    wh = str(tmp_path / "wh")
    full = jobs.refresh_full(spark, source_root, wh)
    once = jobs.refresh_incremental(spark, source_root, wh)
    twice = jobs.refresh_incremental(spark, source_root, wh)
    assert rows_of(once.collect()) == rows_of(full.collect()) == rows_of(twice.collect())


def test_publish_ignores_unfinished_versions(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "snap"))
    assert store.current() is None
    one = spark.range(3).toDF("x")
    publish_snapshot(store, "t", one, lambda t: {})
    v1 = store.current()
    abandoned = store.begin()  # a run that stops before its pointer switch
    spark.range(100).toDF("x").write.parquet(store.table_path(abandoned, "t"))
    assert store.current() == v1 and store.read("t").count() == 3
    report = publish_snapshot(store, "t", spark.range(5).toDF("x"), lambda t: {}).collect()
    assert report[0].version not in (v1, abandoned) and report[0].row_count == 5
    assert store.read("t").count() == 5 and store.read("t", v1).count() == 3


def test_failing_summary_is_logged_and_skipped(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "snap"))
    version = store.begin()
    good = spark.range(2).toDF("x")
    bad = spark.range(2).select(F.raise_error(F.lit("boom")).alias("x"))
    report, written = refresh.refresh_summaries(store, version, good, datetime(2026, 1, 1),
                                                {"snapshot_summary": good, "cycle_summary": bad})
    assert {(r.summary_name, r.row_count, r.refreshed) for r in report.collect()} == {
        ("snapshot_summary", 2, True), ("cycle_summary", None, False)}
    assert written == {"snapshot_summary": 2}


def test_record_run_appends_next_id_and_swallows_errors(spark, source_root, tmp_path):
    log_path = str(tmp_path / "log")
    runs = jobs.record_run(spark, source_root, log_path=None)
    seeded = spark.read.parquet(f"{source_root}/etl_runs.parquet")
    assert runs.count() == seeded.count() + 1
    assert runs.agg(F.max("id")).first()[0] == seeded.agg(F.max("id")).first()[0] + 1
    mark = datetime(2026, 5, 1)
    out = refresh.record_run(spark, log_path, "SUCCESS", "COMPLETE", datetime(2026, 5, 2), 7, None, mark)
    assert [(r.id, r.last_processed_time) for r in out.collect()] == [(1, mark)]
    out = refresh.record_run(spark, log_path, "FAILED", "TRANSFORM", datetime(2026, 5, 3), 0, "boom", mark)
    assert sorted((r.id, r.last_processed_time) for r in out.collect()) == [(1, mark), (2, None)]
    blocked = tmp_path / "file_not_folder"
    blocked.write_text("x")
    assert refresh.RunLog(spark, str(blocked / "log")).record("SUCCESS", "RAW_LOAD", datetime(2026, 1, 1)) is False
