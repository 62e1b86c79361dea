"""Physical plans: scans read only what they need, filters reach the files, no Python runs."""

import pytest

from radarwatch.operators import filters
from radarwatch.plans import jobs, refresh


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", [
    "build_fact", "summary_kpis", "kpi_trend_weekly", "unit_status", "footprints", "map_polygons",
    "config_rollup", "screen_sql", "search_observations", "period_label", "approx_summary_kpis",
])
def test_no_python_evaluation(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scene_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(jobs.summary_kpis(spark, f"{data_dir}/sf0.001"))
    assert "file_path" not in text and "scene_center_lat" not in text and "produceRIFG_error_msg" not in text


def test_fact_build_joins_scenes_once(spark, data_dir):
    text = optimized_text(jobs.build_fact(spark, f"{data_dir}/sf0.001"))
    assert text.count("Join Inner") == 1 and text.count("Join LeftAnti") == 1


def test_start_filter_prunes_year_folders(spark, data_dir, tmp_path):
    out = str(tmp_path / "fact")
    refresh.write_fact(jobs.fact_table(spark, f"{data_dir}/sf0.001"), out)
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    written = spark.read.parquet(out)
    df = filters.apply_filters(written, {"cmd_start": "2026-03-01T00:00"})
    text = plan_text(df)
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PartitionFilters: [isnotnull(start_year" in text and "(start_year#" in text
    assert "GreaterThanOrEqual(start_date,2026-03-01)" in text
    assert df.count() == written.where("cmd_ssar_start_datetime >= timestamp_ntz'2026-03-01 00:00:00'").count()
