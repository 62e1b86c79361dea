"""Snapshot checks, and the dashboard answered from a snapshot, against the jobs over the sources."""
from radarwatch.plans import jobs


def test_dashboard_from_snapshot_equals_the_single_jobs(spark, data_dir):
    root, filters = f"{data_dir}/sf0.001", {"L0_status": "completed"}
    found = {(r.panel, r.label, r.metric): r.value for r in jobs.dashboard_from_snapshot(spark, root).collect()}
    kpis = jobs.summary_kpis_filtered(spark, root, filters).first().asDict()
    assert {m: v for (p, _, m), v in found.items() if p == "analytics"} == kpis
    info = jobs.page_info(spark, root, filters).first()
    assert (found["search", None, "total_rows"], found["search", None, "total_pages"]) == (info.total_rows, info.total_pages)
    assert found["map", None, "footprint_count"] == jobs.footprints(spark, root, filters).count()
    assert {k[1]: v for k, v in found.items() if k[0] == "rc_stats"} == {r["label"]: r["count"] for r in jobs.rc_stats(spark, root).collect()}
    trend = jobs.kpi_trend_monthly(spark, root)
    expected = {(r[0], c): r[c] for r in trend.collect() for c in trend.columns[1:]}
    assert {k[1:]: v for k, v in found.items() if k[0] == "analytics_chart"} == expected
