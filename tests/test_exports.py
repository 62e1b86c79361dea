"""Exports, the map layer and the approximate KPIs, checked against direct computations."""

import glob
import json
from datetime import datetime

import pytest

from radarwatch.operators import metrics
from radarwatch.plans import jobs


@pytest.fixture(scope="module")
def fact(spark, data_dir):
    return jobs.fact_table(spark, f"{data_dir}/odd").persist()


def test_map_polygons_vertices_match_vertex_table(spark, data_dir):
    root = f"{data_dir}/odd"
    layer = jobs.map_polygons(spark, root, {}).collect()
    table = {}
    for r in jobs.unwrap_longitudes(spark, root).collect():
        table.setdefault(r.observation_id, []).append((r.vertex_no, r.lon, r.lat))
    assert len(layer) == len(table)
    for row in layer:
        assert [(v.lon, v.lat) for v in row.vertices] == [(lon, lat) for _, lon, lat in sorted(table[row.observation_id])]
    ids = [r.observation_id for r in layer]
    assert ids == sorted(ids)


def test_approximate_kpis_within_five_percent(spark, fact):
    exact = metrics.summary_kpis(fact).first().asDict()
    approx = metrics.approx_summary_kpis(fact).first().asDict()
    for name, value in exact.items():
        if name.startswith("l0_"):
            assert approx[name] == value
        elif value == 0:
            assert approx[name] == 0
        else:
            assert abs(approx[name] - value) <= 0.05 * value, name
    trend = {r.label: r for r in metrics.kpi_trend(fact, "monthly").collect()}
    approx_trend = {r.label: r for r in metrics.approx_kpi_trend(fact, "monthly").collect()}
    assert set(trend) == set(approx_trend)
    for label, row in trend.items():
        other = approx_trend[label]
        for name in ("l0_success_count", "l0_failed_count", "dpgs_success_count", "dpgs_failed_count"):
            assert other[name] == row[name]
        for name in ("rc_count", "observation_count"):
            assert abs(other[name] - row[name]) <= 0.05 * row[name]
