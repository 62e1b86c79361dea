"""Footprints in a map section against a plain test of every polygon; pages and rows found without a full read."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from radarwatch.operators import geo
from radarwatch.plans import jobs


def in_ring(ring, x, y):
    """Even-odd rule for a point that isn't on the ring."""
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < x1 + Fraction((x2 - x1) * (y - y1), y2 - y1):
            inside = not inside
    return inside


def clipped(a, b, box):
    """Whether a segment has a point in a box, by cutting it at each border."""
    low, high = Fraction(0), Fraction(1)
    for axis in (0, 1):
        start, step = a[axis], b[axis] - a[axis]
        if step == 0:
            if not box[axis] <= start <= box[axis + 2]:
                return False
            continue
        ends = sorted(Fraction(edge - start, step) for edge in (box[axis], box[axis + 2]))
        low, high = max(low, ends[0]), min(high, ends[1])
    return low <= high


def shares_a_point(ring, west, south, east, north):
    east += 360 * (west > east)
    for turn in range(-3, 4):
        box = (west + 360 * turn, south, east + 360 * turn, north)
        if any(clipped(a, b, box) for a, b in zip(ring, ring[1:])) or in_ring(ring, box[0], box[1]):
            return True
    return False


def unwrapped(ring):
    out = [ring[0]]
    for x, y in ring[1:]:
        while x - out[-1][0] > 180:
            x -= 360
        while out[-1][0] - x > 180:
            x += 360
        out.append((x, y))
    return out


@pytest.mark.parametrize("view", [(170, -60, -170, 60), (-180, -90, 180, 90), (0, 0, 0, 0), (30, 10, 40, 20), (-25, -7, 13, 5), (179, 1, 180, 2), (-180, -3, -179, 3)])
def test_footprints_in_view_equal_a_test_of_every_polygon(spark, view):
    rng = random.Random(4)
    rings = []
    for i in range(400):
        lon, lat, size = rng.randrange(-180, 181), rng.randrange(-85, 80), rng.choice([1, 3, 10, 60])
        shape = rng.choice([[(0, 0), (1, 0), (1, 1), (0, 1)], [(0, 0), (2, 1), (1, 2)], [(0, 0), (1, 1), (1, 0), (0, 1)], [(0, 0), (0, 0)]])
        ring = [((lon + x * size + 180) % 360 - 180, max(-90, min(90, lat + y * size))) for x, y in shape]
        rings.append(ring + ring[:1])
    wkt = ["POLYGON((" + ",".join(f"{x}.000000 {y}.000000" for x, y in ring) + "))" for ring in rings]
    fact = spark.createDataFrame([(str(i), w) for i, w in enumerate(wkt)] * 2 + [("none", None)], "observation_id string, wkt_polygon string")
    got = geo.footprints_in_view(geo.footprint_cells(fact), *view).collect()
    expected = {(str(i), w) for i, (w, ring) in enumerate(zip(wkt, rings)) if shares_a_point(unwrapped(ring), *view)}
    assert Counter(map(tuple, got)) == Counter(expected)


def test_views_that_cover_the_map_return_every_footprint_and_read_their_cells(spark, data_dir, tmp_path):
    root, cells = f"{data_dir}/sf0.001", str(tmp_path / "cells")
    views = [(-180, -90, -60, 90), (-60, -90, 60, 90), (60, -90, 180, 90)]
    found = set().union(*[{tuple(r) for r in jobs.footprints_in_view(spark, root, *v, cells=cells).collect()} for v in views])
    tiles = jobs.build_fact(spark, root).select("observation_id", "wkt_polygon").where("wkt_polygon is not null").distinct()
    assert found == {tuple(r) for r in tiles.collect()}
    view = jobs.footprints_in_view(spark, root, 10, 0, 19, 9, cells=cells)
    assert re.search(r"PartitionFilters: \[[^]]*cell#", view._jdf.queryExecution().executedPlan().toString())


def rows_scanned(df):
    """Rows that a query's scans gave, after row groups were skipped."""
    df.collect()
    todo, total = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        if "AdaptiveSparkPlan" in node.getClass().getName():
            node = node.finalPhysicalPlan()
        if "FileSourceScan" in node.getClass().getName():
            total += node.metrics().apply("numOutputRows").value()
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return total
