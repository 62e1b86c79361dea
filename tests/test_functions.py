"""Column functions and parameter parsing on small hand-made rows."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from radarwatch.functions.geometry import footprint_wkt, unwrap_longitudes, wkt_vertices
from radarwatch.functions.ids import clean_id, obs_key
from radarwatch.functions.periods import chart_period, period_label, rollup_period
from radarwatch.functions.status import completion_code
from radarwatch.functions.timefmt import display_time
from radarwatch.operators.filters import cycle_number, like_pattern, session_pattern


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_clean_id_removes_every_marker(spark):
    got = one(spark, [("oid_oid_7",), ("xoid_1",), ("OID_7",), ("oid_",)], "r string", clean_id(F.col("r")))
    assert got == ["7", "x1", "OID_7", ""]


def test_obs_key_frame_before_track_nulls_empty(spark):
    rows = [("B", None, None), ("C", 7, None), ("A", 3, 12)]
    got = one(spark, rows, "o string, f int, t int", obs_key(F.col("o"), F.col("f"), F.col("t")))
    assert got == ["B__", "C_7_", "A_3_12"]


def test_footprint_wkt_order_and_nulls(spark):
    schema = ", ".join(f"c{i}_{a} decimal(10,6)" for i in range(1, 5) for a in ("lat", "lon"))
    full = (Decimal("1.5"), Decimal("-10"), Decimal("2.5"), Decimal("-10"), Decimal("1.5"), Decimal("-9"),
            Decimal("2.5"), Decimal("-9"))
    hole = (None,) + full[1:]
    lat = {i: F.col(f"c{i}_lat") for i in range(1, 5)}
    lon = {i: F.col(f"c{i}_lon") for i in range(1, 5)}
    got = one(spark, [full, hole], schema, footprint_wkt(lat, lon))
    assert got[0] == ("POLYGON((-10.000000 1.500000,-9.000000 1.500000,-9.000000 2.500000,"
                      "-10.000000 2.500000,-10.000000 1.500000))")
    assert got[1] is None


def test_wkt_vertices_bad_part_gives_nulls(spark):
    got = one(spark, [("POLYGON((1 2, 3  4,bad,5 6 7,1 2))",)], "w string", wkt_vertices(F.col("w")))[0]
    assert [(v.lon, v.lat) for v in got] == [(1.0, 2.0), (3.0, 4.0), (None, None), (None, None), (1.0, 2.0)]


@pytest.mark.parametrize("lons,expected", [
    ([179.0, -179.0, -178.0], [179.0, 181.0, 182.0]),
    ([-179.0, 179.0], [-179.0, -181.0]),
    ([0.0, 180.0, -180.0], [0.0, 180.0, 180.0]),
    ([10.0, 730.0], [10.0, 10.0]),
])
def test_unwrap_longitudes(spark, lons, expected):
    arr = F.array(*[F.struct(F.lit(x).alias("lon"), F.lit(0.0).alias("lat")) for x in lons])
    got = spark.range(1).select(unwrap_longitudes(arr).alias("v")).first()["v"]
    assert [v.lon for v in got] == expected


def test_iso_week_and_other_labels(spark):
    rows = [(datetime(2024, 12, 30, 5),), (datetime(2027, 1, 1),), (None,)]
    ts = F.col("t")
    weekly = one(spark, rows, "t timestamp_ntz", period_label(ts, "weekly"))
    assert weekly == ["2025-01", "2026-53", None]
    assert one(spark, rows, "t timestamp_ntz", period_label(ts, "daily"))[:2] == ["2024-12-30", "2027-01-01"]
    assert one(spark, rows, "t timestamp_ntz", period_label(ts, "monthly"))[0] == "2024-12"
    assert one(spark, rows, "t timestamp_ntz", period_label(ts, "till_now")) == ["All Time"] * 3
    assert chart_period("Weekly") == "till_now" and chart_period("daily") == "daily"
    assert rollup_period("daily") == "monthly" and rollup_period("yearly") == "yearly"


def test_display_time_shift(spark):
    rows = [(datetime(2025, 1, 1, 20, 0, 0, 999999), None), (None, datetime(2025, 1, 1, 0, 0)), (None, None)]
    got = one(spark, rows, "e timestamp_ntz, s timestamp_ntz", display_time(F.col("e"), F.col("s")))
    assert got == ["2025-01-02 01:30:00", "2025-01-01 05:30:00", None]


def test_completion_code_orders_around_completed(spark):
    rows = [("Completed",), (" completed",), ("completed\t",), ("FAILED",), ("pending",), (None,)]
    got = one(spark, rows, "s string", completion_code(F.col("s")))
    assert got == [1, 0, 2, 2, 2, None]


def test_filter_patterns():
    assert like_pattern(" \t*11*\n") == "%11%"
    assert like_pattern(r"a\_b\%c\\d") == r"a\_b\%c\\d"
    assert like_pattern(r"a\b") == "ab"
    assert like_pattern("a\\") == "a\\\\"
    assert session_pattern(" 12* ") == "ssid_12%"
    assert session_pattern("SSID_9") == "ssid_9"
    assert cycle_number(" +16 ") == 16
    with pytest.raises(ValueError):
        cycle_number("1.5")
