"""Footprint geometry as column expressions: WKT text, vertex arrays, antimeridian unwrapping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ring order of the four scene corners: 1 = (lat0, lon0), 3 = (lat0, lon1), 4 = (lat1, lon1),
# 2 = (lat1, lon0), and back to 1.
RING_CORNERS: tuple[int, ...] = (1, 3, 4, 2, 1)


def _coord_text(c: Column) -> Column:
    # Six decimals, plain notation, '-' when negative.
    return c.cast("decimal(20,6)").cast("string")


def footprint_wkt(corner_lat: dict[int, Column], corner_lon: dict[int, Column]) -> Column:
    """`POLYGON((lon lat,...))` through corners 1, 3, 4, 2, 1; NULL when any corner is NULL."""
    points = [F.concat(_coord_text(corner_lon[i]), F.lit(" "), _coord_text(corner_lat[i]))
              for i in RING_CORNERS]
    parts: list[Column] = [F.lit("POLYGON((")]
    for n, p in enumerate(points):
        if n:
            parts.append(F.lit(","))
        parts.append(p)
    parts.append(F.lit("))"))
    # concat propagates NULL, so one missing corner gives a NULL polygon.
    return F.concat(*parts)


def scene_footprint_wkt(prefix: str = "corner") -> Column:
    """footprint_wkt over the scene table's `corner<i>_lat` / `corner<i>_lon` columns."""
    lat = {i: F.col(f"{prefix}{i}_lat") for i in range(1, 5)}
    lon = {i: F.col(f"{prefix}{i}_lon") for i in range(1, 5)}
    return footprint_wkt(lat, lon)


def wkt_vertices(wkt: Column) -> Column:
    """array<struct<lon double, lat double>> of a single-ring polygon, in text order.

    The ring text between `POLYGON((` and `))` is split on ','; each trimmed part must be two
    numbers separated by white space, otherwise that vertex has NULL lon and lat.
    """
    body = F.regexp_extract(wkt, r"POLYGON\(\((.*)\)\)", 1)
    parts = F.split(body, ",")

    def to_vertex(part: Column) -> Column:
        xy = F.split(F.regexp_replace(part, r"^\s+|\s+$", ""), r"\s+")
        lon = xy.getItem(0).try_cast("double")
        lat = xy.getItem(1).try_cast("double")
        ok = (F.size(xy) == 2) & lon.isNotNull() & lat.isNotNull()
        return F.struct(F.when(ok, lon).alias("lon"), F.when(ok, lat).alias("lat"))

    return F.when(wkt.isNotNull(), F.transform(parts, to_vertex))


def unwrap_longitudes(vertices: Column) -> Column:
    """Shift each longitude by whole turns so it lies within 180 degrees of the previous
    (already shifted) longitude; the first vertex and a gap of exactly 180 stay as they are.
    A NULL longitude stays NULL and does not move the reference point.
    """
    vtype = "array<struct<lon:double,lat:double>>"
    init = F.struct(
        F.array().cast(vtype).alias("out"),
        F.lit(None).cast("double").alias("prev"),
    )

    def step(acc: Column, v: Column) -> Column:
        x = v["lon"]
        p = acc["prev"]
        up = F.ceil((x - p - F.lit(180.0)) / F.lit(360.0))
        down = F.ceil((p - x - F.lit(180.0)) / F.lit(360.0))
        shifted = (
            F.when(x.isNull() | p.isNull(), x)
            .when(x - p > 180.0, x - up * 360.0)
            .when(p - x > 180.0, x + down * 360.0)
            .otherwise(x)
        )
        out = F.array_append(acc["out"], F.struct(shifted.alias("lon"), v["lat"].alias("lat")))
        return F.struct(out.alias("out"), F.coalesce(shifted, p).alias("prev"))

    return F.aggregate(vertices, init, step, lambda acc: acc["out"])


def _micro(degrees: Column) -> Column:
    """Degrees as whole millionths, so that comparisons are exact."""
    return F.round(degrees * 1e6).cast("bigint")


def touches_box(vertices: Column, west: float, south: float, east: float, north: float) -> Column:
    """Whether a ring or the area in it shares a point with a box of longitudes and latitudes, borders included.

    `vertices` is an unwrapped ring that ends where it began; `east` may lie beyond 180. Longitudes that
    differ by whole turns are the same place, so the box is tried at every turn the ring reaches. Either an
    edge of the ring meets the box, or the ring encloses all of it and with it one corner.
    """
    turn = 360_000_000
    west, south, east, north = (round(v * 1_000_000) for v in (west, south, east, north))
    points = F.transform(vertices, lambda v: F.struct(_micro(v["lon"]).alias("x"), _micro(v["lat"]).alias("y")))
    edges = F.transform(F.sequence(F.lit(1), F.size(vertices) - 1), lambda i: F.struct(F.get(points, i - 1).alias("a"), F.get(points, i).alias("b")))
    side = lambda e, x, y: (e["b"]["x"] - e["a"]["x"]) * (F.lit(y) - e["a"]["y"]) - (e["b"]["y"] - e["a"]["y"]) * (x - e["a"]["x"])

    def meets(e: Column, shift: Column) -> Column:
        low, high = F.lit(west) + shift, F.lit(east) + shift
        sides = F.array(*[F.signum(side(e, x, y)) for x in (low, high) for y in (south, north)])
        return ((F.least(e["a"]["x"], e["b"]["x"]) <= high) & (F.greatest(e["a"]["x"], e["b"]["x"]) >= low)
                & (F.least(e["a"]["y"], e["b"]["y"]) <= north) & (F.greatest(e["a"]["y"], e["b"]["y"]) >= south)
                & (F.array_min(sides) <= 0) & (F.array_max(sides) >= 0))

    def encloses(shift: Column) -> Column:
        # A ray from the corner to the east crosses the ring an odd number of times.
        crossed = lambda e: ((e["a"]["y"] > south) != (e["b"]["y"] > south)) & ((side(e, F.lit(west) + shift, south) > 0) == (e["b"]["y"] > e["a"]["y"]))
        return F.size(F.filter(edges, crossed)) % 2 == 1

    xs = F.transform(points, lambda p: p["x"])
    first, last = F.ceil((F.array_min(xs) - east) / turn), F.floor((F.array_max(xs) - west) / turn)
    shifts = F.when(first <= last, F.transform(F.sequence(first, last), lambda k: k * turn))
    return F.coalesce(F.exists(shifts, lambda shift: F.exists(edges, lambda e: meets(e, shift)) | encloses(shift)), F.lit(False))
