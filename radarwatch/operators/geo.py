"""Map layer: one footprint per observation, its vertices, and antimeridian unwrapping.

Choosing the footprint is a first-row-per-key window; Spark plans it as a WindowGroupLimit
before and after the shuffle, so each task forwards at most one row per observation and a
hot observation never lands whole in one task. Vertex work is row-local array code.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radarwatch.functions.geometry import unwrap_longitudes as unwrap_array
from radarwatch.functions.geometry import touches_box, wkt_vertices
from radarwatch.operators.filters import apply_filters


def footprints(fact: DataFrame, filters: Mapping[str, str] | None = None) -> DataFrame:
    """One non-NULL `wkt_polygon` per observation after filtering, ordered by observation id.

    The polygon is that of the first row by track, frame, wkt_polygon ascending, NULLs last.
    """
    rows = apply_filters(fact, filters).where(F.col("wkt_polygon").isNotNull())
    first = Window.partitionBy("observation_id").orderBy(
        F.col("track").asc_nulls_last(), F.col("frame").asc_nulls_last(), F.col("wkt_polygon").asc_nulls_last())
    # The eight product rows of a scene share its footprint: fold them with a map-side
    # distinct before the per-observation sort.
    return (
        rows.select("observation_id", "track", "frame", "wkt_polygon").distinct()
        .withColumn("rn", F.row_number().over(first))
        .where(F.col("rn") == 1)
        .select("observation_id", "wkt_polygon")
        .orderBy("observation_id")
    )


def footprint_vertices(footprint: DataFrame, unwrap: bool = False) -> DataFrame:
    """One row per vertex: observation_id, vertex_no from 1 in text order, lon, lat."""
    verts = wkt_vertices(F.col("wkt_polygon"))
    if unwrap:
        verts = unwrap_array(verts)
    return footprint.select(
        "observation_id", F.posexplode(verts).alias("pos", "v")
    ).select(
        "observation_id",
        (F.col("pos") + 1).cast("int").alias("vertex_no"),
        F.col("v.lon").alias("lon"),
        F.col("v.lat").alias("lat"),
    )


def unwrap_longitudes(footprint: DataFrame) -> DataFrame:
    """footprint_vertices with each ring's longitudes unwrapped across the antimeridian."""
    return footprint_vertices(footprint, unwrap=True)


def map_polygons(fact: DataFrame, filters: Mapping[str, str] | None = None) -> DataFrame:
    """Map layer rows: observation_id, wkt_polygon and its unwrapped vertex list."""
    return footprints(fact, filters).select(
        "observation_id", "wkt_polygon",
        unwrap_array(wkt_vertices(F.col("wkt_polygon"))).alias("vertices"),
    )


# -- footprints by map cell ------------------------------------------------------------------

CELL_DEGREES = 10
CELLS_AROUND = 360 // CELL_DEGREES


def footprint_cells(fact: DataFrame) -> DataFrame:
    """Every footprint of every tile with the map cells that its box of longitudes and latitudes touches.

    One row per cell and distinct footprint of an observation. `cell` counts cells from west to east and
    from south to north, the same for longitudes that differ by whole turns; store the table by it.
    """
    tiles = fact.select("observation_id", "wkt_polygon").where("wkt_polygon is not null").distinct()
    ring = unwrap_array(wkt_vertices(F.col("wkt_polygon")))
    ranged = tiles.withColumn("ring", ring)
    for axis in ("lon", "lat"):
        values = F.transform("ring", lambda v: v[axis])
        low, high = F.floor(F.array_min(values) / CELL_DEGREES), F.floor(F.array_max(values) / CELL_DEGREES)
        # A ring around the whole globe touches every column of cells once.
        ranged = ranged.withColumn(axis, F.explode(F.sequence(low, F.least(high, low + CELLS_AROUND - 1))))
    return ranged.select((F.col("lat") * CELLS_AROUND + F.pmod("lon", F.lit(CELLS_AROUND))).cast("int").alias("cell"), "observation_id", "wkt_polygon")


def cells_of(west: float, south: float, east: float, north: float) -> list[int]:
    """The map cells of a section; `east` may lie beyond 180."""
    low, high = int(west // CELL_DEGREES), int(east // CELL_DEGREES)
    columns = {x % CELLS_AROUND for x in range(low, min(high, low + CELLS_AROUND - 1) + 1)}
    return sorted(y * CELLS_AROUND + x for y in range(int(south // CELL_DEGREES), int(north // CELL_DEGREES) + 1) for x in columns)


def footprints_in_view(cells: DataFrame, west: float, south: float, east: float, north: float) -> DataFrame:
    """The distinct footprints that touch a map section, from `footprint_cells`.

    If `west` is greater than `east` the section crosses the date line. Only the section's cells are read.
    """
    east = east + 360 if west > east else east
    near = cells.where(F.col("cell").isin(cells_of(west, south, east, north))).select("observation_id", "wkt_polygon").distinct()
    return near.where(touches_box(unwrap_array(wkt_vertices(F.col("wkt_polygon"))), west, south, east, north))
