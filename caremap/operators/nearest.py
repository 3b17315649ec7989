"""Nearest-point search over a grid whose rings grow only where nothing is near.

Points are placed in cubes around the Earth's centre, so distances need no care at the poles or the
date line: a straight line through the sphere is shorter exactly when the way along the surface is.
Cubes of CELL_KM are combined into ever larger ones, LEVELS times.

1.  For each origin and group, the smallest cubes are sought in which the origin's cube or one around
    it holds a point. No point is further away than 2 * sqrt(3) of these cubes' sides.
2.  Two levels up, the neighbouring cubes reach four sides in every direction, so they hold the
    nearest point. Of the smallest cubes in them, those that start beyond the far corner of another
    are dropped.
3.  Only points of the cubes left are compared.

Steps 1 and 2 read one row for each occupied cube, whose number is bounded by the Earth's surface and
not by the number of points.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremap.functions.geo import great_circle_km, sphere_position
from caremap.session import ensure_checkpoint_dir

CELL_KM, LEVELS = 8.0, 12
AXES = ("x", "y", "z")
#: Keeps cubes that rounding puts a hair beyond another.
SLACK_KM = 1e-3


def _cells(df: DataFrame) -> DataFrame:
    """Adds the position x, y, z in kilometres and the cube cx, cy, cz."""
    place = dict(zip(AXES, sphere_position(F.col("longitude"), F.col("latitude"))))
    return df.withColumns(place).withColumns(
        {f"c{a}": F.floor(F.col(a) / CELL_KM).cast("int") for a in AXES})


def _around(level: Column) -> list[Column]:
    """The cubes of a level that touch an origin's cube or are it, one column per axis."""
    steps = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]
    near = F.array(*[F.struct(*[
        (F.call_function("shiftright", F.col(f"c{a}"), level) + F.lit(d)).alias(f"l{a}")
        for a, d in zip(AXES, step)]) for step in steps])
    return [F.inline(near)]


def _gap(far: bool) -> Column:
    """Distance from x, y, z to the nearest or farthest place of the cube px, py, pz."""
    def axis(a: str) -> Column:
        low = F.col(f"p{a}") * CELL_KM
        below, above = low - F.col(a), F.col(a) - (low + CELL_KM)
        if far:
            return F.greatest(F.abs(below), F.abs(above))
        return F.greatest(below, above, F.lit(0.0))
    return F.sqrt(reduce(Column.__add__, [F.pow(axis(a), F.lit(2)) for a in AXES]))


def nearest_points(origins: DataFrame, points: DataFrame) -> DataFrame:
    """For every origin and group its nearest point: origin, group, id, distance_km.

    ``origins`` holds a unique ``origin``, ``points`` a ``group`` and an ``id``, both longitude and
    latitude in degrees. Rows without either coordinate take no part. There is no largest distance.
    Equal distances go to the smallest id.
    """
    ensure_checkpoint_dir(points.sparkSession)
    located = "longitude is not null and latitude is not null"
    origins = _cells(origins.where(located).select("origin", "longitude", "latitude"))
    # Points at one place differ only by id. They are read twice below, so they are kept.
    places = _cells(points.where(located).groupBy("group", "longitude", "latitude")
                    .agg(F.min("id").alias("id"))).checkpoint(eager=True)

    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    occupied = places.select("group", "cx", "cy", "cz").distinct()
    raised = [F.call_function("shiftright", F.col(f"c{a}"), F.col("level")).alias(f"l{a}") for a in AXES]
    cubes = occupied.select("*", levels).select(
        "group", "level", *raised, *[F.col(f"c{a}").alias(f"p{a}") for a in AXES])

    where = ["level", "lx", "ly", "lz"]
    held = cubes.select("group", *where).distinct()
    found = (origins.select("origin", "cx", "cy", "cz", levels)
             .select("origin", "level", *_around(F.col("level")))
             .join(held, where).groupBy("origin", "group").agg(F.min("level").alias("level")))

    wide = found.withColumn("level", F.least(F.col("level") + 2, F.lit(LEVELS - 1)))
    sought = wide.join(origins, "origin").select(
        "origin", "group", "level", *AXES, *_around(F.col("level")))
    gaps = sought.join(cubes, ["group", *where]).select(
        "origin", "group", "px", "py", "pz", _gap(far=False).alias("near"), _gap(far=True).alias("far"))
    reach = gaps.groupBy("origin", "group").agg(F.min("far").alias("reach"))
    kept = gaps.join(reach, ["origin", "group"]).where(F.col("near") <= F.col("reach") + SLACK_KM)

    at = origins.select("origin", F.col("longitude").alias("lon_o"), F.col("latitude").alias("lat_o"))
    here = places.select("group", "id", "longitude", "latitude",
                         *[F.col(f"c{a}").alias(f"p{a}") for a in AXES])
    distance = great_circle_km(F.col("lon_o"), F.col("lat_o"), F.col("longitude"), F.col("latitude"))
    best = F.min(F.struct(distance.alias("distance_km"), "id")).alias("best")
    return (kept.select("origin", "group", "px", "py", "pz").join(at, "origin")
            .join(here, ["group", "px", "py", "pz"]).groupBy("origin", "group").agg(best)
            .select("origin", "group", "best.id", "best.distance_km"))
