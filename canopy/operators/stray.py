"""Stray points, such as birds and sensor noise, that have hardly any other point near them in space."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.area import axis, cell, neighbour
from canopy.functions.plan import lookup
from canopy.session import output_path
from canopy.sources import tables

RADIUS = 5.0
LEAST = 3
CUBE = ["i", "j", "k"]
BLOCK = ["block_x", "block_y", "block_z"]
# A block is 2 ** BLOCK_BITS cubes wide.
BLOCK_BITS = 3


def stray_positions(positions: DataFrame, radius: float = RADIUS, least: int = LEAST) -> DataFrame:
    """Positions ``x``, ``y``, ``z`` with fewer than ``least`` others within ``radius`` metres, and their ``neighbours``.

    Repeated ``positions`` count once; distances are rounded to whole millimetres.
    Space is cut into cubes so small that all positions of a cube are within
    reach of one another.  A cube with more than ``least`` positions therefore
    has no stray one.  Positions travel once, to blocks of 8 x 8 x 8 cubes.
    Those in other cubes look for neighbours in their own block first, and only
    the few that lack some ask the blocks next to them.  What is moved grows
    with the number of positions, however they are spread.
    """
    # The distance below which rounding ends at the radius or less.
    reach = (math.floor(radius * 1000) + 0.5) / 1000
    # Slightly shorter than reach / sqrt(3), so that the diagonal of a cube is below the reach.
    side = reach / 1.75
    cubes = {name: cell(F.col(c), side) for name, c in zip(CUBE, "xyz")}
    blocks = {name: F.shiftright(cube, BLOCK_BITS) for name, cube in zip(BLOCK, cubes.values())}
    laid = positions.select("x", "y", "z").repartition(*blocks.values()).withColumns(cubes | blocks).distinct()
    held = F.count(F.lit(1)).over(Window.partitionBy(*BLOCK, *CUBE))
    asking = laid.withColumn("held", held).where(F.col("held") <= least).drop("held")
    # Spark may take the positions for few enough to broadcast, which the whole table never is.
    others = laid.select(*BLOCK, *[F.col(c).alias(f"other_{c}") for c in "xyz"]).hint("merge")
    squares = [(F.col(c) - F.col(f"other_{c}")) * (F.col(c) - F.col(f"other_{c}")) for c in "xyz"]
    near = F.round(F.sqrt(squares[0] + squares[1] + squares[2]) * 1000) <= F.lit(radius * 1000)
    same = (F.col("x") == F.col("other_x")) & (F.col("y") == F.col("other_y")) & (F.col("z") == F.col("other_z"))
    # Every position meets itself here, so none is lost.
    inside = asking.join(others, BLOCK).groupBy(*BLOCK, *CUBE, "x", "y", "z").agg(F.count(F.when(near & ~same, 1)).alias("inside"))
    lacking = inside.where(F.col("inside") < least).withColumn("home", F.struct(*BLOCK))
    for name, cube in zip(BLOCK, CUBE):
        touched = [F.shiftright(neighbour(F.col(cube), F.lit(step)), BLOCK_BITS) for step in (-2, 0, 2)]
        lacking = lacking.withColumn(name, F.explode(F.array_distinct(F.array(*touched))))
    elsewhere = F.struct(*BLOCK) != F.col("home")
    asked = lacking.select("x", "y", "z", "inside", *BLOCK, elsewhere.alias("elsewhere"))
    at = [asked[name] == others[name] for name in BLOCK]
    counted = asked.join(others, [*at, F.col("elsewhere"), near], "left").groupBy("x", "y", "z").agg(
        (F.max("inside") + F.count("other_x")).cast("int").alias("neighbours")
    )
    return counted.where(F.col("neighbours") < least)


def stray_point_filter(
    spark: SparkSession, folder: str, radius: float = RADIUS, least: int = LEAST, out_dir: str | None = None
) -> DataFrame:
    """Stray points with their number of neighbours; all other rows are written as ``cleaned_points``.

    Tile borders and classes play no part, and a repeated row does not support
    itself.  Points without three finite coordinates are never stray and
    support no other point.
    """
    points = tables.points(spark, folder)
    place = {c: axis(i) for i, c in enumerate("xyz")}
    located = points.select("tile_id", "GpsTime", *[value.alias(c) for c, value in place.items()])
    located = located.where("x is not null and y is not null and z is not null")
    stray = lookup(stray_positions(located, radius, least))
    at = [value == stray[c] for c, value in place.items()]
    points.join(stray, at, "left_anti").write.mode("overwrite").parquet(output_path(spark, out_dir, "cleaned_points"))
    return located.join(stray, ["x", "y", "z"]).select("tile_id", "GpsTime", "x", "y", "z", "neighbours")


STRAY_POINT_FILTER_SQL = """
with points as (
  select tile_id, GpsTime, xyz[1] as x, xyz[2] as y, xyz[3] as z from lidar_points
  where isfinite(xyz[1]) and isfinite(xyz[2]) and isfinite(xyz[3])
), positions as (select distinct x, y, z, floor(x / 6)::bigint as i, floor(y / 6)::bigint as j from points),
steps as (select unnest([-1, 0, 1]) as s),
counts as (
  select a.x, a.y, a.z, count(*) - 1 as neighbours
  from positions a, steps s, steps t, positions b
  where b.i = a.i + s.s and b.j = a.j + t.s
    and round(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z)) * 1000) <= 5000
  group by a.x, a.y, a.z
)
select tile_id, GpsTime, x, y, z, neighbours::int as neighbours from points join counts using (x, y, z) where neighbours < 3
"""
