"""What lies around a point: the ground below it.

Points are compared through ground cells, across tile borders.  Heights are
first counted per cell, so a dense cell is reduced inside each scan task, and
ranks are taken from running totals that cut a dense neighbourhood into slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.area import axis, cell, neighbour
from canopy.functions.plan import lookup, running_total
from canopy.session import materialize
from canopy.sources import tables

CELL = 10.0
# Heights are searched for the ground in layers of this many metres.
LAYER = 1.0
# The ground is the height at this part of a neighbourhood's points, counted from below.
GROUND_PART = 10


def _around(x: str, y: str) -> Column:
    """The cell itself and the eight around it, as an array of (x, y)."""
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    return F.transform(
        steps, lambda s: F.struct(neighbour(F.col(x), s["i"]).alias("to_x"), neighbour(F.col(y), s["j"]).alias("to_y"))
    )


def ground_heights(heights: DataFrame) -> DataFrame:
    """Ground height around every cell that holds points.

    ``heights`` has ``cell_x``, ``cell_y``, ``z`` and ``n`` points at that
    height.  The ground is the height at rank ceil(N / 10) of the N points in
    the cell and the eight around it.  The layer that holds this rank comes
    from counts per layer; only heights of that layer are then ranked.
    """
    layers = heights.withColumn("layer", F.floor(F.col("z") / LAYER))
    counts = layers.groupBy("cell_x", "cell_y", "layer").agg(F.sum("n").alias("n"))
    reached = (
        counts.select("layer", "n", F.inline(_around("cell_x", "cell_y")))
        .groupBy("to_x", "to_y", "layer")
        .agg(F.sum("n").alias("n"))
    )
    everything = Window.partitionBy("to_x", "to_y")
    below = everything.orderBy("layer")
    rank = F.floor((F.col("total") + GROUND_PART - 1) / GROUND_PART)
    wanted = (
        reached.withColumn("total", F.sum("n").over(everything))
        .withColumn("so_far", F.sum("n").over(below))
        .where((F.col("so_far") >= rank) & (F.col("so_far") - F.col("n") < rank))
        .select(F.col("to_x").alias("x"), F.col("to_y").alias("y"), "layer", (rank - F.col("so_far") + F.col("n")).alias("rank"))
        # Empty cells beside occupied ones have no point to answer for.
        .join(counts.select(F.col("cell_x").alias("x"), F.col("cell_y").alias("y")).distinct(), ["x", "y"], "left_semi")
    )
    asked = wanted.select("x", "y", "layer", "rank", F.inline(_around("x", "y")))
    near = layers.join(
        asked.withColumnsRenamed({"to_x": "cell_x", "to_y": "cell_y"}), ["cell_x", "cell_y", "layer"]
    ).select("x", "y", "rank", "z", "n")
    ranked = running_total(materialize(near, "ground-layers"), [F.col("z")], F.col("n"), ["x", "y"])
    return (
        ranked.where(F.col("position") >= F.col("rank"))
        .groupBy(F.col("x").alias("cell_x"), F.col("y").alias("cell_y"))
        .agg(F.min("z").alias("ground"))
    )


def located_points(spark: SparkSession, folder: str, columns: list[str] = ()) -> DataFrame:
    """Points with three finite coordinates ``x``, ``y`` and ``z``, and other ``columns`` of the table."""
    points = tables.points(spark, folder, ["xyz", *columns])
    return points.select(*columns, *[axis(i).alias(c) for i, c in enumerate("xyz")]).where(
        "x is not null and y is not null and z is not null"
    )


def ground_around(points: DataFrame, side: float = CELL) -> DataFrame:
    """``ground`` around each ground cell ``cell_x``, ``cell_y`` of ``side`` metres that holds one of the ``points``."""
    places = points.select(cell(F.col("x"), side).alias("cell_x"), cell(F.col("y"), side).alias("cell_y"), "z")
    heights = places.groupBy("cell_x", "cell_y", "z").agg(F.count(F.lit(1)).alias("n"))
    return lookup(ground_heights(materialize(heights, "cell-heights")))


def above_ground(points: DataFrame, ground: DataFrame, side: float = CELL) -> DataFrame:
    """``points`` with the ``ground`` around them and their ``height`` above it."""
    placed = points.withColumns({"cell_x": cell(F.col("x"), side), "cell_y": cell(F.col("y"), side)})
    return placed.join(ground, ["cell_x", "cell_y"]).drop("cell_x", "cell_y").withColumn("height", F.col("z") - F.col("ground"))


def height_above_ground(spark: SparkSession, folder: str, side: float = CELL) -> DataFrame:
    """Height of every located point above the ground around it, which unlike elevation means the same everywhere.

    The surroundings are the ground cell of ``side`` metres that holds the
    point and the eight cells around it, whatever the tile or class.  Points
    without three finite coordinates are left out.
    """
    points = located_points(spark, folder, ["tile_id", "GpsTime"])
    return above_ground(points, ground_around(points, side), side).select("tile_id", "GpsTime", "z", "ground", "height")


HEIGHT_ABOVE_GROUND_SQL = """
with points as (
  select tile_id, GpsTime, xyz[3]::double as z, floor(xyz[1] / 10)::bigint as i, floor(xyz[2] / 10)::bigint as j
  from lidar_points where isfinite(xyz[1]) and isfinite(xyz[2]) and isfinite(xyz[3])
), cells as (select distinct i, j from points),
steps as (select unnest([-1, 0, 1]) as s),
around as (
  select c.i, c.j, list_sort(list(p.z)) as heights
  from cells c, steps a, steps b join points p on p.i = c.i + a.s and p.j = c.j + b.s
  group by c.i, c.j
), grounds as (select i, j, heights[(len(heights) + 9) // 10] as ground from around)
select tile_id, GpsTime, z, ground, z - ground as height from points join grounds using (i, j)
"""
