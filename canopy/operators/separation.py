"""Distance between tiles, to see how far held-out tiles lie from the training area.

The nearest of many rectangles is found with a tree of ground squares.  Every
square holds the joint extent of its tiles, and a search goes down the tree
level by level, all tiles at once: squares that lie further away than the
farthest point of another one are left behind.  A search keeps a handful of
squares per level, however the tiles are spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.area import axis
from canopy.functions.plan import lookup
from canopy.sources import files as files_source
from canopy.sources import tables

EDGES = ["min_x", "max_x", "min_y", "max_y"]
# The smallest squares are 2 ** (LEVELS * BITS) times shorter than the whole area.
LEVELS = 7
BITS = 2


def tile_extents(points: DataFrame) -> DataFrame:
    """Smallest and largest x and y of every tile, over its points with both."""
    located = points.select("tile_id", axis(0).alias("x"), axis(1).alias("y")).where("x is not null and y is not null")
    return located.groupBy("tile_id").agg(
        F.min("x").alias("min_x"), F.max("x").alias("max_x"), F.min("y").alias("min_y"), F.max("y").alias("max_y")
    )


def _length(x: Column, y: Column) -> Column:
    return F.sqrt(x * x + y * y)


def _gap(side: str) -> Column:
    """Gap of the extents ``a`` and ``b`` along one axis, 0 if they overlap there."""
    return F.greatest(
        F.lit(0.0), F.col(f"b.min_{side}") - F.col(f"a.max_{side}"), F.col(f"a.min_{side}") - F.col(f"b.max_{side}")
    )


def _most(side: str) -> Column:
    """Largest gap along one axis to anything that lies within ``b``."""
    return F.greatest(
        F.lit(0.0), F.col(f"b.max_{side}") - F.col(f"a.max_{side}"), F.col(f"a.min_{side}") - F.col(f"b.min_{side}")
    )


def nearest_extent(asking: DataFrame, targets: DataFrame) -> DataFrame:
    """For every tile in ``asking`` the nearest one in ``targets``, as ``nearest`` and ``distance_m``.

    Both have ``tile_id`` and its extent.  Ties go to the smallest ``tile_id``;
    without targets no rows are returned.
    """
    asking, targets = lookup(asking.select("tile_id", *EDGES)), lookup(targets.select("tile_id", *EDGES))
    low_x, high_x, low_y, high_y = targets.agg(
        F.min("min_x"), F.max("max_x"), F.min("min_y"), F.max("max_y")
    ).first()
    if low_x is None:
        return asking.select("tile_id", F.col("tile_id").alias("nearest"), F.lit(0.0).alias("distance_m")).where("false")
    squares = 1 << LEVELS * BITS
    # Halves are added, as a sum of large coordinates could pass the largest number.
    side = max(high_x / 2 - low_x / 2, high_y / 2 - low_y / 2) / squares * 2 or 1.0

    def place(axis_name: str, low: float) -> Column:
        middle = F.col(f"min_{axis_name}") / 2 + F.col(f"max_{axis_name}") / 2
        return F.least(F.floor((middle - low) / side), F.lit(squares - 1).cast("long"))

    # Tiles of equal extent are told apart only by their number, and the smallest one wins.
    leaves = targets.groupBy(*EDGES).agg(F.min("tile_id").alias("nearest")).withColumns(
        {"i": place("x", low_x), "j": place("y", low_y)}
    )
    levels = F.explode(F.sequence(F.lit(1), F.lit(LEVELS)))
    tree = lookup(
        leaves.withColumn("level", levels)
        .select("level", F.expr(f"shiftright(i, ({LEVELS} - level) * {BITS})").alias("i"),
                F.expr(f"shiftright(j, ({LEVELS} - level) * {BITS})").alias("j"), *EDGES)
        .groupBy("level", "i", "j")
        .agg(*[(F.min if e.startswith("min") else F.max)(e).alias(e) for e in EDGES])
    )
    found = asking.withColumns({"i": F.lit(0).cast("long"), "j": F.lit(0).cast("long")})
    inner = F.sequence(F.lit(0), F.lit((1 << BITS) - 1))
    closest = Window.partitionBy("tile_id")
    for level in range(1, LEVELS + 1):
        parts = found.withColumn("p", F.explode(inner)).withColumn("q", F.explode(inner))
        parts = parts.withColumns({"i": F.col("i") * (1 << BITS) + F.col("p"), "j": F.col("j") * (1 << BITS) + F.col("q")})
        near = parts.alias("a").join(tree.where(F.col("level") == level).alias("b"), ["i", "j"])
        found = (
            near.select("i", "j", "a.tile_id", *[f"a.{e}" for e in EDGES], _length(_gap("x"), _gap("y")).alias("least"),
                        _length(_most("x"), _most("y")).alias("most"))
            .withColumn("limit", F.min("most").over(closest))
            .where("least <= limit")
            .select("i", "j", "tile_id", *EDGES)
        )
    measured = found.alias("a").join(leaves.alias("b"), ["i", "j"]).select(
        "a.tile_id", F.struct(_length(_gap("x"), _gap("y")).alias("distance_m"), "b.nearest").alias("best")
    )
    return measured.groupBy("tile_id").agg(F.min("best").alias("best")).select("tile_id", "best.nearest", "best.distance_m")


def distance_to_training(held_out: DataFrame, training: DataFrame, extents: DataFrame) -> DataFrame:
    """``nearest_train_tile`` and ``distance_m`` of every tile of ``held_out`` that has an extent.

    ``held_out`` and ``training`` hold ``tile_id``; both results are null if no
    training tile has an extent.
    """
    asking = extents.join(held_out.select("tile_id").distinct(), "tile_id", "left_semi")
    targets = extents.join(training.select("tile_id").distinct(), "tile_id", "left_semi")
    found = nearest_extent(asking, targets)
    return asking.select("tile_id").join(found, "tile_id", "left").withColumnRenamed("nearest", "nearest_train_tile")


def split_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Distance from every val and test tile to the nearest train tile; close ones flatter held-out accuracy."""
    tiles = lookup(files_source.split_tiles(files_source.data_files(tables.listing(spark, folder))))
    extents = lookup(tile_extents(tables.points(spark, folder, ["tile_id", "xyz"])))
    held_out = tiles.where(F.col("split") != "train")
    found = distance_to_training(held_out, tiles.where(F.col("split") == "train"), extents)
    return held_out.join(found, "tile_id").select("split", "tile_id", "nearest_train_tile", "distance_m")


SPLIT_SEPARATION_SQL = """
with tiles as (
  select distinct tile_id, split_part(path, '/', -2) as split from tile_files
  where path like '%.parquet' and split_part(path, '/', -2) in ('train', 'val', 'test') and tile_id is not null
), extents as (
  select tile_id, min(xyz[1]) as x0, max(xyz[1]) as x1, min(xyz[2]) as y0, max(xyz[2]) as y1
  from lidar_points where isfinite(xyz[1]) and isfinite(xyz[2]) group by tile_id
), placed as (select * from tiles join extents using (tile_id)),
gaps as (
  select a.split, a.tile_id, b.tile_id as near, greatest(0, b.x0 - a.x1, a.x0 - b.x1) as dx, greatest(0, b.y0 - a.y1, a.y0 - b.y1) as dy
  from placed a left join (select * from placed where split = 'train') b on true where a.split <> 'train'
)
select split, tile_id, arg_min(near, (sqrt(dx * dx + dy * dy), near)) as nearest_train_tile, min(case when near is not null then sqrt(dx * dx + dy * dy) end) as distance_m
from gaps group by split, tile_id
"""
