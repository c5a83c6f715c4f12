"""Buildings as groups of touching ground cells.

Cells are first grouped within square blocks, each of bounded size.  Only groups
that touch across the border of a block are then linked, so the search for
connected groups runs on far fewer rows than there are cells, and a building may
be as long as it likes.
"""

from __future__ import annotations

import itertools

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.area import cell, neighbour
from canopy.functions.links import components
from canopy.operators.surroundings import above_ground, ground_around, located_points
from canopy.session import materialize

BUILDING = 6
CELL = 1.0
# Blocks have sides of 2 ** BLOCK_BITS cells.
BLOCK_BITS = 7


def _grouped(block: pd.DataFrame) -> pd.DataFrame:
    """The cells of a block with the first cell, by x and then y, of their group of touching cells."""
    left = set(zip(block["x"].tolist(), block["y"].tolist()))
    first = {}
    for start in sorted(left):
        reached = [start] if start in left else []
        left.discard(start)
        while reached:
            x, y = reached.pop()
            first[x, y] = start
            near = {(x + i, y + j) for i, j in itertools.product((-1, 0, 1), repeat=2)} & left
            left -= near
            reached += near
    rows = [(x, y, *start) for (x, y), start in first.items()]
    return pd.DataFrame(rows, columns=["x", "y", "first_x", "first_y"])


def touching_cells(cells: DataFrame) -> DataFrame:
    """Distinct cells ``x``, ``y`` with ``first``, the first cell of all that sides or corners connect them to."""
    block = [F.shiftright(c, BLOCK_BITS).alias(f"block_{c}") for c in "xy"]
    parts = cells.select("x", "y").groupBy(*block).applyInPandas(_grouped, "x long, y long, first_x long, first_y long")
    parts = materialize(parts.select("x", "y", F.struct(F.col("first_x").alias("x"), F.col("first_y").alias("y")).alias("part")), "cell-parts")
    last = (1 << BLOCK_BITS) - 1
    within = [F.col(c).bitwiseAND(F.lit(last)) for c in "xy"]
    border = parts.where(within[0].isin(0, last) | within[1].isin(0, last))
    # Half of the eight directions reach every pair of neighbours once.
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in ((1, -1), (1, 0), (1, 1), (0, 1))])
    asking = border.withColumn("step", F.explode(steps)).select(
        neighbour(F.col("x"), F.col("step.i")).alias("x"), neighbour(F.col("y"), F.col("step.j")).alias("y"), F.col("part").alias("a")
    )
    links = asking.join(border.withColumnRenamed("part", "b"), ["x", "y"]).where("a <> b").select("a", "b").distinct()
    return parts.join(components(links), F.col("part") == F.col("node"), "left").select(
        "x", "y", F.coalesce("root", "part").alias("first")
    )


def buildings(spark: SparkSession, folder: str, side: float = CELL) -> DataFrame:
    """Every building with its ground area, points and height above the ground, across tile borders.

    Cells of ``side`` metres that hold a building point belong together when
    they share a side or a corner.  A building is named by its first cell.
    """
    points = located_points(spark, folder, ["Classification"])
    built = above_ground(points.where(F.col("Classification") == BUILDING), ground_around(points))
    cells = built.groupBy(cell(F.col("x"), side).alias("x"), cell(F.col("y"), side).alias("y")).agg(
        F.count(F.lit(1)).alias("points"), F.max("height").alias("height")
    )
    cells = materialize(cells, "building-cells")
    found = cells.join(touching_cells(cells), ["x", "y"]).groupBy("first").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("points").alias("points"), F.max("height").alias("height")
    )
    area = F.col("cells") * F.lit(float(side)) * F.lit(float(side))
    return found.select(
        F.col("first.x").alias("cell_x"), F.col("first.y").alias("cell_y"), "cells", area.alias("area_m2"), "points", "height"
    )
