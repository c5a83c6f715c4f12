"""A point store laid out by location, from which an area is read without the rest.

Points are sorted along a curve that visits the squares of the ground in an
order that keeps neighbours together (the bits of x and y take turns), and cut
into files of about equal size.  A small table beside the store has the extent
of every file; a query opens only the files whose extent meets the area, and
within them the row groups that do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.area import axis
from canopy.functions.points import height
from canopy.session import scratch_path
from canopy.sources import tables

PLACE = ("place_x", "place_y")
BITS = 16


def _spread(value: Column) -> Column:
    """The lowest 16 bits of a number with a free bit before each."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        value = value.bitwiseOR(F.shiftleft(value, shift)).bitwiseAND(F.lit(mask))
    return value


def store_by_place(points: DataFrame, path: str, files: int | None = None) -> None:
    """Write all points with finite x and y, and all their columns, to a new store at ``path``.

    ``files`` defaults to the session's shuffle partitions.  Points at one and
    the same place can still be split between files.
    """
    spark = points.sparkSession
    located = points.withColumns({name: axis(i) for i, name in enumerate(PLACE)})
    located = located.where(" and ".join(f"{name} is not null" for name in PLACE))
    low_x, high_x, low_y, high_y = located.agg(*[f(name) for name in PLACE for f in (F.min, F.max)]).first()

    def square(name: str, low: float | None, high: float | None) -> Column:
        width = (high or 0.0) - (low or 0.0) or 1.0
        return _spread(F.floor((F.col(name) - (low or 0.0)) / width * ((1 << BITS) - 1)))

    place = square(PLACE[0], low_x, high_x).bitwiseOR(F.shiftleft(square(PLACE[1], low_y, high_y), 1))
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [place, F.xxhash64(*points.columns)]
    located.repartitionByRange(files, *order).sortWithinPartitions(place).write.parquet(f"{path}/points")
    stored = spark.read.schema(located.schema).parquet(f"{path}/points")
    extents = stored.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        *[f(name).alias(f"{word}_{name}") for name in PLACE for f, word in ((F.min, "min"), (F.max, "max"))]
    )
    extents.coalesce(1).write.parquet(f"{path}/extents")


def read_area(spark: SparkSession, path: str, x0: float, y0: float, x1: float, y1: float) -> DataFrame:
    """Stored points with x0 <= x < x1 and y0 <= y < y1; files that lie elsewhere stay closed."""
    if not (x0 < x1 and y0 < y1):
        raise ValueError(f"an area needs x0 < x1 and y0 < y1, got {x0}, {y0}, {x1}, {y1}")
    x, y = PLACE
    meets = (F.col(f"max_{x}") >= x0) & (F.col(f"min_{x}") < x1) & (F.col(f"max_{y}") >= y0) & (F.col(f"min_{y}") < y1)
    # File names only, and only those of the area.
    names = [r["file"] for r in spark.read.parquet(f"{path}/extents").where(meets).select("file").collect()]
    inside = (F.col(x) >= x0) & (F.col(x) < x1) & (F.col(y) >= y0) & (F.col(y) < y1)
    if not names:
        return spark.read.parquet(f"{path}/points").where(F.lit(False))
    return spark.read.parquet(*[f"{path}/points/{name}" for name in names]).where(inside)


def points_in_area(
    spark: SparkSession,
    folder: str,
    x0: float = 600_000,
    y0: float = 6_800_000,
    x1: float = 700_000,
    y1: float = 6_900_000,
    store: str | None = None,
) -> DataFrame:
    """Points of an area, from the store at ``store`` or else from one made for this call."""
    if store is None:
        store = scratch_path(spark, "points-by-place")
        store_by_place(tables.points(spark, folder), store)
    area = read_area(spark, store, x0, y0, x1, y1)
    return area.select(
        "tile_id", "GpsTime", F.col(PLACE[0]).alias("x"), F.col(PLACE[1]).alias("y"), height().alias("z"), "Classification"
    )


POINTS_IN_AREA_SQL = """
select tile_id, GpsTime, xyz[1] as x, xyz[2] as y, xyz[3] as z, Classification
from lidar_points where xyz[1] >= 600000 and xyz[1] < 700000 and xyz[2] >= 6800000 and xyz[2] < 6900000
"""
