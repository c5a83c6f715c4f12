"""Per-tile and per-flight-line summaries and the reconciliation of listing and points.

Tile sizes are heavy-tailed (one dense tile may hold a large share of all
points), so every per-tile figure is a grouped aggregate with map-side
partial aggregation: a hot tile is reduced inside each scan task before the
shuffle, and no task ever holds a tile's raw points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.plan import lookup, running_total
from canopy.functions.points import height
from canopy.sources import files as files_source
from canopy.sources import tables


def tile_point_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Points per tile, with the split and path of the tile's data file, and the share of all points."""
    # Written once: both the total and the rows below come from the copy.
    counts = lookup(tables.points(spark, folder, ["tile_id"]).groupBy("tile_id").agg(F.count(F.lit(1)).alias("_n")))
    files = files_source.data_files(tables.listing(spark, folder)).where(F.col("tile_id").isNotNull())
    joined = counts.join(files.select("tile_id", "split", "path"), "tile_id", "full")
    # One number, computed by a grouped aggregate and used as a literal.
    total = counts.agg(F.sum("_n")).first()[0] or 0
    points = F.coalesce(F.col("_n"), F.lit(0))
    return joined.select(
        "tile_id",
        "split",
        "path",
        points.alias("points"),
        (points / F.lit(total) if total > 0 else F.lit(0.0)).alias("share"),
    )


def tile_height_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Valid heights per tile: count, min, max, mean, and mean height of ground points (class 2)."""
    pts = tables.points(spark, folder, ["tile_id", "xyz", "Classification"])
    z = pts.select("tile_id", "Classification", height().alias("z")).where(
        F.col("z").isNotNull() & ~F.isnan("z")
    )
    return z.groupBy("tile_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("z").alias("min_z"),
        F.max("z").alias("max_z"),
        F.avg("z").alias("mean_z"),
        F.avg(F.when(F.col("Classification") == 2, F.col("z"))).alias("ground_z"),
    )


def flight_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Points and distinct tiles per flight line, ranked by points (ties by line id)."""
    pts = tables.points(spark, folder, ["PointSourceId", "tile_id"])
    # Two-step distinct count: (line, tile) pairs first, so the count of
    # points of a hot line is combined map-side like any other sum.
    pairs = pts.groupBy("PointSourceId", "tile_id").agg(F.count(F.lit(1)).alias("_n"))
    lines = pairs.groupBy("PointSourceId").agg(
        F.sum("_n").alias("points"), F.count("tile_id").alias("tiles")
    )
    ranked = running_total(lines, [F.col("points").desc(), F.col("PointSourceId").asc()], out="rank")
    return ranked.select("PointSourceId", "points", "tiles", F.col("rank").cast("int").alias("rank"))


def distinct_lines_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Exact points and an approximate count of distinct flight lines per tile (HyperLogLog++)."""
    pts = tables.points(spark, folder, ["tile_id", "PointSourceId"])
    return pts.groupBy("tile_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.approx_count_distinct("PointSourceId", rsd).alias("lines"),
    )


def tile_listing_check(spark: SparkSession, folder: str) -> DataFrame:
    """Findings of the listing against the points: stray files, empty files, tiles without points or file."""
    listing = tables.listing(spark, folder)
    files = files_source.data_files(listing)
    point_tiles = tables.points(spark, folder, ["tile_id"]).distinct()
    not_data = listing.where(~F.col("path").endswith(files_source.DATA_SUFFIX)).select(
        F.lit("not_data_file").alias("kind"), F.col("path").alias("item"), "tile_id"
    )
    zero = files.where(F.col("length") == 0).select(
        F.lit("zero_length").alias("kind"), F.col("path").alias("item"), "tile_id"
    )
    no_points = files.join(point_tiles, "tile_id", "left_anti").select(
        F.lit("no_points").alias("kind"), F.col("path").alias("item"), "tile_id"
    )
    unlisted = point_tiles.join(files.select("tile_id"), "tile_id", "left_anti").select(
        F.lit("unlisted_tile").alias("kind"), F.col("tile_id").cast("string").alias("item"), "tile_id"
    )
    return not_data.unionByName(zero).unionByName(no_points).unionByName(unlisted)


_DATA_FILES = """
  select path, split_part(path, '/', -2) as split, tile_id, length from tile_files
  where path like '%.parquet' and split_part(path, '/', -2) in ('train', 'val', 'test')
"""

TILE_POINT_COUNTS_SQL = f"""
with counts as (select tile_id, count(*) as n from lidar_points group by tile_id),
files as ({_DATA_FILES}),
total as (select sum(n) as t from counts)
select coalesce(c.tile_id, f.tile_id) as tile_id, f.split, f.path, coalesce(c.n, 0)::bigint as points,
       case when t > 0 then coalesce(c.n, 0) / t else 0.0 end as share
from counts c full join (select * from files where tile_id is not null) f on c.tile_id = f.tile_id, total
"""

TILE_HEIGHT_STATS_SQL = """
with z as (
  select tile_id, Classification, cast(xyz[3] as double) as z from lidar_points
  where len(xyz) >= 3 and xyz[3] is not null and not isnan(xyz[3])
)
select tile_id, count(*) as n, min(z) as min_z, max(z) as max_z, avg(z) as mean_z,
       avg(case when Classification = 2 then z end) as ground_z
from z group by tile_id
"""

FLIGHT_LINE_COUNTS_SQL = """
select PointSourceId, count(*) as points, count(distinct tile_id) as tiles,
       cast(row_number() over (order by count(*) desc, PointSourceId) as integer) as rank
from lidar_points group by PointSourceId
"""

TILE_LISTING_CHECK_SQL = f"""
with files as ({_DATA_FILES}),
point_tiles as (select distinct tile_id from lidar_points)
select 'not_data_file' as kind, path as item, tile_id from tile_files where not (path like '%.parquet')
union all
select 'zero_length', path, tile_id from files where length = 0
union all
select 'no_points', path, tile_id from files f
  where not exists (select 1 from point_tiles p where p.tile_id = f.tile_id)
union all
select 'unlisted_tile', cast(tile_id as varchar), tile_id from point_tiles p
  where not exists (select 1 from files f where f.tile_id = p.tile_id)
"""
