"""A profile of every split and class that is kept up to date from newly delivered tiles alone.

Each run adds one file to the profile's folder.  It holds the numbers of the
tiles that were read and, per split and class, their point count and two
sketches, of heights and of flight lines.  Sketches of several runs are merged
into one as if all points had been read at once.  A file appears as a whole or
not at all, so a run that broke off is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.plan import lookup
from canopy.functions.points import height
from canopy.session import scratch_path
from canopy.sources import files as files_source
from canopy.sources import tables

# Ranks are off by about 0.25 % of the points, distinct counts by about 1 %.
HEIGHT_SKETCH = 2000
LINE_SKETCH = 14
SCHEMA = "tile_id bigint, split string, label int, points bigint, heights binary, lines binary"


def add_new_tiles(points: DataFrame, tiles: DataFrame, store: str) -> int:
    """Read the points of those ``tiles`` (``tile_id``, ``split``) that the profile at ``store`` lacks.

    Returns the number of new tiles; without any, nothing is written.
    """
    spark = points.sparkSession
    # Before the first run there is no folder; an empty file list would be an error.
    known = stored(spark, store).where("tile_id is not null").select("tile_id")
    new = lookup(tiles.select("tile_id", "split").distinct().join(known, "tile_id", "left_anti"))
    count, first, last = new.agg(F.count_distinct("tile_id"), F.min("tile_id"), F.max("tile_id")).first()
    if not count:
        return 0
    # The range reaches the scan, which then skips stretches without new tiles.
    rows = points.where(F.col("tile_id").between(first, last)).join(new, "tile_id")
    z = height()
    sketches = rows.groupBy("split", F.col("Classification").alias("label")).agg(
        F.count(F.lit(1)).alias("points"),
        F.kll_sketch_agg_double(F.when(~F.isnan(z), z), HEIGHT_SKETCH).alias("heights"),
        F.hll_sketch_agg("PointSourceId", LINE_SKETCH).alias("lines"),
    )
    read = new.select("tile_id").distinct()
    # One file, since only a single file appears at once.
    sketches.unionByName(read, allowMissingColumns=True).coalesce(1).write.mode("append").parquet(store)
    return count


def stored(spark: SparkSession, store: str) -> DataFrame:
    """Everything that earlier runs wrote; no rows before the first run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store)
    exists = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    return spark.read.schema(SCHEMA).parquet(store) if exists else spark.createDataFrame([], SCHEMA)


def read_profile(spark: SparkSession, store: str) -> DataFrame:
    """Points, median and 99th percentile of height, and distinct flight lines per split and class."""
    merged = stored(spark, store).where("split is not null").groupBy("split", "label").agg(
        F.sum("points").alias("points"),
        F.kll_merge_agg_double("heights", HEIGHT_SKETCH).alias("heights"),
        F.hll_union_agg("lines").alias("lines"),
    )
    measured = F.kll_sketch_get_n_double("heights") > 0
    return merged.select(
        "split",
        "label",
        "points",
        F.when(measured, F.kll_sketch_get_quantile_double("heights", F.lit(0.5))).alias("median_z"),
        F.when(measured, F.kll_sketch_get_quantile_double("heights", F.lit(0.99))).alias("p99_z"),
        F.hll_sketch_estimate("lines").alias("lines"),
    )


def profile_new_tiles(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Bring the profile at ``store`` up to date with the file listing and return it; without ``store``, a new one."""
    store = store or scratch_path(spark, "tile-profile")
    tiles = files_source.split_tiles(files_source.data_files(tables.listing(spark, folder)))
    points = tables.points(spark, folder, ["tile_id", "xyz", "Classification", "PointSourceId"])
    add_new_tiles(points, tiles, store)
    return read_profile(spark, store)
