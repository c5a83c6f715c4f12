"""The file listing of the point store: data files, split folders, file samples.

The sampling unit of the training job is the data file: per split folder,
the first fraction of files in binary path order.  Points are tied to files
through ``tile_id``; a point belongs to every split that holds a data file of
its tile.  Everything here is a DataFrame over the listing, which has one row
per file, so nothing is listed or sorted on the driver.
"""

from __future__ import annotations

import math
import os
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from canopy.functions.plan import lookup, running_total
from canopy.functions.times import on_utc_clock
from canopy.sources import tables

SPLITS = ("train", "val", "test")
DATA_SUFFIX = ".parquet"
# URI scheme and host, e.g. "file:" or "s3a://bucket".
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?"


def check_fraction(fraction: float) -> float:
    """Return ``fraction`` as a float, raising ``ValueError`` unless 0 < f <= 1."""
    f = float(fraction)
    if math.isnan(f) or not (0.0 < f <= 1.0):
        raise ValueError(f"sample fraction must satisfy 0 < f <= 1, got {fraction!r}")
    return f


def split_of(path: str = "path"):
    """Name of the folder that directly holds a file."""
    return F.element_at(F.split(F.col(path), "/"), -2)


def data_files(listing: DataFrame) -> DataFrame:
    """Listing rows that are data files: name ends in '.parquet' (case-sensitive), folder is a split.

    Columns: path, split, tile_id, length.
    """
    return (
        listing.where(F.col("path").endswith(DATA_SUFFIX))
        .withColumn("split", split_of())
        .where(F.col("split").isin(*SPLITS))
        .select("path", "split", "tile_id", "length")
    )


def ranked_files(listing: DataFrame) -> DataFrame:
    """Data files with ``rank`` (1-based, binary path order within the split) and ``n_files``."""
    files = data_files(listing)
    ranked = running_total(files, [F.col("path")], group=["split"], out="rank")
    counts = files.groupBy("split").agg(F.count(F.lit(1)).cast("int").alias("n_files"))
    # At most three rows, one per split folder.
    return ranked.withColumn("rank", F.col("rank").cast("int")).join(F.broadcast(counts), "split")


def sample_size(n_files: Column, fraction: float) -> Column:
    """Files that a file sample keeps of a split with ``n_files``."""
    return F.greatest(F.lit(1), F.floor(n_files * F.lit(check_fraction(fraction))).cast("int"))


def sampled_files(listing: DataFrame, fraction: float) -> DataFrame:
    """Data files kept by a file sample: rank <= k with k = max(1, floor(n_files * f)) per split."""
    k = sample_size(F.col("n_files"), fraction)
    return ranked_files(listing).withColumn("k", k).where(F.col("rank") <= F.col("k"))


def split_tiles(files: DataFrame) -> DataFrame:
    """Distinct (tile_id, split) pairs of data files, for tagging points with their split."""
    return files.where(F.col("tile_id").isNotNull()).select("tile_id", "split").distinct()


def points_in_splits(points: DataFrame, files: DataFrame, how: str = "inner") -> DataFrame:
    """Points tagged with the split of their tile's data file(s).

    The (tile, split) table has one row per data file at most, so it is
    written once and broadcast while it is small; a point table with one hot
    tile then needs no shuffle at all.  A larger one is shuffled, and adaptive
    execution splits the hot tile's partition.
    """
    return points.join(lookup(split_tiles(files)), "tile_id", how)


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Data files of each split folder with size, rank by path and file count of the split."""
    ranked = ranked_files(tables.listing(spark, folder))
    return ranked.select("path", "split", "tile_id", "length", "rank", "n_files")


def file_sample(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    """Files chosen per split by the file-level sample at ``fraction``."""
    kept = sampled_files(tables.listing(spark, folder), fraction)
    return kept.select("split", "path", "tile_id", "rank", "k")


FILE_MANIFEST_SQL = """
with files as (
  select path, split_part(path, '/', -2) as split, tile_id, length
  from tile_files
  where path like '%.parquet' and split_part(path, '/', -2) in ('train', 'val', 'test')
)
select path, split, tile_id, length,
       cast(row_number() over (partition by split order by path) as integer) as rank,
       cast(count(*) over (partition by split) as integer) as n_files
from files
"""

FILE_SAMPLE_SQL = """
with files as (
  select path, split_part(path, '/', -2) as split, tile_id
  from tile_files
  where path like '%.parquet' and split_part(path, '/', -2) in ('train', 'val', 'test')
), ranked as (
  select split, path, tile_id,
         cast(row_number() over (partition by split order by path) as integer) as rank,
         cast(greatest(1, floor(count(*) over (partition by split) * 0.1::double)) as integer) as k
  from files
)
select split, path, tile_id, rank, k from ranked where rank <= k
"""


def list_folder(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Listing of every file under ``root`` (recursively) in the shape of the listing table.

    Spark's ``binaryFile`` source lists the files; the content column is never
    selected, so no file is read.  ``tile_id`` is null: with a real folder the
    file itself is the sampling unit.
    """
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .load(root)
    )
    return listed.select(
        F.xxhash64("path").alias("file_id"),
        F.lit(None).cast("bigint").alias("tile_id"),
        "path",
        "length",
        on_utc_clock(F.col("modificationTime")).alias("modified_at"),
    )


def folder_sample(spark: SparkSession, root: str, fraction: float) -> list[Row]:
    """Per split folder under ``root``: ``split``, ``n_files``, ``k`` chosen files and the ``last`` chosen path.

    The sample is the first files in path order, so the last path stands for
    all of them and at most three rows reach the driver.
    """
    f = check_fraction(fraction)
    files = data_files(list_folder(spark, root, "*" + DATA_SUFFIX))
    # Files in folders further down belong to no split.
    name = F.element_at(F.split("path", "/"), -1)
    direct = files.where(F.regexp_replace("path", _SCHEME, "") == F.concat_ws("/", F.lit(_bare(root)), "split", name))
    ranked = running_total(direct, [F.col("path")], group=["split"], out="rank")
    counts = direct.groupBy("split").agg(F.count(F.lit(1)).alias("n_files"))
    k = F.greatest(F.lit(1), F.floor(F.col("n_files") * F.lit(f)))
    return ranked.join(counts, "split").withColumn("k", k).where(F.col("rank") == F.col("k")).select(
        "split", "n_files", "k", F.col("path").alias("last")
    ).collect()


def _bare(uri: str) -> str:
    """An absolute path without scheme and host."""
    path = re.sub(_SCHEME, "", uri.rstrip("/"))
    return path if path.startswith("/") else os.path.abspath(path)


def read_sample(
    spark: SparkSession, root: str, fraction: float, columns: list[str] | None = None, chosen: list[Row] | None = None
) -> DataFrame:
    """Rows of the files chosen by the file sample of the folders under ``root``, with their ``split``.

    Only chosen files are opened: the filter on the file path is applied to the
    listing before the scan, and the columns come from a chosen file.  Pass
    ``chosen`` when ``folder_sample`` has been called already.  Raises
    ``ValueError`` when no split folder holds a data file.
    """
    chosen = folder_sample(spark, root, fraction) if chosen is None else chosen
    if not chosen:
        raise ValueError(f"no data files in train, val or test folders under {root}")
    schema = spark.read.parquet(chosen[0]["last"]).schema
    parts = []
    for row in chosen:
        folder = row["last"].rsplit("/", 1)[0]
        rows = spark.read.schema(schema).option("pathGlobFilter", "*" + DATA_SUFFIX).parquet(folder)
        # Within one folder the order of names is that of paths.
        kept = rows.where(F.col("_metadata.file_name") <= row["last"].rsplit("/", 1)[1])
        parts.append(kept.select(*(columns or rows.columns), F.lit(row["split"]).alias("split")))
    return reduce(DataFrame.unionByName, parts)
