"""Loading the splits of a file sample and checking them before training.

A split's rows are the points of the tiles of its kept data files.  All
three splits are counted in one pass: points are tagged with their split by
a join with the small (tile, split) table and counted with one grouped aggregate,
instead of one scan and two counts per split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.plan import FIT_PARTITIONS, fixed_layout, lookup, null_safe_join, running_total
from canopy.functions.points import TRAINING_COLUMNS, inputs_valid, prepared_columns
from canopy.session import materialize, output_path
from canopy.sources import files as files_source
from canopy.sources import tables


class EmptySplitError(ValueError):
    """A split of the file sample holds no points."""


def sample_points(spark: SparkSession, folder: str, fraction: float, columns: list[str] | None = None) -> DataFrame:
    """Points of the kept files of every split, with a ``split`` column."""
    kept = files_source.sampled_files(tables.listing(spark, folder), fraction)
    pts = tables.points(spark, folder, ["tile_id", *(columns or TRAINING_COLUMNS)])
    return files_source.points_in_splits(pts, kept)


def split_counts(spark: SparkSession, folder: str, fraction: float = 1.0) -> DataFrame:
    """Points per split among the kept files of a file sample, in one pass."""
    rows = sample_points(spark, folder, fraction, columns=[])
    return rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


def sample_report(spark: SparkSession, folder: str, fraction: float) -> DataFrame:
    """Per split: data files, kept files, points loaded and whether the split is empty."""
    listing = tables.listing(spark, folder)
    ranked = files_source.sampled_files(listing, fraction)
    splits = spark.createDataFrame([(s,) for s in files_source.SPLITS], "split string")
    n_files = files_source.data_files(listing).groupBy("split").agg(F.count(F.lit(1)).cast("int").alias("n_files"))
    n_chosen = ranked.groupBy("split").agg(F.count(F.lit(1)).cast("int").alias("n_chosen"))
    rows = split_counts(spark, folder, fraction)
    report = (
        splits.join(F.broadcast(n_files), "split", "left")
        .join(F.broadcast(n_chosen), "split", "left")
        .join(F.broadcast(rows), "split", "left")
    )
    return report.select(
        "split",
        F.coalesce("n_files", F.lit(0)).alias("n_files"),
        F.coalesce("n_chosen", F.lit(0)).alias("n_chosen"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        (F.coalesce("rows", F.lit(0)) == 0).alias("empty"),
    )


def sample_validation(
    spark: SparkSession, folder: str, fraction: float = 0.1, report_dir: str | None = None, fail: bool = True
) -> DataFrame:
    """Check every split of a file sample before training.

    The report is computed once and written (to ``report_dir/sample_report``
    when given); afterwards, with ``fail`` set, an empty split raises
    ``EmptySplitError`` naming it.  The returned frame reads the written
    report, so its rows are the ones that were checked.
    """
    path = output_path(spark, report_dir, "sample_report")
    sample_report(spark, folder, fraction).coalesce(1).write.mode("overwrite").parquet(path)
    report = spark.read.parquet(path)
    if fail:
        empty = [r["split"] for r in report.where("empty").select("split").collect()]
        if empty:
            raise EmptySplitError(f"file sample at fraction {fraction} loads no points for split(s): {', '.join(empty)}")
    return report


def stratified_sample(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 62) -> DataFrame:
    """Valid points drawn so that every split keeps the share of each of its classes.

    Of the n points of a split and class, the first max(1, floor(n * fraction))
    by a seeded hash of the point are drawn, so the draw depends neither on how
    the table is stored nor on the cluster.  A large class is ranked in slices.
    """
    f = files_source.check_fraction(fraction)
    files = files_source.data_files(tables.listing(spark, folder))
    pts = tables.points(spark, folder, ["tile_id", "GpsTime", *TRAINING_COLUMNS])
    tagged = files_source.points_in_splits(pts, files)
    rows = tagged.select("split", *prepared_columns(), F.xxhash64(F.lit(seed), *pts.columns).alias("_draw"))
    rows = materialize(rows.where(inputs_valid()), "valid-points")
    group = ["split", "label"]
    content = [c for c in rows.columns if c not in (*group, "_draw")]
    ranked = running_total(rows, [F.col("_draw"), *map(F.col, content)], group=group)
    sizes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    kept = null_safe_join(ranked, lookup(sizes), group).where(
        F.col("position") <= F.greatest(F.lit(1), F.floor(F.col("_n") * F.lit(f)))
    )
    return kept.select(*group, *content)


def partition_profile(
    spark: SparkSession, folder: str, fraction: float = 0.1, partitions: int = FIT_PARTITIONS
) -> DataFrame:
    """Partitions of the loaded training split and rows per partition.

    ``num_partitions`` is the partition count of the loaded frame as the
    training job caches it (``partitions``, whatever the data), which
    is what a run record stores; the row figures come from one grouped count by
    partition id, so partitions with no rows show up only in
    ``empty_partitions``.
    """
    loaded = fixed_layout(sample_points(spark, folder, fraction, columns=["GpsTime"]), partitions)
    train = loaded.where(F.col("split") == "train")
    num_partitions = train.rdd.getNumPartitions()
    per_partition = train.groupBy(F.spark_partition_id().alias("_pid")).agg(F.count(F.lit(1)).alias("_rows"))
    summary = per_partition.agg(
        F.count(F.lit(1)).alias("_nonempty"),
        F.sum("_rows").alias("_rows_total"),
        F.min("_rows").alias("min_rows"),
        F.max("_rows").alias("max_rows"),
    )
    return summary.select(
        F.lit("train").alias("split"),
        F.lit(num_partitions).cast("long").alias("num_partitions"),
        F.coalesce("_rows_total", F.lit(0)).cast("long").alias("rows"),
        F.col("_nonempty").cast("long").alias("nonempty_partitions"),
        (F.lit(num_partitions) - F.col("_nonempty")).cast("long").alias("empty_partitions"),
        (F.coalesce("_rows_total", F.lit(0)) / F.lit(max(num_partitions, 1))).alias("mean_rows"),
        F.col("min_rows").cast("long").alias("min_rows"),
        F.col("max_rows").cast("long").alias("max_rows"),
    )


_KEPT = """
with files as (
  select tile_id, split_part(path, '/', -2) as split, path from tile_files
  where path like '%.parquet' and split_part(path, '/', -2) in ('train', 'val', 'test')
), ranked as (
  select *, row_number() over (partition by split order by path) as rank,
         greatest(1, floor(count(*) over (partition by split) * {f}::double)) as k,
         count(*) over (partition by split) as n_files
  from files
), kept as (select distinct tile_id, split from ranked where rank <= k and tile_id is not null)
"""

SPLIT_COUNTS_SQL = _KEPT.format(f=1.0) + """
select k.split, count(*) as rows from lidar_points p join kept k on p.tile_id = k.tile_id group by k.split
"""

SAMPLE_VALIDATION_SQL = _KEPT.format(f=0.1) + """
, counts as (select k.split, count(*) as rows from lidar_points p join kept k on p.tile_id = k.tile_id group by k.split)
select s.split,
       cast(coalesce((select count(*) from files f where f.split = s.split), 0) as integer) as n_files,
       cast(coalesce((select count(*) from ranked r where r.split = s.split and r.rank <= r.k), 0) as integer) as n_chosen,
       coalesce(c.rows, 0)::bigint as rows,
       coalesce(c.rows, 0) = 0 as empty
from (values ('train'), ('val'), ('test')) s(split) left join counts c on c.split = s.split
"""
