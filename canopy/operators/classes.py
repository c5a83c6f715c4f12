"""Class-level summaries: class shares per split and sample, feature profiles, histograms.

Shares are computed from one grouped aggregate per query; the per-split
totals are a window over that aggregate, which has at most one row per class
(or bin) and split, never a window over raw points.  Per-tile ground levels are one row per tile and
are joined back to points from a copy written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.plan import lookup
from canopy.functions.points import FEATURE_INPUTS, TRAINING_COLUMNS, height, ndvi, prepared_columns
from canopy.operators.points import valid
from canopy.sources import files as files_source
from canopy.sources import tables


def _ratio(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).otherwise(F.lit(0.0))


def class_share(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    """Share of each class in a file sample against its share in the whole split."""
    listing = tables.listing(spark, folder)
    kept = files_source.sampled_files(listing, fraction).select("tile_id", "split", F.lit(1).alias("_kept"))
    tiles = (
        files_source.split_tiles(files_source.data_files(listing))
        .join(kept.distinct(), ["tile_id", "split"], "left")
        .select("tile_id", "split", F.coalesce("_kept", F.lit(0)).alias("_kept"))
    )
    pts = tables.points(spark, folder, ["tile_id", "Classification"])
    per_class = (
        pts.join(lookup(tiles), "tile_id")
        .groupBy("split", F.col("Classification").alias("label"))
        .agg(F.sum("_kept").alias("sample_rows"), F.count(F.lit(1)).alias("all_rows"))
    )
    in_split = Window.partitionBy("split")
    totals = per_class.withColumn("_sampled", F.sum("sample_rows").over(in_split)).withColumn(
        "_all", F.sum("all_rows").over(in_split)
    )
    names = tables.class_codes(spark, folder).select(F.col("code").alias("label"), "name")
    return (
        totals.join(names, "label", "left")
        .select(
            "split",
            "label",
            "name",
            F.col("sample_rows").cast("long").alias("sample_rows"),
            "all_rows",
            _ratio("sample_rows", "_sampled").alias("sample_share"),
            _ratio("all_rows", "_all").alias("all_share"),
        )
    )


def class_family_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of points per class family in each split; unknown codes form family 'unknown'."""
    files = files_source.data_files(tables.listing(spark, folder))
    pts = tables.points(spark, folder, ["tile_id", "Classification"])
    per_code = (
        files_source.points_in_splits(pts, files)
        .groupBy("split", "Classification")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    families = tables.class_codes(spark, folder).select(F.col("code").alias("Classification"), "family")
    per_family = (
        per_code.join(families, "Classification", "left")
        .withColumn("family", F.coalesce("family", F.lit("unknown")))
        .groupBy("split", "family")
        .agg(F.sum("_n").alias("rows"))
    )
    totals = per_family.withColumn("_all", F.sum("rows").over(Window.partitionBy("split")))
    return totals.select("split", "family", "rows", _ratio("rows", "_all").alias("share"))


def with_height_above_ground(valid_points: DataFrame) -> DataFrame:
    """Add ``hag``: z_raw minus the lowest valid z_raw of the same tile.

    The per-tile minimum is one row per tile and is written once before the
    join, so the points are read twice in all.
    """
    ground = valid_points.groupBy("tile_id").agg(F.min("z_raw").alias("_ground"))
    return valid_points.join(lookup(ground), "tile_id").withColumn(
        "hag", F.col("z_raw") - F.col("_ground")
    )


def _valid_with_tiles(pts: DataFrame) -> DataFrame:
    return valid(pts.select("tile_id", *prepared_columns()))


def class_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean height above ground, intensity, vegetation index and infrared per class label."""
    pts = tables.points(spark, folder, ["tile_id", *TRAINING_COLUMNS])
    profiled = with_height_above_ground(_valid_with_tiles(pts))
    per_label = profiled.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("hag").alias("mean_hag"),
        F.avg("Intensity").alias("mean_intensity"),
        F.avg("ndvi").alias("mean_ndvi"),
        F.avg("Infrared").alias("mean_infrared"),
    )
    names = tables.class_codes(spark, folder).select(F.col("code").alias("label"), "name")
    return per_label.join(names, "label", "left").select(
        "label", "name", "n", "mean_hag", "mean_intensity", "mean_ndvi", "mean_infrared"
    )


def height_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate height quartiles and 99th percentile per class (Greenwald-Khanna sketch).

    ``percentile_approx`` returns actual heights whose rank error is at most
    n / accuracy, and merges per-task sketches, so a large class is never
    gathered in one place.
    """
    pts = tables.points(spark, folder, ["xyz", "Classification"])
    z = pts.select(F.col("Classification").alias("label"), height().alias("z")).where(
        F.col("z").isNotNull() & ~F.isnan("z")
    )
    q = z.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("z", [0.25, 0.5, 0.75, 0.99], accuracy).alias("_q"),
    )
    return q.select("label", "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(["p25", "p50", "p75", "p99"])])


def ndvi_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of the vegetation index per class: ten equal bins over [-1, 1]."""
    pts = tables.points(spark, folder, ["Classification", "Red", "Infrared"])
    raw_bin = F.floor((ndvi() + 1) * 5).cast("int")
    binned = pts.select(
        F.col("Classification").alias("label"), F.least(raw_bin, F.lit(9)).alias("bin")
    )
    counts = binned.groupBy("label", "bin").agg(F.count(F.lit(1)).alias("points"))
    totals = counts.withColumn("_all", F.sum("points").over(Window.partitionBy("label")))
    return totals.select("label", "bin", "points", _ratio("points", "_all").alias("share"))


def split_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample standard deviation of each model input per split."""
    files = files_source.data_files(tables.listing(spark, folder))
    pts = tables.points(spark, folder, ["tile_id", *TRAINING_COLUMNS])
    rows = valid(files_source.points_in_splits(pts, files).select("split", *prepared_columns()))
    aggs = []
    for name in FEATURE_INPUTS:
        c = F.col(name).cast("double")
        aggs += [F.count(c).alias(f"n_{name}"), F.avg(c).alias(f"mean_{name}"), F.stddev_samp(c).alias(f"sd_{name}")]
    wide = rows.groupBy("split").agg(*aggs)
    stacked = ", ".join(f"'{n}', `n_{n}`, `mean_{n}`, `sd_{n}`" for n in FEATURE_INPUTS)
    return wide.selectExpr("split", f"stack({len(FEATURE_INPUTS)}, {stacked}) as (feature, n, mean, stddev)")


def accuracy_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy per split of a fixed height and vegetation-index rule on valid points.

    Prediction: 5 (high vegetation) when ndvi > 0.3, else 6 (building) when
    the point is more than 2.5 m above the lowest valid point of its tile,
    else 2 (ground).
    """
    files = files_source.data_files(tables.listing(spark, folder))
    pts = tables.points(spark, folder, ["tile_id", *TRAINING_COLUMNS])
    rows = with_height_above_ground(_valid_with_tiles(pts))
    predicted = files_source.points_in_splits(rows, files).withColumn(
        "prediction",
        F.when(F.col("ndvi") > 0.3, F.lit(5)).when(F.col("hag") > 2.5, F.lit(6)).otherwise(F.lit(2)),
    )
    scored = predicted.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("prediction") == F.col("label")).cast("long")).alias("correct"),
    )
    return scored.select("split", "n", "correct", F.round(F.col("correct") / F.col("n"), 4).alias("accuracy"))


_Z = "cast(case when len(xyz) >= 3 then xyz[3] end as double)"
_NDVI = (
    "case when cast(Infrared as double) + cast(Red as double) <> 0 "
    "then (cast(Infrared as double) - cast(Red as double)) / (cast(Infrared as double) + cast(Red as double)) "
    "else 0.0 end"
)
_SPLIT_TILES = """
  select distinct tile_id, split_part(path, '/', -2) as split from tile_files
  where path like '%.parquet' and split_part(path, '/', -2) in ('train', 'val', 'test') and tile_id is not null
"""
_VALID = f"""
  select * from (
    select tile_id, {_Z} as z_raw, Intensity, Red, Green, Blue, Infrared, {_NDVI} as ndvi, Classification as label
    from lidar_points
  ) where z_raw is not null and not isnan(z_raw) and Intensity is not null and Red is not null
      and Green is not null and Blue is not null and Infrared is not null
"""

CLASS_SHARE_SQL = f"""
with files as (
  select tile_id, split_part(path, '/', -2) as split, path from tile_files
  where path like '%.parquet' and split_part(path, '/', -2) in ('train', 'val', 'test')
), ranked as (
  select *, row_number() over (partition by split order by path) as rank,
         greatest(1, floor(count(*) over (partition by split) * 0.1::double)) as k
  from files
), tiles as (
  select tile_id, split, max(case when rank <= k then 1 else 0 end) as kept
  from ranked where tile_id is not null group by tile_id, split
), per_class as (
  select t.split, p.Classification as label, sum(t.kept) as sample_rows, count(*) as all_rows
  from lidar_points p join tiles t on p.tile_id = t.tile_id group by t.split, p.Classification
)
select split, label, c.name, sample_rows::bigint as sample_rows, all_rows,
       coalesce(sample_rows / nullif(sum(sample_rows) over (partition by split), 0), 0.0) as sample_share,
       coalesce(all_rows / nullif(sum(all_rows) over (partition by split), 0), 0.0) as all_share
from per_class left join class_codes c on per_class.label = c.code
"""

CLASS_FAMILY_SHARE_SQL = f"""
with tiles as ({_SPLIT_TILES}),
per_family as (
  select t.split, coalesce(c.family, 'unknown') as family, count(*) as rows
  from lidar_points p join tiles t on p.tile_id = t.tile_id
  left join class_codes c on p.Classification = c.code
  group by all
)
select split, family, rows, rows / sum(rows) over (partition by split) as share from per_family
"""

CLASS_FEATURE_PROFILE_SQL = f"""
with v as ({_VALID}),
g as (select tile_id, min(z_raw) as ground from v group by tile_id)
select v.label, c.name, count(*) as n, avg(v.z_raw - g.ground) as mean_hag, avg(v.Intensity) as mean_intensity,
       avg(v.ndvi) as mean_ndvi, avg(v.Infrared) as mean_infrared
from v join g on v.tile_id = g.tile_id left join class_codes c on v.label = c.code
group by v.label, c.name
"""

NDVI_BY_CLASS_SQL = f"""
with b as (
  select Classification as label, least(cast(floor(({_NDVI} + 1) * 5) as integer), 9) as bin from lidar_points
), c as (select label, bin, count(*) as points from b group by label, bin)
select label, bin, points, points / sum(points) over (partition by label) as share from c
"""

SPLIT_DRIFT_SQL = f"""
with tiles as ({_SPLIT_TILES}),
v as (
  select t.split, z_raw, Intensity::double as Intensity, Red::double as Red, Green::double as Green,
         Blue::double as Blue, Infrared::double as Infrared, ndvi
  from ({_VALID}) p join tiles t on p.tile_id = t.tile_id
)
select split, feature, count(value) as n, avg(value) as mean, stddev_samp(value) as stddev
from (unpivot v on z_raw, Intensity, Red, Green, Blue, Infrared, ndvi into name feature value value)
group by split, feature
"""

ACCURACY_RULE_SQL = f"""
with v as ({_VALID}),
g as (select tile_id, min(z_raw) as ground from v group by tile_id),
tiles as ({_SPLIT_TILES}),
p as (
  select t.split, v.label,
         case when v.ndvi > 0.3 then 5 when v.z_raw - g.ground > 2.5 then 6 else 2 end as prediction
  from v join g on v.tile_id = g.tile_id join tiles t on v.tile_id = t.tile_id
)
select split, count(*) as n, sum(case when prediction = label then 1 else 0 end)::bigint as correct,
       round(sum(case when prediction = label then 1 else 0 end) / count(*), 4) as accuracy
from p group by split
"""
