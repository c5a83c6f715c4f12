"""Per-point jobs: reading the model columns, features, validity and quality checks.

All are narrow projections and filters over the point table, plus single
grouped aggregations with map-side partial aggregation; none needs more than
one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.functions.plan import lookup, null_safe_join
from canopy.functions.points import (
    BANDS,
    DROP_REASONS,
    drop_reason,
    element,
    height,
    inputs_valid,
    ndvi as ndvi_column,
    prepared_columns,
)
from canopy.session import materialize, output_path
from canopy.sources import files as files_source
from canopy.sources import tables


def prepared(points: DataFrame) -> DataFrame:
    """Project raw points onto z_raw, Intensity, the four bands, ndvi and label; no row dropped."""
    return points.select(*prepared_columns())


def valid(prepared_points: DataFrame) -> DataFrame:
    """Prepared points whose seven model inputs are all present and numeric."""
    return prepared_points.where(inputs_valid())


def scan_points(spark: SparkSession, folder: str) -> DataFrame:
    """The seven model columns of every point, the coordinate array spread to x, y, z."""
    pts = tables.points(spark, folder, ["tile_id", "xyz", "Intensity", *BANDS, "Classification"])
    return pts.select(
        "tile_id",
        element("xyz", 0).alias("x"),
        element("xyz", 1).alias("y"),
        element("xyz", 2).alias("z"),
        "Intensity",
        *BANDS,
        "Classification",
    )


def z_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Height of each point from element 2 of its coordinates; short or null arrays give null."""
    pts = tables.points(spark, folder, ["tile_id", "GpsTime", "xyz"])
    return pts.select("tile_id", "GpsTime", height().alias("z"))


def ndvi(spark: SparkSession, folder: str) -> DataFrame:
    """Vegetation index of each point, 0.0 on a zero or null band sum."""
    pts = tables.points(spark, folder, ["tile_id", "GpsTime", "Red", "Infrared"])
    return pts.select("tile_id", "GpsTime", "Red", "Infrared", ndvi_column().alias("ndvi"))


def prepare_points(spark: SparkSession, folder: str) -> DataFrame:
    """Model inputs and label of every point."""
    pts = tables.points(spark, folder, ["xyz", "Intensity", *BANDS, "Classification"])
    return prepared(pts)


def skip_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared points kept by feature assembly: all inputs non-null and not NaN."""
    return valid(prepare_points(spark, folder))


def invalid_row_report(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rows the feature assembly drops, per split and first failing reason, with their share.

    Dropped rows are also written, with their split and reason, to a
    quarantine table (``quarantine_dir/invalid_points`` or a scratch folder).
    Splits and reasons are fixed short lists, so the counts are plain
    conditional counts observed on the quarantine write itself: the point
    table is scanned once for both.
    """
    pts = tables.points(spark, folder)
    files = files_source.data_files(tables.listing(spark, folder))
    tagged = (
        files_source.points_in_splits(pts, files, how="left")
        .withColumn("split", F.coalesce(F.col("split"), F.lit("none")))
        .withColumn("reason", drop_reason())
    )
    splits = [*files_source.SPLITS, "none"]
    counts = []
    for s in splits:
        in_split = F.col("split") == s
        counts.append(F.count(F.when(in_split, F.lit(1))).alias(f"{s}__all"))
        counts += [F.count(F.when(in_split & (F.col("reason") == r), F.lit(1))).alias(f"{s}__{r}") for r in DROP_REASONS]
    observed = Observation("invalid_row_report")
    dropped = tagged.observe(observed, *counts).where(F.col("reason").isNotNull())
    dropped.write.mode("overwrite").partitionBy("split").parquet(
        output_path(spark, quarantine_dir, "invalid_points")
    )
    n = observed.get
    rows = [
        (s, r, int(n[f"{s}__{r}"]), n[f"{s}__{r}"] / n[f"{s}__all"])
        for s in splits for r in DROP_REASONS if n[f"{s}__{r}"] > 0
    ]
    return spark.createDataFrame(rows, "split string, reason string, rows bigint, share double")


VALIDATION_RULES = ["xyz_null", "xyz_length", "z_nan", "return_order", "unknown_class", "scan_angle", "band_null"]


def _rule_columns(known_class: str) -> dict:
    z = height()
    band_null = F.col("Intensity").isNull()
    for band in BANDS:
        band_null = band_null | F.col(band).isNull()
    return {
        "xyz_null": F.col("xyz").isNull(),
        "xyz_length": F.coalesce(F.size("xyz") != 3, F.lit(False)) & F.col("xyz").isNotNull(),
        "z_nan": F.coalesce(F.isnan(z), F.lit(False)),
        "return_order": (F.col("ReturnNumber") > F.col("NumberOfReturns")) | (F.col("ReturnNumber") < 1),
        "unknown_class": F.col(known_class).isNull(),
        "scan_angle": (F.col("ScanAngleRank") < -90) | (F.col("ScanAngleRank") > 90),
        "band_null": band_null,
    }


def point_validation(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Counts of points breaking each validation rule (a row may break several).

    Rows that break any rule are written with the array of rule names to a
    quarantine table (``quarantine_dir/point_rule_failures`` or scratch).
    """
    pts = tables.points(spark, folder)
    codes = tables.class_codes(spark, folder).select(F.col("code").alias("Classification"), F.lit(True).alias("_known"))
    checked = pts.join(codes, "Classification", "left")
    rules = _rule_columns("_known")
    flagged = checked.select(
        *pts.columns, *[F.coalesce(cond, F.lit(False)).alias(f"_r_{name}") for name, cond in rules.items()]
    )
    failing = F.filter(
        F.array(*[F.when(F.col(f"_r_{n}"), F.lit(n)) for n in VALIDATION_RULES]), lambda x: x.isNotNull()
    )
    # The rule counts are observed on the quarantine write, so the point
    # table is scanned once for both.
    observed = Observation("point_validation")
    counted = flagged.observe(
        observed,
        F.count(F.lit(1)).alias("_all"),
        *[F.count(F.when(F.col(f"_r_{n}"), F.lit(1))).alias(n) for n in VALIDATION_RULES],
    )
    quarantined = counted.withColumn("rules", failing).where(F.size("rules") > 0)
    quarantined.select(*pts.columns, "rules").write.mode("overwrite").parquet(
        output_path(spark, quarantine_dir, "point_rule_failures")
    )
    n = observed.get
    rows = [(rule, int(n[rule]), n[rule] / n["_all"] if n["_all"] else 0.0) for rule in VALIDATION_RULES]
    return spark.createDataFrame(rows, "rule string, rows bigint, share double")


def _as_grouped(field: T.StructField) -> Column:
    """A column as grouping compares it: every NaN one value and -0.0 equal to 0.0 (also inside arrays)."""
    def same_zero_and_nan(c: Column) -> Column:
        return F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)

    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return same_zero_and_nan(c)
    if isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, (T.DoubleType, T.FloatType)):
        return F.transform(c, same_zero_and_nan)
    return c


def duplicate_points(spark: SparkSession, folder: str) -> DataFrame:
    """Tiles with points delivered more than once (equal in every column), with the extra copies.

    Equal means what grouping by every column means: null equals null, NaN
    equals NaN, arrays are compared element by element.  Grouping whole rows
    would shuffle the whole point table, so the job shuffles a 64-bit hash of
    each row instead: rows are counted per (tile, hash), a hash seen once in
    a tile is one distinct row, and only rows whose hash repeats in their tile
    (true copies, plus the rare hash collision) are grouped by every column
    to count their distinct rows exactly.  The (tile, hash) key spreads a hot
    tile over all reducers, and every step aggregates map-side.  The counts
    per hash are written once, so the point table is read twice in all.
    """
    pts = tables.points(spark, folder)
    row_hash = F.xxhash64(*[_as_grouped(f) for f in pts.schema.fields])
    per_hash = materialize(
        pts.select("tile_id", row_hash.alias("_h")).groupBy("tile_id", "_h").agg(F.count(F.lit(1)).alias("_n")), "hashes"
    )
    per_tile = per_hash.groupBy("tile_id").agg(
        F.sum("_n").alias("rows"), F.count(F.when(F.col("_n") == 1, F.lit(1))).alias("_single")
    )
    repeated = per_hash.where(F.col("_n") > 1).select("tile_id", "_h")
    candidates = null_safe_join(pts.withColumn("_h", row_hash), lookup(repeated), ["tile_id", "_h"], "left_semi")
    copies = candidates.drop("_h").groupBy(*pts.columns).agg(F.count(F.lit(1)).alias("_copies"))
    repeated_per_tile = copies.groupBy("tile_id").agg(F.count(F.lit(1)).alias("_repeated"))
    joined = null_safe_join(per_tile, repeated_per_tile, ["tile_id"])
    distinct_rows = F.col("_single") + F.col("_repeated")
    return joined.where(F.col("rows") > distinct_rows).select(
        "tile_id", "rows", distinct_rows.alias("distinct_rows"), (F.col("rows") - distinct_rows).alias("extra")
    )


# DuckDB statements of the same results, over views named like the tables.
_Z = "cast(case when len(xyz) >= 3 then xyz[3] end as double)"
_NDVI = (
    "case when cast(Infrared as double) + cast(Red as double) <> 0 "
    "then (cast(Infrared as double) - cast(Red as double)) / (cast(Infrared as double) + cast(Red as double)) "
    "else 0.0 end"
)
_PREPARED = f"""
select {_Z} as z_raw, Intensity, Red, Green, Blue, Infrared, {_NDVI} as ndvi, Classification as label
from lidar_points
"""

SCAN_POINTS_SQL = """
select tile_id,
       cast(case when len(xyz) >= 1 then xyz[1] end as double) as x,
       cast(case when len(xyz) >= 2 then xyz[2] end as double) as y,
       cast(case when len(xyz) >= 3 then xyz[3] end as double) as z,
       Intensity, Red, Green, Blue, Infrared, Classification
from lidar_points
"""

Z_EXTRACT_SQL = f"select tile_id, GpsTime, {_Z} as z from lidar_points"

NDVI_SQL = f"select tile_id, GpsTime, Red, Infrared, {_NDVI} as ndvi from lidar_points"

PREPARE_POINTS_SQL = _PREPARED

SKIP_INVALID_ROWS_SQL = f"""
select * from ({_PREPARED}) p
where z_raw is not null and not isnan(z_raw) and ndvi is not null and not isnan(ndvi)
  and Intensity is not null and Red is not null and Green is not null
  and Blue is not null and Infrared is not null
"""

INVALID_ROW_REPORT_SQL = f"""
with split_tiles as (
  select distinct tile_id, split_part(path, '/', -2) as split from tile_files
  where path like '%.parquet' and split_part(path, '/', -2) in ('train', 'val', 'test')
    and tile_id is not null
), tagged as (
  select coalesce(s.split, 'none') as split,
         case when p.xyz is null then 'no_xyz'
              when len(p.xyz) < 3 then 'short_xyz'
              when isnan(p.xyz[3]) then 'nan_z'
              when p.Intensity is null then 'null_intensity'
              when p.Red is null or p.Green is null or p.Blue is null or p.Infrared is null then 'null_band'
         end as reason
  from lidar_points p left join split_tiles s on p.tile_id = s.tile_id
), counted as (
  select split, reason, count(*) as rows from tagged group by split, reason
)
select split, reason, rows, rows / sum(rows) over (partition by split) as share
from counted qualify reason is not null
"""

POINT_VALIDATION_SQL = """
with flagged as (
  select p.xyz is null as xyz_null,
         coalesce(p.xyz is not null and len(p.xyz) <> 3, false) as xyz_length,
         coalesce(len(p.xyz) >= 3 and isnan(p.xyz[3]), false) as z_nan,
         coalesce(p.ReturnNumber > p.NumberOfReturns or p.ReturnNumber < 1, false) as return_order,
         c.code is null as unknown_class,
         coalesce(p.ScanAngleRank < -90 or p.ScanAngleRank > 90, false) as scan_angle,
         (p.Intensity is null or p.Red is null or p.Green is null or p.Blue is null or p.Infrared is null) as band_null
  from lidar_points p left join class_codes c on p.Classification = c.code
), sums as (
  select count(*) as n,
         sum(xyz_null::bigint) as xyz_null, sum(xyz_length::bigint) as xyz_length, sum(z_nan::bigint) as z_nan,
         sum(return_order::bigint) as return_order, sum(unknown_class::bigint) as unknown_class,
         sum(scan_angle::bigint) as scan_angle, sum(band_null::bigint) as band_null
  from flagged
)
select rule, coalesce(rows, 0)::bigint as rows, case when n > 0 then coalesce(rows, 0) / n else 0.0 end as share
from (
  select n, unnest(['xyz_null', 'xyz_length', 'z_nan', 'return_order', 'unknown_class', 'scan_angle', 'band_null']) as rule,
         unnest([xyz_null, xyz_length, z_nan, return_order, unknown_class, scan_angle, band_null]) as rows
  from sums
)
"""

DUPLICATE_POINTS_SQL = """
with copies as (
  select tile_id, count(*) as c from lidar_points group by all_columns_placeholder
)
select tile_id, sum(c)::bigint as rows, count(*)::bigint as distinct_rows, (sum(c) - count(*))::bigint as extra
from copies group by tile_id having sum(c) > count(*)
""".replace(
    "all_columns_placeholder",
    "tile_id, xyz, Intensity, ReturnNumber, NumberOfReturns, ScanAngleRank, Classification, "
    "PointSourceId, GpsTime, Red, Green, Blue, Infrared",
)
