"""Column expressions for point features and validity rules.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model inputs in the order the forest sees them (z is the scaled height).
BANDS = ["Red", "Green", "Blue", "Infrared"]
FEATURE_INPUTS = ["z_raw", "Intensity", "Red", "Green", "Blue", "Infrared", "ndvi"]
MODEL_FEATURES = ["z", "Intensity", "Red", "Green", "Blue", "Infrared", "ndvi"]
# Columns of the point table the training job reads.
TRAINING_COLUMNS = ["xyz", "Intensity", "Classification", "Red", "Green", "Blue", "Infrared"]


def element(arr: str | Column, index: int) -> Column:
    """Element ``index`` (0-based) of an array, null when the array is null or too short."""
    return F.get(F.col(arr) if isinstance(arr, str) else arr, F.lit(index))


def height(xyz: str | Column = "xyz") -> Column:
    """Height of a point: element 2 of its coordinate array, as a double."""
    return element(xyz, 2).cast("double")


def normalized_difference(a: str | Column, b: str | Column) -> Column:
    """``(a - b) / (a + b)`` in double precision, 0.0 when the sum is zero or null."""
    a = (F.col(a) if isinstance(a, str) else a).cast("double")
    b = (F.col(b) if isinstance(b, str) else b).cast("double")
    total = a + b
    return F.when(total != 0, (a - b) / total).otherwise(F.lit(0.0))


def ndvi(infrared: str = "Infrared", red: str = "Red") -> Column:
    """Vegetation index of the infrared and red bands with a zero guard."""
    return normalized_difference(infrared, red)


def prepared_columns() -> list[Column]:
    """The projection of a raw point onto the model inputs and its label."""
    return [
        height().alias("z_raw"),
        F.col("Intensity"),
        *[F.col(b) for b in BANDS],
        ndvi().alias("ndvi"),
        F.col("Classification").alias("label"),
    ]


def present(name: str, floating: bool) -> Column:
    c = F.col(name)
    return c.isNotNull() & ~F.isnan(c) if floating else c.isNotNull()


def inputs_valid() -> Column:
    """True when all seven model inputs are non-null and none is NaN (label plays no part)."""
    rule = present("z_raw", True) & present("ndvi", True) & present("Intensity", False)
    for band in BANDS:
        rule = rule & present(band, False)
    return rule


# Reasons a raw point is left out of feature assembly, in the order they are checked.
DROP_REASONS = ["no_xyz", "short_xyz", "nan_z", "null_intensity", "null_band"]


def drop_reason(xyz: str = "xyz") -> Column:
    """First reason a raw point is left out of feature assembly, null when it is kept.

    Checked in order: no_xyz, short_xyz, nan_z, null_intensity, null_band.
    """
    arr = F.col(xyz)
    z = height(arr)
    band_null = F.lit(False)
    for band in BANDS:
        band_null = band_null | F.col(band).isNull()
    checks = [arr.isNull(), F.size(arr) < 3, F.isnan(z), F.col("Intensity").isNull(), band_null]
    reason = F.when(checks[0], F.lit(DROP_REASONS[0]))
    for check, name in zip(checks[1:], DROP_REASONS[1:]):
        reason = reason.when(check, F.lit(name))
    return reason
