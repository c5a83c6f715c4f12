"""Plan helpers shared by the jobs: lookup tables and ordered totals.

``running_total`` gives a running sum (or, with a value of 1, a 1-based
position) within groups in a given order without sending a whole group to one
task.  A window ``partitionBy(group).orderBy(...)`` would do that, and a group
may hold a third of all rows.  Instead:

1. range-partition the rows by (group, order), so a hot group is cut into
   many bounded, ordered slices, and tag each row with its slice;
2. write the tagged rows once, so the tags stay fixed on re-evaluation;
3. take the running sum inside each (slice, group) piece, whose size is
   bounded by the slice size;
4. add the total of the earlier slices of the same group, from a small table
   with one row per (slice, group) piece.

Choosing the ranges samples the input, so the input is evaluated twice: pass a
narrow table that is cheap to read, or one written with ``materialize``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.session import materialize

# Partitions of the rows a model is fitted on; depends on neither the data nor the cluster.
FIT_PARTITIONS = 32


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from every column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def lookup(df: DataFrame) -> DataFrame:
    """``df`` written once and read back, for the small side of a join.

    Spark knows the size of the copy in bytes, so it broadcasts the copy below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides beyond it
    (where adaptive execution can still split a skewed key).  The plan behind
    ``df`` runs once.
    """
    return materialize(df, "lookup")


def fixed_layout(df: DataFrame, partitions: int = FIT_PARTITIONS) -> DataFrame:
    """``df`` dealt to ``partitions`` partitions by a hash of its rows, in a fixed order within each.

    A forest draws its bootstrap samples per partition, so the same rows and
    seed give the same forest only if they lie in the same partitions, on
    whatever cluster.  The default suits samples of up to some hundred million
    rows; give more partitions for larger ones, and the same number wherever
    results are to be compared.
    """
    return df.repartition(partitions, *df.columns).sortWithinPartitions(*df.columns)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as equal to null; keeps one copy of each key."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(left[k], renamed[f"_r_{k}"]))
    return joined.drop(*[f"_r_{k}" for k in keys])


def running_total(
    df: DataFrame,
    order: Sequence[Column],
    value: Column | None = None,
    group: Sequence[str] = (),
    out: str = "position",
    slices: int | None = None,
) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` within ``group`` in ``order``.

    With ``value`` left out the result is the 1-based position of each row.
    ``order`` holds sort expressions (``F.col("x").desc()`` and so on); ties
    should be broken by the caller when positions must be unique.  ``slices`` is
    the number of ranges the rows are cut into, by default the session's
    shuffle partitions; give more for tables whose slices would not fit a task.
    """
    spark = df.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(group)
    keyed = df.withColumn("_value", (value if value is not None else F.lit(1)).cast("long"))
    tagged = keyed.repartitionByRange(slices, *[F.col(g) for g in group], *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    tagged = materialize(tagged, "ordered")

    within = (
        Window.partitionBy("_slice", *group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = tagged.withColumn("_local", F.sum("_value").over(within))

    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_slice", *group)
        .agg(F.sum("_value").alias("_piece"))
        .withColumn("_offset", F.coalesce(F.sum("_piece").over(earlier), F.lit(0)))
        .drop("_piece")
    )
    joined = null_safe_join(local, offsets, ["_slice", *group])
    return joined.withColumn(out, F.col("_offset") + F.col("_local")).drop(
        "_slice", "_local", "_offset", "_value"
    )
