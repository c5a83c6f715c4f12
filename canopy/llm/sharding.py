"""Stable assignment of rows to shards by jump consistent hashing.

The key and the number of shards alone decide the shard, with no table of
ring positions.  Adding a shard moves only the rows that the new shard takes,
about one in (shards + 1).  The walk of jumps draws its random numbers from a
hash of the key and the step, so it needs only column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.plan import unused_name
from canopy.session import materialize
from canopy.sources.tables import documents

SHARDS = 40
SLICE_ROWS = 100_000


def jump_shard(keys: Sequence[Column], shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of a key; null parts of a key are allowed.

    Every jump lands at least one shard further, so ``shards`` steps reach the end.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def step(state: Column, i: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(*keys, i), 11) + 1) / F.lit(float(2**53))
        return F.when(
            state["next"] < shards,
            F.struct(
                state["next"].alias("shard"),
                F.least(F.floor((state["next"] + 1) / draw), F.lit(shards).cast("long")).alias("next"),
            ),
        ).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step, lambda s: s["shard"].cast("int"))


def assign_shards(df: DataFrame, keys: Sequence[str], shards: int = SHARDS) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one shard more) and ``slot``, the row's place in its shard.

    Slots run from 0 without gaps.  A shard is numbered in slices of about
    ``SLICE_ROWS`` rows, so no task sorts a whole shard.  Equal rows share no
    slot.  An empty table stays empty.  Existing columns of the new names are
    replaced.
    """
    new = ("shard", "grown_shard", "slot")
    columns = [c for c in df.columns if c not in new]
    key = [F.col(f"`{k}`") for k in keys]
    placed = materialize(
        df.select(
            *[F.col(f"`{c}`") for c in columns],
            jump_shard(key, shards).alias("shard"),
            jump_shard(key, shards + 1).alias("grown_shard"),
        ),
        "shards",
    )
    slices = placed.count() // (shards * SLICE_ROWS) + 1
    order, part, rows, before, local = (unused_name(df, n) for n in ("order", "slice", "rows", "offset", "local"))
    digest = F.xxhash64(*[F.col(f"`{c}`") for c in columns])
    sliced = placed.withColumn(order, digest).withColumn(part, F.pmod(order, F.lit(slices)))
    counts = sliced.groupBy("shard", part).agg(F.count("*").alias(rows))
    earlier = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", part, F.coalesce(F.sum(rows).over(earlier), F.lit(0)).alias(before))
    place = F.row_number().over(Window.partitionBy("shard", part).orderBy(order)) - 1
    return (
        sliced.withColumn(local, place)
        .join(offsets, ["shard", part])
        .select(
            *[F.col(f"`{c}`") for c in columns],
            "shard",
            (F.col(before) + F.col(local)).cast("long").alias("slot"),
            "grown_shard",
        )
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document by its id: size, checksum, shard, slot and the shard after adding one.

    Size is the text's UTF-8 bytes plus 16 for the row; null text has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, folder, ["doc_id", "text"]).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(rows, ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
