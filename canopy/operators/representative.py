"""A file sample whose class shares match those of the whole split.

Training reads whole files, and the first files by path may come from one
corner of the area.  Here the same number of files is chosen by what they hold.

1. Points are counted once per tile and class; all later steps read this table,
   which has one row per file.
2. Of two first choices the one closer to the whole split is taken: the first
   files by path, or every n-th file in the order of their main class.
3. As long as exchanging a kept file for one left out brings a clear gain, the
   best exchange is made.

An exchange moves the shares by no more than the larger file's part of the
sample.  Kept files below ``LIGHT`` of it are therefore as good as one another,
so one of them stands for all, and the files left out are compared with at most
1 / ``LIGHT`` + 1 kept ones, however many files there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.plan import lookup, running_total
from canopy.session import materialize
from canopy.sources import files as files_source
from canopy.sources import tables

# An exchange must lower the gap by this much; no exchange left lowers it by twice as much.
GAIN = 0.005
LIGHT = 0.001


def class_gap(counts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Half the summed difference of class shares; 1 where ``counts`` (classes last) hold no points."""
    size = counts.sum(axis=-1, keepdims=True)
    shares = counts / np.maximum(size, 1)
    return np.where(size[..., 0] > 0, np.abs(shares - whole / max(whole.sum(), 1)).sum(axis=-1) / 2, 1.0)


def _profiles(spark: SparkSession, folder: str, fraction: float) -> tuple[DataFrame, int]:
    """Data files with ``k``, their rank by path and an array of points per class; and the number of classes."""
    f = files_source.check_fraction(fraction)
    counts = materialize(
        tables.points(spark, folder, ["tile_id", "Classification"]).groupBy("tile_id", "Classification").agg(F.count(F.lit(1)).alias("n")),
        "tile-classes",
    )
    # A class code is one byte of a point record.
    codes = sorted(r[0] for r in counts.select("Classification").distinct().collect())
    of_class = [F.coalesce(F.sum(F.when(F.col("Classification") == c, F.col("n"))), F.lit(0)) for c in codes]
    tiles = counts.groupBy("tile_id").agg(F.array(*of_class).cast("array<bigint>").alias("counts"))
    k = F.greatest(F.lit(1), F.floor(F.col("n_files") * F.lit(f)).cast("int"))
    ranked = files_source.ranked_files(tables.listing(spark, folder)).withColumn("k", k)
    none = F.array_repeat(F.lit(0).cast("bigint"), len(codes))
    files = ranked.join(lookup(tiles), "tile_id", "left").withColumn("counts", F.coalesce("counts", none))
    main = F.array_position("counts", F.array_max("counts")) if codes else F.lit(0)
    size = F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b)
    files = materialize(files.withColumns({"size": size, "main": main}), "file-classes")
    part = F.try_divide(F.array_max("counts"), F.col("size"))
    spread = running_total(files, [F.col("main"), part, F.col("rank")], group=["split"], out="place")
    # Of n files in this order, k at equal distances.
    reached = [F.floor((F.col("place") - i) * F.col("k") / F.col("n_files")) for i in (0, 1)]
    spread = spread.withColumns({"by_path": F.col("rank") <= F.col("k"), "by_class": reached[0] > reached[1]})
    return materialize(spread.withColumn("file", F.concat_ws(":", "split", "rank")), "file-choices"), len(codes)


def _totals(files: DataFrame, classes: int, kept: Column) -> dict[str, np.ndarray]:
    """Points per class of the tiles of the kept files, for each split; at most three rows."""
    held = files.where(kept & F.col("tile_id").isNotNull()).groupBy("split", "tile_id").agg(F.first("counts").alias("counts"))
    sums = held.groupBy("split").agg(F.array(*[F.sum(F.col("counts")[i]) for i in range(classes)]).alias("counts"))
    found = {r["split"]: np.array(r["counts"], np.int64) for r in sums.collect()}
    return {s: found.get(s, np.zeros(classes, np.int64)) for s in files_source.SPLITS}


def _best_exchanges(files: DataFrame, kept: Column, now: dict, whole: dict, open_splits: list[str]) -> list:
    """The exchange with the smallest gap in each split: gap, files out and in, and the classes these hold."""
    files = files.where(F.col("split").isin(open_splits)).withColumn("kept", kept)
    held = files.where("kept").groupBy("split", "tile_id").agg(F.count(F.lit(1)).alias("held"))
    files = files.join(lookup(held), ["split", "tile_id"], "left")
    # A tile counts once: a file moves its points only if no other kept file holds the tile.
    moves = F.when(F.col("kept"), F.col("held") == 1).otherwise(F.col("held").isNull()) & F.col("tile_id").isNotNull()
    files = files.withColumn("moved", F.when(moves, F.col("counts")).otherwise(F.transform("counts", lambda c: c * 0)))
    files = files.withColumn("weight", F.when(moves, F.col("size")).otherwise(0))
    bound = F.lit(0.0)
    for split in open_splits:
        bound = F.when(F.col("split") == split, F.lit(float(now[split].sum() * LIGHT))).otherwise(bound)
    inside = files.where("kept")
    columns = ["split", "file", "tile_id", "moved"]
    heavy = inside.where(F.col("weight") > bound).select(*columns)
    light = inside.where(F.col("weight") <= bound).groupBy("split").agg(F.min_by(F.struct(*columns[1:]), "rank").alias("r"))
    candidates: dict[str, list] = {}
    for row in heavy.unionByName(light.select("split", "r.*")).orderBy("file").collect():
        candidates.setdefault(row["split"], []).append(row)
    matrices = {s: np.array([r["moved"] for r in rows], np.int64) for s, rows in candidates.items()}
    names = {s: [r["file"] for r in rows] for s, rows in candidates.items()}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = []
            for split, file, moved in zip(batch["split"], batch["file"], batch["moved"]):
                gaps = class_gap(now[split] - matrices[split] + np.asarray(moved, np.int64), whole[split])
                at = int(gaps.argmin())
                best.append((split, float(gaps[at]), names[split][at], file, matrices[split][at].tolist(), list(moved)))
            yield pd.DataFrame(best, columns=["split", "gap", "leaves", "enters", "less", "more"])

    outside = files.where(~F.col("kept")).select("split", "file", "moved")
    schema = "split string, gap double, leaves string, enters string, less array<bigint>, more array<bigint>"
    found = outside.mapInPandas(compare, schema)
    return found.groupBy("split").agg(F.min(F.struct("gap", "leaves", "enters", "less", "more")).alias("b")).select("split", "b.*").collect()


def representative_file_sample(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    """As many files per split as the sample by path keeps, chosen so that their class shares match the split.

    ``gap`` is half the summed difference between the class shares of the kept
    files and of the whole split, ``path_gap`` that of the first files by path,
    which is never smaller.  The same tables give the same files.
    """
    files, classes = _profiles(spark, folder, fraction)
    whole = _totals(files, classes, F.lit(True))
    starts = {name: _totals(files, classes, F.col(name)) for name in ("by_path", "by_class")}
    gaps = {name: {s: float(class_gap(t[s], whole[s])) for s in t} for name, t in starts.items()}
    first = {s: min(("by_path", "by_class"), key=lambda name: gaps[name][s]) for s in whole}
    now = {s: starts[name][s] for s, name in first.items()}
    gap = {s: gaps[name][s] for s, name in first.items()}
    by_class = F.col("split").isin([s for s, name in first.items() if name == "by_class"])
    start = F.when(by_class, F.col("by_class")).otherwise(F.col("by_path"))
    # Files whose state differs from the first choice; every exchange adds at most two.
    changed: set[str] = set()
    open_splits = [s for s in whole if gap[s] > GAIN]
    while open_splits:
        kept = start != F.col("file").isin(sorted(changed))
        found = _best_exchanges(files, kept, now, whole, open_splits)
        open_splits = []
        for best in found:
            split = best["split"]
            if best["gap"] < gap[split] - GAIN:
                changed ^= {best["leaves"], best["enters"]}
                now[split] = now[split] - np.array(best["less"]) + np.array(best["more"])
                gap[split] = best["gap"]
                open_splits.append(split)
    per_split = spark.createDataFrame([(s, gap[s], gaps["by_path"][s]) for s in whole], "split string, gap double, path_gap double")
    chosen = files.where(start != F.col("file").isin(sorted(changed)))
    return chosen.join(F.broadcast(per_split), "split").select("split", "path", "tile_id", "k", "gap", "path_gap")
