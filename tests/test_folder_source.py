"""File sampling on a real folder tree: listing, choice of files and reading only those."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from canopy.sources import files
from table_checks import data_root


def test_folder_sample_reads_only_chosen_files(spark, tmp_path):
    source = os.path.join(data_root(), "sf0.01")
    pts = spark.read.parquet(os.path.join(source, "lidar_points.parquet"))
    listing = files.data_files(spark.read.parquet(os.path.join(source, "tile_files.parquet")))
    tagged = pts.join(listing.select("tile_id", "split").distinct(), "tile_id")
    root = tmp_path / "store"
    for split in ("train", "val", "test"):
        part = tagged.where(F.col("split") == split).drop("split")
        part.repartition(7 if split == "train" else 3).write.parquet(str(root / split))
    # Stray entries a real folder holds next to the data files.
    (root / "train" / "notes.json").write_text("{}")

    listed = files.list_folder(spark, str(root))
    assert listed.where(F.col("path").endswith("notes.json")).count() == 1

    for fraction in (0.1, 0.5, 1.0):
        got = {
            r.split: r["count"]
            for r in files.read_sample(spark, str(root), fraction, ["tile_id"]).groupBy("split").count().collect()
        }
        want = {}
        for split in ("train", "val", "test"):
            names = sorted(n for n in os.listdir(root / split) if n.endswith(".parquet"))
            k = max(1, math.floor(len(names) * fraction))
            chosen = [str(root / split / n) for n in names[:k]]
            want[split] = spark.read.parquet(*chosen).count()
        assert got == {s: n for s, n in want.items() if n}
