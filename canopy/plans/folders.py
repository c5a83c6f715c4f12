"""The train, val and test folders that training reads, with one Parquet file per tile.

A file sample of such folders skips whole files, which the one large point
table cannot offer.

Every publication is a version in a folder of its own.  When all its files are
written, a small file beside the versions is switched to name it, so readers
see either the old files or the new ones and never a mix.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import ExitStack

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.session import materialize, output_path
from canopy.sources import files as files_source
from canopy.sources import tables
from canopy.sources.storage import new_file, shared_folder

# Names the version that readers should use.
CURRENT = "CURRENT"


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The stretches of a sorted batch that belong to one split and tile."""
    start = 0
    while start < batch.num_rows:
        key = (batch["split"][start].as_py(), batch["tile_id"][start].as_py())
        same = pc.and_(pc.equal(batch["split"], key[0]), pc.equal(batch["tile_id"], key[1]))
        length = pc.sum(same.slice(start)).as_py()
        yield key, batch.slice(start, length)
        start += length


def _write_tiles(root: str):
    """Task-side writer of rows sorted by split and tile; holds one batch at a time."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, current, rows = [], None, 0
        with ExitStack() as stack:
            for batch in batches:
                for key, part in _runs(batch):
                    part = part.drop_columns(["split"])
                    if key != current:
                        stack.close()
                        if current:
                            done.append((*current, rows))
                        current, rows = key, 0
                        name = stack.enter_context(new_file(os.path.join(root, key[0], f"{key[1]}.parquet")))
                        out = stack.enter_context(pq.ParquetWriter(name, part.schema))
                    out.write_batch(part)
                    rows += part.num_rows
        if current:
            done.append((*current, rows))
        splits, tiles, counts = zip(*done) if done else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([f"{s}/{t}.parquet" for s, t in zip(splits, tiles)], pa.string()),
                pa.array(splits, pa.string()), pa.array(tiles, pa.int64()), pa.array(counts, pa.int64()),
            ],
            ["path", "split", "tile_id", "rows"],
        )

    return write


def publish_split_folders(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every point into ``<split>/<tile_id>.parquet`` of each split that lists its tile; one row per file.

    ``out_dir`` must be mounted on every executor.  The files replace those of
    an earlier publication there: ``published_folder`` names the newest
    complete version.  Older versions stay until someone deletes them, as
    readers may still have them open.  A tile is one file and therefore one
    task, which streams the tile's rows and never holds them all.
    """
    root = shared_folder(output_path(spark, None, "split-folders") if out_dir is None else out_dir)
    version = f"version-{uuid.uuid4().hex}"
    files = files_source.data_files(tables.listing(spark, folder))
    rows = files_source.points_in_splits(tables.points(spark, folder), files)
    ordered = rows.repartition("split", "tile_id").sortWithinPartitions("split", "tile_id")
    target = os.path.join(root, version)
    written = materialize(
        ordered.mapInArrow(_write_tiles(target), "path string, split string, tile_id long, rows long"), "published-files"
    )
    with new_file(os.path.join(root, CURRENT)) as name, open(name, "w", encoding="utf-8") as out:
        out.write(version)
    return written


def published_folder(root: str) -> str:
    """The folder with the train, val and test folders of the newest publication under ``root``."""
    root = shared_folder(root)
    with open(os.path.join(root, CURRENT), encoding="utf-8") as named:
        return os.path.join(root, named.read())
