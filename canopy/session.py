"""Where jobs keep intermediate tables and checkpoints.

Scratch data goes under the folder the cluster names in
``spark.checkpoint.dir`` (the same folder ``DataFrame.checkpoint`` uses), so
it lives on shared storage and survives the loss of an executor.  Only a
local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; give the cluster a shared folder for checkpoints"
            )
        configured = tempfile.mkdtemp(prefix="canopy-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/canopy-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as parquet under the checkpoint root and read it back.

    Used where later steps must see exactly the same rows and tags (for
    example partition ids) however often the plan is re-evaluated; it cuts
    the lineage like a reliable checkpoint but in a columnar, prunable form.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """``out_dir/name`` when the caller gave a folder, else a fresh scratch folder."""
    if out_dir:
        return f"{out_dir.rstrip('/')}/{name}"
    return scratch_path(spark, name)
