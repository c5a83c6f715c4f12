"""Results that must not depend on how a table is stored or partitioned."""

from __future__ import annotations

from canopy.functions.plan import fixed_layout
from canopy.streaming.jobs import stream_word_count
from pyspark.sql import functions as F


def test_rows_keep_their_partition_whatever_the_input_layout(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 7).alias("x"))
    layouts = [
        fixed_layout(rows.repartition(n), 5).rdd.glom().map(lambda part: [tuple(r) for r in part]).collect() for n in (1, 8, 13)
    ]
    assert layouts[0] == layouts[1] == layouts[2]


def test_stream_reads_files_added_between_runs(spark, tmp_path):
    table, out, state = str(tmp_path / "documents.parquet"), str(tmp_path / "out"), str(tmp_path / "state")
    first = spark.createDataFrame([(0, "a b a")], "doc_id long, text string")
    first.coalesce(1).write.parquet(table)
    stream_word_count(spark, str(tmp_path), checkpoint=state, out_dir=out)
    spark.createDataFrame([(1, "b c")], "doc_id long, text string").coalesce(1).write.mode("append").parquet(table)
    counts = stream_word_count(spark, str(tmp_path), checkpoint=state, out_dir=out)
    assert sorted(tuple(r) for r in counts.collect()) == [("a", 2), ("b", 2), ("c", 1)]
