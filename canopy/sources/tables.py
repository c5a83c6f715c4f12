"""Reading the input tables.

Every table is a parquet dataset ``<folder>/<name>.parquet``.  Callers pass
the columns they need so that the scan reads only those (the plan shows them
in ``ReadSchema``); filters written after the read reach ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POINT_TABLE = "lidar_points"
LISTING_TABLE = "tile_files"
CLASS_TABLE = "class_codes"
RECORD_TABLE = "run_records"
EVENT_TABLE = "listener_events"
DOCUMENT_TABLE = "documents"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def points(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, folder, POINT_TABLE, columns)


def listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LISTING_TABLE)


def class_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CLASS_TABLE)


def run_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RECORD_TABLE)


def events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EVENT_TABLE)


def documents(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, folder, DOCUMENT_TABLE, columns)
