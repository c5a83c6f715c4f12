"""Small helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def column_type(df: DataFrame, name: str) -> DataType:
    return df.select(F.col(f"`{name}`").alias("c")).schema[0].dataType


def to_batch(rows: Iterable[tuple], fields: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    """One Arrow batch from row tuples; no rows give an empty batch."""
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, fields)], schema=pa.schema(fields))


__all__ = ["column_type", "to_arrow_type", "to_batch"]
