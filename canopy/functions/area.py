"""Ground positions and square ground cells, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from canopy.functions.points import element


def axis(index: int, xyz: str | Column = "xyz") -> Column:
    """Coordinate ``index`` as a double; null when it is missing, NaN or infinite."""
    value = element(xyz, index).cast("double")
    # NaN is larger than every number, so the comparison leaves it out.
    return F.when(F.abs(value) < float("inf"), value)


def cell(coordinate: Column, side: float) -> Column:
    """Number of the ground cell of ``side`` metres that holds a coordinate."""
    return F.floor(coordinate / F.lit(float(side)))


def neighbour(number: Column, step: Column) -> Column:
    """Cell ``step`` further; null beyond the largest number."""
    return F.try_add(number, step.cast("long"))
