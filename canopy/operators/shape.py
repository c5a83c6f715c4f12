"""Whether the points around a place form a line, a surface or a scatter.

Points travel once, to blocks of 16 x 16 x 16 cubes, with copies of those at the
edge of a block for the blocks next to it.  There they are summed per cube, and
every cube adds up the sums of the cubes around it.  A block holds a bounded
number of cubes, however many points they have.  Most blocks hold only a few, so
those of an Arrow batch are added up together.  Coordinates are taken from the
corner of a cube, which keeps the sums small and exact enough for map
coordinates in the millions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.area import cell, neighbour
from canopy.operators.surroundings import located_points

SIDE = 2.0
# Smaller shares of the widest spread are given as 0.
SMALLEST = 1e-6
CUBE = ["cube_x", "cube_y", "cube_z"]
BLOCK = ["block_x", "block_y", "block_z"]
# A block is 2 ** BLOCK_BITS cubes wide.
BLOCK_BITS = 4
# Cubes that look around at the same time; each takes room for the 26 around it.
AT_ONCE = 1000
PAIRS = ["xx", "yy", "zz", "xy", "xz", "yz"]
SUMS = ["x", "y", "z", *PAIRS]
AROUND = np.array([(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])


def _spreads(c: dict[str, Column]) -> tuple[Column, Column, Column]:
    """Eigenvalues of a symmetric 3 x 3 matrix, largest first, in closed form."""
    mean = (c["xx"] + c["yy"] + c["zz"]) / 3
    a, b, d = (c[name] - mean for name in ("xx", "yy", "zz"))
    squares = a * a + b * b + d * d + 2 * (c["xy"] * c["xy"] + c["xz"] * c["xz"] + c["yz"] * c["yz"])
    radius = F.sqrt(squares / 6)
    determinant = (
        a * (b * d - c["yz"] * c["yz"]) - c["xy"] * (c["xy"] * d - c["yz"] * c["xz"]) + c["xz"] * (c["xy"] * c["yz"] - b * c["xz"])
    )
    cosine = F.try_divide(determinant, 2 * radius * radius * radius)
    angle = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.coalesce(cosine, F.lit(1.0))))) / 3
    largest = mean + 2 * radius * F.cos(angle)
    smallest = mean + 2 * radius * F.cos(angle + F.lit(2.0943951023931953))
    return largest, 3 * mean - largest - smallest, smallest


def _block_numbers(rows: pa.Table) -> np.ndarray:
    """Number of every row's block, counted in order from 0, for rows sorted by block."""
    starts = np.zeros(len(rows), dtype=np.int64)
    for name in BLOCK:
        at = rows[name].to_numpy()
        starts[1:] |= at[1:] != at[:-1]
    return starts.cumsum()


def _whole_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by block, in tables of whole blocks: the last block of a batch may go on in the next one."""
    rest = []
    for batch in batches:
        rows = pa.Table.from_batches([*rest, batch])
        number = _block_numbers(rows)
        complete = np.count_nonzero(number < number.max(initial=0))
        if complete:
            yield rows.slice(0, complete)
        rest = rows.slice(complete).to_batches()
    if rest:
        yield pa.Table.from_batches(rest)


def _add_surroundings(blocks: pa.Table, side: float) -> Iterator[pa.RecordBatch]:
    """The cubes of whole blocks with ``n``, ``one_place`` and sums over themselves and the 26 cubes around each.

    Rows are sorted by block and cube.
    """
    width = 1 << BLOCK_BITS
    places = np.stack([blocks[c].to_numpy() - (blocks[b].to_numpy() << BLOCK_BITS) for c, b in zip(CUBE, BLOCK)], axis=1)
    # Places are numbered in the order of the rows: those of a block and its margin, then those of the next block.
    steps = (width + 2) ** np.array([2, 1, 0])
    number = _block_numbers(blocks) * (width + 2) ** 3 + (places + 1) @ steps
    n = np.append(blocks["n"].to_numpy(), 0)
    sums = {name: np.append(blocks[name].to_numpy(), 0.0) for name in SUMS}
    # Seen from the cube in the middle, the coordinates in a cube one step further are larger by one side.
    move = dict(zip("xyz", (AROUND * side).T))
    inside = np.flatnonzero(((places >= 0) & (places < width)).all(axis=1))
    for cubes in np.split(inside, range(AT_ONCE, len(inside), AT_ONCE)):
        wanted = number[cubes, None] + AROUND @ steps
        near = np.searchsorted(number, wanted)
        # Empty places have the zeros at the end.
        near[number.take(near, mode="clip") != wanted] = len(number)
        count = n[near]
        total = {c: (sums[c][near] + count * move[c]).sum(axis=1) for c in "xyz"}
        for a, b in PAIRS:
            moved = sums[a + b][near] + move[a] * sums[b][near] + move[b] * sums[a][near] + count * move[a] * move[b]
            total[a + b] = moved.sum(axis=1)
        alone = (near < len(number)).sum(axis=1) == 1
        kept = {name: blocks[name].to_numpy()[cubes] for name in CUBE}
        one_place = blocks["one_place"].to_numpy()[cubes] & alone
        yield pa.RecordBatch.from_pydict(kept | {"n": count.sum(axis=1), "one_place": one_place} | total)


def _blocks_around(cube: Column) -> Column:
    """Numbers of the blocks that hold a cube or one of those beside it, along one axis."""
    # There is no cube beyond the largest number.
    first, last = [F.shiftright(F.coalesce(neighbour(cube, F.lit(step)), cube), BLOCK_BITS) for step in (-1, 1)]
    return F.sequence(first, last)


def cube_shapes(points: DataFrame, side: float = SIDE) -> DataFrame:
    """``points``, ``linearity``, ``planarity`` and ``scattering`` around every cube that holds a point.

    ``points`` has finite ``x``, ``y`` and ``z``.  The surroundings are the cube
    of ``side`` metres and the 26 around it.  The three measures sum to 1; all
    are 0 where the surroundings have a single position.
    """
    cubes = {name: cell(F.col(c), side) for c, name in zip("xyz", CUBE)}
    sent = points.select("x", "y", "z")
    for name, cube in zip(BLOCK, cubes.values()):
        sent = sent.withColumn(name, F.explode(_blocks_around(cube)))
    placed = sent.repartition(*BLOCK).withColumns(cubes)
    inner = placed.select("*", *[(F.col(c) - F.col(name) * side).alias(f"in_{c}") for c, name in zip("xyz", CUBE)])
    own = inner.groupBy(*BLOCK, *CUBE).agg(
        F.count(F.lit(1)).alias("n"),
        (F.min(F.struct("x", "y", "z")) == F.max(F.struct("x", "y", "z"))).alias("one_place"),
        *[F.sum(f"in_{c}").alias(c) for c in "xyz"],
        *[F.sum(F.col(f"in_{p[0]}") * F.col(f"in_{p[1]}")).alias(p) for p in PAIRS],
    )
    schema = ", ".join([*[f"{name} long" for name in (*CUBE, "n")], "one_place boolean", *[f"{name} double" for name in SUMS]])

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in _whole_blocks(batches):
            yield from _add_surroundings(blocks, side)

    # The rows lie and are sorted like this already, so Spark adds neither a shuffle nor a sort.
    total = own.repartition(*BLOCK).sortWithinPartitions(*BLOCK, *CUBE).mapInArrow(add_up, schema)
    n = F.col("n")
    spread = {p: F.col(p) / n - F.col(p[0]) / n * F.col(p[1]) / n for p in PAIRS}
    values = total.select(*CUBE, "n", "one_place", *[value.alias(p) for p, value in spread.items()])
    l1, l2, l3 = _spreads({p: F.col(p) for p in PAIRS})
    values = values.select(*CUBE, "n", "one_place", l1.alias("l1"), l2.alias("l2"), l3.alias("l3"))

    def measure(value: Column) -> Column:
        share = F.try_divide(value, F.col("l1"))
        return F.when(~F.col("one_place") & (share >= SMALLEST), share).otherwise(F.lit(0.0))

    return values.select(
        *CUBE,
        F.col("n").alias("points"),
        measure(F.col("l1") - F.col("l2")).alias("linearity"),
        measure(F.col("l2") - F.col("l3")).alias("planarity"),
        measure(F.col("l3")).alias("scattering"),
    )


def surface_shape(spark: SparkSession, folder: str, side: float = SIDE) -> DataFrame:
    """Shape of the points around every occupied cube, of any tile and class, to tell wires, roofs and trees apart.

    Points without three finite coordinates are left out.
    """
    return cube_shapes(located_points(spark, folder), side)
