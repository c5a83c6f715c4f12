"""Nearest neighbours by inner product, with vantage-point trees per shard.

Inner products become distances by one more coordinate that gives all indexed
vectors the same length; the nearest point is then the one with the largest
inner product.  A tree node splits its vectors by their distance to one of
them.  A search skips the far side of a node when the triangle inequality,
tightened by ``factor``, says that nothing there can be among the best; factor
1 searches exactly.

Vectors are dealt to shards of bounded size.  A task reads a shard, builds its
tree and then answers the queries one batch after another, so only queries
travel to many tasks.  A tree is built anew for every ``BLOCK_ROWS`` queries,
which bounds the length of a task.  The best of all shards are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.llm.arrow import column_type, to_arrow_type
from canopy.sources.tables import read_table

NEIGHBOURS = 20
FACTOR = 1.0
SHARD_ROWS = 20_000
BLOCK_ROWS = 1_000_000
LEAF = 256
# Queries compared with a leaf at once, which bounds memory.
STEP = 512
# Above the rounding error of an inner product, relative to the vectors' lengths.
ROUNDING = 1e-12


class VantageTree:
    """Tree over the rows of ``vectors``; ``longest`` is at least the length of each."""

    def __init__(self, vectors: np.ndarray, longest: float) -> None:
        self.vectors = vectors
        rest = np.sqrt(np.maximum(longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
        self.points = np.column_stack([vectors, rest])
        self.longest = longest
        self.root = self._build(np.arange(len(vectors)))

    def _build(self, rows: np.ndarray) -> tuple | np.ndarray:
        if len(rows) <= LEAF:
            return rows
        centre = self.points[rows[len(rows) // 2]]
        far = np.linalg.norm(self.points[rows] - centre, axis=1)
        radius = float(np.median(far))
        inner = far <= radius
        if inner.all():
            inner = far < radius
            # Only copies of one vector are left, or as good as.
            if not inner.any():
                return rows
            radius = float(far[inner].max())
        return centre, radius, self._build(rows[inner]), self._build(rows[~inner])


class Search:
    """The best ``k`` rows of a tree for each of a block of queries."""

    def __init__(
        self, tree: VantageTree, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, factor: float
    ) -> None:
        self.tree, self.ids, self.queries, self.query_ids = tree, ids, queries, query_ids
        self.k, self.factor = k, factor
        self.length = np.linalg.norm(queries, axis=1)
        self.slack = ROUNDING * (self.length * tree.longest + 1e-300)
        self.scores = np.full((len(queries), k), -np.inf)
        self.rows = np.full((len(queries), k), -1)
        self.compared = 0
        self._visit(tree.root, np.arange(len(queries)))

    def _visit(self, node: tuple | np.ndarray, asking: np.ndarray) -> None:
        if not len(asking):
            return
        if isinstance(node, np.ndarray):
            for i in range(0, len(asking), STEP):
                for j in range(0, len(node), LEAF):
                    self._compare(asking[i : i + STEP], node[j : j + LEAF])
            return
        centre, radius, inner, outer = node
        # A query's own extra coordinate is 0.
        squared = self.length[asking] ** 2 + centre @ centre - 2 * self.queries[asking] @ centre[:-1]
        far = np.sqrt(np.maximum(squared, 0))
        inside = far <= radius
        self._visit(inner, asking[inside])
        self._visit(outer, asking[~inside])
        # Then the other side, where its border is nearer than the worst of the best.
        open_ = self.factor * np.abs(far - radius) <= self._reach(asking)
        self._visit(outer, asking[inside & open_])
        self._visit(inner, asking[~inside & open_])

    def _reach(self, asking: np.ndarray) -> np.ndarray:
        """Distance of the k-th best so far, and a little more for rounding."""
        worst = self.scores[asking, -1] - self.slack[asking]
        return np.sqrt(np.maximum(self.length[asking] ** 2 + self.tree.longest**2 - 2 * worst, 0)) * (1 + 1e-9) + 1e-9

    def _compare(self, asking: np.ndarray, rows: np.ndarray) -> None:
        self.compared += len(asking) * len(rows)
        products = self.queries[asking] @ self.tree.vectors[rows].T
        products[self.query_ids[asking][:, None] == self.ids[rows]] = -np.inf
        least = self.scores[asking, -1]
        if len(rows) > self.k:
            least = np.maximum(least, np.partition(products, -self.k, axis=1)[:, -self.k])
        at, which = np.nonzero((products >= (least - self.slack[asking])[:, None]) & (products > -np.inf))
        if not len(at):
            return
        # Copies of a vector must tie exactly, so the chosen products are summed anew in one fixed order.
        exact = np.concatenate(
            [
                (self.queries[asking[at[i : i + 65_536]]] * self.tree.vectors[rows[which[i : i + 65_536]]]).sum(axis=1)
                for i in range(0, len(at), 65_536)
            ]
        )
        touched = np.unique(at)
        old = self.rows[asking[touched]].ravel()
        row = np.concatenate([at, np.repeat(touched, self.k)])
        found = np.concatenate([rows[which], old])
        score = np.concatenate([exact, self.scores[asking[touched]].ravel()])
        order = np.lexsort((self.ids[found], -score, row))
        row, found, score = row[order], found[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        keep = place < self.k
        self.scores[asking[row[keep]], place[keep]] = score[keep]
        self.rows[asking[row[keep]], place[keep]] = found[keep]


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not all zero, and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(
    vectors: DataFrame,
    is_query: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = NEIGHBOURS,
    factor: float = FACTOR,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``key`` and ``score``.  Candidates
    are all rows with another ``key``; equal scores are ranked by it, and
    fewer than ``k`` candidates are all returned.  ``key`` is an integer.
    Vectors that are null, zero, or hold null or non-finite components take no
    part, and vectors meet only those of their own dimension.  Other columns
    are not returned, and no queries give no rows.
    """
    kind = column_type(vectors, key)
    rows = vectors.select(
        F.col(f"`{key}`").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("v"), is_query.alias("asks")
    ).where(usable(F.col("v")))
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    n, asked, longest = rows.agg(F.count("*"), F.count_if("asks"), F.sqrt(F.max(squares))).first()
    shards, blocks = max(1, math.ceil(n / shard_rows)), max(1, math.ceil(asked / BLOCK_ROWS))
    longest = (longest or 0.0) * (1 + 1e-9)

    groups = ["size", "shard", "block"]
    shard, block = (F.pmod(F.xxhash64("id"), F.lit(count)).cast("int") for count in (shards, blocks))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    size = F.size("v").alias("size")
    indexed = rows.select("id", "v", size, shard.alias("shard"), every(blocks).alias("block"), F.lit(False).alias("asks"))
    asking = rows.where("asks").select("id", "v", size, every(shards).alias("shard"), block.alias("block"), "asks")
    # In each group the vectors of the shard come before the queries.
    dealt = indexed.unionByName(asking).repartition(shards * blocks, *groups).sortWithinPartitions(*groups, "asks")
    fields = [("query_id", to_arrow_type(kind)), ("id", to_arrow_type(kind)), ("score", pa.float64())]

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, parts, tree, ids = None, [], None, None
        for batch in batches:
            keys = np.stack([batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in (*groups, "asks")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                own, asks = tuple(keys[:3, start].tolist()), bool(keys[3, start])
                if own != group:
                    group, parts, tree = own, [], None
                numbers = part.column("id").to_numpy()
                vectors = part.column("v").flatten().to_numpy(zero_copy_only=False).reshape(len(numbers), -1)
                if not asks:
                    parts.append((numbers, vectors))
                    continue
                if not parts:
                    continue
                if tree is None:
                    ids = np.concatenate([p[0] for p in parts])
                    tree = VantageTree(np.concatenate([p[1] for p in parts]), longest)
                search = Search(tree, ids, vectors, numbers, k, factor)
                at, place = np.nonzero(search.scores > -np.inf)
                columns = [numbers[at], ids[search.rows[at, place]], search.scores[at, place]]
                yield pa.record_batch([pa.array(c, t) for c, (_, t) in zip(columns, fields)], schema=pa.schema(fields))

    name = kind.simpleString()
    found = dealt.mapInArrow(answer, f"query_id {name}, id {name}, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    rows = read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
    return nearest(rows, F.col("vec_id") % 20 == 0)
