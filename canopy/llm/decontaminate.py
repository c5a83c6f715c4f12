"""Documents that contain benchmark items, exactly or with a few edits.

An item may differ from the passage in a document by a share of its length,
its error budget.  If the item is cut into one piece more than the budget,
at least one piece must occur unchanged.  One automaton finds the pieces of all
items in a single pass over each text; in the stretches around the hits the best
edit distance of the whole item is computed with bit-parallel columns.

The items are the stated query set.  They are read in blocks of bounded size,
and the documents are scanned once per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.arrow import column_type, to_arrow_type, to_batch
from canopy.session import materialize
from canopy.sources.tables import documents, read_table

ERROR_SHARE = 0.08
# Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 20_000_000


def normalized(text: str) -> str:
    """Lower case, with one blank between words."""
    return " ".join(text.lower().split())


def budget(item: str, error_share: float) -> int:
    return int(len(item) * error_share)


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors`` + 1 pieces of nearly equal length with their places in the item."""
    edges = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(edges, edges[1:])]


def best_distance(item: str, text: str) -> int:
    """Least edit distance between ``item`` and any stretch of ``text``.

    Myers' method: the differences within a column of the edit table are two
    bit vectors, so a column takes a fixed number of operations on integers as
    long as the item.
    """
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    rising, falling, distance = full, 0, len(item)
    best = distance
    for c in text:
        equal = places.get(c, 0)
        vertical = equal | falling
        diagonal = (((equal & rising) + rising) ^ rising) | equal
        up = falling | (full & ~(diagonal | rising))
        down = rising & diagonal
        if up & last:
            distance += 1
        elif down & last:
            distance -= 1
            best = min(best, distance)
        up, down = up << 1, down << 1
        rising = full & (down | ~(vertical | up))
        falling = up & vertical & full
    return best


class ItemFinder:
    """Searches texts for a block of items."""

    def __init__(self, items: list[tuple[object, str]], error_share: float) -> None:
        import ahocorasick

        self.items = [(key, item, budget(item, error_share)) for key, item in items]
        owners: dict[str, list[tuple[int, int]]] = {}
        for i, (_, item, errors) in enumerate(self.items):
            for start, piece in pieces(item, errors):
                owners.setdefault(piece, []).append((i, start))
        self.automaton = ahocorasick.Automaton()
        for piece, places in owners.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def search(self, text: str) -> dict[int, int]:
        """Index of every item found, with its least distance."""
        body = normalized(text)
        found: dict[int, int] = {}
        # Stretches around the hits of every item, apart from each other and in the text's order.
        stretches: dict[int, list[tuple[int, int]]] = {}
        for end, (length, places) in self.automaton.iter(body):
            for i, start in places:
                _, item, errors = self.items[i]
                if found.get(i) == 0:
                    continue
                begin = end + 1 - length - start
                if body.startswith(item, max(begin, 0)):
                    found[i] = 0
                    continue
                low, high = max(0, begin - errors), begin + len(item) + errors
                # A later hit can reach further left, so stretches that meet become one.
                near = stretches.setdefault(i, [])
                while near and near[-1][1] >= low:
                    left, right = near.pop()
                    low, high = min(low, left), max(high, right)
                near.append((low, high))
        for i, near in stretches.items():
            if found.get(i) == 0:
                continue
            _, item, errors = self.items[i]
            distance = min(best_distance(item, body[low:high]) for low, high in near)
            if distance <= errors:
                found[i] = distance
        return found


def item_blocks(items: DataFrame, key: str, text: str, block_chars: int) -> Iterator[list[tuple[object, str]]]:
    """Normalized items without empty ones, in lists of about ``block_chars`` characters."""
    block, size = [], 0
    for row in items.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).toLocalIterator():
        item = normalized(row["text"] or "")
        if item:
            block.append((row["key"], item))
            size += len(item)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_items(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    error_share: float = ERROR_SHARE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """One row per document and item found in it: ``key``, ``item_key`` and ``distance``.

    Case and white space do not count.  ``distance`` is the number of edits
    between the item and its closest passage, at most ``error_share`` of the
    item's length.  Null and empty texts contain nothing and null or empty
    items are found nowhere; repeated rows are answered each, other columns
    are not returned, and an empty table on either side gives no rows.
    """
    doc_kind, item_kind = column_type(docs, key), column_type(items, item_key)
    fields = [("doc", to_arrow_type(doc_kind)), ("item", to_arrow_type(item_kind)), ("distance", pa.int32())]
    schema = f"doc {doc_kind.simpleString()}, item {item_kind.simpleString()}, distance int"
    source = docs.select(F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").alias("text"))
    spark = docs.sparkSession

    def scan(block: list[tuple[object, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(shared.value, error_share)
            for batch in batches:
                rows = []
                for doc, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                    for i, distance in finder.search(body.as_py() or "").items():
                        rows.append((doc, finder.items[i][0], distance))
                yield to_batch(rows, fields)

        return source.mapInArrow(search, schema)

    found = None
    for block in item_blocks(items, item_key, item_text, block_chars):
        part = scan(block)
        if found is not None:
            # One block's answers are written before the next block is read.
            part = materialize(found, "items").unionByName(part)
        found = part
    if found is None:
        found = spark.createDataFrame([], schema)
    return found.select(F.col("doc").alias(key), F.col("item").alias(item_key), "distance")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item and its distance."""
    return find_items(documents(spark, folder, ["doc_id", "text"]), read_table(spark, folder, "benchmark"))
