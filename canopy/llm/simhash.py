"""Near duplicates by SimHash fingerprints that differ in a few bits.

A fingerprint has 64 bits; a bit is set when more than half of a text's
shingle hashes have it.  To find all pairs within ``max_bits`` differences the
fingerprint is cut into ``max_bits // 2 + 1`` segments, so that at least one
segment of a linked pair differs in at most one bit.  Every segment is indexed
once per bit with that bit left out; linked fingerprints therefore share an
index key, and an equality join with a check of the whole distance finds them.

Texts with equal fingerprints are one entry of the index, so copies cost
nothing.  Linked fingerprints are joined into components by distributed steps
that only ever shuffle links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.links import components
from canopy.llm.arrow import column_type, to_arrow_type, to_batch
from canopy.session import materialize
from canopy.sources.tables import documents

BITS = 64
SHINGLE = 4
MAX_BITS = 4
# Hashes whose bits are counted at once, which bounds memory for long texts.
CHUNK = 65_536


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """Signed 64-bit fingerprint of UTF-8 bytes; texts without words have 0."""
    import xxhash

    digest = xxhash.xxh64_intdigest
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    starts = (ends - sizes)[: len(last)].tolist()
    count = np.zeros(BITS, np.int64)
    for i in range(0, len(last), CHUNK):
        hashes = [digest(joined[a:b], 42) for a, b in zip(starts[i : i + CHUNK], last[i : i + CHUNK])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        count += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > len(last), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, key: str, text: str, shingle: int = SHINGLE) -> DataFrame:
    """``key`` and the signed 64-bit ``fingerprint`` of every text; null counts as empty."""
    kind = column_type(docs, key)
    fields = [("key", to_arrow_type(kind)), ("fingerprint", pa.int64())]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)]
            yield to_batch(zip(batch.column(0).to_pylist(), marks), fields)

    source = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("binary").alias("text"))
    marked = source.mapInArrow(compute, f"key {kind.simpleString()}, fingerprint long")
    return marked.withColumnRenamed("key", key)


def _segments(max_bits: int) -> list[tuple[int, int, Column]]:
    """(lowest bit, bit after the highest, mask) of each segment."""
    segments = max_bits // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    return [(low, high, _mask((1 << high) - (1 << low))) for low, high in zip(edges, edges[1:])]


def _mask(bits: int) -> Column:
    return F.lit(bits - (1 << BITS) if bits >> (BITS - 1) else bits)


def _index_keys(mark: Column, max_bits: int) -> Column:
    """Every (bit left out, rest of that bit's segment) of a fingerprint, as structs."""
    keys = []
    for low, high, _ in _segments(max_bits):
        for bit in range(low, high):
            rest = mark.bitwiseAND(_mask((1 << high) - (1 << low) & ~(1 << bit)))
            keys.append(F.struct(F.lit(bit).cast("byte").alias("bit"), rest.alias("rest")))
    return F.array(*keys)


def _is_first_key(bit: Column, differing: Column, max_bits: int) -> Column:
    """Whether no earlier key holds the pair too, so that every pair is found once."""
    first, earlier = F.lit(False), F.lit(True)
    for low, high, mask in _segments(max_bits):
        inside = differing.bitwiseAND(mask)
        first = first | (bit.between(low, high - 1) & earlier & ((inside != 0) | (bit == low)))
        earlier = earlier & (F.bit_count(inside) > 1)
    return first


def linked_fingerprints(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints in ``mark`` that differ in at most ``max_bits`` bits.

    Spark takes the index, which has a row per bit, for as small as the
    fingerprints it is made of.  The join is therefore told to shuffle, so that
    the index never gathers in one process to be broadcast.
    """
    index = marks.select("mark", F.explode(_index_keys(F.col("mark"), max_bits)).alias("k")).select("mark", "k.bit", "k.rest")
    left, right = index.withColumnRenamed("mark", "a"), index.withColumnRenamed("mark", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    close = (F.bit_count(differing) <= max_bits) & _is_first_key(F.col("bit"), differing, max_bits)
    return left.join(right.hint("merge"), ["bit", "rest"]).where((F.col("a") < F.col("b")) & close).select("a", "b")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest ``key`` that links of at most ``max_bits``
    differing bits reach, the document itself included.  Words are what blanks
    separate, in lower case for A-Z; shorter texts count as one shingle.  Null,
    empty and blank texts share the fingerprint 0 and are linked like any
    other.  Repeated rows are answered each, other columns are not returned,
    and no documents give no rows.
    """
    marked = materialize(with_fingerprints(docs, key, text, shingle), "fingerprints")
    marks = marked.groupBy(F.col("fingerprint").alias("mark")).agg(F.min(F.col(f"`{key}`")).alias("first"))
    parts = components(linked_fingerprints(marks.select("mark"), max_bits))
    placed = marks.join(parts, F.col("mark") == F.col("node"), "left").select(
        "mark", "first", F.coalesce("root", "mark").alias("root")
    )
    named = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    answers = placed.join(named, "root").select(F.col("mark").alias("fingerprint"), "component_id")
    return marked.join(answers, "fingerprint").select(key, "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and near-duplicate component of every document."""
    found = near_duplicates(documents(spark, folder, ["doc_id", "text"]))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
