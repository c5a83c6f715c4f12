"""Removal of passages that an earlier document already has, by suffix arrays.

Every byte covered by a string of ``length`` bytes that also starts in a
document with a smaller key is removed.  Suffix arrays of shards find the
repeated strings.  All places where a string can repeat must meet in one shard,
so texts are cut at anchors: the smallest hash among the ``SEED``-byte strings
within ``length`` bytes.  Equal strings have equal anchors.

1. Anchors are counted; those of a single document need no further look.
2. Stretches of text around the others are sent to the shard of their anchor,
   equal ones from one group of documents once.
3. Each shard sorts its suffixes and finds, for every string, the first
   document that has it.
4. The answers return to the documents.

Texts travel between tasks compressed, many in one row.  Groups of documents, of anchors and of stretches are of bounded size, and what
a passage costs a task grows with the number of groups that have it, not with
the number of documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.arrow import to_batch
from canopy.llm.suffixarray import suffix_array, words_at
from canopy.session import scratch_path
from canopy.sources.tables import documents

LENGTH = 50
SEED = 16
# Text bytes per group of documents.
GROUP_BYTES = 12_000_000
# Bytes of one suffix array; an anchor's stretches stay together.
SHARD_BYTES = 500_000

# Of the compression of texts between tasks.
LEVEL = 4

_MIX = np.uint64(0x9E3779B97F4A7C15)


def anchors(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first string, number of strings) of each run of strings with one anchor."""
    if len(text) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    mixed = words * _MIX
    mixed ^= mixed >> np.uint64(32)
    hashes = (mixed[: len(text) - SEED + 1] * _MIX) ^ mixed[SEED - 8 :]
    hashes *= _MIX
    hashes ^= hashes >> np.uint64(29)
    # Minimum over all seeds of a string, by doubling.
    span, least = length - SEED + 1, hashes
    reach = 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if span > reach:
        least = np.minimum(least[: reach - span], least[span - reach :])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[first], first, np.diff(first, append=len(least))


def first_owners(stretches: list[bytes], owners: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Columns (stretch, from, to, owner): the smallest owner of every string that starts in a stretch, in runs."""
    sizes = np.fromiter(map(len, stretches), np.int64, len(stretches))
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"".join(stretches), np.uint8)
    stretch = np.repeat(np.arange(len(stretches)), sizes)
    whole = ends[stretch] - np.arange(len(text)) >= length
    order = suffix_array(text, length)
    order = order[whole[order]]
    # Common prefixes with the suffix before, as far as they matter: all of ``length`` bytes or not.
    words, same = words_at(text), np.ones(len(order) - 1, bool)
    for at in [*range(0, length - 8, 8), length - 8]:
        part = words[order + at]
        same &= part[1:] == part[:-1]
    group = np.flatnonzero(np.concatenate([[True], ~same]))
    least = np.minimum.reduceat(owners[stretch[order]], group)
    earliest = np.zeros(len(text), owners.dtype)
    earliest[order] = np.repeat(least, np.diff(group, append=len(order)))
    at = np.flatnonzero(whole)
    value, own = earliest[at], stretch[at]
    run = np.flatnonzero(np.concatenate([[True], (value[1:] != value[:-1]) | (own[1:] != own[:-1])]))
    start = at[run] - (ends - sizes)[own[run]]
    return own[run], start, start + np.diff(run, append=len(at)), value[run]


PACKED = [("sizes", pa.list_(pa.int32())), ("data", pa.binary())]
PACKED_SQL = "sizes array<int>, data binary"


def packed(texts: list[bytes]) -> tuple[list[int], bytes]:
    """Texts as their sizes and one compressed string."""
    data = b"".join(texts)
    return [len(t) for t in texts], len(data).to_bytes(8, "little") + pa.Codec("zstd", compression_level=LEVEL).compress(data, asbytes=True)


def unpacked(part: pa.Table) -> list[bytes]:
    """The texts of all rows of a table, in order."""
    texts = []
    for sizes, data in zip(part.column("sizes"), part.column("data")):
        body = data.as_py()
        body = pa.decompress(body[8:], int.from_bytes(body[:8], "little"), "zstd", asbytes=True)
        ends = np.cumsum(sizes.values.to_numpy()).tolist()
        texts += [body[a:b] for a, b in zip([0, *ends], ends)]
    return texts


def flat(part: pa.Table, name: str) -> np.ndarray:
    """All elements of a list column."""
    return part.column(name).combine_chunks().flatten().to_numpy()


def short(values: np.ndarray, groups: int) -> np.ndarray:
    """32 bits of an anchor that its group does not already tell; enough to count it in its group."""
    return (values // np.uint64(groups)).astype(np.uint32).view(np.int32)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: ``key``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``key`` is an integer and not null; ``n_spans`` counts maximal removed runs.
    Strings are judged on the texts as given, never across documents, and rows
    with an equal key do not take from each other.  Null texts are empty, texts
    shorter than ``length`` stay whole, other columns are not returned, and no
    documents give no rows.
    """
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("doc"), F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b"")).alias("text"))
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = math.ceil(total / GROUP_BYTES) + 1
    rows = rows.withColumn("home", F.pmod(F.xxhash64("doc"), F.lit(groups)).cast("int"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Anchors of a batch by home group and anchor group; one that several documents have is sent twice."""
        fields = [("home", pa.int32()), ("shard", pa.int32()), ("anchors", pa.list_(pa.int32()))]
        for batch in batches:
            found: dict[int, list[np.ndarray]] = {}
            for home, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                found.setdefault(home, []).append(np.unique(anchors(body.as_py(), length)[0]))
            out = []
            for home, parts in found.items():
                values, times = np.unique(np.concatenate(parts), return_counts=True)
                values = np.repeat(values, np.minimum(times, 2))
                shard = (values % np.uint64(groups)).astype(np.int64)
                order = np.argsort(shard, kind="stable")
                found_in, first = np.unique(shard[order], return_index=True)
                parts = np.split(short(values[order], groups), first[1:])
                out += [(home, i, part) for i, part in zip(found_in.tolist(), parts)]
            yield to_batch(out, fields)

    def shared(part: pa.Table) -> pa.Table:
        """Of one group of anchors those that occur twice, for every home group that has them."""
        shard, values = part.column("shard")[0].as_py(), flat(part, "anchors")
        home = np.repeat(part.column("home").to_numpy(), part.column("anchors").combine_chunks().value_lengths().to_numpy())
        order = np.argsort(values, kind="stable")
        values, home = values[order], home[order]
        twice = np.zeros(len(values), bool)
        equal = values[1:] == values[:-1]
        twice[1:] |= equal
        twice[:-1] |= equal
        values, home = values[twice], home[twice]
        order = np.argsort(home, kind="stable")
        homes, first = np.unique(home[order], return_index=True)
        out = [(h, shard, np.unique(own)) for h, own in zip(homes.tolist(), np.split(values[order], first[1:]))]
        fields = [("home", pa.int32()), ("shard", pa.int32()), ("anchors", pa.list_(pa.int32()))]
        return pa.Table.from_batches([to_batch(out, fields)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents of a batch as one row per home group."""
        for batch in batches:
            home = batch.column("home").to_numpy()
            order = np.argsort(home, kind="stable")
            out = []
            for own in np.split(order, np.flatnonzero(np.diff(home[order])) + 1) if len(home) else ():
                part = batch.take(pa.array(own))
                out.append((int(home[own[0]]), part.column("doc").to_numpy(), *packed(part.column("text").to_pylist())))
            yield to_batch(out, [("home", pa.int32()), ("docs", pa.list_(pa.int64())), *PACKED])

    stretch_fields = [
        ("home", pa.int32()),
        ("shard", pa.int32()),
        ("anchors", pa.list_(pa.int32())),
        *PACKED,
        ("owners", pa.list_(pa.int64())),
        ("numbers", pa.list_(pa.int32())),
        ("docs", pa.list_(pa.int64())),
        ("starts", pa.list_(pa.int32())),
    ]

    def cut(texts: pa.Table, wanted: pa.Table) -> pa.Table:
        """Stretches around shared anchors, equal ones of the group once, and a row of where they were."""

        def label(shard: np.ndarray, value: np.ndarray) -> np.ndarray:
            return shard.astype(np.int64) << 32 | value.view(np.uint32)

        known = np.empty(0, np.int64)
        if wanted.num_rows:
            many = wanted.column("anchors").combine_chunks().value_lengths().to_numpy()
            known = np.sort(label(np.repeat(wanted.column("shard").to_numpy(), many), flat(wanted, "anchors")))
        numbers: dict[bytes, int] = {}
        owner: list[int] = []
        anchor: list[int] = []
        places: list[tuple[int, int, int]] = []
        home = texts.column("home")[0].as_py() if texts.num_rows else 0
        for doc, data in zip(flat(texts, "docs").tolist(), unpacked(texts)) if len(known) else ():
            values, first, n = anchors(data, length)
            labels = label(values % np.uint64(groups), short(values, groups))
            hit = known[np.minimum(np.searchsorted(known, labels), len(known) - 1)] == labels
            for value, a, b in zip(values.view(np.int64)[hit].tolist(), first[hit].tolist(), (first + n + length - 1)[hit].tolist()):
                stretch = data[a:b]
                number = numbers.setdefault(stretch, len(owner))
                if number == len(owner):
                    owner.append(doc)
                    anchor.append(value)
                elif doc < owner[number]:
                    owner[number] = doc
                places.append((number, doc, a))
        out = []
        if places:
            at = np.array(places, np.int64)
            out.append((home, -1, [], [], b"", [], at[:, 0].astype(np.int32), at[:, 1], at[:, 2].astype(np.int32)))
            stretches, values, owners = list(numbers), np.array(anchor, np.int64), np.array(owner, np.int64)
            shard = (values.view(np.uint64) % np.uint64(groups)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            shards, first = np.unique(shard[order], return_index=True)
            for i, own in zip(shards.tolist(), np.split(order, first[1:])):
                # Stretches with one anchor are alike and compress well side by side.
                own = own[np.argsort(values[own], kind="stable")]
                body = packed([stretches[j] for j in own.tolist()])
                out.append((home, i, short(values[own].view(np.uint64), groups), *body, owners[own], own.astype(np.int32), [], []))
        return pa.Table.from_batches([to_batch(out, stretch_fields)])

    run_fields = [(name, pa.list_(pa.int32())) for name in ("numbers", "low", "high")]
    run_fields.append(("earliest", pa.list_(pa.int64())))

    def judge(part: pa.Table) -> pa.Table:
        """First owner of every string in a shard, for each home group that sent it."""
        many = part.column("anchors").combine_chunks().value_lengths().to_numpy()
        home = np.repeat(part.column("home").to_numpy(), many)
        values, owners, numbers = (flat(part, name) for name in ("anchors", "owners", "numbers"))
        stretches = unpacked(part)
        order = np.argsort(values, kind="stable")
        piece = np.cumsum(flat(part, "sizes")[order].astype(np.int64)) // SHARD_BYTES
        # An anchor belongs where its first stretch lies.
        ranked = values[order]
        begins = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        piece = np.repeat(piece[begins], np.diff(begins, append=len(ranked)))
        found: list[np.ndarray] = []
        for own in np.split(order, np.flatnonzero(piece[1:] != piece[:-1]) + 1):
            which, low, high, earliest = first_owners([stretches[i] for i in own.tolist()], owners[own], length)
            found.append(np.stack([home[own[which]], numbers[own[which]], low, high, earliest]))
        table = np.concatenate(found, axis=1)
        table = table[:, np.argsort(table[0], kind="stable")]
        cuts = np.flatnonzero(np.diff(table[0])) + 1
        out = []
        for own in np.split(table, cuts, axis=1):
            out.append((int(own[0, 0]), *own[1:4].astype(np.int32), own[4]))
        return pa.Table.from_batches([to_batch(out, [("home", pa.int32()), *run_fields])])

    def removed(places: pa.Table, runs: pa.Table) -> pa.Table:
        """Removed ranges of each document of a home group."""
        fields = [("home", pa.int32()), ("docs", pa.list_(pa.int64())), ("low", pa.list_(pa.int32())), ("high", pa.list_(pa.int32()))]
        if not places.num_rows or not runs.num_rows:
            return pa.schema(fields).empty_table()
        number, doc, start = (flat(places, name) for name in ("numbers", "docs", "starts"))
        run = {name: flat(runs, name) for name, _ in run_fields}
        order = np.argsort(run["numbers"], kind="stable")
        first = np.searchsorted(run["numbers"][order], number)
        many = np.searchsorted(run["numbers"][order], number, side="right") - first
        at = np.repeat(np.arange(len(number)), many)
        which = order[np.repeat(first - np.cumsum(many) + many, many) + np.arange(len(at))]
        gone = run["earliest"][which] < doc[at]
        at, which = at[gone], which[gone]
        low, high = start[at] + run["low"][which], start[at] + run["high"][which] + length - 1
        home = places.column("home")[0].as_py()
        return pa.Table.from_batches([to_batch([(home, doc[at], low, high)], fields)])

    result_fields = [("doc", pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]

    def keep(texts: pa.Table, gone: pa.Table) -> pa.Table:
        """Each text without its removed ranges."""
        ranges: dict[int, list[tuple[int, int]]] = {}
        if gone.num_rows:
            doc, low, high = (flat(gone, name) for name in ("docs", "low", "high"))
            order = np.lexsort((low, doc))
            for d, a, b in zip(doc[order].tolist(), low[order].tolist(), high[order].tolist()):
                spans = ranges.setdefault(d, [])
                if spans and a <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], max(b, spans[-1][1]))
                else:
                    spans.append((a, b))
        out = []
        for doc, data in zip(flat(texts, "docs").tolist(), unpacked(texts)) if texts.num_rows else ():
            spans = ranges.get(doc, [])
            edges = [0, *(x for span in spans for x in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((doc, kept, len(data), len(data) - len(kept), len(spans)))
        return pa.Table.from_batches([to_batch(out, result_fields)])

    longs, ints = "array<long>", "array<int>"
    counted = rows.select("home", "text").mapInArrow(count, f"home int, shard int, anchors {ints}")
    wanted = counted.groupBy("shard").applyInArrow(shared, f"home int, shard int, anchors {ints}")
    texts = rows.mapInArrow(pack, f"home int, docs {longs}, {PACKED_SQL}").groupBy("home")
    stretches = texts.cogroup(wanted.groupBy("home")).applyInArrow(
        cut,
        f"home int, shard int, anchors {ints}, {PACKED_SQL}, owners {longs}, numbers {ints}, docs {longs}, starts {ints}",
    )
    path = scratch_path(docs.sparkSession, "stretches")
    stretches.write.option("compression", "zstd").parquet(path)
    stretches = docs.sparkSession.read.parquet(path)
    runs = (
        stretches.where("shard >= 0")
        .select("home", "shard", "anchors", "sizes", "data", "owners", "numbers")
        .groupBy("shard")
        .applyInArrow(judge, f"home int, numbers {ints}, low {ints}, high {ints}, earliest {longs}")
    )
    places = stretches.where("shard < 0").select("home", "numbers", "docs", "starts")
    gone = places.groupBy("home").cogroup(runs.groupBy("home")).applyInArrow(
        removed, f"home int, docs {longs}, low {ints}, high {ints}"
    )
    result = texts.cogroup(gone.groupBy("home")).applyInArrow(
        keep, "doc long, kept binary, n_bytes long, n_removed long, n_spans long"
    )
    return result.withColumnRenamed("doc", key)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many bytes earlier documents already have, and a checksum of the rest."""
    result = remove_repeats(documents(spark, folder, ["doc_id", "text"]))
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
