"""Token sequences of one fixed length, packed from whole documents.

Documents longer than a window are first cut into full windows.  What is left
of each document is placed, longest first, into the open window whose free
space fits it most tightly; a segment tree over the possible free spaces finds
that window.

Every task packs the documents of its own input partition in bounded buffers,
so neither texts nor tokens are shuffled and no window spans two tasks.
Windows that a buffer could not fill well are taken apart and packed again
with the next buffer, a few times at most.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.arrow import column_type, to_arrow_type, to_batch
from canopy.sources.tables import documents

WINDOW = 1024
END_ID = 0
BUFFER_PIECES = 10_000
# Share of a window that may stay empty before the last buffer.
SLACK = 0.01
# How often a piece may be packed again; its window is then closed as it is, so that a buffer never grows.
MAX_WAITS = 3
CACHED_WORDS = 400_000

# The split pattern that belongs to byte-level BPE vocabularies of this family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenEncoder(dict):
    """Token ids of texts as little-endian 32-bit integers, from a byte-level BPE ``tokenizer.json``.

    The ids are those of the ``tokenizers`` library.  A token never crosses a
    space that follows a non-blank character, so texts are encoded word by word
    and the dictionary keeps the ids of words already seen.
    """

    # A blank between two blanks belongs to one token with its neighbours.
    _BLANKS = re.compile(r"\s (?:\s|\Z)")

    def __init__(self, definition: str) -> None:
        import tiktoken

        spec = json.loads(definition)
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {
            bytes(byte_of[c] for c in token): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in special
        }
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._special = tuple(special)
        self._begins = [False] * (max([*ranks.values(), *special.values()]) + 1)
        for token, rank in ranks.items():
            self._begins[rank] = token.startswith(b" ")

    def _ids(self, text: str) -> list[int]:
        if any(s in text for s in self._special):
            return self._encoding.encode(text, allowed_special="all")
        return self._encoding.encode_ordinary(text)

    def _learn(self, words: list[str]) -> None:
        """Encode words in one call; exactly the tokens that begin a word begin with a blank."""
        ids = array("I", self._ids(" " + " ".join(words)))
        starts = [i for i, begins in enumerate(map(self._begins.__getitem__, ids)) if begins]
        self.update(
            (word, ids[start:end].tobytes()) for word, start, end in zip(words, starts, [*starts[1:], len(ids)])
        )

    def encode(self, text: str) -> bytes:
        if self._BLANKS.search(text) or any(s in text for s in self._special):
            return array("I", self._ids(text)).tobytes()
        first, *rest = text.split(" ")
        if len(self) >= CACHED_WORDS:
            self.clear()
        if unknown := [word for word in set(rest) if word not in self]:
            self._learn(unknown)
        return array("I", self._ids(first)).tobytes() + b"".join(map(self.__getitem__, rest))


class OpenWindows:
    """Open windows by free space, in a segment tree that finds the tightest fit."""

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_space: list[list[int]] = [[] for _ in range(window + 1)]

    def _change(self, space: int, by: int) -> None:
        node = self.leaves + space
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, space: int, window: int) -> None:
        self.by_space[space].append(window)
        self._change(space, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (space, window) with the least space of ``length`` or more."""
        node = self.leaves + length
        while not self.count[node]:
            # Up until the next subtree on the right has a window.
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        space = node - self.leaves
        self._change(space, -1)
        return space, self.by_space[space].pop()


def best_fit(lengths: list[int], window: int) -> list[list[int]]:
    """Windows as lists of indexes into ``lengths``, filled by best-fit decreasing."""
    open_windows, windows = OpenWindows(window), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = open_windows.take(lengths[i])
        if found is None:
            found = window, len(windows)
            windows.append([])
        space, w = found
        windows[w].append(i)
        if space > lengths[i]:
            open_windows.add(space - lengths[i], w)
    return windows


def packer(
    definition: Broadcast, window: int, fields: list[tuple[str, pa.DataType]]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The function that packs one partition's (document, text) batches into rows of ``fields``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(definition.value)
        sequence = TaskContext.get().partitionId() << 36
        # Pieces, and how often each was packed before.
        waiting: list[tuple[tuple, int]] = []
        rows: list[tuple] = []

        def close(last: bool) -> None:
            nonlocal sequence, waiting
            again = []
            for members in best_fit([piece[2] for piece, _ in waiting], window):
                chosen = [waiting[i] for i in members]
                filled = sum(piece[2] for piece, _ in chosen)
                if not last and window - filled > SLACK * window and all(waits < MAX_WAITS for _, waits in chosen):
                    again += [(piece, waits + 1) for piece, waits in chosen]
                    continue
                offset = 0
                for piece, _ in chosen:
                    rows.append((*piece, sequence, offset))
                    offset += piece[2]
                sequence += 1
            waiting = again

        def batch() -> pa.RecordBatch:
            out = to_batch(rows, fields)
            rows.clear()
            return out

        room = BUFFER_PIECES
        for part in batches:
            for doc, body in zip(part.column(0).to_pylist(), part.column(1)):
                ids = encoder.encode(body.as_py() or "") + END_ID.to_bytes(4, "little")
                total = len(ids) // 4
                full = total - total % window
                for start in range(0, full, window):
                    rows.append((doc, start, window, ids[4 * start : 4 * (start + window)], total, sequence, 0))
                    sequence += 1
                if full < total:
                    waiting.append(((doc, full, total - full, ids[4 * full :], total), 0))
                if len(waiting) >= room:
                    close(last=False)
                    # Pieces that found no good partner must not fill the whole buffer.
                    room = len(waiting) + BUFFER_PIECES
                if len(rows) >= BUFFER_PIECES:
                    yield batch()
        close(last=True)
        yield batch()

    return pack


def pack_documents(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", window: int = WINDOW
) -> DataFrame:
    """One row per piece: ``key``, start, length, ids, doc_tokens, sequence_id, offset.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json`` on the
    machine that submits the job.  Each document's ids end with ``END_ID``;
    ``ids`` holds a piece's ids as little-endian 32-bit integers, ``start`` its
    place in the document and ``offset`` its place in the sequence.  A sequence
    shorter than the window is padded by the reader, unless its length is a
    power of two.  Null and empty texts have the end id alone, repeated rows
    are packed each, other columns are not returned, and no documents give no
    rows.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    key_type = column_type(docs, key)
    numbers = ("doc_tokens", "sequence_id", "offset")
    fields = [
        ("doc", to_arrow_type(key_type)),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        *[(name, pa.int64()) for name in numbers],
    ]
    source = docs.select(F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").alias("text"))
    packed = source.mapInArrow(
        packer(definition, window, fields),
        f"doc {key_type.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long,"
        " offset long",
    )
    return packed.withColumnRenamed("doc", key)


def document_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a sequence and a checksum of its ids.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_documents(documents(spark, folder, ["doc_id", "text"]), tokenizer)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
