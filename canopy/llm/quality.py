"""Quality of documents by attention-based multiple-instance learning.

Only whole documents are labelled, yet a document can be good in most passages
and worthless in one.  Every passage is therefore encoded by itself, gated
attention gives each passage a weight, and the weighted mean of the encodings
is what the classifier scores.  Encoder, attention and classifier are learned
together from the documents' labels.

A passage is described by how often its bytes occur, by which kinds of
characters follow one another, and by how much of it repeats; these need no
vocabulary and work in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.arrow import column_type, to_arrow_type, to_batch
from canopy.sources.tables import documents, read_table

PASSAGE = 1024
ENCODING = 32
GATES = 16
THRESHOLD = 0.7
SAMPLE_PER_LABEL = 2_000
SAMPLE_CHARS = 8 * PASSAGE
STEPS = 600
BATCH = 64
# Passages described at once, which bounds a task's memory.
CHUNK = 256

# Other, lower case, upper case, digit, blank, line end, sentence mark, beyond ASCII.
_KINDS = np.zeros(256, np.uint8)
for _kind, _members in enumerate(
    (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:!?'\"()-"), 1
):
    _KINDS[list(_members)] = _kind
_KINDS[128:] = 7
_GRAM = 6
_SLOTS = 4096


def to_passages(text: str) -> np.ndarray:
    """All UTF-8 bytes of a text as rows of ``PASSAGE`` bytes, the last one filled up with zeros."""
    data = text.encode("utf-8", "replace")
    rows = max(1, -(-len(data) // PASSAGE))
    return np.frombuffer(data.ljust(rows * PASSAGE, b"\0"), np.uint8).reshape(rows, PASSAGE)


def _histogram(codes: np.ndarray, size: int) -> np.ndarray:
    """How often each code below ``size`` occurs in every row."""
    offsets = np.arange(len(codes))[:, None] * size
    return np.bincount((codes + offsets).ravel(), minlength=len(codes) * size).reshape(len(codes), size)


def describe(passages: np.ndarray) -> np.ndarray:
    """Features of every passage; zero bytes do not count."""
    out = []
    for i in range(0, len(passages), CHUNK):
        rows = passages[i : i + CHUNK]
        kinds = _KINDS[rows].astype(np.int64)
        counts = _histogram(rows.astype(np.int64), 256)[:, 1:]
        length = np.maximum(counts.sum(axis=1, keepdims=True), 1)
        filled = (rows[:, 1:] > 0) & (rows[:, :-1] > 0)
        follows = _histogram(np.where(filled, 8 * kinds[:, :-1] + kinds[:, 1:], 64), 65)[:, :64]
        # Distinct stretches of a few bytes, by the slots of a hash table that they fill.
        slots = np.zeros((len(rows), PASSAGE - _GRAM + 1), np.uint32)
        for k in range(_GRAM):
            slots = slots * np.uint32(0x01000193) + rows[:, k : PASSAGE - _GRAM + 1 + k]
        slots = (slots * np.uint32(0x9E3779B1)) >> np.uint32(20)
        whole = rows[:, _GRAM - 1 :] > 0
        distinct = (_histogram(np.where(whole, slots.astype(np.int64), _SLOTS), _SLOTS + 1)[:, :_SLOTS] > 0).sum(axis=1)
        repeats = distinct / np.maximum(whole.sum(axis=1), 1)
        out.append(
            np.concatenate(
                [np.sqrt(counts / length), np.sqrt(follows / length), repeats[:, None], np.log(length)], axis=1
            ).astype(np.float32)
        )
    return np.concatenate(out)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class QualityModel:
    """Weights of encoder, attention and classifier; ``prior`` is the score of every text if there are none."""

    weights: dict[str, np.ndarray]
    prior: float = 0.5

    def forward(self, features: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Every layer's output; ``starts`` has the first passage of each document, none of them empty."""
        w = self.weights
        sizes = np.diff(starts, append=len(features))
        scaled = (features - w["mean"]) / w["spread"]
        encoded = np.tanh(scaled @ w["encode"] + w["encode_bias"])
        signal, gate = np.tanh(encoded @ w["signal"]), _sigmoid(encoded @ w["gate"])
        weight = (signal * gate) @ w["attend"]
        weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, starts), sizes))
        weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
        document = np.add.reduceat(weight[:, None] * encoded, starts)
        return {
            "sizes": sizes,
            "scaled": scaled,
            "encoded": encoded,
            "signal": signal,
            "gate": gate,
            "weight": weight,
            "document": document,
            "score": _sigmoid(document @ w["output"] + w["output_bias"]),
        }

    def gradient(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy for every learned weight."""
        w, f = self.weights, self.forward(features, starts)
        error = (f["score"] - labels) / len(labels)
        back = np.repeat(error[:, None] * w["output"], f["sizes"], axis=0)
        pull = (f["encoded"] * back).sum(axis=1)
        mean_pull = np.repeat(np.add.reduceat(f["weight"] * pull, starts), f["sizes"])
        attention = f["weight"] * (pull - mean_pull)
        gated = attention[:, None] * w["attend"]
        signal = gated * f["gate"] * (1 - f["signal"] ** 2)
        gate = gated * f["signal"] * f["gate"] * (1 - f["gate"])
        encoded = f["weight"][:, None] * back + signal @ w["signal"].T + gate @ w["gate"].T
        encoded *= 1 - f["encoded"] ** 2
        return {
            "encode": f["scaled"].T @ encoded,
            "encode_bias": encoded.sum(axis=0),
            "signal": f["encoded"].T @ signal,
            "gate": f["encoded"].T @ gate,
            "attend": (f["signal"] * f["gate"]).T @ attention,
            "output": f["document"].T @ error,
            "output_bias": error.sum(),
        }


def train(documents: list[np.ndarray], labels: np.ndarray, share: float = 0.5, steps: int = STEPS) -> QualityModel:
    """Fit on documents given as passage features, both labels drawn equally often.

    ``share`` is the part of label 1 in the population; the classifier's
    constant is moved so that scores are probabilities there.
    """
    rng = np.random.default_rng(1)
    everything = np.concatenate(documents)

    def draw(*shape: int) -> np.ndarray:
        return (rng.normal(0, 1, shape) / np.sqrt(shape[0])).astype(np.float32)

    model = QualityModel(
        {
            "mean": everything.mean(axis=0),
            "spread": everything.std(axis=0) + 0.01,
            "encode": draw(everything.shape[1], ENCODING),
            "encode_bias": np.zeros(ENCODING, np.float32),
            "signal": draw(ENCODING, GATES),
            "gate": draw(ENCODING, GATES),
            "attend": draw(GATES),
            "output": draw(ENCODING),
            "output_bias": np.float32(0),
        }
    )
    w = model.weights
    learned = [k for k in w if k not in ("mean", "spread")]
    mean, square = ({k: np.zeros_like(w[k]) for k in learned} for _ in range(2))
    by_label = [np.flatnonzero(labels == value) for value in (0, 1)]
    for t in range(1, steps + 1):
        rows = np.concatenate([rng.choice(members, BATCH // 2) for members in by_label])
        chosen = [documents[i] for i in rows]
        starts = np.cumsum([0, *map(len, chosen[:-1])])
        for k, g in model.gradient(np.concatenate(chosen), starts, labels[rows]).items():
            if k != "output_bias":
                g = g + 1e-4 * w[k]
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g * g
            w[k] = w[k] - 0.003 * (mean[k] / (1 - 0.9**t)) / (np.sqrt(square[k] / (1 - 0.999**t)) + 1e-8)
    w["output_bias"] = w["output_bias"] + np.log(share / (1 - share))
    return model


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample_per_label: int = SAMPLE_PER_LABEL,
) -> QualityModel:
    """Fit on about ``sample_per_label`` documents of label 0 and of label 1, chosen by a hash of ``key``.

    At most ``SAMPLE_CHARS`` characters are taken from each chosen text, from a
    place that the hash decides, so the sample has a fixed bound.  Null texts
    are empty; labels other than 0 and 1 are left out.  With documents of one
    label only, every score is that label; without any, it is 0.5.
    """
    rated = labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & F.col("key").isNotNull()
    )
    counts = {r["label"]: r["count"] for r in rated.groupBy("label").count().collect()}
    grain = 1_000_000
    hashed = F.xxhash64("key")
    limit = F.lit(0)
    for value, n in counts.items():
        limit = F.when(F.col("label") == value, int(grain * min(1.0, sample_per_label / n))).otherwise(limit)
    chosen = rated.where(F.pmod(hashed, F.lit(grain)) < limit).limit(4 * sample_per_label)
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    start = F.pmod(F.shiftright(hashed, 24), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))).cast("int") + 1
    sample = (
        docs.select(F.col(f"`{key}`").alias("key"), body.alias("text"))
        .join(F.broadcast(chosen), "key")
        .select(hashed.alias("hash"), "label", F.substring(F.col("text"), start, F.lit(SAMPLE_CHARS)).alias("text"))
        .limit(4 * sample_per_label)
        .collect()
    )
    sample.sort()
    known = {r["label"] for r in sample}
    if len(known) < 2:
        return QualityModel({}, float(known.pop()) if known else 0.5)
    return train(
        [describe(to_passages(r["text"])) for r in sample],
        np.array([r["label"] for r in sample], np.float32),
        counts[1] / (counts[0] + counts[1]),
    )


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key`` and ``score``, the probability of label 1 for its whole text.

    Null and empty texts are scored as one empty passage.  Repeated rows are
    answered each, other columns are not returned, and no documents give no
    rows.
    """
    kind = column_type(docs, key)
    fields = [("key", to_arrow_type(kind)), ("score", pa.float64())]

    def answers(keys: list, texts: list[str]) -> pa.RecordBatch:
        if not model.weights:
            return to_batch(((k, model.prior) for k in keys), fields)
        passages = [to_passages(t) for t in texts]
        starts = np.cumsum([0, *map(len, passages[:-1])])
        scores = model.forward(describe(np.concatenate(passages)), starts)["score"]
        return to_batch(zip(keys, np.clip(scores.astype(float), 0, 1).tolist()), fields)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts, size = [], [], 0
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(k)
                texts.append(t.as_py() or "")
                size += len(texts[-1])
                if size > 2_000_000:
                    yield answers(keys, texts)
                    keys, texts, size = [], [], 0
            if keys:
                yield answers(keys, texts)

    source = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    return source.mapInArrow(predict, f"key {kind.simpleString()}, score double").withColumnRenamed("key", key)


def is_held_out(key: str = "doc_id") -> Column:
    """True for the quarter of the documents whose labels no model is fitted on."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model of the labelled documents that are not held out."""
    docs = documents(spark, folder, ["doc_id", "text"])
    labels = read_table(spark, folder, "labels", ["doc_id", "quality"]).where(~is_held_out())
    scored = score_quality(docs, fit_quality_model(docs, labels))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
