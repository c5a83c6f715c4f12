"""Language identification by a small convolutional network over bytes.

Every text is read whole, in windows of fixed length.  Filters of several
widths slide over the embedded bytes of a window, the strongest response of
each filter is kept, and a softmax turns these into one probability per
language; a text's probabilities are the mean over its windows.

The network is fitted with numpy on one window from each of a bounded number
of labelled texts.  Its few thousand weights travel with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.arrow import column_type, to_arrow_type, to_batch
from canopy.sources.tables import documents

UNKNOWN = "und"
WINDOW = 256
EMBEDDING = 8
WIDTHS = (2, 3, 4, 5)
FILTERS = 16
SAMPLE_PER_LANGUAGE = 2_000
STEPS = 400
BATCH = 128
# Windows scored at once, which bounds a task's memory.
CHUNK = 128


@dataclass
class LanguageModel:
    """Languages in order of the output columns, and the network's weights."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Embedded bytes below the widest filter, for every position of every window."""
        embedded = self.weights["embedding"][windows]
        n, length, size = embedded.shape
        step = embedded.strides
        return np.lib.stride_tricks.as_strided(
            embedded, (n, length - max(WIDTHS) + 1, max(WIDTHS) * size), step, writeable=False
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """One row per window; windows are rows of bytes, padded with zeros."""
        w = self.weights
        out = []
        for i in range(0, len(windows), CHUNK):
            strongest = (self._patches(windows[i : i + CHUNK]) @ w["filters"]).max(axis=1) + w["bias"]
            out.append(_softmax(np.maximum(strongest, 0) @ w["output"] + w["output_bias"]))
        return np.concatenate(out)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def to_windows(text: str) -> np.ndarray:
    """All UTF-8 bytes of a text, ASCII letters in lower case, as rows of ``WINDOW`` bytes."""
    data = text.encode("utf-8", "replace").lower()
    rows = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = STEPS) -> LanguageModel:
    """Fit the network by stochastic gradient steps (Adam) on the cross-entropy."""
    rng = np.random.default_rng(1)
    reach, count = max(WIDTHS) * EMBEDDING, len(WIDTHS) * FILTERS
    # A narrow filter is a wide one whose last weights stay zero.
    mask = np.concatenate([np.repeat(np.arange(reach)[:, None] < w * EMBEDDING, FILTERS, 1) for w in WIDTHS], axis=1)

    def draw(*shape: int) -> np.ndarray:
        return rng.normal(0, 1, shape).astype(np.float32)

    weights = {
        "embedding": draw(256, EMBEDDING) * 0.5,
        "filters": draw(reach, count) * mask * 0.3,
        "bias": np.zeros(count, np.float32),
        "output": draw(count, len(languages)) * 0.1,
        "output_bias": np.zeros(len(languages), np.float32),
    }
    model = LanguageModel(languages, weights)
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    for t in range(1, steps + 1):
        rows = rng.integers(0, len(windows), BATCH)
        x, y = windows[rows], labels[rows]
        patches = model._patches(x)
        responses = patches @ weights["filters"]
        at = responses.argmax(axis=1)
        hidden = np.maximum(np.take_along_axis(responses, at[:, None], 1)[:, 0] + weights["bias"], 0)
        error = _softmax(hidden @ weights["output"] + weights["output_bias"])
        error[np.arange(BATCH), y] -= 1
        error /= BATCH
        back = (error @ weights["output"].T) * (hidden > 0)
        chosen = patches[np.arange(BATCH)[:, None], at]
        # The gradient reaches only the bytes below each filter's strongest response.
        to_bytes = (back[:, :, None] * weights["filters"].T).reshape(-1, EMBEDDING)
        below = x[np.arange(BATCH)[:, None, None], at[:, :, None] + np.arange(max(WIDTHS))].reshape(-1)
        embedding = np.zeros_like(weights["embedding"])
        np.add.at(embedding, below, to_bytes)
        gradient = {
            "embedding": embedding,
            "filters": np.einsum("bfk,bf->kf", chosen, back) * mask,
            "bias": back.sum(axis=0),
            "output": hidden.T @ error,
            "output_bias": error.sum(axis=0),
        }
        for k, g in gradient.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g * g
            weights[k] -= 0.01 * (mean[k] / (1 - 0.9**t)) / (np.sqrt(square[k] / (1 - 0.999**t)) + 1e-8)
    return model


def fit_language_model(
    labelled: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "lang",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Fit on about ``sample_per_language`` texts of each language, chosen by a hash of ``key``.

    One stretch of ``WINDOW`` characters is taken from each chosen text, so the
    sample's size has a fixed bound.  Rows without a label, or without a letter
    in the text, are left out.  No usable rows give a model without languages.
    """
    rows = labelled.select(
        F.col(f"`{label}`").alias("label"),
        F.col(f"`{text}`").alias("text"),
        F.xxhash64(F.col(f"`{key}`")).alias("hash"),
    ).where(F.col("label").isNotNull())
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not counts:
        return LanguageModel([], {})
    grain = 1_000_000
    limit = F.lit(0)
    for name, n in counts.items():
        limit = F.when(F.col("label") == name, int(grain * min(1.0, sample_per_language / n))).otherwise(limit)
    start = F.pmod(F.shiftright("hash", 24), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    sample = (
        rows.where(F.pmod("hash", F.lit(grain)) < limit)
        .where(F.col("text").rlike(r"\p{L}"))
        .select("hash", "label", F.substring(F.col("text"), start, F.lit(WINDOW)).alias("text"))
        .limit(2 * sample_per_language * len(counts))
        .collect()
    )
    sample.sort()
    languages = sorted({r["label"] for r in sample})
    if not languages:
        return LanguageModel([], {})
    windows = np.concatenate([to_windows(r["text"])[:1] for r in sample])
    labels = np.array([languages.index(r["label"]) for r in sample])
    # Every language weighs the same, however few texts it has.
    share = np.bincount(labels, minlength=len(languages))
    repeats = np.concatenate([np.resize(np.flatnonzero(labels == i), share.max()) for i in range(len(languages))])
    return train(windows[repeats], labels[repeats], languages)


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``lang_pred`` and ``score``, the mean probability of that language.

    A text that is null, empty or without a letter is ``und`` with score 0, as
    is every text if the model knows no language.  Repeated rows are answered
    each, other columns are not returned, and no documents give no rows.
    """
    kind = column_type(docs, key)
    fields = [("key", to_arrow_type(kind)), ("lang_pred", pa.string()), ("score", pa.float64())]

    def answers(keys: list, texts: list) -> pa.RecordBatch:
        windows = [to_windows(t) for t in texts]
        ends = np.cumsum([len(w) for w in windows])
        chances = np.add.reduceat(model.probabilities(np.concatenate(windows)), np.concatenate([[0], ends[:-1]]))
        chances = chances / np.diff(ends, prepend=0)[:, None]
        best = chances.argmax(axis=1)
        scores = np.clip(chances.max(axis=1).astype(float), 0, 1)
        return to_batch(zip(keys, [model.languages[i] for i in best], scores.tolist()), fields)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts, size = [], [], 0
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                body = t.as_py()
                if body is None or not model.languages:
                    yield to_batch([(k, UNKNOWN, 0.0)], fields)
                    continue
                keys.append(k)
                texts.append(body)
                size += len(body)
                if size > 2_000_000:
                    yield answers(keys, texts)
                    keys, texts, size = [], [], 0
            if keys:
                yield answers(keys, texts)

    # Only texts with a letter are worth sending to Python.
    readable = F.when(F.col(f"`{text}`").rlike(r"\p{L}"), F.col(f"`{text}`"))
    source = docs.select(F.col(f"`{key}`").alias("key"), readable.alias("text"))
    predicted = source.mapInArrow(predict, f"key {kind.simpleString()}, lang_pred string, score double")
    return predicted.withColumnRenamed("key", key)


def is_held_out(key: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model is fitted on."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model of the documents that are not held out."""
    docs = documents(spark, folder, ["doc_id", "text", "lang"])
    model = fit_language_model(docs.where(~is_held_out()))
    return identify_languages(docs, model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
