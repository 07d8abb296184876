"""Score document quality by gated attention over passages.

A document is a bag of passages and only the document has a label. Every passage
is encoded, a gate decides how much each one matters, and the weighted mean of the
encodings gives the score. One bad table in a long clean text thus weighs as
much as the labels say it should.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from kestrel.llm.labelled import labelled_sample
from kestrel.llm.tokens import byte_table, span_hashes, text_chunks, word_spans

PASSAGE_WORDS = 64
#: A word counts as repeated if it equals one of so many words before it.
REPEAT_LAGS = 4

#: Classes of bytes whose shares describe a passage: five groups, then every punctuation sign.
_GROUPS = (string.ascii_lowercase, string.ascii_uppercase, string.digits, " \t\r\x0b\x0c", "\n")
N_CLASSES = len(_GROUPS) + 1 + len(string.punctuation)
N_FEATURES = N_CLASSES + REPEAT_LAGS + 3


def _byte_classes() -> np.ndarray:
    classes = np.full(256, len(_GROUPS), np.uint8)
    for i, group in enumerate(_GROUPS):
        classes[list(group.encode())] = i
    classes[list(string.punctuation.encode())] = np.arange(len(string.punctuation)) + len(_GROUPS) + 1
    return classes


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Describe every passage by its signs, repeats and lengths; also each text's first passage.

    A passage is PASSAGE_WORDS words or the rest of the text. A text without
    words is one passage of zeros.
    """
    folded, starts, ends, first = word_spans(texts, byte_table())
    words = np.diff(first)
    passages = np.maximum(1, -(-words // PASSAGE_WORDS))
    bounds = np.r_[0, np.cumsum(passages)]
    owner = np.repeat(np.arange(len(words)), passages)
    inner = np.arange(bounds[-1]) - bounds[owner]
    begin = first[owner] + inner * PASSAGE_WORDS
    n_words = np.minimum(first[owner + 1] - begin, PASSAGE_WORDS)
    place = np.repeat(np.arange(bounds[-1]), n_words)

    features = np.zeros((bounds[-1], N_FEATURES), np.float32)
    lengths = ends - starts
    n_bytes = np.bincount(place, lengths, bounds[-1])
    inside = np.repeat(place, lengths)
    classes = _byte_classes()[folded[:-8][folded[:-8] != 0]]
    shares = np.bincount(inside * N_CLASSES + classes, minlength=bounds[-1] * N_CLASSES).reshape(-1, N_CLASSES)
    features[:, :N_CLASSES] = shares / np.maximum(n_bytes, 1)[:, None]
    hashes = span_hashes(folded, starts, ends)
    for lag in range(1, REPEAT_LAGS + 1):
        same = (hashes[lag:] == hashes[:-lag]) & (place[lag:] == place[:-lag])
        features[:, N_CLASSES + lag - 1] = np.bincount(place[lag:], same, bounds[-1]) / np.maximum(n_words, 1)
    features[:, -3] = np.log1p(n_bytes / np.maximum(n_words, 1))
    features[:, -2] = np.bincount(place, lengths == 1, bounds[-1]) / np.maximum(n_words, 1)
    features[:, -1] = n_words / PASSAGE_WORDS
    return features, bounds


@dataclass(frozen=True)
class QualityModel:
    """Scaling of the passage features and the weights of encoder, gate and output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is of good quality."""
        features, bounds = passage_features(texts)
        return _forward(self.weights, (features - self.mean) / self.scale, bounds)["score"]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(w: dict[str, np.ndarray], x: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Encode passages, weigh them by gated attention and score the documents."""
    code = np.tanh(x @ w["encode"] + w["encode_bias"])
    view, gate = np.tanh(code @ w["view"]), _sigmoid(code @ w["gate"])
    energy = (view * gate) @ w["attend"]
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    energy = np.exp(energy - np.maximum.reduceat(energy, bounds[:-1])[owner])
    share = energy / np.add.reduceat(energy, bounds[:-1])[owner]
    whole = np.add.reduceat(code * share[:, None], bounds[:-1], axis=0)
    return {"code": code, "view": view, "gate_on": gate, "share": share, "owner": owner, "whole": whole, "score": _sigmoid(whole @ w["out"] + w["out_bias"])}


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, bounds: np.ndarray, labels: np.ndarray, decay: float) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss with weight decay."""
    f = _forward(w, x, bounds)
    error = (f["score"] - labels) / len(labels)
    d_whole = error[:, None] * w["out"]
    spread = d_whole[f["owner"]]
    d_share = (spread * f["code"]).sum(axis=1)
    d_energy = f["share"] * (d_share - np.add.reduceat(d_share * f["share"], bounds[:-1])[f["owner"]])
    d_view = d_energy[:, None] * w["attend"] * f["gate_on"] * (1 - f["view"] ** 2)
    d_gate = d_energy[:, None] * w["attend"] * f["view"] * f["gate_on"] * (1 - f["gate_on"])
    d_code = (spread * f["share"][:, None] + d_view @ w["view"].T + d_gate @ w["gate"].T) * (1 - f["code"] ** 2)
    found = {
        "encode": x.T @ d_code,
        "encode_bias": d_code.sum(axis=0),
        "view": f["code"].T @ d_view,
        "gate": f["code"].T @ d_gate,
        "attend": (f["view"] * f["gate_on"]).T @ d_energy,
        "out": f["whole"].T @ error,
        "out_bias": error.sum(),
    }
    return {k: g + decay * w[k] for k, g in found.items()}


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 64 << 10,
    hidden: int = 16,
    rounds: int = 300,
    rate: float = 0.02,
    decay: float = 1e-4,
    seed: int = 5,
) -> QualityModel:
    """Learn `labels.quality` from at most `max_rows` labelled documents of up to `max_bytes` each.

    Passages are described in Spark; the driver gets their features only. With
    no labelled row at all, every document scores 0.5.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            features, bounds = passage_features(chunk.column("text"))
            packed = [features[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), chunk.column("label"), pa.array(packed, pa.binary())], names=["doc_id", "label", "features"])

    sample = labelled_sample(docs, labels, "quality", max_rows, max_bytes)
    kind = sample.schema["doc_id"].dataType.simpleString()
    bags = sample.mapInArrow(describe, f"doc_id {kind}, label double, features binary").orderBy("doc_id", "features").collect()
    draw = np.random.default_rng(seed)
    shapes = {"encode": (N_FEATURES, hidden), "encode_bias": hidden, "view": (hidden, hidden), "gate": (hidden, hidden), "attend": hidden, "out": hidden, "out_bias": 1}
    weights = {k: (draw.normal(0, 0.2, shape) if bags and "bias" not in k else np.zeros(shape)).astype(np.float32) for k, shape in shapes.items()}
    if not bags:
        return QualityModel(np.zeros(N_FEATURES, np.float32), np.ones(N_FEATURES, np.float32), weights)
    parts = [np.frombuffer(b["features"], np.float32).reshape(-1, N_FEATURES) for b in bags]
    bounds, x = np.r_[0, np.cumsum([len(p) for p in parts])], np.concatenate(parts)
    y = np.array([b["label"] for b in bags], np.float32)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 0.02
    x = (x - mean) / scale
    first = {k: np.zeros_like(v) for k, v in weights.items()}
    second = {k: np.zeros_like(v) for k, v in weights.items()}
    for t in range(1, rounds + 1):
        for k, g in _gradients(weights, x, bounds, y, decay).items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g**2
            step = first[k] / (1 - 0.9**t) / (np.sqrt(second[k] / (1 - 0.99**t)) + 1e-7)
            weights[k] = (weights[k] - rate * step).astype(np.float32)
    return QualityModel(mean, scale, weights)


def score_quality(docs: DataFrame, model: QualityModel, *keep: Column | str) -> DataFrame:
    """Score every whole text: doc_id, the columns `keep` and score, one row per input row.

    The score is 0 to 1, higher for better text. Null and empty texts get the
    score of a passage without words. Repeated rows get equal scores, and an
    empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select("doc_id", *keep, "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            names = chunk.schema.names[:-1]
            scores = shared.value.score(chunk.column("text")).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*(chunk.column(n) for n in names), pa.array(scores)], names=[*names, "score"])

    return rows.mapInArrow(score, StructType(rows.schema.fields[:-1]).add("score", "double"))
