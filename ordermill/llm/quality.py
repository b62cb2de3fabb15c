"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label. Every passage is
described by the make-up of its characters and words and encoded by a small
layer; a gated attention layer weighs the passages, and the weighted sum of
their encodings gives the document's score. One bad stretch of an otherwise
sound text can thus decide, and the weights tell which one did.

The model is trained on a bounded sample of labelled documents and then scores
every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm import words as W
from ordermill.llm.labelled import labelled_sample

PASSAGE_WORDS = 64
#: Labelled documents of each class used for training, at most.
SAMPLE_PER_CLASS = 1000

#: Kinds of characters whose shares describe a passage.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r", ".,;:", "!?", "'\"()-",
         "*#$%&@^~", "|<>[]{}=_+/\\`"]
N_FEATURES = len(KINDS) + 6


def _kind_of_byte() -> np.ndarray:
    kind = np.full(256, len(KINDS), dtype=np.uint8)
    for k, chars in enumerate(KINDS):
        kind[list(chars.encode())] = k
    return kind


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and the number of passages before each text; a text without words has one."""
    found = W.words_of(texts, fold=False)
    counts = np.diff(found.first)
    per_text = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(per_text)])
    number = np.arange(first[-1]) - np.repeat(first[:-1], per_text)
    word = np.repeat(found.first[:-1], per_text) + number * PASSAGE_WORDS
    last_word = np.minimum(word + PASSAGE_WORDS, np.repeat(found.first[1:], per_text))
    ends = np.repeat(found.offsets[1:], per_text)
    starts = np.concatenate([found.start, [0]])
    begin = np.where(number == 0, np.repeat(found.offsets[:-1], per_text), starts[np.minimum(word, len(found.start))])
    stop = np.where(last_word < np.repeat(found.first[1:], per_text),
                    starts[np.minimum(last_word, len(found.start))], ends)

    def sums(flags: np.ndarray, at: np.ndarray, to: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[to] - total[at]

    kind = _kind_of_byte()[found.data]
    size, n = np.maximum(stop - begin, 1), np.maximum(last_word - word, 1)
    out = np.empty((len(begin), N_FEATURES))
    for k in range(len(KINDS) + 1):
        out[:, k] = sums(kind == k, begin, stop) / size
    again = np.zeros(len(found.hashes), dtype=bool)
    again[1:] = found.hashes[1:] == found.hashes[:-1]
    own = W.mix(found.hashes + found.text_of_word().astype(np.uint64) * np.uint64(11))
    seen = np.ones(len(own), dtype=bool)
    seen[np.unique(own, return_index=True)[1]] = False
    out[:, -5] = sums(again, word, last_word) / n
    out[:, -4] = sums(seen, word, last_word) / n
    out[:, -3] = np.log1p(sums(found.end - found.start, word, last_word) / n)
    out[:, -2] = np.log1p(last_word - word)
    out[:, -1] = np.log1p(np.repeat(counts, per_text))
    return out, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class AttentionModel:
    """Gated attention over passage encodings, trained with full-batch Adam."""

    def __init__(self, hidden: int = 16, gates: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        shape = {"encode": (N_FEATURES, hidden), "encode_bias": (hidden,), "value": (hidden, gates),
                 "gate": (hidden, gates), "weigh": (gates,), "out": (hidden,), "bias": (1,)}
        self.parts = {k: rng.normal(0, 0.3, s) if "bias" not in k else np.zeros(s) for k, s in shape.items()}
        self.mean, self.scale = np.zeros(N_FEATURES), np.ones(N_FEATURES)

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict:
        p, text = self.parts, np.repeat(np.arange(len(first) - 1), np.diff(first))
        h = np.tanh(x @ p["encode"] + p["encode_bias"])
        value, gate = np.tanh(h @ p["value"]), _sigmoid(h @ p["gate"])
        raw = (value * gate) @ p["weigh"]
        weight = np.exp(raw - np.maximum.reduceat(raw, first[:-1])[text])
        weight /= np.add.reduceat(weight, first[:-1])[text]
        bag = np.add.reduceat(weight[:, None] * h, first[:-1], axis=0)
        return {"text": text, "h": h, "value": value, "gate": gate, "weight": weight, "bag": bag,
                "score": _sigmoid(bag @ p["out"] + p["bias"])}

    def score(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's score and each passage's attention weight."""
        found = self._forward((x - self.mean) / self.scale, first)
        return found["score"], found["weight"]

    def fit(self, x: np.ndarray, first: np.ndarray, label: np.ndarray, importance: np.ndarray,
            steps: int = 250, rate: float = 0.03, decay: float = 1e-4) -> AttentionModel:
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        x, p = (x - self.mean) / self.scale, self.parts
        importance = importance / importance.sum()
        slow = {k: np.zeros_like(v) for k, v in p.items()}
        fast = {k: np.zeros_like(v) for k, v in p.items()}
        for step in range(1, steps + 1):
            s = self._forward(x, first)
            text, h, weight = s["text"], s["h"], s["weight"]
            off = (s["score"] - label) * importance
            to_bag = np.outer(off, p["out"])[text]
            pull = (h * to_bag).sum(axis=1)
            to_raw = weight * (pull - np.add.reduceat(weight * pull, first[:-1])[text])
            to_mix = np.outer(to_raw, p["weigh"])
            to_value = to_mix * s["gate"] * (1 - s["value"] ** 2)
            to_gate = to_mix * s["value"] * s["gate"] * (1 - s["gate"])
            to_h = (weight[:, None] * to_bag + to_value @ p["value"].T + to_gate @ p["gate"].T) * (1 - h ** 2)
            slopes = {"encode": x.T @ to_h, "encode_bias": to_h.sum(axis=0), "value": h.T @ to_value,
                      "gate": h.T @ to_gate, "weigh": (s["value"] * s["gate"]).T @ to_raw,
                      "out": s["bag"].T @ off, "bias": np.array([off.sum()])}
            for k, slope in slopes.items():
                slope = slope + decay * p[k]
                slow[k] = 0.9 * slow[k] + 0.1 * slope
                fast[k] = 0.999 * fast[k] + 0.001 * slope ** 2
                p[k] = p[k] - rate * (slow[k] / (1 - 0.9 ** step)) / (np.sqrt(fast[k] / (1 - 0.999 ** step)) + 1e-8)
        return self


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> AttentionModel:
    """Train on at most ``per_class`` documents of each ``labels.quality``; without labels all scores are even."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in W.slices(batch.column("text")):
                x, first = passages(texts)
                own = [x[first[i]:first[i + 1]].ravel() for i in range(len(texts))]
                rest = [batch.column(c).slice(at, len(texts)) for c in ("doc_id", "label", "weight")]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(own, pa.list_(pa.float64()))],
                                                 names=["doc_id", "label", "weight", "x"])

    rows = labelled_sample(docs, labels, "quality", per_class) \
        .mapInArrow(run, "doc_id long, label int, weight double, x array<double>").toArrow().to_pandas() \
        .sort_values("doc_id", kind="stable")
    model = AttentionModel()
    if rows.label.nunique() < 2:
        model.parts = {k: np.zeros_like(v) for k, v in model.parts.items()}
        return model
    bags = [np.asarray(x).reshape(-1, N_FEATURES) for x in rows.x]
    first = np.concatenate([[0], np.cumsum([len(b) for b in bags])])
    return model.fit(np.concatenate(bags), first, rows.label.to_numpy(float), rows.weight.to_numpy(float))


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Score every whole text.

    Returns one row per row of ``docs``: ``doc_id``, ``score`` (0 to 1, higher
    is better), ``predicted`` (1 from 0.5 on), ``n_passages`` and
    ``weightiest`` (number of the passage that had most influence, from 0).
    NULL texts count as empty; a text without words is one empty passage.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in W.slices(batch.column(1)):
                x, first = passages(texts)
                score, weight = model.score(x, first)
                top = [int(weight[first[i]:first[i + 1]].argmax()) for i in range(len(texts))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(score), pa.array((score >= 0.5).astype(np.int32)),
                     pa.array(np.diff(first)), pa.array(top, pa.int64())],
                    names=["doc_id", "score", "predicted", "n_passages", "weightiest"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, score double, predicted int, n_passages long, weightiest long")
