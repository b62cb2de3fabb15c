"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after another; each linear model sees the
document's words and word beginnings plus the probabilities of the categories
before it. While training, those probabilities come from models that were
fitted without the document (out of fold), so later links learn from
predictions as uncertain as they will be in use.

Only the last category, ``toxic``, is labelled. The ones before it are weakly
labelled: a toxic document belongs to them if it holds one of their seed words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm import words as W
from ordermill.llm.labelled import labelled_sample

#: Seed words of the weakly labelled categories, in the chain's order.
SEEDS = {
    "insult": ["clown", "idiot", "loser", "moron", "stupid"],
    "contempt": ["disgusting", "pathetic", "scum", "trash", "worthless"],
}
CATEGORIES = [*SEEDS, "toxic"]
#: Labelled documents of each class used for training, at most.
SAMPLE_PER_CLASS = 2000
#: Words and word beginnings that a model may weigh, at most.
VOCABULARY = 4096
#: Log-likelihood ratio that a term must reach; chance alone rarely gives as much.
LEAST_GAIN = 16.0
#: Lengths in bytes of the word beginnings, which catch inflected forms.
BEGINNINGS = (4, 5, 6)
FOLDS = 4
#: Bytes of training texts whose terms are held at once; these take about 25 times as much memory.
PART_BYTES = 1 << 19
#: Everything but ASCII letters and digits and non-ASCII characters separates words.
SEPARATORS = np.array([b < 0x30 or 0x3A <= b <= 0x60 or 0x7B <= b <= 0x7F for b in range(256)])


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and word beginnings of each text, and the text each is from."""
    found = W.words_of(texts, SEPARATORS)
    text, length = found.text_of_word(), found.end - found.start
    hashes, texts_of = [found.hashes], [text]
    for n in BEGINNINGS:
        long = length >= n
        start = found.start[long]
        hashes.append(W.mix(W.hash_spans(found.data, start, start + n) + np.uint64(n)))
        texts_of.append(text[long])
    return np.concatenate(hashes), np.concatenate(texts_of)


class Vocabulary:
    """Terms with a number each; unknown terms are dismissed by a bitmap before any search."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.sort(terms)
        self.known = np.zeros(1 << 20, dtype=bool)
        self.known[self.terms >> np.uint64(44)] = True

    def presence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, term number) pairs."""
        hashes, text = _terms(texts)
        maybe = np.flatnonzero(self.known[hashes >> np.uint64(44)])
        number = np.searchsorted(self.terms, hashes[maybe])
        number[number == len(self.terms)] = 0
        hit = self.terms[number] == hashes[maybe] if len(self.terms) else np.zeros(len(maybe), bool)
        pairs = np.unique(text[maybe[hit]] * len(self.terms) + number[hit])
        return pairs // max(1, len(self.terms)), pairs % max(1, len(self.terms))


def _probability(weights: np.ndarray, earlier: np.ndarray, text: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
    """weights: of the terms, then of the earlier categories, then the constant."""
    terms = len(weights) - earlier.shape[1] - 1
    raw = np.bincount(text, weights[term], minlength=n) + earlier @ weights[terms:-1] + weights[-1]
    return 1 / (1 + np.exp(-np.clip(raw, -40, 40)))


def _fit(text, term, n_terms, earlier, label, importance, steps=300, rate=0.1, decay=2e-5) -> np.ndarray:
    """Logistic regression with full-batch Adam and an L2 penalty."""
    weights = np.zeros(n_terms + earlier.shape[1] + 1)
    slow, fast = np.zeros_like(weights), np.zeros_like(weights)
    share = importance / importance.sum()
    for step in range(1, steps + 1):
        off = (_probability(weights, earlier, text, term, len(label)) - label) * share
        slope = np.concatenate([np.bincount(term, off[text], minlength=n_terms), earlier.T @ off, [off.sum()]])
        slope[:-1] += decay * weights[:-1]
        slow, fast = 0.9 * slow + 0.1 * slope, 0.999 * fast + 0.001 * slope ** 2
        weights -= rate * (slow / (1 - 0.9 ** step)) / (np.sqrt(fast / (1 - 0.999 ** step)) + 1e-8)
    return weights


class ToxicityChain:
    """The vocabulary and one weight vector per category."""

    def __init__(self, vocabulary: Vocabulary, weights: list[np.ndarray]):
        self.vocabulary, self.weights = vocabulary, weights

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        text, term = self.vocabulary.presence(texts)
        out = np.zeros((len(texts), 0))
        for weights in self.weights:
            out = np.column_stack([out, _probability(weights, out, text, term, len(texts))])
        return out


def _choose_terms(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """The terms whose presence tells most about the label, by log-likelihood ratio."""
    terms, of_toxic, of_rest = np.zeros(0, np.uint64), np.zeros(0), np.zeros(0)
    for at, part in W.slices(texts, PART_BYTES):
        hashes, text = _terms(part)
        order = np.lexsort([text, hashes])
        hashes, text = hashes[order], text[order]
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        label = toxic[at + text[new]]
        terms, where = np.unique(np.concatenate([terms, hashes[new]]), return_inverse=True)
        of_toxic = np.bincount(where, np.concatenate([of_toxic, label]), minlength=len(terms))
        of_rest = np.bincount(where, np.concatenate([of_rest, 1 - label]), minlength=len(terms))
    share = (of_toxic + of_rest) / len(toxic)
    gain = 2 * (of_toxic * np.log(np.maximum(of_toxic, 1e-9) / (toxic.sum() * share))
                + of_rest * np.log(np.maximum(of_rest, 1e-9) / ((1 - toxic).sum() * share)))
    best = np.argsort(-gain, kind="stable")[:VOCABULARY]
    return terms[best[gain[best] > LEAST_GAIN]]


def _presence(vocabulary: Vocabulary, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``vocabulary.presence`` of many texts, part by part."""
    found = [(at + text, term) for at, part in W.slices(texts, PART_BYTES) for text, term in [vocabulary.presence(part)]]
    text, term = map(np.concatenate, zip(*found, strict=True))
    return text, term


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityChain:
    """Train on at most ``per_class`` documents of each ``labels.toxic``; without labels nothing is toxic."""
    rows = labelled_sample(docs, labels, "toxic", per_class).toArrow().sort_by("doc_id")
    label = rows["label"].to_numpy().astype(float)
    texts = rows["text"].combine_chunks()
    if len(set(label)) < 2:
        return ToxicityChain(Vocabulary(np.zeros(0, np.uint64)),
                             [np.r_[np.zeros(k), -3.0] for k in range(len(CATEGORIES))])
    # Milder weights than the classes' true shares: a missed toxic document costs more than a doubtful one.
    importance = np.sqrt(rows["weight"].to_numpy())
    vocabulary = Vocabulary(_choose_terms(texts, label))
    text, term = _presence(vocabulary, texts)
    n, n_terms, fold = len(label), len(vocabulary.terms), np.arange(len(label)) % FOLDS
    earlier, weights = np.zeros((n, 0)), []
    for category in CATEGORIES:
        wanted = label
        if category in SEEDS:
            seeds = W.words_of(pa.array(SEEDS[category]), SEPARATORS).hashes
            held, _ = _presence(Vocabulary(np.unique(seeds)), texts)
            wanted = label * (np.bincount(held, minlength=n) > 0)
        unseen = np.zeros(n)
        for f in range(FOLDS):
            out, own = fold == f, np.flatnonzero(fold != f)
            place = np.full(n, -1)
            place[own] = np.arange(len(own))
            inside = place[text] >= 0
            fitted = _fit(place[text[inside]], term[inside], n_terms, earlier[own], wanted[own], importance[own])
            unseen[out] = _probability(fitted, earlier, text, term, n)[out]
        weights.append(_fit(text, term, n_terms, earlier, wanted, importance))
        earlier = np.column_stack([earlier, unseen])
    return ToxicityChain(vocabulary, weights)


def score_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """Score every whole text.

    Returns one row per row of ``docs``: ``doc_id``, ``score`` (probability of
    being toxic), ``predicted`` (1 from 0.5 on) and each earlier category's
    probability. NULL texts count as empty.
    """
    earlier = CATEGORIES[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in W.slices(batch.column(1)):
                p = chain.probabilities(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(p[:, -1]),
                     pa.array((p[:, -1] >= 0.5).astype(np.int32)), *(pa.array(p[:, k]) for k in range(len(earlier)))],
                    names=["doc_id", "score", "predicted", *earlier])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, score double, predicted int, " + ", ".join(f"{c} double" for c in earlier))
