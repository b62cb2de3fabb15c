"""A word language model with Katz backoff, trained on a corpus and applied to all of it.

Texts are cut into slices. A slice counts its own words and pairs of words,
sends each distinct one once to the partition that adds up the counts of all
slices, and gets the totals back. However often a word or pair stands in the
corpus, a partition thus sees it once a slice. The backoff weights of the
histories are added up and returned in the same way.

A word's probability after the word before it is its Good-Turing discounted
relative frequency there if the two were seen together; otherwise the model
backs off to the word's own discounted frequency, times a weight that makes the
history's probabilities sum to exactly one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm import words as W
from ordermill.llm.labelled import fold
from ordermill.llm.storage import stored

#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Word positions for each partition of the totals, and the least number of partitions.
POSITIONS, LEAST_PARTITIONS = 1_500_000, 96
SLICE = 8 << 20
END, START = np.uint64(0x5EED0E4D), np.uint64(0x5EED57A7)
NO_ID = -(1 << 63)
SLICE_COLUMNS = "slice long, n long, tokens binary, words binary, docs binary"


def _squeeze(*columns: np.ndarray) -> bytes:
    """Equally long columns, byte by byte of each number, compressed."""
    planes = [c.view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in map(np.ascontiguousarray, columns)]
    return zstandard.compress(b"".join(planes), 1)


def _expand(data: bytes, *types: str) -> list[np.ndarray]:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    n, at, out = len(raw) // sum(np.dtype(t).itemsize for t in types), 0, []
    for t in map(np.dtype, types):
        out.append(np.ascontiguousarray(raw[at:at + n * t.itemsize].reshape(t.itemsize, n).T).view(t).ravel())
        at += n * t.itemsize
    return out


def _steps(ascending: np.ndarray) -> np.ndarray:
    """Differences of ascending 64-bit numbers, which take less room; ``np.cumsum`` restores the numbers."""
    return np.diff(ascending, prepend=np.uint64(0))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, held_out) to slices: each position's word as a number, the words' hashes, and the documents."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        ids = batch.column(0).fill_null(NO_ID).to_numpy()
        held_out = batch.column(2).to_numpy(zero_copy_only=False).astype(np.uint8)
        for at, texts in W.slices(batch.column(1), SLICE):
            found = W.words_of(texts)
            words, token = np.unique(np.insert(found.hashes, found.first[1:], END), return_inverse=True)
            own = slice(at, at + len(texts))
            blobs = [_squeeze(token.astype("<u4")), _squeeze(_steps(words)),
                     _squeeze(ids[own], (np.diff(found.first) + 1).astype("<u4"), held_out[own])]
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([len(token)]), *(pa.array([b], pa.binary()) for b in blobs)],
                                             names=["slice", "n", "tokens", "words", "docs"])
            number += 1


class Slice:
    """A slice's distinct words and pairs, with their counts in its training documents."""

    def __init__(self, row: dict):
        self.token, words = _expand(row["tokens"], "<u4")[0], np.cumsum(_expand(row["words"], "<u8")[0])
        self.doc, length, held_out = _expand(row["docs"], "<i8", "<u4", "u1")
        self.doc_of = np.repeat(np.arange(len(length)), length)
        before = np.concatenate([[0], self.token[:-1]]).astype(np.int64)
        before[np.cumsum(length, dtype=np.int64) - length] = len(words)
        pairs, self.pair_of = np.unique(before * len(words) + self.token, return_inverse=True)
        self.history, self.word = pairs // len(words), pairs % len(words)
        self.histories = W.mix(np.append(words, START))
        training = held_out[self.doc_of] == 0
        # The last bit tells pairs from words.
        self.keys = np.concatenate([self.histories[:-1] & ~np.uint64(1),
                                    W.mix(self.histories[self.history] + words[self.word]) | np.uint64(1)])
        self.counts = np.concatenate([np.bincount(self.token, training, len(words)),
                                      np.bincount(self.pair_of, training, len(pairs))]).astype("<i8")


def _dealt(keys: np.ndarray, partitions: int) -> tuple[np.ndarray, np.ndarray]:
    """The order in which keys are sent, and each one's partition in that order."""
    order = np.argsort(keys)
    return order, ((keys[order] >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)).astype(np.int32)


def _totals(slices: DataFrame, sent: Callable[[dict], tuple[np.ndarray, list[np.ndarray]]], types: list[str],
            partitions: int, name: str, result: Callable[..., list[np.ndarray]] = lambda *sums: list(sums)) -> DataFrame:
    """Add up over all slices what each ``sent`` for its keys, and give back the ``result`` of the sums.

    Returns for each slice and partition the totals of the keys it sent there,
    and whether it is the one slice that answers for a key. ``kinds`` has, once
    a partition, the numbers of words and pairs by count.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                keys, values = sent(row)
                order, place = _dealt(keys, partitions)
                keys, values = keys[order], [v[order] for v in values]
                begin = np.flatnonzero(np.diff(place, prepend=-1))
                blobs = [_squeeze(_steps(keys[a:b]), *(v[a:b] for v in values))
                         for a, b in zip(begin, np.append(begin[1:], len(place)), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(place[begin]), pa.array(np.full(len(begin), row["slice"])),
                                                  pa.array(blobs, pa.binary())], names=["place", "slice", "sent"])

    def add(group: pa.Table) -> pa.Table:
        parts = [_expand(x.as_py(), "<u8", *types) for x in group["sent"]]
        keys = np.concatenate([np.cumsum(p[0]) for p in parts])
        values = [np.concatenate(c) for c in list(zip(*parts, strict=True))[1:]]
        distinct, first, at = np.unique(keys, return_index=True, return_inverse=True)
        sums = [np.bincount(at, v, len(distinct)).astype(t) for v, t in zip(values, types, strict=True)]
        answers = np.zeros(len(keys), np.uint8)
        answers[first] = 1
        stop = np.cumsum([len(p[0]) for p in parts])
        back = result(*sums)
        blobs = [_squeeze(answers[a:b], *(s[at[a:b]] for s in back)) for a, b in zip(np.append(0, stop), stop, strict=False)]
        pair, n = (distinct & np.uint64(1)) == 1, sums[0].astype(np.int64)
        kinds = [np.bincount(x[x <= DISCOUNTED + 1], minlength=DISCOUNTED + 2) for x in (n[~pair], n[pair])]
        kinds = np.concatenate([*kinds, [(n[~pair] > 0).sum(), n[~pair].sum()]]).tolist()
        return pa.table({"slice": group["slice"], "place": group["place"], "totals": pa.array(blobs, pa.binary()),
                         "kinds": pa.array([kinds] + [None] * (len(blobs) - 1), pa.list_(pa.int64()))})

    return stored(slices.mapInArrow(send, "place int, slice long, sent binary").groupBy("place")
                  .applyInArrow(add, "slice long, place int, totals binary, kinds array<long>"), name)


def _returned(slices: DataFrame, totals: DataFrame, name: str) -> DataFrame:
    """``slices`` with their totals, by partition, in the column ``name``."""
    own = totals.groupBy("slice").agg(F.sort_array(F.collect_list(F.struct("place", "totals"))).alias(name))
    return slices.join(own.select("slice", F.col(f"{name}.totals").alias(name)), "slice")


def _received(blobs: list[bytes], keys: np.ndarray, partitions: int, types: list[str]) -> list[np.ndarray]:
    """The totals in the order of ``keys``."""
    order, _ = _dealt(keys, partitions)
    out = []
    for column in zip(*(_expand(b, "u1", *types) for b in blobs), strict=True):
        values = np.concatenate(column)
        out.append(np.empty_like(values))
        out[-1][order] = values
    return out


def discounts(n: np.ndarray) -> np.ndarray:
    """Katz's factors for counts 0 to ``DISCOUNTED`` + 1, from the numbers ``n[r]`` of types counted ``r`` times.

    Where the counts of counts give no factor between 0 and 1, half a count is taken off instead.
    """
    k, r = DISCOUNTED, np.arange(1, DISCOUNTED + 1)
    with np.errstate(all="ignore"):
        rest = (k + 1) * n[k + 1] / n[1]
        factor = ((r + 1) * n[2:k + 2] / (r * n[1:k + 1]) - rest) / (1 - rest)
    good = np.isfinite(factor) & (factor > 0) & (factor < 1)
    return np.concatenate([[0.0], np.where(good, factor, (r - 0.5) / r), [1.0]])


class Unigrams:
    """Discounted word frequencies; what they leave is shared by the estimated number of unseen words."""

    def __init__(self, types: np.ndarray, tokens: int):
        self.factor, self.tokens = discounts(types), max(1, tokens)
        r = np.arange(len(types))
        left = (types * r * (1 - self.factor))[1:DISCOUNTED + 1].sum() / self.tokens if tokens else 1.0
        unseen = max(1.0, types[1] ** 2 / (2 * max(1, types[2])))
        self.unseen = max(left, 0.5 / self.tokens) / unseen

    def probability(self, counts: np.ndarray) -> np.ndarray:
        seen = self.factor[np.minimum(counts, DISCOUNTED + 1)] * counts / self.tokens
        return np.where(counts > 0, seen, self.unseen)


def score_corpus(docs: DataFrame, folds: int, unseen_fold: int) -> DataFrame:
    """Train on the documents outside ``unseen_fold`` and score all of them.

    Words are runs without ASCII white space, A-Z lower-cased; each text ends
    with an end token that counts as one. Returns for each ``doc_id``:
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one unigram log10 probability) and
    ``score`` (the model's log10 probability). NULL texts count as empty. Rows
    that share a ``doc_id``, or have none, are scored together as one document;
    those without belong to the training documents.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(fold(F.col("doc_id"), folds) == unseen_fold, F.lit(False)).alias("held_out"))
    slices = stored(docs.mapInArrow(_slices, SLICE_COLUMNS), "corpus-slices")
    partitions = max(LEAST_PARTITIONS, -(-(slices.agg(F.sum("n")).first()[0] or 0) // POSITIONS))

    def own_counts(row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
        own = Slice(row)
        return own.keys, [own.counts]

    counts = _totals(slices, own_counts, ["<i8"], partitions, "word-counts")
    kinds = dict(counts.select(F.posexplode("kinds").alias("at", "n")).groupBy("at").agg(F.sum("n")).collect())
    *numbers, types, tokens = (kinds.get(i, 0) for i in range(2 * DISCOUNTED + 6))
    unigrams = Unigrams(np.array(numbers[:DISCOUNTED + 2], dtype=float), tokens)
    factor = discounts(np.array(numbers[DISCOUNTED + 2:], dtype=float))
    counted = _returned(slices, counts, "counts")

    def known(row: dict) -> tuple[Slice, np.ndarray, np.ndarray, np.ndarray]:
        """The slice, the corpus counts of its words and pairs, and which pairs it answers for."""
        own = Slice(row)
        answers, n = _received(row["counts"], own.keys, partitions, ["<i8"])
        words = len(own.histories) - 1
        return own, n[:words], n[words:], answers[words:] == 1

    def own_weights(row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
        """For each history: its count, its discounted count, and its followers' own probability."""
        own, word, pair, answers = known(row)
        seen = answers & (pair > 0)
        at, c = own.history[seen], pair[seen]
        return own.histories, [np.bincount(at, v, len(own.histories)) for v in (
            c, c * factor[np.minimum(c, DISCOUNTED + 1)], unigrams.probability(word[own.word[seen]]))]

    def weights(n: np.ndarray, kept: np.ndarray, followers: np.ndarray) -> list[np.ndarray]:
        """Each history's count and backoff weight, negative if nothing was left by discounts and half a count is set aside."""
        left = np.maximum(1 - kept / np.maximum(n, 1), 0)
        weight = np.where(left > 1e-12, left, -0.5 / (n + 0.5)) / np.maximum(1 - followers, 1e-12)
        return [n.astype("<i8"), np.where(n > 0, weight, 1.0)]

    weighed = _returned(counted, _totals(counted, own_weights, ["<f8"] * 3, partitions, "history-weights", weights), "weights")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                own, word, pair, _ = known(row)
                _, n, backoff = _received(row["weights"], own.histories, partitions, ["<i8", "<f8"])
                spare, backoff = np.where(backoff < 0, 0.5 / (n + 0.5), 0), np.abs(backoff)
                at, word = own.history, word[own.word]
                seen = factor[np.minimum(pair, DISCOUNTED + 1)] * pair / np.maximum(n, 1)[at] * (1 - spare)[at]
                chance = np.where(pair > 0, seen, backoff[at] * unigrams.probability(word))
                sums = [np.bincount(own.doc_of, v[own.pair_of], len(own.doc)) for v in (
                    np.ones(len(word)), word > 0, np.log10((word + 1) / (tokens + types + 1)), np.log10(chance))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own.doc, mask=own.doc == NO_ID), *(pa.array(x.astype(np.int64)) for x in sums[:2]),
                     *map(pa.array, sums[2:])], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return weighed.mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double") \
        .groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score"))) \
        .select("doc_id", F.coalesce(fold(F.col("doc_id"), folds) == unseen_fold, F.lit(False)).alias("held_out"),
                "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
