"""Groups words with their spelling variants: words that are one letter apart.

Letters are hashed to a few symbols, which turns the vocabulary into reduced
words. Words one edit apart have reduced words at most one edit apart, so each
word generates the full one-edit neighbourhood of its reduced word, joins the
reduced vocabulary on it, and the original strings of what it meets are
compared. Few symbols keep the neighbourhoods small: they grow with the number
of symbols, not with that of letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm import words as W
from ordermill.llm.storage import stored

#: Symbols that letters are hashed to, by their code point's remainder. Neighbours in the alphabet then differ, and
#: frequent letters are spread better than by a random hash.
SYMBOLS = 11
#: Distinct words that a task counts before it passes them on.
REMEMBERED = 400_000
#: Reduced words that a task handles at once hold about so many letters.
CHUNK_LETTERS = 1 << 15
#: Bits of the filter that drops reduced words outside the vocabulary before they are moved.
FILTER_BITS = 1 << 26
_PART_BITS = 1 << 15
#: An odd number, whose powers weigh the places of a reduced word in its 64-bit key, and its inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def count_words(docs: DataFrame, min_length: int) -> DataFrame:
    """``word`` and ``n``, its occurrences in all whole texts.

    Words are the longest runs of a-z, A-Z and the letters from U+00C0 to
    U+00FF, A-Z lower-cased, of at least ``min_length`` characters.
    """
    pattern = re.compile("[a-zÀ-ÿ]{%d,}" % min_length)

    def counted(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                          names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for _, texts in W.slices(batch.column(0)):
                joined = "\n".join(texts.drop_null().to_pylist())
                # Lower-casing bytes touches A-Z only.
                seen.update(pattern.findall(joined.encode().lower().decode()))
                if len(seen) > REMEMBERED:
                    yield counted(seen)
                    seen.clear()
        yield counted(seen)

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n"))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of equally long words, and the symbols (from 1) of their letters as a table."""
    every = words.to_pylist()
    lengths = np.fromiter(map(len, every), dtype=np.int64, count=len(every))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        step = max(1, CHUNK_LETTERS // int(length))
        for at in range(0, len(rows), step):
            part = rows[at:at + step]
            codes = np.frombuffer("".join([every[i] for i in part]).encode("utf-32-le"), dtype="<u4")
            yield part, (codes % SYMBOLS + 1).astype(np.uint64).reshape(len(part), -1)


def _places(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight of each place, and the keys of all prefixes of each reduced word, the whole one last."""
    weights = np.full(symbols.shape[1] + 1, _BASE, dtype=np.uint64)
    weights[0] = 1
    weights = np.cumprod(weights)
    before = np.zeros((len(symbols), symbols.shape[1] + 1), dtype=np.uint64)
    np.cumsum(symbols * weights[:-1], axis=1, out=before[:, 1:])
    return weights, before


def _reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the key of its reduced word to each word."""
    for batch in batches:
        keys = np.zeros(len(batch), dtype=np.uint64)
        for rows, symbols in _by_length(batch.column(0)):
            keys[rows] = W.mix(_places(symbols)[1][:, -1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64))], names=["word", "n", "key"])


def neighbourhood(symbols: np.ndarray) -> np.ndarray:
    """Keys of each reduced word and of all words one edit from it, a row for each; a key can stand there twice."""
    weights, before = _places(symbols)
    whole, after = before[:, -1:], before[:, -1:] - before
    every = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    deleted = before[:, :-1] + after[:, 1:] * _INVERSE
    replaced = whole[:, :, None] + (every - symbols[:, :, None]) * weights[:-1, None]
    inserted = (before + after * np.uint64(_BASE))[:, :, None] + every * weights[:, None]
    return W.mix(np.concatenate([whole, deleted, replaced.reshape(len(symbols), -1),
                                 inserted.reshape(len(symbols), -1)], axis=1))


def _neighbours(known: Broadcast):
    """Function for ``mapInArrow``: each word with the keys around it that ``known``, a bitmap, may hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = known.value
        for batch in batches:
            for rows, symbols in _by_length(batch.column(0)):
                keys = neighbourhood(symbols)
                keys.sort(axis=1)
                place = (keys % np.uint64(FILTER_BITS)).astype(np.int64)
                kept = (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
                kept[:, 1:] &= keys[:, 1:] != keys[:, :-1]
                row, column = np.nonzero(kept)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows[row])),
                                                  pa.array(keys[row, column].view(np.int64))], names=["word", "key"])

    return run


def _bitmap(vocabulary: DataFrame) -> np.ndarray:
    """A bitmap of the vocabulary's keys: 8 MB, however many there are."""
    place = F.pmod("key", F.lit(FILTER_BITS))
    # Keys are unsigned; as the number of bits is a power of two, the remainder is the same for signed ones.
    parts = vocabulary.groupBy(F.floor(place / _PART_BITS).alias("part")) \
        .agg(F.bitmap_construct_agg(place % _PART_BITS).alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for part, own in parts:
        bits[part * _PART_BITS // 8:(part + 1) * _PART_BITS // 8] = np.frombuffer(own, dtype=np.uint8)
    return bits


def meetings(vocabulary: DataFrame, known: Broadcast) -> DataFrame:
    """Each ``word`` with every ``other`` that its neighbourhood meets, if they are equal or one edit apart (``edits``).

    Both sides are shuffled: a neighbourhood is many times larger than the
    files it comes from, by which Spark would choose to broadcast it.
    """
    around = vocabulary.select("word").mapInArrow(_neighbours(known), "word string, key long")
    others = vocabulary.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    return around.join(others.hint("merge"), "key") \
        .withColumn("edits", F.levenshtein("word", "other", 1)).filter("edits >= 0")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each ``word`` reaches over ``form``, as ``root``.

    Each turn doubles the steps taken. A form occurs at least twice as often as
    its word, so no chain has more than 62 steps and six turns always suffice.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(reached.join(onward.hint("merge"), "root", "left")
                       .select("word", F.coalesce("further", "root").alias("root"),
                               F.col("further").isNotNull().alias("moved")), "spelling-roots")
        reached = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Every word with its most likely correct form.

    ``docs`` needs ``text``; other columns are ignored. Words (see
    ``count_words``) count if they have ``min_length`` characters and occur
    ``min_count`` times. Two are near if one inserted, deleted or replaced
    character separates them. A word's form is the near word that occurs most
    often (of several, the first in code-point order) if that is at least
    ``times`` (2 or more) as often as the word itself.

    Returns ``word``, ``form`` (or NULL), ``root`` (the last word reached from
    form to form, or the word itself), ``n``, ``n_near`` (its number of near
    words) and ``form_n``. NULL and empty texts hold no words, repeated rows
    count each time, and an empty table gives no rows.
    """
    if times < 2:
        raise ValueError("a form must occur at least twice as often as its variants")
    vocabulary = stored(count_words(docs, min_length).filter(F.col("n") >= min_count)
                        .mapInArrow(_reduced, "word string, n long, key long"), "vocabulary")
    known = docs.sparkSession.sparkContext.broadcast(_bitmap(vocabulary))
    met = meetings(vocabulary, known)
    # A word also meets itself, which gives its own count and a row to words that stand alone.
    near = F.col("edits") == 1
    best = F.min(F.when(near, F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))))
    found = met.groupBy("word").agg(F.max(F.when(~near, F.col("other_n"))).alias("n"),
                                    F.count_if(near).alias("n_near"), best.alias("best"))
    follows = -F.col("best.less") >= times * F.col("n")
    table = stored(found.select("word", "n", "n_near", F.when(follows, F.col("best.form")).alias("form"),
                                F.when(follows, -F.col("best.less")).alias("form_n")), "spelling-forms")
    roots = _roots(table.filter("form is not null"))
    return table.join(roots.hint("merge"), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
