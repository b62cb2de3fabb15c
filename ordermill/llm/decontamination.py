"""Find benchmark items in training documents, also edited or paraphrased ones.

A document holds an item if Smith-Waterman alignment of their words reaches a
share of the item's best possible score. Such an alignment has room for few
edits, so somewhere it matches three words that stand within five, in the item
as in the document. These triples, in every arrangement, are the seeds.

An alignment even has a certain number of triples, which follows from the
item's length. All but two of them may therefore be ignored: of each item, that
many places whose triples are most common are no seeds, which spares the stock
phrases and loses no copy. A passage must then hold seeds of two places. A bitmap of fixed size, built from all seeds,
dismisses almost every word position during the scan; around what remains, the
document's passage is kept and aligned with the items whose seeds it holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm import words as W
from ordermill.llm.storage import stored
from ordermill.llm.toxicity import SEPARATORS

#: Places of a triple's other words after its first one.
TRIPLES = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
#: The same for pairs, the seeds of items that are too short for triples.
PAIRS = [1, 2]
#: Items of fewer words are found where all their words stand in a row.
SHORT = 5
#: Bits of the bitmap that dismisses word positions; a power of two.
BITMAP_BITS = 1 << 27
#: Passage words that are aligned together.
CELLS = 1_000_000
MATCH, MISMATCH, GAP = 2, -1, -1
#: Share of an item's best possible alignment score from which a document counts as contaminated.
CONTAMINATED = 0.5


def sure_seeds(length: int, words: int, least: float) -> int:
    """How many seeds of ``words`` words any alignment of score ``least`` with an item of ``length`` words has.

    An alignment of ``m`` matches can afford ``2 m - 2 least length`` edits
    between them. A run of matches is a seed unless it holds as many edits as
    words, and each edit lies in at most ``words - 1`` runs.
    """
    links = words - 1
    least_matches = least * length - 1e-9
    matches = range(max(1, math.ceil(least_matches)), length + 1)
    return min((m - links - links * math.floor(MATCH * (m - least_matches)) // words for m in matches), default=0)


def _keys(found: W.Words, short: Iterable[int]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Kind of seed, word positions and the hash of the seed that starts at each.

    ``short`` lists the lengths of items that are looked up as a whole.
    """
    counts, n = np.diff(found.first), len(found.hashes)
    left = np.repeat(found.first[1:], counts) - np.arange(n)
    after = np.concatenate([found.hashes, np.zeros(SHORT, np.uint64)])
    pairs = {a: W.mix(found.hashes * np.uint64(5) + after[a:a + n]) for a in (1, 2, 3)}
    for a in PAIRS:
        at = np.flatnonzero(left > a)
        yield "pair", at, pairs[a][at]
    for a, b in TRIPLES:
        at = np.flatnonzero(left > b)
        yield "triple", at, W.mix(pairs[a][at] * np.uint64(5) + after[at + b])
    for length in short:
        at = np.flatnonzero(left >= length)
        whole = np.full(len(at), length, dtype=np.uint64)
        for k in range(length):
            whole = W.mix(whole * np.uint64(7) + after[at + k])
        yield f"all {length}", at, whole


def _item_words(least: float):
    """Function for ``mapInArrow``: (item_id, text) to the item's words and seeds.

    ``needed`` is the number of places whose seeds must be looked up, ``shared``
    how many of them any copy has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = W.words_of(batch.column(1), SEPARATORS)
            kinds, needed, shared = [], [], []
            for length in np.diff(found.first).tolist():
                kind, words = ("triple", 3) if sure_seeds(length, 3, least) > 0 else ("pair", 2)
                kind, words = (kind, words) if length >= SHORT else (f"all {length}", length)
                kinds.append(kind)
                sure = max(1, sure_seeds(length, words, least)) if length >= SHORT else 1
                shared.append(min(sure, 2))
                needed.append(length - words + 1 - sure + shared[-1])
            text, seeds = found.text_of_word(), [[] for _ in kinds]
            for kind, at, keys in _keys(found, range(1, SHORT)):
                for place, i, key in zip(at.tolist(), text[at].tolist(), keys.view(np.int64).tolist(), strict=True):
                    if kinds[i] == kind:
                        seeds[i].append({"place": place - int(found.first[i]), "run": key})
            words = [found.hashes[a:b].view(np.int64) for a, b in zip(found.first, found.first[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.list_(pa.int64())), pa.array(needed, pa.int64()), pa.array(shared, pa.int64()),
                 pa.array(seeds, pa.list_(pa.struct([("place", pa.int64()), ("run", pa.int64())])))],
                names=["item_id", "item", "needed", "shared", "seeds"])

    return run


def _bitmap(runs: DataFrame) -> np.ndarray:
    """Bitmap of all seeds; at most ``BITMAP_BITS / 64`` numbers reach the driver, whatever the benchmark's size."""
    probe = F.explode(F.array(F.col("run").bitwiseAND(BITMAP_BITS - 1),
                              F.shiftrightunsigned("run", 32).bitwiseAND(BITMAP_BITS - 1)))
    rows = runs.select(probe.alias("bit")) \
        .groupBy(F.shiftright("bit", 6).alias("at")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toArrow()
    out = np.zeros(BITMAP_BITS // 64, dtype=np.int64)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return out.view(np.uint8)


def _hits(found: W.Words, bitmap: np.ndarray, short: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Word positions, in order, where a seed may start, and the seeds' hashes."""
    places, hits = [], []
    for _, at, keys in _keys(found, short):
        for shift in (0, 32):
            bit = (keys >> np.uint64(shift)) & np.uint64(BITMAP_BITS - 1)
            held = (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
            at, keys = at[held], keys[held]
        places.append(at)
        hits.append(keys)
    place, hit = np.concatenate(places), np.concatenate(hits)
    order = np.argsort(place, kind="stable")
    return place[order], hit[order]


def _counts(bitmap: np.ndarray, short: list[int]):
    """Function for ``mapInArrow``: (text) to the number of times that each possible seed stands there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in W.slices(batch.column(0)):
                keys, n = np.unique(_hits(W.words_of(texts, SEPARATORS), bitmap, short)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], names=["run", "n"])

    return run


def seed_counts(docs: DataFrame, runs: DataFrame, short: list[int]) -> DataFrame:
    """How often each possible seed (``run``) stands in all texts, as ``n``."""
    return docs.select("text").mapInArrow(_counts(_bitmap(runs), short), "run long, n long") \
        .groupBy("run").agg(F.sum("n").alias("n"))


def _passages(bitmap: np.ndarray, margin: int, short: list[int]):
    """Function for ``mapInArrow``: (doc_id, text) to the passages around possible seeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in W.slices(batch.column(1)):
                found = W.words_of(texts, SEPARATORS)
                hit, runs = _hits(found, bitmap, short)
                if not len(hit):
                    continue
                text = np.searchsorted(found.first, hit, side="right") - 1
                new = np.ones(len(hit), dtype=bool)
                new[1:] = (text[1:] != text[:-1]) | (hit[1:] - hit[:-1] > 2 * margin)
                begin = np.flatnonzero(new)
                stop = np.append(begin[1:], len(hit))
                base = found.first[text[begin]]
                low = np.maximum(base, hit[begin] - margin)
                high = np.minimum(found.first[text[begin] + 1], hit[stop - 1] + margin)
                passages = [found.hashes[a:b].view(np.int64) for a, b in zip(low, high, strict=True)]
                seeds = [np.unique(runs[a:b]).view(np.int64) for a, b in zip(begin, stop, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)).take(pa.array(text[begin])), pa.array(low - base, pa.int64()),
                     pa.array(passages, pa.list_(pa.int64())), pa.array(seeds, pa.list_(pa.int64()))],
                    names=["doc_id", "first_word", "passage", "runs"])

    return run


def align(passages: list[np.ndarray], items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smith-Waterman score of each pair, and where the best alignment starts and ends in the passage.

    All pairs advance together, one item word at a time. A cell holds its score
    in the high and its alignment's start in the low half of one number, so one
    maximum picks both; gaps along the passage are a running maximum.
    """
    wide, long = max(map(len, passages)), max(map(len, items))
    n, unit = len(passages), np.int64(1) << np.int64(32)
    across = np.zeros((n, wide), dtype=np.int64)
    known = np.zeros((n, wide), dtype=bool)
    down = np.zeros((n, long), dtype=np.int64)
    steps = np.array([len(x) for x in items])
    for i, (p, x) in enumerate(zip(passages, items, strict=True)):
        across[i, :len(p)], known[i, :len(p)], down[i, :len(x)] = p, True, x
    fresh = np.arange(wide, dtype=np.int64)
    slope = fresh * GAP * unit
    cells = np.tile(fresh, (n, 1))
    best, end = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    for j in range(long):
        live = j < steps
        from_left = np.empty_like(cells)
        from_left[:, 1:], from_left[:, 0] = cells[:, :-1], 0
        # A cell without a score starts its alignment at the next word.
        from_left = np.where(from_left < unit, fresh, from_left)
        same = (across == down[:, j:j + 1]) & known & live[:, None]
        cells = np.maximum(from_left + np.where(same, MATCH, MISMATCH) * unit, np.maximum(cells + GAP * unit, fresh))
        cells = np.maximum.accumulate(cells - slope, axis=1) + slope
        top = cells.argmax(axis=1)
        value = cells[np.arange(n), top]
        better = live & (value // unit > best // unit)
        best[better], end[better] = value[better], top[better] + 1
    return best // unit, best % unit, end


def _alignments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passages = [x.values.to_numpy() for x in batch.column("passage")]
        items = [x.values.to_numpy() for x in batch.column("item")]
        lengths = np.array([len(x) for x in passages], dtype=np.int64)
        order = np.argsort(lengths, kind="stable")
        at = 0
        while at < len(order):
            # All rows are padded to the longest passage among them.
            cells = lengths[order[at:]] * np.arange(1, len(order) - at + 1)
            to = at + max(1, int(np.searchsorted(cells, CELLS, side="right")))
            part = order[at:to]
            score, start, end = align([passages[i] for i in part], [items[i] for i in part])
            length = np.array([len(items[i]) for i in part])
            base = batch.column("first_word").to_numpy()[part]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(part)), batch.column("item_id").take(pa.array(part)),
                 pa.array(score / (MATCH * length)), pa.array(base + start), pa.array(base + end)],
                names=["doc_id", "item_id", "score", "first_word", "end_word"])
            at = to


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = CONTAMINATED) -> DataFrame:
    """Pairs of documents and the benchmark items they hold.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. Words are runs of ASCII letters, digits and non-ASCII characters,
    A-Z lower-cased. Returns ``doc_id``, ``item_id``, ``score`` (share of the
    item's best possible alignment score, at least ``least``) and the words
    ``first_word`` to ``end_word`` (exclusive, from 0) of the document that
    match best. A pair appears once. Items of fewer than five words are found
    where all of them stand in a row, and not edited; rows with a NULL id or
    text, empty texts and an empty benchmark match nothing.
    """
    items = stored(benchmark.filter("item_id is not null and text is not null")
                   .select(F.col("item_id").cast("long"), F.col("text").cast("string"))
                   .mapInArrow(_item_words(least), "item_id long, item array<long>, needed long, shared long, "
                                                   "seeds array<struct<place: long, run: long>>")
                   .filter("size(item) > 0"), "benchmark-items")
    short = [r.n for r in items.select(F.size("item").alias("n")).filter(F.col("n") < SHORT).distinct().collect()]
    docs = docs.filter("doc_id is not null and text is not null") \
        .select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Different texts may share an item_id; each has its own places.
    runs = items.select("item_id", F.xxhash64("item").alias("version"), "needed", "shared", F.inline("seeds"))
    place = ["item_id", "version", "place"]
    rarest = Window.partitionBy("item_id", "version").orderBy("n", "place")
    chosen = runs.join(seed_counts(docs, runs, short), "run", "left").groupBy(*place, "needed") \
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")) \
        .withColumn("rank", F.row_number().over(rarest)).filter("rank <= needed")
    seeds = stored(runs.join(chosen.select(*place), place).select("run", "item_id", "place", "shared").distinct(), "seeds")
    # An alignment that scores enough spans no more words of a document than this.
    longest = items.agg(F.max(F.size("item"))).first()[0] or 0
    margin = math.ceil((1 + MATCH * (1 - min(least, 1))) * longest) + 1
    passages = stored(docs.mapInArrow(_passages(_bitmap(seeds.select("run")), margin, short),
                                      "doc_id long, first_word long, passage array<long>, runs array<long>"), "passages")
    pairs = passages.select("doc_id", "first_word", F.explode("runs").alias("run")).join(seeds, "run") \
        .groupBy("doc_id", "first_word", "item_id") \
        .agg(F.min("place").alias("low"), F.max("place").alias("high"), F.min("shared").alias("shared")) \
        .filter((F.col("shared") == 1) | (F.col("low") < F.col("high"))).select("doc_id", "first_word", "item_id")
    return passages.select("doc_id", "first_word", "passage").join(pairs, ["doc_id", "first_word"]) \
        .join(items.select("item_id", "item"), "item_id") \
        .select("doc_id", "item_id", "first_word", "passage", "item") \
        .mapInArrow(_alignments, "doc_id long, item_id long, score double, first_word long, end_word long") \
        .filter(F.col("score") >= least) \
        .groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "first_word", "end_word")).alias("best")) \
        .select("doc_id", "item_id", "best.*")
