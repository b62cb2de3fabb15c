"""Near-duplicate documents by MinHash bands and odd sketches.

Every document is a set of word shingles. MinHash samples of the set are cut
into bands; documents that agree in a band are candidates. The samples are
also folded into an odd sketch, a bitmap that keeps the parity of the samples
falling on each bit: the population count of two sketches' XOR estimates how
many samples differ, most precisely when few do, so unlike candidates are
dropped before any set is compared. What is left is confirmed on full sets.

Documents with equal sets are first reduced to one representative. In a band's
group the representatives are compared with one center only, the one that most
others agree with; those that are then still in another component than it are
compared with the rest. A group of copies thus costs one comparison each, and
no link between two components is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm import words as W
from ordermill.llm.components import components_of
from ordermill.llm.filtering import among
from ordermill.llm.storage import stored

BAND_ROWS = 5
#: 64-bit words of an odd sketch.
SKETCH_LONGS = 8
#: Bands and sketch words of the finer signatures that the last comparison uses.
FINE_BANDS, FINE_LONGS = 200, 64
#: Chance that a pair exactly at the threshold shares no band.
MISS = 1e-7
#: Standard deviations by which a sketch's estimate may fall short of the threshold.
MARGIN = 5.0


def bands_for(similarity: float, rows: int = BAND_ROWS, miss: float = MISS) -> int:
    """Bands of ``rows`` samples needed to miss a pair at ``similarity`` with probability ``miss`` at most."""
    return math.ceil(math.log(miss) / math.log(1 - similarity ** rows))


def most_differing_bits(similarity: float, samples: int, longs: int = SKETCH_LONGS) -> int:
    """The largest XOR population count that a pair at ``similarity`` plausibly reaches."""
    bits = 64 * longs
    # Each differing sample flips two bits; a bit hit an even number of times does not show.
    differing = samples * (1 - similarity)
    expected = bits / 2 * (1 - math.exp(-4 * differing / bits))
    by_samples = 2 * math.exp(-4 * differing / bits) * math.sqrt(differing * similarity)
    by_bits = math.sqrt(bits / 4 * (1 - math.exp(-8 * differing / bits)))
    return math.ceil(expected + MARGIN * math.hypot(by_samples, by_bits))


def _signatures(shingle_words: int, bands: int, longs: int = SKETCH_LONGS):
    """Function for ``mapInArrow``: (doc_id, text) to the set's size, key, odd sketch and band keys."""
    samples = bands * BAND_ROWS
    factors = (W.mix(np.arange(1, samples + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    number = np.arange(samples, dtype=np.uint64)
    bits = np.uint64(64 * longs)

    def signature(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low = np.full(samples, 0xFFFFFFFF, dtype=np.uint32)
        short = (values >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(short), 512):
            low = np.minimum(low, (short[at:at + 512, None] * factors).min(axis=0))
        keyed = W.mix((number << np.uint64(32)) | low)
        parity = np.bincount((keyed % bits).astype(np.int64), minlength=int(bits)) & 1
        sketch = np.packbits(parity.astype(np.uint8), bitorder="little").view("<i8")
        grouped = keyed.reshape(bands, BAND_ROWS)
        band = np.arange(bands, dtype=np.uint64)
        for k in range(BAND_ROWS):
            band = W.mix(band * np.uint64(7) + grouped[:, k])
        return sketch, band.view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in W.slices(batch.column(1)):
                hashes, first = W.shingles_of(W.words_of(texts), shingle_words)
                sizes, keys, sketches, band_keys = [], [], [], []
                for i in range(len(texts)):
                    distinct = np.unique(hashes[first[i]:first[i + 1]])
                    sizes.append(len(distinct))
                    if len(distinct):
                        sketch, band = signature(distinct)
                        keys.append(distinct.sum(dtype=np.uint64).astype(np.int64).item())
                        sketches.append(sketch)
                        band_keys.append(band)
                    else:
                        keys.append(None)
                        sketches.append(None)
                        band_keys.append(None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                     pa.array(sketches, pa.list_(pa.int64())), pa.array(band_keys, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_key", "sketch", "bands"])

    return run


def _sets(shingle_words: int):
    """Function for ``mapInArrow``: (doc_id, text) to the document's distinct shingle hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in W.slices(batch.column(1)):
                hashes, first = W.shingles_of(W.words_of(texts), shingle_words)
                own = [np.unique(hashes[first[i]:first[i + 1]]).view(np.int64) for i in range(len(texts))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(own, pa.list_(pa.int64()))],
                    names=["doc_id", "shingles"])

    return run


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, similarity: Fraction) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are at least as similar as asked."""
    first, second = (pairs.select(F.col(side).alias("doc_id")).distinct() for side in ("a", "b"))
    wanted = stored(first.unionByName(second).distinct(), "paired-ids")
    sets = stored(among(texts, wanted).select("doc_id", "text")
                  .mapInArrow(_sets(shingle_words), "doc_id long, shingles array<long>"), "shingle-sets")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    either = F.size("of_a") + F.size("of_b") - F.col("shared")
    return pairs.join(right, "b").join(left, "a").withColumn("shared", shared) \
        .filter(F.col("shared") * similarity.denominator >= either * similarity.numerator).select("a", "b")


def _finely_alike(sketch_a: str, sketch_b: str, similarity: Fraction) -> Column:
    """Whether two fine sketches differ in no more bits than a pair at ``similarity`` plausibly does.

    The words are compared in a loop. Written out one by one, they make a join's
    code longer than the JVM compiles, and every pair is then interpreted.
    """
    bits = F.zip_with(sketch_a, sketch_b, lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return F.aggregate(bits, F.lit(0), lambda total, n: total + n) \
        <= most_differing_bits(float(similarity), FINE_BANDS * BAND_ROWS, FINE_LONGS)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: str = "0.8") -> DataFrame:
    """Group documents linked by near-equal sets of word shingles.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    runs without ASCII white space, A-Z lower-cased; a document's set holds its
    distinct shingles of ``shingle_words`` words, or its whole word sequence if
    it has fewer. Two documents are linked if shared shingles are at least
    ``similarity`` (a decimal fraction, compared exactly) of all their shingles.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` reachable over links, itself
    included) and ``kept`` (it is that smallest one). NULL and empty texts have
    an empty set and stand alone. Rows with a NULL ``doc_id`` stand alone with
    a NULL component and are kept. Rows that repeat a ``doc_id`` share the
    component of any of their texts.
    """
    asked = Fraction(similarity)
    bands = bands_for(float(asked))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signature = "doc_id long, n_shingles long, set_key long, sketch array<long>, bands array<long>"
    signed = stored(docs.mapInArrow(_signatures(shingle_words, bands), signature), "signatures")
    filled = signed.filter(F.col("doc_id").isNotNull() & F.col("set_key").isNotNull())
    equal = stored(filled.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("doc_id")), "equal-sets")
    reps = stored(filled.join(equal, ["set_key", "n_shingles", "doc_id"], "left_semi")
                  .select("doc_id", "n_shingles", "sketch", "bands"), "representatives")

    banded = reps.select("doc_id", F.explode("bands").alias("band"))
    sizes = stored(banded.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1"), "band-sizes")
    shared = stored(banded.join(sizes, "band"), "band-members")
    # The text that others were copied from agrees with most of them in most bands.
    popular = shared.groupBy("doc_id").agg(F.sum("size").alias("popularity"))
    centers = stored(shared.join(popular, "doc_id").groupBy("band")
                     .agg(F.max(F.struct("popularity", (-F.col("doc_id")).alias("low"))).alias("top"))
                     .select("band", (-F.col("top.low")).alias("center")), "band-centers")
    grouped = stored(shared.select("band", "doc_id").join(centers, "band"), "band-groups")

    marks = reps.select("doc_id", "n_shingles", "sketch")

    def alike(size_a, sketch_a, size_b, sketch_b):
        most = most_differing_bits(float(asked), bands * BAND_ROWS)
        differing = sum((F.bit_count(sketch_a[i].bitwiseXOR(sketch_b[i])) for i in range(SKETCH_LONGS)), F.lit(0))
        return (F.least(size_a, size_b) * asked.denominator >= F.greatest(size_a, size_b) * asked.numerator) \
            & (differing <= most)

    def marked(pairs: DataFrame) -> DataFrame:
        of_a = marks.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("n_a"), F.col("sketch").alias("s_a"))
        of_b = marks.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("n_b"), F.col("sketch").alias("s_b"))
        return pairs.join(of_a, "a").join(of_b, "b") \
            .filter(alike(F.col("n_a"), F.col("s_a"), F.col("n_b"), F.col("s_b"))).select("a", "b")

    stars = grouped.filter("doc_id <> center").select(F.least("center", "doc_id").alias("a"),
                                                      F.greatest("center", "doc_id").alias("b")).distinct()
    links = stored(_confirmed(stored(marked(stars), "star-pairs"), docs, shingle_words, asked), "star-links")
    found = components_of(links, "a", "b")

    # Members that are not yet in the component of their group's center.
    def component(of: str):
        return F.coalesce(F.col(f"{of}_component"), F.col(of))

    known = found.select(F.col("node").alias("doc_id"), F.col("component").alias("doc_id_component"))
    centers = found.select(F.col("node").alias("center"), F.col("component").alias("center_component"))
    placed = stored(grouped.join(known, "doc_id", "left").join(centers, "center", "left")
                    .select("band", "doc_id", component("doc_id").alias("component"),
                            component("center").alias("main")), "placed-groups")
    mixed = stored(placed.filter("component <> main").select("band").distinct(), "mixed-bands")
    members = stored(placed.join(mixed, "band", "left_semi"), "mixed-groups")
    fine = among(docs, members).select("doc_id", "text") \
        .mapInArrow(_signatures(shingle_words, FINE_BANDS, FINE_LONGS), signature)
    members = stored(members.groupBy("doc_id", "component").agg(F.collect_set(F.struct("band", "main")).alias("places"))
                     .join(fine.select("doc_id", F.col("sketch").alias("fine")), "doc_id").join(marks, "doc_id"),
                     "mixed-members")

    def side(of: str) -> DataFrame:
        return members.select(F.col("doc_id").alias(of), F.col("component").alias(f"c_{of}"),
                              F.col("n_shingles").alias(f"n_{of}"), F.col("sketch").alias(f"s_{of}"),
                              F.col("fine").alias(f"f_{of}"), F.col("places.band").alias(f"bands_{of}"),
                              F.explode("places").alias("place")) \
            .withColumn("band", F.col("place.band")) \
            .withColumn(f"out_{of}", F.col(f"c_{of}") != F.col("place.main")).drop("place")

    # A pair that shares several bands meets in each, but its fine sketches are compared in the lowest only.
    others = side("a").filter("out_a").join(side("b"), "band") \
        .filter((F.col("c_a") != F.col("c_b")) & (~F.col("out_b") | (F.col("a") < F.col("b")))
                & alike(F.col("n_a"), F.col("s_a"), F.col("n_b"), F.col("s_b"))
                & (F.col("band") == F.array_min(F.array_intersect("bands_a", "bands_b")))
                & _finely_alike("f_a", "f_b", asked)) \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    more = stored(_confirmed(stored(others, "other-pairs"), docs, shingle_words, asked), "other-links")
    # Repeated ids hold several sets; all of an id's representatives are one node already.
    if not more.isEmpty():
        more = more.select(F.col("a").alias("node"), F.col("b").alias("component"))
        found = components_of(found.unionByName(more), "node", "component")

    own = stored(equal.join(found, equal.doc_id == found.node, "left")
                 .select("set_key", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")), "set-classes")
    return signed.select("doc_id", "n_shingles", "set_key").join(own, ["set_key", "n_shingles"], "left") \
        .select("doc_id", "n_shingles",
                F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
