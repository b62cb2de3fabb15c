"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import contextlib
import io
import random
import re
from fractions import Fraction

import pytest

from odd_documents import no_docs, odd_docs  # fixtures
from ordermill.llm.filtering import among, without
from ordermill.llm.near_duplicates import (BAND_ROWS, FINE_BANDS, FINE_LONGS, _finely_alike, most_differing_bits,
                                           near_duplicates)


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(docs, n, percent):
    sets = {i: shingles(t, n) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


@pytest.mark.parametrize("n,percent", [(3, 85), (5, 80)])
def test_components_match_all_pairs(spark, n, percent):
    rng = random.Random(5)
    docs, vocabulary = [], [f"w{i}" for i in range(400)]
    for group in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(1, 150))]
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 30)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            docs.append((len(docs), " ".join(copy)))
    docs += [(len(docs), None), (len(docs) + 1, ""), (len(docs) + 2, " \n "), (len(docs) + 3, "A b"), (len(docs) + 4, "a B")]
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), n, str(percent / 100))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force(docs, n, percent)


def test_odd_rows(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    of = {r.doc_id: r for r in rows}
    assert of[4].component_id == 3 and not of[4].kept
    assert of[0].n_shingles == 0 and of[0].kept
    assert of[None].kept and of[None].component_id is None
    assert near_duplicates(no_docs).count() == 0


def test_id_filter_keeps_exactly_the_listed_rows(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "'t' as text", "id as _x").unionByName(
        spark.createDataFrame([(None, "no id", 0), (7, "again", 1)], "doc_id long, text string, _x long"))
    listed = spark.createDataFrame([(i,) for i in [*range(-3, 2100, 7), 7, None]], "doc_id long")
    inside = {i for i in range(2000) if (i + 3) % 7 == 0 or i == 7}
    found = among(docs, listed)
    assert found.columns == docs.columns
    assert sorted(r.doc_id for r in found.collect()) == sorted([*inside, 7])
    left = without(docs, listed).collect()
    assert len(left) == 2001 - len(inside) and None in {r.doc_id for r in left}
    assert without(docs, listed.limit(0)).count() == 2002 and among(docs, listed.limit(0)).count() == 0


def test_fine_sketches_are_compared_by_compiled_code(spark):
    rng, most = random.Random(5), most_differing_bits(0.8, FINE_BANDS * BAND_ROWS, FINE_LONGS)
    base = [rng.getrandbits(64) - 2 ** 63 for _ in range(FINE_LONGS)]

    def flipped(bits):
        words = list(base)
        for at in rng.sample(range(63 * FINE_LONGS), bits):
            words[at // 63] ^= 1 << at % 63
        return words

    sketches = [(n, flipped(n)) for n in (0, 1, most, most + 1, 2 * most)] + [(-1, None)]
    left = spark.createDataFrame([(1, base)], "band int, f_a array<long>")
    right = spark.createDataFrame([(1, *row) for row in sketches], "band int, bits int, f_b array<long>")
    pairs = left.hint("merge").join(right, "band").filter(_finely_alike("f_a", "f_b", Fraction("0.8"))).select("bits")
    assert sorted(r.bits for r in pairs.collect()) == [0, 1, most]
    adaptive, out = spark.conf.get("spark.sql.adaptive.enabled"), io.StringIO()
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        with contextlib.redirect_stdout(out):
            pairs.select("*").explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    # The JVM leaves methods of more than 8,000 bytes interpreted.
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", out.getvalue())]
    assert sizes and max(sizes) < 8000
