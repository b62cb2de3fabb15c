"""Licence notices, URL rules, benchmark leaks and fingerprints against plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from odd_documents import no_docs, odd_docs  # fixtures
from ordermill.llm.decontamination import _keys, contaminated, seed_counts
from ordermill.llm.fingerprints import containment, likeness, merged, sketch
from ordermill.llm.licenses import scan_licenses
from ordermill.llm.toxicity import SEPARATORS
from ordermill.llm.url_rules import judge_urls
from ordermill.llm.words import words_of
from pyspark.sql import functions as F

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def test_license_phrases_match_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(2)
    parts = ["MIT", "license", "Apache", "general", "public", "x", "License.", "é", "GNU", "licensé", "-", "\n"]
    docs = [(i, " ".join(rng.choices(parts, k=rng.randint(0, 60)))) for i in range(200)]
    for r in scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect():
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), docs[r.doc_id][1])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                 if words[i:i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(found), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in found})))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert scan_licenses(odd_docs).count() == odd_docs.count() and scan_licenses(no_docs).count() == 0


def test_url_rules(spark):
    cases = {
        "http://a.example.net/en/1": ("example.net/en/", "allow"), "https://EXAMPLE.net/de/": ("net/", "block"),
        "http://m.example.com/de/x?q": ("example.com/de/", "block"), "http://x.org/fr/": ("org/fr/", "allow"),
        "http://notexample.com/de/": (None, "allow"), "http://example.net": (None, "allow"), None: (None, "allow"),
        "no scheme.net/": (None, "allow"), "http://spam-farm.example.org/en/1": (None, "block"), "": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(cases)] * 2, "page_id long, url string, host string")
    rows = judge_urls(pages).collect()
    assert len(rows) == 2 * len(cases)
    for r in rows:
        assert (r.rule, r.verdict) == list(cases.values())[r.page_id], list(cases)[r.page_id]
    assert judge_urls(pages.limit(0)).count() == 0


def test_leaks_exact_and_edited(spark, odd_docs, no_docs):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=40))) for i in range(20)]
    docs, planted = [], set()
    for i in range(120):
        words = rng.choices(vocabulary, k=300)
        if i % 3 == 0:
            passage = items[i % 20][1].split()
            for k in range(0, 40, 9) if i % 2 else ():
                passage[k] = "edited"
            words[100:100] = passage
            planted.add((i, i % 20))
        docs.append((i, ", ".join(words).upper()))
    benchmark = spark.createDataFrame([*items, (None, "a b c d e f"), (99, None), (98, "")], "item_id long, text string")
    rows = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == planted
    exact = [r for r in rows if r.doc_id % 2 == 0]
    assert all((r.score, r.first_word, r.end_word) == (1.0, 100, 140) for r in exact)
    assert contaminated(odd_docs, benchmark).count() == contaminated(no_docs, benchmark).count() == 0
    assert contaminated(odd_docs, benchmark.limit(0)).count() == 0


def test_leaks_edited_beside_exact(spark):
    """An exact copy elsewhere does not hide a densely edited one."""
    rng = random.Random(6)
    items = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(40))) for i in range(10)]
    edited = [(100 + i, " ".join("edited" if k % 7 == 3 else w for k, w in enumerate(text.split()))) for i, text in items]
    rows = contaminated(spark.createDataFrame(items + edited, "doc_id long, text string"),
                        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(i + k, i) for i, _ in items for k in (0, 100)}


def test_leaks_with_scattered_edits(spark):
    """Copies that reach the accepted score are found even if hardly two words in a row are unchanged."""
    rng = random.Random(8)
    items = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(n))) for i, n in enumerate([5, 6, 7, 9, 15, 15, 40])]
    replaced = [(100 + i, " ".join("edited" if k % 4 == 2 else w for k, w in enumerate(text.split()))) for i, text in items]
    widened = [(200 + i, "before " * 90 + text.replace(" ", " added ") + " after" * 90) for i, text in items]
    rows = contaminated(spark.createDataFrame(items + replaced + widened, "doc_id long, text string"),
                        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(i + k, i) for i, _ in items for k in (0, 100, 200)}
    assert all(r.first_word == 90 and r.end_word == 89 + 2 * len(items[r.item_id][1].split())
               for r in rows if r.doc_id >= 200)


def test_short_items_inside_long_texts(spark):
    """Items of one to four words are found wherever they stand in a row, and nowhere else."""
    rng = random.Random(9)
    items = {0: "a0", 1: "a1 b1", 2: "a2 b2 c2", 3: "a3 b3 c3 d3", 4: "a4 b4 c4 d4 e4 f4 g4 h4"}
    docs = []
    for i in range(300):
        parts = [rng.choice(["x", "y z", "a1", "b1 a1", "a2 b2", "b2 c2", "a2 x b2 c2", "a3 b3 c3", "b3 c3 d3"]) for _ in range(60)]
        parts[rng.randrange(60)] = items.get(rng.randrange(12), "x")
        docs.append((i, " ".join(parts)))
    found = {(r.doc_id, r.item_id) for r in contaminated(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()}
    assert found == {(i, k) for i, text in docs for k, item in items.items() if f" {item} " in f" {text} "}


def test_seeds_are_counted_in_all_documents(spark):
    texts = ["one two"] * 50
    (seed,) = [int(k) for _, _, keys in _keys(words_of(pa.array(texts[:1]), SEPARATORS), []) for k in keys.view(np.int64)]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    counts = seed_counts(docs, spark.createDataFrame([(seed,)], "run long"), [])
    assert [tuple(r) for r in counts.collect()] == [(seed, 50)]


def test_fingerprints_estimate_containment(spark, odd_docs):
    words = [f"w{i}" for i in range(8000)]
    pair = spark.createDataFrame([(" ".join(words), " ".join(words[:2000]))], "a string, b string") \
        .select(sketch(F.col("a")).alias("a"), sketch(F.col("b")).alias("b"))
    r = pair.select(containment(F.col("b"), F.col("a")), containment(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("b")),
                    merged(F.col("a"), F.col("b")) == F.col("a")).first()
    assert r[0] == 1 and abs(r[1] - 0.25) < 0.05 and abs(r[2] - 0.25) < 0.05 and r[3]
    own = {r.doc_id: r.kept for r in odd_docs.select("doc_id", sketch(F.col("text")).alias("kept")).collect()}
    assert own[0] == own[1] == own[2] == [] and own[3] == own[4] and len(own[3]) == 1
