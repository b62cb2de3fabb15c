"""Spelling variants against a comparison of every pair of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from odd_documents import no_docs, odd_docs  # fixtures
from ordermill.llm.spelling import meetings, neighbourhood, spelling_variants
from test_plans import plan_text


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts: list[str | None]) -> list[tuple]:
    runs = [w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    counts = {w: n for w, n in Counter(r.encode().lower().decode() for r in runs).items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return sorted(((w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()), key=str)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_matches_comparison_of_all_pairs(spark):
    rng = random.Random(13)
    # Few letters, so that most words have several neighbours, ties and chains of forms.
    words = ["".join(rng.choices("abÀàÿ", k=rng.randint(4, 7))) for _ in range(300)]
    weights = [2 ** rng.randint(0, 9) for _ in words]
    texts = [" ".join(rng.choices(words, weights, k=200)) for _ in range(60)]
    texts += [None, "", "x" * 50_000, " ".join(["x" * 50_000] * 3 + ["x" * 49_999] * 2), "ABCDE abcde1abcde×abcde÷"]
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int").repartition(5)
    found = rows(spelling_variants(docs))
    assert found == expected(texts)
    assert any(r[1] != r[2] and r[1] for r in found), "the test needs a chain of forms"


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    texts = [r.text for r in odd_docs.select("text").collect()]
    assert rows(spelling_variants(odd_docs)) == expected(texts)
    assert spelling_variants(no_docs).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(no_docs, times=1)


def test_vocabulary_is_not_broadcast(spark):
    """No join sends words or their neighbourhoods through one process, however small their files are."""
    vocabulary = spark.createDataFrame([("abcde", 3, 1)], "word string, n long, key long")
    known = spark.sparkContext.broadcast(np.zeros(1 << 23, dtype=np.uint8))
    docs = spark.createDataFrame([("abcde abcde abcde",)], "text string")
    for joined in (meetings(vocabulary, known), spelling_variants(docs)):
        text = plan_text(joined)
        assert "SortMergeJoin" in text and "BroadcastExchange" not in text


def test_neighbourhoods_hold_all_single_edits():
    """Two reduced words one edit apart stand in each other's neighbourhood."""
    rng = np.random.default_rng(5)
    for _ in range(200):
        word = rng.integers(1, 12, size=rng.integers(1, 9)).astype(np.uint64)
        at = rng.integers(0, len(word) + 1)
        longer = np.insert(word, at, rng.integers(1, 12))
        changed = np.append(word[:-1], word[-1] % 11 + 1).astype(np.uint64)
        for other in (longer, changed, word):
            assert neighbourhood(other[None])[0, 0] in neighbourhood(word[None])[0]
            assert neighbourhood(word[None])[0, 0] in neighbourhood(other[None])[0]
