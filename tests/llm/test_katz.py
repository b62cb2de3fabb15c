"""The language model against counts made in plain Python."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from odd_documents import no_docs, odd_docs  # fixtures
from ordermill.llm.katz import Unigrams, discounts, score_corpus


def tokens(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [None]


def test_counts_and_base_score(spark):
    rng = random.Random(3)
    vocabulary = [f"W{i}" for i in range(300)]
    docs = [(i, " ".join(rng.choice(vocabulary[:1 + rng.randrange(300)]) for _ in range(rng.randint(0, 200))))
            for i in range(150)] + [(150, None), (151, "never seen words here")]
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in docs}
    counts = Counter(t for i, text in docs if not held_out[i] for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    rows = {r.doc_id: r for r in score_corpus(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), 7, 2)
            .collect()}
    assert len(rows) == len(docs)
    for i, text in docs:
        own, r = tokens(text), rows[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out[i], len(own), n)
        assert r.n_known == sum(t in counts for t in own)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own), rel_tol=1e-9)
        assert -1e6 < r.score < 0


def test_probabilities_of_disjoint_texts(spark):
    """The shortest texts together cannot be more likely than one."""
    words = ["a", "b", "c", "d", "e"]
    rng = random.Random(1)
    training = [" ".join(rng.choices(words, [9, 5, 3, 1, 1], k=rng.randint(1, 12))) for _ in range(400)]
    training = [(i, t) for i, t in zip((i for i in range(10 ** 6) if zlib.crc32(str(i).encode()) % 7 != 2), training)]
    asked_ids = [i for i in range(5000, 10 ** 4) if zlib.crc32(str(i).encode()) % 7 == 2][:len(words) + 1]
    asked = list(zip(asked_ids, [*words, ""], strict=True))
    rows = {r.doc_id: r.score for r in score_corpus(
        spark.createDataFrame(training + asked, "doc_id long, text string"), 7, 2).collect()}
    # Texts of one word or none are disjoint events.
    assert 0.05 < sum(10 ** rows[i] for i, _ in asked) < 1


def test_scores_of_separate_histories(spark):
    """Each preceding word has its own counts and weight, also among thousands of words."""
    rng = random.Random(5)
    docs = [(i, " ".join(f"w{int(4000 * rng.random() ** 3)}" for _ in range(150))) for i in range(300)]
    training = [tokens(text) for i, text in docs if zlib.crc32(str(i).encode()) % 7 != 2]
    words = Counter(t for text in training for t in text)
    pairs = Counter(p for text in training for p in zip(["start", *text], text))
    numbers = [np.bincount([min(n, 7) for n in c.values()], minlength=8)[:7].astype(float) for c in (words, pairs)]
    own, factor = Unigrams(numbers[0], sum(words.values())), discounts(numbers[1])
    after, kept, followers = Counter(), Counter(), Counter()
    for (before, word), n in pairs.items():
        after[before] += n
        kept[before] += n * factor[min(n, 6)]
        followers[before] += float(own.probability(np.array([words[word]]))[0])

    def chance(before, word):
        n, total = pairs[before, word], after[before]
        left = 1 - kept[before] / total if total else 1
        spare = 0 if left > 1e-12 else 0.5 / (total + 0.5)
        if n:
            return factor[min(n, 6)] * n / total * (1 - spare)
        return (spare or left) / (1 - followers[before]) * float(own.probability(np.array([words[word]]))[0])

    rows = {r.doc_id: r.score for r in score_corpus(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), 7, 2)
            .collect()}
    for i, text in docs:
        text = tokens(text)
        assert math.isclose(rows[i], sum(math.log10(chance(*p)) for p in zip(["start", *text], text)), rel_tol=1e-9)


def test_odd_rows(odd_docs, no_docs):
    rows = score_corpus(odd_docs, 7, 2).collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in odd_docs.collect()}
    assert score_corpus(no_docs, 7, 2).count() == 0
