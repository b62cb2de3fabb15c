"""Voting quality rules: text measures against plain Python, and estimates from made-up votes."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from odd_documents import no_docs, odd_docs  # fixtures
from ordermill.llm.quality_rules import estimate, judge_quality, measure_texts


def measured(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i:i + 3])].append(i)
    repeated = {i + k for own in places.values() if len(own) > 1 for i in own for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(repeated), len(re.findall("[.!?]", text)))


def test_measures_match_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(12)
    parts = ["a", "b", "A", "é", " ", "  ", "\n", "\t", "\x0b", "\r\n", "#", "|", ".", " ", "𝒳", "a a a", "x\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 80))) for _ in range(300)] + [None, "", "a a a a", "w " * 100_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    columns = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stops"]
    for r in measure_texts(docs).select("doc_id", *columns).collect():
        assert tuple(r)[1:] == measured(texts[r.doc_id]), repr(texts[r.doc_id][:200])
    judged = judge_quality(odd_docs)
    assert judged.count() == odd_docs.count() and judged.filter("n_words < 50 and kept").isEmpty()
    assert judge_quality(no_docs).count() == 0


def test_estimates_find_reliable_rules(spark):
    """Votes are made up: one text in five is bad; three rules notice most bad ones, the fourth guesses."""
    rng, rows = random.Random(1), []
    for _ in range(4000):
        bad = rng.random() < 0.2
        rows.append((*(-1 if (bad and rng.random() < 0.8) or rng.random() < 0.02 else 1 for _ in range(3)),
                     rng.choice([-1, 0, 1])))
    prior, accuracies = estimate(spark.createDataFrame(rows, "w int, x int, y int, z int"), ["w", "x", "y", "z"])
    assert abs(prior - 0.8) < 0.05
    for name in "wxy":
        assert abs(accuracies[name][0] - 0.98) < 0.03 and abs(accuracies[name][1] - 0.8) < 0.08
    assert abs(accuracies["z"][0] - 0.5) < 0.1 and abs(accuracies["z"][1] - 0.5) < 0.1


def test_bad_texts_go_and_good_ones_stay(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(500)]

    def prose() -> str:
        return " ".join(" ".join(rng.choices(vocabulary, k=12)).capitalize() + "." for _ in range(10))

    texts = [prose() for _ in range(300)]
    spoilt = [*(re.sub(r"\b ", "&&& ", prose()) for _ in range(20)), *(prose().replace(" ", " | ") for _ in range(20)),
              *("BUY!! NOW!! " * 60 for _ in range(5)), *("same line again\n" * 40 for _ in range(5))]
    docs = spark.createDataFrame(list(enumerate(texts + spoilt)), "doc_id long, text string")
    kept = {r.doc_id for r in judge_quality(docs).filter("kept").collect()}
    assert kept == set(range(300))
