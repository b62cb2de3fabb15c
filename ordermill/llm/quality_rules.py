"""Filters documents by rules that vote, weighed by how often each is right.

No rule decides alone. Each one votes for a document, against it or not at
all. How reliable the rules are is estimated from their agreement over the
whole corpus, without labels, by expectation-maximisation; a document is then
kept if it is more likely good than bad, given its votes.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
#: A word of letters and digits, with marks around it that belong to prose.
PLAIN_WORD = r"^[\p{Ps}\p{Pi}'\"]*[\p{L}\p{M}\p{N}'’.,:-]*[\p{L}\p{N}][\p{Pe}\p{Pf}'\".,;:!?…]*$"
#: A text with fewer words, or with a larger share of repeated words, always fails.
MIN_WORDS, MAX_REPEATED = 50, 0.5

#: Before any vote is seen: how often a rule that votes is right about good texts and about bad ones, as if so many votes
#: had shown it. Most bad texts have a single fault, so most rules miss it.
FIRST_ACCURACY, FIRST_VOTES = (0.95, 0.3), 20.0
#: Estimates stop when no accuracy moves by more than this, or after so many rounds.
TOLERANCE, MAX_ROUNDS = 2e-3, 30
#: No rule is taken to be always right or always wrong.
LEAST_ACCURACY, MOST_ACCURACY = 0.01, 0.999


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, where ``value`` is computed once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The longest runs of characters other than ASCII white space."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def repeated_words(words: Column) -> Column:
    """Number of words within runs of three that occur twice or more."""
    def runs(keys: Column) -> Column:
        every = F.transform(keys, lambda key, i: F.struct(F.xxhash64(key, F.get(keys, i + 1), F.get(keys, i + 2)).alias("run"),
                                                          i.alias("at")))
        return F.sort_array(F.slice(every, F.lit(1), F.greatest(F.size(keys) - 2, F.lit(0))))

    def again(ordered: Column) -> Column:
        def same(run: Column, i: Column) -> Column:
            return F.coalesce(run.run == F.get(ordered, i - 1).run, F.lit(False)) \
                | F.coalesce(run.run == F.get(ordered, i + 1).run, F.lit(False))
        places = F.transform(F.filter(ordered, same), lambda run: F.array(run["at"], run["at"] + 1, run["at"] + 2))
        return F.size(F.array_distinct(F.flatten(places)))

    return _bound(F.transform(words, lambda word: F.xxhash64(word)), lambda keys: _bound(runs(keys), again))


def measure_texts(docs: DataFrame) -> DataFrame:
    """What the rules look at, for every whole text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_lines`` (with a word), ``n_dup_lines`` (those equal to an earlier one),
    ``n_repeat_words`` (see ``repeated_words``), ``n_plain_words`` (without
    unusual characters), ``n_letters``, ``n_capitals`` and ``n_stops`` (marks
    that end a sentence).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    worded = docs.select("doc_id", text.alias("text")).select("doc_id", "text", words_of(F.col("text")).alias("words"))

    def counts(words: Column) -> Column:
        return F.struct(F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
                        F.size(F.filter(words, lambda word: F.rlike(word, F.lit(PLAIN_WORD)))).alias("n_plain_words"),
                        repeated_words(words).alias("n_repeat_words"))

    def lines(found: Column) -> Column:
        return F.struct(F.size(found).alias("n"), (F.size(found) - F.size(F.array_distinct(found))).alias("repeated"))

    with_word = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    measured = worded.select("doc_id", _bound(F.col("words"), counts).alias("of_words"),
                             _bound(with_word, lines).alias("of_lines"),
                             F.regexp_count("text", F.lit(SYMBOLS)).alias("n_symbols"),
                             F.length(F.regexp_replace("text", r"\P{L}+", "")).alias("n_letters"),
                             F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
                             F.regexp_count("text", F.lit("[.!?]")).alias("n_stops"))
    columns = {"n_words": "of_words.n_words", "word_chars": "of_words.word_chars", "n_symbols": "n_symbols",
               "n_lines": "of_lines.n", "n_dup_lines": "of_lines.repeated", "n_repeat_words": "of_words.n_repeat_words",
               "n_plain_words": "of_words.n_plain_words", "n_letters": "n_letters",
               "n_capitals": "n_capitals", "n_stops": "n_stops"}
    return measured.select("doc_id", *(F.col(c).cast("long").alias(name) for name, c in columns.items()))


def _rule(share: Column, good: tuple[float, float], bad: tuple[float, float]) -> Column:
    """1 if ``share`` lies within ``good``, -1 if outside ``bad``, else 0, as for NULL."""
    return F.when(share.between(*good), 1).when(~share.between(*bad), -1).otherwise(0)


def votes() -> dict[str, Column]:
    """The rules, by name: each gives 1 for a good text, -1 for a bad one and 0 if it can't tell."""
    words = F.when(F.col("n_words") > 0, F.col("n_words"))
    lines = F.when(F.col("n_lines") > 1, F.col("n_lines"))
    return {
        "symbols": _rule(F.col("n_symbols") / words, (0, 0.02), (0, 0.1)),
        "plain_words": _rule(F.col("n_plain_words") / words, (0.9, 1), (0.7, 1)),
        "letters": _rule(F.col("n_letters") / F.when(F.col("word_chars") > 0, F.col("word_chars")), (0.9, 1), (0.8, 1)),
        "repeated_words": _rule(F.when(words >= MIN_WORDS, F.col("n_repeat_words") / words), (0, 0.1), (0, 0.3)),
        "repeated_lines": _rule(F.col("n_dup_lines") / lines, (0, 0), (0, 0.3)),
        "capitals": _rule(F.col("n_capitals") / F.when(F.col("word_chars") > 0, F.col("word_chars")), (0, 0.15), (0, 0.4)),
        "word_length": _rule(F.col("word_chars") / words, (3, 10), (2, 15)),
        "sentences": _rule(F.col("n_stops") / words, (0.02, 0.35), (0.005, 0.6)),
    }


def probability(prior: float, accuracies: dict[str, tuple[float, float]]) -> Column:
    """Chance that a text with the votes of its row is good."""
    odds = F.lit(math.log(prior / (1 - prior)))
    for name, (of_good, of_bad) in accuracies.items():
        odds += F.when(F.col(name) == 1, math.log(of_good / (1 - of_bad))) \
            .when(F.col(name) == -1, math.log((1 - of_good) / of_bad)).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def estimate(voted: DataFrame, names: list[str]) -> tuple[float, dict[str, tuple[float, float]]]:
    """The share of good texts, and how often each rule's vote is right about good texts and about bad ones.

    Rows are first counted by their votes, so that a round reads one row per
    combination of votes, at most three to the power of the number of rules.
    """
    patterns = stored(voted.groupBy(*names).agg(F.count("*").alias("n")), "vote-patterns")
    prior, accuracies = 0.5, dict.fromkeys(names, FIRST_ACCURACY)
    for _ in range(MAX_ROUNDS):
        good = F.col("n") * F.col("good")
        sums = {("share",): good, ("all",): F.col("n")}
        for name in names:
            for vote in (1, -1):
                voters = F.col(name) == vote
                sums[name, vote, "good"], sums[name, vote, "bad"] = F.when(voters, good), F.when(voters, F.col("n") - good)
        row = patterns.withColumn("good", probability(prior, accuracies)) \
            .agg(*(F.coalesce(F.sum(value), F.lit(0)).cast("double") for value in sums.values())).first()
        found = dict(zip(sums, row, strict=True))

        def accuracy(name: str, group: str, right: int, first: float) -> float:
            agreed, opposed = found[name, right, group], found[name, -right, group]
            share = (agreed + first * FIRST_VOTES) / (agreed + opposed + FIRST_VOTES)
            return min(MOST_ACCURACY, max(LEAST_ACCURACY, share))

        last, accuracies = accuracies, {name: (accuracy(name, "good", 1, FIRST_ACCURACY[0]),
                                               accuracy(name, "bad", -1, FIRST_ACCURACY[1])) for name in names}
        prior = (found["share",] + FIRST_VOTES / 2) / (found["all",] + FIRST_VOTES)
        if all(abs(new - old) <= TOLERANCE for name in names for new, old in zip(accuracies[name], last[name], strict=True)):
            break
    return prior, accuracies


def judge_quality(docs: DataFrame) -> DataFrame:
    """Which documents are worth keeping.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per row of ``docs``: ``doc_id``, the columns of ``measure_texts``,
    ``base_failed`` (fewer than 50 words, or more than half of them repeated),
    ``probability`` that the text is good, and ``kept``: it did not fail and is
    more likely good than bad. NULL and empty texts have no words and fail.
    """
    rules = votes()
    measured = stored(measure_texts(docs).select("*", *(vote.alias(f"vote_{name}") for name, vote in rules.items())),
                      "text-measures")
    prior, accuracies = estimate(measured, [f"vote_{name}" for name in rules])
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("probability", probability(prior, accuracies)) \
        .select(*(c for c in measured.columns if not c.startswith("vote_")), "base_failed", "probability",
                (~F.col("base_failed") & (F.col("probability") >= 0.5)).alias("kept"))
