"""Find licence notices in whole texts.

Known notices are indexed by their rarest words: a posting names a notice and
the word's place in it. Of the licence words a text holds, those with the
highest inverse document frequency over all texts are looked up; each posting
says where the notice would start, and its other words are checked at their
places relative to that start. A notice counts if its key phrase, which is
mandatory, stands there word by word.

Everything is evaluated row by row with array functions, so no text is moved.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (label, notice, key phrase): the phrase is part of the notice.
NOTICES = [
    ("mit", "mit license", "mit license"),
    ("apache", "apache license", "apache license"),
    ("gpl", "general public license", "general public license"),
    ("agpl", "gnu affero general public license", "affero general public license"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("mpl", "mozilla public license", "mozilla public license"),
    ("epl", "eclipse public license", "eclipse public license"),
    ("isc", "isc license", "isc license"),
    ("bsd", "bsd license", "bsd license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge to any person"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose",
     "permission to use copy modify and or distribute"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
    ("cc0", "cc0 1 0 universal", "cc0 1 0"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by", "creative commons attribution", "creative commons attribution"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("all-rights-reserved", "all rights reserved", "all rights reserved"),
]
#: The first notices are the base phrases, which every scan reports separately.
BASE_NOTICES = 3
#: Words that separate licence words from each other: everything but ASCII letters, digits and non-ASCII characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The text's words, A-Z lower-cased; NULL counts as empty."""
    split = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS)
    return F.filter(split, lambda word: word != "")


def document_frequencies(docs: DataFrame) -> dict[str, int]:
    """In how many texts each word of the known notices stands; one number per such word reaches the driver."""
    vocabulary = sorted({word for _, notice, _ in NOTICES for word in notice.split()})
    held = F.array_intersect(words(F.col("text")), F.array(*map(F.lit, vocabulary)))
    rows = docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(vocabulary, 0) | {r.word: r["count"] for r in rows}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of every whole text.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_base``
    (places of the three base phrases), ``first_word`` and ``last_word`` (their
    smallest and largest start, from 0), ``base_labels`` and ``labels``
    (distinct, sorted, joined by commas; empty without a notice), ``score``
    (largest share of a found notice's words that stand at their places) and
    ``notices`` (label and start of each find). NULL texts count as empty.
    """
    frequency = document_frequencies(docs)

    def rarity(word: str) -> float:
        return -math.log((frequency[word] + 1) / (sum(frequency.values()) + 1))

    index, anchors = [], set()
    for number, (_, notice, phrase) in enumerate(NOTICES):
        # The key phrase is mandatory, so its rarest word finds every notice.
        parts, key = notice.split(), phrase.split()
        offset = next(i for i in range(len(parts)) if parts[i:i + len(key)] == key)
        rarest = max(range(len(key)), key=lambda i: (rarity(key[i]), -i))
        anchors.add(key[rarest])
        index.append(F.struct(
            F.lit(number).alias("notice"), F.lit(key[rarest]).alias("word"), F.lit(rarest).alias("place"),
            F.lit(offset).alias("offset"), F.array(*map(F.lit, key)).alias("key"),
            F.array(*map(F.lit, parts)).alias("parts"), F.lit(NOTICES[number][0]).alias("label")))
    postings = F.array(*index)

    # Only texts that hold a rare licence word are looked at word by word.
    own = F.col("words")
    places = F.when(F.arrays_overlap(own, F.array(*map(F.lit, sorted(anchors)))),
                    F.filter(F.transform(own, lambda word, i: F.when(word.isin(sorted(anchors)), i)),
                             lambda i: i.isNotNull()))

    def look_up(place: Column) -> Column:
        word = F.get(own, place)
        fitting = F.filter(postings, lambda p: (p["word"] == word) & (place >= p["place"])
                           & (F.slice(own, F.greatest(place - p["place"] + 1, F.lit(1)), F.size(p["key"])) == p["key"]))
        return F.transform(fitting, lambda p: F.struct(
            p["notice"].alias("notice"), p["label"].alias("label"),
            (place - p["place"]).cast("long").alias("start"),
            (F.size(F.filter(F.transform(p["parts"], lambda part, i: (
                F.get(own, place - p["place"] - p["offset"] + i) == part)), lambda same: same))
             / F.size(p["parts"])).alias("share")))

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words(F.col("text").cast("string")).alias("words")) \
        .select("doc_id", "words", places.alias("places")) \
        .select("doc_id", F.size("words").cast("long").alias("n_words"),
                F.flatten(F.transform(F.coalesce("places", F.array().cast("array<int>")), look_up)).alias("notices"))
    base = F.filter("notices", lambda n: n["notice"] < BASE_NOTICES)

    def label_list(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda n: n["label"]))), ",")

    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda n: n["start"])).alias("first_word"),
        F.array_max(F.transform("base", lambda n: n["start"])).alias("last_word"),
        label_list(F.col("base")).alias("base_labels"), label_list(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)).alias("score"),
        F.transform("notices", lambda n: F.struct(n["label"].alias("label"), n["start"].alias("start"))).alias("notices"))
