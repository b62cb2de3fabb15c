"""Documents that share an id but not their text."""

from __future__ import annotations

from corpus_pipeline import drop_near_duplicates


def test_different_texts_of_one_id_stay(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    docs = spark.createDataFrame([(1, one), (2, two), (2, three), (2, three), (3, one)], "doc_id long, text string")
    rows = drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in rows) == [(1, one), (2, two), (2, three)]
