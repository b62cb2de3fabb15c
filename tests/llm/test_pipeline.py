"""The corpus pipeline: rows without ids, clashing column names, odd and empty tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline as pipeline
from ordermill.llm.storage import stored

NAMES = ["part", "bits", "listed", "given_id", "at", "n", "_part", "_listed", "_shared_id", "kept", "run"]


def with_clashes(docs):
    return docs.selectExpr("*", *(f"'{name}' as `{name}`" for name in NAMES))


def test_leaks_and_copies_without_an_id_go(spark, scratch):
    item, one, two = (" ".join(f"{c}{i}" for i in range(30)) for c in "abc")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, f"{one} {item}"), (1, one), (2, item), (None, two), (None, two), (None, None), (3, "")]
    docs = with_clashes(spark.createDataFrame(rows, "doc_id long, text string"))
    clean = pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert clean.columns == docs.columns
    kept = clean.collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([rows[1], *rows[3:]], key=str)
    assert all(r[name] == name for r in kept for name in NAMES)
    single = pipeline.drop_near_duplicates(spark, docs, scratch).collect()
    assert sorted(((r.doc_id, r.text) for r in single if r.text), key=str) == sorted(rows[:4], key=str)


def test_filters_are_planned_once(spark, scratch):
    """What a stage drops is worked out before its last step, so that step's plan, which the driver holds, stays small."""
    texts = [" ".join(f"{c}{i}" for i in range(30)) for c in "abcd"]
    spark.createDataFrame([(1, texts[0])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([*enumerate(texts), (9, texts[3])], "doc_id long, text string")
    for stage, ids in ((pipeline.drop_near_duplicates, [0, 1, 2, 3]), (pipeline.drop_benchmark_leaks, [1, 2, 3, 9])):
        left = stage(spark, docs, scratch)
        assert sorted(r.doc_id for r in left.collect()) == ids
        # The documents, and the dropped ids with their filter, for rows that may be among them and for the others.
        assert left._jdf.queryExecution().optimizedPlan().collectLeaves().size() <= 5


@pytest.mark.parametrize("some", [True, False], ids=["odd", "empty"])
def test_all_stages(spark, odd, some):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no vocabulary files")
    given = with_clashes(spark.read.parquet(f"{odd}/documents.parquet"))
    docs = given if some else given.limit(0)
    for name, stage in pipeline.STAGES:
        last, docs = docs, stored(stage(spark, docs, odd), f"test-{name}")
        assert docs.count() <= last.count() and (docs.count() > 0) == some, name
        assert docs.columns == last.columns or name == pipeline.STAGES[-1][0]
    assert docs.filter("not round_trip").isEmpty()
