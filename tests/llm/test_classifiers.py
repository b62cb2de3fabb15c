"""Quality and toxicity on held-out labelled documents, and on odd rows."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from conftest import data_root
from odd_documents import no_docs, odd_docs  # fixtures
from ordermill.llm import queries
from ordermill.llm.quality import score_quality, train_quality
from ordermill.llm.toxicity import _choose_terms, score_toxicity, train_toxicity


@pytest.mark.parametrize("query,label,least", [
    (queries.quality_scores, "quality", (0.95, 0.95)),
    # Some labelled toxic texts are cut so short that no telling word is left in them.
    (queries.toxicity_scores, "toxic", (0.99, 0.8))])
def test_held_out_accuracy(spark, query, label, least):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = query(spark, folder).filter("held_out").join(labels, "doc_id").select("predicted", label).collect()
    assert len(rows) > 1000
    for value in (0, 1):
        own = [r.predicted == value for r in rows if r[label] == value]
        assert sum(own) / len(own) > least[value]


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(3, 0, 1), (5, 1, 0), (6, 1, 0), (None, 1, 1), (7, None, None)],
                                   "doc_id long, quality int, toxic int")
    for train, score in ((train_quality, score_quality), (train_toxicity, score_toxicity)):
        for known in (labels, labels.limit(0)):
            rows = score(odd_docs, train(odd_docs, known)).collect()
            assert len(rows) == odd_docs.count()
            assert all(0 <= r.score <= 1 for r in rows)
        assert score(no_docs, train(no_docs, labels)).count() == 0


def test_choosing_terms_takes_little_memory():
    """The driver trains beside all else that it holds."""
    words = np.array([f"word{i}" for i in range(5000)] + ["telling"])
    picked = np.random.default_rng(1).integers(0, 5000, (1000, 1000))
    picked[::2, 500] = 5000
    texts = pa.array([" ".join(row) for row in words[picked]])
    tracemalloc.start()
    terms = _choose_terms(texts, np.arange(1000) % 2 == 0)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(terms) and peak < 8 * texts.nbytes
