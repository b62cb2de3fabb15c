"""Documents with every oddity that the corpus operators must stand, as fixtures."""

from __future__ import annotations

import pytest

#: Invented texts with the oddities every operator must stand: NULL, empty, blank, repeated, non-ASCII, very long.
ODD_TEXTS = [None, "", "   ", "one", "one", "One two", "naïve café — ½ 　 x", "\u0000\u0001 a\tb\x0bc",
             "😀 emoji 😀😀", "word " * 3000, "x" * 50000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with clashing extra columns and a NULL id."""
    rows = [(i, t, "en", None, None, "clash", 1.0) for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, "no id here", None, None, None, None, None), (3, "one", None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "word string, score double").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
