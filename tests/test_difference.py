"""Differences of two table versions against counted rows."""

from __future__ import annotations

import random
from collections import Counter

from ordermill.operators.difference import version_difference
from ordermill.plans.ledger import ledger_batches_replay
from ordermill.plans.ledger_exports import ledger_version_diff
from ordermill.sources import read_table


def shown(row) -> tuple:
    return tuple("NaN" if v != v else v for v in row)


def test_matches_counted_rows(spark):
    rng, nan = random.Random(2), float("nan")
    old = [(rng.choice([None, rng.randint(-9000, 30_000)]), rng.choice(["a", "b", None, ""]), rng.choice([nan, 1.5, None]))
           for _ in range(600)] * 2
    new = old[100:] + [(7, "a", nan), (None, None, None), (50_000, "new", 0.0)]
    rng.shuffle(new)
    tables = [spark.createDataFrame(rows, "id long, name string, x double") for rows in (old, new)]
    counts = [Counter(map(shown, rows)) for rows in (old, new)]
    expected = {(*row, counts[0][row], counts[1][row]) for row in counts[0] | counts[1] if counts[0][row] != counts[1][row]}
    found = version_difference(*tables, "id").collect()
    assert len(found) == len(expected) and set(map(shown, found)) == expected
    back = version_difference(tables[1], tables[0], "id").collect()
    assert {(*r[:-2], r[-1], r[-2]) for r in map(shown, back)} == expected
    assert version_difference(tables[0], tables[0], "id").isEmpty()


def test_ledger_against_its_master(spark, sf001):
    found = ledger_version_diff(spark, sf001).collect()
    raw = read_table(spark, sf001, "ledger")
    assert sum(r.rows_after - r.rows_before for r in found) == ledger_batches_replay(spark, sf001).count() - raw.count()
    assert len(found[0]) == len(raw.columns) + 2
