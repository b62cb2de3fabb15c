"""Timeline operators against plain Python over small random tables."""

from __future__ import annotations

import random

import pytest

from ordermill.operators.timeline import count_before, last_before, visit_starts


def made_up(seed: int, n: int = 500) -> list[tuple[int, str, int]]:
    """Ids, keys and times: one key has most rows, and many times repeat or lie at the edges of slices."""
    rng = random.Random(seed)
    return [(i, rng.choice("aaaaabc"), rng.choice([rng.randint(-300, 3000), rng.randint(-3, 30) * 100])) for i in range(n)]


@pytest.mark.parametrize("length", [7, 100, 10_000])
def test_last_before(spark, length):
    events, asked = made_up(1), made_up(2) + [(900, None, 5), (901, "a", None), (902, "unknown", 5)]
    found = last_before(spark.createDataFrame(asked, "id int, key string, at long"),
                        spark.createDataFrame([*events, (1, None, 5)], "event int, key string, at long"), ["key"], "at",
                        "last", length).collect()
    assert len(found) == len(asked)
    for r in found:
        earlier = [(at, e) for e, key, at in events if key == r.key and r["at"] is not None and at < r["at"]]
        assert (tuple(r["last"]) if r["last"] else None) == max(earlier, default=None), r


@pytest.mark.parametrize("length", [7, 100, 10_000])
def test_count_before(spark, length):
    rows = made_up(3)
    found = count_before(spark.createDataFrame(rows, "id int, key string, at long"), ["key"], "at", 60, "n", length).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.n == sum(key == r.key and r["at"] - 60 <= at < r["at"] for _, key, at in rows), r


@pytest.mark.parametrize("length, gap", [(7, 12), (100, 5), (100, 100), (10_000, 8)])
def test_visit_starts(spark, length, gap):
    rows = made_up(4)
    found = visit_starts(spark.createDataFrame(rows, "id int, key string, at long"), ["key"], "at", gap, "start", length).collect()
    assert len(found) == len(rows)
    expected, last = {}, {}
    for i, key, at in sorted(rows, key=lambda r: r[2]):
        if key not in last or at - last[key][0] > gap:
            last[key] = at, at
        last[key] = at, last[key][1]
        expected[i] = last[key][1]
    assert {r.id: r.start for r in found} == expected
