"""Overlapping spans against a comparison of all pairs."""

from __future__ import annotations

import random

from ordermill.operators.intervals import overlapping_pairs


def test_matches_comparison_of_all_pairs(spark):
    rng, rows = random.Random(3), []
    for _ in range(250):
        start = rng.randint(-5000, 60_000)
        length = rng.choice([0, 1, 960, 961, 7680, rng.randint(1, 2000), rng.randint(1, 10 ** 9)])
        rows.append((rng.choice("aaab"), f"t{rng.randint(0, 120)}", start, start + length))
    rows += rows[:20] + [("a", "t1", None, 5), (None, "t1", 1, 5), ("a", None, 1, 5), ("a", "t2", 9, 3)]
    expected = {}
    for key, x, s, e in rows:
        for other, y, t, f in rows:
            if key and key == other and x and y and x < y and None not in (s, t) and s < e and t < f and max(s, t) < min(e, f):
                expected[key, x, y] = max(min(e, f) - max(s, t), expected.get((key, x, y), 0))
    found = overlapping_pairs(spark.createDataFrame(rows, "key string, t string, start long, end long"), "key", "t").collect()
    assert {(r.key, r.t_a, r.t_b): r.shared for r in found} == expected and len(found) == len(expected)
