"""Event streams: late events, stops and restarts give what all events at once give."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from ordermill.sources import RAW_SCHEMAS
from ordermill.streaming.events import DAY, HOUR, MINUTE, ClickPurchases, Visits, run_event_job

SPAN = 20 * DAY


def made_up(seed: int) -> list[tuple[int, int | None, str, int | None]]:
    """Ids, users, types and times of events over 20 days, one user's most of the time."""
    rng, rows = random.Random(seed), []
    for _ in range(700):
        at = rng.randint(0, 20 * 48) * 30 * MINUTE + rng.choice([0, 0, 1, -1, rng.randint(0, HOUR)])
        rows.append((rng.randint(1, 400), rng.choice([1, 1, 1, 2, 3, 4, None]), rng.choice(["click", "click", "purchase", "view", None]),
                     rng.choice([at] * 30 + [None])))
    return rows + rows[:40]


def visits(rows) -> set[tuple]:
    found, last = {}, {}
    for i, user, _, at in sorted((r for r in rows if r[1] and r[3] is not None), key=lambda r: r[3]):
        if user not in last or at - last[user][1] > 30 * MINUTE:
            last[user] = [at, at]
        last[user][1] = at
        found.setdefault((user, last[user][0]), [set(), 0])
        found[user, last[user][0]][0].add(i)
        found[user, last[user][0]][1] = at
    return {(user, start, end, len(ids)) for (user, start), (ids, end) in found.items()}


def clicks(rows) -> set[tuple]:
    known = [r for r in rows if r[1] and r[3] is not None]
    found = set()
    for i, user, kind, at in known:
        if kind == "click":
            then = min(((t, p) for p, u, k, t in known if u == user and k == "purchase" and at < t <= at + 24 * HOUR),
                       default=(None, None))
            found.add((i, user, at, then[1], then[0]))
    return found


def numbers(df) -> list[tuple]:
    return [tuple(r) for r in df.select(*(F.unix_micros(c).alias(c) if t == "timestamp" else c for c, t in df.dtypes)).collect()]


@pytest.mark.parametrize("job, expected", [(Visits(), visits), (ClickPurchases(), clicks)], ids=["visits", "clicks"])
def test_late_events_and_restarts(spark, scratch, job, expected):
    lateness, rows = 3 * DAY, made_up(5)
    rng = random.Random(6)
    # Each event arrives up to three days after its time.
    rows = sorted(rows, key=lambda r: (r[3] or 0) + rng.randint(0, lateness))
    source, out = os.path.join(scratch, "events"), os.path.join(scratch, "out")

    def arrive(part, name):
        spark.createDataFrame(part, "event_id long, user_id long, event_type string, at long") \
            .select("event_id", F.timestamp_micros("at").alias("ts"), "user_id", "event_type", F.lit(0.0).alias("value"),
                    F.lit("").alias("props")).to(RAW_SCHEMAS["events"]).coalesce(1).write.parquet(os.path.join(source, name))

    def run(**options):
        return run_event_job(spark, job, source + "/*", out, lateness=lateness, **options)

    steps = [0, 150, 400, 600, len(rows)]
    for k, (a, b) in enumerate(zip(steps, steps[1:], strict=False)):
        arrive(rows[a:b], f"part{k}")
        if k == 1:
            continue  # Two micro-batches in the next run.
        found = numbers(run(max_files_per_trigger=1))
        assert len(found) == len(set(found)) and set(found) == expected(rows[:b]), k
    settled = spark.read.parquet(f"{out}/results")
    assert settled.count() > len(found) / 2 and set(numbers(settled.drop("_batch"))) < set(found)
    # Nothing new: the same rows. No more to come: all rows are written.
    assert set(numbers(run())) == set(found)
    assert sorted(numbers(run(complete=True)), key=str) == sorted(found, key=str)
    assert spark.read.parquet(f"{out}/results").count() == len(found)
    arrive([(1, 1, "click", 0)], "too-late")
    assert set(numbers(run())) == set(found)


def test_no_events(spark, scratch):
    source = os.path.join(scratch, "events")
    spark.createDataFrame([], RAW_SCHEMAS["events"]).write.parquet(os.path.join(source, "part"))
    for name, job in (("visits", Visits()), ("clicks", ClickPurchases())):
        assert run_event_job(spark, job, source + "/*", os.path.join(scratch, name), complete=True).count() == 0
