"""Daily customer summaries: any period within 5 % of the exact number, and later days leave earlier ones alone."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ordermill.plans.customer_activity import (active_between, active_customers_any_period, read_summaries, rolling_activity,
                                               store_summaries)
from ordermill.plans.orders import clean_order_headers


def within(rows, exact) -> None:
    assert len(rows) == len({(r.day, r.period_days) for r in rows})
    for r in rows:
        days = [exact[r.day - dt.timedelta(i)] for i in range(r.period_days) if r.day - dt.timedelta(i) in exact]
        assert r.orders == sum(map(len, days))
        n = len(set().union(*days))
        assert abs(r.active_customers - n) <= 0.05 * n, (r, n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rolling_periods(spark, request, folder):
    data_dir, exact = request.getfixturevalue(folder), {}
    for r in clean_order_headers(spark, data_dir).select("order_date", "customer_id").collect():
        exact.setdefault(r.order_date.date(), []).append(r.customer_id)
    rows = active_customers_any_period(spark, data_dir).collect()
    assert len(rows) == 3 * len(exact)
    within(rows, exact)


def test_days_are_stored_apart(spark, scratch):
    rng, path = random.Random(1), f"{scratch}/days"

    def orders(*days: int):
        return [(dt.datetime(2024, 3, d, rng.randint(0, 23)), f"C{rng.randint(1, 30_000)}") for d in days for _ in range(2000)]

    def store(rows):
        store_summaries(spark.createDataFrame(rows, "order_date timestamp, customer_id string"), path)
        return {r.day: (r.orders, bytes(r.customers)) for r in read_summaries(spark, path).collect()}

    first = orders(1, 2, 4)
    before, more = store(first), orders(5, 9)
    after = store(more)
    assert len(after) == 5 and before.items() <= after.items()
    late = [(dt.datetime(2024, 3, 9), f"late {i}") for i in range(500)]
    store([r for r in more if r[0].day == 9] + late)
    exact = {}
    for day, customer in first + more + late:
        exact.setdefault(day.date(), []).append(customer)
    summaries = read_summaries(spark, path)
    within(rolling_activity(summaries, [1, 2, 3, 5, 30]).collect(), exact)
    part = active_between(summaries, dt.date(2024, 3, 2), dt.date(2024, 3, 5)).first()
    n = len({c for d, own in exact.items() if 2 <= d.day <= 5 for c in own})
    assert part.orders == 6000 and abs(part.active_customers - n) <= 0.05 * n
    assert tuple(active_between(summaries, dt.date(2023, 1, 1), dt.date(2023, 1, 2)).first()) == (0, 0)
