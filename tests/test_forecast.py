"""The revenue forecast: much better than the last weeks' mean, and blind to what came later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ordermill.functions import line_revenue
from ordermill.plans.forecast import forecast, revenue_forecast, weekly_revenue
from ordermill.plans.order_cleaning import read_clean

AS_OF = dt.date(2025, 11, 6)


def test_beats_the_mean_of_the_last_weeks(spark, sf001, scratch):
    rows = revenue_forecast(spark, sf001, AS_OF, scratch).collect()
    tables = read_clean(spark, sf001)
    sold = tables.lines.withColumn("revenue", line_revenue().cast("double")).join(tables.orders, "order_id") \
        .join(tables.products, "product_id").select("category", F.to_date("order_date").alias("day"), "revenue").collect()

    def revenue(category: str, first: dt.date, days: int) -> float:
        return sum(r.revenue or 0 for r in sold if r.category == category and first <= r.day < first + dt.timedelta(days))

    categories = {r.category for r in tables.products.select("category").distinct().collect()}
    assert sorted((r.category, r.week) for r in rows) == sorted((c, w) for c in categories for w in range(1, 9))
    error = naive = 0.0
    for r in rows:
        assert r.week_start == AS_OF + dt.timedelta(7 * r.week - 7)
        actual = revenue(r.category, r.week_start, 7)
        assert abs(r.actual_revenue - actual) < 0.01
        error += abs(r.forecast_revenue - actual)
        naive += abs(revenue(r.category, AS_OF - dt.timedelta(56), 56) / 8 - actual)
    assert error < 0.6 * naive


def test_later_orders_do_not_matter(spark, sf001):
    t = read_clean(spark, sf001)
    earlier = t.orders.filter(F.col("order_date") < F.lit(AS_OF))
    with_all, without = ({(r.category, r.week): r.forecast_revenue for r in forecast(
        weekly_revenue(t.lines, orders, t.products, AS_OF), t.products, AS_OF).collect()} for orders in (t.orders, earlier))
    assert with_all.keys() == without.keys() and all(abs(v - without[k]) < 1e-6 for k, v in with_all.items())
    none = forecast(weekly_revenue(t.lines.limit(0), t.orders, t.products, AS_OF), t.products, AS_OF).collect()
    assert len(none) == len(with_all) and all(r.forecast_revenue == r.actual_revenue == 0 for r in none)
