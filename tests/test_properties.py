"""Properties: results do not depend on partitioning or on the number of value ranges."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordermill.operators.ranking import global_rank
from ordermill.plans import order_reports
from ordermill.plans.order_cleaning import CleanOrderTables, read_clean


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reports_survive_repartitioning(spark, odd):
    t = read_clean(spark, odd)
    shuffled = CleanOrderTables(t.customers.repartition(5), t.products.repartition(3),
                                t.orders.repartition(7, "order_date"), t.lines.repartition(11))
    for report in (lambda x: order_reports.revenue_by_category(x.lines, x.products),
                   lambda x: order_reports.top_customers(x.lines, x.orders, x.customers),
                   lambda x: order_reports.spend_segments(x.lines, x.orders),
                   lambda x: order_reports.bought_together(x.lines, x.products)):
        assert _rows(report(t)) == _rows(report(shuffled))


def test_ranking_independent_of_range_count(spark, odd):
    per_customer = order_reports.revenue_per_customer(*(lambda x: (x.lines, x.orders))(read_clean(spark, odd)))
    results = []
    for ranges in (1, 2, 7, 50):
        ranked = global_rank(per_customer, "_rev", ties=[F.col("customer_id")], ranges=ranges)
        results.append(_rows(ranked.select("customer_id", "_row_num", "_rank", "_dense_rank", "_cum_value")))
    assert all(r == results[0] for r in results[1:])


def test_retention_starts_at_full_cohort(spark, odd):
    cohorts = order_reports.cohort_retention(read_clean(spark, odd).orders)
    first = cohorts.filter("month_offset = 0")
    assert first.count() == cohorts.select("cohort_month").distinct().count()
    assert first.filter((F.col("retention_pct") != 100.0) | (F.col("active_customers") != F.col("cohort_size"))) \
        .count() == 0
