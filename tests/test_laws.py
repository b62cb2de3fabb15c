"""Laws for queries whose exact output is open: survivor choice, approximations, idempotence."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordermill.functions import exact, line_revenue
from ordermill.plans import orders, user_txns
from ordermill.plans.order_cleaning import (clean_orders_frame, clean_products_frame, clean_shoppers_frame,
                                            read_clean)
from ordermill.sources import read_table


def test_store_revenue_between_min_and_max_survivors(spark, odd):
    txns = read_table(spark, odd, "user_txns")
    got = user_txns.store_revenue(spark, odd).agg(F.sum("total_revenue")).first()[0]
    per_pair = txns.groupBy("user_id", "transaction_date").agg(
        F.min(F.coalesce(exact("price"), F.lit(0))).alias("lo"), F.max(F.coalesce(exact("price"), F.lit(0))).alias("hi"))
    lo, hi = per_pair.agg(F.sum("lo"), F.sum("hi")).first()
    stores = user_txns.store_revenue(spark, odd).count()
    assert float(lo) - 0.005 * stores <= got <= float(hi) + 0.005 * stores


def test_cleaning_is_idempotent(spark, odd):
    shoppers = read_table(spark, odd, "shoppers")
    once = clean_shoppers_frame(shoppers)
    twice = clean_shoppers_frame(once.withColumn("file_row", F.monotonically_increasing_id()))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.select(*once.columns).collect()))
    products = read_table(spark, odd, "products")
    p1 = clean_products_frame(products)
    p2 = clean_products_frame(p1.withColumn("file_row", F.lit(1)))
    assert sorted(map(tuple, p1.collect())) == sorted(map(tuple, p2.select(*p1.columns).collect()))
    headers = read_table(spark, odd, "order_headers")
    o1 = clean_orders_frame(headers)
    o2 = clean_orders_frame(o1.withColumn("file_row", F.lit(1)).withColumn("order_date", F.col("order_date").cast("string")))
    assert o1.exceptAll(o2.select(*o1.columns)).count() == 0


def test_approx_quantiles_rank_error(spark, sf001):
    t = read_clean(spark, sf001)
    approx = {r.category: r for r in orders.approx_line_revenue_quantiles(spark, sf001).collect()}
    rev = (t.lines.withColumn("r", line_revenue().cast("double")).filter("r IS NOT NULL")
           .join(t.products.select("product_id", "category"), "product_id"))
    for cat, row in approx.items():
        values = sorted(r.r for r in rev.filter(F.col("category") == cat).select("r").collect())
        n = len(values)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_approx_active_customers_within_five_percent(spark, sf001):
    t = read_clean(spark, sf001)
    exact_counts = {r.m: r.c for r in t.orders.groupBy(F.date_format("order_date", "yyyy-MM").alias("m"))
                    .agg(F.count_distinct("customer_id").alias("c")).collect()}
    for r in orders.approx_monthly_active_customers(spark, sf001).collect():
        assert abs(r.active_customers - exact_counts[r.order_month]) <= 0.05 * exact_counts[r.order_month]


def test_validation_splits_every_row(spark, odd):
    flags = orders.order_validate_load(spark, odd)
    t = read_clean(spark, odd)
    assert flags.count() == t.customers.count() + t.products.count() + t.orders.count() + t.lines.count()
    assert flags.filter(F.col("valid") != (F.size("broken_rules") == 0)).count() == 0
    assert flags.filter(~F.col("valid")).count() > 0
