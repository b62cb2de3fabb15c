"""Reports over the cleaned order tables.

Line revenue is ``quantity * unit_price * (1 - discount_percent / 100)`` summed
as an exact decimal (so the result does not depend on how rows are
partitioned) and rounded once, half away from zero, at output. Returns
(negative quantities) subtract and order status is ignored unless a report
says otherwise. Lines are aggregated per order before they are joined to the
orders wherever the report only needs order-level values, which shrinks the
join input to one row per order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import (date_bucket, elapsed_days, line_revenue, money, month_index,
                                 percent_change, price_tier, safe_ratio, spend_tier)
from ordermill.operators.aggregate import groups_having, status_pivot
from ordermill.operators.ranking import global_rank, ntile_from_row_number, top_k
from ordermill.operators.relational import period_condition


def with_revenue(lines: DataFrame) -> DataFrame:
    """Lines with their exact net revenue in ``_rev``."""
    return lines.withColumn("_rev", line_revenue())


def revenue_per_order(lines: DataFrame) -> DataFrame:
    """One row per order id: exact revenue (NULL when no line has a price) and line count."""
    return with_revenue(lines).groupBy("order_id").agg(F.sum("_rev").alias("_rev"),
                                                       F.count(F.lit(1)).alias("_lines"))


def order_values(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders that have lines, with their customer, date, region and ``revenue_per_order``.

    Instead of lines, the reports that need no more than this also take such a
    table, so that several of them can share a stored one.
    """
    if "_rev" in lines.columns:
        return lines
    return revenue_per_order(lines).join(orders.select("order_id", "customer_id", "order_date", "region_code"), "order_id")


def revenue_per_product(lines: DataFrame) -> DataFrame:
    """One row per product id: exact revenue, units purchased and returned.

    Such a table is returned as it is, like ``order_values``.
    """
    if "_rev" in lines.columns:
        return lines
    return with_revenue(lines).groupBy("product_id").agg(F.sum("_rev").alias("_rev"), *_unit_sums())


def revenue_per_day(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Exact revenue per region and day; ``order_date`` holds the day."""
    return (order_values(lines, orders)
            .groupBy("region_code", F.to_date("order_date").alias("order_date"))
            .agg(F.sum("_rev").alias("_rev")))


def lines_with_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines joined to their order's customer, date and region (inner)."""
    return with_revenue(lines).join(orders.select("order_id", "customer_id", "order_date", "region_code",
                                                  "status"), "order_id")


def revenue_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Net revenue per product category, largest first; lines of unknown products drop out."""
    return (revenue_per_product(lines).join(products.select("product_id", "category"), "product_id")
            .groupBy("category").agg(F.sum("_rev").alias("_rev"))
            .select("category", money("_rev").alias("total_revenue"))
            .orderBy(F.desc("total_revenue")))


def top_customers(lines: DataFrame, orders: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known customers with the largest net spend; GUEST and unknown ids drop out."""
    named = revenue_per_customer(lines, orders).join(customers.select("customer_id", "customer_name", "customer_type"), "customer_id")
    ranked = named.select("customer_id", "customer_name", "customer_type", money("_rev").alias("total_spend"))
    return top_k(ranked.filter(F.col("total_spend").isNotNull()), k,
                 F.desc("total_spend"), F.asc("customer_id"))


def recent_monthly_orders(orders: DataFrame, as_of: dt.date | str = "2026-01-01", months: int = 12) -> DataFrame:
    """Orders per month from ``months`` calendar months before ``as_of`` onward, newest first."""
    since = F.to_timestamp(F.add_months(F.to_date(F.lit(str(as_of))), -months))
    return (orders.filter(F.col("order_date") >= since)
            .groupBy(date_bucket("order_date", "year_month").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("total_orders"))
            .orderBy(F.desc("order_month")))


def never_delivered_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Known customers with at least one order and none delivered."""
    per_customer = (orders.groupBy("customer_id")
                    .agg(F.count_if(F.col("status") == "DELIVERED").alias("_delivered"))
                    .filter(F.col("_delivered") == 0))
    return customers.select("customer_id", "customer_name").join(per_customer.select("customer_id"),
                                                                 "customer_id", "left_semi")


def _unit_sums() -> list[Column]:
    q = F.col("quantity")
    return [F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("purchased_units"),
            F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("bigint").alias("returned_units")]


def _unit_split(lines: DataFrame, key: str) -> DataFrame:
    return lines if "purchased_units" in lines.columns else lines.groupBy(key).agg(*_unit_sums())


def net_returned_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose returned units exceed their purchased units."""
    per_product = _unit_split(lines, "product_id")
    return (per_product.filter(F.col("returned_units") > F.col("purchased_units"))
            .join(products.select("product_id", "product_name"), "product_id")
            .select("product_id", "product_name", "purchased_units", "returned_units"))


def return_rate_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Returned over purchased units per category, 4 places, NULL when nothing was purchased."""
    per_cat = (_unit_split(lines, "product_id").join(products.select("product_id", "category"), "product_id")
               .groupBy("category").agg(F.sum("purchased_units").alias("purchased_units"),
                                        F.sum("returned_units").alias("returned_units")))
    return (per_cat.withColumn("return_rate", safe_ratio("returned_units", "purchased_units", 4))
            .orderBy(F.desc("return_rate")))


def _monthly_revenue(lines: DataFrame, orders: DataFrame) -> DataFrame:
    return (order_values(lines, orders)
            .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(F.sum("_rev").alias("_rev")))


def year_over_year_revenue(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly revenue beside the same month a year earlier, with growth in percent.

    A self-join on (year - 1, month) of the monthly totals, so a missing month
    in between never shifts the comparison.
    """
    monthly = _monthly_revenue(lines, orders)
    earlier = monthly.select((F.col("year") + 1).alias("year"), "month", F.col("_rev").alias("_prev"))
    joined = monthly.join(earlier, ["year", "month"], "left")
    return joined.select(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        money("_rev").alias("revenue"), money("_prev").alias("prev_year_revenue"),
        percent_change("_rev", "_prev").alias("growth_pct")).orderBy("year", "month")


def category_shift(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """First and latest purchased category per customer and whether they differ."""
    detail = (lines.select("item_id", "order_id", "product_id")
              .join(products.select("product_id", "category"), "product_id")
              .join(orders.select("order_id", "customer_id", "order_date"), "order_id"))
    when = F.struct("order_date", "item_id")
    per_customer = detail.groupBy("customer_id").agg(F.min_by("category", when).alias("first_category"),
                                                     F.max_by("category", when).alias("latest_category"))
    return per_customer.withColumn(
        "changed", F.when(F.col("first_category") == F.col("latest_category"), "No").otherwise("Yes"))


def revenue_per_customer(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Exact revenue per order customer id (GUEST included); NULL when no line had a price."""
    return order_values(lines, orders).groupBy("customer_id").agg(F.sum("_rev").alias("_rev"))


def revenue_pareto(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers by revenue, largest first, with cumulative revenue and share of the total.

    Tied customers share the cumulative value (the SQL RANGE frame). The
    cumulative sum is computed by ``global_rank`` over value ranges, not by a
    single-partition window.
    """
    per_customer = revenue_per_customer(lines, orders).filter(F.col("_rev").isNotNull())
    ranked = global_rank(per_customer, "_rev", ties=[F.col("customer_id")])
    return (ranked.select(
        "customer_id", money("_rev").alias("revenue"), money("_cum_value").alias("cumulative_revenue"),
        F.round(F.col("_cum_value").cast("double") / F.col("_value_total").cast("double") * 100, 2)
        .alias("cumulative_pct"), "_row_num")
        .orderBy("_row_num").drop("_row_num"))


def cohort_retention(orders: DataFrame, horizon: int = 3) -> DataFrame:
    """Share of each first-order-month cohort ordering again 0 to ``horizon`` months later.

    Orders are first reduced to distinct (customer, month) pairs, so even the
    GUEST customer contributes at most one row per month to the window. All
    customers of a cohort are active at offset 0, which gives the cohort's size.
    """
    first_month = F.min("_m").over(Window.partitionBy("customer_id"))
    counts = (orders.select("customer_id", month_index("order_date").alias("_m")).distinct()
              .withColumn("_cm", first_month)
              .withColumn("month_offset", (F.col("_m") - F.col("_cm")).cast("int"))
              .filter(F.col("month_offset").between(0, horizon))
              .groupBy("_cm", "month_offset")
              .agg(F.count(F.lit(1)).alias("_n"), F.count("customer_id").alias("active_customers")))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("_n"))).over(Window.partitionBy("_cm"))
    month = (F.col("_cm") - 1) % 12 + 1
    # A missing customer id counts in the size of its cohort, but is no active customer.
    return (counts.withColumn("cohort_size", size).filter(F.col("active_customers") > 0)
            .select(F.format_string("%04d-%02d", ((F.col("_cm") - month) / 12).cast("int"), month.cast("int"))
                    .alias("cohort_month"), "month_offset", "cohort_size", "active_customers",
                    F.round(F.col("active_customers") / F.col("cohort_size") * 100, 2).alias("retention_pct"))
            .orderBy("cohort_month", "month_offset"))


def bought_together(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product-name pairs with the most line pairs in one order.

    Every pair of lines of one order with different product ids counts once,
    so a product repeated on an order multiplies the count. Lines are first
    collapsed to (order, product, line count); the self-join then pairs
    distinct products of an order and weights each pair by the product of the
    line counts, which gives the same totals as pairing every line.

    Lines are dealt out by order before that, and pairs by name before they
    are added up. Cleaning, pairing and adding up then never share the memory
    of one task.
    """
    # With a number, adaptive execution does not merge partitions until a task needs gigabytes. It differs from the
    # session's, as Spark drops a shuffle that would deal rows out just as the one before.
    partitions = 2 * int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = products.select("product_id", "product_name")
    per_order = (lines.select("order_id", "product_id").join(named, "product_id")
                 .repartition(partitions, "order_id")
                 .groupBy("order_id", "product_id", "product_name").agg(F.count(F.lit(1)).alias("_n")))
    a = per_order.select("order_id", F.col("product_id").alias("_a"), F.col("product_name").alias("product_a"),
                         F.col("_n").alias("_na"))
    b = per_order.select("order_id", F.col("product_id").alias("_b"), F.col("product_name").alias("product_b"),
                         F.col("_n").alias("_nb"))
    pairs = (a.join(b, "order_id").filter(F.col("_a") < F.col("_b"))
             .select("product_a", "product_b", (F.col("_na") * F.col("_nb")).alias("_c"))
             .repartition(partitions, "product_a", "product_b")
             .groupBy("product_a", "product_b").agg(F.sum("_c").cast("bigint").alias("times_bought_together")))
    return top_k(pairs, k, F.desc("times_bought_together"), F.asc("product_a"), F.asc("product_b"))


def running_revenue_by_region(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Daily net revenue per region and its running total.

    Revenue is aggregated to one row per (region, day) before the window, so
    the window input grows with the number of days, not with the lines.
    """
    daily = revenue_per_day(lines, orders).withColumnRenamed("order_date", "order_day")
    w = Window.partitionBy("region_code").orderBy("order_day").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.select("region_code", "order_day", money("_rev").alias("daily_revenue"),
                         money(F.sum("_rev").over(w)).alias("running_revenue"))
            .orderBy("region_code", "order_day"))


def rank_products_in_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Dense rank of product revenue within its category (NULL revenue last)."""
    detail = revenue_per_product(lines).join(products.select("product_id", "product_name", "category"), "product_id")
    w = Window.partitionBy("category").orderBy(F.col("_rev").desc_nulls_last())
    return detail.select("category", "product_id", "product_name", money("_rev").alias("revenue"),
                         F.dense_rank().over(w).cast("int").alias("category_rank"))


def previous_order_date(orders: DataFrame) -> DataFrame:
    """Each order with the date of the same customer's previous order (by date, then id).

    The lag is taken within (customer, calendar day), so one customer's
    orders are spread over as many tasks as they have order days; the first
    order of a day takes the last order date of the customer's previous order
    day, from a per-(customer, day) table whose windows hold at most one row
    per calendar day.
    """
    o = orders.select("customer_id", "order_id", "order_date", F.to_date("order_date").alias("_day"))
    in_day = Window.partitionBy("customer_id", "_day").orderBy("order_date", "order_id")
    lagged = o.withColumn("_prev_in_day", F.lag("order_date").over(in_day))
    per_day = o.groupBy("customer_id", "_day").agg(F.max("order_date").alias("_last"))
    by_day = Window.partitionBy("customer_id").orderBy("_day")
    prev_day = per_day.select("customer_id", "_day", F.lag("_last").over(by_day).alias("_prev_day_last"))
    return (lagged.join(prev_day, ["customer_id", "_day"])
            .select("customer_id", "order_id", "order_date",
                    F.coalesce("_prev_in_day", "_prev_day_last").alias("prev_order_date")))


def order_gaps_risk(orders: DataFrame, risk_days: int = 30) -> DataFrame:
    """Gap in whole days to each customer's previous order and an at-risk flag per customer.

    The first order's gap is 0 and counts in the customer's mean. The mean
    is a grouped aggregate joined back on the customer (adaptive execution
    splits the largest customer's partition), not a window over all of one
    customer's orders.
    """
    gaps = previous_order_date(orders).withColumn(
        "gap_days", F.coalesce(elapsed_days("prev_order_date", "order_date"), F.lit(0)).cast("bigint"))
    means = gaps.groupBy("customer_id").agg(F.avg("gap_days").alias("avg_gap_days"))
    return (gaps.join(means, "customer_id")
            .withColumn("risk_status", F.when(F.col("avg_gap_days") > risk_days, "At Risk").otherwise("Active"))
            .select("customer_id", "order_id", "order_date", "prev_order_date", "gap_days",
                    "avg_gap_days", "risk_status"))


def spend_segments(lines: DataFrame, orders: DataFrame, lo: float = 5000, hi: float = 10000) -> DataFrame:
    """Customer-months per month and monthly spend tier (High, Medium, Low)."""
    monthly = (order_values(lines, orders)
               .groupBy("customer_id", date_bucket("order_date", "year_month").alias("order_month"))
               .agg(F.sum("_rev").alias("_spend")))
    return (monthly.groupBy("order_month", spend_tier("_spend", lo, hi).alias("spend_tier"))
            .agg(F.count(F.lit(1)).alias("customers"))
            .orderBy("order_month", "spend_tier"))


# Tier names for quartiles 1 to 4 of lifetime value.
VALUE_TIERS = ("Platinum", "Gold", "Silver", "Bronze")


def value_quartiles(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers in four equal-size tiers by lifetime value (NTILE(4), NULL value last)."""
    per_customer = revenue_per_customer(lines, orders)
    ranked = global_rank(per_customer, "_rev", ties=[F.col("customer_id")])
    quartile = ntile_from_row_number(F.col("_row_num"), F.col("_n_total"), 4)
    tier = F.element_at(F.array(*[F.lit(t) for t in VALUE_TIERS]), quartile)
    return ranked.select("customer_id", money("_rev").alias("lifetime_value"),
                         quartile.alias("quartile"), tier.alias("tier"))


def period_kpis(lines: DataFrame, orders: DataFrame, start: dt.date | str = "2025-01-01",
                end: dt.date | str = "2025-06-30") -> DataFrame:
    """Orders, revenue and distinct customers in ``[start, end]`` against the preceding range.

    Both ranges are read in one pass with conditional aggregates; only orders
    with at least one line count.
    """
    start_d = dt.date.fromisoformat(str(start))
    end_d = dt.date.fromisoformat(str(end))
    length = (end_d - start_d).days + 1
    prev_start = start_d - dt.timedelta(days=length)
    prev_end = start_d - dt.timedelta(days=1)
    in_cur = period_condition("order_date", start_d, end_d)
    in_prev = period_condition("order_date", prev_start, prev_end)
    per_order = order_values(lines, orders).filter(period_condition("order_date", prev_start, end_d))
    agg = per_order.agg(
        F.count_distinct(F.when(in_cur, F.col("order_id"))).cast("double").alias("o_c"),
        F.count_distinct(F.when(in_prev, F.col("order_id"))).cast("double").alias("o_p"),
        F.coalesce(money(F.sum(F.when(in_cur, F.col("_rev")))), F.lit(0.0)).alias("r_c"),
        F.coalesce(money(F.sum(F.when(in_prev, F.col("_rev")))), F.lit(0.0)).alias("r_p"),
        F.count_distinct(F.when(in_cur, F.col("customer_id"))).cast("double").alias("u_c"),
        F.count_distinct(F.when(in_prev, F.col("customer_id"))).cast("double").alias("u_p"))
    rows = F.array(
        F.struct(F.lit("Orders").alias("metric"), F.col("o_c").alias("current"), F.col("o_p").alias("previous")),
        F.struct(F.lit("Revenue").alias("metric"), F.col("r_c").alias("current"), F.col("r_p").alias("previous")),
        F.struct(F.lit("Unique Customers").alias("metric"), F.col("u_c").alias("current"),
                 F.col("u_p").alias("previous")))
    out = agg.select(F.inline(rows))
    change = F.when(F.col("previous") > 0,
                    F.round((F.col("current") - F.col("previous")) / F.col("previous") * 100, 2)) \
        .otherwise(F.lit(0.0))
    return out.withColumn("change_pct", change)


def top_products_in_period(lines: DataFrame, orders: DataFrame, products: DataFrame,
                           start: dt.date | str = "2025-01-01", end: dt.date | str = "2025-06-30",
                           k: int = 3) -> DataFrame:
    """The ``k`` products with the most net units ordered in ``[start, end]``."""
    in_range = orders.filter(period_condition("order_date", start, end)).select("order_id")
    volume = (lines.join(in_range, "order_id", "left_semi")
              .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("volume")))
    named = volume.join(products.select("product_id", "product_name"), "product_id")
    return top_k(named.select("product_id", "product_name", "volume"), k,
                 F.desc("volume"), F.asc("product_id"))


def product_price_tiers(products: DataFrame, lo: float = 1000, hi: float = 3000) -> DataFrame:
    """Each product labelled Budget, Mid-Range or Premium by list price."""
    return products.select("product_id", "product_name", "list_price",
                           price_tier("list_price", lo, hi).alias("price_tier"))


def delivered_order_stats(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Count, total, mean, min and max order value over delivered orders with lines."""
    delivered = orders.filter(F.col("status") == "DELIVERED").select("order_id")
    per_order = revenue_per_order(lines).join(delivered, "order_id")
    return per_order.agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), money(F.sum("_rev")).alias("total_value"),
        money(F.avg("_rev")).alias("mean_value"), F.min("_rev").cast("double").alias("min_value"),
        F.max("_rev").cast("double").alias("max_value"))


def order_status_pivot(orders: DataFrame) -> DataFrame:
    """One row: delivered and not-delivered order counts."""
    return status_pivot(orders, "status", "DELIVERED", "delivered", "not_delivered")


def category_price_stats(products: DataFrame) -> DataFrame:
    """Products, mean (2 places), lowest and highest list price per category."""
    return products.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("products"),
        F.round(F.avg("list_price"), 2).alias("mean_price"),
        F.min("list_price").alias("min_price"), F.max("list_price").alias("max_price"))


def categories_above_price(products: DataFrame, above: float = 2000) -> DataFrame:
    """Categories whose unrounded mean list price is above ``above``."""
    return (groups_having(products, ["category"], F.avg("list_price"), above, "_m")
            .select("category", F.round("_m", 2).alias("mean_price")))


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with their customer's name and type; GUEST and unknown ids drop out."""
    return orders.join(customers.select("customer_id", "customer_name", "customer_type"), "customer_id") \
        .select("order_id", "order_date", "status", "customer_id", "customer_name", "customer_type")


def customers_with_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer with each of their orders; customers without orders get one NULL row."""
    return customers.select("customer_id", "customer_name") \
        .join(orders.select("customer_id", "order_id", "order_date", "status"), "customer_id", "left")


def plain_revenue() -> Column:
    """Line revenue as a double, unrounded; NULL for a NULL price only."""
    return F.col("quantity") * F.col("unit_price") * (1 - F.col("discount_percent") / 100)


def order_line_detail(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with order date, status, customer and product name and category."""
    return (lines.join(orders.select("order_id", "order_date", "status", "customer_id"), "order_id")
            .join(products.select("product_id", "product_name", "category"), "product_id")
            .select("item_id", "order_id", "order_date", "status", "customer_id", "product_id", "product_name",
                    "category", "quantity", "unit_price", "discount_percent",
                    plain_revenue().alias("line_revenue")))


def reconcile_orders_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with no order and orders whose customer id names no customer."""
    cust = customers.select("customer_id")
    no_orders = (cust.join(orders.select("customer_id"), "customer_id", "left_anti")
                 .select("customer_id", F.lit(None).cast("string").alias("order_id"),
                         F.lit("customer_only").alias("side")))
    unknown = (orders.select("customer_id", "order_id").join(cust, "customer_id", "left_anti")
               .select("customer_id", "order_id", F.lit("order_only").alias("side")))
    return no_orders.unionByName(unknown)


def lines_by_month(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Clean lines with their order month and unrounded line revenue."""
    return (lines.join(orders.select("order_id", date_bucket("order_date", "year_month").alias("order_month")),
                       "order_id")
            .select("item_id", "order_id", "product_id", "quantity", "unit_price", "discount_percent",
                    plain_revenue().alias("line_revenue"), "order_month"))


def approx_line_revenue_quantiles(lines: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line revenue per category.

    ``percentile_approx`` keeps a mergeable sketch per category, so the cost is
    one partial aggregation; its rank error is at most ``1 / accuracy`` of n.
    """
    rev = with_revenue(lines).filter(F.col("_rev").isNotNull()) \
        .join(products.select("product_id", "category"), "product_id")
    q = F.percentile_approx(F.col("_rev").cast("double"), [0.5, 0.9], accuracy)
    return rev.groupBy("category").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")) \
        .select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_monthly_active_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact orders and approximate distinct customers (HyperLogLog++) per month."""
    return (orders.groupBy(date_bucket("order_date", "year_month").alias("order_month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                 F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("active_customers"))
            .orderBy("order_month"))
