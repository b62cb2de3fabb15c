"""Order batches against a row-by-row replay in Python, and the monthly table against a full recomputation."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from conftest import data_root

from ordermill.plans import order_batches, orders
from ordermill.plans.order_batches import OrderState, decide_batches, month_totals, with_batches
from ordermill.plans.order_quality import ORDER_STATUSES
from ordermill.sources import read_table


def replay(orders, lines, products, new_orders, new_lines):
    """What each batch does, applied one after another on dictionaries."""
    known, items, stock = {r.order_id for r in orders}, {r.item_id for r in lines}, {r.product_id: r.stock_qty for r in products}
    out = []
    absent = lambda r: any(v is None or isinstance(v, float) and math.isnan(v) for v in r)
    for batch in sorted({r.batch_id for r in [*new_orders, *new_lines]}):
        o, n = [r for r in new_orders if r.batch_id == batch], [r for r in new_lines if r.batch_id == batch]
        own = {r.order_id for r in o}
        ok = not any(map(absent, [*o, *n])) and len(own) == len(o) and not own & known \
            and len({r.item_id for r in n}) == len(n) and not {r.item_id for r in n} & items \
            and all(r.status in ORDER_STATUSES for r in o) \
            and all(r.unit_price >= 0 and 0 <= r.discount_percent <= 100 and r.order_id in known | own
                    and r.product_id in stock for r in n)
        if ok:
            known |= own
            items |= {r.item_id for r in n}
            for r in n:
                stock[r.product_id] = None if stock[r.product_id] is None else stock[r.product_id] - r.quantity
        out.append((batch, ok, len(o) * ok, len(n) * ok, len(known), len(items), sum(v or 0 for v in stock.values())))
    return out, stock


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batches_match_a_replay(spark, scratch, folder):
    data = os.path.join(data_root(), folder)
    found = order_batches.apply_order_batches(spark, data, f"{scratch}/out").collect()
    tables = [t.collect() for t in (orders.clean_order_headers(spark, data), orders.clean_order_lines(spark, data),
                                    orders.clean_products(spark, data))]
    new = [[r for r in read_table(spark, data, name).collect() if r.batch_id is not None]
           for name in ("new_orders", "new_order_lines")]
    expected, stock = replay(*tables, *new)
    assert [tuple(r) for r in found] == expected
    assert {r.applied for r in found} == {True, False}
    after = {r.product_id: r.stock_qty for r in spark.read.parquet(f"{scratch}/out/after/products").collect()}
    assert after == stock
    assert spark.read.parquet(f"{scratch}/out/after/orders").count() == expected[-1][4]


def test_batches_that_depend_on_each_other(spark):
    """Made-up batches: a refused one takes its orders with it, so lines sent later for them are refused too."""
    o = "batch_id int, order_id string, status string"
    n = "batch_id int, item_id string, order_id string, product_id string, quantity int, unit_price double, discount_percent double"
    state = OrderState(spark.createDataFrame([("o1", "PLACED")], "order_id string, status string"),
                       spark.createDataFrame([("i1", "o1", "p1", 1, 1.0, 0.0)], n.split(", ", 1)[1]),
                       spark.createDataFrame([("p1", 2), ("p2", None)], "product_id string, stock_qty int"))
    new_orders = spark.createDataFrame([(1, "o2", "PLACED"), (2, "o3", "odd"), (4, "o2", "PLACED"), (6, "o3", "SHIPPED")], o)
    new_lines = spark.createDataFrame([(1, "i2", "o2", "p1", 5, 1.0, 0.0), (3, "i3", "o3", "p1", 1, 1.0, 0.0),
                                       (5, "i4", "o2", "p2", 1, 1.0, 0.0), (7, "i3", "o3", "p1", -1, 1.0, 0.0),
                                       (8, "i5", "o1", "p1", 1, float("nan"), 0.0)], n)
    history = decide_batches(state, new_orders, new_lines)
    assert [b for b, ok, *_ in history if ok] == [1, 5, 6, 7]
    assert history[-1][4:] == (3, 4, -2)
    after = with_batches(state, new_orders, new_lines, [1, 5, 6, 7])
    assert {r.product_id: r.stock_qty for r in after.products.collect()} == {"p1": -2, "p2": None}
    assert decide_batches(state, new_orders.limit(0), new_lines.limit(0)) == []


def test_refreshed_months_equal_a_recomputation(spark, sf001, scratch):
    found = {r.order_month: r for r in order_batches.monthly_revenue_refresh(spark, sf001, f"{scratch}/out").collect()}
    after = [spark.read.parquet(f"{scratch}/out/after/{name}") for name in ("orders", "lines")]
    assert {m: (r.orders, r.revenue) for m, r in found.items()} == \
        {r.order_month: (r.orders, r.revenue) for r in month_totals(*after).collect()}
    assert Counter(r.refreshed for r in found.values()).keys() == {True, False}
