"""The analysts' export: codes against the standard library's HMAC, and nothing that names a customer."""

from __future__ import annotations

import hmac
import os

from ordermill.functions import keyed_code
from ordermill.plans.analyst_export import coded_orders, orders_for_analysts
from ordermill.plans.order_cleaning import read_clean


def test_codes(spark):
    # Made-up keys for the test.
    for key in (b"", b"k", b"x" * 64, b"long key " * 20):
        rows = spark.createDataFrame([("C1",), ("é",), ("",), (None,)], "id string").select("id", keyed_code("id", key).alias("code"))
        for r in rows.collect():
            assert r.code == (None if r.id is None else hmac.new(key, r.id.encode(), "sha256").hexdigest())


def test_export(spark, odd, scratch):
    tables = read_clean(spark, odd)
    given = {r.order_id: r for r in tables.orders.collect()}
    types = {r.customer_id: r.customer_type for r in tables.customers.collect()}
    out = orders_for_analysts(spark, odd, b"made-up key", scratch)
    rows = out.collect()
    assert len(rows) == len(given)
    for r in rows:
        order = given[r.order_id]
        assert (r.order_date, r.status, r.region_code) == (order.order_date, order.status, order.region_code)
        assert r.customer_type == types.get(order.customer_id)
        assert (r.customer_code == "GUEST") == (order.customer_id == "GUEST")
    codes = {(given[r.order_id].customer_id, r.customer_code) for r in rows}
    assert len(codes) == len({c for c, _ in codes}) == len({c for _, c in codes})
    assert not {c for c, _ in codes} & {c for _, c in codes} - {"GUEST"}
    assert "customer_id" not in out.columns and os.path.exists(f"{scratch}/orders/_SUCCESS")
    other = {r.customer_code for r in coded_orders(tables.orders, tables.customers, b"another key").collect()}
    assert other & {c for _, c in codes} <= {"GUEST"}
