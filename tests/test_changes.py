"""MERGE, change batches, stock and cascades, on rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordermill.operators.changes import adjust_stock, cascade_delete, prepare_batch, upsert, upsert_audit

TARGET = "Row_ID bigint, Order_ID string, Customer_Name string, State string, Sales double"
BATCH = "Row_ID bigint, Order_ID string, Customer_Name string, State string"


def _target(spark):
    # Made-up customers for the test.
    return spark.createDataFrame([(1, "o1", "Ann", "North", 10.0), (2, "o2", "Bo", "South", 20.0),
                                  (3, "o3", "Cy", "East", 30.0)], TARGET)


def _merge(target, batch_rows, spark):
    batch = prepare_batch(spark.createDataFrame(batch_rows, BATCH), "Row_ID")
    merged = upsert(target, batch.applied, "Row_ID", ["Customer_Name", "State"],
                    ["Row_ID", "Order_ID", "Customer_Name", "State"])
    return batch, merged


def test_upsert_updates_inserts_and_quarantines(spark):
    target = _target(spark)
    rows = [(1, "zz", "Ann B", None),          # update; NULL overwrites, Order_ID unchanged
            (4, "o4", "Dee", "West"),           # insert
            (None, "o9", "Nobody", "X"),        # NULL key: quarantined
            (5, "o5", "E1", "A"), (5, "o5", "E2", "B"),  # repeated key: both quarantined
            (4, "o4", "Dee", "West")]           # exact repeat of the insert: kept once
    batch, merged = _merge(target, rows, spark)
    got = {r.Row_ID: r for r in merged.collect()}
    assert set(got) == {1, 2, 3, 4}
    assert (got[1].Order_ID, got[1].Customer_Name, got[1].State, got[1].Sales) == ("o1", "Ann B", None, 10.0)
    assert (got[4].Order_ID, got[4].Customer_Name, got[4].Sales) == ("o4", "Dee", None)
    assert got[2].Customer_Name == "Bo"
    audit = upsert_audit(target, batch, merged, "Row_ID").first()
    assert (audit.rows_updated, audit.rows_inserted, audit.rows_untouched, audit.rows_quarantined,
            audit.final_count, audit.duplicate_keys) == (1, 1, 2, 3, 4, 0)


def test_upsert_is_idempotent_and_empty_batch_changes_nothing(spark):
    target = _target(spark)
    rows = [(2, "x", "Bo Z", "Q"), (7, "o7", "G", "W")]
    _, once = _merge(target, rows, spark)
    _, twice = _merge(once, rows, spark)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    _, same = _merge(target, [], spark)
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, target.collect()))


def test_adjust_stock_returns_add_back(spark):
    products = spark.createDataFrame([("p1", 10), ("p2", 5), ("p3", 1)], "product_id string, stock_qty int")
    lines = spark.createDataFrame([("p1", 4), ("p1", -2), ("p2", 9), ("p9", 3)], "product_id string, quantity int")
    got = {r.product_id: (r.units_ordered, r.new_stock_qty) for r in adjust_stock(products, lines).collect()}
    assert got == {"p1": (2, 8), "p2": (9, -4), "p3": (0, 1)}


def test_cascade_delete(spark):
    orders = spark.createDataFrame([("o1", "CANCELLED"), ("o2", "DELIVERED"), ("o3", None)],
                                   "order_id string, status string")
    lines = spark.createDataFrame([("i1", "o1"), ("i2", "o2"), ("i3", "o1"), ("i4", "o3")],
                                  "item_id string, order_id string")
    out = cascade_delete(orders, lines, F.col("status") == "CANCELLED", "order_id")
    assert sorted(r.order_id for r in out["parent"].collect()) == ["o2", "o3"]
    assert sorted(r.item_id for r in out["child"].collect()) == ["i2", "i4"]
