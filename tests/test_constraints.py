"""Each declared rule fails on its own; CHECK rules let NULL pass."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordermill.operators.constraints import (ForeignKey, TableSpec, apply_defaults, check_foreign_key,
                                             check_not_null, check_rules, check_unique, flag_violations,
                                             validate)


def test_each_rule_alone(spark):
    parents = spark.createDataFrame([("o1",), ("o2",)], "order_id string")
    rows = spark.createDataFrame([("i1", "o1", 5.0, 10.0), ("i2", None, 5.0, 10.0), ("i3", "o1", -1.0, 10.0),
                                  ("i4", "o1", 5.0, 101.0), ("i5", "o7", 5.0, 10.0), ("i6", "o2", None, None)],
                                 "item_id string, order_id string, unit_price double, discount double")
    spec = TableSpec("item_id", ("order_id",),
                     {"check:unit_price": F.col("unit_price") >= 0,
                      "check:discount": F.col("discount").between(0, 100)},
                     (ForeignKey("order_id", parents, "order_id"),))
    got = {r.item_id: list(r.broken_rules) for r in flag_violations(rows, spec).collect()}
    assert got == {"i1": [], "i2": ["not_null:order_id"], "i3": ["check:unit_price"],
                   "i4": ["check:discount"], "i5": ["foreign_key:order_id"], "i6": []}
    valid, rejected = validate(rows, spec)
    assert valid.count() + rejected.count() == rows.count()


def test_small_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, None)], "k int, v string")
    assert check_not_null(df, ["v"]).count() == 1
    assert check_unique(df, ["k"]).count() == 2
    existing = spark.createDataFrame([(2,)], "k int")
    assert check_unique(df, ["k"], existing).count() == 3
    assert check_rules(df, {"check:k": F.col("k") < 2}).count() == 1
    parent = spark.createDataFrame([(1,)], "k int")
    assert check_foreign_key(df, parent, "k").count() == 1
    with_default = apply_defaults(df, {"v": "x", "flag": False})
    assert with_default.columns == ["k", "v", "flag"] and with_default.filter("v IS NULL").count() == 1
