"""Multi-step jobs: resumable ledger replay, the nightly order run, order gaps edge cases."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import data_root
from ordermill.operators.constraints import ForeignKey, TableSpec, flag_violations
from ordermill.plans import ledger, order_quality, order_reports, orders
from ordermill.plans.order_cleaning import CleanOrderTables, RawOrderTables, read_raw
from ordermill.plans.order_reports import order_gaps_risk


def test_ledger_replay_resumes_to_same_table(spark, odd, scratch):
    full = ledger.replay_batches(spark, odd, os.path.join(scratch, "full"))
    resumed_dir = os.path.join(scratch, "resumed")
    ledger.replay_batches(spark, odd, resumed_dir, stop_after=2)
    resumed = ledger.replay_batches(spark, odd, resumed_dir)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, resumed.collect()))
    assert full.groupBy("Row_ID").count().filter("count > 1").count() == 0
    applied = spark.read.parquet(os.path.join(resumed_dir, "progress")).orderBy("batch_id").collect()
    assert [r.batch_id for r in applied] == sorted({r.batch_id for r in applied})


def test_ledger_replay_first_batch_equals_single_merge(spark, odd, scratch):
    one = ledger.replay_batches(spark, odd, os.path.join(scratch, "one"), stop_after=1)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, ledger.ledger_upsert_frame(spark, odd).collect()))


def test_nightly_run_counts_match_queries(spark, scratch):
    small = os.path.join(data_root(), "sf0.001")
    out = os.path.join(scratch, "nightly")
    counts = {r.report_name: r.row_count for r in orders.nightly_run(spark, small, out).collect()}
    for name in ("revenue_by_category", "top_customers", "cohort_retention", "value_quartiles",
                 "clean_order_lines", "order_quality_report", "order_validate_load"):
        assert counts[name] == getattr(orders, name)(spark, small).count(), name
    assert len(counts) == 24
    again = {r.report_name: r.row_count for r in orders.nightly_run(spark, small, out).collect()}
    assert again == counts
    assert spark.read.parquet(os.path.join(out, "reports", "top_customers")).count() == counts["top_customers"]
    verdicts = spark.read.parquet(os.path.join(out, "validation"))
    expected = orders.order_validate_load(spark, small)
    assert sorted(map(tuple, verdicts.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))
    for table in ("customers", "products", "orders", "order_items"):
        valid = verdicts.filter((verdicts.table_name == table) & verdicts.valid).count()
        rejected = verdicts.filter((verdicts.table_name == table) & ~verdicts.valid).count()
        # The second run replaced the first run's load.
        assert spark.read.parquet(os.path.join(out, "loaded", table)).count() == valid
        assert spark.read.parquet(os.path.join(out, "rejected", table)).count() == rejected


def test_reports_share_order_and_product_values(spark):
    t = dt.datetime
    lines = spark.createDataFrame(
        [("i1", "o1", "p1", 2, 10.0, 0.0), ("i2", "o1", "p2", 1, 5.5, 10.0), ("i3", "o2", "p1", -1, 10.0, 0.0),
         ("i4", "o3", "p3", 3, None, 0.0), ("i5", "o4", "p2", 4, 2000.0, 5.0), ("i6", "o9", "p9", 1, 1.0, 0.0)],
        "item_id string, order_id string, product_id string, quantity int, unit_price double, discount_percent double")
    order_rows = spark.createDataFrame(
        [("o1", "c1", t(2024, 12, 30), "DELIVERED", "r1"), ("o2", "c1", t(2025, 1, 2), "RETURNED", "r1"),
         ("o3", "c2", None, "PLACED", "r2"), ("o4", "GUEST", t(2025, 6, 30, 23), "PLACED", "r2"),
         ("o5", "c2", t(2025, 2, 1), "PLACED", "r1")],
        "order_id string, customer_id string, order_date timestamp, status string, region_code string")
    customers = spark.createDataFrame([("c1", "Ann", "VIP"), ("c2", "Bo", "REGULAR")],
                                      "customer_id string, customer_name string, customer_type string")
    products = spark.createDataFrame([("p1", "Cup", "Home"), ("p2", "Desk", "Home"), ("p3", "Pen", "Office")],
                                     "product_id string, product_name string, category string")
    from_lines = CleanOrderTables(customers, products, order_rows, lines)
    from_lines.order_values = from_lines.product_values = lines
    # Without lines and orders, a report can only use what was added up before.
    shared = CleanOrderTables(customers, products, missing=("orders", "lines"))
    shared.order_values = order_reports.order_values(lines, order_rows)
    shared.product_values = order_reports.revenue_per_product(lines)
    for name in ("revenue_by_category", "top_customers", "year_over_year_revenue", "revenue_pareto",
                 "running_revenue_by_region", "rank_products_in_category", "spend_segments", "value_quartiles", "period_kpis"):
        rows = [sorted(map(str, orders.NIGHTLY_REPORTS[name](x).collect())) for x in (from_lines, shared)]
        assert rows[0] and rows[0] == rows[1], name


def _line_scans(df, column: str) -> int:
    text = df._jdf.queryExecution().executedPlan().toString()
    return sum("Scan" in line and column in line for line in text.splitlines())


def test_unit_reports_take_product_values(spark):
    lines = spark.createDataFrame(
        [("i1", "o1", "p1", 2, 10.0, 0.0), ("i2", "o1", "p2", -3, 5.5, 10.0), ("i3", "o2", "p1", -1, 10.0, 0.0),
         ("i4", "o3", "p3", None, 1.0, 0.0), ("i5", "o4", None, 4, 2.0, 5.0), ("i6", "o9", "p9", -1, 1.0, 0.0)],
        "item_id string, order_id string, product_id string, quantity int, unit_price double, discount_percent double")
    products = spark.createDataFrame([("p1", "Cup", "Home"), ("p2", "Desk", "Home"), ("p3", "Pen", "Office"), (None, "Box", None)],
                                     "product_id string, product_name string, category string")
    values = order_reports.revenue_per_product(lines)
    for source in (lines, values):
        assert [tuple(r) for r in order_reports.net_returned_products(source, products).collect()] == [("p2", "Desk", 0, 3)]
        assert {tuple(r) for r in order_reports.return_rate_by_category(source, products).collect()} \
            == {("Home", 2, 4, 2.0), ("Office", 0, 0, None)}


def test_revenue_added_up_by_customer_and_day_gives_the_same_reports(spark):
    t = dt.datetime
    values = spark.createDataFrame(
        [("o1", "c1", t(2024, 1, 30, 5), "r1", 10.0), ("o2", "c1", t(2024, 1, 30, 9), "r1", -4.0), ("o3", "c2", None, "r2", 7.0),
         ("o4", "c2", t(2025, 1, 2), None, None), ("o5", None, t(2025, 1, 2), "r2", 3.0)],
        "order_id string, customer_id string, order_date timestamp, region_code string, _rev double") \
        .withColumn("_rev", F.col("_rev").cast("decimal(38,12)"))
    customers = spark.createDataFrame([("c1", "Ann", "VIP"), ("c2", "Bo", "REGULAR")],
                                      "customer_id string, customer_name string, customer_type string")
    plain, summed = (CleanOrderTables(customers, missing=("products", "orders", "lines")) for _ in range(2))
    plain.order_values = summed.order_values = values
    summed.summed_values = {"customer": order_reports.revenue_per_customer(values, None),
                            "day": order_reports.revenue_per_day(values, None)}
    for name in ("top_customers", "revenue_pareto", "value_quartiles", "year_over_year_revenue", "running_revenue_by_region"):
        rows = [sorted(map(str, orders.NIGHTLY_REPORTS[name](x).collect())) for x in (plain, summed)]
        assert rows[0] and rows[0] == rows[1], name


def test_cohorts_read_orders_once(spark, sf001):
    stored = orders.clean_order_headers(spark, sf001).localCheckpoint()
    assert _line_scans(order_reports.cohort_retention(stored, 3), "customer_id") == 1
    t = dt.datetime
    rows = [("c1", t(2024, 1, 5)), ("c1", t(2024, 1, 9)), ("c1", t(2024, 3, 1)), ("c2", t(2024, 1, 7)), ("c2", None),
            ("c3", None), (None, t(2024, 1, 1)), (None, t(2024, 2, 1)), (None, t(2023, 12, 1))]
    df = spark.createDataFrame(rows, "customer_id string, order_date timestamp")
    assert [tuple(r) for r in order_reports.cohort_retention(df, 3).collect()] \
        == [("2024-01", 0, 2, 2, 100.0), ("2024-01", 2, 2, 1, 50.0)]
    with_missing = df.filter("customer_id is not null or order_date >= '2024-01-01'")
    assert [tuple(r) for r in order_reports.cohort_retention(with_missing, 3).collect()] \
        == [("2024-01", 0, 3, 2, 66.67), ("2024-01", 2, 3, 1, 33.33)]


def test_quality_report_reads_lines_once(spark, sf001):
    report = order_quality.quality_report(read_raw(spark, sf001))
    assert _line_scans(report, "order_lines") == 1


def test_quality_report_counts_lines_without_an_order(spark):
    raw = RawOrderTables(
        spark.createDataFrame([("c1", None)], "customer_id string, email string"),
        spark.createDataFrame([("Cup",)], "product_name string"),
        spark.createDataFrame([("o1", "c1", "2024-01-01"), ("o1", "c1", "2024-01-01"), (None, None, "soon")],
                              "order_id string, customer_id string, order_date string"),
        spark.createDataFrame([("o1", -1), ("o1", 2), ("o2", -3), (None, 1), (None, -1), ("o2", None)],
                              "order_id string, quantity int"))
    found = {r.issue: r.rows_affected for r in order_quality.quality_report(raw).collect()}
    assert found["negative_quantity"] == 3 and found["orphan_item"] == 4 and found["invalid_date"] == 1
    none = RawOrderTables(raw.customers, raw.products, raw.orders, raw.lines.limit(0))
    found = {r.issue: r.rows_affected for r in order_quality.quality_report(none).collect()}
    assert found["negative_quantity"] == found["orphan_item"] == 0


def test_foreign_keys_of_other_number_types(spark):
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    child = spark.createDataFrame([(1,), (3,), (None,)], "parent int")
    found = flag_violations(child, TableSpec("parent", foreign_keys=[ForeignKey("parent", parent, "id")])).collect()
    assert {r.parent: r.broken_rules for r in found} == {1: [], 3: ["foreign_key:parent"], None: []}


def test_order_gaps_edge_cases(spark):
    t = dt.datetime
    rows = [("c1", "o1", t(2024, 1, 1, 23)), ("c1", "o2", t(2024, 1, 2, 1)),      # across midnight: 0 days
            ("c1", "o3", t(2024, 3, 2, 1)), ("c1", "o0", t(2024, 3, 2, 1)),       # same time: id decides
            ("c2", "o9", t(2024, 5, 5)),                                          # single order
            ("c3", "a", t(2024, 1, 1)), ("c3", "b", t(2024, 1, 31)), ("c3", "c", t(2024, 3, 31))]
    df = spark.createDataFrame(rows, "customer_id string, order_id string, order_date timestamp")
    got = {r.order_id: r for r in order_gaps_risk(df, 30).collect()}
    assert got["o1"].prev_order_date is None and got["o1"].gap_days == 0
    assert got["o2"].gap_days == 0
    assert got["o0"].prev_order_date == t(2024, 1, 2, 1) and got["o0"].gap_days == 60
    assert got["o3"].prev_order_date == t(2024, 3, 2, 1) and got["o3"].gap_days == 0
    assert got["o9"].gap_days == 0 and got["o9"].risk_status == "Active"
    assert got["a"].avg_gap_days == 30.0 and got["a"].risk_status == "Active"   # mean exactly 30
    assert got["o1"].risk_status == "Active" and abs(got["o1"].avg_gap_days - 15.0) < 1e-9


def test_sequence_lines_with_unparsable_dates(spark, scratch):
    from ordermill.sources import RAW_SCHEMAS
    base = ["x"] * 15
    rows = []
    for rid, cust, order, date in [(1, "c1", "o1", "1/5/2024"), (2, "c1", "o2", "1/7/2024"), (3, "c1", "o2", "1/7/2024"),
                                   (4, "c1", "o0", "bad date"), (5, "c2", "o9", "2/1/2024")]:
        rows.append((rid, order, date, "1/9/2024", "Std", cust, *base[:10], "Prod", 1.0, 1, 0.0, 0.1))
    folder = os.path.join(scratch, "ledger_data")
    spark.createDataFrame(rows, RAW_SCHEMAS["ledger"]).write.parquet(os.path.join(folder, "ledger.parquet"))
    got = {r.Row_ID: r.line_num for r in ledger.sequence_customer_lines(spark, folder).collect()}
    assert got == {2: 1, 3: 2, 1: 3, 4: 4, 5: 1}


def test_replay_audit_per_batch(spark, odd):
    audit = ledger.ledger_replay_audit(spark, odd).collect()
    assert [r.batch_id for r in audit] == sorted({r.batch_id for r in audit}) and len(audit) >= 2
    for r in audit:
        assert r.final_count == r.rows_updated + r.rows_inserted + r.rows_untouched
        assert r.duplicate_keys == 0
    first = ledger.ledger_upsert_audit(spark, odd).first()
    assert tuple(audit[0])[1:] == tuple(first)
    for before, after in zip(audit, audit[1:]):
        assert after.final_count == before.final_count + after.rows_inserted
