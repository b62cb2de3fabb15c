"""The ledger's change feed and CSV copy, SQL reports by name, and published prices."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordermill.plans import catalog, ledger, ledger_exports, sql_reports
from ordermill.sources import read_table


def test_feed_rebuilds_the_master(spark, sf001):
    feed = ledger_exports.ledger_change_feed(spark, sf001).collect()
    columns = ledger.CHANGE_INSERT_COLUMNS
    master = {r.Row_ID: {c: r[c] for c in columns} for r in ledger.clean_ledger(spark, sf001).collect()}
    for r in sorted(feed, key=lambda r: r.batch_id):
        before = master.get(r.Row_ID)
        assert r.change_type == ("update" if before else "insert")
        now = {c: r[c] for c in columns}
        assert r.changed_columns == sorted(c for c in columns if before and before[c] != now[c])
        master[r.Row_ID] = now
    final = {r.Row_ID: {c: r[c] for c in columns} for r in ledger.ledger_batches_replay(spark, sf001).collect()}
    assert master == final and {r.change_type for r in feed} == {"insert", "update"}


def test_csv_copy_keeps_odd_text(spark, sf001, scratch):
    # Made-up text that CSV readers often shift.
    odd = ['a "b", c', "back\\slash", 'ends with \\', "two\nlines", "return\r\nand\rmore", "  padded\t", "00501", "", None,
           "naïve ₹", "#note", '"', ",", "NULL"]
    table = spark.createDataFrame([(i, t, 0.1 * i, t) for i, t in enumerate(odd)] + [(None, None, None, None)],
                                  "n long, a string, x double, b string")
    back = ledger_exports.csv_round_trip(table, f"{scratch}/csv")
    key = lambda r: str(r)
    expected = [(n, a or None, x, b or None) for n, a, x, b in map(tuple, table.collect())]
    assert sorted(map(tuple, back.collect()), key=key) == sorted(expected, key=key)
    ledger_rows = read_table(spark, sf001, "ledger").replace("", None)
    again = ledger_exports.ledger_csv_reload(spark, sf001)
    assert again.exceptAll(ledger_rows).isEmpty() and ledger_rows.exceptAll(again).isEmpty()


def test_reports_are_stored_by_name(spark, sf001, scratch):
    reports = sql_reports.ORDER_REPORTS | {"cheap": "SELECT 'below 100', COUNT(*) FROM products WHERE list_price < 100"}
    found = sql_reports.order_sql_reports(spark, sf001, reports, f"{scratch}/out")
    assert {r.report_name for r in found.collect()} == set(reports)
    orders = spark.read.parquet(f"{scratch}/out/loaded/orders").count()
    assert found.filter("report_name = 'orders_by_status'").agg(F.sum("value")).first()[0] == orders
    assert spark.read.parquet(f"{scratch}/out/reports/cheap").count() == 1


def test_published_prices(spark, sf001):
    texts = {"₹1,299": 1299, "Rs. 499": 499, ".50": 0.5, "N/A": None, "1.2.3": None, "-5": 5, "INR 1,299.00": 1299,
             None: None, ".": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.p for r in rows.select("t", catalog.published_price("t").alias("p")).collect()} == texts
    audit = catalog.catalog_price_audit(spark, sf001)
    assert audit.count() == read_table(spark, sf001, "listings").filter("product_id is not null").count()
    assert audit.filter("abs(difference) < 1").count() > 0


def test_no_change_batches(spark, sf001, scratch):
    for name in ("ledger", "ledger_changes"):
        read_table(spark, sf001, name).limit(50 if name == "ledger" else 0).write.parquet(f"{scratch}/{name}.parquet")
    assert ledger.ledger_batches_replay(spark, scratch).count() == 50
    assert ledger_exports.ledger_change_feed(spark, scratch).count() == ledger.ledger_replay_audit(spark, scratch).count() == 0


def test_a_batch_writes_only_rows_that_it_touches(spark, sf001, scratch):
    ledger.replay_batches(spark, sf001, scratch, resume=False)
    changes = read_table(spark, sf001, "ledger_changes").select("batch_id", "Row_ID").distinct()
    assert ledger.changed_rows(spark, scratch).join(changes, ["batch_id", "Row_ID"], "left_anti").isEmpty()
