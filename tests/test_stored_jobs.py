"""Jobs that store their results: what lies in the folders, and inputs stored as folders or missing."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark import StorageLevel

from conftest import data_root
from ordermill.functions import line_revenue
from ordermill.plans import catalog, ledger, orders, stored_jobs, streams, tickets
from ordermill.plans.order_cleaning import CleanOrderTables, RawOrderTables, read_clean, read_raw
from ordermill.sources import load_tables

SAME = [(stored_jobs.clean_shoppers, orders.clean_shoppers), (stored_jobs.clean_products, orders.clean_products),
        (stored_jobs.clean_order_headers, orders.clean_order_headers),
        (stored_jobs.clean_order_lines, orders.clean_order_lines),
        (stored_jobs.order_quality_report, orders.order_quality_report),
        (stored_jobs.order_validate_load, orders.order_validate_load),
        (stored_jobs.cascade_delete_orders, orders.cascade_delete_orders),
        (stored_jobs.catalog_clean, catalog.catalog_clean), (stored_jobs.ledger_star_fact, ledger.ledger_star_fact),
        (stored_jobs.ledger_star_customers, ledger.ledger_star_customers),
        (stored_jobs.ticket_qualify, tickets.ticket_qualify), (stored_jobs.ticket_gold, tickets.ticket_gold),
        (stored_jobs.team_lead_resolved_report, tickets.team_lead_resolved_report),
        (stored_jobs.agent_daily_resolved_report, tickets.agent_daily_resolved_report)]


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("job,plan", SAME, ids=lambda f: f.__name__)
def test_stored_table_is_the_plans_result(spark, small, scratch, job, plan):
    assert rows(job(spark, small, f"{scratch}/out")) == rows(plan(spark, small))
    assert os.listdir(f"{scratch}/out")


def test_dropped_rows_are_reported(spark, small, scratch):
    kept = stored_jobs.clean_order_lines(spark, small, f"{scratch}/lines").count()
    from ordermill.plans.order_cleaning import dedupe_lines_frame
    from ordermill.sources import read_table
    unique = dedupe_lines_frame(read_table(spark, small, "order_lines")).count()
    assert spark.read.parquet(f"{scratch}/lines/dropped").first().rows == unique - kept


def test_missing_table_is_skipped_and_reported(spark, small, scratch):
    for name in ("shoppers", "order_headers", "order_lines"):
        shutil.copy(f"{small}/{name}.parquet", scratch)
    verdicts = stored_jobs.order_validate_load(spark, scratch, f"{scratch}/out")
    loaded = {r.table_name: r.rows_loaded for r in spark.read.parquet(f"{scratch}/out/report").collect()}
    assert loaded["products"] is None and loaded["order_items"] > 0
    assert {r.table_name for r in verdicts.select("table_name").distinct().collect()} == {"customers", "orders", "order_items"}


def test_load_cleans_orders_once_and_comes_before_the_other_writes(spark, small, scratch, monkeypatch):
    raw, seen = read_raw(spark, small), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    def load(*args, **kwargs):
        loaded = load_tables(*args, **kwargs)
        assert not os.path.exists(f"{scratch}/rejected") and not os.path.exists(f"{scratch}/verdicts")
        return loaded

    monkeypatch.setattr(orders, "load_tables", load)
    headers = raw.orders.mapInArrow(counted, raw.orders.schema)
    clean = CleanOrderTables(raw=RawOrderTables(raw.customers, raw.products, headers, raw.lines))
    loaded = orders.validate_and_load(spark, clean, f"{scratch}/loaded", f"{scratch}/rejected", f"{scratch}/verdicts")
    # To keep the first row per id, the extract is read twice.
    assert seen.value <= 2 * raw.orders.count()
    assert rows(spark.read.parquet(f"{scratch}/verdicts")) == rows(orders.order_validate_load(spark, small))
    assert loaded["verdicts"] == sum(spark.read.parquet(f"{scratch}/{part}/{name}").count() for part in ("loaded", "rejected")
                                     for name in ("customers", "products", "orders", "order_items"))
    assert clean.orders.storageLevel == StorageLevel.NONE


def test_load_leaves_a_cached_table_cached(spark, small, scratch):
    clean = read_clean(spark, small)
    clean.products.cache()
    orders.validate_and_load(spark, clean, f"{scratch}/loaded", f"{scratch}/rejected")
    assert clean.products.storageLevel != StorageLevel.NONE
    clean.products.unpersist()


@pytest.mark.parametrize("job,table", [(streams.order_stream_dedupe, "order_headers"), (streams.ticket_stream_gold, "tickets"),
                                       (streams.ticket_daily_intake, "tickets")])
def test_streams_read_tables_stored_as_folders(spark, small, scratch, job, table):
    shutil.copy(f"{small}/agents.parquet", scratch)
    spark.read.parquet(f"{small}/{table}.parquet").repartition(4).write.parquet(f"{scratch}/{table}.parquet")
    found = rows(job(spark, scratch))
    assert found and found == rows(job(spark, small))


def test_stream_without_its_table_fails(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        streams.order_stream_dedupe(spark, scratch)


def test_line_revenue_is_exact(spark):
    df = spark.createDataFrame([(1, 1.234567, 0.0), (1, 1.2345, 12.5), (-3, 10.0, 150.0), (2, None, 0.0), (2, float("nan"), 0.0)],
                               "quantity int, unit_price double, discount_percent double")
    assert [None if r[0] is None else str(r[0].normalize()) for r in df.select(line_revenue()).collect()] \
        == ["1.234567", "1.0801875", "15", None, None]
