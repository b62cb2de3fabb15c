"""Streaming jobs: files arriving in several batches, stops and restarts, late batches."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ordermill.plans.order_cleaning import clean_orders_frame
from ordermill.plans.tickets import first_day_only, qualify, bronze_frame, daily_intake
from ordermill.sources import RAW_SCHEMAS
from ordermill.streaming.orders import run_order_dedupe
from ordermill.streaming.tickets import run_daily_intake, run_ticket_gold


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _write_part(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


# Made-up order rows for the test, including re-sent ids and unusable dates.
ORDER_ROWS = [
    (1, "O1", "C1", "2024-01-05 10:00:00", "PLACED", "101"),
    (2, " O2", None, "01/06/2024 11:30", "Shipped ", "102"),
    (3, "O1", "C9", "2024-02-01 00:00:00", "DELIVERED", "101"),   # re-sent id: first one wins
    (4, "O3", "C2", "2024-02-30 00:00:00", "delivered", "103"),   # impossible date
    (5, "O2", "C3", "2024-03-01", "PLACED", "101"),               # re-sent id, trimmed equal
    (6, "O4", "C4", None, "RETURNED", "102"),
    (7, "O4", "C5", "2024-04-01", "PLACED", "102"),
]


def test_order_dedupe_restart_equals_batch(spark, scratch):
    src = os.path.join(scratch, "src")
    out = os.path.join(scratch, "out")
    schema = RAW_SCHEMAS["order_headers"]
    _write_part(spark, ORDER_ROWS[:3], schema, src, "part1")
    first = run_order_dedupe(spark, src + "/*", out)
    assert first.count() == 2
    _write_part(spark, ORDER_ROWS[3:5], schema, src, "part2")
    _write_part(spark, ORDER_ROWS[5:], schema, src, "part3")
    final = run_order_dedupe(spark, src + "/*", out, max_files_per_trigger=1)
    again = run_order_dedupe(spark, src + "/*", out)
    expected = clean_orders_frame(spark.createDataFrame(ORDER_ROWS, schema))
    assert _rows(final) == _rows(expected)
    assert _rows(again) == _rows(expected)
    assert final.filter("order_id = 'O1'").first().customer_id == "C1"


# Made-up agent profiles for the test.
AGENTS = [("A1", "Ann", "Senior", "TL01"), ("A2", "Bo", "Agent", "TL02"), ("A3", "Cy", "Agent", "TL09")]


def _ticket(tid, agent, status, time, day, created=None):
    d = dt.date.fromisoformat(day)
    created = created or dt.datetime.combine(d, dt.time(1)) - dt.timedelta(days=1)
    return (tid, agent, status, time, "Billing", created, dt.datetime.combine(d, dt.time(2)), d)


def test_ticket_gold_late_batch_moves_first_day(spark, scratch):
    src = os.path.join(scratch, "tickets")
    out = os.path.join(scratch, "gold")
    schema = RAW_SCHEMAS["tickets"]
    agents = spark.createDataFrame(AGENTS, RAW_SCHEMAS["agents"])
    day2 = [_ticket("T1", "A1", "Resolved", "0h 20m 0s", "2024-01-02"),
            _ticket("T2", "A2", " resolved ", "1h 0m 0s", "2024-01-02"),
            _ticket("T3", "A3", "Resolved", "1h 0m 0s", "2024-01-02")]        # out-of-scope lead
    day3 = [_ticket("T4", "A1", "RESOLVED", "0h 30m 0s", "2024-01-03"),      # later day: carried over
            _ticket("T5", "A2", "Open", "0h 30m 0s", "2024-01-03")]
    day1_late = [_ticket("T6", "A2", "Resolved", "0h 15m 30s", "2024-01-01"),  # moves A2's first day
                 _ticket("T7", "A1", "Resolved", "0h 15m 29s", "2024-01-01")]  # 15 minutes: not counted
    _write_part(spark, day2, schema, src, "d2")
    run_ticket_gold(spark, src + "/*", agents, out)
    _write_part(spark, day3, schema, src, "d3")
    _write_part(spark, day1_late, schema, src, "d1")
    gold = run_ticket_gold(spark, src + "/*", agents, out, max_files_per_trigger=1)
    every = spark.createDataFrame(day2 + day3 + day1_late, schema)
    expected = first_day_only(qualify(bronze_frame(every), agents))
    assert _rows(gold) == _rows(expected)
    assert sorted((r.agent_id, r.ticket_id) for r in gold.collect()) == [("A1", "T1"), ("A2", "T6")]


def test_daily_intake_counts_late_rows_in_creation_day(spark, scratch):
    src = os.path.join(scratch, "tickets")
    out = os.path.join(scratch, "intake")
    schema = RAW_SCHEMAS["tickets"]
    created = dt.datetime(2024, 1, 1, 12)
    first = [_ticket("T1", "A1", "Open", "", "2024-01-02", created),
             _ticket("T1", "A1", "Open", "", "2024-01-02", created),           # repeated row
             _ticket("", "A1", "Open", "", "2024-01-02", created)]             # empty id
    later = [_ticket("T9", "A1", "Open", "", "2024-03-01", dt.datetime(2024, 2, 28)),
             _ticket("T2", "A2", "Open", "", "2024-02-05", created)]           # 35 days late
    latest = [_ticket("T3", "A2", "Open", "", "2024-04-30", created)]          # 120 days late, after newer ones
    _write_part(spark, first, schema, src, "a")
    run_daily_intake(spark, src + "/*", out)
    _write_part(spark, later, schema, src, "b")
    run_daily_intake(spark, src + "/*", out)
    _write_part(spark, latest, schema, src, "c")
    got = run_daily_intake(spark, src + "/*", out)
    expected = daily_intake(spark.createDataFrame(first + later + latest, schema))
    assert _rows(got) == _rows(expected)
    jan1 = got.filter(F.col("day") == dt.date(2024, 1, 1)).first()
    assert (jan1.tickets, jan1.distinct_tickets) == (5, 3)
