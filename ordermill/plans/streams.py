"""Streaming jobs over a data folder, each run into a fresh state folder.

The raw table of ``data_dir``, one file or a folder of them, is the stream
source; a restart of the same state folder resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.session import new_run_dir
from ordermill.sources import read_table, table_path
from ordermill.streaming.events import ClickPurchases, Visits, run_event_job
from ordermill.streaming.orders import run_order_dedupe
from ordermill.streaming.tickets import run_daily_intake, run_ticket_gold


def _source(spark: SparkSession, data_dir: str, name: str) -> str:
    """A pattern that fits only the table: file streams read folders or patterns, and a table may be either."""
    read_table(spark, data_dir, name)  # fails if there is no such table
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def order_stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order headers de-duplicated as a stream: each order id once, from its first row."""
    return run_order_dedupe(spark, _source(spark, data_dir, "order_headers"), new_run_dir(spark, "order_stream_dedupe"))


def ticket_stream_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold ticket rows maintained by a stream over the ticket batches."""
    return run_ticket_gold(spark, _source(spark, data_dir, "tickets"), read_table(spark, data_dir, "agents"),
                           new_run_dir(spark, "ticket_stream_gold"))


def ticket_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per creation day and category, counted by event time over the ticket stream."""
    return run_daily_intake(spark, _source(spark, data_dir, "tickets"), new_run_dir(spark, "ticket_daily_intake"))


def event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users' visits, kept over the event stream."""
    return run_event_job(spark, Visits(), _source(spark, data_dir, "events"), new_run_dir(spark, "event_sessions"),
                         complete=True)


def click_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which clicks led to a purchase within a day, over the event stream."""
    return run_event_job(spark, ClickPurchases(), _source(spark, data_dir, "events"),
                         new_run_dir(spark, "click_purchases"), complete=True)
