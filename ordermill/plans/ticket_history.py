"""Ticket status over time: a history table of periods, and the backlog at the end of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions import normalize_code
from ordermill.session import new_run_dir
from ordermill.sources import read_table

HISTORY_COLUMNS = ("ticket_id", "period", "status", "valid_from", "valid_to")


def status_periods(tickets: DataFrame) -> DataFrame:
    """One row per ticket and period in which its status stayed the same.

    A ticket's rows count in the order in which they were loaded, ties by
    status; repeated rows are removed first, so a window holds a ticket's
    distinct states only.
    """
    states = tickets.filter(F.col("ticket_id") != "") \
        .select("ticket_id", normalize_code("status").alias("status"), F.col("ingested_at").alias("valid_from")).distinct()
    rows = Window.partitionBy("ticket_id").orderBy("valid_from", "status")
    starts = states.withColumn("first", F.row_number().over(rows) == 1) \
        .withColumn("before", F.lag("status").over(rows)) \
        .filter(F.col("first") | ~F.col("status").eqNullSafe(F.col("before")))
    return starts.withColumn("period", F.row_number().over(rows)) \
        .withColumn("valid_to", F.lead("valid_from").over(rows)).select(*HISTORY_COLUMNS)


def backlog(history: DataFrame) -> DataFrame:
    """Tickets in each status at the end of every day from the first change to the last.

    Tickets entering and leaving a status are counted per day; a count then
    holds from its day until the next day on which it changes.
    """
    came = history.select(F.to_date("valid_from").alias("day"), "status", F.lit(1).alias("change"))
    left = history.filter("valid_to is not null") \
        .select(F.to_date("valid_to").alias("day"), "status", F.lit(-1).alias("change"))
    changes = came.unionByName(left).filter("day is not null").groupBy("day", "status").agg(F.sum("change").alias("change"))
    days = Window.partitionBy("status").orderBy("day")
    last = history.agg(F.to_date(F.max("valid_from")).alias("last")).select("last").scalar()
    return changes.withColumn("tickets", F.sum("change").over(days)) \
        .withColumn("until", F.coalesce(F.date_sub(F.lead("day").over(days), 1), last)).filter("tickets > 0") \
        .select(F.explode(F.sequence("day", "until")).alias("day"), "status", "tickets")


def ticket_status_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store and return the status history of all tickets."""
    path = f"{out_dir or new_run_dir(spark, 'ticket_history')}/history"
    history = status_periods(read_table(spark, data_dir, "tickets"))
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def ticket_status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets standing in each status at the end of every day."""
    return backlog(ticket_status_history(spark, data_dir))
