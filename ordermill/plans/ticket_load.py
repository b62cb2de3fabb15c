"""How much of their work support agents had to do at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import duration_minutes
from ordermill.operators.intervals import overlapping_pairs
from ordermill.plans.tickets import read_tickets


def ticket_overlaps(tickets: DataFrame) -> DataFrame:
    """Pairs of an agent's tickets that were open at the same time, with the longest time both were.

    A ticket is open from its creation for as long as its resolution took.
    """
    start = F.unix_micros("created_at")
    spans = tickets.filter("ticket_id <> '' and agent_id <> ''") \
        .select("agent_id", F.col("ticket_id").alias("ticket"), start.alias("start"),
                (start + duration_minutes("resolution_time").cast("long") * 60_000_000).alias("end"))
    return overlapping_pairs(spans, "agent_id", "ticket", unit=1_000_000) \
        .select("agent_id", "ticket_a", "ticket_b", (F.col("shared") / 60_000_000).alias("overlap_minutes"))


def agent_ticket_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets that agents had to work on at the same time."""
    return ticket_overlaps(read_tickets(spark, data_dir))
