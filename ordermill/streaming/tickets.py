"""Ticket jobs as restartable Structured Streaming queries.

Neither job keeps state between micro-batches, so nothing arrives too late to
count. Each micro-batch writes its own folder of a table, and replaces that
folder if it is run again after a stop: no row is lost or doubled.

``run_ticket_gold`` qualifies each arriving batch against the static agent
table and stores, per agent, the rows of the batch's first qualifying day.
Reading the gold table keeps each agent's earliest stored day, so a late
batch that moves an agent's first day earlier replaces the later day's rows.

``run_daily_intake`` stores each micro-batch's ticket counts per creation day
and category; reading adds them up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import strip_ws
from ordermill.plans.tickets import SILVER_COLUMNS, bronze_frame, first_day_only, qualify
from ordermill.sources import RAW_SCHEMAS


def _store_batches(spark: SparkSession, source: str, reduce: Callable[[DataFrame], DataFrame], table: str,
                   progress: str, file_glob: str | None, max_files_per_trigger: int | None) -> DataFrame:
    """Write ``reduce`` of each micro-batch of the ticket files to its folder of ``table``; return the table."""
    reader = spark.readStream.schema(RAW_SCHEMAS["tickets"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{table}/_batch={batch_id}")

    query = (reader.parquet(source).writeStream.option("checkpointLocation", progress)
             .foreachBatch(write).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(table)


def run_ticket_gold(spark: SparkSession, source: str, agents: DataFrame, out_dir: str,
                    file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every ticket file available under ``source``; return the gold rows so far."""
    stored = _store_batches(spark, source, lambda batch: first_day_only(qualify(bronze_frame(batch), agents)),
                            f"{out_dir}/gold", f"{out_dir}/_checkpoint_gold", file_glob, max_files_per_trigger)
    return first_day_only(stored.select(*SILVER_COLUMNS))


def count_intake(tickets: DataFrame) -> DataFrame:
    """Row count per creation day, category and ticket id."""
    return (tickets.groupBy(F.to_date("created_at").alias("day"), F.lower(strip_ws("category")).alias("category"),
                            "ticket_id")
            .agg(F.count(F.lit(1)).alias("n")))


def run_daily_intake(spark: SparkSession, source: str, out_dir: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Count tickets per creation day and category over the stream; return the counts so far."""
    counts = _store_batches(spark, source, count_intake, f"{out_dir}/intake", f"{out_dir}/_checkpoint_intake",
                            file_glob, max_files_per_trigger)
    ticket = F.when(F.col("ticket_id") != "", F.col("ticket_id"))
    return (counts.groupBy("day", "category")
            .agg(F.sum("n").cast("bigint").alias("tickets"),
                 F.count_distinct(ticket).cast("bigint").alias("distinct_tickets"))
            .orderBy("day", "category"))
