"""Support-ticket pipeline: bronze load, silver qualification, gold carry-over and reports.

* bronze -- every daily batch exactly as read, with its batch day;
* silver -- per batch day, tickets resolved by an in-scope agent in more
  than ``min_minutes`` (the agent lookup is a bounded lookup table and is
  broadcast after a size check);
* gold   -- for each agent only the rows of the first batch day on which the
  agent qualified (later days are carried over, i.e. dropped).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions import duration_minutes, normalize_code, strip_ws
from ordermill.operators.clean import require_present
from ordermill.operators.profile import stage_counts, value_counts
from ordermill.operators.relational import broadcast_if_small
from ordermill.session import new_run_dir
from ordermill.sources import read_parquet, read_table, write_csv

log = logging.getLogger(__name__)

# Team leads whose agents are in the reported scope.
IN_SCOPE_LEADS = ("TL01", "TL02", "TL03", "TL04", "TL05", "TL06", "TL07", "TL08")
# Bronze layout: every ticket field as text, plus the batch day.
BRONZE_SCHEMA = T.StructType([
    T.StructField("ticket_id", T.StringType()), T.StructField("agent_id", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("resolution_time", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("day", T.DateType())])
SILVER_COLUMNS = ("ticket_id", "agent_id", "agent_name", "team_lead_id", "status", "minutes", "category", "day")
# Upper bound on the agent lookup for it to be broadcast.
MAX_AGENT_ROWS = 1_000_000


def bronze_frame(tickets: DataFrame) -> DataFrame:
    """Tickets as read, with the batch day as ``day``; nothing trimmed, parsed or dropped."""
    return tickets.select("ticket_id", "agent_id", "status", "resolution_time", "category",
                          F.col("batch_date").alias("day"))


def read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ticket batches with their declared schema."""
    return read_table(spark, data_dir, "tickets")


def bronze_load(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Replace the bronze table at ``target`` with every ticket row and read it back.

    Replacing (not appending) makes a reload of the same batches idempotent.
    """
    bronze = bronze_frame(read_tickets(spark, data_dir))
    bronze.write.mode("overwrite").parquet(target)
    stored = read_parquet(spark, target, BRONZE_SCHEMA)
    log.info("bronze table %s holds %d rows", target, stored.count())
    return stored


def ticket_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze table written to a fresh folder and read back."""
    return bronze_load(spark, data_dir, new_run_dir(spark, "ticket_bronze") + "/bronze")


def resolution_minutes(bronze: DataFrame) -> DataFrame:
    """Each row's resolution time in whole minutes (NULL when the text does not match)."""
    return bronze.select("ticket_id", "agent_id", "day", "resolution_time",
                         duration_minutes("resolution_time").alias("minutes"))


def ticket_resolution_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolution time in minutes for every ticket row."""
    return resolution_minutes(bronze_frame(read_tickets(spark, data_dir)))


def gate(bronze: DataFrame) -> DataFrame:
    """Rows with ticket id, agent id and resolution time present (not NULL, not empty)."""
    return require_present(bronze, ["ticket_id", "agent_id", "resolution_time"])


def in_scope_agents(agents: DataFrame, leads: Sequence[str] = IN_SCOPE_LEADS) -> DataFrame:
    """Agents whose team lead is in scope."""
    return agents.filter(F.col("team_lead_id").isin(*leads)).select("agent_id", "agent_name", "team_lead_id")


def qualify(bronze: DataFrame, agents: DataFrame, min_minutes: int = 15,
            leads: Sequence[str] = IN_SCOPE_LEADS) -> DataFrame:
    """Silver rows: resolved by an in-scope agent in strictly more than ``min_minutes``."""
    timed = gate(bronze).withColumn("minutes", duration_minutes("resolution_time")) \
        .withColumn("status", normalize_code("status"))
    kept = timed.filter((F.col("status") == "RESOLVED") & (F.col("minutes") > min_minutes))
    lookup = broadcast_if_small(in_scope_agents(agents, leads), MAX_AGENT_ROWS)
    return kept.join(lookup, "agent_id").select(*SILVER_COLUMNS)


def first_day_only(silver: DataFrame) -> DataFrame:
    """Gold rows: each agent's rows of the first batch day on which the agent qualified.

    The per-agent first day has at most one row per agent; adaptive
    execution measures it at run time and broadcasts it to the semi join
    (without an extra pass over the silver rows to size it).
    """
    first = silver.groupBy("agent_id").agg(F.min("day").alias("day"))
    return silver.join(first, ["agent_id", "day"], "left_semi").select(*silver.columns)


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of all batch days of ``data_dir``."""
    return qualify(bronze_frame(read_tickets(spark, data_dir)), read_table(spark, data_dir, "agents"))


def ticket_qualify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver stage over all batch days."""
    return read_silver(spark, data_dir)


def ticket_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold stage: qualifying rows of each agent's first qualifying batch day."""
    return first_day_only(read_silver(spark, data_dir))


def team_lead_report(gold: DataFrame) -> DataFrame:
    """Gold rows per team lead, largest first (a count of tickets)."""
    return (gold.groupBy("team_lead_id").agg(F.count(F.lit(1)).alias("total_resolved_tickets"))
            .orderBy(F.desc("total_resolved_tickets")))


def agent_daily_report(gold: DataFrame) -> DataFrame:
    """Gold rows per agent, name and batch day, by agent id."""
    return (gold.groupBy("agent_id", "agent_name", "day").agg(F.count(F.lit(1)).alias("resolved_count"))
            .orderBy("agent_id", "day"))


def team_lead_resolved_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold tickets per team lead."""
    return team_lead_report(ticket_gold(spark, data_dir))


def agent_daily_resolved_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold tickets per agent and batch day."""
    return agent_daily_report(ticket_gold(spark, data_dir))


def ticket_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each raw status value (exact text; NULL is one group)."""
    return value_counts(read_tickets(spark, data_dir), "status")


def stages(bronze: DataFrame, agents: DataFrame) -> dict[str, DataFrame]:
    """Each stage of the pipeline as a lazy frame, in order."""
    gated = gate(bronze)
    timed = gated.filter(duration_minutes("resolution_time").isNotNull())
    silver = qualify(bronze, agents)
    return {"bronze": bronze, "gated": gated, "timed": timed, "silver": silver, "gold": first_day_only(silver)}


def ticket_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept by each stage: bronze, gated, timed, silver, gold.

    The first three stages are filters of the bronze rows and are counted in
    one conditional aggregate; silver and gold are counted from their own
    plans.
    """
    bronze = bronze_frame(read_tickets(spark, data_dir))
    present = F.lit(True)
    for c in ("ticket_id", "agent_id", "resolution_time"):
        present = present & F.col(c).isNotNull() & (F.col(c) != "")
    timed = present & duration_minutes("resolution_time").isNotNull()
    filters = bronze.agg(F.count(F.lit(1)).cast("bigint").alias("bronze"),
                         F.count_if(present).cast("bigint").alias("gated"),
                         F.count_if(timed).cast("bigint").alias("timed"))
    silver = qualify(bronze, read_table(spark, data_dir, "agents"))
    later = stage_counts({"silver": silver, "gold": first_day_only(silver)})
    first = filters.select(F.inline(F.array(*[F.struct(F.lit(n).alias("stage"), F.col(n).alias("rows"))
                                              for n in ("bronze", "gated", "timed")])))
    return first.unionByName(later)


def daily_intake(tickets: DataFrame) -> DataFrame:
    """Tickets created per UTC day and normalised category, with distinct non-empty ids."""
    ticket = F.when(F.col("ticket_id") != "", F.col("ticket_id"))
    return (tickets.groupBy(F.to_date("created_at").alias("day"),
                            F.lower(strip_ws("category")).alias("category"))
            .agg(F.count(F.lit(1)).alias("tickets"), F.count_distinct(ticket).alias("distinct_tickets"))
            .orderBy("day", "category"))


def run_ticket_pipeline(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, int]:
    """Bronze load, silver, gold and both reports, each written below ``out_dir``.

    Gold is computed from the stored silver table and both reports from the
    stored gold table, so every stage is computed once. Returns row counts.
    """
    bronze = bronze_load(spark, data_dir, f"{out_dir}/bronze")
    qualify(bronze, read_table(spark, data_dir, "agents")).write.mode("overwrite").parquet(f"{out_dir}/silver")
    silver = spark.read.parquet(f"{out_dir}/silver")
    first_day_only(silver).write.mode("overwrite").parquet(f"{out_dir}/gold")
    gold = spark.read.parquet(f"{out_dir}/gold")
    write_csv(team_lead_report(gold), f"{out_dir}/team_lead_report")
    write_csv(agent_daily_report(gold), f"{out_dir}/agent_daily_report")
    return {"bronze": bronze.count(), "silver": silver.count(), "gold": gold.count()}
