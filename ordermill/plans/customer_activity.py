"""Distinct customers of any period, told from one small summary a day instead of the orders."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.plans.orders import clean_order_headers
from ordermill.session import new_run_dir

#: Sketches have two to the power of this many registers: 16 kB, and a standard error of 0.8 %.
SKETCH_SIZE = 14


def store_summaries(orders: DataFrame, path: str) -> None:
    """Add the summary of each day of ``orders`` to the table at ``path``; those of other days stay as they are.

    A summary holds the number of orders and a sketch of their customers. It is
    made of all the day's orders: a day that got late ones is given again whole,
    and its newest summary counts.
    """
    orders.groupBy(F.to_date("order_date").alias("day")) \
        .agg(F.count("*").alias("orders"), F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("customers")) \
        .withColumn("stored_at", F.current_timestamp()).write.mode("append").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """``day``, ``orders`` and ``customers`` of every day."""
    newest = F.max_by(F.struct("orders", "customers"), "stored_at").alias("newest")
    return spark.read.parquet(path).groupBy("day").agg(newest).select("day", "newest.*")


def active_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row: the orders and about how many distinct customers placed them, from ``first`` to ``last``."""
    return summaries.filter(F.col("day").between(first, last)) \
        .agg(F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), _estimate(F.hll_union_agg("customers")).alias("active_customers"))


def _estimate(sketch: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0))


def rolling_activity(summaries: DataFrame, periods: Sequence[int]) -> DataFrame:
    """The orders and about how many distinct customers of the ``period_days`` days up to each day with orders.

    Days are cut into blocks as long as the period, so that every period is the
    end of one block and the beginning of the next. Both are found by running
    unions, which makes the work a day the same for a week and for a year.
    """
    days = summaries.select("day", F.unix_date("day").alias("at"), "orders", "customers",
                            F.explode(F.array(*map(F.lit, periods))).alias("period_days"))
    starts = days.select("period_days", (F.col("at") - F.col("period_days") + 1).alias("at"), F.col("at").alias("of"))

    def running(rows: DataFrame, *order: Column) -> DataFrame:
        block = Window.partitionBy("period_days", F.floor(F.col("at") / F.col("period_days"))).orderBy(*order) \
            .rowsBetween(Window.unboundedPreceding, 0)
        return rows.withColumn("orders", F.sum("orders").over(block)) \
            .withColumn("customers", F.hll_union_agg("customers").over(block))

    ends = running(days, F.col("at"))
    begun = running(days.unionByName(starts, allowMissingColumns=True), F.desc("at"), F.col("of").isNotNull()) \
        .filter((F.col("of").isNotNull()) & (F.pmod("at", "period_days") != 0)) \
        .select("period_days", F.col("of").alias("at"), F.col("orders").alias("more"),
                # A union of no sketches is coarser than the others.
                F.when(F.col("orders").isNotNull(), F.col("customers")).alias("others"))
    both = F.coalesce(F.hll_union("customers", "others"), "customers")
    return ends.join(begun, ["period_days", "at"], "left") \
        .select("day", "period_days", (F.col("orders") + F.coalesce("more", F.lit(0))).alias("orders"),
                _estimate(both).alias("active_customers"))


def active_customers_any_period(spark: SparkSession, data_dir: str, periods: Sequence[int] = (7, 30, 365),
                                out_dir: str | None = None) -> DataFrame:
    """Store the daily summaries of all orders and tell the activity of the last week, month and year of each day."""
    path = f"{out_dir or new_run_dir(spark, 'customer_activity')}/days"
    store_summaries(clean_order_headers(spark, data_dir), path)
    return rolling_activity(read_summaries(spark, path), periods)
