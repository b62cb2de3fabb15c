"""Weekly revenue forecasts per product category."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import EPOCH, line_revenue
from ordermill.plans.order_cleaning import read_clean
from ordermill.session import new_run_dir

#: Weeks forecast, and weeks before them that tell the present level.
WEEKS = 8
#: Earlier years that tell how these weeks differ from those before them.
SEASONS = 3


def _weeks_from(day: dt.date, years_ago: int) -> Column:
    """Whole weeks between ``day``, so many years earlier, and the order date."""
    start = F.add_months(F.lit(day), F.lit(-12 * years_ago))
    return F.floor(F.datediff("order_date", start) / 7)


def weekly_revenue(lines: DataFrame, orders: DataFrame, products: DataFrame, as_of: dt.date) -> DataFrame:
    """Revenue per category, ``years_ago`` and ``week`` around the anniversaries of ``as_of``.

    Week 0 begins on the anniversary. Lines without an amount or a known date
    are left out.
    """
    dated = orders.filter(F.col("order_date") != F.lit(EPOCH).cast("timestamp")).select("order_id", "order_date")
    # Lines are first added up by order and product, which are joined by their keys only then.
    sold = lines.groupBy("order_id", "product_id").agg(F.sum(line_revenue()).alias("revenue")).filter("revenue is not null")
    daily = sold.join(dated, "order_id").join(products.select("product_id", "category"), "product_id") \
        .groupBy("category", F.to_date("order_date").alias("order_date")).agg(F.sum("revenue").cast("double").alias("revenue"))
    seasons = F.explode(F.array(*(F.struct(F.lit(y).alias("years_ago"), _weeks_from(as_of, y).alias("week"))
                                  for y in range(SEASONS + 1)))).alias("at")
    return daily.select("category", "revenue", seasons).filter(F.col("at.week").between(-WEEKS, WEEKS - 1)) \
        .groupBy("category", "at.years_ago", "at.week").agg(F.sum("revenue").alias("revenue"))


def forecast(weekly: DataFrame, categories: DataFrame, as_of: dt.date) -> DataFrame:
    """Every category's revenue in each of the weeks from ``as_of``: forecast, and as it came.

    The forecast is the category's mean of the last weeks, times how much the
    same week of earlier years stood above the weeks before it, over all
    categories together. Without earlier years the mean itself is the forecast.
    """
    past = F.col("week") < 0
    level = F.coalesce(F.sum(F.when(past, F.col("revenue"))), F.lit(0.0)) / WEEKS
    levels = weekly.filter("years_ago = 0").groupBy("category").agg(level.alias("level"))
    weeks = F.array(*(F.coalesce(F.sum(F.when(F.col("week") == w, F.col("revenue"))), F.lit(0.0)) for w in range(WEEKS)))
    years = weekly.filter("years_ago > 0").groupBy("years_ago").agg(level.alias("before"), weeks.alias("then")) \
        .filter("before > 0").select("before", F.posexplode("then").alias("week", "then"))
    factors = years.groupBy("week").agg(F.greatest(F.sum("then") / F.sum("before"), F.lit(0.0)).alias("factor"))
    actual = weekly.filter("years_ago = 0 and week >= 0").select("category", "week", F.col("revenue").alias("actual"))
    wanted = categories.select("category").distinct().withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(WEEKS - 1))))
    return wanted.join(levels, "category", "left").join(factors, "week", "left").join(actual, ["category", "week"], "left") \
        .select("category", (F.col("week") + 1).cast("int").alias("week"),
                F.date_add(F.lit(as_of), (7 * F.col("week")).cast("int")).alias("week_start"),
                (F.coalesce("level", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))).alias("forecast_revenue"),
                F.coalesce("actual", F.lit(0.0)).alias("actual_revenue"))


def revenue_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 11, 6),
                     out_dir: str | None = None) -> DataFrame:
    """Store and return the forecast for the eight weeks from ``as_of``, beside what was sold in them."""
    path = f"{out_dir or new_run_dir(spark, 'revenue_forecast')}/forecast"
    tables = read_clean(spark, data_dir)
    forecast(weekly_revenue(tables.lines, tables.orders, tables.products, as_of), tables.products, as_of) \
        .coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
