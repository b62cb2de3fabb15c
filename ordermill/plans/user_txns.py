"""User transaction feed: de-duplication, missing-value audits, segments and store revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import exact, money, to_event_time
from ordermill.operators.aggregate import groups_having
from ordermill.operators.clean import blank_to_null, dedupe_by_key, fill_nulls
from ordermill.operators.relational import filter_between
from ordermill.sources import read_table


def read_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw user transaction feed."""
    return read_table(spark, data_dir, "user_txns")


def store_revenue_frame(txns: DataFrame) -> DataFrame:
    """Revenue per store after keeping one row per (user, day), blanking names, zero-filling prices.

    Which copy of a repeated (user, day) survives is not fixed; the sum is
    exact (decimal) for the surviving rows.
    """
    deduped = dedupe_by_key(txns, ["user_id", "transaction_date"])
    cleaned = fill_nulls(blank_to_null(deduped, ["username"]), {"price": 0.0})
    return (cleaned.groupBy("store_id").agg(money(F.sum(exact("price"))).alias("total_revenue"))
            .orderBy("store_id"))


def store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per store."""
    return store_revenue_frame(read_txns(spark, data_dir))


def user_txn_missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: NULL prices, NULL emails and NULL-or-empty usernames over all rows."""
    t = read_txns(spark, data_dir)
    return t.agg(F.count_if(F.col("price").isNull()).cast("bigint").alias("null_prices"),
                 F.count_if(F.col("email").isNull()).cast("bigint").alias("null_emails"),
                 F.count_if(F.col("username").isNull() | (F.col("username") == "")).cast("bigint")
                 .alias("corrupt_usernames"))


def young_segment_transactions(spark: SparkSession, data_dir: str, lo: int = 18, hi: int = 30,
                               region: str = "North", product_category: str = "Electronics") -> DataFrame:
    """Transactions of one region and category by users aged ``lo`` to ``hi``."""
    t = filter_between(read_txns(spark, data_dir), "age", lo, hi, region=region,
                       product_category=product_category)
    return t.select("user_id", "transaction_date", "region", "product_category", "age", "price", "store_id")


def busy_cities(spark: SparkSession, data_dir: str, above: int = 100) -> DataFrame:
    """Cities with more than ``above`` records (non-NULL user id), largest first."""
    t = read_txns(spark, data_dir)
    return groups_having(t, ["city"], F.count("user_id"), above, "record_count").orderBy(F.desc("record_count"))


def user_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw timestamp text replaced by a parsed event time (NULL when it does not parse)."""
    t = read_txns(spark, data_dir)
    return t.select("user_id", "transaction_date", "store_id",
                    to_event_time("raw_timestamp", "yyyy-MM-dd HH:mm:ss").alias("event_time"))
