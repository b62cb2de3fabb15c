"""Orders for outside analysts, who may follow a customer but not learn who it is."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import keyed_code
from ordermill.plans.order_cleaning import GUEST, read_clean
from ordermill.session import new_run_dir


def coded_orders(orders: DataFrame, customers: DataFrame, key: bytes) -> DataFrame:
    """Orders with ``customer_code`` and ``customer_type`` in place of the customer.

    The same ``key`` gives a customer the same code in every export. Guests stay
    ``GUEST``; customers missing from the master have no type.
    """
    code = F.when(F.col("customer_id") == GUEST, GUEST).otherwise(keyed_code("customer_id", key))
    return orders.join(customers.select("customer_id", "customer_type"), "customer_id", "left") \
        .select("order_id", code.alias("customer_code"), "customer_type", "order_date", "status", "region_code")


def orders_for_analysts(spark: SparkSession, data_dir: str, key: bytes | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the export and return it. Without a ``key`` a new one is made, whose codes fit no other export."""
    path = f"{out_dir or new_run_dir(spark, 'orders_for_analysts')}/orders"
    tables = read_clean(spark, data_dir)
    coded_orders(tables.orders, tables.customers, key or secrets.token_bytes(32)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
