"""Named SQL reports over the loaded order tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.plans.order_cleaning import CleanOrderTables, read_clean
from ordermill.plans.orders import validate_and_load
from ordermill.session import new_run_dir
from ordermill.sources import run_reports

#: Each statement returns a label and a number from customers, products, orders and order_items.
ORDER_REPORTS = {
    "orders_by_status": "SELECT status, COUNT(*) FROM orders GROUP BY status",
    "customers_by_type": "SELECT customer_type, COUNT(*) FROM customers GROUP BY customer_type",
    "revenue_by_region": """
        SELECT region_code, SUM(quantity * unit_price * (1 - discount_percent / 100.0))
        FROM orders JOIN order_items USING (order_id) GROUP BY region_code""",
    "cost_by_category": "SELECT category, AVG(cost_price) FROM products GROUP BY category",
}


def _numbers_or_null(table: DataFrame) -> DataFrame:
    return table.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c, kind in table.dtypes if kind == "double"})


def order_sql_reports(spark: SparkSession, data_dir: str, reports: Mapping[str, str] = ORDER_REPORTS,
                      out_dir: str | None = None) -> DataFrame:
    """Load the valid order rows, run each report on them and store its result under its name.

    A value that is not a number counts as missing, so its row is not loaded.
    """
    out_dir = out_dir or new_run_dir(spark, "order_sql_reports")
    clean = read_clean(spark, data_dir)
    clean = CleanOrderTables(*map(_numbers_or_null, (clean.customers, clean.products, clean.orders, clean.lines)))
    loaded = validate_and_load(spark, clean, f"{out_dir}/loaded", f"{out_dir}/rejected")
    tables = {name: spark.read.parquet(f"{out_dir}/loaded/{name}") for name in loaded}
    results = []
    for name, result in run_reports(spark, tables, reports).items():
        path = f"{out_dir}/reports/{name}"
        result.toDF("label", "value").select(F.lit(name).alias("report_name"), F.col("label").cast("string"),
                                             F.col("value").cast("double")).write.parquet(path)
        results.append(spark.read.parquet(path))
    return reduce(DataFrame.unionByName, results)
