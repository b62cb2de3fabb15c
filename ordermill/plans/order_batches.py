"""Later order batches: each is added whole or not at all, and monthly revenue follows.

Whether a batch is applied depends on the batches before it only through ids
they share. So all rules are checked for all batches at once; what is gathered
per batch is its verdict, its totals and the sets of batches that hold one id,
never rows. The batches are then decided in order from that.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import date_bucket, line_revenue
from ordermill.plans.order_cleaning import read_clean
from ordermill.plans.order_quality import ORDER_STATUSES
from ordermill.session import new_run_dir
from ordermill.sources import read_table

HISTORY_SCHEMA = "batch_id int, applied boolean, orders_added long, lines_added long, orders_total long, " \
                 "lines_total long, stock_total long"
MONTH_SCHEMA = "orders long, revenue double, refreshed boolean, order_month string"


@dataclass
class OrderState:
    """Stored orders, order lines and products."""

    orders: DataFrame
    lines: DataFrame
    products: DataFrame

    def store(self, folder: str) -> OrderState:
        """Write the three tables below ``folder`` and return them read back."""
        tables = {"orders": self.orders, "lines": self.lines, "products": self.products}
        for name, table in tables.items():
            table.write.parquet(f"{folder}/{name}")
        return OrderState(*(table.sparkSession.read.schema(table.schema).parquet(f"{folder}/{name}")
                            for name, table in tables.items()))


def _missing(df: DataFrame) -> Column:
    """Whether any value of the row is NULL or not a number."""
    return reduce(Column.__or__, (F.col(name).isNull() | (F.isnan(name) if kind == "double" else F.lit(False))
                                  for name, kind in df.dtypes))


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy("batch_id", key).agg(F.count("*").alias("n")).filter("n > 1")


def _holders(rows: DataFrame, key: str) -> DataFrame:
    """The batches that hold each value of ``key``, in order."""
    return rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.array_sort(F.collect_set("batch_id")).alias("holders"))


def decide_batches(state: OrderState, new_orders: DataFrame, new_lines: DataFrame) -> list[tuple]:
    """One tuple in the form of ``HISTORY_SCHEMA`` for each batch, in order.

    A batch is applied if no value is NULL or not a number, status, price and
    discount are in range, order and item ids are new and occur once, and each
    line's order and product are stored or (the order) in the batch.
    """
    ids = new_orders.select("order_id").unionByName(new_lines.select("order_id")).distinct()
    stored_orders = state.orders.select("order_id").join(ids, "order_id", "left_semi")
    stored_items = state.lines.select("item_id").join(new_lines.select("item_id").distinct(), "item_id", "left_semi")
    faults = [
        new_orders.filter(_missing(new_orders) | ~F.col("status").isin(*ORDER_STATUSES)),
        new_lines.filter(_missing(new_lines) | (F.col("unit_price") < 0) | ~F.col("discount_percent").between(0, 100)),
        _repeated(new_orders, "order_id"),
        _repeated(new_lines, "item_id"),
        new_orders.join(stored_orders, "order_id", "left_semi"),
        new_lines.join(stored_items, "item_id", "left_semi"),
        new_lines.join(state.products.select("product_id"), "product_id", "left_anti"),
    ]
    faulty = {r.batch_id for r in reduce(DataFrame.unionByName, (f.select("batch_id") for f in faults))
              .distinct().collect()}
    of_orders, of_items = _holders(new_orders, "order_id"), _holders(new_lines, "item_id")
    shared = [set(r.holders) for r in of_orders.select("holders").unionByName(of_items.select("holders"))
              .filter(F.size("holders") > 1).distinct().collect()]
    needed = new_lines.join(stored_orders, "order_id", "left_anti").join(of_orders, "order_id", "left") \
        .select("batch_id", F.coalesce("holders", F.array().cast("array<int>")).alias("holders")).distinct().collect()
    parents: dict[int, list[set]] = {}
    for r in needed:
        parents.setdefault(r.batch_id, []).append(set(r.holders))

    # Only products with a known stock count towards the total.
    counted = state.products.filter("stock_qty is not null").select("product_id", F.lit(1).alias("counted"))
    totals = new_orders.select("batch_id", F.lit(1).alias("o"), F.lit(0).alias("l"), F.lit(0).alias("units")) \
        .unionByName(new_lines.join(counted, "product_id", "left")
                     .select("batch_id", F.lit(0).alias("o"), F.lit(1).alias("l"),
                             F.when(F.col("counted") == 1, F.col("quantity")).otherwise(0).alias("units"))) \
        .groupBy("batch_id").agg(F.sum("o").alias("o"), F.sum("l").alias("l"), F.sum("units").alias("units"))
    n_orders, n_lines = state.orders.count(), state.lines.count()
    stock = state.products.agg(F.sum(F.col("stock_qty").cast("long"))).first()[0] or 0
    done: set[int] = set()
    out = []
    for batch in sorted(totals.collect(), key=lambda r: r.batch_id):
        b = batch.batch_id
        ok = b not in faulty and not any(b in held and held & done for held in shared) \
            and all(b in held or held & done for held in parents.get(b, ()))
        if ok:
            done.add(b)
            n_orders, n_lines, stock = n_orders + batch.o, n_lines + batch.l, stock - (batch.units or 0)
        out.append((b, ok, batch.o if ok else 0, batch.l if ok else 0, n_orders, n_lines, stock))
    return out


def with_batches(state: OrderState, new_orders: DataFrame, new_lines: DataFrame, applied: Sequence[int]) -> OrderState:
    """The stored tables after the ``applied`` batches; units sold leave the stock, which may fall below 0."""
    chosen = F.col("batch_id").isin(*applied)
    lines = new_lines.filter(chosen)
    units = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    products = state.products.join(units, "product_id", "left") \
        .withColumn("stock_qty", F.col("stock_qty").cast("long") - F.coalesce("units", F.lit(0)))
    return OrderState(state.orders.unionByName(new_orders.filter(chosen).select(*state.orders.columns)),
                      state.lines.unionByName(lines.select(*state.lines.columns)), products.select(*state.products.columns))


def _batches(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tuple(read_table(spark, data_dir, name).filter("batch_id is not null")
                 for name in ("new_orders", "new_order_lines"))


def _run(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[OrderState, OrderState, list[tuple]]:
    """Store the cleaned tables in ``out_dir/before`` and those after the last batch in ``out_dir/after``."""
    clean = read_clean(spark, data_dir)
    before = OrderState(clean.orders, clean.lines, clean.products).store(f"{out_dir}/before")
    new_orders, new_lines = _batches(spark, data_dir)
    history = decide_batches(before, new_orders, new_lines)
    after = with_batches(before, new_orders, new_lines, [b for b, ok, *_ in history if ok]).store(f"{out_dir}/after")
    return before, after, history


def apply_order_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add each arriving batch of orders and lines, or none of its rows; return what became of each batch.

    ``out_dir/after`` holds the orders, lines and products after the last batch.
    """
    history = _run(spark, data_dir, out_dir or new_run_dir(spark, "order_batches"))[-1]
    return spark.createDataFrame(history, HISTORY_SCHEMA)


def month_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders and exact revenue per month of order date; lines without a usable revenue do not count."""
    per_order = lines.groupBy("order_id").agg(F.sum(line_revenue()).alias("revenue"))
    return orders.select("order_id", date_bucket("order_date", "year_month").alias("order_month")) \
        .join(per_order, "order_id", "left").groupBy("order_month") \
        .agg(F.count("*").alias("orders"), F.sum("revenue").cast("double").alias("revenue"))


def refresh_months(target: str, after: OrderState, added_orders: DataFrame, added_lines: DataFrame) -> None:
    """Rewrite the months of the table at ``target`` that added orders or lines belong to, and no others."""
    touched = added_orders.select("order_id").unionByName(added_lines.select("order_id")).distinct()
    month = date_bucket("order_date", "year_month")
    months = after.orders.join(touched, "order_id", "left_semi").select(month.alias("order_month")).distinct()
    orders = after.orders.withColumn("order_month", month).join(months, "order_month", "left_semi")
    lines = after.lines.join(orders.select("order_id"), "order_id", "left_semi")
    month_totals(orders, lines).withColumn("refreshed", F.lit(True)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("order_month").parquet(target)


def monthly_revenue_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store revenue per month, add the order batches, then bring only the months they touch up to date."""
    out_dir = out_dir or new_run_dir(spark, "monthly_revenue")
    before, after, history = _run(spark, data_dir, out_dir)
    target = f"{out_dir}/months"
    month_totals(before.orders, before.lines).withColumn("refreshed", F.lit(False)) \
        .write.partitionBy("order_month").parquet(target)
    chosen = F.col("batch_id").isin(*[b for b, ok, *_ in history if ok])
    refresh_months(target, after, *(rows.filter(chosen) for rows in _batches(spark, data_dir)))
    return spark.read.schema(MONTH_SCHEMA).parquet(target).select("order_month", "orders", "revenue", "refreshed")
