"""Cleaning of the raw order extracts: customers, products, orders and order lines.

Each raw extract can repeat a row or re-send an id later with other values;
the first row read (smallest ``file_row``) of each trimmed id wins. The
smallest ``file_row`` per id is a numeric aggregate that Spark pre-aggregates
on the map side; the winning rows are then picked by a semi join on
(id, file_row), which spreads a much-repeated id over many tasks.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import normalize_code, repair_timestamp, strip_ws, title_case
from ordermill.operators.clean import first_per_key
from ordermill.sources import read_table

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "email", "registration_date", "customer_type",
                    "city", "state"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "subcategory", "brand", "cost_price",
                   "list_price", "stock_qty"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "region_code"]
LINE_COLUMNS = ["item_id", "order_id", "product_id", "quantity", "unit_price", "discount_percent"]

# Placeholder for a missing email, and the customer id given to orders without one.
UNKNOWN_EMAIL = "unknown@example.com"
GUEST = "GUEST"


def clean_shoppers_frame(shoppers: DataFrame) -> DataFrame:
    """One row per trimmed customer id (first read wins); a missing email gets a placeholder."""
    first = first_per_key(shoppers, "customer_id", "file_row", strip_ws("customer_id"))
    return first.fillna({"email": UNKNOWN_EMAIL}).select(*CUSTOMER_COLUMNS)


def clean_products_frame(products: DataFrame) -> DataFrame:
    """One row per trimmed product id (first read wins); names stripped and title-cased."""
    first = first_per_key(products, "product_id", "file_row", strip_ws("product_id"))
    return first.withColumn("product_name", title_case("product_name")).select(*PRODUCT_COLUMNS)


def clean_orders_frame(orders: DataFrame) -> DataFrame:
    """One row per trimmed order id (first read wins), dates repaired, GUEST for no customer."""
    first = first_per_key(orders, "order_id", "file_row", strip_ws("order_id"))
    return first.select(
        "order_id",
        F.coalesce(F.col("customer_id"), F.lit(GUEST)).alias("customer_id"),
        repair_timestamp("order_date").alias("order_date"),
        normalize_code("status").alias("status"),
        "region_code")


def dedupe_lines_frame(lines: DataFrame) -> DataFrame:
    """One row per trimmed item id (first read wins), before the orphan check."""
    return first_per_key(lines, "item_id", "file_row", strip_ws("item_id")).select(*LINE_COLUMNS)


def clean_lines_frame(lines: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """De-duplicated lines whose order id is exactly that of a cleaned order."""
    return dedupe_lines_frame(lines).join(clean_orders.select("order_id"), "order_id", "left_semi") \
        .select(*LINE_COLUMNS)


@dataclass
class RawOrderTables:
    """The four raw order extracts."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    lines: DataFrame


class CleanOrderTables:
    """The four cleaned order tables.

    Built from raw tables, each frame is defined on first use, so a report
    plans (and Spark reads) only the tables it needs. Tables named in
    ``missing`` do not exist and are None.
    """

    #: Revenue per order and per product, where a job stores them for several reports.
    order_values: DataFrame | None = None
    product_values: DataFrame | None = None

    def __init__(self, customers: DataFrame | None = None, products: DataFrame | None = None,
                 orders: DataFrame | None = None, lines: DataFrame | None = None,
                 raw: "RawOrderTables | None" = None, missing: Collection[str] = ()):
        self._raw, self._missing = raw, missing
        self._frames = {"customers": customers, "products": products, "orders": orders, "lines": lines}
        #: ``order_values`` added up further, by what they are added up by.
        self.summed_values: dict[str, DataFrame] = {}

    def order_values_by(self, key: str) -> DataFrame | None:
        """``order_values`` added up by ``key`` if a job stored them so, else as they are."""
        return self.summed_values.get(key, self.order_values)

    def _get(self, name: str, build):
        if self._frames[name] is None and name not in self._missing:
            self._frames[name] = build()
        return self._frames[name]

    @property
    def customers(self) -> DataFrame:
        return self._get("customers", lambda: clean_shoppers_frame(self._raw.customers))

    @property
    def products(self) -> DataFrame:
        return self._get("products", lambda: clean_products_frame(self._raw.products))

    @property
    def orders(self) -> DataFrame:
        return self._get("orders", lambda: clean_orders_frame(self._raw.orders))

    @property
    def lines(self) -> DataFrame:
        return self._get("lines", lambda: dedupe_lines_frame(self._raw.lines) if self.orders is None
                         else clean_lines_frame(self._raw.lines, self.orders))


class RawTables(RawOrderTables):
    """Raw extracts of a data folder, each read on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._dir = spark, data_dir

    customers = property(lambda self: read_table(self._spark, self._dir, "shoppers"))
    products = property(lambda self: read_table(self._spark, self._dir, "products"))
    orders = property(lambda self: read_table(self._spark, self._dir, "order_headers"))
    lines = property(lambda self: read_table(self._spark, self._dir, "order_lines"))


def read_raw(spark: SparkSession, data_dir: str) -> RawOrderTables:
    """The raw shoppers, products, order_headers and order_lines tables of ``data_dir``."""
    return RawTables(spark, data_dir)


def clean_tables(raw: RawOrderTables) -> CleanOrderTables:
    """Clean all four extracts (each on first use)."""
    return CleanOrderTables(raw=raw)


def read_clean(spark: SparkSession, data_dir: str) -> CleanOrderTables:
    """Read the raw extracts of ``data_dir`` and clean them."""
    return clean_tables(read_raw(spark, data_dir))


def read_stored_clean(spark: SparkSession, folder: str) -> CleanOrderTables:
    """Cleaned tables previously written by ``write_clean_tables``."""
    return CleanOrderTables(*(spark.read.parquet(f"{folder}/{n}")
                              for n in ("customers", "products", "orders", "order_items")))
