"""Named raw tables of a data folder, read as Parquet with column pruning and pushdown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the raw extracts. Reading with a declared schema skips
# footer-based inference across files and fixes the column types the jobs rely on.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "products": T.StructType([
        T.StructField("file_row", T.LongType()), T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()), T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()), T.StructField("brand", T.StringType()),
        T.StructField("cost_price", T.DoubleType()), T.StructField("list_price", T.DoubleType()),
        T.StructField("stock_qty", T.IntegerType())]),
    "shoppers": T.StructType([
        T.StructField("file_row", T.LongType()), T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()), T.StructField("email", T.StringType()),
        T.StructField("registration_date", T.StringType()), T.StructField("customer_type", T.StringType()),
        T.StructField("city", T.StringType()), T.StructField("state", T.StringType())]),
    "order_headers": T.StructType([
        T.StructField("file_row", T.LongType()), T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()), T.StructField("order_date", T.StringType()),
        T.StructField("status", T.StringType()), T.StructField("region_code", T.StringType())]),
    "order_lines": T.StructType([
        T.StructField("file_row", T.LongType()), T.StructField("item_id", T.StringType()),
        T.StructField("order_id", T.StringType()), T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()), T.StructField("unit_price", T.DoubleType()),
        T.StructField("discount_percent", T.DoubleType())]),
    "agents": T.StructType([
        T.StructField("agent_id", T.StringType()), T.StructField("agent_name", T.StringType()),
        T.StructField("role", T.StringType()), T.StructField("team_lead_id", T.StringType())]),
    "tickets": T.StructType([
        T.StructField("ticket_id", T.StringType()), T.StructField("agent_id", T.StringType()),
        T.StructField("status", T.StringType()), T.StructField("resolution_time", T.StringType()),
        T.StructField("category", T.StringType()), T.StructField("created_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()), T.StructField("batch_date", T.DateType())]),
    "ledger": T.StructType(
        [T.StructField("Row_ID", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in (
            "Order_ID", "Order_Date", "Ship_Date", "Ship_Mode", "Customer_ID", "Customer_Name",
            "Segment", "Country", "City", "State", "Postal_Code", "Region", "Product_ID",
            "Category", "Sub_Category", "Product_Name")]
        + [T.StructField("Sales", T.DoubleType()), T.StructField("Quantity", T.IntegerType()),
           T.StructField("Discount", T.DoubleType()), T.StructField("Profit", T.DoubleType())]),
    "ledger_changes": T.StructType([
        T.StructField("Row_ID", T.LongType()), T.StructField("Order_ID", T.StringType()),
        T.StructField("Customer_Name", T.StringType()), T.StructField("Segment", T.StringType()),
        T.StructField("Country", T.StringType()), T.StructField("State", T.StringType()),
        T.StructField("batch_id", T.IntegerType()), T.StructField("changed_at", T.TimestampType())]),
    "invoices": T.StructType([
        T.StructField("InvoiceNo", T.StringType()), T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()), T.StructField("Quantity", T.IntegerType()),
        T.StructField("InvoiceDate", T.StringType()), T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.LongType()), T.StructField("Country", T.StringType())]),
    "listings": T.StructType([
        T.StructField("product_id", T.StringType()), T.StructField("title", T.StringType()),
        T.StructField("category", T.StringType()), T.StructField("initial_price", T.DoubleType()),
        T.StructField("final_price", T.StringType()), T.StructField("discount", T.DoubleType()),
        T.StructField("rating", T.DoubleType()), T.StructField("seller_name", T.StringType())]),
    "user_txns": T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("transaction_date", T.StringType()),
        T.StructField("status", T.StringType()), T.StructField("email", T.StringType()),
        T.StructField("username", T.StringType()), T.StructField("region", T.StringType()),
        T.StructField("product_category", T.StringType()), T.StructField("age", T.IntegerType()),
        T.StructField("price", T.DoubleType()), T.StructField("city", T.StringType()),
        T.StructField("raw_timestamp", T.StringType()), T.StructField("store_id", T.IntegerType())]),
    "events": T.StructType([
        T.StructField("event_id", T.LongType()), T.StructField("ts", T.TimestampType()),
        T.StructField("user_id", T.LongType()), T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()), T.StructField("props", T.StringType())]),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir``.

    Known extracts are read with their declared schema; other tables use the
    schema stored in the Parquet footer.
    """
    reader = spark.read
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
