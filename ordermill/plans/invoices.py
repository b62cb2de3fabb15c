"""Invoice feed: typed read, clean-up, CSV and Parquet export, and a guarded copy."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.clean import fill_nulls
from ordermill.operators.relational import rename_columns
from ordermill.session import new_run_dir
from ordermill.sources import CSV_OPTIONS, RAW_SCHEMAS, count_written, read_csv_typed, table_path, validated_copy

log = logging.getLogger(__name__)

INVOICE_COLUMNS = ("InvoiceNo", "StockCode", "ProductDescription", "Quantity", "UnitPrice", "TotalAmount",
                   "Country")
# Placeholder text for a missing description.
UNKNOWN_PRODUCT = "Unknown Product"


def clean_invoices_frame(invoices: DataFrame) -> DataFrame:
    """Fill gaps, rename the description, add line totals, keep sales lines (quantity and price > 0)."""
    filled = fill_nulls(invoices, {"Description": UNKNOWN_PRODUCT, "CustomerID": 0})
    renamed = rename_columns(filled, {"Description": "ProductDescription"})
    return (renamed.withColumn("TotalAmount", F.col("Quantity") * F.col("UnitPrice"))
            .filter((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0))
            .select(*INVOICE_COLUMNS))


def read_invoices(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Invoices with the declared schema; for CSV, fields that do not parse become NULL."""
    if fmt == "csv":
        return read_csv_typed(spark, source, RAW_SCHEMAS["invoices"])
    return spark.read.schema(RAW_SCHEMAS["invoices"]).parquet(source)


def export_invoices(spark: SparkSession, source: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Clean the invoice feed, write it as CSV and as Parquet, check the Parquet read-back.

    Rows read and kept are counted by observations during the Parquet write.
    Returns the Parquet output read back.
    """
    read_obs = Observation("invoices_read")
    raw = read_invoices(spark, source, fmt).observe(read_obs, F.count(F.lit(1)).alias("rows"))
    cleaned = clean_invoices_frame(raw)
    kept = count_written(cleaned, f"{out_dir}/parquet")
    log.info("invoices: %s rows read, %s kept", read_obs.get["rows"], kept)
    cleaned.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{out_dir}/csv")
    back = spark.read.parquet(f"{out_dir}/parquet")
    if back.count() != kept:
        raise RuntimeError("invoice Parquet read-back count differs from rows written")
    return back


def invoice_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoice ETL into a fresh folder; returns the Parquet output read back."""
    return export_invoices(spark, table_path(data_dir, "invoices"), new_run_dir(spark, "invoice_export"))


def validated_invoice_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the invoice dataset to a fresh folder if it exists; return the copy read back."""
    target = new_run_dir(spark, "invoice_copy") + "/invoices"
    copied = validated_copy(spark, table_path(data_dir, "invoices"), target)
    log.info("validated copy wrote %d rows", copied)
    return spark.read.parquet(target)
