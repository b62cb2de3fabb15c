"""Scraped product catalogue: clean-up, derived amounts and category totals.

Amounts are rounded the way numeric arrays round (``rint(x * 100) / 100``:
half to even on the binary value), each derived amount once, in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import clean_money, quantity_from_rating, strip_corrupt_text
from ordermill.operators.clean import drop_nulls, fill_by_type
from ordermill.session import new_run_dir
from ordermill.sources import read_csv_typed, read_table, write_csv

CATALOG_COLUMNS = ("product_id", "title", "category", "initial_price", "discount", "rating", "final_price",
                   "quantity", "total_amount", "seller_name")


def round_cents(c: Column) -> Column:
    """Round to cents half to even on the binary value: ``rint(c * 100) / 100``."""
    return F.rint(c * 100) / 100


def clean_catalog_frame(listings: DataFrame) -> DataFrame:
    """Drop rows without id, fill gaps with 0 (text ``'0'``), derive price, quantity and total.

    ``final_price = initial_price * (1 - discount / 100)``; ``quantity`` is the
    rating rounded half to even with 0 made 1; ``total_amount = final_price *
    quantity``; the seller name loses non-ASCII and control characters.
    """
    present = drop_nulls(listings, ["product_id"])
    filled = fill_by_type(fill_by_type(present, string="0"), number=0)
    final_price = round_cents(F.col("initial_price") * (1 - F.col("discount") / 100))
    return (filled.withColumn("final_price", final_price)
            .withColumn("quantity", quantity_from_rating("rating"))
            .withColumn("total_amount", round_cents(F.col("final_price") * F.col("quantity")))
            .withColumn("seller_name", strip_corrupt_text("seller_name"))
            .select(*CATALOG_COLUMNS))


def catalog_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned catalogue."""
    return clean_catalog_frame(read_table(spark, data_dir, "listings"))


def export_clean_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned catalogue as CSV with a header; return it read back from the CSV."""
    target = out_dir or new_run_dir(spark, "catalog_clean") + "/catalog_csv"
    frame = catalog_clean(spark, data_dir)
    write_csv(frame, target)
    return read_csv_typed(spark, target, frame.schema, multi_line=True)


def category_totals(clean: DataFrame) -> DataFrame:
    """Sum of total_amount per category, repeated rows included.

    The cent amounts are summed as exact decimals, so the total does not
    depend on the order in which partitions are added.
    """
    return clean.groupBy("category").agg(
        F.sum(F.col("total_amount").cast("decimal(38,10)")).cast("double").alias("total_amount"))


def catalog_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount per catalogue category after cleaning."""
    return category_totals(catalog_clean(spark, data_dir))


def premium_listings(spark: SparkSession, data_dir: str, category: str = "Apparel",
                     above: float = 2000) -> DataFrame:
    """Listings of ``category`` priced strictly above ``above`` (rows without id dropped)."""
    listings = drop_nulls(read_table(spark, data_dir, "listings"), ["product_id"])
    return (listings.filter((F.col("category") == category) & (F.col("initial_price") > above))
            .select("product_id", "title", "category", "initial_price"))


def published_price(text: str) -> Column:
    """The number in currency text: dots that end an abbreviation, signs, letters and commas go.

    NULL if no digit or more than one dot is left.
    """
    return clean_money(F.regexp_replace(text, r"(?<=\p{L})\.", ""))


def catalog_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published price of each catalogue item, the price that its list price and discount imply, and the difference."""
    listings = drop_nulls(read_table(spark, data_dir, "listings"), ["product_id"])
    initial, discount = (F.when(~F.isnan(c), F.col(c)) for c in ("initial_price", "discount"))
    computed = round_cents(initial * (1 - F.coalesce(discount, F.lit(0.0)) / 100))
    return listings.select("product_id", "category", published_price("final_price").alias("published_price"),
                           computed.alias("computed_price")) \
        .withColumn("difference", F.col("published_price") - F.col("computed_price"))
