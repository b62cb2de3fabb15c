"""Flat sales ledger: cleaning, the master table and its merges, the star schema and reports.

Ledger amounts are taken as exact 4-place decimals before they are summed,
so totals do not depend on partitioning; outputs are rounded half away from
zero. Order dates are text in ``M/d/yyyy`` and are parsed, never compared as
text.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions import exact, money
from ordermill.operators.changes import changed_only, normalize_star, prepare_batch, upsert, upsert_audit
from ordermill.operators.clean import distinct_rows, fill_by_type
from ordermill.operators.constraints import check_foreign_key
from ordermill.operators.profile import duplicate_keys, null_counts
from ordermill.operators.ranking import global_rank, rank_at_most, rank_within, top_k
from ordermill.operators.relational import above_average_rows, sanitize_names
from ordermill.session import new_run_dir
from ordermill.sources import RAW_SCHEMAS, count_written, read_table, replace_table, write_csv

log = logging.getLogger(__name__)

# Text layout of the ledger's order and ship dates.
LEDGER_DATE = "M/d/yyyy"
# Columns a change batch overwrites on a matched row, and those it inserts.
CHANGE_UPDATE_COLUMNS = ("Customer_Name", "Segment", "Country", "State")
CHANGE_INSERT_COLUMNS = ("Row_ID", "Order_ID", "Customer_Name", "Segment", "Country", "State")
CUSTOMER_ATTRS = ("Customer_Name", "Segment")
PRODUCT_ATTRS = ("Category", "Sub_Category", "Product_Name")
FACT_COLUMNS = ("Row_ID", "Order_ID", "Order_Date", "Ship_Date", "Ship_Mode", "Customer_ID", "Product_ID",
                "Sales", "Quantity", "Discount", "Profit", "City", "State", "Country", "Postal_Code", "Region")
REPLAY_COLUMNS = ("Row_ID", "Order_ID", "Customer_Name", "Segment", "Country", "State", "Sales", "Profit")


def order_date(c: str = "Order_Date"):
    """Ledger date text parsed as a date (NULL when it does not parse)."""
    return F.to_date(F.try_to_timestamp(F.col(c), F.lit(LEDGER_DATE)))


# --- cleaning and storage ---------------------------------------------------

def clean_ledger_frame(ledger: DataFrame) -> DataFrame:
    """Missing text becomes ``Unknown``, column names sanitised, repeated rows kept once."""
    return distinct_rows(sanitize_names(fill_by_type(ledger, string="Unknown")))


def ledger_profile(ledger: DataFrame) -> DataFrame:
    """Row count and NULLs per column, as one row per column."""
    rows = ledger.agg(F.count(F.lit(1)).alias("rows")).select("rows").scalar()
    return null_counts(ledger).withColumn("total_rows", rows)


def clean_store(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Profile the raw ledger, replace the master table at ``target`` with the cleaned rows.

    Returns the stored master read back.
    """
    raw = read_table(spark, data_dir, "ledger")
    for row in ledger_profile(raw).filter("null_count > 0").collect():
        log.info("ledger column %s: %s NULL of %s rows", row.column_name, row.null_count, row.total_rows)
    return replace_table(clean_ledger_frame(raw), target)


def ledger_clean_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned ledger master, stored in a fresh folder and read back."""
    return clean_store(spark, data_dir, new_run_dir(spark, "ledger_master") + "/master")


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned ledger as a lazy frame (no storage)."""
    return clean_ledger_frame(read_table(spark, data_dir, "ledger"))


# Fill value of missing ledger text.
UNKNOWN = "Unknown"


def text_equals(col: str, value: str):
    """``coalesce(col, 'Unknown') = value`` written so the scan can use it as a pushed filter."""
    if value == UNKNOWN:
        return F.coalesce(F.col(col), F.lit(UNKNOWN)) == value
    return F.col(col) == value


def clean_ledger_columns(ledger: DataFrame, cols) -> DataFrame:
    """The cleaned ledger restricted to ``Row_ID`` and ``cols``.

    Rows equal in Row_ID are copies of one row, so keeping one row per Row_ID
    equals removing repeated rows; only the needed columns are read and
    shuffled.
    """
    return fill_by_type(ledger.select("Row_ID", *cols), string=UNKNOWN).dropDuplicates(["Row_ID"])


# --- merges -----------------------------------------------------------------

def merge_batch(master: DataFrame, changes: DataFrame, batch_id: int):
    """Prepared batch ``batch_id`` and the master after merging it."""
    batch = prepare_batch(changes.filter(F.col("batch_id") == batch_id), "Row_ID")
    merged = upsert(master, batch.applied.select(*CHANGE_INSERT_COLUMNS), "Row_ID", CHANGE_UPDATE_COLUMNS,
                    CHANGE_INSERT_COLUMNS)
    return batch, merged


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge change batch 1 into the master; store it as a new version and export CSV.

    Returns the stored merged master read back.
    """
    run = new_run_dir(spark, "ledger_upsert")
    master = clean_store(spark, data_dir, f"{run}/master_v0")
    batch, merged = merge_batch(master, read_table(spark, data_dir, "ledger_changes"), 1)
    batch.quarantined.write.mode("overwrite").parquet(f"{run}/quarantine_batch_1")
    stored = replace_table(merged, f"{run}/master_v1")
    write_csv(stored, f"{run}/master_v1_csv")
    return stored


def ledger_upsert_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge change batch 1 into the cleaned ledger without storing anything."""
    return merge_batch(clean_ledger(spark, data_dir), read_table(spark, data_dir, "ledger_changes"), 1)[1]


def ledger_upsert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows updated, inserted, untouched and quarantined by merging batch 1, and the result checks."""
    master = clean_ledger(spark, data_dir)
    batch, merged = merge_batch(master, read_table(spark, data_dir, "ledger_changes"), 1)
    return upsert_audit(master, batch, merged, "Row_ID")


def changed_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """All master rows that change batches updated or inserted, by ``batch_id``.

    ``old`` holds what the row's ``CHANGE_UPDATE_COLUMNS`` were before, and is
    NULL for inserted rows.
    """
    master = RAW_SCHEMAS["ledger"]
    old = T.StructType([master[c] for c in CHANGE_UPDATE_COLUMNS])
    schema = T.StructType([*master, T.StructField("old", old), T.StructField("batch_id", T.IntegerType())])
    try:
        return spark.read.schema(schema).parquet(f"{state_dir}/changed")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def master_before(spark: SparkSession, state_dir: str, batch_id: int | None = None) -> DataFrame:
    """The master before a change batch, or after all: rows as stored first, in place of which the latest changed ones count."""
    changed = changed_rows(spark, state_dir).drop("old")
    if batch_id is not None:
        changed = changed.filter(F.col("batch_id") < batch_id)
    latest = changed.groupBy("Row_ID").agg(F.max("batch_id").alias("batch_id"))
    return spark.read.schema(RAW_SCHEMAS["ledger"]).parquet(f"{state_dir}/master").join(latest, "Row_ID", "left_anti") \
        .unionByName(changed.join(latest, ["Row_ID", "batch_id"], "left_semi").drop("batch_id"))


def replay_batches(spark: SparkSession, data_dir: str, state_dir: str,
                   stop_after: int | None = None, resume: bool = True, audit: bool = False) -> DataFrame:
    """Apply every change batch in ``batch_id`` order, resuming after the last one applied.

    ``state_dir/master`` is the cleaned ledger and is written once. A batch only
    writes the rows that it touches, to ``state_dir/changed/batch_id=<id>``, and
    then its id to ``state_dir/progress``; a restart skips the batches already
    applied and replaces what a broken off one left. ``stop_after`` ends the run
    after that batch id (a planned stop; running again resumes).
    ``resume=False`` starts from scratch without looking for progress (for a
    folder known to be new). With ``audit`` each batch's merge audit is
    written to ``state_dir/audit/batch_id=<id>``.
    """
    changes = read_table(spark, data_dir, "ledger_changes")
    batch_ids = sorted(r.batch_id for r in changes.select("batch_id").distinct().collect())
    done = None
    if resume:
        try:
            done = spark.read.parquet(f"{state_dir}/progress").agg(F.max("batch_id")).first()[0]
        except AnalysisException:
            done = None
    if done is None:
        clean_store(spark, data_dir, f"{state_dir}/master")
    for batch_id in batch_ids:
        if done is not None and batch_id <= done:
            continue
        master = master_before(spark, state_dir, batch_id)
        batch = prepare_batch(changes.filter(F.col("batch_id") == batch_id), "Row_ID")
        changed_only(master, batch.applied, "Row_ID", CHANGE_UPDATE_COLUMNS, CHANGE_INSERT_COLUMNS) \
            .write.mode("overwrite").parquet(f"{state_dir}/changed/batch_id={batch_id}")
        if audit:
            (upsert_audit(master, batch, master_before(spark, state_dir, batch_id + 1), "Row_ID").write.mode("overwrite")
             .parquet(f"{state_dir}/audit/batch_id={batch_id}"))
        spark.createDataFrame([(batch_id,)], "batch_id int").write.mode("append").parquet(f"{state_dir}/progress")
        log.info("applied ledger change batch %s", batch_id)
        if stop_after is not None and batch_id >= stop_after:
            break
    return master_before(spark, state_dir)


AUDIT = ("batch_id int, rows_updated bigint, rows_inserted bigint, rows_untouched bigint, rows_quarantined bigint, "
         "final_count bigint, duplicate_keys bigint")


def ledger_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per change batch of the full replay: rows updated, inserted, untouched and quarantined."""
    state = new_run_dir(spark, "ledger_replay_audit")
    replay_batches(spark, data_dir, state, resume=False, audit=True)
    if changed_rows(spark, state).isEmpty():
        return spark.createDataFrame([], AUDIT)
    return spark.read.schema(AUDIT).parquet(f"{state}/audit").select(*T.StructType.fromDDL(AUDIT).names).orderBy("batch_id")


def ledger_batches_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master after all change batches, replayed into a fresh state folder."""
    master = replay_batches(spark, data_dir, new_run_dir(spark, "ledger_replay"), resume=False)
    return master.select(*REPLAY_COLUMNS)


# --- star schema -------------------------------------------------------------

def star(ledger: DataFrame) -> dict[str, DataFrame]:
    """Customer and product dimensions (latest row per key) and the 16-column fact."""
    return normalize_star(ledger, "Row_ID", "Customer_ID", CUSTOMER_ATTRS, "Product_ID", PRODUCT_ATTRS,
                          FACT_COLUMNS)


def read_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The star schema of the raw ledger of ``data_dir``."""
    return star(read_table(spark, data_dir, "ledger"))


def ledger_star_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: one row per Customer_ID from its latest ledger row."""
    return read_star(spark, data_dir)["customers"]


def ledger_star_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: one row per Product_ID from its latest ledger row."""
    return read_star(spark, data_dir)["products"]


def ledger_star_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table: one row per Row_ID with keys to both dimensions."""
    return read_star(spark, data_dir)["fact"]


def star_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """Key checks of the star: repeated primary keys and fact keys missing from a dimension."""
    checks = {
        "customers.primary_key": duplicate_keys(tables["customers"], ["Customer_ID"]),
        "products.primary_key": duplicate_keys(tables["products"], ["Product_ID"]),
        "fact.primary_key": duplicate_keys(tables["fact"], ["Row_ID"]),
        "fact.customer_foreign_key": check_foreign_key(tables["fact"], tables["customers"], "Customer_ID"),
        "fact.product_foreign_key": check_foreign_key(tables["fact"], tables["products"], "Product_ID"),
    }
    parts = [f.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(F.lit(name).alias("check"),
                                                                                   "violations")
             for name, f in checks.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ledger_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key checks of the ledger star schema: violations per check (all 0 when the split is sound)."""
    return star_integrity(read_star(spark, data_dir))


def ledger_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and NULLs per column of the raw ledger, the profile taken before cleaning."""
    return ledger_profile(read_table(spark, data_dir, "ledger"))


def write_star(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, int]:
    """Check the star's keys, then write the three tables; raises when a key check fails."""
    tables = read_star(spark, data_dir)
    failed = star_integrity(tables).filter("violations > 0").collect()
    if failed:
        raise ValueError(f"star schema key checks failed: {[(r.check, r.violations) for r in failed]}")
    return {name: count_written(frame, f"{out_dir}/{name}") for name, frame in tables.items()}


# --- audits and reports -------------------------------------------------------

def ledger_duplicate_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row_ID values stored more than once, with counts."""
    raw = read_table(spark, data_dir, "ledger")
    return duplicate_keys(raw.select("Row_ID"), ["Row_ID"]).select("Row_ID", F.col("count").cast("bigint"))


def high_value_sales(spark: SparkSession, data_dir: str, region: str = "West", category: str = "Technology",
                     since: str = "2024-01-01", above: float = 100) -> DataFrame:
    """Ledger lines of one region and category since a date with sales above a threshold."""
    raw = read_table(spark, data_dir, "ledger").filter(text_equals("Region", region)
                                                       & text_equals("Category", category))
    ledger = clean_ledger_columns(raw, ["Order_ID", "Order_Date", "Customer_Name", "Product_Name", "Sales",
                                        "Region", "Category"])
    return (ledger.withColumn("order_date", order_date())
            .filter((F.col("order_date") >= F.to_date(F.lit(since))) & (exact("Sales") > F.lit(above)))
            .select("Row_ID", "Order_ID", "order_date", "Customer_Name", "Product_Name", "Sales"))


def region_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, quantity and mean profit per region and category, amounts rounded to cents first."""
    ledger = clean_ledger_columns(read_table(spark, data_dir, "ledger"),
                                  ["Region", "Category", "Sales", "Quantity", "Profit"])
    sales = F.round(exact("Sales"), 2)
    profit = F.round(exact("Profit"), 2)
    return (ledger.groupBy("Region", "Category")
            .agg(F.sum(sales).alias("_s"), F.sum("Quantity").cast("bigint").alias("total_quantity"),
                 F.avg(profit).alias("_p"))
            .select("Region", "Category", money("_s").alias("total_sales"), "total_quantity",
                    money("_p").alias("avg_profit"))
            .orderBy("Region", F.desc("total_sales")))


def sales_levels(ledger: DataFrame) -> DataFrame:
    """Sales and distinct orders for every selection of region, category and month, down to none of them.

    ``grouped_by`` names the selected ones, which tells a group of unknown
    months from a subtotal over all months. Rows are first added up per order,
    so that only those sums are repeated for the eight selections.
    """
    levels = {"region": F.col("Region"), "category": F.col("Category"), "month": F.date_format(order_date(), "yyyy-MM")}
    orders = ledger.dropDuplicates(["Row_ID"]).select("Order_ID", F.nanvl("Sales", F.lit(0.0)).alias("sales"),
                                                      *(c.alias(name) for name, c in levels.items())) \
        .groupBy(*levels, "Order_ID").agg(F.sum("sales").alias("sales"))
    selected = F.concat_ws(",", *(F.when(F.grouping(name) == 0, name) for name in levels))
    return orders.cube(*levels).agg(selected.alias("grouped_by"), F.sum("sales").alias("total_sales"),
                                    F.count_distinct("Order_ID").alias("orders")) \
        .select("grouped_by", *levels, F.coalesce("total_sales", F.lit(0.0)).alias("total_sales"), "orders")


def ledger_sales_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger sales at every level of region, category and month."""
    return sales_levels(read_table(spark, data_dir, "ledger"))


def ledger_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per calendar year and month of the order date, oldest first."""
    fact = read_star(spark, data_dir)["fact"]
    d = order_date()
    return (fact.groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
            .agg(F.sum(exact("Sales")).alias("_s"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"), money("_s").alias("total_sales"))
            .orderBy("year", "month"))


def _customer_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("Customer_ID").agg(F.sum(exact("Sales")).alias("_total"))


def ledger_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: sales, distinct orders and units, with name and segment."""
    s = read_star(spark, data_dir)
    per = s["fact"].groupBy("Customer_ID").agg(F.sum(exact("Sales")).alias("_s"),
                                               F.count_distinct("Order_ID").cast("bigint").alias("total_orders"),
                                               F.sum("Quantity").cast("bigint").alias("total_items"))
    return (per.join(s["customers"], "Customer_ID")
            .select("Customer_ID", "Customer_Name", "Segment", money("_s").alias("cumulative_sales"),
                    "total_orders", "total_items")
            .orderBy(F.desc("cumulative_sales")))


def single_order_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose rows carry exactly one distinct order, with their sales."""
    s = read_star(spark, data_dir)
    per = (s["fact"].groupBy("Customer_ID")
           .agg(F.count_distinct("Order_ID").alias("_orders"), F.min("Order_ID").alias("Order_ID"),
                F.sum(exact("Sales")).alias("_s"))
           .filter(F.col("_orders") == 1))
    return per.join(s["customers"], "Customer_ID").select("Customer_ID", "Customer_Name", "Order_ID",
                                                          money("_s").alias("total_sales"))


def above_average_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose sales are strictly above the mean over all rows, largest first."""
    fact = read_star(spark, data_dir)["fact"].withColumn("_sales", exact("Sales"))
    return (above_average_rows(fact, "_sales")
            .select("Row_ID", "Order_ID", "Customer_ID", "Sales").orderBy(F.desc("Sales")))


def above_average_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose total sales exceed the mean of all customer totals."""
    s = read_star(spark, data_dir)
    above = above_average_rows(_customer_totals(s["fact"]), "_total")
    return above.join(s["customers"], "Customer_ID").select("Customer_ID", "Customer_Name",
                                                            money("_total").alias("total_sales"))


def largest_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's largest order total; every order tied for largest stays."""
    fact = read_star(spark, data_dir)["fact"]
    orders = fact.groupBy("Customer_ID", "Order_ID").agg(F.sum(exact("Sales")).alias("_t"))
    best = orders.groupBy("Customer_ID").agg(F.max("_t").alias("_t"))
    return (orders.join(best, ["Customer_ID", "_t"], "left_semi")
            .select("Customer_ID", "Order_ID", F.col("_t").cast("double").alias("highest_order_sales"))
            .orderBy(F.desc("highest_order_sales")))


def rank_ledger_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All customers numbered and ranked by total sales over the whole table."""
    s = read_star(spark, data_dir)
    ranked = global_rank(_customer_totals(s["fact"]), "_total", ties=[F.col("Customer_ID")])
    return (ranked.join(s["customers"].select("Customer_ID", "Customer_Name"), "Customer_ID")
            .select("Customer_ID", "Customer_Name", money("_total").alias("total_sales"),
                    F.col("_row_num").alias("row_num"), F.col("_rank").alias("sales_rank"))
            .orderBy("row_num"))


def sequence_customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's lines numbered from the newest order date to the oldest.

    Lines are numbered within (customer, order date) by order id and row id,
    then offset by the customer's lines on newer dates, taken from a
    per-(customer, date) count table. A customer with a third of all lines is
    thus spread over as many tasks as it has order dates.
    """
    fact = read_star(spark, data_dir)["fact"].withColumn("order_date", order_date())
    in_day = Window.partitionBy("Customer_ID", "order_date").orderBy("Order_ID", "Row_ID")
    per_day = fact.groupBy("Customer_ID", "order_date").agg(F.count(F.lit(1)).alias("_n"))
    newer = Window.partitionBy("Customer_ID").orderBy(F.desc("order_date")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(F.col("Customer_ID").alias("_c"), F.col("order_date").alias("_d"),
                             F.coalesce(F.sum("_n").over(newer), F.lit(0)).alias("_before"))
    numbered = fact.withColumn("_local", F.row_number().over(in_day))
    # Dates that do not parse are NULL and sort last; the null-safe match keeps them.
    same_day = (numbered["Customer_ID"] == offsets["_c"]) & numbered["order_date"].eqNullSafe(offsets["_d"])
    return (numbered.join(offsets, same_day, "left")
            .select("Customer_ID", "Row_ID", "Order_ID", "order_date", "Sales",
                    (F.col("_before") + F.col("_local")).cast("int").alias("line_num")))


def top_ranked_customers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Customers ranked ``k`` or better by total sales; ties at the cut all appear."""
    fact = read_star(spark, data_dir)["fact"]
    top = rank_at_most(_customer_totals(fact), "_total", k, "customer_rank")
    return top.select("Customer_ID", money("_total").alias("total_sales"), "customer_rank") \
        .orderBy("customer_rank", "Customer_ID")


def top_products_by_sales(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` product names (as stored) with the largest total sales."""
    ledger = clean_ledger_columns(read_table(spark, data_dir, "ledger"), ["Product_Name", "Sales"])
    totals = ledger.groupBy("Product_Name").agg(money(F.sum(exact("Sales"))).alias("total_sales"))
    return top_k(totals, k, F.desc("total_sales"), F.asc("Product_Name"))


def top_subcategories_by_profit(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` category and sub-category pairs with the largest total profit."""
    ledger = clean_ledger_columns(read_table(spark, data_dir, "ledger"), ["Category", "Sub_Category", "Profit"])
    totals = ledger.groupBy("Category", "Sub_Category").agg(money(F.sum(exact("Profit"))).alias("total_profit"))
    return top_k(totals, k, F.desc("total_profit"), F.asc("Category"), F.asc("Sub_Category"))


def extreme_customers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` highest- and ``k`` lowest-selling customers, each list ranked from its own end."""
    s = read_star(spark, data_dir)
    totals = _customer_totals(s["fact"])
    top = rank_within(top_k(totals, k, F.desc("_total"), F.asc("Customer_ID")), F.desc("_total"), "sales_rank")
    bottom = rank_within(top_k(totals, k, F.asc("_total"), F.asc("Customer_ID")), F.asc("_total"), "sales_rank")
    both = top.withColumn("list", F.lit("top")).unionByName(bottom.withColumn("list", F.lit("bottom")))
    return (both.join(s["customers"], "Customer_ID")
            .select("list", "Customer_ID", "Customer_Name", "Segment", money("_total").alias("total_sales"),
                    "sales_rank")
            .orderBy(F.desc("list"), "sales_rank", "Customer_ID"))
