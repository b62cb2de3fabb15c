"""Order analytics jobs: each function reads a data folder and returns one report.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the raw
``shoppers``, ``products``, ``order_headers`` and ``order_lines`` Parquet
tables, cleans what it needs and returns a lazy DataFrame. Jobs that store
results also take or create an output folder; ``nightly_run`` runs the whole
chain once, writing the cleaned tables first and reading every report from
them, so the cleaning is computed once per night.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.changes import adjust_stock, cascade_delete
from ordermill.operators.constraints import ForeignKey, TableSpec, flag_violations
from ordermill.operators.profile import describe_table, summary_stats
from ordermill.operators.relational import same_text
from ordermill.plans import order_quality, order_reports
from ordermill.plans.order_cleaning import (CleanOrderTables, clean_lines_frame, clean_orders_frame,
                                            clean_products_frame, clean_shoppers_frame, dedupe_lines_frame,
                                            read_clean, read_raw, read_stored_clean)
from ordermill.session import new_run_dir
from ordermill.sources import count_written, load_tables, read_table, write_csv

log = logging.getLogger(__name__)


# --- cleaning ---------------------------------------------------------------

def clean_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer master: one row per trimmed id, first read wins, missing email filled."""
    return clean_shoppers_frame(read_table(spark, data_dir, "shoppers"))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product master: one row per trimmed id, first read wins, names title-cased."""
    return clean_products_frame(read_table(spark, data_dir, "products"))


def clean_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders: one row per trimmed id, dates repaired, GUEST customer, status normalised."""
    return clean_orders_frame(read_table(spark, data_dir, "order_headers"))


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines: one row per trimmed item id, lines of unknown orders dropped."""
    orders = clean_orders_frame(read_table(spark, data_dir, "order_headers"))
    return clean_lines_frame(read_table(spark, data_dir, "order_lines"), orders)


def write_clean_tables(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, dict[str, int]]:
    """Clean the four extracts, write them to ``out_dir`` and report what was dropped.

    Returns per table the rows read, rows written, repeated rows dropped and
    (for order items) orphan lines dropped. Counts come from observations of
    the writes themselves and of the raw scans.
    """
    raw = read_raw(spark, data_dir)
    observed = {}
    frames = {}
    for name, frame in (("customers", raw.customers), ("products", raw.products), ("orders", raw.orders),
                        ("order_items", raw.lines)):
        obs = Observation(f"read_{name}")
        observed[name] = obs
        frames[name] = frame.observe(obs, F.count(F.lit(1)).alias("rows"))
    orders = clean_orders_frame(frames["orders"])
    # The three parent tables are independent; their writes run side by side.
    with ThreadPoolExecutor(max_workers=3) as pool:
        pending = {"customers": pool.submit(count_written, clean_shoppers_frame(frames["customers"]),
                                            f"{out_dir}/customers"),
                   "products": pool.submit(count_written, clean_products_frame(frames["products"]),
                                           f"{out_dir}/products"),
                   "orders": pool.submit(count_written, orders, f"{out_dir}/orders")}
        written = {name: future.result() for name, future in pending.items()}
    stored_orders = spark.read.parquet(f"{out_dir}/orders")
    deduped = Observation("deduped_items")
    lines = dedupe_lines_frame(frames["order_items"]).observe(deduped, F.count(F.lit(1)).alias("rows"))
    known = stored_orders.select(F.col("order_id").alias("_known"))
    written["order_items"] = count_written(
        lines.join(known, same_text(lines["order_id"], known["_known"]), "left_semi"), f"{out_dir}/order_items")
    report = {}
    for name in written:
        read = int(observed[name].get["rows"])
        kept_unique = int(deduped.get["rows"]) if name == "order_items" else written[name]
        report[name] = {"rows_read": read, "rows_written": written[name],
                        "duplicates_dropped": read - kept_unique,
                        "orphans_dropped": kept_unique - written[name]}
        log.info("cleaned %s: %s", name, report[name])
    return report


# --- reports ----------------------------------------------------------------

def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per product category, largest first."""
    t = read_clean(spark, data_dir)
    return order_reports.revenue_by_category(t.lines, t.products)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten known customers with the largest net spend."""
    t = read_clean(spark, data_dir)
    return order_reports.top_customers(t.lines, t.orders, t.customers, 10)


def recent_monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per month since twelve months before 2026-01-01, newest first."""
    return order_reports.recent_monthly_orders(read_clean(spark, data_dir).orders, "2026-01-01", 12)


def never_delivered_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who ordered but never had an order delivered."""
    t = read_clean(spark, data_dir)
    return order_reports.never_delivered_customers(t.orders, t.customers)


def net_returned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with more units returned than purchased."""
    t = read_clean(spark, data_dir)
    return order_reports.net_returned_products(t.lines, t.products)


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned over purchased units per category."""
    t = read_clean(spark, data_dir)
    return order_reports.return_rate_by_category(t.lines, t.products)


def year_over_year_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue against the same month a year earlier."""
    t = read_clean(spark, data_dir)
    return order_reports.year_over_year_revenue(t.lines, t.orders)


def category_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and latest purchased category per customer."""
    t = read_clean(spark, data_dir)
    return order_reports.category_shift(t.lines, t.orders, t.products)


def revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by revenue with cumulative revenue and share."""
    t = read_clean(spark, data_dir)
    return order_reports.revenue_pareto(t.lines, t.orders)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts and their retention 0 to 3 months later."""
    return order_reports.cohort_retention(read_clean(spark, data_dir).orders, 3)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten product-name pairs most often bought in one order."""
    t = read_clean(spark, data_dir)
    return order_reports.bought_together(t.lines, t.products, 10)


def running_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per region with its running total."""
    t = read_clean(spark, data_dir)
    return order_reports.running_revenue_by_region(t.lines, t.orders)


def rank_products_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense revenue rank of each product within its category."""
    t = read_clean(spark, data_dir)
    return order_reports.rank_products_in_category(t.lines, t.products)


def order_gaps_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between consecutive orders and an at-risk flag per customer."""
    return order_reports.order_gaps_risk(read_clean(spark, data_dir).orders, 30)


def spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-months per monthly spend tier."""
    t = read_clean(spark, data_dir)
    return order_reports.spend_segments(t.lines, t.orders, 5000, 10000)


def value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in four equal tiers by lifetime value."""
    t = read_clean(spark, data_dir)
    return order_reports.value_quartiles(t.lines, t.orders)


def period_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """First half of 2025 against the preceding 181 days."""
    t = read_clean(spark, data_dir)
    return order_reports.period_kpis(t.lines, t.orders, "2025-01-01", "2025-06-30")


def top_products_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three products with the most net units in the first half of 2025."""
    t = read_clean(spark, data_dir)
    return order_reports.top_products_in_period(t.lines, t.orders, t.products, "2025-01-01", "2025-06-30", 3)


def product_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products labelled by list-price tier."""
    return order_reports.product_price_tiers(read_clean(spark, data_dir).products, 1000, 3000)


def delivered_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of delivered order values."""
    t = read_clean(spark, data_dir)
    return order_reports.delivered_order_stats(t.lines, t.orders)


def order_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered and not-delivered order counts."""
    return order_reports.order_status_pivot(read_clean(spark, data_dir).orders)


def category_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """List-price statistics per category."""
    return order_reports.category_price_stats(read_clean(spark, data_dir).products)


def categories_above_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories with a mean list price above 2000."""
    return order_reports.categories_above_price(read_clean(spark, data_dir).products, 2000)


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with their known customer's name and type."""
    t = read_clean(spark, data_dir)
    return order_reports.orders_with_customers(t.orders, t.customers)


def customers_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with their orders, customers without orders kept."""
    t = read_clean(spark, data_dir)
    return order_reports.customers_with_orders(t.customers, t.orders)


def order_line_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with order and product attributes and line revenue."""
    t = read_clean(spark, data_dir)
    return order_reports.order_line_detail(t.lines, t.orders, t.products)


def reconcile_orders_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers without orders and orders without a known customer."""
    t = read_clean(spark, data_dir)
    return order_reports.reconcile_orders_customers(t.customers, t.orders)


def approx_line_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line revenue per category."""
    t = read_clean(spark, data_dir)
    return order_reports.approx_line_revenue_quantiles(t.lines, t.products)


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per month."""
    return order_reports.approx_monthly_active_customers(read_clean(spark, data_dir).orders)


# --- table changes ----------------------------------------------------------

def adjust_stock_frame(t: CleanOrderTables) -> DataFrame:
    """Products with units ordered and the stock left after them."""
    return adjust_stock(t.products, t.lines).select("product_id", "stock_qty", "units_ordered", "new_stock_qty")


def adjust_stock_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reduce stock by ordered units and write the updated product table to a new location.

    Returns the stored table read back.
    """
    t = read_clean(spark, data_dir)
    target = out_dir or new_run_dir(spark, "adjust_stock")
    count_written(adjust_stock(t.products, t.lines), f"{target}/products")
    return spark.read.parquet(f"{target}/products").select("product_id", "stock_qty", "units_ordered", "new_stock_qty")


def adjust_stock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: stock, units ordered (returns add back) and stock afterwards."""
    return adjust_stock_frame(read_clean(spark, data_dir))


def cascade_delete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines left after deleting cancelled orders together with their lines."""
    t = read_clean(spark, data_dir)
    return cascade_delete(t.orders, t.lines, F.col("status") == "CANCELLED", "order_id")["child"]


def cascade_delete_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, int]:
    """Delete cancelled orders and their lines; write both remaining tables; return row counts."""
    t = read_clean(spark, data_dir)
    left = cascade_delete(t.orders, t.lines, F.col("status") == "CANCELLED", "order_id")
    return {"orders": count_written(left["parent"], f"{out_dir}/orders"),
            "order_items": count_written(left["child"], f"{out_dir}/order_items")}


# --- profiling and validation -----------------------------------------------

def order_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows affected by each of the nine known issues of the raw extracts."""
    return order_quality.quality_report(read_raw(spark, data_dir))


def order_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids stored more than once in each raw extract."""
    return order_quality.duplicate_key_report(read_raw(spark, data_dir))


def order_duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after de-duplication per raw extract."""
    return order_quality.duplicate_summary_report(read_raw(spark, data_dir))


def order_missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and NULL-or-empty counts per raw table and column."""
    return order_quality.missing_report(read_raw(spark, data_dir))


def describe_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and per-column profile of the raw order lines."""
    return describe_table(read_table(spark, data_dir, "order_lines"))


def order_line_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of the numeric order-line columns."""
    return summary_stats(read_table(spark, data_dir, "order_lines"), ["quantity", "unit_price", "discount_percent"])


def order_validate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraint verdict for every cleaned row."""
    return order_quality.validation_flags(read_clean(spark, data_dir))


def validate_and_load(spark: SparkSession, clean: CleanOrderTables, target_dir: str,
                      reject_dir: str, verdict_dir: str | None = None, mode: str = "append") -> dict[str, int | None]:
    """Append valid rows to the four tables in ``target_dir`` (parents first).

    The cleaned parent tables and the checked items are cached; items are
    cleaned and their foreign keys checked against the cached parents. Valid
    rows are loaded in parent-first order, which fills the caches. Then
    rejected rows (with their broken rules) go to ``reject_dir`` and, with
    ``verdict_dir``, the per-row verdicts of all tables are written. Returns
    rows loaded per table; a missing input table is skipped and reported.
    """
    specs = order_quality.table_specs(clean)
    frames = {"customers": clean.customers, "products": clean.products, "orders": clean.orders,
              "order_items": clean.lines}
    keys = dict(order_quality.TABLE_IDS)
    flagged: dict[str, DataFrame | None] = {}
    cached = []

    def keep(frame: DataFrame) -> DataFrame:
        if frame.storageLevel == StorageLevel.NONE:
            cached.append(frame.cache())
        return frame

    for name in ("customers", "products", "orders"):
        flagged[name] = None if frames[name] is None else flag_violations(keep(frames[name]), specs[name])
    if frames["order_items"] is None:
        flagged["order_items"] = None
    else:
        parents = [fk for fk in specs["order_items"].foreign_keys]
        cached_parent = {"order_id": flagged["orders"], "product_id": flagged["products"]}
        fks = tuple(ForeignKey(fk.column, cached_parent[fk.column].filter("valid"), fk.parent_column)
                    if cached_parent.get(fk.column) is not None else fk for fk in parents)
        item_spec = TableSpec(specs["order_items"].key, specs["order_items"].not_null,
                              specs["order_items"].checks, fks)
        flagged["order_items"] = keep(flag_violations(frames["order_items"], item_spec))
    valid = {name: (None if f is None else f.filter("valid").drop("broken_rules", "valid"))
             for name, f in flagged.items()}
    verdicts = None
    for name, f in flagged.items():
        if f is not None:
            part = f.select(F.lit(name).alias("table_name"), F.col(keys[name]).alias("row_key"),
                            "broken_rules", "valid")
            verdicts = part if verdicts is None else verdicts.unionByName(part)
    # Writes that start together would each compute the rows that are not cached yet, so the load goes first.
    loaded = load_tables(valid, ["customers", "products", "orders", "order_items"], target_dir, mode=mode)
    with ThreadPoolExecutor(max_workers=3) as pool:
        side = [pool.submit(lambda f=f, n=name: f.filter(~F.col("valid")).drop("valid")
                            .write.mode("overwrite").parquet(f"{reject_dir}/{n}"))
                for name, f in flagged.items() if f is not None]
        verdict_count = (pool.submit(count_written, verdicts, verdict_dir)
                         if verdict_dir is not None and verdicts is not None else None)
        for future in side:
            future.result()
        if verdict_count is not None:
            loaded["verdicts"] = verdict_count.result()
    for frame in cached:
        frame.unpersist()
    return loaded


def order_lines_by_month_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean lines with their order month as Parquet partitioned by month; return it read back.

    The read-back count is checked against the rows written.
    """
    t = read_clean(spark, data_dir)
    target = out_dir or new_run_dir(spark, "order_lines_by_month")
    frame = order_reports.lines_by_month(t.lines, t.orders)
    written = count_written(frame, target, partition_by=["order_month"])
    back = spark.read.parquet(target)
    stored = back.count()
    if stored != written:
        raise RuntimeError(f"wrote {written} rows but read back {stored}")
    return back.select(*frame.columns)


# Reports run by the nightly job, in order, with their parameters.
NIGHTLY_REPORTS = {
    "revenue_by_category": lambda t: order_reports.revenue_by_category(t.product_values, t.products),
    "top_customers": lambda t: order_reports.top_customers(t.order_values_by("customer"), t.orders, t.customers, 10),
    "recent_monthly_orders": lambda t: order_reports.recent_monthly_orders(t.orders, "2026-01-01", 12),
    "never_delivered_customers": lambda t: order_reports.never_delivered_customers(t.orders, t.customers),
    "net_returned_products": lambda t: order_reports.net_returned_products(t.product_values, t.products),
    "return_rate_by_category": lambda t: order_reports.return_rate_by_category(t.product_values, t.products),
    "year_over_year_revenue": lambda t: order_reports.year_over_year_revenue(t.order_values_by("day"), t.orders),
    "category_shift": lambda t: order_reports.category_shift(t.lines, t.orders, t.products),
    "revenue_pareto": lambda t: order_reports.revenue_pareto(t.order_values_by("customer"), t.orders),
    "cohort_retention": lambda t: order_reports.cohort_retention(t.orders, 3),
    "bought_together": lambda t: order_reports.bought_together(t.lines, t.products, 10),
    "running_revenue_by_region": lambda t: order_reports.running_revenue_by_region(t.order_values_by("day"), t.orders),
    "rank_products_in_category": lambda t: order_reports.rank_products_in_category(t.product_values, t.products),
    "order_gaps_risk": lambda t: order_reports.order_gaps_risk(t.orders, 30),
    "spend_segments": lambda t: order_reports.spend_segments(t.order_values, t.orders, 5000, 10000),
    "value_quartiles": lambda t: order_reports.value_quartiles(t.order_values_by("customer"), t.orders),
    "period_kpis": lambda t: order_reports.period_kpis(t.order_values, t.orders, "2025-01-01", "2025-06-30"),
    "top_products_in_period": lambda t: order_reports.top_products_in_period(
        t.lines, t.orders, t.products, "2025-01-01", "2025-06-30", 3),
}


def nightly_run(spark: SparkSession, data_dir: str, out_dir: str, report_threads: int = 4) -> DataFrame:
    """Clean, check and load the order extracts, then write every report to its own folder.

    ``out_dir`` receives ``clean/``, ``quality_report/``, ``loaded/``,
    ``rejected/``, ``values/`` (revenue per order, product, customer and day) and
    ``reports/<name>/``; a rerun replaces earlier outputs of
    the same folder. Returns one row per step run with the rows it produced.
    """
    counts: dict[str, int] = {}
    cleaned = write_clean_tables(spark, data_dir, f"{out_dir}/clean")
    for name, table in (("clean_shoppers", "customers"), ("clean_products", "products"),
                        ("clean_order_headers", "orders"), ("clean_order_lines", "order_items")):
        counts[name] = cleaned[table]["rows_written"]
    stored = read_stored_clean(spark, f"{out_dir}/clean")
    quality = order_quality.quality_report(read_raw(spark, data_dir))
    counts["order_quality_report"] = count_written(quality, f"{out_dir}/quality_report", fmt="csv",
                                                   options={"header": "true"})
    loaded = validate_and_load(spark, stored, f"{out_dir}/loaded", f"{out_dir}/rejected", f"{out_dir}/validation",
                               mode="overwrite")
    counts["order_validate_load"] = loaded["verdicts"]
    # Eleven reports need the lines only added up, which is done once for all of them.
    def stored_values(name: str, values: DataFrame) -> DataFrame:
        count_written(values, f"{out_dir}/values/{name}")
        return spark.read.parquet(f"{out_dir}/values/{name}")

    stored.order_values = stored_values("orders", order_reports.order_values(stored.lines, stored.orders))
    stored.product_values = stored_values("products", order_reports.revenue_per_product(stored.lines))
    stored.summed_values = {
        "customer": stored_values("customers", order_reports.revenue_per_customer(stored.order_values, stored.orders)),
        "day": stored_values("days", order_reports.revenue_per_day(stored.order_values, stored.orders))}
    # Reports are independent reads of the stored clean tables; submitting
    # them from a few threads lets Spark overlap their (mostly small) stages.
    with ThreadPoolExecutor(max_workers=report_threads) as pool:
        # Some reports run Spark jobs while they are built, so that happens in the threads too.
        futures = {name: pool.submit(lambda name=name, build=build: count_written(build(stored), f"{out_dir}/reports/{name}"))
                   for name, build in NIGHTLY_REPORTS.items()}
        for name, future in futures.items():
            counts[name] = future.result()
    rows = [(name, int(n)) for name, n in counts.items()]
    return spark.createDataFrame(rows, "report_name string, row_count bigint")


def order_nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly order job into a fresh folder under the shared checkpoint folder."""
    return nightly_run(spark, data_dir, new_run_dir(spark, "order_nightly_run"))


def export_report_csv(report: DataFrame, path: str) -> None:
    """Write one small report as a single CSV file with a header."""
    write_csv(report, path, single_file=True)
