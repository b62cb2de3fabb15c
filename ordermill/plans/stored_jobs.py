"""Jobs that store what they compute and return the stored table.

Each run writes to a fresh folder below the cluster's shared one, so runs never
overwrite each other and later jobs can start from the stored tables.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.plans import catalog, ledger, order_quality, orders, tickets
from ordermill.plans.order_cleaning import (CleanOrderTables, clean_orders_frame, clean_products_frame,
                                            clean_shoppers_frame, dedupe_lines_frame, read_raw)
from ordermill.session import new_run_dir
from ordermill.sources import count_written, read_table, write_csv

log = logging.getLogger(__name__)


def _store_clean(spark: SparkSession, data_dir: str, source: str, clean, out_dir: str | None) -> DataFrame:
    """Write ``clean(raw)`` to ``<out_dir>/table`` and the rows it dropped as repeats to ``<out_dir>/dropped``."""
    out_dir = out_dir or new_run_dir(spark, f"clean_{source}")
    raw = read_table(spark, data_dir, source)
    written = count_written(clean(raw), f"{out_dir}/table")
    # Parquet tells the number of rows without a scan of its columns.
    _report(spark, out_dir, {"duplicates": raw.count() - written})
    return spark.read.parquet(f"{out_dir}/table")


def _report(spark: SparkSession, out_dir: str, dropped: dict[str, int]) -> None:
    log.info("%s: dropped %s", out_dir, dropped)
    spark.createDataFrame(list(dropped.items()), "reason string, rows long").write.parquet(f"{out_dir}/dropped")


def clean_shoppers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and store the customer master; report repeated rows dropped."""
    return _store_clean(spark, data_dir, "shoppers", clean_shoppers_frame, out_dir)


def clean_products(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and store the product master; report repeated rows dropped."""
    return _store_clean(spark, data_dir, "products", clean_products_frame, out_dir)


def clean_order_headers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and store the orders; report repeated rows dropped."""
    return _store_clean(spark, data_dir, "order_headers", clean_orders_frame, out_dir)


def clean_order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and store the order lines; report lines of unknown orders dropped."""
    out_dir = out_dir or new_run_dir(spark, "clean_order_lines")
    known = clean_orders_frame(read_table(spark, data_dir, "order_headers")).select("order_id")
    unique = Observation("unique_lines")
    lines = dedupe_lines_frame(read_table(spark, data_dir, "order_lines"))
    marked = lines.observe(unique, F.count(F.lit(1)).alias("rows"))
    written = count_written(marked.join(known, "order_id", "left_semi").select(*lines.columns), f"{out_dir}/table")
    _report(spark, out_dir, {"orphans": unique.get["rows"] - written})
    return spark.read.parquet(f"{out_dir}/table")


def order_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count the known defects of the raw extracts and write the report as a CSV file."""
    out_dir = out_dir or new_run_dir(spark, "order_quality_report")
    report = order_quality.quality_report(read_raw(spark, data_dir))
    count_written(report, f"{out_dir}/report")
    report = spark.read.parquet(f"{out_dir}/report")
    write_csv(report, f"{out_dir}/csv", single_file=True)
    return report


def _present_tables(spark: SparkSession, data_dir: str) -> CleanOrderTables:
    missing = set()
    for name, source in (("customers", "shoppers"), ("products", "products"), ("orders", "order_headers"),
                         ("lines", "order_lines")):
        try:
            read_table(spark, data_dir, source)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            log.warning("%s has no table %s; it is skipped", data_dir, source)
            missing.add(name)
    return CleanOrderTables(raw=read_raw(spark, data_dir), missing=missing)


def order_validate_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the cleaned tables, load valid rows parents first and store the rest with the rules they break.

    ``out_dir`` gets ``loaded/``, ``rejected/``, ``validation/`` (the verdicts, returned) and ``report/``: rows
    loaded per table, NULL for a missing input table.
    """
    out_dir = out_dir or new_run_dir(spark, "order_validate_load")
    loaded = orders.validate_and_load(spark, _present_tables(spark, data_dir), f"{out_dir}/loaded", f"{out_dir}/rejected",
                                      f"{out_dir}/validation")
    loaded.pop("verdicts", None)
    spark.createDataFrame(list(loaded.items()), "table_name string, rows_loaded long").write.parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/validation")


def cascade_delete_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete cancelled orders with their lines, store both remaining tables and return the lines."""
    out_dir = out_dir or new_run_dir(spark, "cascade_delete_orders")
    orders.cascade_delete_job(spark, data_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/order_items")


def catalog_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the catalogue, write it as CSV with a header and return it."""
    out_dir = out_dir or new_run_dir(spark, "catalog_clean")
    count_written(catalog.catalog_clean(spark, data_dir), f"{out_dir}/table")
    table = spark.read.parquet(f"{out_dir}/table")
    write_csv(table, f"{out_dir}/csv")
    return table


def _stored_star(spark: SparkSession, data_dir: str, table: str, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, f"ledger_star_{table}")
    count_written(ledger.read_star(spark, data_dir)[table], f"{out_dir}/{table}")
    return spark.read.parquet(f"{out_dir}/{table}")


def ledger_star_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store and return the ledger's customer dimension."""
    return _stored_star(spark, data_dir, "customers", out_dir)


def ledger_star_products(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store and return the ledger's product dimension."""
    return _stored_star(spark, data_dir, "products", out_dir)


def ledger_star_fact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the star schema's keys, store its three tables and return the fact table."""
    out_dir = out_dir or new_run_dir(spark, "ledger_star_fact")
    ledger.write_star(spark, data_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/fact")


def ticket_qualify(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store and return the silver tickets."""
    out_dir = out_dir or new_run_dir(spark, "ticket_qualify")
    count_written(tickets.read_silver(spark, data_dir), f"{out_dir}/silver")
    return spark.read.parquet(f"{out_dir}/silver")


def ticket_gold(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the ticket pipeline from bronze to gold with both CSV reports; return the stored gold tickets."""
    out_dir = out_dir or new_run_dir(spark, "ticket_gold")
    tickets.run_ticket_pipeline(spark, data_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/gold")


def team_lead_resolved_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gold tickets per team lead, also written as a folder of CSV files."""
    out_dir = out_dir or new_run_dir(spark, "team_lead_report")
    return tickets.team_lead_report(ticket_gold(spark, data_dir, out_dir))


def agent_daily_resolved_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gold tickets per agent and batch day, also written as a folder of CSV files."""
    out_dir = out_dir or new_run_dir(spark, "agent_daily_report")
    return tickets.agent_daily_report(ticket_gold(spark, data_dir, out_dir))
