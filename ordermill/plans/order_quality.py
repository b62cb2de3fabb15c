"""Quality checks of the order extracts: issue counts, repeated keys, missing values, constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import ORDER_DATE_FORMATS, parse_timestamp, strip_ws, title_case
from ordermill.operators.constraints import ForeignKey, TableSpec, flag_violations
from ordermill.operators.profile import duplicate_keys, duplicate_summary, missing_audit
from ordermill.plans.order_cleaning import CleanOrderTables, RawOrderTables

# Output name and id column of each raw extract.
TABLE_IDS = (("customers", "customer_id"), ("products", "product_id"),
             ("orders", "order_id"), ("order_items", "item_id"))

CUSTOMER_TYPES = ("REGULAR", "PREMIUM", "VIP")
ORDER_STATUSES = ("PLACED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED")


def _frames(raw: RawOrderTables) -> dict[str, DataFrame]:
    return {"customers": raw.customers, "products": raw.products, "orders": raw.orders,
            "order_items": raw.lines}


def _issue(dataset: str, issue: str, count: Column) -> Column:
    return F.struct(F.lit(dataset).alias("dataset"), F.lit(issue).alias("issue"),
                    count.cast("bigint").alias("rows_affected"))


def quality_report(raw: RawOrderTables) -> DataFrame:
    """The nine known issues of the raw extracts with the rows each affects.

    One aggregate pass per table, and one over the order ids alone for orphan
    lines; zero counts still appear.
    """
    c = raw.customers.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(strip_ws("customer_id")).alias("ids"),
        F.max(F.col("customer_id").isNull().cast("int")).alias("null_id"),
        F.count_if(F.col("email").isNotNull() & ~F.col("email").contains("@")).alias("no_at"),
        F.count_if(F.col("email").isNull()).alias("null_email"))
    customers = c.select(F.inline(F.array(
        _issue("customers", "duplicate_customer",
               F.col("rows") - F.col("ids") - F.coalesce(F.col("null_id"), F.lit(0))),
        _issue("customers", "email_missing_at", F.col("no_at")),
        _issue("customers", "null_email", F.col("null_email")))))
    products = raw.products.agg(
        F.count_if(~F.col("product_name").eqNullSafe(title_case("product_name"))).alias("messy")
    ).select(F.inline(F.array(_issue("products", "messy_name", F.col("messy")))))
    d = F.col("order_date")
    fits_other = (parse_timestamp(d, ORDER_DATE_FORMATS[:2]).isNull()
                  & parse_timestamp(d, ORDER_DATE_FORMATS[2:]).isNotNull())
    orders = raw.orders.agg(
        F.count_if(d.isNull() | parse_timestamp(d).isNull()).alias("invalid"),
        F.count_if(fits_other).alias("other"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer")
    ).select(F.inline(F.array(_issue("orders", "invalid_date", F.col("invalid")),
                              _issue("orders", "other_date_format", F.col("other")),
                              _issue("orders", "null_customer", F.col("null_customer")))))
    # Lines and known ids are counted per order id together, so nothing is sorted for a join.
    known = raw.orders.select("order_id", F.col("order_id").isNotNull().alias("known"))
    items = raw.lines.select("order_id", F.lit(1).alias("line"), (F.col("quantity") < 0).alias("negative")) \
        .unionByName(known, allowMissingColumns=True) \
        .groupBy("order_id").agg(F.count("line").alias("n"), F.count_if("negative").alias("neg"),
                                 F.max("known").alias("known")) \
        .agg(F.coalesce(F.sum("neg"), F.lit(0)).alias("neg"),
             F.coalesce(F.sum(F.when(~F.coalesce("known", F.lit(False)), F.col("n"))), F.lit(0)).alias("orph")) \
        .select(F.inline(F.array(_issue("order_items", "negative_quantity", F.col("neg")),
                                 _issue("order_items", "orphan_item", F.col("orph")))))
    return customers.unionByName(products).unionByName(orders).unionByName(items)


def duplicate_key_report(raw: RawOrderTables) -> DataFrame:
    """Id values stored more than once in each raw extract (exact text), with counts."""
    out = None
    for name, key in TABLE_IDS:
        part = duplicate_keys(_frames(raw)[name].select(key), [key]).select(
            F.lit(name).alias("table_name"), F.col(key).alias("key_value"), F.col("count").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_summary_report(raw: RawOrderTables) -> DataFrame:
    """Rows before and after de-duplication on the trimmed id, per raw extract."""
    out = None
    for name, key in TABLE_IDS:
        part = duplicate_summary(_frames(raw)[name], strip_ws(key)).select(
            F.lit(name).alias("table_name"), "rows_before", "rows_after", "removed")
        out = part if out is None else out.unionByName(part)
    return out


def missing_report(raw: RawOrderTables) -> DataFrame:
    """Per raw table and column (``file_row`` aside): rows, NULLs and NULL-or-empty values."""
    out = None
    for name, _ in TABLE_IDS:
        frame = _frames(raw)[name]
        part = missing_audit(frame, [c for c in frame.columns if c != "file_row"]).select(
            F.lit(name).alias("table_name"), "column_name", "total_rows", "null_count", "null_or_empty_count")
        out = part if out is None else out.unionByName(part)
    return out


def table_specs(clean: CleanOrderTables) -> dict[str, TableSpec]:
    """Declared constraints of the four cleaned tables.

    The item foreign keys point at the *valid* orders and products, so an item
    whose parent is rejected is rejected too. A parent table that does not exist is not checked.
    """
    customers = TableSpec("customer_id", ("customer_name", "registration_date", "customer_type"),
                          {"check:customer_type": F.col("customer_type").isin(*CUSTOMER_TYPES)})
    products = TableSpec("product_id", ("product_name", "category", "subcategory", "cost_price"),
                         {"check:cost_price": F.col("cost_price") >= 0})
    orders = TableSpec("order_id", ("customer_id", "order_date", "status", "region_code"),
                       {"check:status": F.col("status").isin(*ORDER_STATUSES)})
    parents = tuple(ForeignKey(spec.key, flag_violations(frame, spec).filter("valid"), spec.key)
                    for frame, spec in ((clean.orders, orders), (clean.products, products)) if frame is not None)
    items = TableSpec("item_id", ("order_id", "product_id", "quantity", "unit_price", "discount_percent"),
                      {"check:unit_price": F.col("unit_price") >= 0,
                       "check:discount_percent": F.col("discount_percent").between(0, 100)},
                      parents)
    return {"customers": customers, "products": products, "orders": orders, "order_items": items}


def validation_flags(clean: CleanOrderTables) -> DataFrame:
    """One row per cleaned row: table, id, sorted broken rules (empty when valid), valid."""
    specs = table_specs(clean)
    frames = {"customers": clean.customers, "products": clean.products, "orders": clean.orders,
              "order_items": clean.lines}
    out = None
    for name, _ in TABLE_IDS:
        spec = specs[name]
        part = flag_violations(frames[name], spec).select(
            F.lit(name).alias("table_name"), F.col(spec.key).alias("row_key"), "broken_rules", "valid")
        out = part if out is None else out.unionByName(part)
    return out
