"""Table changes expressed as new table contents: MERGE, star split, stock, deletes.

Plain Parquet has no MERGE, UPDATE or DELETE, so each change is a query that
returns the table as it should be afterwards; the caller writes it to a new
location (never over the path it reads).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.clean import distinct_rows
from ordermill.operators.ranking import latest_per_key


@dataclass
class PreparedBatch:
    """A change batch split into rows to apply and rows held back."""

    applied: DataFrame
    quarantined: DataFrame


def prepare_batch(batch: DataFrame, key: str) -> PreparedBatch:
    """Remove repeated rows, then hold back rows whose key is NULL or repeated.

    Two different rows for one key cannot both be applied, so neither is.
    """
    rows = distinct_rows(batch)
    repeated = (rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .filter("_n > 1").select(key))
    keyed = rows.filter(F.col(key).isNotNull())
    applied = keyed.join(repeated, key, "left_anti")
    quarantined = rows.filter(F.col(key).isNull()).unionByName(keyed.join(repeated, key, "left_semi"))
    return PreparedBatch(applied, quarantined)


def upsert(target: DataFrame, source: DataFrame, key: str, update_cols: Sequence[str],
           insert_cols: Sequence[str], max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """MERGE ``source`` into ``target`` on ``key`` and return the merged table.

    A matched row takes the source values of ``update_cols`` (NULL included);
    an unmatched source row is inserted with ``insert_cols`` and NULL elsewhere;
    other target rows are unchanged. ``source`` keys must be unique and non-NULL
    (see ``prepare_batch``). Target column types are kept.

    The target is read once by a left join to the source and is not shuffled
    when the source is small enough to broadcast; inserts come from the source
    side only.
    """
    types = {f.name: f.dataType for f in target.schema.fields}
    src_cols = [c for c in dict.fromkeys([key, *update_cols, *insert_cols])]
    src = source.select(*[F.col(c).cast(types[c]).alias(c) for c in src_cols])
    # One bounded count decides whether the source side is broadcast.
    small = src.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows
    side = src.select(*[F.col(c).alias(f"_src_{c}") for c in src_cols]).withColumn("_matched", F.lit(True))
    side = F.broadcast(side) if small else side
    updated = target.join(side, target[key] == side[f"_src_{key}"], "left")
    merged_cols = []
    for c in target.columns:
        if c in update_cols and c != key:
            merged_cols.append(F.when(F.col("_matched"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c))
        else:
            merged_cols.append(F.col(c))
    kept = updated.select(*merged_cols)
    src_keys = F.broadcast(src.select(key)) if small else src.select(key)
    matched_keys = target.select(key).join(src_keys, key, "left_semi")
    inserts = src.join(matched_keys, key, "left_anti").select(
        *[(F.col(c) if c in insert_cols or c == key else F.lit(None).cast(types[c])).alias(c)
          for c in target.columns])
    return kept.unionByName(inserts)


def changed_only(target: DataFrame, source: DataFrame, key: str, update_cols: Sequence[str],
                 insert_cols: Sequence[str]) -> DataFrame:
    """The rows of ``upsert`` that ``source`` updates or inserts, with what they were before.

    ``old`` holds the former ``update_cols`` and is NULL for inserted rows.
    ``target`` is read once and only rows with a key of ``source`` are joined.
    """
    met = target.join(source.select(key), key, "left_semi").withColumn("old", F.struct(*update_cols)).alias("t")
    new = source.select(key, *(c for c in insert_cols if c != key)).alias("s")

    def value(c: str) -> Column:
        if c in update_cols:
            return F.col(f"s.{c}")
        return F.when(F.col("t.old").isNull(), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")) if c in insert_cols else F.col(f"t.{c}")

    return new.join(met, F.col(f"s.{key}") == F.col(f"t.{key}"), "left") \
        .select(F.col(f"s.{key}"), *(value(c).cast(target.schema[c].dataType).alias(c) for c in target.columns if c != key),
                "t.old").select(*target.columns, "old")


def upsert_audit(target: DataFrame, batch: PreparedBatch, merged: DataFrame, key: str) -> DataFrame:
    """One row: rows updated, inserted, untouched and quarantined, final count, repeated keys."""
    applied_keys = batch.applied.select(key)
    matched = target.select(key).join(applied_keys, key, "left_semi")
    n_target = target.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    n_updated = matched.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    n_applied = applied_keys.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    n_quarantined = batch.quarantined.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    final = merged.groupBy(key).agg(F.count(F.lit(1)).alias("_c")).agg(
        F.sum("_c").cast("bigint").alias("final_count"),
        F.count_if(F.col("_c") > 1).cast("bigint").alias("duplicate_keys"))
    return final.select(
        n_updated.cast("bigint").alias("rows_updated"),
        (n_applied - n_updated).cast("bigint").alias("rows_inserted"),
        (n_target - n_updated).cast("bigint").alias("rows_untouched"),
        n_quarantined.cast("bigint").alias("rows_quarantined"),
        "final_count", "duplicate_keys")


def normalize_star(flat: DataFrame, row_key: str, customer_key: str, customer_cols: Sequence[str],
                   product_key: str, product_cols: Sequence[str], fact_cols: Sequence[str]) -> dict:
    """Split a flat sales table into customer and product dimensions and a fact table.

    Dimension attributes come from each key's row with the largest ``row_key``;
    the fact keeps one row per ``row_key``.
    """
    customers = latest_per_key(flat.select(row_key, customer_key, *customer_cols), [customer_key], row_key) \
        .select(customer_key, *customer_cols)
    products = latest_per_key(flat.select(row_key, product_key, *product_cols), [product_key], row_key) \
        .select(product_key, *product_cols)
    fact = flat.select(*fact_cols).dropDuplicates([row_key])
    return {"customers": customers, "products": products, "fact": fact}


def adjust_stock(products: DataFrame, lines: DataFrame, key: str = "product_id",
                 stock_col: str = "stock_qty", qty_col: str = "quantity") -> DataFrame:
    """Stock after the ordered units: ``stock - sum(quantity)``; returns add back.

    Adds ``units_ordered`` (0 for products without lines) and ``new_stock_qty``.
    Lines naming an unknown product change nothing.
    """
    units = lines.groupBy(key).agg(F.sum(qty_col).cast("bigint").alias("units_ordered"))
    return (products.join(units, key, "left")
            .withColumn("units_ordered", F.coalesce("units_ordered", F.lit(0).cast("bigint")))
            .withColumn("new_stock_qty", F.col(stock_col).cast("bigint") - F.col("units_ordered")))


def cascade_delete(parent: DataFrame, child: DataFrame, doomed: Column, on: str) -> dict:
    """Delete parent rows matching ``doomed`` and every child row that refers to them."""
    doomed_keys = parent.filter(doomed).select(on)
    return {"parent": parent.filter(~F.coalesce(doomed, F.lit(False))),
            "child": child.join(doomed_keys, on, "left_anti").select(*child.columns)}
