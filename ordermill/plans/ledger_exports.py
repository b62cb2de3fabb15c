"""The ledger for other systems: what each change batch altered, and a CSV copy that loads back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.difference import version_difference
from ordermill.plans.ledger import CHANGE_INSERT_COLUMNS, CHANGE_UPDATE_COLUMNS, changed_rows, replay_batches
from ordermill.session import new_run_dir
from ordermill.sources import CSV_OPTIONS, count_written, read_table, replace_table

#: Rows of one CSV file at most: a file with line breaks inside its text is read by one task.
CSV_FILE_ROWS = 500_000


def change_feed(changed: DataFrame) -> DataFrame:
    """What batches inserted into or altered in the master, row by row, from rows with their ``old`` values."""
    altered = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in sorted(CHANGE_UPDATE_COLUMNS)])
    new = F.col("old").isNull()
    return changed.select("batch_id", "Row_ID", F.when(new, "insert").otherwise("update").alias("change_type"),
                          F.when(new, F.array().cast("array<string>")).otherwise(F.array_compact(altered)).alias("changed_columns"),
                          *[c for c in CHANGE_INSERT_COLUMNS if c != "Row_ID"])


def ledger_change_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all change batches, store what each inserted or altered, and return it."""
    out_dir = out_dir or new_run_dir(spark, "ledger_change_feed")
    replay_batches(spark, data_dir, f"{out_dir}/state", resume=False)
    return replace_table(change_feed(changed_rows(spark, f"{out_dir}/state")), f"{out_dir}/feed")


def csv_round_trip(table: DataFrame, path: str) -> DataFrame:
    """Replace ``path`` with ``table`` as CSV and load it with the table's own types.

    All values are quoted and line breaks within text are kept as they are;
    empty text comes back as NULL. Raises if a row is lost.
    """
    options = CSV_OPTIONS | {"lineSep": "\n"}
    written = count_written(table, path, "csv", options=options | {"quoteAll": "true",
                                                                   "maxRecordsPerFile": str(CSV_FILE_ROWS)})
    loaded = table.sparkSession.read.schema(table.schema).options(**options) \
        .options(multiLine=True, mode="FAILFAST").csv(path)
    found = loaded.count()
    if found != written:
        raise RuntimeError(f"{path} holds {found} of {written} rows")
    return loaded.select(*[F.nullif(F.col(name), F.lit("")).alias(name) if kind == "string" else F.col(name)
                           for name, kind in table.dtypes])


def ledger_csv_reload(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ledger written as CSV with a header and loaded from it."""
    return csv_round_trip(read_table(spark, data_dir, "ledger"), f"{out_dir or new_run_dir(spark, 'ledger_csv')}/csv")


def ledger_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that the raw ledger and the master after all change batches hold a different number of times."""
    master = replay_batches(spark, data_dir, new_run_dir(spark, "ledger_version_diff"), resume=False)
    return version_difference(read_table(spark, data_dir, "ledger"), master, "Row_ID")
