"""Order de-duplication as a restartable Structured Streaming job.

Orders arrive in ``file_row`` order. Each micro-batch is reduced to the first
row (smallest ``file_row``) of each trimmed order id with a map-side partial
aggregate, then anti-joined against the ids already in the output table, and
the new orders are appended. The output table is partitioned by micro-batch
id and a replayed micro-batch (after a failure or restart) replaces its own
folder and ignores its own earlier output, so every id is written exactly
once. The checkpoint records which input files each micro-batch read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.plans.order_cleaning import ORDER_COLUMNS, clean_orders_frame
from ordermill.sources import RAW_SCHEMAS

BATCH_COLUMN = "_batch"


def _emitted_ids(spark: SparkSession, table: str, before: int) -> DataFrame | None:
    if before == 0:
        return None
    try:
        stored = spark.read.parquet(table)
    except AnalysisException:
        return None
    return stored.filter(F.col(BATCH_COLUMN) < before).select("order_id")


def append_new_orders(batch: DataFrame, batch_id: int, table: str) -> None:
    """Append the first row of every order id of ``batch`` not yet in ``table``."""
    first = clean_orders_frame(batch)
    seen = _emitted_ids(batch.sparkSession, table, batch_id)
    new = first if seen is None else first.join(seen, "order_id", "left_anti")
    new.select(*ORDER_COLUMNS).write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id}")


def run_order_dedupe(spark: SparkSession, source: str, out_dir: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every order-header file available under ``source`` and return the table so far.

    ``out_dir/orders`` is the output table and ``out_dir/_checkpoint`` the
    stream progress; running again with the same ``out_dir`` resumes.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["order_headers"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = f"{out_dir}/orders"
    query = (reader.parquet(source).writeStream
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .foreachBatch(lambda df, batch_id: append_new_orders(df, batch_id, table))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    try:
        return spark.read.parquet(table).select(*ORDER_COLUMNS)
    except AnalysisException:
        return clean_orders_frame(spark.createDataFrame([], RAW_SCHEMAS["order_headers"]))
