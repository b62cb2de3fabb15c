"""Sources and sinks: CSV and Parquet files, catalog tables, guarded copies.

Every sink writes with Spark's writers, so output is produced in parallel by
the tasks that compute it; nothing is gathered on the driver.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

log = logging.getLogger(__name__)

# CSV dialect used on both read and write: a header line, a doubled quote
# inside quoted text (so product names holding quotes and commas round-trip),
# and white space kept as it is. Text holding line breaks needs the
# ``multi_line`` read option, which reads each file in one task.
CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """CSV with a header and inferred column types (an extra pass over the data)."""
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
            .option("inferSchema", "true").csv(path))


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """CSV with a declared schema; fields that do not parse become NULL."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
            .option("mode", "PERMISSIVE").csv(path))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet scan; a declared schema skips footer inference."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def from_rows(spark: SparkSession, rows: Sequence, schema: T.StructType | str) -> DataFrame:
    """A small inline table, such as a lookup or a hand-written change batch."""
    return spark.createDataFrame(list(rows), schema=schema)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace ``path`` with ``df`` as CSV with a header.

    ``single_file`` funnels the last stage through one task; use it only for
    small report outputs.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def _rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows of each output partition into few, evenly sized files.

    The ``rebalance`` hint shuffles by the partition columns and lets adaptive
    execution split a large partition value (a peak month) over several tasks.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace ``path`` with ``df`` as Parquet, optionally partitioned by columns."""
    writer = _rebalanced(df, partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(df: DataFrame, target: str, fmt: str = "parquet") -> DataFrame:
    """Replace the data and schema of a table and return it read back.

    ``target`` is a path when it contains a slash, otherwise a catalog table
    name. The caller must not read from the same location it replaces.
    """
    spark = df.sparkSession
    if "/" in target:
        df.write.mode("overwrite").format(fmt).save(target)
        return spark.read.format(fmt).load(target)
    df.write.mode("overwrite").format(fmt).option("overwriteSchema", "true").saveAsTable(target)
    return spark.table(target)


def count_written(df: DataFrame, path: str, fmt: str = "parquet",
                  partition_by: Sequence[str] = (), options: Mapping[str, str] | None = None) -> int:
    """Write ``df`` to ``path`` (replacing it) and return the rows written.

    The count is taken with ``DataFrame.observe`` during the write itself, so
    the data is not scanned a second time.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    writer = _rebalanced(df.observe(obs, F.count(F.lit(1)).alias("rows")), partition_by) \
        .write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if options:
        writer = writer.options(**options)
    writer.save(path)
    return int(obs.get["rows"])


def validated_copy(spark: SparkSession, src: str, dst: str, fmt: str = "parquet") -> int:
    """Copy dataset ``src`` to ``dst`` only when the source exists.

    The existence check is the read itself: a missing path raises before any
    output is written. Returns the number of rows copied.
    """
    try:
        source = spark.read.format(fmt).load(src)
    except AnalysisException as exc:
        raise FileNotFoundError(f"source dataset {src} does not exist; nothing copied") from exc
    copied = count_written(source, dst, fmt)
    log.info("copied %d rows from %s to %s", copied, src, dst)
    return copied


def load_tables(frames: Mapping[str, DataFrame | None], order: Iterable[str], target_dir: str,
                fmt: str = "parquet", mode: str = "append") -> dict[str, int | None]:
    """Append tables to ``target_dir/<name>`` in the given order (parents first).

    ``mode="overwrite"`` replaces each table instead (a rerun of the same load).

    A missing input (``None`` or absent) is reported and skipped. Returns the
    rows loaded per table, ``None`` for skipped ones.
    """
    loaded: dict[str, int | None] = {}
    for name in order:
        frame = frames.get(name)
        if frame is None:
            log.warning("input table %s is missing; skipped", name)
            loaded[name] = None
            continue
        obs = Observation(f"load_{name}")
        (frame.observe(obs, F.count(F.lit(1)).alias("rows"))
         .write.mode(mode).format(fmt).save(f"{target_dir}/{name}"))
        loaded[name] = int(obs.get["rows"])
        log.info("loaded %s rows into %s", loaded[name], name)
    return loaded


def run_reports(spark: SparkSession, tables: Mapping[str, DataFrame],
                named_sql: Mapping[str, str], args: Mapping[str, object] | None = None) -> dict[str, DataFrame]:
    """Register ``tables`` as temporary views and run each named SQL report.

    Reports are lazy DataFrames; the caller decides where each one goes.
    """
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
    return {name: spark.sql(text, args=dict(args or {})) for name, text in named_sql.items()}
