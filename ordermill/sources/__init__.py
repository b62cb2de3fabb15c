"""Reading and writing tables."""

from ordermill.sources.files import (CSV_OPTIONS, count_written, from_rows, load_tables,
                                     read_csv_inferred, read_csv_typed, read_parquet,
                                     replace_table, run_reports, validated_copy, write_csv,
                                     write_parquet)
from ordermill.sources.tables import RAW_SCHEMAS, read_table, table_path

__all__ = ["CSV_OPTIONS", "RAW_SCHEMAS", "count_written", "from_rows", "load_tables",
           "read_csv_inferred", "read_csv_typed", "read_parquet", "read_table", "replace_table",
           "run_reports", "table_path", "validated_copy", "write_csv", "write_parquet"]
