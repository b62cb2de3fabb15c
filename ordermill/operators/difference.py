"""Differences between two versions of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys in one range.
RANGE = 4096


def _checksum(columns: list[str]) -> Column:
    """A number of rows and the sums of both halves of their hashes."""
    value = F.xxhash64(*columns)
    return F.struct(F.count("*"), F.sum(value.bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftrightunsigned(value, 32)))


def version_difference(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows that two versions hold a different number of times, with ``rows_before`` and ``rows_after``.

    Both need the same columns, and ``key`` a whole number. NULL equals NULL and
    NaN equals NaN. Ranges of keys whose checksums agree in both versions are
    left out before rows are compared.
    """
    columns = before.columns
    after = after.select(*columns)
    part = F.floor(F.col(key) / RANGE).alias("part")
    sums = [version.groupBy(part).agg(_checksum(columns).alias(name)) for version, name in ((before, "old"), (after, "new"))]
    differ = sums[0].alias("a").join(sums[1].alias("b"), F.col("a.part").eqNullSafe(F.col("b.part")), "full") \
        .filter(~F.col("old").eqNullSafe(F.col("new"))).select(F.coalesce("a.part", "b.part").alias("part"))
    both = before.withColumns({"rows_before": F.lit(1), "rows_after": F.lit(0)}) \
        .unionByName(after.withColumns({"rows_before": F.lit(0), "rows_after": F.lit(1)}))
    return both.join(differ, F.floor(F.col(key) / RANGE).eqNullSafe(F.col("part")), "left_semi") \
        .groupBy(*columns).agg(F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after")) \
        .filter("rows_before <> rows_after")
