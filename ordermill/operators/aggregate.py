"""Grouped and global aggregates, sorts and top-k lists.

Every aggregate here is a hash or sort aggregate with a partial (map-side)
phase, so a group holding a third of all rows is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def global_stats(df: DataFrame, col: str, where: Column | None = None) -> DataFrame:
    """One row: count, sum, mean, min and max of ``col`` (optionally over rows meeting ``where``)."""
    rows = df if where is None else df.filter(where)
    v = F.col(col)
    return rows.agg(F.count(v).alias("count"), F.sum(v).alias("sum"), F.avg(v).alias("mean"),
                    F.min(v).alias("min"), F.max(v).alias("max"))


def group_totals(df: DataFrame, keys: Sequence[str], col: str, count_col: str = "count",
                 total_col: str = "total") -> DataFrame:
    """Row count and sum of ``col`` per group, largest total first."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col), F.sum(col).alias(total_col))
            .orderBy(F.desc(total_col)))


def groups_having(df: DataFrame, keys: Sequence[str], measure: Column, above, name: str = "measure") -> DataFrame:
    """Groups whose unrounded ``measure`` is strictly above ``above`` (SQL ``HAVING``)."""
    return df.groupBy(*keys).agg(measure.alias(name)).filter(F.col(name) > above)


def status_pivot(df: DataFrame, col: str, value: str, yes: str, no: str) -> DataFrame:
    """One row: rows whose ``col`` equals ``value`` and all other rows (NULL included)."""
    hit = F.coalesce(F.col(col) == value, F.lit(False))
    return df.agg(F.count_if(hit).cast("bigint").alias(yes), F.count_if(~hit).cast("bigint").alias(no))


def preview(df: DataFrame, n: int, order_by: Sequence[Column], last: bool = False) -> DataFrame:
    """First ``n`` rows in ``order_by``, or the last ``n`` (shown in the same order)."""
    if not last:
        return df.orderBy(*order_by).limit(n)
    flipped = [c.desc() if not str(c).endswith("DESC NULLS LAST") else c.asc() for c in order_by]
    return df.orderBy(*flipped).limit(n).orderBy(*order_by)


def top_groups(df: DataFrame, keys: Sequence[str], col: str, k: int = 5, total_col: str = "total") -> DataFrame:
    """The ``k`` groups with the largest sum of ``col``, ties broken by the keys ascending."""
    totals = df.groupBy(*keys).agg(F.sum(col).alias(total_col))
    return totals.orderBy(F.desc(total_col), *[F.asc(k_) for k_ in keys]).limit(k)
