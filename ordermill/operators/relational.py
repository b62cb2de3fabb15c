"""Projections, filters, joins and set operations.

Filters are plain predicates so Catalyst pushes them into the Parquet scan;
date ranges are written as ranges (not ``year(c) = n``) for the same reason.
Joins leave the strategy to Spark: adaptive execution turns a join into a
broadcast at run time when one side's measured size is under
``spark.sql.adaptive.autoBroadcastJoinThreshold`` and otherwise keeps the
sort-merge join. ``broadcast_if_small`` is the explicit, size-checked variant.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_between(df: DataFrame, col: str, lo, hi, **equals) -> DataFrame:
    """Inclusive range on ``col`` plus exact-equality segment filters; NULL fails."""
    out = df.filter(F.col(col).between(lo, hi))
    for c, v in equals.items():
        out = out.filter(F.col(c) == F.lit(v))
    return out


def period_condition(col: str | Column, start: dt.date | str, end: dt.date | str,
                     inclusive: bool = True) -> Column:
    """``start <= col`` and ``col`` before the end; a closed range keeps the whole last day."""
    c = F.col(col) if isinstance(col, str) else col
    start_ts = F.to_timestamp(F.lit(str(start)))
    end_day = F.to_date(F.lit(str(end)))
    upper = F.date_add(end_day, 1) if inclusive else end_day
    return (c >= start_ts) & (c < F.to_timestamp(upper))


def same_text(a: Column, b: Column) -> Column:
    """``a = b`` as a join condition for large text ids.

    Ids often begin alike, and then Spark must compare them byte by byte to
    sort both sides. With their hashes as the first key it hardly ever does.
    """
    return (F.xxhash64(a) == F.xxhash64(b)) & (a == b)


def rename_columns(df: DataFrame, mapping: Mapping[str, str], drop: Sequence[str] = ()) -> DataFrame:
    """Rename columns and drop others."""
    return df.withColumnsRenamed(dict(mapping)).drop(*drop)


def sanitize_names(df: DataFrame) -> DataFrame:
    """Spaces, hyphens and slashes in column names become underscores; collisions raise."""
    names = [re.sub(r"[ \-/]", "_", c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"sanitised column names collide: {names}")
    return df.toDF(*names)


def derive(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add computed columns (``withColumns``)."""
    return df.withColumns(exprs)


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is
    returned unmarked and Spark plans a shuffle join instead.
    """
    fits = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if fits else df


def above_average_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is strictly above the mean over all rows.

    Tested exactly as ``col * n > total``; ``n`` and ``total`` come from one
    aggregate evaluated once as an uncorrelated scalar subquery.
    """
    stats = df.agg(F.count(F.col(col)).alias("n"), F.sum(F.col(col)).alias("total"))
    return df.filter(F.col(col) * stats.select("n").scalar() > stats.select("total").scalar())
