"""What came before a row on its key's timeline: the last event, the number of recent ones, the start of the visit.

One key can hold a large share of all rows. Its timeline is therefore cut into
slices that are handled by different tasks, and each slice hands on a single
row to the later ones. Times are whole numbers, such as microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE, HOUR, DAY = 60 * SECOND, 3600 * SECOND, 86_400 * SECOND


def _slice(at: str | Column, length: int) -> Column:
    """The first moment of the slice that ``at`` lies in."""
    at = F.col(at) if isinstance(at, str) else at
    return at - F.pmod(at, F.lit(length))


def last_before(rows: DataFrame, events: DataFrame, keys: Sequence[str], at: str, name: str,
                length: int = DAY) -> DataFrame:
    """Add ``name``: the latest of ``events`` with the row's ``keys`` and an earlier ``at``, or NULL.

    ``name`` is a struct of the events' other columns, ``at`` first; of events at
    the same time the one with the largest columns counts. ``events`` at the
    row's own time are not earlier. Rows with a NULL key or time find nothing.
    """
    what = F.struct(at, *(c for c in events.columns if c not in (*keys, at)))
    asked = rows.select(*keys, F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))
    told = events.select(*keys, F.col(at).alias("_at"), what.alias("_event")).dropna(subset=[*keys, "_at"])
    both = asked.unionByName(told, allowMissingColumns=True).withColumn("_slice", _slice("_at", length))
    slices = both.groupBy(*keys, "_slice").agg(F.max("_event").alias("_event"),
                                               F.max(F.col("_row").isNotNull()).alias("_asked"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = slices.withColumn("_event", F.last("_event", ignorenulls=True).over(earlier)) \
        .filter(F.col("_asked") & F.col("_event").isNotNull()) \
        .select(*keys, (F.col("_slice") - 1).alias("_at"), "_event", "_slice")
    # At the same time, rows come before events and so do not see them.
    so_far = Window.partitionBy(*keys, "_slice").orderBy("_at", F.col("_event").isNotNull(), "_event") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return both.unionByName(handed_on, allowMissingColumns=True) \
        .withColumn(name, F.last("_event", ignorenulls=True).over(so_far)) \
        .filter(F.col("_row").isNotNull()).select("_row.*", name)


def count_before(rows: DataFrame, keys: Sequence[str], at: str, span: int, name: str, length: int = HOUR) -> DataFrame:
    """Add ``name``: how many rows with the same ``keys`` have an ``at`` earlier by 1 to ``span``.

    ``rows`` must be distinct and have no NULL in ``keys`` and ``at``. The number
    is the difference of two running counts, so a crowded hour costs no more per
    row than a quiet one.
    """
    row = F.struct(*rows.columns)
    marks = F.array(F.struct(F.col(at).alias("_at"), F.lit(1).alias("_here"), F.lit(1).alias("_sign")),
                    F.struct((F.col(at) - span).alias("_at"), F.lit(0).alias("_here"), F.lit(-1).alias("_sign")))
    marked = rows.select(*keys, row.alias("_row"), F.inline(marks)).withColumn("_slice", _slice("_at", length))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = marked.groupBy(*keys, "_slice").agg(F.sum("_here").alias("_here")) \
        .select(*keys, "_slice", (F.col("_slice") - 1).alias("_at"), F.sum("_here").over(earlier).alias("_here"))
    before = Window.partitionBy(*keys, "_slice").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    counted = marked.withColumn("_here", F.col("_here").cast("long")).unionByName(handed_on, allowMissingColumns=True) \
        .withColumn("_before", F.coalesce(F.sum("_here").over(before), F.lit(0))).filter(F.col("_row").isNotNull())
    return counted.groupBy("_row").agg(F.sum(F.col("_sign") * F.col("_before")).alias(name)).select("_row.*", name)


def visit_starts(rows: DataFrame, keys: Sequence[str], at: str, gap: int, name: str, length: int = DAY) -> DataFrame:
    """Add ``name``: the time at which the row's visit began.

    A visit is a longest run of rows with the same ``keys`` in which each comes
    at most ``gap`` after the one before. No NULL may stand in ``keys`` or ``at``.
    """
    sliced = rows.withColumn("_slice", _slice(at, length))
    by_time = Window.partitionBy(*keys, "_slice").orderBy(at)
    apart = F.col(at) - F.lag(at).over(by_time)
    begun = sliced.withColumn("_start", F.when(apart.isNull() | (apart > gap), F.col(at))) \
        .withColumn("_start", F.last("_start", ignorenulls=True).over(by_time))
    # A slice's first visit may have begun in an earlier one; only that visit's start must be handed on.
    slices = begun.groupBy(*keys, "_slice").agg(F.min(at).alias("_first"), F.max(at).alias("_last"),
                                                F.max("_start").alias("_latest"))
    by_slice = Window.partitionBy(*keys).orderBy("_slice")
    goes_on = F.coalesce(F.col("_first") - F.lag("_last").over(by_slice) <= gap, F.lit(False))
    own = F.when(~F.col("_goes_on") | (F.col("_latest") > F.col("_first")), F.col("_latest"))
    carried = slices.withColumn("_goes_on", goes_on) \
        .withColumn("_carried", F.last(own, ignorenulls=True).over(by_slice.rowsBetween(Window.unboundedPreceding, -1))) \
        .filter("_goes_on").select(*keys, "_slice", F.col("_first").alias("_start"), "_carried")
    return begun.join(carried, [*keys, "_slice", "_start"], "left") \
        .select(*rows.columns, F.coalesce("_carried", "_start").alias(name))
