"""Joins of time spans that overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bins of the first level are so many seconds wide, those of each next one wider by this factor.
NARROWEST, FACTOR = 16 * 60, 8


def overlapping_pairs(spans: DataFrame, key: str, name: str, start: str = "start", end: str = "end",
                      unit: int = 1) -> DataFrame:
    """Pairs of different ``name`` whose spans with the same ``key`` share some time, and the longest time shared.

    ``start`` and ``end`` are whole numbers, ``unit`` of them a second. Two spans that overlap do so where
    the later one starts. Each span is therefore filed under the one or two time
    bins that it touches on the level whose bins are at least as long as it is,
    and looked up from the start of others. However long spans are, none is
    filed more than twice.

    Returns ``key``, both names, the smaller one first, as ``name`` with ``_a``
    and ``_b`` behind it, and ``shared``. Spans that only touch, empty ones and
    those with a NULL are in no pair.
    """
    known = spans.select(key, F.col(name).alias("_name"), F.col(start).alias("_start"), F.col(end).alias("_end")) \
        .dropna().filter("_end > _start").distinct()
    narrowest = NARROWEST * unit
    length = (F.col("_end") - F.col("_start")) / narrowest
    levelled = known.withColumn("_level", F.ceil(F.greatest(F.log(float(FACTOR), length), F.lit(0.0))))
    width = F.pow(F.lit(float(FACTOR)), F.col("_level")) * narrowest
    filed = levelled.withColumn("_bin", F.explode(F.sequence(F.floor(F.col("_start") / width), F.floor(F.col("_end") / width))))
    levels = levelled.select(key, "_level").distinct()
    asked = known.select(key, F.col("_name").alias("_later"), F.col("_start").alias("_from"), F.col("_end").alias("_to")) \
        .join(levels, key).withColumn("_bin", F.floor(F.col("_from") / width))
    met = filed.join(asked, [key, "_level", "_bin"]) \
        .filter((F.col("_from") >= F.col("_start")) & (F.col("_from") < F.col("_end")) & (F.col("_later") != F.col("_name")))
    return met.groupBy(key, F.least("_name", "_later").alias(f"{name}_a"), F.greatest("_name", "_later").alias(f"{name}_b")) \
        .agg(F.max(F.least("_end", "_to") - F.col("_from")).alias("shared"))
