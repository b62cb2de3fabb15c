"""Ranking over a whole table without funnelling it through one task.

A window with no ``partitionBy`` sorts every row in a single task. Here the
sort value is first cut into ranges at approximate quantiles (one mergeable
sketch pass); every row's range is a function of its value alone, so tied
rows always share a range. Each range is ranked by an ordinary partitioned
window, and per-range counts and sums -- a table with one row per range --
give the offsets that turn local positions into global ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK_COLUMNS = ("_row_num", "_rank", "_dense_rank", "_cum_value", "_n_total", "_value_total")


def _range_bounds(df: DataFrame, value: str, ranges: int | None, rows_per_range: int,
                  group: str | None = None) -> dict:
    """Ascending cut points splitting ``value`` into ranges of similar row counts, per group.

    The number of ranges follows the largest group's row count. The cut points
    come from a mergeable quantile sketch whose precision grows with their
    number; only they (one number per range) reach the driver.
    """
    v = F.col(value).cast("double")
    grouped = df.groupBy(*([group] if group else []))
    if not ranges:
        largest = grouped.agg(F.count(v).alias("n")).agg(F.max("n")).first()[0] or 0
        ranges = -(-largest // rows_per_range)
    if ranges <= 1:
        return {}
    probs = [i / ranges for i in range(1, ranges)]
    rows = grouped.agg(F.percentile_approx(v, probs, max(10_000, 10 * ranges)).alias("q")).collect()
    return {(r[group] if group else None): sorted(set(r["q"] or [])) for r in rows}


def _range_of(v: Column, cuts: list[float], descending: bool) -> Column:
    """Number of the range that ``v`` falls in, found in two steps: its block of cuts, then its place there."""
    if not cuts:
        return F.lit(0)
    v = v.cast("double")
    block = math.isqrt(len(cuts) - 1) + 1

    def below(cut: Column) -> Column:
        return F.size(F.filter(cut, lambda b: b < v))

    every = F.array(*[F.lit(b) for b in cuts])
    skipped = below(F.array(*[F.lit(b) for b in cuts[block - 1::block]])) * block
    place = skipped + below(F.slice(every, skipped + 1, F.lit(block)))
    return F.lit(len(cuts)) - place if descending else place


def global_rank(df: DataFrame, value: str, ties: Sequence[Column] = (), descending: bool = True,
                ranges: int | None = None, rows_per_range: int = 2_000_000,
                group: str | None = None, summed: str | None = None) -> DataFrame:
    """Add global ranking columns for ordering by ``value`` (NULLs last), then ``ties``.

    Added columns:

    * ``_row_num``    1..n in that order (``ties`` must make it total);
    * ``_rank``       1 + rows with a strictly better value (ties share, gaps follow);
    * ``_dense_rank`` 1 + distinct strictly better values;
    * ``_cum_value``  sum of ``value`` over rows whose value is better or equal
      (the SQL default RANGE frame: tied rows share the total);
    * ``_n_total`` and ``_value_total`` over the whole input.

    ``summed`` names another column for the two sums to add up.

    With ``group`` (a non-NULL column with few distinct values) every column
    is computed within each group instead, in the same single pass.
    ``ranges`` fixes the number of value ranges; by default there is one per
    ``rows_per_range`` rows. Where the session has a checkpoint folder, the
    input is first written there, so the passes over it do not compute it anew.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        df = df.checkpoint(eager=True)
    v, added = F.col(value), F.col(summed or value)
    bounds = _range_bounds(df, value, ranges, rows_per_range, group)
    if group:
        in_range = F.lit(0)
        for g, cuts in bounds.items():
            in_range = F.when(F.col(group) == F.lit(g), _range_of(v, cuts, descending)).otherwise(in_range)
    else:
        in_range = _range_of(v, bounds.get(None, []), descending)
    last = max(map(len, bounds.values()), default=0) + 1
    # NULL values sort last: a range index above every value range.
    keyed = df.withColumn("_range", F.when(v.isNull(), F.lit(last)).otherwise(in_range))
    gcols = [group] if group else []

    per_range = keyed.groupBy(*gcols, "_range").agg(F.count(F.lit(1)).alias("_c"), F.sum(added).alias("_s"),
                                                    F.count_distinct(v).alias("_d"))
    before = Window.partitionBy(*gcols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*gcols).orderBy("_range") \
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = per_range.select(
        *gcols, "_range",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_c_before"),
        F.sum("_s").over(before).alias("_s_before"),
        F.coalesce(F.sum("_d").over(before), F.lit(0)).alias("_d_before"),
        F.sum("_c").over(everything).alias("_n_total"),
        F.sum("_s").over(everything).alias("_value_total"))

    order_value = v.desc_nulls_last() if descending else v.asc_nulls_last()
    by_value = Window.partitionBy(*gcols, "_range").orderBy(order_value)
    by_position = Window.partitionBy(*gcols, "_range").orderBy(order_value, *ties)
    local = keyed.select(
        "*",
        F.row_number().over(by_position).alias("_local_row"),
        F.rank().over(by_value).alias("_local_rank"),
        F.dense_rank().over(by_value).alias("_local_dense"),
        F.sum(added).over(by_value).alias("_local_cum"))
    # ``offsets`` has one row per (group and) value range, a few thousand at most.
    joined = local.join(F.broadcast(offsets), [*gcols, "_range"])
    prior_sum = F.coalesce(F.col("_s_before"), F.lit(0))
    return (joined.select(
        *df.columns,
        (F.col("_c_before") + F.col("_local_row")).cast("bigint").alias("_row_num"),
        (F.col("_c_before") + F.col("_local_rank")).cast("bigint").alias("_rank"),
        (F.col("_d_before") + F.col("_local_dense")).cast("bigint").alias("_dense_rank"),
        F.when(F.col("_s_before").isNull() & F.col("_local_cum").isNull(), F.lit(None))
        .otherwise(prior_sum + F.coalesce(F.col("_local_cum"), F.lit(0))).alias("_cum_value"),
        F.col("_n_total").cast("bigint").alias("_n_total"),
        F.col("_value_total").alias("_value_total")))


def ntile_from_row_number(row_num: Column, n: Column, tiles: int) -> Column:
    """Tile 1..``tiles`` of row ``row_num`` among ``n`` rows, as SQL ``NTILE``.

    The first ``n % tiles`` tiles get one row more than the others.
    """
    q = F.floor(n / tiles)
    rem = n - q * tiles
    big = rem * (q + 1)
    return F.when(row_num <= big, F.floor((row_num - 1) / (q + 1)) + 1) \
        .otherwise(rem + F.floor((row_num - big - 1) / q) + 1).cast("int")


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a distributed partial top-k)."""
    return df.orderBy(*order).limit(k)


def rank_at_most(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose RANK by ``value`` descending is at most ``k``; ties at the cut all stay.

    The k-th largest value is found with a distributed top-k; every row at or
    above it qualifies. At most ``k`` distinct values qualify, so ranking those
    values is a bounded computation that is broadcast back.
    """
    v = F.col(value)
    present = df.filter(v.isNotNull())
    cut = present.select(value).orderBy(v.desc()).limit(k).agg(F.min(value).alias("cut")).scalar()
    kept = present.filter(v >= cut)
    # At most k distinct values are at or above the k-th largest one.
    values = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy(v.desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = values.select(value, (F.coalesce(F.sum("_c").over(w), F.lit(0)) + 1).cast("int").alias(rank_col))
    return kept.join(F.broadcast(ranks), value)


def rank_within(df: DataFrame, value: Column, rank_col: str = "rank") -> DataFrame:
    """RANK over a small, already bounded frame (a top-k list)."""
    return df.withColumn(rank_col, F.rank().over(Window.orderBy(value)).cast("int"))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """The row with the largest ``order_col`` per key (``order_col`` unique within a key).

    A numeric ``max`` per key (map-side partial) and a semi join on
    (key, order) pick the rows; exact copies of the winning row are then
    reduced to one.
    """
    from ordermill.operators.clean import _extreme_per_key
    return _extreme_per_key(df, list(keys), order_col, F.max, {}).select(*keys, order_col,
                                                                        *[c for c in df.columns
                                                                          if c not in keys and c != order_col]) \
        .dropDuplicates(list(keys))
