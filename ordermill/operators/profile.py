"""Profiling operators: shape, missing values, repeated keys, frequencies, quantiles.

Each profile is one aggregate pass (or one grouped pass) over the input; the
per-column results are reshaped with ``unpivot``/``stack`` on the aggregated
single row, never by collecting data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_text(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.VarcharType, T.CharType))


def describe_table(df: DataFrame) -> DataFrame:
    """One row per column: type name, declared nullability, longest text and non-NULL count.

    Columns: column_name, data_type, nullable, max_length (NULL for non-text),
    non_null_count, total_rows.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count(F.col(f"`{f.name}`")).alias(f"nn_{i}"))
        if _is_text(f.dataType):
            aggs.append(F.max(F.char_length(F.col(f"`{f.name}`"))).alias(f"ml_{i}"))
    row = df.agg(*aggs)
    entries = []
    for i, f in enumerate(fields):
        max_len = F.col(f"ml_{i}") if _is_text(f.dataType) else F.lit(None).cast("int")
        entries.append(F.struct(F.lit(f.name).alias("column_name"),
                                F.lit(f.dataType.simpleString()).alias("data_type"),
                                F.lit(f.nullable).alias("nullable"),
                                max_len.cast("int").alias("max_length"),
                                F.col(f"nn_{i}").cast("bigint").alias("non_null_count"),
                                F.col("_rows").cast("bigint").alias("total_rows")))
    return row.select(F.inline(F.array(*entries)))


# Quartiles reported by ``summary_stats``.
QUARTILES = (0.25, 0.5, 0.75)


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs=QUARTILES) -> DataFrame:
    """Exact quantiles of each of ``cols``, interpolating linearly between the two nearest ranks.

    The value at position ``q * (n - 1)`` (0-based) of a column's sorted
    non-NULL values. Equal values are first counted together, so a value that
    fills much of a column is one row from then on; the running counts over
    the distinct values, built by value ranges in parallel, tell which value
    stands at a position. Returns ``column_name`` and one column ``q<i>`` per
    probability.
    """
    from ordermill.operators.ranking import global_rank

    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("_v")) for c in cols])).alias("_e")) \
        .select("_e.*").filter(F.col("_v").isNotNull())
    counted = stacked.groupBy("column_name", "_v").agg(F.count(F.lit(1)).alias("_n"))
    ranked = global_rank(counted, "_v", descending=False, group="column_name", summed="_n")

    def stands_at(position):
        return (position >= F.col("_cum_value") - F.col("_n")) & (position < F.col("_cum_value"))

    wanted = F.lit(False)
    picks = []
    for i, q in enumerate(probs):
        exact_pos = (F.col("_value_total") - 1) * F.lit(q)
        lo, hi = F.floor(exact_pos), F.ceil(exact_pos)
        wanted = wanted | stands_at(lo) | stands_at(hi)
        picks += [F.max(F.when(stands_at(lo), F.col("_v"))).alias(f"_lo{i}"),
                  F.max(F.when(stands_at(hi), F.col("_v"))).alias(f"_hi{i}"),
                  F.max(exact_pos - lo).alias(f"_f{i}")]
    near = ranked.filter(wanted).groupBy("column_name").agg(*picks)
    return near.select("column_name", *[(F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_f{i}"))
                                        .alias(f"q{i}") for i in range(len(probs))])


def summary_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per numeric column.

    Moments and extremes come from one aggregate pass; quartiles are exact
    (``exact_quantiles``), computed without gathering a column's values in
    one task. Both results have one row per column and are joined by name.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"),
                 F.stddev_samp(v).alias(f"std{i}"), F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}")]
    moments = df.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("count"),
                 F.col(f"mean{i}").alias("mean"), F.col(f"std{i}").alias("std"), F.col(f"min{i}").alias("min"),
                 F.col(f"max{i}").alias("max")) for i, c in enumerate(cols)])))
    quartiles = exact_quantiles(df, cols)
    # Both sides hold one row per column name.
    return (moments.join(F.broadcast(quartiles), "column_name", "left")
            .select("column_name", "count", "mean", "std", "min", F.col("q0").alias("p25"),
                    F.col("q1").alias("p50"), F.col("q2").alias("p75"), "max"))


def null_counts(df: DataFrame) -> DataFrame:
    """NULL count per column (NaN counts as missing for floating columns)."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f.name))
    row = df.agg(*aggs)
    return row.unpivot([], [f"`{f.name}`" for f in df.schema.fields], "column_name", "null_count")


def missing_audit(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: total rows, NULL count and NULL-or-empty count (spaces are not empty)."""
    fields = [f for f in df.schema.fields if cols is None or f.name in cols]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        empty = (c.isNull() | (c == "")) if _is_text(f.dataType) else c.isNull()
        aggs.append(F.count_if(empty).alias(f"e{i}"))
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.col("_rows").cast("bigint").alias("total_rows"),
                        F.col(f"n{i}").cast("bigint").alias("null_count"),
                        F.col(f"e{i}").cast("bigint").alias("null_or_empty_count"))
               for i, f in enumerate(fields)]
    return row.select(F.inline(F.array(*entries)))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "count") -> DataFrame:
    """Key values seen in more than one row, with their row counts (NULL keys ignored)."""
    present = df
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    return (present.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .filter(F.col(count_col) > 1))


def duplicate_summary(df: DataFrame, key_expr=None) -> DataFrame:
    """Rows before, after and removed by de-duplication (whole rows, or distinct ``key_expr``)."""
    if key_expr is None:
        per = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    else:
        per = df.groupBy(key_expr.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return per.agg(F.sum("_n").cast("bigint").alias("rows_before"),
                   F.count(F.lit(1)).cast("bigint").alias("rows_after")) \
        .withColumn("removed", F.col("rows_before") - F.col("rows_after"))


def value_counts(df: DataFrame, col: str, count_col: str = "count") -> DataFrame:
    """Frequency of each value of ``col`` (NULL is one group), largest first."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col)).orderBy(F.desc(count_col))


def stage_counts(frames: Mapping[str, DataFrame], stage_col: str = "stage",
                 rows_col: str = "rows") -> DataFrame:
    """Row count of each named stage, one row per stage, in the given order."""
    parts = [f.agg(F.count(F.lit(1)).cast("bigint").alias(rows_col))
             .select(F.lit(name).alias(stage_col), F.lit(i).alias("_pos"), rows_col)
             for i, (name, f) in enumerate(frames.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_pos").drop("_pos")
