"""Cleaning operators: missing values, blanks, repeated rows and repeated keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions import blank_to_null as _blank_to_null


def drop_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows holding NULL in any of ``cols``."""
    return df.na.drop(how="any", subset=list(cols))


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Per-column replacement of NULL, e.g. ``{"price": 0.0, "email": "unknown@example.com"}``."""
    return df.fillna(dict(values))


def fill_by_type(df: DataFrame, string: str | None = None, number: float | None = None) -> DataFrame:
    """Fill NULL in every text column with ``string`` and/or every numeric column with ``number``."""
    out = df
    if string is not None:
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if text_cols:
            out = out.fillna(string, subset=text_cols)
    if number is not None:
        num_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
        if num_cols:
            out = out.fillna(number, subset=num_cols)
    return out


def blank_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Empty or all-space text in ``cols`` becomes NULL; other text stays untrimmed."""
    return df.withColumns({c: _blank_to_null(c) for c in cols})


def require_present(df: DataFrame, non_empty: Sequence[str], non_null: Sequence[str] = ()) -> DataFrame:
    """Keep rows whose ``non_empty`` columns are neither NULL nor ``''`` (a lone space passes)."""
    cond = F.lit(True)
    for c in non_empty:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != "")
    for c in non_null:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Whole-row or projected DISTINCT (a hash aggregate with map-side combine)."""
    return (df if cols is None else df.select(*cols)).distinct()


def first_per_key(df: DataFrame, key: str, order_col: str, key_expr=None) -> DataFrame:
    """One row per key: the row with the smallest ``order_col`` (first one read wins).

    ``key_expr`` (default: the column itself) is the grouping value and replaces
    ``key`` in the output; NULL keys form one group. ``order_col`` must be
    unique. The smallest ``order_col`` per key is found with a numeric hash
    aggregate (partial on the map side), and the winning rows are picked by a
    semi join on (key, order) -- a key repeated in a third of all rows is
    spread over partitions by its order values rather than sent to one task,
    and only the columns later steps use are read.
    """
    return _extreme_per_key(df, [key], order_col, F.min, {key: key_expr} if key_expr is not None else {})


def _extreme_per_key(df: DataFrame, keys, order_col: str, pick, key_exprs: dict) -> DataFrame:
    tmp = {k: f"_key_{i}" for i, k in enumerate(keys)}
    keyed = df.withColumns({tmp[k]: (key_exprs.get(k) if key_exprs.get(k) is not None else F.col(k))
                            for k in keys})
    best = keyed.groupBy(*tmp.values()).agg(pick(order_col).alias("_best"))
    cond = keyed[order_col] == best["_best"]
    for t in tmp.values():
        cond = cond & keyed[t].eqNullSafe(best[t])
    kept = keyed.join(best, cond, "left_semi")
    return kept.withColumns({k: F.col(tmp[k]) for k in keys}).drop(*tmp.values())


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: str | None = None) -> DataFrame:
    """One row per key: the first by ``order_by`` when given, otherwise any row.

    Without an order the surviving row is whichever Spark keeps, as with
    ``dropDuplicates``; callers that need a fixed survivor pass ``order_by``.
    """
    if order_by is None:
        return df.dropDuplicates(list(keys))
    return _extreme_per_key(df, list(keys), order_by, F.min, {}).select(*df.columns)
