"""Table constraints checked as queries: NOT NULL, UNIQUE, CHECK, FOREIGN KEY, DEFAULT.

Plain Parquet tables enforce no constraints, so each rule is a predicate or a
join evaluated over the whole batch in one pass. CHECK follows SQL: a rule
whose result is NULL passes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.profile import duplicate_keys
from ordermill.operators.relational import same_text


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows that hold NULL in any of ``cols``."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.filter(cond)


def check_unique(batch: DataFrame, keys: Sequence[str], existing: DataFrame | None = None) -> DataFrame:
    """Rows of ``batch`` whose key repeats within the batch or already exists in ``existing``."""
    allkeys = batch.select(*keys)
    if existing is not None:
        allkeys = allkeys.unionByName(existing.select(*keys))
    repeated = duplicate_keys(allkeys, keys).select(*keys)
    return batch.join(repeated, list(keys), "left_semi")


def check_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows breaking any CHECK rule, with ``broken_rules``; NULL rule results pass."""
    flagged = df.withColumn("broken_rules", _broken(rules))
    return flagged.filter(F.size("broken_rules") > 0)


def check_foreign_key(child: DataFrame, parent: DataFrame, on: str, parent_col: str | None = None) -> DataFrame:
    """Child rows with a non-NULL key that matches no parent key."""
    keys = parent.select(F.col(parent_col or on).alias(on)).distinct()
    return child.filter(F.col(on).isNotNull()).join(keys, on, "left_anti")


def apply_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add absent columns with their DEFAULT value; explicit NULLs in present columns stay."""
    missing = {c: F.lit(v) for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def _broken(rules: Mapping[str, Column]) -> Column:
    none = F.array().cast("array<string>")
    if not rules:
        return none
    holds = {name: F.coalesce(cond, F.lit(True)) for name, cond in rules.items()}
    flags = [F.when(~held, F.lit(name)) for name, held in holds.items()]
    # Spark interprets functions over arrays row by row; rows that keep all rules are spared them.
    return F.when(reduce(and_, holds.values()), none) \
        .otherwise(F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull())))


@dataclass
class ForeignKey:
    """Child column ``column`` must name a key of ``parent`` (column ``parent_column``)."""

    column: str
    parent: DataFrame
    parent_column: str


@dataclass
class TableSpec:
    """Declared constraints of one table."""

    key: str
    not_null: Sequence[str] = ()
    checks: Mapping[str, Column] = field(default_factory=dict)
    foreign_keys: Sequence[ForeignKey] = ()


def flag_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``broken_rules`` (sorted names; empty when valid) and ``valid`` to every row.

    Rule names: ``not_null:<col>``, the CHECK names of ``spec.checks`` and
    ``foreign_key:<col>``. A foreign key fails when the child value is NULL-free
    and no parent row carries it.
    """
    rules: dict[str, Column] = {f"not_null:{c}": F.col(c).isNotNull() for c in spec.not_null}
    rules.update(spec.checks)
    out = df
    for i, fk in enumerate(spec.foreign_keys):
        marker = f"_fk{i}"
        parent_keys = (fk.parent.select(F.col(fk.parent_column).alias(f"_pk{i}")).distinct()
                       .withColumn(marker, F.lit(True)))
        child, parent = out[fk.column], parent_keys[f"_pk{i}"]
        text = dict(out.dtypes)[fk.column] == dict(parent_keys.dtypes)[f"_pk{i}"] == "string"
        out = out.join(parent_keys, same_text(child, parent) if text else child == parent, "left").drop(f"_pk{i}")
        rules[f"foreign_key:{fk.column}"] = F.col(fk.column).isNull() | F.col(marker).isNotNull()
    out = out.withColumn("broken_rules", _broken(rules))
    out = out.drop(*[f"_fk{i}" for i in range(len(spec.foreign_keys))])
    return out.withColumn("valid", F.size("broken_rules") == 0)


def validate(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (valid rows, rejected rows with ``broken_rules``)."""
    flagged = flag_violations(df, spec)
    valid = flagged.filter("valid").drop("broken_rules", "valid")
    rejected = flagged.filter(~F.col("valid")).drop("valid")
    return valid, rejected
