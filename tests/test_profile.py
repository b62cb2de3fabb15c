"""Profiles on rows built here: quartiles against a brute-force computation, shapes and counts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ordermill.operators.profile import (describe_table, duplicate_keys, duplicate_summary, exact_quantiles,
                                         missing_audit, null_counts, stage_counts, summary_stats)


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(11)
    for n in (1, 2, 5, 40, 333):
        values = [float(rnd.choice([1, 2, 2, 7, 7, 7, -3]) * rnd.random()) for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
        got = exact_quantiles(df, ["x"]).first()
        expected = np.percentile(values, [25, 50, 75], method="linear")
        assert np.allclose([got.q0, got.q1, got.q2], expected, rtol=1e-12, atol=1e-12), n


def test_quantiles_of_a_column_with_one_very_common_value(spark):
    values = [0.0] * 500 + [float(i) for i in range(1, 501)]
    df = spark.createDataFrame([(v, -v) for v in values], "x double, y double")
    got = {r.column_name: [r.q0, r.q1, r.q2] for r in exact_quantiles(df, ["x", "y"]).collect()}
    assert got == {"x": [0.0, 0.5, 250.25], "y": [-250.25, -0.5, 0.0]}


def test_summary_stats_row(spark):
    df = spark.createDataFrame([(1, 2.0), (3, None), (5, 4.0), (None, 6.0)], "a int, b double")
    rows = {r.column_name: r for r in summary_stats(df, ["a", "b"]).collect()}
    assert (rows["a"]["count"], rows["a"].mean, rows["a"].min, rows["a"].p50, rows["a"].max) == (3, 3.0, 1.0, 3.0, 5.0)
    assert rows["b"].p25 == 3.0 and rows["b"].p75 == 5.0 and abs(rows["b"].std - 2.0) < 1e-12
    one = {r.column_name: r for r in summary_stats(df.limit(1), ["a"]).collect()}
    assert one["a"].std is None


def test_describe_and_missing(spark):
    # Made-up names, one with a non-ASCII letter to check characters are counted, not bytes.
    df = spark.createDataFrame([("Åsa", 1), ("", None), (None, 3)], "name string, n int")
    d = {r.column_name: r for r in describe_table(df).collect()}
    assert (d["name"].data_type, d["name"].max_length, d["name"].non_null_count, d["name"].total_rows) == \
        ("string", 3, 2, 3)
    assert d["n"].max_length is None and d["n"].non_null_count == 2
    m = {r.column_name: r for r in missing_audit(df).collect()}
    assert (m["name"].null_count, m["name"].null_or_empty_count) == (1, 2)
    assert (m["n"].null_count, m["n"].null_or_empty_count) == (1, 1)
    assert {r.column_name: r.null_count for r in null_counts(df).collect()} == {"name": 1, "n": 1}


def test_duplicates_and_stages(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), (" a", 2), ("b", 3), (None, 4), (None, 5)], "k string, v int")
    assert sorted((r.k, r["count"]) for r in duplicate_keys(df, ["k"]).collect()) == [("a", 2)]
    s = duplicate_summary(df, F.trim("k")).first()
    assert (s.rows_before, s.rows_after, s.removed) == (6, 3, 3)
    whole = duplicate_summary(df).first()
    assert (whole.rows_before, whole.rows_after) == (6, 5)
    stages = stage_counts({"all": df, "keyed": df.filter("k IS NOT NULL")}).collect()
    assert [(r.stage, r.rows) for r in stages] == [("all", 6), ("keyed", 4)]
