"""Distributed global ranking equals a plain single-partition window, ties included."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermill.operators.ranking import global_rank, ntile_from_row_number, rank_at_most


def _data(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = [(f"c{i:04d}", float(rnd.choice([1, 2, 2, 3, 5, 8, 8, 8, 13, -4]) * rnd.choice([1, 1, 10])))
            for i in range(n)]
    rows += [("cnull1", None), ("cnull2", None)]
    return spark.createDataFrame(rows, "id string, v double")


def test_global_rank_matches_window(spark):
    df = _data(spark)
    ranked = global_rank(df, "v", ties=[F.col("id")], ranges=5)
    w = Window.orderBy(F.col("v").desc_nulls_last(), "id")
    wv = Window.orderBy(F.col("v").desc_nulls_last())
    expected = df.select("id", F.row_number().over(w).alias("rn"), F.rank().over(wv).alias("rk"),
                         F.dense_rank().over(wv).alias("dr"), F.sum("v").over(wv).alias("cs"))
    got = {r.id: (r._row_num, r._rank, r._dense_rank, r._cum_value) for r in ranked.collect()}
    exp = {r.id: (r.rn, r.rk, r.dr, r.cs) for r in expected.collect()}
    assert got == exp
    assert {r._n_total for r in ranked.collect()} == {402}


def test_global_rank_ascending(spark):
    df = _data(spark, 100, 3)
    ranked = global_rank(df, "v", ties=[F.col("id")], descending=False, ranges=3)
    w = Window.orderBy(F.col("v").asc_nulls_last(), "id")
    exp = {r.id: r.rn for r in df.select("id", F.row_number().over(w).alias("rn")).collect()}
    assert {r.id: r._row_num for r in ranked.collect()} == exp


def test_many_ranges_hold_each_row_once_in_order(spark):
    df = spark.range(1000).select("id", (F.col("id") * 7 % 1000).cast("double").alias("v"))
    for descending in (True, False):
        ranked = global_rank(df, "v", descending=descending, rows_per_range=15)
        wrong = ranked.filter(F.col("_row_num") != (F.lit(1000) - F.col("v") if descending else F.col("v") + 1))
        assert ranked.count() == 1000 and wrong.count() == 0


def test_ntile_matches_sql(spark):
    for n in (1, 3, 4, 7, 10, 13):
        df = spark.range(1, n + 1).withColumnRenamed("id", "rn")
        got = [r.t for r in df.select(ntile_from_row_number(F.col("rn"), F.lit(n), 4).alias("t"))
               .orderBy("rn").collect()]
        exp = [r.t for r in df.select(F.ntile(4).over(Window.orderBy("rn")).alias("t")).collect()]
        assert got == exp, n


def test_rank_at_most_keeps_ties_at_cut(spark):
    df = spark.createDataFrame([("a", 10.0), ("b", 9.0), ("c", 8.0), ("d", 8.0), ("e", 1.0), ("f", None)],
                               "id string, v double")
    got = sorted((r.id, r.rank) for r in rank_at_most(df, "v", 3).collect())
    assert got == [("a", 1), ("b", 2), ("c", 3), ("d", 3)]


def test_grouped_global_rank_matches_partitioned_window(spark):
    rnd = random.Random(5)
    rows = [(g, f"i{i:03d}", float(rnd.choice([1, 2, 3, 3, 9]))) for g in ("x", "y", "z") for i in range(60)]
    df = spark.createDataFrame(rows, "g string, id string, v double")
    ranked = global_rank(df, "v", ties=[F.col("id")], ranges=4, group="g", descending=False)
    w = Window.partitionBy("g").orderBy("v", "id")
    wv = Window.partitionBy("g").orderBy("v")
    exp = {(r.g, r.id): (r.rn, r.rk, r.cs) for r in df.select(
        "g", "id", F.row_number().over(w).alias("rn"), F.rank().over(wv).alias("rk"),
        F.sum("v").over(wv).alias("cs")).collect()}
    got = {(r.g, r.id): (r._row_num, r._rank, r._cum_value) for r in ranked.collect()}
    assert got == exp
