"""Sources and sinks: CSV round trips, typed reads, guarded copies, loads and named reports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.operators.aggregate import global_stats, group_totals, preview, top_groups
from ordermill.sources import (count_written, from_rows, load_tables, read_csv_inferred, read_csv_typed,
                               replace_table, run_reports, validated_copy, write_csv, write_parquet)

SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
                       T.StructField("amount", T.DoubleType())])


def test_csv_round_trip_keeps_quotes_padding_and_nulls(spark, scratch):
    # Made-up product names holding doubled quotes, commas and padding.
    rows = [(1, 'Glade Bookcase 6, "Deluxe" edition', 1.5), (2, "  padded  ", None), (3, None, 2.0),
            (4, "", 3.0)]
    df = from_rows(spark, rows, SCHEMA)
    path = os.path.join(scratch, "csv")
    write_csv(df, path, single_file=True)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    back = read_csv_typed(spark, path, SCHEMA)
    got = {r.id: (r.name, r.amount) for r in back.collect()}
    assert got[1] == ('Glade Bookcase 6, "Deluxe" edition', 1.5)
    assert got[2] == ("  padded  ", None)
    assert got[3][0] is None and got[4][0] in ("", None)
    inferred = read_csv_inferred(spark, path)
    assert dict(inferred.dtypes)["id"] == "int" and inferred.count() == 4


def test_typed_read_makes_bad_fields_null(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as fh:
        fh.write("id,name,amount\n1,a,2.5\nx,b,oops\n")
    got = sorted(read_csv_typed(spark, path, SCHEMA).collect(), key=lambda r: r.name)
    assert (got[0].id, got[0].amount) == (1, 2.5) and (got[1].id, got[1].amount) == (None, None)


def test_parquet_replace_copy_and_load(spark, scratch):
    df = spark.range(10).withColumn("part", F.col("id") % 3)
    out = os.path.join(scratch, "pq")
    write_parquet(df, out, ["part"])
    assert {"part=0", "part=1", "part=2"} <= set(os.listdir(out))
    assert spark.read.parquet(out).filter("part = 1").count() == 3
    table = replace_table(df.filter("id < 5"), os.path.join(scratch, "t"))
    assert table.count() == 5
    assert validated_copy(spark, out, os.path.join(scratch, "copy")) == 10
    with pytest.raises(FileNotFoundError):
        validated_copy(spark, os.path.join(scratch, "missing"), os.path.join(scratch, "never"))
    assert not os.path.exists(os.path.join(scratch, "never"))
    loaded = load_tables({"parents": df, "children": None}, ["parents", "children"], os.path.join(scratch, "db"))
    assert loaded == {"parents": 10, "children": None}
    assert count_written(df, os.path.join(scratch, "counted")) == 10


def test_named_reports_and_aggregates(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), ("c", None)], "k string, v double")
    reports = run_reports(spark, {"t": df}, {"big": "SELECT k FROM t WHERE v > :lim"}, {"lim": 2})
    assert sorted(r.k for r in reports["big"].collect()) == ["a", "b"]
    g = global_stats(df, "v").first()
    assert (g["count"], g.sum, g.mean, g.min, g.max) == (3, 9.0, 3.0, 1.0, 5.0)
    assert [r.k for r in group_totals(df, ["k"], "v").collect()][:2] == ["b", "a"]
    assert [r.k for r in top_groups(df, ["k"], "v", 1).collect()] == ["b"]
    assert [r.v for r in preview(df.filter("v IS NOT NULL"), 2, [F.col("v")], last=True).collect()] == [3.0, 5.0]
