"""Column functions on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ordermill import functions as fn


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_duration_minutes_cases(spark):
    cases = {"0h 15m 29s": 15, "0h 15m 30s": 16, "1H2M3S extra": 62, "0h 0m 95s": 1, " 1h 5m 30s ": 66,
             "0h 0m 3930s": 1, "65m": None, "": None, None: None, "h m s": None, "2 h 3 m 4 s": 123}
    df = one_col(spark, list(cases)).select("v", fn.duration_minutes("v").alias("m"))
    got = {r.v: r.m for r in df.collect()}
    assert got == cases


def test_title_case_runs_of_letters(spark):
    cases = {"o'fallon-x": "O'Fallon-X", "  XENON\t": "Xenon", "élan vital": "Élan Vital",
             "mcDONALD 2go": "Mcdonald 2Go", "": "", None: None}
    got = {r.v: r.t for r in one_col(spark, list(cases)).select("v", fn.title_case("v").alias("t")).collect()}
    assert got == cases


def test_strip_corrupt_text(spark):
    # Made-up seller names with tabs, newlines and non-ASCII symbols.
    cases = {"Quartz Traders\t": "Quartz Traders", " ✓Nimbus\n Co ": "Nimbus Co", "\x07bell": "bell", None: None}
    got = {r.v: r.t for r in one_col(spark, list(cases)).select("v", fn.strip_corrupt_text("v").alias("t")).collect()}
    assert got == cases


def test_clean_money_keeps_digits_and_dots(spark):
    cases = {"₹1,299": 1299.0, "Rs. 499": 0.499, "1299.00": 1299.0, "INR 1,299.00": 1299.0, "N/A": None,
             "1.2.3": None, None: None}
    got = {r.v: r.m for r in one_col(spark, list(cases)).select("v", fn.clean_money("v").alias("m")).collect()}
    assert got == cases


def test_quantity_from_rating_half_even(spark):
    cases = {0.5: 1, 2.5: 2, 3.5: 4, 0.0: 1, None: 1, 4.0: 4}
    df = one_col(spark, list(cases), "double").select("v", fn.quantity_from_rating("v").alias("q"))
    assert {r.v: r.q for r in df.collect()} == cases


def test_repair_timestamp_formats(spark):
    cases = {"2024-03-05 10:11:12": dt.datetime(2024, 3, 5, 10, 11, 12), "2024-03-05": dt.datetime(2024, 3, 5),
             "03/05/2024 10:11": dt.datetime(2024, 3, 5, 10, 11), "2023-02-30 00:00:00": dt.datetime(1970, 1, 1),
             "garbage": dt.datetime(1970, 1, 1), "": dt.datetime(1970, 1, 1), None: dt.datetime(1970, 1, 1)}
    df = one_col(spark, list(cases)).select("v", fn.repair_timestamp("v").alias("t"))
    assert {r.v: r.t for r in df.collect()} == cases


def test_elapsed_days_truncates(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1)),
                                (dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 3, 9, 59))], "a timestamp, b timestamp")
    assert [r.d for r in df.select(fn.elapsed_days("a", "b").alias("d")).collect()] == [0, 1]


def test_line_revenue_exact_and_null(spark):
    df = spark.createDataFrame([(3, 83.68, 12.5), (-1, 10.0, 0.0), (2, None, 5.0)],
                               "quantity int, unit_price double, discount_percent double")
    got = [r.r for r in df.select(fn.line_revenue().cast("string").alias("r")).collect()]
    assert got == ["219.660000000000", "-10.000000000000", None]


def test_price_and_spend_tiers(spark):
    df = spark.createDataFrame([(999.99,), (1000.0,), (3000.0,), (3000.01,), (None,)], "v double")
    tiers = [r.t for r in df.select(fn.price_tier("v").alias("t")).collect()]
    assert tiers == ["Budget", "Mid-Range", "Mid-Range", "Premium", "Premium"]
    spend = [r.t for r in df.select(fn.spend_tier(F.col("v") * 5).alias("t")).collect()]
    assert spend == ["Low", "Medium", "High", "High", "Low"]


def test_percent_change_null_on_zero(spark):
    df = spark.createDataFrame([(110.0, 100.0), (5.0, 0.0), (5.0, None)], "c double, p double")
    assert [r.g for r in df.select(fn.percent_change("c", "p").alias("g")).collect()] == [10.0, None, None]


def _minutes_by_hand(text):
    """Plain-Python statement of the duration rule, used as a brute-force check."""
    import re
    if text is None:
        return None
    m = re.match(r"(\d+)\s*[hH]\s*(\d+)\s*[mM]\s*(\d+)\s*[sS]", text.strip(" \t\n\r\x0b\x0c"))
    if not m:
        return None
    h, mi, s = (int(g) for g in m.groups())
    total = h * 60 + mi + (1 if s >= 30 else 0)
    return total if total < 2**31 and h < 2**31 and mi < 2**31 else None


def test_duration_minutes_against_brute_force(spark):
    import random
    rnd = random.Random(3)
    pieces = ["0", "1", "15", "29", "30", "59", "95", "h", "H", "m", "M", "s", "S", " ", "  ", "\t", "x", "min"]
    texts = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 9))) for _ in range(400)]
    texts += [f"{rnd.randint(0, 30)}h {rnd.randint(0, 59)}m {rnd.randint(0, 99)}s{rnd.choice(['', ' done', 'x'])}"
              for _ in range(200)]
    df = one_col(spark, texts).select("v", fn.duration_minutes("v").alias("m"))
    for row in df.collect():
        assert row.m == _minutes_by_hand(row.v), row.v

