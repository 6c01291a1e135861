"""Strict parsing of dirty landed values."""

from basketcpi.functions import parse_amount, parse_purchase_time, round_half_away, text_or_nan


def test_purchase_times(spark):
    values = ["2019-01-03 17:39:05", "2019-01-03T17:39:05", "2020-02-30 10:00:00", "2021-13-01 00:00:00",
              "0000-00-00 00:00:00", "31/12/2020 10:15", "not-a-date", "NULL", "", None, "2019",
              " 2019-01-03 17:39:05", "2019-01-03 24:00:00"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_purchase_time("s")).collect()]
    assert [g is not None for g in got] == [True, True] + [False] * 11


def test_amounts(spark):
    values = ["123.45", "-15.00", "0", "7", "+3.5", "NaN", "inf", "-inf", "n/a", "1,204.50", "$15.00", "", None,
              "99.9.9", "1e5", "1d", "9" * 400]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_amount("s")).collect()]
    assert got[:5] == [123.45, -15.0, 0.0, 7.0, 3.5]
    assert all(g is None for g in got[5:])


def test_text_kept_verbatim(spark):
    df = spark.createDataFrame([("0093",), ("93 ",), (None,)], "s string")
    assert [r[0] for r in df.select(text_or_nan("s")).collect()] == ["0093", "93 ", "nan"]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-1.005,), (99.995,)], "x double")
    assert [r[0] for r in df.select(round_half_away("x", 2)).collect()] == [1.01, 2.68, -1.01, 100.0]
