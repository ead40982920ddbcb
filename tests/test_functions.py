"""Column helpers on made-up values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hitlake.functions import host_of, normalize, plus_years, round_half_even, wrap_int8

HOSTS = [
    ("https://www.Shop.example.com/a?b=c d", "www.Shop.example.com"),
    ("news.example.org/a", "news.example.org"),
    ("http://user@ref.example.net:8080/", "ref.example.net"),
    ("http://partner@ref.example.net:8080/go", "ref.example.net"),
    ("//cdn.example.com/x", "cdn.example.com"),
    ("http://пример.рф/x", "пример.рф"),
    ("http://10.0.0.1:80", "10.0.0.1"),
    ("", ""),
    ("http://localhost/x", ""),
    ("localhost/x", ""),
    ("not a url", ""),
    ("/path/a.html", ""),
]


@pytest.mark.parametrize("url,host", HOSTS)
def test_host_of(spark, url, host):
    assert spark.createDataFrame([(url,)], "u string").select(host_of("u")).first()[0] == host


def test_normalize_is_ascii_only_and_idempotent(spark):
    df = spark.createDataFrame([(" Buy ДОМ ",), ("\tTab ",), ("ÀB ",)], "s string")
    once = df.select(normalize("s").alias("s"))
    assert [r[0] for r in once.collect()] == ["buy ДОМ", "\ttab", "Àb "]
    assert once.select(normalize("s")).collect() == once.collect()


def test_round_half_even(spark):
    # Ties exact in binary: 1 bounce in 32 hits is 3.125 %.
    df = spark.createDataFrame([(1 * 100.0 / 32,), (0.125,), (0.375,), (0.625,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x")).collect()] == [3.12, 0.12, 0.38, 0.62]


def test_wrap_int8(spark):
    df = spark.createDataFrame([(300,), (256,), (-129,), (-1,), (10,)], "x smallint")
    assert [r[0] for r in df.select(wrap_int8("x")).collect()] == [44, 0, 127, -1, 10]


def test_plus_years_clamps_leap_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 29, 10, 0),)], "t timestamp")
    assert df.select(plus_years("t", 3)).first()[0] == dt.datetime(2027, 2, 28, 10, 0)
    df = spark.createDataFrame([(dt.datetime(2021, 2, 28, 10, 0),)], "t timestamp")
    assert df.select(plus_years(F.col("t"), 3)).first()[0] == dt.datetime(2024, 2, 28, 10, 0)
