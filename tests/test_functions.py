"""Scalar functions on hand-written rows, including the awkward ones."""

import datetime as dt

from pyspark.sql import functions as F

from roomledger.functions import (
    attr_or_star,
    clean_comment,
    differs_any,
    differs_any_null_safe,
    parse_ymd,
    percent_text,
    price_first_run,
    price_full_amount,
    recode,
    whole_word,
)


def test_price_rules(spark):
    rows = [("$85.00",), ("$1,250.00",), ("free",), (None,), ("$0.99",), ("$99999999999.00",)]
    df = spark.createDataFrame(rows, "price string")
    got = df.select(price_first_run("price").alias("a"), price_full_amount("price").alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [(85, 85), (1, 1250), (None, None), (None, None), (0, 0),
                                         (None, None)]


def test_strict_day_parse(spark):
    rows = [("2025-03-01",), ("01/03/2025",), (None,), ("2025-3-1",), ("2025-02-30",), ("",)]
    got = spark.createDataFrame(rows, "d string").select(parse_ymd("d").alias("x")).collect()
    assert [r.x for r in got] == [dt.date(2025, 3, 1), None, None, None, None, None]


def test_whole_word_and_recode(spark):
    df = spark.createDataFrame([("Sarossa, Castemar",), ("Sarossan Hills",), ("sarossa",), (None,)], "t string")
    got = df.select(whole_word("t", "Sarossa").alias("w"),
                    recode(F.substring("t", 1, 1), {"S": "big s"}).alias("r")).collect()
    assert [r.w for r in got] == ["Sarossa", None, None, None]
    assert [r.r for r in got] == ["big s", "big s", None, None]


def test_change_rules_ignore_null_transitions(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), ("a", None), (None, None), (None, "b")], "x string, y string")
    got = df.select(differs_any([F.col("x")], [F.col("y")]).alias("ref"),
                    differs_any_null_safe([F.col("x")], [F.col("y")]).alias("safe")).collect()
    assert [(r.ref, r.safe) for r in got] == [(False, False), (True, True), (False, True), (False, False),
                                              (False, True)]


def test_percent_text_and_attr(spark):
    df = spark.createDataFrame([(1, 100.0, "t"), (1, 37.5, "f"), (2, 0.125, "t")], "g int, p double, s string")
    assert [r.t for r in df.select(percent_text("p").alias("t")).collect()] == ["100.00%", "37.50%", "0.13%"]
    got = {r.g: r.a for r in df.groupBy("g").agg(attr_or_star("s").alias("a")).collect()}
    assert got == {1: "*", 2: "t"}


def test_clean_comment(spark):
    # made-up review texts for the test
    rows = [("  Great stay!<br/>Would return  ",), ("<BR />",), (None,), (" Hola 😀　",), ("a<br>b",)]
    got = [r.c for r in spark.createDataFrame(rows, "t string").select(clean_comment("t").alias("c")).collect()]
    assert got == ["Great stay!\nWould return", None, None, "Hola 😀", "a<br>b"]
