"""Cell expressions on hand-made odd values, in both their Column and SQL-text forms."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fieldform.functions import sql
from fieldform.functions.lists import list_items
from fieldform.functions.numbers import lenient_number
from fieldform.functions.text import clean_text, column_key, is_truthy, parse_boolean, strip_text

TRUTHY = ("yes", "true", "1", "checked", "on")


def _one_column(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")


def _both_forms(spark, values, column_fn, sql_text):
    df = _one_column(spark, values)
    got = df.select("i", "x", column_fn(df["x"]).alias("c")).selectExpr("i", "c", f"{sql_text('x')} AS s").orderBy("i")
    rows = got.collect()
    for r in rows:
        assert r.c == r.s or (isinstance(r.c, float) and math.isnan(r.c) and math.isnan(r.s)), r
    return [r.c for r in rows]


def test_clean_text(spark):
    values = [" a\tb \n", " x ", "   ", "", None, "NA", "Ünïcode  inner  space"]
    assert _both_forms(spark, values, clean_text, sql.clean_text) == [
        "a\tb", "x", None, None, None, "NA", "Ünïcode  inner  space"]


def test_strip_text_keeps_blank_as_empty(spark):
    assert _both_forms(spark, ["  ", None, " q "], strip_text, sql.strip_text) == ["", None, "q"]


def test_lenient_number(spark):
    values = ["1200", "1,200", "12 kg", "10 - 20", "-5", "unknown", "1e3", " 7 ", "HS: 1,200", "10-20", "",
              None, "0x1p3", "1d", "1_000", "nan"]
    got = _both_forms(spark, values, lenient_number, sql.lenient_number)
    want = [1200.0, 1.0, 12.0, 10.0, -5.0, None, 1000.0, 7.0, 1200.0, None, None, None, 13.0, 1.0, 1000.0]
    assert got[:15] == want
    assert math.isnan(got[15])


def test_parse_boolean(spark):
    df = _one_column(spark, [" TRUE ", "False", "yes", "1", None, ""])
    got = [r.b for r in df.select("i", parse_boolean(df["x"]).alias("b")).orderBy("i").collect()]
    assert got == [True, False, None, None, None, None]


def test_is_truthy(spark):
    values = [" YES ", "0", None, "", "Checked", "on", "No", "true "]
    got = _both_forms(spark, values, lambda c: is_truthy(c, TRUTHY), lambda x: sql.is_truthy(x, TRUTHY))
    assert got == [True, False, False, False, True, True, False, True]


def test_list_items(spark):
    values = ['["Arabica", " Robusta ", "", null, 3, "Arabica"]', "['Kiboko', None]", '"Arabica"', "'Liberica'",
              '{"a": 1}', "[a", "Robusta", "  ", None, "[]", "{}", "['x', True, 'y']"]
    got = _both_forms(spark, values, list_items, lambda x: sql.list_items(sql.strip_text(x)))
    assert got == [["Arabica", "Robusta", "Arabica"], ["Kiboko"], ["Arabica"], ["Liberica"], [], ["[a"], ["Robusta"],
                   [], [], [], [], ["x", "y"]]


@pytest.mark.parametrize("category,key", [(None, "q15"), ("", "q15"), ("all", "q15"), ("hs", "q15__hs")])
def test_column_key(spark, category, key):
    df = spark.createDataFrame([("q15", category)], "q string, c string")
    assert df.select(column_key(df["q"], df["c"]).alias("k")).first().k == key
