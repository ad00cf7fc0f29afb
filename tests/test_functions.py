"""Field parsers on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermart.functions.numeric import coerce_integer, coerce_numeric
from ordermart.functions.temporal import coerce_timestamp, days_between
from ordermart.functions.text import normalize_text, packed_id, unpacked_id
from ordermart.operators.cleaning import order_totals


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_normalize_text(spark):
    values = ["  Sao Paulo ", "NA", "N/A", "NULL", "null", "NaN", "None", "", "   ", " x\t", " na ", "MiXeD", None]
    got = _one_col(spark, values, normalize_text)
    assert got == ["Sao Paulo", None, None, None, None, None, None, None, "", "x", "na", "MiXeD", None]


def test_normalize_text_is_idempotent(spark):
    # A field of only white space becomes '' and a padded token such as ' NA '
    # becomes 'NA'; both are null tokens on a second pass, so such fields are
    # left out of this law.
    values = ["  a  ", "\u3000b ", "NA", "x y", "\u00a0Curitiba\n", None]
    once = _one_col(spark, values, normalize_text)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    twice = [r[0] for r in df.orderBy("i").select(normalize_text(normalize_text("v"))).collect()]
    assert once == twice


def test_coerce_numeric(spark):
    values = ["12.50", " 7 ", "-3", "+4.", ".5", "1e3", "12,50", "1,000", "inf", "NaN", "1d", "abc", "", None, "1e400"]
    got = _one_col(spark, values, coerce_numeric)
    assert got == [12.5, 7.0, -3.0, 4.0, 0.5, 1000.0, None, None, None, None, None, None, None, None, None]


def test_coerce_integer(spark):
    values = ["1", "1.0", " 7 ", "01310", "1e2", "1.5", "x", "inf", "", None, "9223372036854775807", "9223372036854775808"]
    got = _one_col(spark, values, coerce_integer)
    assert got == [1, 1, 7, 1310, 100, None, None, None, None, None, 9223372036854775807, None]


def test_coerce_timestamp(spark):
    values = [
        "2017-10-02 10:56:33",
        "2017-10-02T10:56:33",
        "2017-10-02",
        "2017-10-02 10:56:33.123456",
        "2017-02-30 00:00:00",
        "2017-10-02 25:00:00",
        "02/10/2017 10:56",
        "NA",
        None,
    ]
    got = _one_col(spark, values, coerce_timestamp)
    assert got == [
        dt.datetime(2017, 10, 2, 10, 56, 33),
        dt.datetime(2017, 10, 2, 10, 56, 33),
        dt.datetime(2017, 10, 2),
        dt.datetime(2017, 10, 2, 10, 56, 33, 123456),
        None,
        None,
        None,
        None,
        None,
    ]


def test_days_between_is_fractional(spark):
    df = spark.createDataFrame(
        [("2017-01-01 00:00:00", "2017-01-02 12:00:00"), ("2017-01-03 00:00:00", "2017-01-01 00:00:00"), (None, "2017-01-01")],
        "a string, b string",
    )
    got = [r[0] for r in df.select(days_between(coerce_timestamp("a"), coerce_timestamp("b"))).collect()]
    assert got == [1.5, -2.0, None]


@pytest.mark.parametrize(
    "text, value",
    [("1e-20", None), ("1." + "0" * 30 + "1", None), ("150e-1", 15), ("155e-1", None), ("1.50E+1", 15), (".0", 0), ("0e5", 0), ("100000000000000000000e-18", 100),
     ("9223372036854775807", 2**63 - 1), ("9223372036854775808", None), (" +7.000\x85\n", 7), ("1e99999999999", None), ("1e-99999999999", None), ("1 2", None)],
)
def test_integers_are_whole_to_the_last_digit(spark, text, value):
    assert spark.createDataFrame([(text,)], "v string").select(coerce_integer("v")).first()[0] == value


def test_order_totals_hold_very_large_lines(spark):
    items = spark.createDataFrame([("a", 1e27, 0.0), ("a", 1.5, 0.5), ("b", 0.1, 0.0), ("b", 0.2, None), ("b", 0.2, 0.0), (None, 1e300, 1e300)], "order_id string, price double, freight_value double")
    orders = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "order_id string")
    assert {r[0]: r[1] for r in order_totals(orders, items).collect()} == {"a": 1e27, "b": 0.3, "c": 0.0, None: 2e300}


def test_packed_ids_differ_where_texts_do(spark):
    digits = "00112233445566778899aabbccddeeff"
    values = [digits, digits.upper(), digits + "\n", digits[:-1], bytes.fromhex("41" * 16).decode(), "41" * 16, "", " ", "é", None]
    assert _one_col(spark, values, lambda c: unpacked_id(packed_id(c))) == values
    packed = [bytes(v) for v in _one_col(spark, values, packed_id)]
    assert len(set(packed)) == len(values)
    assert len(packed[0]) == 16


def test_integer_columns_stay_short_enough_to_be_compiled(spark):
    # HotSpot interprets methods of 8000 bytes and more, which takes several times as long.
    raw = spark.createDataFrame([("1", "2", "3")], "a string, b string, c string").repartition(1)
    parsed = raw.select(*[coerce_integer(c).alias(c) for c in raw.columns])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        stages = parsed._jdf.queryExecution().debug().codegenToSeq()
        sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sizes and max(sizes) < 8000, sizes
