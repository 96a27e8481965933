"""Column functions: JSON access, integer parsing and timestamp handling."""

import datetime as dt

from pyspark.sql import functions as F

from tarmac.functions.json import json_elements, json_int_field, json_string_field, parse_json_value
from tarmac.functions.timestamps import coerce_datetime, parse_booking_time


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


def test_parse_requires_exactly_one_value(spark):
    s = F.col("s")
    assert one(spark, parse_json_value(s).isNull(), '{"a":1} {"b":2}')
    assert one(spark, parse_json_value(s).isNull(), "")
    assert not one(spark, parse_json_value(s).isNull(), '  {"a": NaN} ')


def test_elements_of_unusable_text_are_empty(spark):
    s = F.col("s")
    for text in [None, "[]", "[{", '{"a": 1}', "nope"]:
        assert one(spark, F.size(json_elements(s)), text) == 0
    assert one(spark, F.size(json_elements(s)), '["ABC", {"x": 1}]') == 2


def test_int_fields(spark):
    cases = {'"3"': 3, "3": 3, '"+4"': 4, '" 3"': None, '"2.0"': None, "2.0": None, '"two"': None,
             '""': None, '"99999999999"': None, "null": None, '"-7"': -7}
    for raw, expected in cases.items():
        expr = json_int_field(F.element_at(json_elements(F.col("s")), 1), "n")
        assert one(spark, expr, '[{"n": %s}]' % raw) == expected, raw


def test_string_fields_never_null(spark):
    expr = json_string_field(F.element_at(json_elements(F.col("s")), 1), "k")
    assert one(spark, expr, '[{"k": " ab "}]') == " ab "
    assert one(spark, expr, '[{"j": 1}]') == ""
    assert one(spark, expr, '[{"k": null}]') == ""
    assert one(spark, expr, '["ABC"]') == ""


def test_booking_time(spark):
    expr = parse_booking_time(F.col("s"))
    assert one(spark, expr, "2020-01-02 03:04:05.123999 UTC") == dt.datetime(2020, 1, 2, 3, 4, 5, 123000)
    assert one(spark, expr, " 2020-01-02 03:04:05  ") == dt.datetime(2020, 1, 2, 3, 4, 5)
    for junk in ["N/A", "pending", "", "UTC", "01/02/2020", "2025-02-30 01:00:00"]:
        assert one(spark, expr, junk) is None, junk


def test_coerce_layouts(spark):
    expr = coerce_datetime(F.col("s"))
    assert one(spark, expr, "2020-01-02T03:04:05+02:00") == dt.datetime(2020, 1, 2, 1, 4, 5)
    assert one(spark, expr, "2020-01-02T03:04:05Z") == dt.datetime(2020, 1, 2, 3, 4, 5)
    assert one(spark, expr, "01/02/2020") == dt.datetime(2020, 1, 2)
    assert one(spark, expr, "2020/01/02 10:00:00") == dt.datetime(2020, 1, 2, 10)
    assert one(spark, expr, "0000-00-00 00:00:00") is None
