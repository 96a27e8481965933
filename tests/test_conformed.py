"""Conformed bookings and the registry of table schemas, over rows made up for the tests."""

import datetime as dt

from tarmac.plans.conformed import conformed_bookings
from tarmac.plans.inbox import schema_registry
from tarmac.sources.tables import AIRPORT_COLUMNS, BOOKING_COLUMNS


def test_conformed_bookings(spark):
    airports = [(" aaa", "Here ", "R"), ("AAA", "HERE", "R"), ("BBB", "There", "R"), ("BBB", "Here", "R"), ("CCC", None, "R"), (None, "Here", "R")]
    segments = '[{"NumberOfPassengers": "2"}, {"NumberOfPassengers": 3}, {"NumberOfPassengers": "two"}]'
    bookings = [
        ("b1", "2025-03-01 10:00:00 UTC", None, "AAA", "aaa\t", " return", segments),
        ("b1", "2025-02-01 10:00:00 UTC", None, "BBB", "AAA", "One Way", "[]"),
        ("b2", "pending", None, "BBB", " ", "Open Jaw", None),
        (None, "2025-03-01 10:00:00 UTC", None, "AAA", "AAA", "Return", segments),
    ]
    rows = conformed_bookings(
        spark.createDataFrame(bookings, ", ".join(f"{c} string" for c in BOOKING_COLUMNS)),
        spark.createDataFrame(airports, ", ".join(f"{c} string" for c in AIRPORT_COLUMNS)),
    )
    assert sorted(map(tuple, rows.collect())) == [
        ("b1", dt.datetime(2025, 3, 1, 10), "AAA", "AAA", "HERE", "HERE", "Domestic", "Return", 3, 3),
        ("b2", None, "BBB", None, None, None, "International", None, 0, None),
    ]


def test_schema_registry_follows_the_latest_readable_version(spark):
    first, second, third = (dt.datetime(2025, 3, day) for day in (1, 2, 3))
    lines = [
        ("in/t.json", first, '{"a": 1, "b": "x"}'),
        ("in/t.json", second, '{"a": "one", "c": 1.5}'),
        ("in/t.json", third, '{"a": '),
        ("in/shared.json", first, '{"a": 1}'),
        ("other/shared.json", first, '{"a": 1}'),
    ]
    table = spark.createDataFrame(
        [(path, 1, text, at) for path, at, text in lines], "path string, line_no long, text string, landed_at timestamp"
    )
    assert sorted(map(tuple, schema_registry(spark, table).collect())) == [
        ("t", "a", "string", second, first),
        ("t", "c", "double", second, second),
    ]
