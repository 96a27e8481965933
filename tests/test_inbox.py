"""Landed JSON files: reading, flattening and typing against a plain-Python reading."""

import pytest

import landing_oracle as ref
from tarmac.plans import inbox
from tarmac.sources import landing
from tarmac.sources.tables import read_landing_files


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_read_auto_matches_plain_python(spark, root):
    lines = read_landing_files(spark, root)
    parsed = landing.parse_versions(landing.lines_of(lines, landing.json_manifest(lines)))
    got = {r.path: (r.layout, r.status, r.records) for r in parsed.status.collect()}
    counts = {r.path: r["count"] for r in parsed.records.groupBy("path").count().collect()}
    expected = {}
    for (path, _), lines_ in ref.current(ref.load_versions(root)).items():
        if path.endswith(".json"):
            layout, status, records = ref.read_auto(lines_)
            expected[path] = (layout, status, None if records is None else len(records))
            if status != "error" and records:
                assert counts.get(path) == len(records), path
    assert got == expected


def test_flatten_matches_plain_python(spark, root):
    names = {}
    versions = ref.current(ref.load_versions(root))
    for path, _ in versions:
        if path.endswith(".json"):
            names.setdefault(path.rsplit("/", 1)[-1].replace(".json", "").lower(), []).append(path)
    expected = set()
    for (path, _), lines_ in versions.items():
        if not path.endswith(".json"):
            continue
        _, status, records = ref.read_auto(lines_)
        if status == "ok" and len(names[path.rsplit("/", 1)[-1].replace(".json", "").lower()]) == 1:
            expected |= {(path, c) for rec in records for c in ref.flatten(rec)}
    got = {(r.path, r.column_name) for r in inbox.run_flatten_nested(spark, root).collect()}
    assert got == expected


def test_table_names():
    assert inbox.landing_table_name("inbox/a/trx_7.json.json") == "trx_7"
    assert inbox.landing_table_name("inbox/a/Transactions-9.json") == "transactions-9"


def test_made_up_layouts_agree(spark):
    # Made-up files: the same two records in three layouts, plus failing and empty ones.
    files = {
        "in/a.json": ['{"x": 1}', "", '{"x": 2}'],
        "in/b.json": ['[{"x": 1}, {"x": 2}]'],
        "in/c.json": ["[", '  {"x": 1},', '  {"x": 2}', "]"],
        "in/d.json": ["{", '"x": 1', "}", "{", '"x": 2', "}"],
        "in/e.json": ["{}"],
        "in/f.json": ['{"x": 1}', '{"x": '],
        "in/g.json": ['{"x": ', '{"x": 1}', '{"x": 2}', '{"x": 3}'],
        "in/h.json": ["[", '{"x": 1}', ",", '{"x": 2}', "]"],
    }
    rows = [(p, i + 1, t) for p, ls in files.items() for i, t in enumerate(ls)]
    lines = spark.createDataFrame(rows, "path string, line_no long, text string").selectExpr(
        "path", "line_no", "text", "timestamp'2025-01-01 00:00:00' AS landed_at")
    status = {r.path: (r.layout, r.status, r.records) for r in landing.parse_versions(lines).status.collect()}
    assert status == {
        "in/a.json": ("lines", "ok", 2),
        "in/b.json": ("document", "ok", 2),
        "in/c.json": ("document", "ok", 2),
        "in/d.json": (None, "error", None),
        "in/e.json": ("document", "empty", 1),
        "in/f.json": (None, "error", None),
        "in/g.json": (None, "error", None),
        "in/h.json": ("document", "ok", 2),
    }


def test_landing_summary_matches_plain_python(spark, root):
    import json

    import duckdb
    import pandas as pd

    from compare import assert_same_rows, rows_of_duckdb, rows_of_spark
    from tarmac.plans import models

    def text(v):
        return v if v is None or isinstance(v, str) else json.dumps(v)

    versions = ref.current(ref.load_versions(root))
    names = {}
    for path, _ in versions:
        if path.endswith(".json"):
            names.setdefault(inbox.landing_table_name(path), []).append(path)
    bookings, airports = [], []
    for (path, _), lines_ in versions.items():
        if not path.endswith(".json") or len(names[inbox.landing_table_name(path)]) > 1:
            continue
        _, status, records = ref.read_auto(lines_)
        if status != "ok":
            continue
        for rec in records:
            if isinstance(rec, dict) and "UniqueId" in rec:
                bookings.append({k: text(rec.get(k)) for k in models.BOOKING_SOURCE_COLUMNS})
            if isinstance(rec, dict) and "AirportCode" in rec:
                airports.append({k: text(rec.get(k)) for k in ["AirportCode", "CountryName", "Region"]})
    con = duckdb.connect()
    con.register("bookings", pd.DataFrame(bookings, columns=models.BOOKING_SOURCE_COLUMNS, dtype=object))
    con.register("airports", pd.DataFrame(airports, columns=["AirportCode", "CountryName", "Region"], dtype=object))
    assert_same_rows(
        rows_of_spark(inbox.run_landing_country_summary(spark, root)),
        rows_of_duckdb(con, models.COUNTRY_SUMMARY_SQL),
    )


def test_landing_summary_reads_every_date_layout(spark, tmp_path):
    """Two bookings made up for the test; b1 was made on two days, which only its dates tell apart."""
    booking = '{"UniqueId": "%s", "TransactionDateUTC": "%s", "OriginAirportCode": "AAA", "Segment": [%s]}'
    first, second = '{"DepartureAirportCode": "AAA"}', '{"DepartureAirportCode": "BBB"}'
    files = {
        "in/bookings.json": [
            booking % ("b1", "03/01/2025 10:00:00", first),
            booking % ("b1", "03/02/2025 10:00:00", first),
            booking % ("b2", "03/02/2025 10:00:00", f"{first}, {second}"),
        ],
        "in/airports.json": ['{"AirportCode": "AAA", "CountryName": "Here", "Region": "R"}'],
    }
    rows = [(p, i + 1, t) for p, ls in files.items() for i, t in enumerate(ls)]
    spark.createDataFrame(rows, "path string, line_no long, text string").selectExpr(
        "*", "timestamp'2025-04-01 00:00:00' AS landed_at"
    ).write.parquet(f"{tmp_path}/landing_files.parquet")
    summary = inbox.run_landing_country_summary(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in summary] == [("Here", 2, 0, 2, 1.5)]
