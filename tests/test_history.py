"""Booking versions against a plain reading of each booking's rows. All rows of the small table are made up for the test."""

import datetime as dt
import re
from itertools import groupby

import duckdb
import pytest

from tarmac.plans import history
from tarmac.sources.tables import BOOKING_COLUMNS


def plain_time(text):
    text = re.sub(r"\s*UTC\s*", "", text or "").strip()
    match = re.fullmatch(r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.\d+)?", text, re.ASCII)
    try:
        dt.datetime.fromisoformat(match[1] if match else "")
    except ValueError:
        return None
    return match[1] + ((match[2] or ".")[:4] + "000")[:4]


def plain_history(rows):
    """(id, number, from, to, current, content...) of each version; times as text."""
    def rank(row):
        _, when, itinerary, origin, destination, label, segment = row
        return tuple((v is not None, v or "") for v in (plain_time(when), segment, when, itinerary, origin, destination, label))

    rows = sorted({r for r in rows if r[0] is not None}, key=lambda r: (r[0], rank(r)))
    out = []
    for uid, own in groupby(rows, key=lambda r: r[0]):
        versions = [(content, [t for t in (plain_time(r[1]) for r in same) if t]) for content, same in groupby(own, key=lambda r: r[2:])]
        starts = [min(times, default=None) for _, times in versions]
        for n, (content, _) in enumerate(versions):
            last = n + 1 == len(versions)
            out.append((uid, n + 1, starts[n], None if last else starts[n + 1], last, *content))
    return sorted(out, key=str)


def rows_of(df):
    def text(t):
        return t and t.isoformat(sep=" ", timespec="milliseconds")

    return sorted(((r[0], r[1], text(r[2]), text(r[3]), *r[4:]) for r in df.collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_of_the_tables(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    rows = duckdb.sql(f"SELECT {', '.join(BOOKING_COLUMNS)} FROM read_parquet('{root}/bookings.parquet')").fetchall()
    assert rows_of(history.run_booking_version_history(spark, root)) == plain_history(rows)


def test_content_that_returns_is_a_new_version(spark):
    def row(when, route, uid="a"):
        return uid, when, route, "AAA", None, "Return", "[]"

    rows = [row(f"2025-01-{d:02} 0{h}:00:00 UTC", r) for d, h, r in [(1, 1, "x"), (1, 2, "x"), (1, 3, "y"), (2, 1, "y"), (3, 1, "x"), (3, 2, "x"), (5, 1, "x"), (6, 1, None)]]
    rows += [row(None, "x"), row("junk", "w"), row("2025-01-01 01:00:00", "x"), row("junk", "w", None)] + rows[:3]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in BOOKING_COLUMNS))
    found = rows_of(history.booking_version_history(table))
    assert found == plain_history(rows)
    assert [r[5] for r in sorted(found, key=lambda r: r[1])] == ["x", "w", "x", "y", "x", None]
    assert history.booking_version_history(table.limit(0)).count() == 0
