"""A hand-computed booking case covering the semantic traps of the models."""

import json

import pytest

from tarmac.plans import models

AIRPORTS = [("LHR", "UK", "Europe"), ("MAN", "UK", "Europe"), ("JFK", "US", "Americas"),
            ("LAX", "US", "Americas"), ("CDG", "FR", "Europe")]


def seg(dep, arr, n, leg="1", pax="1"):
    out = {"ArrivalAirportCode": arr, "SegmentNumber": str(n), "LegNumber": leg, "NumberOfPassengers": pax}
    if dep is not None:
        out["DepartureAirportCode"] = dep
    return out


def booking(uid, origin, dest, segments):
    text = None if segments is None else json.dumps(segments)
    return (uid, "2025-01-02 03:04:05 UTC", f"{origin}-{dest}", origin, dest, "One Way", text)


BOOKINGS = [
    booking("B1", "LHR", "MAN", [seg("LHR", "MAN", 1)]),
    booking("B2", "LHR", "LAX", [seg("LHR", "JFK", 1), seg("JFK", "LAX", 2), seg("LAX", "JFK", 3, "2"), seg("JFK", "LHR", 4, "2")]),
    booking("B3", "JFK", "LAX", [seg("JFK", "LAX", 1)]),
    booking("B3", "JFK", "LAX", [seg("JFK", "LAX", 1)]),
    booking("B4", "ZZZ", "ZZY", [seg("ZZZ", "ZZY", 1)]),
    booking("B5", "CDG", "JFK", None),
    ("B6", "2025-01-02 03:04:05 UTC", "CDG-JFK", "CDG", "JFK", "One Way", "[]"),
    booking("B7", "CDG", "LHR", [seg("CDG", "MAN", 1), seg(None, "LHR", 2)]),
]
SCHEMA = ("UniqueId string, TransactionDateUTC string, Itinerary string, OriginAirportCode string, "
          "DestinationAirportCode string, OneWayOrReturn string, Segment string")


@pytest.fixture(scope="module")
def enriched(spark):
    bookings = spark.createDataFrame(BOOKINGS, SCHEMA)
    airports = spark.createDataFrame(AIRPORTS, "AirportCode string, CountryName string, Region string")
    staging = models.stg_transactions(bookings)
    assert staging.count() == 10
    return models.transactions_enriched(staging, models.stg_locations(airports))


def test_enriched_rows(enriched):
    assert enriched.count() == 9
    assert enriched.columns == models.ENRICHED_COLUMNS


def test_country_summary(enriched):
    rows = {r.OriginCountry: tuple(r)[1:] for r in models.country_summary(enriched).collect()}
    assert rows == {
        "UK": (2, 1, 1, 2.6),
        "US": (1, 1, 0, 1.0),
        "FR": (1, 0, 1, 2.0),
        None: (1, 0, 1, 1.0),
    }


def test_reports_in_order(enriched):
    assert [tuple(r) for r in models.origin_country_ranking(enriched).collect()] == [
        ("UK", 5), ("FR", 2), ("US", 1), (None, 1)]
    assert [tuple(r) for r in models.journey_type_split(enriched).collect()] == [
        ("Domestic", 2), ("International", 7)]
    assert [tuple(r) for r in models.segment_distribution(enriched).collect()] == [(1, 3), (2, 2), (3, 4)]


def test_missing_departure_is_empty_string(enriched):
    codes = {r.DepartureAirportCode for r in enriched.where("UniqueId = 'B7'").collect()}
    assert codes == {"CDG", ""}


def test_enriched_plan_has_no_window_and_no_python(enriched):
    plan = enriched._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
