"""Samples, heavy routes, clusters, forecasts and anomaly scores against plain counts over the same rows."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from tarmac.operators.sketches import heavy_hitters
from tarmac.plans import estimates, learning, models
from tarmac.sources.tables import read_bookings


def spread(values):
    mean = sum(values) / len(values)
    return sum((v - mean) ** 2 for v in values)


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def enriched(spark, root):
    return models.enriched_base_from(spark, root).collect()


def test_heavy_routes(spark, root):
    route = ["OriginAirportCode", "DestinationAirportCode"]
    bookings = read_bookings(spark, root).select(*route)
    rows = bookings.collect()
    counts = Counter(map(tuple, rows))
    share = sorted(counts.values())[-10] / len(rows)
    for found, least in ((heavy_hitters(bookings, route, share), share), (estimates.run_heavy_hitter_routes(spark, root), 0.01)):
        assert {(r[0], r[1]): r[2] for r in found.collect()} == {k: n for k, n in counts.items() if n >= least * len(rows)}


def test_sample_stays_within_its_spread(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    ids = defaultdict(set)
    for r in models.enriched_base_from(spark, root).select("OriginCountry", "UniqueId").distinct().collect():
        if r.UniqueId is not None:
            ids[r.OriginCountry].add(r.UniqueId)
    kept = defaultdict(set)
    sample = estimates.run_sample_bookings_by_country(spark, root).collect()
    for r in sample:
        kept[r.OriginCountry].add(r.UniqueId)
    assert len(sample) == sum(map(len, kept.values())) > 0
    for country, known in ids.items():
        assert kept[country] <= known
        assert abs(len(kept[country]) - 0.01 * len(known)) <= 4 * math.sqrt(0.0099 * len(known)) + 1


def test_clusters_hold_every_airport_once(spark, root, enriched):
    rows = learning.run_airport_traffic_clusters(spark, root).collect()
    flown = {c for r in enriched for c in (r.DepartureAirportCode, r.ArrivalAirportCode) if c}
    assert sorted(r.code for r in rows) == sorted(flown)
    volumes = defaultdict(list)
    for r in rows:
        volumes[r.cluster].append(math.log1p(r.departures + r.arrivals))
    assert 2 <= len(volumes) <= 4
    # Airports of one cluster are more alike in traffic than airports at large.
    everyone = [v for own in volumes.values() for v in own]
    assert sum(map(spread, volumes.values())) < 0.8 * spread(everyone)


def test_forecast_repeats_a_weekly_pattern(spark, tmp_path):
    """Bookings made up for the test: three on every Monday, one on other days, and one misdated by years."""
    segment = '[{"DepartureAirportCode": "AAA", "ArrivalAirportCode": "BBB", "SegmentNumber": "1"}]'
    first = dt.date(2025, 1, 6)  # a Monday
    days = [first + dt.timedelta(n) for n in range(7 * 200)]
    dates = [d for d in days for _ in range(3 if d.weekday() == 0 else 1)] + [dt.date(2099, 1, 1)]
    rows = [(f"id{i}", f"{d} 10:00:00 UTC", "AAA-BBB", "AAA", "BBB", "One Way", segment) for i, d in enumerate(dates)]
    names = "UniqueId TransactionDateUTC Itinerary OriginAirportCode DestinationAirportCode OneWayOrReturn Segment".split()
    spark.createDataFrame(rows, names).write.parquet(f"{tmp_path}/bookings.parquet")
    airports = [("AAA", "Here", "North"), ("BBB", "There", "North")]
    spark.createDataFrame(airports, ["AirportCode", "CountryName", "Region"]).write.parquet(f"{tmp_path}/airports.parquet")
    forecast = learning.run_booking_volume_forecast(spark, str(tmp_path)).collect()
    assert len(forecast) == 14 and {r.OriginCountry for r in forecast} == {"Here"}
    assert {r.day for r in forecast} == {days[-1] + dt.timedelta(n) for n in range(1, 15)}
    for r in forecast:
        assert r.forecast_bookings == pytest.approx(3 if r.day.weekday() == 0 else 1, abs=0.05)


def test_history_ends_at_the_last_real_day():
    first = dt.date(2015, 1, 1)
    days = {first + dt.timedelta(n): 100 for n in range(3650)}
    last = max(days) + dt.timedelta(1)
    days[last] = 1  # a partly filled day
    strays = {dt.date(1970, 1, 1): 9, last + dt.timedelta(365): 1, dt.date(2099, 1, 1): 5}
    assert learning.calendar_ends(days | strays) == (first, last)
    later = {last + dt.timedelta(60 + n): 1 for n in range(90)}
    assert learning.calendar_ends(days | later) == (first, max(later))


def test_anomaly_scores_follow_the_share_of_a_shape(spark, root):
    rows = learning.run_segment_anomaly_scores(spark, root).collect()
    assert len(rows) == read_bookings(spark, root).count()
    shapes = Counter(r.shape for r in rows)
    assert len(shapes) > 3
    for r in rows:
        assert r.shape_rows == shapes[r.shape]
        assert r.anomaly_score == pytest.approx(-math.log10(shapes[r.shape] / len(rows)))
