"""Reports against plain-Python versions that share no SQL with the library."""

import json
import math
from collections import defaultdict

import duckdb
import pytest

import landing_oracle as ref
from tarmac.plans import catalog, conformed, inbox, models, paths

ROOTS = ["sf0.001", "odd"]


def table(root, name, columns="*"):
    return duckdb.sql(f"SELECT {columns} FROM read_parquet('{root}/{name}.parquet')").fetchall()


def elements(text):
    try:
        value = json.loads(text or "[]")
    except ValueError:
        return []
    return value if isinstance(value, list) else []


def text_of(element, key):
    value = element.get(key) if isinstance(element, dict) else None
    return value if isinstance(value, str) else ""


def close(found, expected):
    """Equal keys, and equal values up to the rounding of sums."""
    assert set(found) == set(expected)
    for key, own in expected.items():
        assert all((a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9)) for a, b in zip(found[key], own, strict=True)), key


@pytest.mark.parametrize("scale", ROOTS)
def test_route_path_shares(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    by_path, by_route = defaultdict(set), defaultdict(set)
    for uid, segment in table(root, "bookings", "UniqueId, Segment"):
        out = [e for e in elements(segment) if isinstance(e, dict) and e.get("LegNumber") in ("1", 1, "+1", "01")]
        codes = [(text_of(e, "DepartureAirportCode"), text_of(e, "ArrivalAirportCode")) for e in out]
        if uid is None or not codes or any("" in c for c in codes) or any(a[1] != b[0] for a, b in zip(codes, codes[1:])):
            continue
        route = codes[0][0], codes[-1][1]
        by_path[*route, len(codes) - 1, "-".join([c[0] for c in codes] + [route[1]])].add(uid)
        by_route[route].add(uid)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in paths.run_route_path_shares(spark, root).collect()}
    close(found, {k: (len(ids), len(ids) / len(by_route[k[:2]])) for k, ids in by_path.items()})
    assert any(r[1] < 1 for r in found.values())


@pytest.mark.parametrize("scale", ROOTS)
def test_model_column_profile(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    found = {tuple(r)[:4]: tuple(r)[4:] for r in catalog.run_model_column_profile(spark, root).collect()}
    models_ = {
        "stg_locations": models.run_stg_locations,
        "stg_transactions": models.run_stg_transactions,
        "int_transactions_enriched": models.run_transactions_enriched,
        "mart_transactions_summary": models.run_country_summary,
    }
    expected = {}
    for name, run in models_.items():
        df = run(spark, root)
        for i, (column, own) in enumerate(zip(df.columns, zip(*df.collect(), strict=True), strict=True)):
            held = [v for v in own if v is not None]
            expected[name, column, i + 1, df.dtypes[i][1]] = (len(own), len(own) - len(held), len(set(held)))
    assert found == expected
    nothing = catalog.column_profile({"empty": spark.createDataFrame([], "a int, b string")}).collect()
    assert sorted(tuple(r) for r in nothing) == [("empty", "a", 1, "int", 0, 0, 0), ("empty", "b", 2, "string", 0, 0, 0)]


@pytest.mark.parametrize("scale", ROOTS)
def test_landing_fare_revenue(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    best = {}
    for (path, landed_at), lines in ref.load_versions(root).items():
        _, status, records = ref.read_auto(lines)
        for n, record in enumerate(records if path.endswith(".json") and status == "ok" else []):
            uid = record.get("UniqueId") if isinstance(record, dict) else None
            if isinstance(uid, str) and uid:
                best[uid] = max(best.get(uid, ((landed_at, path, n), record)), ((landed_at, path, n), record), key=lambda x: x[0])
    countries = defaultdict(set)
    for code, country in table(root, "airports", "AirportCode, CountryName"):
        countries[code].add(country)
    sums = defaultdict(list)
    for _, record in best.values():
        fare = record.get("Fare")
        amount = fare.get("Amount") if isinstance(fare, dict) else None
        if isinstance(amount, (int, float)) and not isinstance(amount, bool) and not math.isnan(amount):
            origin = record.get("OriginAirportCode")
            currency = fare.get("Currency") if isinstance(fare.get("Currency"), str) else None
            for country in countries.get(origin, {None}) if isinstance(origin, str) else {None}:
                sums[country, currency].append(amount)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in inbox.run_landing_fare_revenue(spark, root).collect()}
    close(found, {k: (len(v), math.fsum(v), math.fsum(v) / len(v)) for k, v in sums.items()})
    assert found


@pytest.mark.parametrize("scale", ROOTS)
def test_country_summary_restated(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"

    def clean(text):
        return (text or "").strip().upper() or None

    sides = defaultdict(lambda: {"ids": set(), "domestic": set(), "segments": [], "clean": [], "disputed": 0})
    for r in models.run_transactions_enriched(spark, root).collect():
        own = sides[clean(r.OriginCountry)]
        own["segments"].append(r.NumberOfSegments)
        own["ids"].add(r.UniqueId)
        if r.JourneyType == "Domestic":
            own["domestic"].add(r.UniqueId)
    claims = defaultdict(set)
    for code, country in table(root, "airports", "AirportCode, CountryName"):
        if clean(code) and clean(country):
            claims[clean(code)].add(clean(country))
    for r in conformed.run_conformed_bookings(spark, root).collect():
        sides[r.origin_country]["clean"].append(r)
        for country in claims[r.origin] if r.origin_country is None else ():
            sides[country]["disputed"] += 1
    expected = {}
    for country, s in sides.items():
        flown = [r.n_segments for r in s["clean"] if r.n_segments]
        expected[(country,)] = (
            len(s["ids"] - {None}), len(s["clean"]), s["disputed"], len(s["domestic"] - {None}),
            sum(r.journey_type == "Domestic" for r in s["clean"]),
            sum(s["segments"]) / len(s["segments"]) if s["segments"] else None, sum(flown) / len(flown) if flown else None,
        )
    close({(r.country,): tuple(r)[1:] for r in conformed.run_country_summary_restated(spark, root).collect()}, expected)
