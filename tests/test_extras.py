"""Graph, sketch, streaming and learning jobs against brute-force or batch results."""

import math

import numpy as np
import pytest

from compare import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark
from tarmac.plans import checks, estimates, learning, models, network
from tarmac.sources.tables import read_bookings
from tarmac.streaming import bookings as streamed


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def segment_pairs(spark, root):
    staging = models.stg_transactions(read_bookings(spark, root))
    return [tuple(r) for r in staging.select("DepartureAirportCode", "ArrivalAirportCode").collect()]


def test_components_match_union_find(spark, root, segment_pairs):
    nodes = sorted({c for pair in segment_pairs for c in pair if c})
    parent = {c: c for c in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in segment_pairs:
        if a and b:
            parent[find(a)] = find(b)
    groups = {}
    for c in nodes:
        groups.setdefault(find(c), []).append(c)
    expected = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r.code: (r.component, r.size) for r in network.run_airport_components(spark, root).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark, root, segment_pairs):
    nodes = sorted({c for pair in segment_pairs for c in pair if c})
    index = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in segment_pairs:
        if a and b:
            w[index[a], index[b]] += 1
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    rank = np.full(n, 1.0 / n)
    for _ in range(5000):
        new = 0.15 / n + 0.85 * (rank @ p + rank[out == 0].sum() / n)
        if np.abs(new - rank).max() < 1e-16:
            break
        rank = new
    got = {r.code: r.rank for r in network.run_airport_rank(spark, root).collect()}
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for c in nodes:
        assert abs(got[c] - rank[index[c]]) <= 1e-6 * rank[index[c]]


def test_approx_bounds(spark, root):
    con = duckdb_over(root)
    truth = dict(rows_of_duckdb(con, f"SELECT OriginCountry, TransactionCount FROM ({models.COUNTRY_SUMMARY_SQL})"))
    got = dict(rows_of_spark(estimates.run_approx_distinct_bookings_by_country(spark, root)))
    assert set(got) == set(truth)
    for k, v in truth.items():
        assert abs(got[k] - v) <= 0.05 * v + 2


def test_quantiles_rank_error(spark, root):
    values = sorted(
        r.NumberOfPassengers
        for r in models.stg_transactions(read_bookings(spark, root)).collect()
        if r.NumberOfPassengers is not None
    )
    n = len(values)
    for r in estimates.run_approx_passenger_quantiles(spark, root).collect():
        assert sum(v <= r.value for v in values) >= (r.q - 0.01) * n
        assert sum(v >= r.value for v in values) >= (1 - r.q - 0.01) * n


@pytest.fixture()
def fresh_copy(spark, root, tmp_path):
    """A copy of the booking tables in a new folder, so streams start from fresh progress."""
    copy = str(tmp_path / "raw")
    for name in ("bookings", "airports"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{copy}/{name}.parquet")
    return copy


def test_stream_summary_equals_batch(spark, root, fresh_copy):
    con = duckdb_over(root)
    assert_same_rows(rows_of_spark(streamed.run_stream_country_summary(spark, fresh_copy)),
                     rows_of_duckdb(con, models.COUNTRY_SUMMARY_SQL))
    # A rerun resumes from its checkpoint and changes nothing.
    assert_same_rows(rows_of_spark(streamed.run_stream_country_summary(spark, fresh_copy)),
                     rows_of_duckdb(con, models.COUNTRY_SUMMARY_SQL))


def test_stream_dedup_emits_each_row_once(spark, root, fresh_copy):
    con = duckdb_over(root)
    assert_same_rows(rows_of_spark(streamed.run_stream_dedup_bookings(spark, fresh_copy)),
                     rows_of_duckdb(con, checks.DISTINCT_BOOKING_ROWS_SQL))


def test_classifier_held_out_accuracy(spark, root):
    units = learning.trip_type_classifier(read_bookings(spark, root)).where("held_out AND label_text IS NOT NULL").collect()
    assert len(units) > 50
    assert sum(u.predicted == u.label_text for u in units) >= 0.95 * len(units)
