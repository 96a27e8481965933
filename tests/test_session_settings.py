"""Results do not depend on the session's ANSI mode or time zone."""

import pytest

import landing_oracle as ref
from compare import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark
from tarmac.plans import analytics, checks, models, segments
from tarmac.sources import landing
from tarmac.sources.tables import read_landing_files
from tarmac.streaming import bookings as streamed

JOBS = [
    (models.run_country_summary, models.COUNTRY_SUMMARY_SQL),
    (segments.run_int_or_null, segments.INT_OR_NULL_SQL),
    (checks.run_segment_quarantine, checks.SEGMENT_QUARANTINE_SQL),
    (analytics.run_booking_hour_profile, analytics.BOOKING_HOUR_PROFILE_SQL),
    (analytics.run_inter_booking_gap, analytics.INTER_BOOKING_GAP_SQL),
    (streamed.run_stream_hourly_bookings, streamed.STREAM_HOURLY_BOOKINGS_SQL),
]


@pytest.fixture(params=[("spark.sql.ansi.enabled", "false"), ("spark.sql.session.timeZone", "America/New_York")])
def setting(spark, request):
    key, value = request.param
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    yield request.param
    spark.conf.set(key, before)


def test_jobs_under_setting(spark, data_dir, setting):
    root = f"{data_dir}/odd"
    con = duckdb_over(root)
    for job, sql in JOBS:
        assert_same_rows(rows_of_spark(job(spark, root)), rows_of_duckdb(con, sql))


def test_landed_reading_under_setting(spark, data_dir, setting):
    root = f"{data_dir}/odd"
    lines = read_landing_files(spark, root)
    parsed = landing.parse_versions(landing.lines_of(lines, landing.json_manifest(lines)))
    got = {r.path: (r.layout, r.status, r.records) for r in parsed.status.collect()}
    expected = {}
    for (path, _), lines_ in ref.current(ref.load_versions(root)).items():
        if path.endswith(".json"):
            layout, status, records = ref.read_auto(lines_)
            expected[path] = (layout, status, None if records is None else len(records))
    assert got == expected
