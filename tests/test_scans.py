"""Reports parse the bookings' segments no more than once."""

import re

import pytest

from tarmac.plans import analytics, checks, estimates, models

JOBS = [
    models.run_origin_country_ranking,
    models.run_journey_type_split,
    models.run_country_summary,
    models.run_segment_distribution,
    analytics.run_airport_traffic,
    checks.run_unknown_airport_codes,
    analytics.run_country_pair_matrix,
    analytics.run_daily_bookings,
    analytics.run_passengers_by_country,
    analytics.run_region_summary,
    analytics.run_region_country_rollup,
    estimates.run_approx_distinct_bookings_by_country,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_segments_are_scanned_at_most_once(spark, data_dir, job):
    plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"FileScan parquet \[[^\]]*\bSegment#", plan)
    stored = re.findall(r"steps/enriched", plan)
    assert len(scans) == (0 if stored else 1)
