"""Every job with reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from compare import assert_same_rows, data_root, duckdb_over, rows_of_duckdb, rows_of_spark
from tarmac.plans import analytics, checks, cleaning, inbox, models, network, pipeline, segments
from tarmac.streaming import bookings as streamed

CASES = [
    (models.run_stg_locations, models.STG_LOCATIONS_SQL),
    (models.run_stg_transactions, models.STG_TRANSACTIONS_SQL),
    (models.run_transactions_enriched, models.TRANSACTIONS_ENRICHED_SQL),
    (models.run_country_summary, models.COUNTRY_SUMMARY_SQL),
    (models.run_journey_type_split, models.JOURNEY_TYPE_SPLIT_SQL),
    (segments.run_json_array_elements, segments.JSON_ARRAY_ELEMENTS_SQL),
    (segments.run_json_string_field, segments.JSON_STRING_FIELD_SQL),
    (segments.run_int_or_null, segments.INT_OR_NULL_SQL),
    (segments.run_classify_journey, segments.CLASSIFY_JOURNEY_SQL),
    (segments.run_window_count_distinct, segments.WINDOW_COUNT_DISTINCT_SQL),
    (segments.run_count_distinct_if, segments.COUNT_DISTINCT_IF_SQL),
    (segments.run_segment_continuity_check, segments.SEGMENT_CONTINUITY_CHECK_SQL),
    (segments.run_connection_airports, segments.CONNECTION_AIRPORTS_SQL),
    (segments.run_true_segment_count_gap, segments.TRUE_SEGMENT_COUNT_GAP_SQL),
    (analytics.run_destination_country_summary, analytics.DESTINATION_COUNTRY_SUMMARY_SQL),
    (analytics.run_route_counts, analytics.ROUTE_COUNTS_SQL),
    (analytics.run_airport_traffic, analytics.AIRPORT_TRAFFIC_SQL),
    (analytics.run_monthly_country_summary, analytics.MONTHLY_COUNTRY_SUMMARY_SQL),
    (analytics.run_region_country_rollup, analytics.REGION_COUNTRY_ROLLUP_SQL),
    (analytics.run_top_routes_per_country, analytics.TOP_ROUTES_PER_COUNTRY_SQL),
    (analytics.run_booking_hour_profile, analytics.BOOKING_HOUR_PROFILE_SQL),
    (analytics.run_inter_booking_gap, analytics.INTER_BOOKING_GAP_SQL),
    (checks.run_check_unique, checks.CHECK_UNIQUE_SQL),
    (checks.run_airport_conflicts, checks.AIRPORT_CONFLICTS_SQL),
    (checks.run_unknown_airport_codes, checks.UNKNOWN_AIRPORT_CODES_SQL),
    (checks.run_itinerary_consistency_check, checks.ITINERARY_CONSISTENCY_CHECK_SQL),
    (checks.run_duplicate_booking_report, checks.DUPLICATE_BOOKING_REPORT_SQL),
    (cleaning.run_strip_utc_marker, cleaning.STRIP_UTC_MARKER_SQL),
    (cleaning.run_detect_datetime_columns, cleaning.DETECT_DATETIME_COLUMNS_SQL),
    (cleaning.run_head_non_null, cleaning.HEAD_NON_NULL_SQL),
    (pipeline.run_staging_check_report, pipeline.staging_check_report_sql()),
    (pipeline.run_refresh_booking_analytics, models.COUNTRY_SUMMARY_SQL),
    (segments.run_explode_segments, segments.EXPLODE_SEGMENTS_SQL),
    (checks.run_airport_code_repairs, checks.AIRPORT_CODE_REPAIRS_SQL),
    (checks.run_trip_type_labels, checks.TRIP_TYPE_LABELS_SQL),
    (pipeline.run_publish_model_tables, pipeline.model_row_counts_sql("table_name")),
    (pipeline.run_publish_model_views, pipeline.model_row_counts_sql("view_name")),
    (inbox.run_latest_landing_per_path, inbox.LATEST_LANDING_PER_PATH_SQL),
    (inbox.run_json_manifest, inbox.JSON_MANIFEST_SQL),
    (inbox.run_table_name_map, inbox.TABLE_NAME_MAP_SQL),
    (checks.run_booking_versions_latest, checks.BOOKING_VERSIONS_LATEST_SQL),
    (checks.run_trip_type_consistency, checks.TRIP_TYPE_CONSISTENCY_SQL),
    (checks.run_segment_quarantine, checks.SEGMENT_QUARANTINE_SQL),
    (network.run_hops_from_hub, network.HOPS_FROM_HUB_SQL),
    (segments.run_lookup_origin_country, segments.LOOKUP_ORIGIN_COUNTRY_SQL),
    (segments.run_lookup_destination_country, segments.LOOKUP_DESTINATION_COUNTRY_SQL),
    (checks.run_check_not_null, checks.CHECK_NOT_NULL_SQL),
    (checks.run_distinct_rows, checks.DISTINCT_ROWS_SQL),
    (analytics.run_country_pair_matrix, analytics.COUNTRY_PAIR_MATRIX_SQL),
    (analytics.run_daily_bookings, analytics.DAILY_BOOKINGS_SQL),
    (analytics.run_passengers_by_country, analytics.PASSENGERS_BY_COUNTRY_SQL),
    (analytics.run_region_summary, analytics.REGION_SUMMARY_SQL),
    (streamed.run_stream_country_summary, models.COUNTRY_SUMMARY_SQL),
    (streamed.run_stream_route_counts, analytics.ROUTE_COUNTS_SQL),
    (streamed.run_stream_hourly_bookings, streamed.STREAM_HOURLY_BOOKINGS_SQL),
    (streamed.run_stream_unknown_airport_alerts, streamed.STREAM_UNKNOWN_AIRPORT_ALERTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, scale, job, sql):
    root = data_root(scale) if scale != "odd" else f"{data_dir}/odd"
    con = duckdb_over(root)
    assert_same_rows(rows_of_spark(job(spark, root)), rows_of_duckdb(con, sql))


def test_ranking_order(spark, data_dir):
    root = data_root("sf0.01")
    con = duckdb_over(root)
    assert_same_rows(
        rows_of_spark(models.run_origin_country_ranking(spark, root)),
        rows_of_duckdb(con, models.ORIGIN_COUNTRY_RANKING_SQL),
        ordered=True,
    )
