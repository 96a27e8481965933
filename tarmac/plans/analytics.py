"""Booking analytics over the enriched segment rows and the raw bookings.

All reports group on small keys (countries, regions, routes, days), so they
are planned as map-side-combined aggregates. Distinct booking counts first
reduce to (key, booking id) pairs, which spreads a hot key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.timestamps import parse_booking_time
from tarmac.operators.relational import lookup
from tarmac.plans.models import (
    STG_TRANSACTIONS_SQL,
    TRANSACTIONS_ENRICHED_SQL,
    country_bookings_summary,
    enriched_base_from,
    enriched_from,
    stg_locations,
    stg_transactions,
)
from tarmac.sources.tables import read_airports, read_bookings


def bookings_by(enriched: DataFrame, keys: list[str], avg_name: str | None = "avg_segments") -> DataFrame:
    """Distinct bookings overall and per journey type (and optionally the row-weighted
    mean of NumberOfSegments) for every value of ``keys``; NULL keys are groups."""
    sums = [F.count(F.lit(1)).alias("n_rows"), F.sum("NumberOfSegments").alias("segment_sum")] if avg_name else []
    per_id = enriched.groupBy(*keys, "UniqueId").agg(
        *sums,
        F.bool_or(F.col("JourneyType") == "Domestic").alias("has_domestic"),
        F.bool_or(F.col("JourneyType") == "International").alias("has_international"),
    )
    known = F.col("UniqueId").isNotNull()
    aggregates = [
        F.count("UniqueId").alias("bookings"),
        F.count_if(known & F.col("has_domestic")).alias("domestic"),
        F.count_if(known & F.col("has_international")).alias("international"),
    ]
    if avg_name:
        aggregates.append((F.sum("segment_sum") / F.sum("n_rows")).cast("double").alias(avg_name))
    return per_id.groupBy(*keys).agg(*aggregates)


def destination_country_summary(enriched: DataFrame) -> DataFrame:
    return country_bookings_summary(
        enriched, "DestinationCountry", ("bookings", "domestic", "international", "avg_segments")
    )


def country_pair_matrix(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("OriginCountry", "DestinationCountry").agg(
        F.count_distinct("UniqueId").alias("bookings"), F.count(F.lit(1)).alias("segment_rows")
    )


def route_counts(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("OriginAirportCode", "DestinationAirportCode").agg(
        F.count_distinct("UniqueId").alias("bookings"),
        F.max("NumberOfPassengers").alias("max_passengers"),
    )


def airport_traffic(staging: DataFrame) -> DataFrame:
    """Per airport code ('' included): departures, arrivals and passengers departing."""
    ends = F.array(
        F.struct(F.col("DepartureAirportCode").alias("code"), F.lit(True).alias("leaves")),
        F.struct(F.col("ArrivalAirportCode").alias("code"), F.lit(False).alias("leaves")),
    )
    # Both ends come from one pass, so the bookings are parsed once.
    uses = staging.select("NumberOfPassengers", F.explode(ends).alias("end")).select("end.*", "NumberOfPassengers")
    leaving = F.sum(F.when(F.col("leaves"), F.col("NumberOfPassengers").cast("bigint")))
    return uses.groupBy("code").agg(
        F.count_if("leaves").alias("departures"),
        F.count_if(~F.col("leaves")).alias("arrivals"),
        F.coalesce(leaving, F.lit(0)).cast("bigint").alias("passengers_departing"),
    )


def monthly_country_summary(enriched: DataFrame) -> DataFrame:
    with_month = enriched.withColumn("month", F.trunc(F.col("TransactionDateUTC").cast("date"), "month"))
    return bookings_by(with_month, ["month", "OriginCountry"]).select(
        "month", "OriginCountry", "bookings", "domestic", "international", "avg_segments"
    )


def daily_bookings(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(F.col("TransactionDateUTC").cast("date").alias("day")).agg(
        F.count_distinct("UniqueId").alias("bookings"), F.count(F.lit(1)).alias("segment_rows")
    )


def passengers_by_country(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("OriginCountry").agg(
        F.sum("NumberOfPassengers").cast("bigint").alias("passenger_segments"),
        F.count_if(F.col("NumberOfPassengers").isNull()).alias("rows_without_count"),
    )


def with_origin_region(enriched: DataFrame, locations: DataFrame) -> DataFrame:
    return lookup(enriched, locations, "OriginAirportCode", "AirportCode", {"Region": "OriginRegion"})


def region_summary(enriched: DataFrame, locations: DataFrame) -> DataFrame:
    return bookings_by(with_origin_region(enriched, locations), ["OriginRegion"], avg_name=None)


def region_country_rollup(enriched: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct bookings per (region, country), per region and overall (ROLLUP)."""
    rows = with_origin_region(enriched, locations)
    pairs = rows.select("OriginRegion", "OriginCountry", "UniqueId")
    rolled = pairs.rollup("OriginRegion", "OriginCountry").agg(
        F.count_distinct("UniqueId").alias("bookings"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("country"))
        .when(F.col("_gid") == 1, F.lit("region"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(level.alias("level"), "OriginRegion", "OriginCountry", "bookings")


def top_routes_per_country(enriched: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` busiest airport routes of each origin country by distinct bookings."""
    routes = enriched.groupBy("OriginCountry", "OriginAirportCode", "DestinationAirportCode").agg(
        F.count_distinct("UniqueId").alias("bookings")
    )
    order = Window.partitionBy("OriginCountry").orderBy(
        F.desc("bookings"), F.asc_nulls_last("OriginAirportCode"), F.asc_nulls_last("DestinationAirportCode")
    )
    ranked = routes.withColumn("route_rank", F.row_number().over(order))
    return ranked.where(F.col("route_rank") <= top).select(
        "OriginCountry", "route_rank", "OriginAirportCode", "DestinationAirportCode", "bookings"
    )


def booking_hour_profile(bookings: DataFrame) -> DataFrame:
    """Distinct bookings per (ISO weekday, UTC hour) of the booking time."""
    timed = bookings.select("UniqueId", parse_booking_time(F.col("TransactionDateUTC")).alias("t")).where(
        F.col("t").isNotNull() & F.col("UniqueId").isNotNull()
    )
    return timed.groupBy(
        (F.weekday("t") + 1).cast("int").alias("weekday"), F.hour("t").cast("int").alias("hour")
    ).agg(F.count_distinct("UniqueId").alias("bookings"))


def _micros_between(earlier, later):
    return F.timestamp_diff("MICROSECOND", earlier, later)


def inter_booking_gap(bookings: DataFrame) -> DataFrame:
    """Per origin airport: events, longest gap in whole seconds between consecutive
    booking times, and the first and last time.

    The ordered scan is split by (airport, day): gaps are measured inside each
    day bucket with a window, then between the last time of one non-empty
    bucket and the first of the next, on one small row per bucket. A hub
    airport is therefore spread over its days instead of sorted in one task.
    """
    events = (
        bookings.select(
            "OriginAirportCode", "UniqueId", parse_booking_time(F.col("TransactionDateUTC")).alias("t")
        )
        .where(F.col("OriginAirportCode").isNotNull() & F.col("UniqueId").isNotNull() & F.col("t").isNotNull())
        .distinct()
        .withColumn("day", F.col("t").cast("date"))
    )
    in_day = Window.partitionBy("OriginAirportCode", "day").orderBy("t")
    gaps = events.withColumn("gap", _micros_between(F.lag("t").over(in_day), F.col("t")))
    buckets = gaps.groupBy("OriginAirportCode", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
        F.max("gap").alias("inner_gap"),
    )
    across = Window.partitionBy("OriginAirportCode").orderBy("day")
    linked = buckets.withColumn("prev_last", F.lag("last_t").over(across)).withColumn(
        "outer_gap", _micros_between(F.col("prev_last"), F.col("first_t"))
    )
    per_airport = linked.groupBy("OriginAirportCode").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.greatest(F.max("inner_gap"), F.max("outer_gap")).alias("max_gap_micros"),
        F.min("first_t").alias("first_time"),
        F.max("last_t").alias("last_time"),
    )
    return per_airport.select(
        "OriginAirportCode",
        "events",
        F.floor(F.col("max_gap_micros") / F.lit(1_000_000)).cast("bigint").alias("max_gap_seconds"),
        "first_time",
        "last_time",
    )


# -- jobs ---------------------------------------------------------------------


def run_destination_country_summary(spark: SparkSession, root: str) -> DataFrame:
    return destination_country_summary(enriched_from(spark, root))


def run_country_pair_matrix(spark: SparkSession, root: str) -> DataFrame:
    return country_pair_matrix(enriched_base_from(spark, root))


def run_route_counts(spark: SparkSession, root: str) -> DataFrame:
    return route_counts(enriched_base_from(spark, root))


def run_airport_traffic(spark: SparkSession, root: str) -> DataFrame:
    return airport_traffic(stg_transactions(read_bookings(spark, root)))


def run_monthly_country_summary(spark: SparkSession, root: str) -> DataFrame:
    return monthly_country_summary(enriched_from(spark, root))


def run_daily_bookings(spark: SparkSession, root: str) -> DataFrame:
    return daily_bookings(enriched_base_from(spark, root))


def run_passengers_by_country(spark: SparkSession, root: str) -> DataFrame:
    return passengers_by_country(enriched_base_from(spark, root))


def run_region_summary(spark: SparkSession, root: str) -> DataFrame:
    return region_summary(enriched_base_from(spark, root), stg_locations(read_airports(spark, root)))


def run_region_country_rollup(spark: SparkSession, root: str) -> DataFrame:
    return region_country_rollup(enriched_base_from(spark, root), stg_locations(read_airports(spark, root)))


def run_top_routes_per_country(spark: SparkSession, root: str) -> DataFrame:
    return top_routes_per_country(enriched_base_from(spark, root))


def run_booking_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    return booking_hour_profile(read_bookings(spark, root))


def run_inter_booking_gap(spark: SparkSession, root: str) -> DataFrame:
    return inter_booking_gap(read_bookings(spark, root))


# -- reference SQL (DuckDB) ---------------------------------------------------

_E = f"WITH e AS ({TRANSACTIONS_ENRICHED_SQL})"

DESTINATION_COUNTRY_SUMMARY_SQL = f"""{_E}
SELECT DestinationCountry, count(DISTINCT UniqueId) AS bookings,
       count(DISTINCT CASE WHEN JourneyType = 'Domestic' THEN UniqueId END) AS domestic,
       count(DISTINCT CASE WHEN JourneyType = 'International' THEN UniqueId END) AS international,
       avg(NumberOfSegments) AS avg_segments
FROM e GROUP BY DestinationCountry
"""

COUNTRY_PAIR_MATRIX_SQL = f"""{_E}
SELECT OriginCountry, DestinationCountry, count(DISTINCT UniqueId) AS bookings, count(*) AS segment_rows
FROM e GROUP BY OriginCountry, DestinationCountry
"""

ROUTE_COUNTS_SQL = f"""{_E}
SELECT OriginAirportCode, DestinationAirportCode, count(DISTINCT UniqueId) AS bookings,
       max(NumberOfPassengers) AS max_passengers
FROM e GROUP BY OriginAirportCode, DestinationAirportCode
"""

AIRPORT_TRAFFIC_SQL = f"""
WITH s AS ({STG_TRANSACTIONS_SQL}),
c AS (
  SELECT DepartureAirportCode AS code, 1 AS dep, 0 AS arr, NumberOfPassengers AS pax FROM s
  UNION ALL SELECT ArrivalAirportCode, 0, 1, NULL FROM s
)
SELECT code, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals, coalesce(sum(pax), 0)::BIGINT AS passengers_departing
FROM c GROUP BY code
"""

MONTHLY_COUNTRY_SUMMARY_SQL = f"""{_E}
SELECT date_trunc('month', TransactionDateUTC)::DATE AS month, OriginCountry,
       count(DISTINCT UniqueId) AS bookings,
       count(DISTINCT CASE WHEN JourneyType = 'Domestic' THEN UniqueId END) AS domestic,
       count(DISTINCT CASE WHEN JourneyType = 'International' THEN UniqueId END) AS international,
       avg(NumberOfSegments) AS avg_segments
FROM e GROUP BY 1, 2
"""

DAILY_BOOKINGS_SQL = f"""{_E}
SELECT TransactionDateUTC::DATE AS day, count(DISTINCT UniqueId) AS bookings, count(*) AS segment_rows
FROM e GROUP BY 1
"""

PASSENGERS_BY_COUNTRY_SQL = f"""{_E}
SELECT OriginCountry, sum(NumberOfPassengers)::BIGINT AS passenger_segments,
       count(*) FILTER (WHERE NumberOfPassengers IS NULL) AS rows_without_count
FROM e GROUP BY OriginCountry
"""

REGION_SUMMARY_SQL = f"""{_E}
SELECT a.Region AS OriginRegion, count(DISTINCT e.UniqueId) AS bookings,
       count(DISTINCT CASE WHEN JourneyType = 'Domestic' THEN e.UniqueId END) AS domestic,
       count(DISTINCT CASE WHEN JourneyType = 'International' THEN e.UniqueId END) AS international
FROM e LEFT JOIN airports a ON e.OriginAirportCode = a.AirportCode
GROUP BY a.Region
"""

REGION_COUNTRY_ROLLUP_SQL = f"""{_E},
r AS (SELECT a.Region AS OriginRegion, e.OriginCountry, e.UniqueId FROM e LEFT JOIN airports a ON e.OriginAirportCode = a.AirportCode)
SELECT 'country' AS level, OriginRegion, OriginCountry, count(DISTINCT UniqueId) AS bookings FROM r GROUP BY OriginRegion, OriginCountry
UNION ALL SELECT 'region', OriginRegion, NULL, count(DISTINCT UniqueId) FROM r GROUP BY OriginRegion
UNION ALL SELECT 'all', NULL, NULL, count(DISTINCT UniqueId) FROM r
"""

TOP_ROUTES_PER_COUNTRY_SQL = f"""{_E},
r AS (SELECT OriginCountry, OriginAirportCode, DestinationAirportCode, count(DISTINCT UniqueId) AS bookings
      FROM e GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY OriginCountry ORDER BY bookings DESC,
        OriginAirportCode ASC NULLS LAST, DestinationAirportCode ASC NULLS LAST)::INTEGER AS route_rank FROM r)
SELECT OriginCountry, route_rank, OriginAirportCode, DestinationAirportCode, bookings FROM k WHERE route_rank <= 3
"""

_TIMED_SQL = r"""
SELECT *, CASE WHEN regexp_full_match(regexp_replace(regexp_replace(TransactionDateUTC, '\s*UTC\s*', '', 'g'), '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
  THEN try_cast(regexp_replace(regexp_replace(regexp_replace(TransactionDateUTC, '\s*UTC\s*', '', 'g'), '^\s+|\s+$', '', 'g'), '(\.\d{3})\d+$', '\1') AS TIMESTAMP) END AS t
FROM bookings
"""

BOOKING_HOUR_PROFILE_SQL = f"""
SELECT isodow(t)::INTEGER AS weekday, hour(t)::INTEGER AS hour, count(DISTINCT UniqueId) AS bookings
FROM ({_TIMED_SQL}) b WHERE t IS NOT NULL AND UniqueId IS NOT NULL GROUP BY 1, 2
"""

INTER_BOOKING_GAP_SQL = f"""
WITH ev AS (SELECT DISTINCT OriginAirportCode, UniqueId, t FROM ({_TIMED_SQL}) b
            WHERE OriginAirportCode IS NOT NULL AND UniqueId IS NOT NULL AND t IS NOT NULL),
g AS (SELECT *, date_diff('microsecond', lag(t) OVER (PARTITION BY OriginAirportCode ORDER BY t), t) AS gap FROM ev)
SELECT OriginAirportCode, count(*) AS events, floor(max(gap) / 1000000)::BIGINT AS max_gap_seconds,
       min(t) AS first_time, max(t) AS last_time
FROM g GROUP BY OriginAirportCode
"""
