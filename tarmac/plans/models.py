"""The booking models: staging, enrichment and the per-country summary.

Layers:

* ``stg_locations``      the airport dimension as it is;
* ``stg_transactions``   one typed row per flight segment of each booking row;
* ``transactions_enriched``  segment rows with both countries, the booking's
  number of distinct departure airports and the journey type, deduplicated;
* ``country_summary``    per origin country: distinct bookings, domestic and
  international bookings, and the row-weighted average segment count.

Each model is a ``DataFrame -> DataFrame`` function; the ``run_*`` functions
read the raw tables from a directory and return the model's rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.aggregates import distinct_count_per_key
from tarmac.functions.json import json_int_field, json_string_field
from tarmac.functions.timestamps import parse_booking_time
from tarmac.operators.relational import explode_json_array, lookup
from tarmac.sources.tables import read_airports, read_bookings, stored

# The raw booking columns, as they arrive.
BOOKING_SOURCE_COLUMNS = [
    "UniqueId",
    "TransactionDateUTC",
    "Itinerary",
    "OriginAirportCode",
    "DestinationAirportCode",
    "OneWayOrReturn",
    "Segment",
]
STAGING_COLUMNS = [
    "UniqueId",
    "TransactionDateUTC",
    "OriginAirportCode",
    "DestinationAirportCode",
    "Itinerary",
    "OneWayOrReturn",
    "DepartureAirportCode",
    "ArrivalAirportCode",
    "SegmentNumber",
    "LegNumber",
    "NumberOfPassengers",
]
ENRICHED_COLUMNS = STAGING_COLUMNS + [
    "OriginCountry",
    "DestinationCountry",
    "NumberOfSegments",
    "JourneyType",
]
SUMMARY_COLUMNS = [
    "OriginCountry",
    "TransactionCount",
    "DomesticTransactions",
    "InternationalTransactions",
    "AverageSegmentsPerTransaction",
]


def stg_locations(airports: DataFrame) -> DataFrame:
    """The airport dimension: three columns, no cleaning and no deduplication."""
    return airports.select("AirportCode", "CountryName", "Region")


def booking_elements(bookings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of each booking row's Segment array, with ``position`` from 1."""
    keep = keep if keep is not None else [c for c in bookings.columns if c != "Segment"]
    return explode_json_array(bookings, "Segment", keep)


def stg_transactions(bookings: DataFrame, parse_time: Callable[[Column], Column] = parse_booking_time) -> DataFrame:
    """One typed row per flight segment; bookings without segments vanish.

    ``parse_time`` reads TransactionDateUTC.
    """
    passthrough = [
        "UniqueId",
        "TransactionDateUTC",
        "OriginAirportCode",
        "DestinationAirportCode",
        "Itinerary",
        "OneWayOrReturn",
    ]
    segments = booking_elements(bookings, passthrough)
    element = F.col("element")
    return segments.select(
        "UniqueId",
        parse_time(F.col("TransactionDateUTC")).alias("TransactionDateUTC"),
        "OriginAirportCode",
        "DestinationAirportCode",
        "Itinerary",
        "OneWayOrReturn",
        json_string_field(element, "DepartureAirportCode").alias("DepartureAirportCode"),
        json_string_field(element, "ArrivalAirportCode").alias("ArrivalAirportCode"),
        json_int_field(element, "SegmentNumber").alias("SegmentNumber"),
        json_int_field(element, "LegNumber").alias("LegNumber"),
        json_int_field(element, "NumberOfPassengers").alias("NumberOfPassengers"),
    )


def journey_type(origin_country, destination_country):
    """'Domestic' when both countries are known and equal, else 'International'."""
    return F.when(origin_country == destination_country, F.lit("Domestic")).otherwise(
        F.lit("International")
    )


def with_countries(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Add OriginCountry and DestinationCountry by two left lookups on the airport table."""
    with_origin = lookup(rows, locations, "OriginAirportCode", "AirportCode", {"CountryName": "OriginCountry"})
    return lookup(
        with_origin, locations, "DestinationAirportCode", "AirportCode", {"CountryName": "DestinationCountry"}
    )


def transactions_enriched(staging: DataFrame, locations: DataFrame) -> DataFrame:
    """Segment rows with countries, distinct departures per booking id and journey type, deduplicated.

    The distinct departure count is computed as an aggregate per id and
    joined back (null ids form one group), instead of a window over the id,
    which would sort a hot id's rows in one task. The deduplication runs
    before that join; this is equivalent because the two added columns are
    functions of the id and of the countries.
    """
    return with_departure_counts(enriched_base(staging, locations))


def enriched_base(staging: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct segment rows with countries and journey type (everything but the departure count).

    An airport may be listed many times. Only its distinct countries are looked
    up, since each further match would multiply the rows before they are made distinct.
    """
    countries = locations.select("AirportCode", "CountryName").distinct()
    typed = with_countries(staging, countries).withColumn(
        "JourneyType", journey_type(F.col("OriginCountry"), F.col("DestinationCountry"))
    )
    return typed.distinct()


def with_departure_counts(rows: DataFrame) -> DataFrame:
    """Add NumberOfSegments, the distinct departure codes of each id, to distinct enriched rows.

    The rows may lack columns, other than UniqueId and DepartureAirportCode.
    """
    # Deduplicated rows keep every (id, departure) pair, so the count can be
    # taken from them. Spark cannot reuse a shuffle whose input comes from a
    # generator, so rows that are not stored are parsed once per branch.
    departures = distinct_count_per_key(
        rows, ["UniqueId"], "DepartureAirportCode", "NumberOfSegments"
    ).withColumnRenamed("UniqueId", "_id")
    # There is a count for every booking. Spark plans by the size of the compressed
    # source, which can make the counts look small enough to broadcast.
    joined = rows.join(departures.hint("merge"), rows["UniqueId"].eqNullSafe(departures["_id"]), "left")
    counted = {"NumberOfSegments": F.coalesce(F.col("NumberOfSegments"), F.lit(0)).cast("bigint").alias("NumberOfSegments")}
    order = [*STAGING_COLUMNS, "OriginCountry", "DestinationCountry", "NumberOfSegments", "JourneyType"]
    return joined.select(*[counted.get(c, c) for c in order if c in counted or c in rows.columns])


def per_country_bookings(enriched: DataFrame, country: str) -> DataFrame:
    """Reduce enriched rows to one row per (country, booking id) with row and segment sums."""
    return enriched.groupBy(country, "UniqueId").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("NumberOfSegments").alias("segment_sum"),
        F.bool_or(F.col("JourneyType") == "Domestic").alias("has_domestic"),
        F.bool_or(F.col("JourneyType") == "International").alias("has_international"),
    )


def country_bookings_summary(
    enriched: DataFrame, country: str, names: tuple[str, str, str, str]
) -> DataFrame:
    """Distinct bookings, domestic and international bookings and row-weighted mean
    of NumberOfSegments per value of ``country`` (NULL being one group).

    Two aggregation levels replace three distinct aggregates: first one row per
    (country, id), shuffled on both keys so no single country lands in one
    task, then a small map-side-combined aggregate per country.
    """
    total, domestic, international, average = names
    known = F.col("UniqueId").isNotNull()
    per_id = per_country_bookings(enriched, country)
    return per_id.groupBy(country).agg(
        F.count("UniqueId").alias(total),
        F.count_if(known & F.col("has_domestic")).alias(domestic),
        F.count_if(known & F.col("has_international")).alias(international),
        (F.sum("segment_sum") / F.sum("n_rows")).cast("double").alias(average),
    )


def country_summary(enriched: DataFrame) -> DataFrame:
    """Per origin country: distinct bookings, domestic, international and average segments."""
    return country_bookings_summary(
        enriched,
        "OriginCountry",
        ("TransactionCount", "DomesticTransactions", "InternationalTransactions", "AverageSegmentsPerTransaction"),
    )


def origin_country_ranking(enriched: DataFrame) -> DataFrame:
    """Enriched rows (segment rows, not bookings) per origin country, largest first."""
    counts = enriched.groupBy("OriginCountry").agg(F.count(F.lit(1)).alias("transaction_count"))
    return counts.orderBy(F.desc("transaction_count"), F.asc_nulls_last("OriginCountry"))


def journey_type_split(enriched: DataFrame) -> DataFrame:
    """Enriched rows per journey type."""
    counts = enriched.groupBy("JourneyType").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.asc_nulls_last("JourneyType"))


def segment_distribution(enriched: DataFrame) -> DataFrame:
    """Enriched rows per NumberOfSegments value."""
    counts = enriched.groupBy(F.col("NumberOfSegments").alias("num_segments")).agg(
        F.count(F.lit(1)).alias("transaction_count")
    )
    return counts.orderBy(F.asc_nulls_last("num_segments"))


# -- jobs over a directory of raw tables --------------------------------------


def enriched_from(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Enriched rows with the departure count, which needs them twice: they are stored in between.

    Only the named columns (all if none is named) and those that the count needs are stored.
    """
    rows = enriched_base_from(spark, root)
    if columns:
        rows = rows.select("UniqueId", "DepartureAirportCode", *columns)
    return with_departure_counts(stored(rows, "enriched"))


def enriched_base_from(spark: SparkSession, root: str) -> DataFrame:
    """Enriched rows for reports that don't use the departure count: bookings are read and parsed once."""
    return enriched_base(stg_transactions(read_bookings(spark, root)), stg_locations(read_airports(spark, root)))


def run_stg_locations(spark: SparkSession, root: str) -> DataFrame:
    return stg_locations(read_airports(spark, root))


def run_stg_transactions(spark: SparkSession, root: str) -> DataFrame:
    return stg_transactions(read_bookings(spark, root))


def run_transactions_enriched(spark: SparkSession, root: str) -> DataFrame:
    return enriched_from(spark, root)


def run_country_summary(spark: SparkSession, root: str) -> DataFrame:
    return country_summary(enriched_from(spark, root, "OriginCountry", "JourneyType"))


def run_origin_country_ranking(spark: SparkSession, root: str) -> DataFrame:
    return origin_country_ranking(enriched_base_from(spark, root))


def run_journey_type_split(spark: SparkSession, root: str) -> DataFrame:
    return journey_type_split(enriched_base_from(spark, root))


def run_segment_distribution(spark: SparkSession, root: str) -> DataFrame:
    return segment_distribution(enriched_from(spark, root, "JourneyType"))


# -- reference SQL (DuckDB) over tables registered as bookings and airports ---

# Segment elements of each booking row: the row id, 0-based index and element JSON.
SEGMENT_ELEMENTS_SQL = r"""
SELECT b.*, i AS idx, json_extract(b.Segment, '$[' || i || ']') AS e
FROM (
  SELECT *, row_number() OVER () AS rid,
         CASE WHEN json_valid(Segment) AND json_type(Segment) = 'ARRAY' THEN json_array_length(Segment) ELSE 0 END AS n_el
  FROM bookings
) b, LATERAL (SELECT unnest(range(b.n_el::BIGINT)) AS i) r
"""


def _sql_string(key: str) -> str:
    return (
        f"CASE WHEN json_type(e, '$.{key}') = 'VARCHAR' THEN json_extract_string(e, '$.{key}') ELSE '' END"
    )


def _sql_int(key: str) -> str:
    text = f"json_extract_string(e, '$.{key}')"
    return (
        f"CASE WHEN json_type(e, '$.{key}') = 'VARCHAR' AND regexp_full_match({text}, '[+-]?[0-9]+') "
        f"THEN try_cast({text} AS INTEGER) "
        f"WHEN json_type(e, '$.{key}') IN ('BIGINT', 'UBIGINT') THEN try_cast({text} AS INTEGER) END"
    )


# Booking time text parsed as the staging model does.
BOOKING_TIME_SQL = r"""CASE WHEN regexp_full_match(regexp_replace(regexp_replace(TransactionDateUTC, '\s*UTC\s*', '', 'g'), '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
  THEN try_cast(regexp_replace(regexp_replace(regexp_replace(TransactionDateUTC, '\s*UTC\s*', '', 'g'), '^\s+|\s+$', '', 'g'), '(\.\d{3})\d+$', '\1') AS TIMESTAMP) END"""

STG_TRANSACTIONS_SQL = f"""
SELECT UniqueId, {BOOKING_TIME_SQL} AS TransactionDateUTC, OriginAirportCode, DestinationAirportCode,
       Itinerary, OneWayOrReturn,
       {_sql_string('DepartureAirportCode')} AS DepartureAirportCode,
       {_sql_string('ArrivalAirportCode')} AS ArrivalAirportCode,
       {_sql_int('SegmentNumber')} AS SegmentNumber,
       {_sql_int('LegNumber')} AS LegNumber,
       {_sql_int('NumberOfPassengers')} AS NumberOfPassengers
FROM ({SEGMENT_ELEMENTS_SQL}) s
"""

STG_LOCATIONS_SQL = "SELECT AirportCode, CountryName, Region FROM airports"

TRANSACTIONS_ENRICHED_SQL = f"""
WITH stg AS ({STG_TRANSACTIONS_SQL}),
j AS (
  SELECT s.*, o.CountryName AS OriginCountry, d.CountryName AS DestinationCountry
  FROM stg s
  LEFT JOIN airports o ON s.OriginAirportCode = o.AirportCode
  LEFT JOIN airports d ON s.DestinationAirportCode = d.AirportCode
),
n AS (SELECT UniqueId, count(DISTINCT DepartureAirportCode) AS NumberOfSegments FROM stg GROUP BY UniqueId)
SELECT DISTINCT j.*, n.NumberOfSegments,
       CASE WHEN j.OriginCountry = j.DestinationCountry THEN 'Domestic' ELSE 'International' END AS JourneyType
FROM j JOIN n ON j.UniqueId IS NOT DISTINCT FROM n.UniqueId
"""

COUNTRY_SUMMARY_SQL = f"""
WITH e AS ({TRANSACTIONS_ENRICHED_SQL})
SELECT OriginCountry,
       count(DISTINCT UniqueId) AS TransactionCount,
       count(DISTINCT CASE WHEN JourneyType = 'Domestic' THEN UniqueId END) AS DomesticTransactions,
       count(DISTINCT CASE WHEN JourneyType = 'International' THEN UniqueId END) AS InternationalTransactions,
       avg(NumberOfSegments) AS AverageSegmentsPerTransaction
FROM e GROUP BY OriginCountry
"""

ORIGIN_COUNTRY_RANKING_SQL = f"""
WITH e AS ({TRANSACTIONS_ENRICHED_SQL})
SELECT OriginCountry, count(*) AS transaction_count FROM e GROUP BY OriginCountry
ORDER BY transaction_count DESC, OriginCountry ASC NULLS LAST
"""

JOURNEY_TYPE_SPLIT_SQL = f"""
WITH e AS ({TRANSACTIONS_ENRICHED_SQL})
SELECT JourneyType, count(*) AS count FROM e GROUP BY JourneyType ORDER BY JourneyType
"""

SEGMENT_DISTRIBUTION_SQL = f"""
WITH e AS ({TRANSACTIONS_ENRICHED_SQL})
SELECT NumberOfSegments AS num_segments, count(*) AS transaction_count FROM e
GROUP BY NumberOfSegments ORDER BY num_segments
"""
