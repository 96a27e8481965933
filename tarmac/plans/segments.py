"""Segment-level steps of the staging model, exposed one at a time.

Each function shows one step of turning a booking row's Segment JSON text
into typed segment rows: unnesting, counting elements, reading string and
integer fields, country lookups, journey classification, distinct departure
counts and per-origin distinct counts. Work that compares consecutive
segments is done on the array inside each row with higher-order functions,
so it needs no shuffle and no self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.json import element_text, json_elements, json_int_field, json_string_field
from tarmac.plans.models import (
    SEGMENT_ELEMENTS_SQL,
    STG_TRANSACTIONS_SQL,
    _sql_int,
    _sql_string,
    booking_elements,
    journey_type,
    stg_locations,
    stg_transactions,
    with_countries,
)
from tarmac.operators.relational import lookup
from tarmac.sources.tables import read_airports, read_bookings

INT_FIELDS = ["SegmentNumber", "LegNumber", "NumberOfPassengers"]


def explode_segments(bookings: DataFrame) -> DataFrame:
    """One row per Segment element: UniqueId, position from 1 and the element as JSON text.

    Object and array elements keep their source text (key order and number
    spelling as written, spacing removed) by reading the array a second way
    as ``array<string>``; string and other scalar elements are written from
    the parsed value, so a string element keeps its quotes.
    """
    with_raw = bookings.withColumn("_raw", F.from_json(F.col("Segment"), "array<string>"))
    rows = booking_elements(with_raw, ["UniqueId", "_raw"])
    element = F.col("element")
    nested = F.schema_of_variant(element).rlike("^(OBJECT|ARRAY)")
    raw_text = F.try_element_at(F.col("_raw"), F.col("position").cast("int"))
    text = F.when(nested, F.coalesce(raw_text, element_text(element))).otherwise(element_text(element))
    return rows.select("UniqueId", F.col("position").cast("int"), text.alias("element"))


def json_array_sizes(bookings: DataFrame) -> DataFrame:
    """Per booking row: the number of Segment elements, 0 for null or unusable text."""
    return bookings.select("UniqueId", F.size(json_elements(F.col("Segment"))).cast("int").alias("n_elements"))


def segment_airport_codes(bookings: DataFrame) -> DataFrame:
    """Per Segment element: departure and arrival codes, '' when missing."""
    rows = booking_elements(bookings, ["UniqueId"])
    e = F.col("element")
    return rows.select(
        "UniqueId",
        F.col("position").cast("int"),
        json_string_field(e, "DepartureAirportCode").alias("DepartureAirportCode"),
        json_string_field(e, "ArrivalAirportCode").alias("ArrivalAirportCode"),
    )


def segment_numbers(bookings: DataFrame) -> DataFrame:
    """Per Segment element: the three number fields as 32-bit integers or NULL."""
    rows = booking_elements(bookings, ["UniqueId"])
    e = F.col("element")
    return rows.select(
        "UniqueId",
        F.col("position").cast("int"),
        *[json_int_field(e, name).alias(name) for name in INT_FIELDS],
    )


def origin_countries(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    rows = lookup(bookings, airports, "OriginAirportCode", "AirportCode", {"CountryName": "OriginCountry"})
    return rows.select("UniqueId", "OriginAirportCode", "OriginCountry")


def destination_countries(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    rows = lookup(
        bookings, airports, "DestinationAirportCode", "AirportCode", {"CountryName": "DestinationCountry"}
    )
    return rows.select("UniqueId", "DestinationAirportCode", "DestinationCountry")


def classify_journeys(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    rows = with_countries(bookings, airports)
    return rows.select(
        "UniqueId",
        "OriginCountry",
        "DestinationCountry",
        journey_type(F.col("OriginCountry"), F.col("DestinationCountry")).alias("JourneyType"),
    )


def distinct_departures(staging: DataFrame) -> DataFrame:
    """Per booking id (NULL one group): distinct departure codes and staging rows.

    Spark plans the single distinct aggregate in two shuffles, the first on
    (id, code), so a hot id is spread out before it is counted.
    """
    return staging.groupBy("UniqueId").agg(
        F.count_distinct("DepartureAirportCode").alias("distinct_departures"),
        F.count(F.lit(1)).alias("segment_rows"),
    )


def return_bookings_by_origin(bookings: DataFrame) -> DataFrame:
    """Per origin airport: distinct booking ids, and those on rows labelled exactly 'Return'."""
    per_id = bookings.groupBy("OriginAirportCode", "UniqueId").agg(
        F.bool_or(F.col("OneWayOrReturn") == "Return").alias("is_return")
    )
    known = F.col("UniqueId").isNotNull()
    return per_id.groupBy("OriginAirportCode").agg(
        F.count("UniqueId").alias("bookings"),
        F.count_if(known & F.coalesce(F.col("is_return"), F.lit(False))).alias("return_bookings"),
    )


# -- consecutive segments inside each row ------------------------------------


def segment_ends(elements: Column) -> Column:
    """Array of struct(departure, arrival) with the airport codes of each element, '' when missing."""
    return F.transform(
        elements,
        lambda e: F.struct(
            json_string_field(e, "DepartureAirportCode").alias("departure"),
            json_string_field(e, "ArrivalAirportCode").alias("arrival"),
        ),
    )


def consecutive_pairs(ends: Column) -> Column:
    """Array of struct(position k, arrival of k, departure of k+1) for k = 1 .. n-1, given ``segment_ends``.

    ``ends`` should be a stored or computed column, since it is used several times.
    """
    following = F.slice(ends, 2, F.size(ends))
    return F.transform(
        following,
        lambda e, i: F.struct(
            (i + 1).alias("position"), F.get(ends, i)["arrival"].alias("arrival"), e["departure"].alias("next_departure")
        ),
    )


def booking_pairs(bookings: DataFrame, keep: list[str]) -> DataFrame:
    ends = bookings.select(*keep, segment_ends(json_elements(F.col("Segment"))).alias("_ends"))
    pairs = ends.select(*keep, F.explode(consecutive_pairs(F.col("_ends"))).alias("p"))
    return pairs.select(*keep, "p.position", "p.arrival", "p.next_departure")


def segment_breaks(bookings: DataFrame) -> DataFrame:
    """Consecutive segments that do not connect: arrival of k differs from departure of k+1."""
    pairs = booking_pairs(bookings, ["UniqueId"])
    return pairs.where(F.col("arrival") != F.col("next_departure")).select(
        "UniqueId", F.col("position").cast("int"), "arrival", "next_departure"
    )


def connections(bookings: DataFrame) -> DataFrame:
    """Per airport: connections made there and the distinct booking ids making one.

    A connection is consecutive segments meeting at a non-empty code that is
    neither the booking's origin nor its destination.
    """
    pairs = booking_pairs(bookings, ["UniqueId", "OriginAirportCode", "DestinationAirportCode"])
    code = F.col("arrival")
    made = pairs.where(
        (code == F.col("next_departure"))
        & (code != "")
        & ~code.eqNullSafe(F.col("OriginAirportCode"))
        & ~code.eqNullSafe(F.col("DestinationAirportCode"))
    )
    return made.groupBy(code.alias("code")).agg(
        F.count(F.lit(1)).alias("connections"), F.count_distinct("UniqueId").alias("bookings")
    )


def departure_count_gaps(bookings: DataFrame) -> DataFrame:
    """Distinct (id, Segment) pairs whose distinct departure count differs from their element count."""
    pairs = bookings.where(F.col("UniqueId").isNotNull()).select("UniqueId", "Segment").distinct()
    elements = json_elements(F.col("Segment"))
    departures = F.transform(elements, lambda e: json_string_field(e, "DepartureAirportCode"))
    measured = pairs.select(
        "UniqueId",
        "Segment",
        F.size(elements).cast("int").alias("elements"),
        F.size(F.array_distinct(departures)).cast("bigint").alias("distinct_departures"),
    )
    return measured.where((F.col("elements") > 0) & (F.col("elements") != F.col("distinct_departures")))


# -- jobs ---------------------------------------------------------------------


def run_explode_segments(spark: SparkSession, root: str) -> DataFrame:
    return explode_segments(read_bookings(spark, root))


def run_json_array_elements(spark: SparkSession, root: str) -> DataFrame:
    return json_array_sizes(read_bookings(spark, root))


def run_json_string_field(spark: SparkSession, root: str) -> DataFrame:
    return segment_airport_codes(read_bookings(spark, root))


def run_int_or_null(spark: SparkSession, root: str) -> DataFrame:
    return segment_numbers(read_bookings(spark, root))


def run_lookup_origin_country(spark: SparkSession, root: str) -> DataFrame:
    return origin_countries(read_bookings(spark, root), stg_locations(read_airports(spark, root)))


def run_lookup_destination_country(spark: SparkSession, root: str) -> DataFrame:
    return destination_countries(read_bookings(spark, root), stg_locations(read_airports(spark, root)))


def run_classify_journey(spark: SparkSession, root: str) -> DataFrame:
    return classify_journeys(read_bookings(spark, root), stg_locations(read_airports(spark, root)))


def run_window_count_distinct(spark: SparkSession, root: str) -> DataFrame:
    return distinct_departures(stg_transactions(read_bookings(spark, root)))


def run_count_distinct_if(spark: SparkSession, root: str) -> DataFrame:
    return return_bookings_by_origin(read_bookings(spark, root))


def run_segment_continuity_check(spark: SparkSession, root: str) -> DataFrame:
    return segment_breaks(read_bookings(spark, root))


def run_connection_airports(spark: SparkSession, root: str) -> DataFrame:
    return connections(read_bookings(spark, root))


def run_true_segment_count_gap(spark: SparkSession, root: str) -> DataFrame:
    return departure_count_gaps(read_bookings(spark, root))


# -- reference SQL (DuckDB) ---------------------------------------------------

EXPLODE_SEGMENTS_SQL = f"""
SELECT UniqueId, (idx + 1)::INTEGER AS position, e AS element FROM ({SEGMENT_ELEMENTS_SQL}) s
"""

JSON_ARRAY_ELEMENTS_SQL = """
SELECT UniqueId,
       (CASE WHEN json_valid(Segment) AND json_type(Segment) = 'ARRAY' THEN json_array_length(Segment) ELSE 0 END)::INTEGER AS n_elements
FROM bookings
"""

JSON_STRING_FIELD_SQL = f"""
SELECT UniqueId, (idx + 1)::INTEGER AS position,
       {_sql_string('DepartureAirportCode')} AS DepartureAirportCode,
       {_sql_string('ArrivalAirportCode')} AS ArrivalAirportCode
FROM ({SEGMENT_ELEMENTS_SQL}) s
"""

INT_OR_NULL_SQL = f"""
SELECT UniqueId, (idx + 1)::INTEGER AS position,
       {_sql_int('SegmentNumber')} AS SegmentNumber,
       {_sql_int('LegNumber')} AS LegNumber,
       {_sql_int('NumberOfPassengers')} AS NumberOfPassengers
FROM ({SEGMENT_ELEMENTS_SQL}) s
"""

LOOKUP_ORIGIN_COUNTRY_SQL = """
SELECT b.UniqueId, b.OriginAirportCode, a.CountryName AS OriginCountry
FROM bookings b LEFT JOIN airports a ON b.OriginAirportCode = a.AirportCode
"""

LOOKUP_DESTINATION_COUNTRY_SQL = """
SELECT b.UniqueId, b.DestinationAirportCode, a.CountryName AS DestinationCountry
FROM bookings b LEFT JOIN airports a ON b.DestinationAirportCode = a.AirportCode
"""

CLASSIFY_JOURNEY_SQL = """
SELECT b.UniqueId, o.CountryName AS OriginCountry, d.CountryName AS DestinationCountry,
       CASE WHEN o.CountryName = d.CountryName THEN 'Domestic' ELSE 'International' END AS JourneyType
FROM bookings b
LEFT JOIN airports o ON b.OriginAirportCode = o.AirportCode
LEFT JOIN airports d ON b.DestinationAirportCode = d.AirportCode
"""

WINDOW_COUNT_DISTINCT_SQL = f"""
SELECT UniqueId, count(DISTINCT DepartureAirportCode) AS distinct_departures, count(*) AS segment_rows
FROM ({STG_TRANSACTIONS_SQL}) s GROUP BY UniqueId
"""

COUNT_DISTINCT_IF_SQL = """
SELECT OriginAirportCode, count(DISTINCT UniqueId) AS bookings,
       count(DISTINCT CASE WHEN OneWayOrReturn = 'Return' THEN UniqueId END) AS return_bookings
FROM bookings GROUP BY OriginAirportCode
"""

# Consecutive element pairs of each booking row, with codes read as strings ('' when missing).
_PAIRS_SQL = f"""
WITH el AS (
  SELECT rid, UniqueId, OriginAirportCode, DestinationAirportCode, idx,
         {_sql_string('DepartureAirportCode')} AS dep, {_sql_string('ArrivalAirportCode')} AS arr
  FROM ({SEGMENT_ELEMENTS_SQL}) s
)
SELECT a.rid, a.UniqueId, a.OriginAirportCode, a.DestinationAirportCode, (a.idx + 1)::INTEGER AS position,
       a.arr AS arrival, b.dep AS next_departure
FROM el a JOIN el b ON a.rid = b.rid AND b.idx = a.idx + 1
"""

SEGMENT_CONTINUITY_CHECK_SQL = f"""
SELECT UniqueId, position, arrival, next_departure FROM ({_PAIRS_SQL}) p WHERE arrival <> next_departure
"""

CONNECTION_AIRPORTS_SQL = f"""
SELECT arrival AS code, count(*) AS connections, count(DISTINCT UniqueId) AS bookings
FROM ({_PAIRS_SQL}) p
WHERE arrival = next_departure AND arrival <> ''
  AND arrival IS DISTINCT FROM OriginAirportCode AND arrival IS DISTINCT FROM DestinationAirportCode
GROUP BY arrival
"""

TRUE_SEGMENT_COUNT_GAP_SQL = f"""
WITH p AS (SELECT DISTINCT UniqueId, Segment FROM bookings WHERE UniqueId IS NOT NULL),
el AS (
  SELECT UniqueId, Segment, {_sql_string('DepartureAirportCode')} AS dep
  FROM (SELECT p.*, i AS idx, json_extract(p.Segment, '$[' || i || ']') AS e
        FROM p, LATERAL (SELECT unnest(range(
            (CASE WHEN json_valid(p.Segment) AND json_type(p.Segment) = 'ARRAY' THEN json_array_length(p.Segment) ELSE 0 END)::BIGINT)) AS i) r) x
)
SELECT UniqueId, Segment, count(*)::INTEGER AS elements, count(DISTINCT dep) AS distinct_departures
FROM el GROUP BY UniqueId, Segment HAVING count(*) <> count(DISTINCT dep)
"""
