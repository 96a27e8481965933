"""Data checks and clean-up views over the raw booking and airport tables.

The declared checks (not-null booking ids in staging, unique and not-null
airport codes) return offending rows. The other checks find bookings whose
segment data, itinerary or trip type cannot be trusted, airport codes the
dimension lacks or disagrees about, and repeated or reissued booking rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.json import (
    json_elements,
    json_int_field,
    json_string_field,
    parse_json_value,
    variant_kind,
)
from tarmac.functions.timestamps import parse_booking_time, trim_space
from tarmac.operators.quality import not_null, unique
from tarmac.plans.models import SEGMENT_ELEMENTS_SQL, STG_TRANSACTIONS_SQL, _sql_int, _sql_string, stg_locations, stg_transactions
from tarmac.sources.store import TableStore
from tarmac.sources.tables import BOOKING_COLUMNS, bounded_broadcast, read_airports, read_bookings


def airport_conflicts(airports: DataFrame) -> DataFrame:
    """Codes whose rows carry two or more distinct non-null country names."""
    per_code = airports.where(F.col("AirportCode").isNotNull()).groupBy("AirportCode").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("CountryName")).alias("countries"),
    )
    return per_code.where(F.size("countries") >= 2)


def codes_in_roles(rows: DataFrame, roles: dict[str, str]) -> DataFrame:
    """(code, role) for every row and role, from one pass over the rows; ``roles`` names each role's column."""
    pairs = F.array(*(F.struct(F.col(column).alias("code"), F.lit(role).alias("role")) for role, column in roles.items()))
    return rows.select(F.explode(pairs).alias("pair")).select("pair.*")


def unknown_airport_codes(bookings: DataFrame, staging: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes used as origin, destination, departure or arrival that no airport row lists.

    Uses are counted per (code, role) first, so only the small distinct-code
    table meets the anti-join against the (size-checked, broadcast) dimension.
    """
    uses = (
        codes_in_roles(bookings, {"origin": "OriginAirportCode", "destination": "DestinationAirportCode"})
        .unionByName(codes_in_roles(staging, {"departure": "DepartureAirportCode", "arrival": "ArrivalAirportCode"}))
        .where(F.col("code").isNotNull() & (F.col("code") != ""))
        .groupBy("code", "role")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    known = bounded_broadcast(airports.select(F.col("AirportCode").alias("code")).where(F.col("code").isNotNull()).distinct())
    return uses.join(known, "code", "left_anti")


def canonical_code(code: Column) -> Column:
    """An airport code with surrounding white space removed, in upper case."""
    return F.upper(trim_space(code))


def airport_code_repairs(bookings: DataFrame, staging: DataFrame, airports: DataFrame) -> DataFrame:
    """Unknown codes with the listed code they match once blanks are trimmed and case ignored.

    repaired_code is NULL when even the cleaned code is not listed; only the
    small table of unknown codes meets the (size-checked) cleaned dimension.
    """
    unknown = unknown_airport_codes(bookings, staging, airports)
    cleaned = bounded_broadcast(
        airports.where(F.col("AirportCode").isNotNull())
        .select(canonical_code(F.col("AirportCode")).alias("_key"))
        .distinct()
    )
    keys = cleaned.withColumn("repaired_code", F.col("_key"))
    return (
        unknown.withColumn("_key", canonical_code(F.col("code")))
        .join(keys, "_key", "left")
        .select("code", "role", "uses", "repaired_code")
    )


def trip_type_labels(bookings: DataFrame) -> DataFrame:
    """Booking rows per raw trip-type label, with the canonical label it stands for.

    Labels are compared without surrounding blanks and case: 'one way' means
    'One Way' and 'return' means 'Return'; anything else has no canonical label.
    """
    clean = F.lower(trim_space(F.col("OneWayOrReturn")))
    canonical = F.when(clean == "one way", F.lit("One Way")).when(clean == "return", F.lit("Return"))
    return bookings.groupBy("OneWayOrReturn").agg(F.count(F.lit(1)).alias("rows")).select(
        "OneWayOrReturn", canonical.alias("canonical"), "rows"
    )


def _bad_element(e: Column) -> Column:
    return (
        (F.coalesce(variant_kind(e), F.lit("")) != "OBJECT")
        | (json_string_field(e, "DepartureAirportCode") == "")
        | (json_string_field(e, "ArrivalAirportCode") == "")
    )


def _bad_number(e: Column) -> Column:
    return (
        json_int_field(e, "SegmentNumber").isNull()
        | json_int_field(e, "LegNumber").isNull()
        | json_int_field(e, "NumberOfPassengers").isNull()
    )


def segment_problems(bookings: DataFrame) -> DataFrame:
    """Booking rows whose Segment cannot be used as it stands, with the first reason that applies."""
    value = parse_json_value(F.col("Segment"))
    elements = json_elements(F.col("Segment"))
    reason = (
        F.when(F.col("Segment").isNull(), F.lit("null"))
        .when(value.isNull(), F.lit("invalid_json"))
        .when(variant_kind(value) != "ARRAY", F.lit("not_array"))
        .when(F.size(elements) == 0, F.lit("empty"))
        .when(F.exists(elements, _bad_element), F.lit("bad_element"))
        .when(F.exists(elements, _bad_number), F.lit("bad_number"))
    )
    return bookings.select("UniqueId", "Segment", reason.alias("reason")).where(F.col("reason").isNotNull())


def itinerary_mismatches(bookings: DataFrame) -> DataFrame:
    """Rows whose itinerary does not start at the origin or never reaches the destination."""
    rows = bookings.where(
        F.col("Itinerary").isNotNull()
        & F.col("OriginAirportCode").isNotNull()
        & F.col("DestinationAirportCode").isNotNull()
    )
    parts = F.split(F.col("Itinerary"), "-", -1)
    wrong = (F.element_at(parts, 1) != F.col("OriginAirportCode")) | ~F.array_contains(
        parts, F.col("DestinationAirportCode")
    )
    return rows.where(wrong).select("UniqueId", "Itinerary", "OriginAirportCode", "DestinationAirportCode")


def trip_type_consistency(bookings: DataFrame) -> DataFrame:
    """Per trip-type label: booking rows with segments, and how many include a return leg."""
    elements = json_elements(F.col("Segment"))
    rows = bookings.select(
        "OneWayOrReturn",
        F.size(elements).alias("n"),
        F.exists(elements, lambda e: F.coalesce(json_int_field(e, "LegNumber") == 2, F.lit(False))).alias("ret"),
    ).where(F.col("n") > 0)
    return rows.groupBy("OneWayOrReturn").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("ret").alias("with_return_leg"),
        F.count_if(~F.col("ret")).alias("without_return_leg"),
    )


def distinct_rows(bookings: DataFrame) -> DataFrame:
    """Each distinct raw row (nulls equal) with the number of copies."""
    return bookings.groupBy(*BOOKING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_bookings(bookings: DataFrame) -> DataFrame:
    """Ids on two or more rows: exact repeats or conflicting versions.

    Rows are first collapsed to distinct versions with their copy counts, so
    the per-id step sees one row per version, never every copy.
    """
    versions = distinct_rows(bookings.where(F.col("UniqueId").isNotNull()))
    per_id = versions.groupBy("UniqueId").agg(
        F.sum("copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_id.where(F.col("n_rows") >= 2).withColumn(
        "kind", F.when(F.col("n_versions") == 1, F.lit("exact")).otherwise(F.lit("conflicting"))
    )


def latest_versions(bookings: DataFrame) -> DataFrame:
    """One raw row per non-null booking id: the latest booking time wins.

    Ties go to the greatest Segment, then TransactionDateUTC, Itinerary,
    origin, destination and trip type text; NULL ranks lowest. A single
    ``max`` over a struct in that order does this as a map-side-combined
    aggregate, so a hot id never gathers all its rows in one place.
    """
    ranked = F.struct(
        parse_booking_time(F.col("TransactionDateUTC")).alias("t"),
        "Segment",
        "TransactionDateUTC",
        "Itinerary",
        "OriginAirportCode",
        "DestinationAirportCode",
        "OneWayOrReturn",
    )
    best = bookings.where(F.col("UniqueId").isNotNull()).groupBy("UniqueId").agg(F.max(ranked).alias("b"))
    return best.select(
        "UniqueId",
        "b.TransactionDateUTC",
        "b.Itinerary",
        "b.OriginAirportCode",
        "b.DestinationAirportCode",
        "b.OneWayOrReturn",
        "b.Segment",
    )


# -- jobs ---------------------------------------------------------------------


def run_check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return not_null(stg_transactions(read_bookings(spark, root)), "UniqueId")


def run_check_unique(spark: SparkSession, root: str) -> DataFrame:
    return unique(stg_locations(read_airports(spark, root)), "AirportCode")


def run_airport_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return airport_conflicts(read_airports(spark, root))


def run_unknown_airport_codes(spark: SparkSession, root: str) -> DataFrame:
    bookings = read_bookings(spark, root)
    return unknown_airport_codes(bookings, stg_transactions(bookings), read_airports(spark, root))


def run_airport_code_repairs(spark: SparkSession, root: str) -> DataFrame:
    bookings = read_bookings(spark, root)
    return airport_code_repairs(bookings, stg_transactions(bookings), read_airports(spark, root))


def run_trip_type_labels(spark: SparkSession, root: str) -> DataFrame:
    return trip_type_labels(read_bookings(spark, root))


def run_segment_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantined booking rows with their reason to their own table and return it."""
    store = TableStore(spark, "tarmac_quarantine")
    return store.replace(segment_problems(read_bookings(spark, root)), "booking_segments")


def run_itinerary_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return itinerary_mismatches(read_bookings(spark, root))


def run_trip_type_consistency(spark: SparkSession, root: str) -> DataFrame:
    return trip_type_consistency(read_bookings(spark, root))


def run_distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    return distinct_rows(read_bookings(spark, root))


def run_duplicate_booking_report(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_bookings(read_bookings(spark, root))


def run_booking_versions_latest(spark: SparkSession, root: str) -> DataFrame:
    """Write the current version of every booking as a table keyed by UniqueId and return it."""
    store = TableStore(spark, "tarmac_current")
    latest = latest_versions(read_bookings(spark, root)).repartition("UniqueId")
    return store.replace(latest, "bookings_latest")


# -- reference SQL (DuckDB) ---------------------------------------------------

CHECK_NOT_NULL_SQL = f"SELECT * FROM ({STG_TRANSACTIONS_SQL}) s WHERE UniqueId IS NULL"

CHECK_UNIQUE_SQL = """
SELECT AirportCode AS unique_field, count(*) AS n_records FROM airports
WHERE AirportCode IS NOT NULL GROUP BY AirportCode HAVING count(*) > 1
"""

AIRPORT_CONFLICTS_SQL = """
SELECT AirportCode, count(*) AS n_rows, list_sort(list(DISTINCT CountryName) FILTER (WHERE CountryName IS NOT NULL)) AS countries
FROM airports WHERE AirportCode IS NOT NULL GROUP BY AirportCode
HAVING count(DISTINCT CountryName) >= 2
"""

UNKNOWN_AIRPORT_CODES_SQL = f"""
WITH s AS ({STG_TRANSACTIONS_SQL}),
u AS (
  SELECT OriginAirportCode AS code, 'origin' AS role FROM bookings
  UNION ALL SELECT DestinationAirportCode, 'destination' FROM bookings
  UNION ALL SELECT DepartureAirportCode, 'departure' FROM s
  UNION ALL SELECT ArrivalAirportCode, 'arrival' FROM s
)
SELECT code, role, count(*) AS uses FROM u
WHERE code IS NOT NULL AND code <> '' AND code NOT IN (SELECT AirportCode FROM airports WHERE AirportCode IS NOT NULL)
GROUP BY code, role
"""

ITINERARY_CONSISTENCY_CHECK_SQL = """
SELECT UniqueId, Itinerary, OriginAirportCode, DestinationAirportCode FROM bookings
WHERE Itinerary IS NOT NULL AND OriginAirportCode IS NOT NULL AND DestinationAirportCode IS NOT NULL
  AND (string_split(Itinerary, '-')[1] <> OriginAirportCode OR NOT list_contains(string_split(Itinerary, '-'), DestinationAirportCode))
"""

DISTINCT_ROWS_SQL = """
SELECT UniqueId, TransactionDateUTC, Itinerary, OriginAirportCode, DestinationAirportCode, OneWayOrReturn, Segment,
       count(*) AS copies
FROM bookings GROUP BY ALL
"""

DUPLICATE_BOOKING_REPORT_SQL = """
WITH v AS (SELECT UniqueId, TransactionDateUTC, Itinerary, OriginAirportCode, DestinationAirportCode, OneWayOrReturn, Segment, count(*) AS c
           FROM bookings WHERE UniqueId IS NOT NULL GROUP BY ALL)
SELECT UniqueId, sum(c)::BIGINT AS n_rows, count(*) AS n_versions,
       CASE WHEN count(*) = 1 THEN 'exact' ELSE 'conflicting' END AS kind
FROM v GROUP BY UniqueId HAVING sum(c) >= 2
"""

# The distinct raw rows, each once.
DISTINCT_BOOKING_ROWS_SQL = """
SELECT DISTINCT UniqueId, TransactionDateUTC, Itinerary, OriginAirportCode, DestinationAirportCode, OneWayOrReturn, Segment
FROM bookings
"""

# Latest version per booking id: latest parsed time, then greatest text fields, NULL lowest.
BOOKING_VERSIONS_LATEST_SQL = r"""
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(regexp_replace(TransactionDateUTC, '\s*UTC\s*', '', 'g'), '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
    THEN try_cast(regexp_replace(regexp_replace(regexp_replace(TransactionDateUTC, '\s*UTC\s*', '', 'g'), '^\s+|\s+$', '', 'g'), '(\.\d{3})\d+$', '\1') AS TIMESTAMP) END AS t
  FROM bookings WHERE UniqueId IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY UniqueId ORDER BY t DESC NULLS LAST, Segment DESC NULLS LAST,
      TransactionDateUTC DESC NULLS LAST, Itinerary DESC NULLS LAST, OriginAirportCode DESC NULLS LAST,
      DestinationAirportCode DESC NULLS LAST, OneWayOrReturn DESC NULLS LAST) AS k
  FROM t
)
SELECT UniqueId, TransactionDateUTC, Itinerary, OriginAirportCode, DestinationAirportCode, OneWayOrReturn, Segment
FROM r WHERE k = 1
"""

TRIP_TYPE_CONSISTENCY_SQL = f"""
WITH el AS (SELECT rid, OneWayOrReturn, {_sql_int('LegNumber')} AS leg FROM ({SEGMENT_ELEMENTS_SQL}) s),
r AS (SELECT rid, any_value(OneWayOrReturn) AS OneWayOrReturn, bool_or(coalesce(leg = 2, false)) AS ret FROM el GROUP BY rid)
SELECT OneWayOrReturn, count(*) AS rows, count(*) FILTER (WHERE ret) AS with_return_leg,
       count(*) FILTER (WHERE NOT ret) AS without_return_leg
FROM r GROUP BY OneWayOrReturn
"""

SEGMENT_QUARANTINE_SQL = f"""
WITH b AS (SELECT *, row_number() OVER () AS rid FROM bookings),
el AS (
  SELECT rid, json_type(e) AS kind, {_sql_string('DepartureAirportCode')} AS dep, {_sql_string('ArrivalAirportCode')} AS arr,
         {_sql_int('SegmentNumber')} AS sn, {_sql_int('LegNumber')} AS ln, {_sql_int('NumberOfPassengers')} AS np
  FROM ({SEGMENT_ELEMENTS_SQL}) s
),
a AS (
  SELECT rid, bool_or(kind <> 'OBJECT' OR dep = '' OR arr = '') AS bad_element,
         bool_or(sn IS NULL OR ln IS NULL OR np IS NULL) AS bad_number
  FROM el GROUP BY rid
),
q AS (
  SELECT b.UniqueId, b.Segment,
    CASE WHEN b.Segment IS NULL THEN 'null'
         WHEN NOT json_valid(b.Segment) THEN 'invalid_json'
         WHEN json_type(b.Segment) <> 'ARRAY' THEN 'not_array'
         WHEN json_array_length(b.Segment) = 0 THEN 'empty'
         WHEN a.bad_element THEN 'bad_element'
         WHEN a.bad_number THEN 'bad_number' END AS reason
  FROM b LEFT JOIN a ON a.rid = b.rid
)
SELECT * FROM q WHERE reason IS NOT NULL
"""

AIRPORT_CODE_REPAIRS_SQL = rf"""
WITH u AS ({UNKNOWN_AIRPORT_CODES_SQL}),
k AS (SELECT DISTINCT upper(regexp_replace(AirportCode, '^\s+|\s+$', '', 'g')) AS repaired_code FROM airports WHERE AirportCode IS NOT NULL)
SELECT u.code, u.role, u.uses, k.repaired_code
FROM u LEFT JOIN k ON upper(regexp_replace(u.code, '^\s+|\s+$', '', 'g')) = k.repaired_code
"""

TRIP_TYPE_LABELS_SQL = r"""
SELECT OneWayOrReturn,
       CASE lower(regexp_replace(OneWayOrReturn, '^\s+|\s+$', '', 'g')) WHEN 'one way' THEN 'One Way' WHEN 'return' THEN 'Return' END AS canonical,
       count(*) AS rows
FROM bookings GROUP BY OneWayOrReturn
"""
