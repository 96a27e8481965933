"""The loader's text clean-up steps applied to the raw booking table.

These run the generic normalisation operators on bookings: UTC marker
stripping, datetime column detection, timestamp coercion, and the ordered
head of non-null values that the loader's sampling step takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.timestamps import DATETIME_PATTERNS
from tarmac.operators.normalize import coerce_timestamps, strip_utc_marker, text_profile
from tarmac.sources.tables import BOOKING_COLUMNS, read_bookings


def head_non_null(df: DataFrame, column: str, order_by: list, n: int) -> DataFrame:
    """The first ``n`` non-null values of ``column`` under ``order_by``, with positions from 1.

    Spark plans ``orderBy().limit()`` as a distributed top-k: every task keeps
    its own ``n`` best rows and only those are merged.
    """
    ordering = [*order_by, F.asc(column)]
    head = df.where(F.col(column).isNotNull()).orderBy(*ordering).limit(n)
    numbered = head.withColumn("position", F.row_number().over(Window.orderBy(*ordering)).cast("bigint"))
    return numbered.select("position", F.col(column).cast("string").alias("value"))


def run_strip_utc_marker(spark: SparkSession, root: str) -> DataFrame:
    return strip_utc_marker(read_bookings(spark, root))


def run_detect_datetime_columns(spark: SparkSession, root: str) -> DataFrame:
    return text_profile(read_bookings(spark, root)).select("column_name", "non_null", "best_matches", "is_datetime")


def run_coerce_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return coerce_timestamps(read_bookings(spark, root))


def run_head_non_null(spark: SparkSession, root: str) -> DataFrame:
    return head_non_null(read_bookings(spark, root), "TransactionDateUTC", [F.asc_nulls_last("UniqueId")], 100)


# -- reference SQL (DuckDB) ---------------------------------------------------

_UTC_WORD_RE2 = r"(^|[^\p{L}\p{N}_])UTC([^\p{L}\p{N}_]|$)"


def _strip_sql(column: str) -> str:
    return rf"regexp_replace(regexp_replace({column}, '\s*UTC\s*', '', 'g'), '^\s+|\s+$', '', 'g')"


STRIP_UTC_MARKER_SQL = (
    "WITH f AS (SELECT "
    + ", ".join(f"bool_or(regexp_matches({c}, '{_UTC_WORD_RE2}')) AS f_{c}" for c in BOOKING_COLUMNS)
    + " FROM bookings)\nSELECT "
    + ", ".join(f"CASE WHEN f.f_{c} THEN {_strip_sql(c)} ELSE {c} END AS {c}" for c in BOOKING_COLUMNS)
    + "\nFROM bookings, f"
)

DETECT_DATETIME_COLUMNS_SQL = (
    f"WITH s AS ({STRIP_UTC_MARKER_SQL}),\nc AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS v FROM s" for c in BOOKING_COLUMNS)
    + "),\np AS (SELECT column_name, count(v) AS non_null, greatest("
    + ", ".join(f"count(*) FILTER (WHERE regexp_matches(v, '^{p}'))" for p in DATETIME_PATTERNS)
    + ") AS best_matches FROM c GROUP BY column_name)\n"
    "SELECT column_name, non_null, best_matches, non_null > 0 AND best_matches > 0.8 * non_null AS is_datetime FROM p"
)

HEAD_NON_NULL_SQL = """
SELECT row_number() OVER (ORDER BY UniqueId ASC NULLS LAST, TransactionDateUTC ASC) AS position, TransactionDateUTC AS value
FROM bookings WHERE TransactionDateUTC IS NOT NULL
ORDER BY UniqueId ASC NULLS LAST, TransactionDateUTC ASC LIMIT 100
"""
