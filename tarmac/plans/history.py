"""The change history of bookings, for reports as of any point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.timestamps import parse_booking_time
from tarmac.sources.store import TableStore
from tarmac.sources.tables import BOOKING_COLUMNS, read_bookings

CONTENT = ["Itinerary", "OriginAirportCode", "DestinationAirportCode", "OneWayOrReturn", "Segment"]
# Rows of one booking in the order in which they took effect; nulls come first.
ORDER = ["t", "Segment", "TransactionDateUTC", "Itinerary", "OriginAirportCode", "DestinationAirportCode", "OneWayOrReturn"]


def booking_version_history(bookings: DataFrame) -> DataFrame:
    """One row per version of a booking with the time span in which it was valid.

    Neighbouring rows of an id that differ only in their time are one version;
    content that returns after a change is a new one. Versions are first told
    apart within each day, then days are stitched together by their first and
    last content, so that an id with very many rows is spread over its days.
    """
    rows = bookings.where(F.col("UniqueId").isNotNull()).select(*BOOKING_COLUMNS).distinct()
    rows = rows.withColumn("t", parse_booking_time(F.col("TransactionDateUTC")))
    rows = rows.select(
        "UniqueId",
        *ORDER,
        F.coalesce(F.to_date("t"), F.lit("0001-01-01").cast("date")).alias("day"),
        F.struct(*CONTENT).alias("content"),
    )
    within_day = Window.partitionBy("UniqueId", "day").orderBy(*ORDER)
    changed = (F.row_number().over(within_day) > 1) & ~F.col("content").eqNullSafe(F.lag("content").over(within_day))
    spans = (
        rows.withColumn("changed", changed.cast("int"))
        .withColumn("place", F.sum("changed").over(within_day))
        .groupBy("UniqueId", "day", "place")
        .agg(F.min("t").alias("valid_from"), F.first("content").alias("content"))
    )
    days = spans.groupBy("UniqueId", "day").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("content", "place").alias("first"), F.max_by("content", "place").alias("last")
    )
    by_day = Window.partitionBy("UniqueId").orderBy("day")
    goes_on = (F.row_number().over(by_day) > 1) & F.col("first").eqNullSafe(F.lag("last").over(by_day))
    days = days.withColumn("goes_on", goes_on.cast("int"))
    # Versions up to the end of a day, less the day's own, are what its places count from.
    before = F.sum(F.col("n") - F.col("goes_on")).over(by_day) - F.col("n")
    versions = (
        spans.join(days.select("UniqueId", "day", before.alias("before")), ["UniqueId", "day"])
        .groupBy("UniqueId", (F.col("before") + F.col("place") + 1).cast("int").alias("version_no"))
        .agg(F.min("valid_from").alias("valid_from"), F.first("content").alias("content"))
    )
    following = versions.select(
        "UniqueId", (F.col("version_no") - 1).alias("version_no"), F.col("valid_from").alias("valid_to"), F.lit(False).alias("is_current")
    )
    return versions.join(following, ["UniqueId", "version_no"], "left").select(
        "UniqueId", "version_no", "valid_from", "valid_to", F.coalesce("is_current", F.lit(True)).alias("is_current"), "content.*"
    )


def run_booking_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Replace the table of booking versions and return it."""
    history = booking_version_history(read_bookings(spark, root))
    return TableStore(spark, "tarmac_history").replace(history, "booking_versions")
