"""The booking fact without its known dirt: one conformed record per booking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.json import json_elements, json_int_field
from tarmac.functions.timestamps import parse_booking_time, trim_space
from tarmac.operators.relational import lookup
from tarmac.plans.checks import latest_versions
from tarmac.plans.models import country_bookings_summary, enriched_from, journey_type
from tarmac.sources.store import TableStore
from tarmac.sources.tables import read_airports, read_bookings

TRIP_TYPES = {"ONE WAY": "One Way", "RETURN": "Return"}


def conformed(text: Column) -> Column:
    """Text without white space at its ends, in upper case; NULL when nothing is left."""
    return F.nullif(F.upper(trim_space(text)), F.lit(""))


def undisputed_countries(airports: DataFrame) -> DataFrame:
    """(code, country) of every conformed airport code whose rows name exactly one country."""
    named = airports.select(conformed(F.col("AirportCode")).alias("code"), conformed(F.col("CountryName")).alias("country"))
    per_code = named.where(F.col("code").isNotNull()).groupBy("code").agg(
        F.min("country").alias("country"), F.max("country").alias("_last")
    )
    return per_code.where(F.col("country") == F.col("_last")).select("code", "country")


def conformed_bookings(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """One record per booking id, from its latest version; bookings without segments are kept."""
    label = conformed(F.col("OneWayOrReturn"))
    trip_type = F.coalesce(*[F.when(label == raw, F.lit(name)) for raw, name in TRIP_TYPES.items()])
    rows = latest_versions(bookings).select(
        "UniqueId",
        parse_booking_time(F.col("TransactionDateUTC")).alias("booking_time"),
        conformed(F.col("OriginAirportCode")).alias("origin"),
        conformed(F.col("DestinationAirportCode")).alias("destination"),
        trip_type.alias("trip_type"),
        json_elements(F.col("Segment")).alias("elements"),
    )
    countries = undisputed_countries(airports)
    rows = lookup(rows, countries, "origin", "code", {"country": "origin_country"})
    rows = lookup(rows, countries, "destination", "code", {"country": "destination_country"})
    passengers = F.transform("elements", lambda e: json_int_field(e, "NumberOfPassengers"))
    return rows.select(
        "UniqueId",
        "booking_time",
        "origin",
        "destination",
        "origin_country",
        "destination_country",
        journey_type(F.col("origin_country"), F.col("destination_country")).alias("journey_type"),
        "trip_type",
        F.size("elements").alias("n_segments"),
        F.array_max(passengers).alias("passengers"),
    )


def country_summary_restated(bookings: DataFrame, airports: DataFrame, enriched: DataFrame) -> DataFrame:
    """The published summary's figures per country beside those of the conformed bookings.

    Both sides and the disputed bookings have a grain of their own. Each is
    summed to countries by itself and the sums are laid side by side, so a
    country that only one side knows appears as well.
    """
    names = ("reported_bookings", "reported_domestic", "_international", "reported_avg_segments")
    reported = country_bookings_summary(enriched.withColumn("country", conformed(F.col("OriginCountry"))), "country", names)
    clean_rows = conformed_bookings(bookings, airports)
    clean = clean_rows.groupBy(F.col("origin_country").alias("country")).agg(
        F.count(F.lit(1)).alias("clean_bookings"),
        F.count_if(F.col("journey_type") == "Domestic").alias("clean_domestic"),
        F.avg(F.when(F.col("n_segments") > 0, F.col("n_segments"))).alias("clean_avg_segments"),
    )
    claims = (
        airports.select(conformed(F.col("AirportCode")).alias("origin"), conformed(F.col("CountryName")).alias("country"))
        .dropna()
        .distinct()
    )
    per_origin = clean_rows.where(F.col("origin_country").isNull()).groupBy("origin").agg(F.count(F.lit(1)).alias("n"))
    disputed = per_origin.join(claims, "origin").groupBy("country").agg(F.sum("n").alias("disputed_bookings"))
    sides = reported.unionByName(clean, allowMissingColumns=True).unionByName(disputed, allowMissingColumns=True)
    counts = ["reported_bookings", "clean_bookings", "disputed_bookings", "reported_domestic", "clean_domestic"]
    return sides.groupBy("country").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
        *[F.max(c).alias(c) for c in ("reported_avg_segments", "clean_avg_segments")],
    )


def run_country_summary_restated(spark: SparkSession, root: str) -> DataFrame:
    enriched = enriched_from(spark, root, "OriginCountry", "JourneyType")
    return country_summary_restated(read_bookings(spark, root), read_airports(spark, root), enriched)


def run_conformed_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Replace the table of conformed bookings and return it; rows without an id go to a table of their own."""
    bookings = read_bookings(spark, root)
    store = TableStore(spark, "tarmac_conformed")
    store.replace(bookings.where(F.col("UniqueId").isNull()), "bookings_without_id")
    return store.replace(conformed_bookings(bookings, read_airports(spark, root)), "bookings")
