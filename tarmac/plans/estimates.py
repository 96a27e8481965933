"""Approximate booking figures and audit samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.sketches import approx_distinct, approx_quantiles, hash_sample, heavy_hitters
from tarmac.plans.models import enriched_base_from, stg_transactions
from tarmac.sources.tables import read_bookings


def run_approx_distinct_bookings_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Distinct bookings per origin country, HyperLogLog++ with 1% relative standard deviation."""
    return approx_distinct(enriched_base_from(spark, root), ["OriginCountry"], "UniqueId", "approx_bookings")


def run_approx_passenger_quantiles(spark: SparkSession, root: str) -> DataFrame:
    staging = stg_transactions(read_bookings(spark, root))
    return approx_quantiles(staging, "NumberOfPassengers", [0.5, 0.9, 0.99])


def run_heavy_hitter_routes(spark: SparkSession, root: str) -> DataFrame:
    """Origin-destination routes holding at least one percent of all booking rows."""
    bookings = read_bookings(spark, root).select("OriginAirportCode", "DestinationAirportCode")
    return heavy_hitters(bookings, ["OriginAirportCode", "DestinationAirportCode"], 0.01)


def run_sample_bookings_by_country(spark: SparkSession, root: str) -> DataFrame:
    """A one percent sample of each origin country's booking ids, drawn per id with a seeded hash."""
    pairs = (
        enriched_base_from(spark, root)
        .where(F.col("UniqueId").isNotNull())
        .select("OriginCountry", "UniqueId")
        .distinct()
    )
    return hash_sample(pairs, "UniqueId", 0.01)
