"""Invariants of the booking models."""

from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from tarmac.plans import models, pipeline
from tarmac.sources.tables import read_airports, read_bookings


def _enriched(bookings, airports):
    return models.transactions_enriched(models.stg_transactions(bookings), models.stg_locations(airports))


def test_duplicated_input_leaves_enriched_unchanged(spark, data_dir):
    root = f"{data_dir}/odd"
    bookings, airports = read_bookings(spark, root), read_airports(spark, root)
    once = rows_of_spark(_enriched(bookings, airports))
    twice = rows_of_spark(_enriched(bookings.unionByName(bookings), airports))
    assert_same_rows(twice, once)


def test_repartitioning_changes_nothing(spark, data_dir):
    root = f"{data_dir}/odd"
    bookings, airports = read_bookings(spark, root), read_airports(spark, root)
    base = rows_of_spark(models.country_summary(_enriched(bookings, airports)))
    shuffled = rows_of_spark(models.country_summary(_enriched(bookings.repartition(13, "Segment"), airports)))
    assert_same_rows(shuffled, base)


def test_refresh_twice_gives_the_same_summary(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = rows_of_spark(pipeline.run_refresh_booking_analytics(spark, root))
    second = rows_of_spark(pipeline.run_refresh_booking_analytics(spark, root))
    assert_same_rows(second, first)


def test_domestic_plus_international_is_total_when_keys_are_unique(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    bookings = read_bookings(spark, root)
    single_ids = bookings.groupBy("UniqueId").count().where("count = 1 AND UniqueId IS NOT NULL").select("UniqueId")
    airports = read_airports(spark, root)
    single_codes = airports.groupBy("AirportCode").count().where("count = 1").select("AirportCode")
    summary = models.country_summary(
        _enriched(bookings.join(single_ids, "UniqueId"), airports.join(single_codes, "AirportCode"))
    )
    bad = summary.where(
        F.col("DomesticTransactions") + F.col("InternationalTransactions") != F.col("TransactionCount")
    )
    assert summary.count() > 0
    assert bad.count() == 0
