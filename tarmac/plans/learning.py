"""Learned and statistical views of the bookings: trip-type labels, airport clusters,
booking forecasts and anomaly scores.

Features are built with DataFrame expressions over the segment arrays and
enriched rows; models are Spark ML estimators, so fitting and scoring run
on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.json import json_elements, json_int_field
from tarmac.operators.relational import lookup
from tarmac.operators.sketches import in_hash_sample
from tarmac.plans.analytics import airport_traffic
from tarmac.plans.models import enriched_base_from, stg_locations, stg_transactions
from tarmac.plans.segments import consecutive_pairs, segment_ends
from tarmac.sources.tables import bounded_broadcast, ensure_checkpoint_dir, read_airports, read_bookings, stored

TRIP_LABELS = ["One Way", "Return"]
HOLDOUT_SHARE = 0.2
FORECAST_DAYS = 14
LONGEST_PAUSE = 30  # days without any booking that a continuous calendar may have


def segment_features(df: DataFrame) -> DataFrame:
    """Numeric features of each row's Segment array (never its label or itinerary).

    The text is parsed and its fields are read in steps of their own, once for all features.
    """
    elements = F.col("_elements")
    parsed = df.select("*", json_elements(F.col("Segment")).alias("_elements"))
    read = parsed.select(
        *df.columns,
        segment_ends(elements).alias("_ends"),
        F.transform(elements, lambda e: json_int_field(e, "LegNumber")).alias("_legs"),
    )
    ends, legs = F.col("_ends"), F.col("_legs")
    departures, arrivals = ends["departure"], ends["arrival"]
    pairs = consecutive_pairs(ends)
    return read.select(
        *df.columns,
        F.size(ends).cast("double").alias("f_elements"),
        F.size(F.array_distinct(departures)).cast("double").alias("f_departures"),
        F.size(F.filter(legs, lambda x: x == 2)).cast("double").alias("f_return_legs"),
        F.size(F.filter(legs, lambda x: x.isNull())).cast("double").alias("f_missing_legs"),
        (F.try_element_at(departures, F.lit(1)) == F.try_element_at(arrivals, F.lit(-1))).cast("double").alias("f_round_trip"),
        F.size(F.filter(pairs, lambda p: p["arrival"] != p["next_departure"])).cast("double").alias("f_breaks"),
    )


FEATURES = ["f_elements", "f_departures", "f_return_legs", "f_missing_legs", "f_round_trip", "f_breaks"]


def trip_type_units(bookings: DataFrame) -> DataFrame:
    """Distinct (UniqueId, Segment) units with segments, labelled when the trip type is clean."""
    rows = bookings.where(F.col("UniqueId").isNotNull()).select("UniqueId", "Segment", "OneWayOrReturn")
    units = rows.groupBy("UniqueId", "Segment").agg(
        F.max(F.when(F.col("OneWayOrReturn").isin(*TRIP_LABELS), F.col("OneWayOrReturn"))).alias("label_text")
    )
    featured = segment_features(units).where(F.col("f_elements") > 0)
    return featured.withColumn(
        "label", F.when(F.col("label_text") == "Return", 1.0).when(F.col("label_text") == "One Way", 0.0)
    )


def trip_type_classifier(bookings: DataFrame, seed: int = 7) -> DataFrame:
    """Label every unit 'One Way' or 'Return'.

    ``label_text`` is the unit's own clean label, if it has one, and
    ``held_out`` tells whether the model was fitted without it.
    """
    held_out = in_hash_sample(["UniqueId", "Segment"], HOLDOUT_SHARE, seed)
    units = stored(trip_type_units(bookings).withColumn("held_out", held_out), "trip_units")
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50),
        ]
    ).fit(units.where(F.col("label").isNotNull() & ~F.col("held_out")))
    return model.transform(units).select(
        "UniqueId",
        "Segment",
        F.when(F.col("prediction") == 1.0, F.lit("Return")).otherwise(F.lit("One Way")).alias("predicted"),
        vector_to_array("probability").getItem(1).alias("p_return"),
        "label_text",
        "held_out",
    )


def run_trip_type_classifier(spark: SparkSession, root: str) -> DataFrame:
    return trip_type_classifier(read_bookings(spark, root)).drop("label_text", "held_out")


def international_shares(staging: DataFrame, locations: DataFrame) -> DataFrame:
    """(code, international_share): the share of a departure airport's enriched rows that are international.

    Airports listed under several countries give an enriched row for every pair
    of an origin and a destination country. These rows are counted from the sets
    of countries instead of being built, so the work follows the segments.
    """
    unnamed = F.max(F.col("CountryName").isNull().cast("int"))
    listed = locations.groupBy("AirportCode").agg(F.collect_set("CountryName").alias("names"), unnamed.alias("unnamed"))
    ends = ["OriginAirportCode", "DestinationAirportCode"]
    rows = staging.distinct().groupBy("DepartureAirportCode", *ends).agg(F.count(F.lit(1)).alias("n"))
    for end in ends:
        rows = lookup(rows, listed, end, "AirportCode", {"names": f"{end}_names", "unnamed": f"{end}_unnamed"})
    names = [F.coalesce(f"{end}_names", F.array().cast("array<string>")) for end in ends]
    # An unlisted airport has one country, which is null, like an airport without a country name.
    origins, destinations = (F.size(own) + F.coalesce(f"{end}_unnamed", F.lit(1)) for own, end in zip(names, ends, strict=True))
    pairs = F.sum(F.col("n") * origins * destinations)
    domestic = F.sum(F.col("n") * F.size(F.array_intersect(*names)))
    return rows.groupBy(F.col("DepartureAirportCode").alias("code")).agg(((pairs - domestic) / pairs).alias("international_share"))


def airport_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per airport: departures, arrivals, passengers departing and international share of departures."""
    staging = stg_transactions(read_bookings(spark, root))
    traffic = airport_traffic(staging).where(F.col("code") != "")
    share = international_shares(staging, stg_locations(read_airports(spark, root)))
    return traffic.join(share, "code", "left").fillna(0.0, ["international_share"])


def run_airport_traffic_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Cluster airports by traffic profile (log volume, log passengers, international share)."""
    profiles = airport_profiles(spark, root).withColumns(
        {
            "f_volume": F.log1p(F.col("departures") + F.col("arrivals")),
            "f_passengers": F.log1p("passengers_departing"),
            "f_international": F.col("international_share"),
        }
    )
    # Fitting reads the profiles many times.
    ensure_checkpoint_dir(spark)
    profiles = profiles.checkpoint()
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=["f_volume", "f_passengers", "f_international"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            KMeans(featuresCol="features", k=k, seed=11, predictionCol="cluster"),
        ]
    ).fit(profiles)
    return model.transform(profiles).select(
        "code", "departures", "arrivals", "passengers_departing", "international_share", F.col("cluster").cast("int")
    )


def daily_country_bookings(enriched: DataFrame) -> DataFrame:
    return (
        enriched.where(F.col("TransactionDateUTC").isNotNull())
        .groupBy("OriginCountry", F.col("TransactionDateUTC").cast("date").alias("day"))
        .agg(F.count_distinct("UniqueId").alias("bookings"))
    )


def calendar_ends(bookings: dict[dt.date, int]) -> tuple[dt.date, dt.date]:
    """First and last real booking day, given the bookings of each day.

    Longer pauses part the days into stretches. The one with the most bookings
    is real, and so is any other that has at least as many booking days as the
    gap that parts it from the real ones; the rest are misdated bookings.
    """
    stretches: list[list[dt.date]] = []
    for day in sorted(bookings):
        if stretches and (day - stretches[-1][-1]).days <= LONGEST_PAUSE:
            stretches[-1].append(day)
        else:
            stretches.append([day])
    main = max(range(len(stretches)), key=lambda i: sum(bookings[d] for d in stretches[i]))
    first, last = stretches[main][0], stretches[main][-1]
    for days in stretches[main + 1 :]:
        if len(days) >= (days[0] - last).days:
            last = days[-1]
    for days in reversed(stretches[:main]):
        if len(days) >= (first - days[-1]).days:
            first = days[0]
    return first, last


def run_booking_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily bookings per origin country for the fourteen days after the last booking day.

    Seasonal-naive with a weekly cycle: each future day gets the country's
    mean for that weekday over the whole history (days without bookings
    counting as zero). The history ends at the last real booking day; bookings
    dated far from the continuous calendar cannot move it.
    """
    daily = daily_country_bookings(enriched_base_from(spark, root))
    per_day = {r.day: r.bookings for r in daily.groupBy("day").agg(F.sum("bookings").alias("bookings")).collect()}
    if not per_day:
        return spark.createDataFrame([], "OriginCountry string, day date, forecast_bookings double")
    first_day, last_day = calendar_ends(per_day)
    countries = daily.select("OriginCountry").distinct()
    # Every country gets the same day grid, built per row with sequence().
    history = (
        countries.select(
            "OriginCountry",
            F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"),
        )
        .join(daily, ["OriginCountry", "day"], "left")
        .fillna(0, ["bookings"])
    )
    weekday_mean = history.groupBy("OriginCountry", F.dayofweek("day").alias("dow")).agg(
        F.avg("bookings").alias("forecast_bookings")
    )
    plan = countries.select(
        "OriginCountry",
        F.explode(F.sequence(F.date_add(F.lit(last_day), 1), F.date_add(F.lit(last_day), FORECAST_DAYS))).alias("day"),
    ).withColumn("dow", F.dayofweek("day"))
    return plan.join(weekday_mean, ["OriginCountry", "dow"], "left").select(
        "OriginCountry", "day", F.coalesce("forecast_bookings", F.lit(0.0)).alias("forecast_bookings")
    )


def run_segment_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score booking rows by how rare their segment structure is.

    A row's structure is the tuple of its segment features; its score is
    -log10 of that structure's share of all rows, so unusual shapes score
    high. Structure counts are aggregated first (map-side combined), and the
    small table of structures is joined back.
    """
    bookings = read_bookings(spark, root)
    featured = segment_features(bookings.select("UniqueId", "Segment"))
    shape = F.concat_ws("|", *[F.col(c).cast("int").cast("string") for c in FEATURES])
    with_shape = stored(featured.select("UniqueId", "Segment", F.coalesce(shape, F.lit("none")).alias("shape")), "shapes")
    total = with_shape.count()
    shapes = with_shape.groupBy("shape").agg(F.count(F.lit(1)).alias("shape_rows"))
    scored = with_shape.join(bounded_broadcast(shapes), "shape")
    return scored.select(
        "UniqueId",
        "Segment",
        "shape",
        "shape_rows",
        (-F.log10(F.col("shape_rows") / F.lit(float(total)))).alias("anomaly_score"),
    )
