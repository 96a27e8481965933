"""The paths that travellers take on each route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.json import json_elements, json_int_field, json_string_field
from tarmac.sources.tables import read_bookings

OUTBOUND_LEG = 1


def route_path_shares(bookings: DataFrame) -> DataFrame:
    """Bookings per route and path flown out, with each path's share of the route's bookings.

    A path is folded from the ordered outbound segments of one row; rows whose
    segments lack a code or don't connect have none. Rows are reduced to one per
    route and booking id first, so a busy route is spread over its ids.
    """
    outbound = F.filter(json_elements(F.col("Segment")), lambda e: json_int_field(e, "LegNumber") == OUTBOUND_LEG)
    legs = bookings.where(F.col("UniqueId").isNotNull()).select("UniqueId", outbound.alias("legs")).where(F.size("legs") > 0)
    codes = legs.select(
        "UniqueId",
        F.transform("legs", lambda e: json_string_field(e, "DepartureAirportCode")).alias("departures"),
        F.transform("legs", lambda e: json_string_field(e, "ArrivalAirportCode")).alias("arrivals"),
    )
    stops = F.size("departures") - 1
    connected = F.slice("departures", 2, stops) == F.slice("arrivals", F.lit(1), stops)
    last = F.element_at("arrivals", -1)
    flown = codes.where(connected & ~F.array_contains("departures", "") & ~F.array_contains("arrivals", "")).select(
        "UniqueId",
        F.col("departures")[0].alias("origin"),
        last.alias("destination"),
        F.struct(stops.alias("stops"), F.concat_ws("-", "departures", last).alias("path")).alias("way"),
    )
    # Each id counts in all of its paths, and once for the route: with the first of them.
    ways = flown.groupBy("origin", "destination", "UniqueId").agg(F.collect_set("way").alias("ways"))
    counted = (
        ways.select("origin", "destination", F.posexplode("ways").alias("place", "way"))
        .groupBy("origin", "destination", "way")
        .agg(F.count(F.lit(1)).alias("bookings"), F.count_if(F.col("place") == 0).alias("firsts"))
    )
    route = Window.partitionBy("origin", "destination")
    share = F.col("bookings") / F.sum("firsts").over(route)
    return counted.select("origin", "destination", "way.stops", "way.path", "bookings", share.alias("share"))


def run_route_path_shares(spark: SparkSession, root: str) -> DataFrame:
    return route_path_shares(read_bookings(spark, root))
