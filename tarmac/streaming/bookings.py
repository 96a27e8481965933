"""Structured Streaming jobs over booking rows and landed files.

Sources are the raw Parquet tables read with ``readStream``; every query
keeps its progress in a checkpoint folder under the shared state root, keyed
by the source, so a stopped query resumes where it left off.

Two ways of keeping results exact across restarts are used:

* row-level outputs (deduplicated rows, alerts) use Spark's own state store
  and the exactly-once file sink;
* aggregates that late rows may change at any time are kept as per-batch
  partial results written under their batch id. A replayed batch writes a new
  attempt and only a batch's newest attempt is read, so nothing is counted
  twice, and no row is ever dropped for arriving late. Counts per hour and per
  route are updated by key: a batch recomputes the groups that it touches, from
  the partials of their buckets alone. The country summary is kept as sums per
  country, which a batch corrects by what its booking ids gave before and give now.

A source whose known files have been replaced is streamed anew from its start.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.aggregates import distinct_count_per_key
from tarmac.functions.timestamps import parse_booking_time
from tarmac.plans.analytics import route_counts
from tarmac.plans.models import enriched_base, stg_locations, stg_transactions
from tarmac.sources.store import TableStore
from tarmac.sources.tables import (
    BOOKING_COLUMNS,
    BOOKINGS,
    bounded_broadcast,
    keep_last_repeated_key,
    read_airports,
    shared_root,
    source_key,
    table_path,
)

BOOKING_SCHEMA = ", ".join(f"{c} string" for c in BOOKING_COLUMNS)


# Version of the layout of stream state; state of another layout is never read.
STATE_LAYOUT = 5
# Parts that the groups of a keyed result are dealt to; a batch reads the parts it touches.
KEY_BUCKETS = 64
# New source files taken into one micro-batch. Published results are rebuilt once a
# batch, so a backlog should make few batches.
FILES_PER_BATCH = 1000


def state_folder(spark: SparkSession, name: str, root: str, table: str = BOOKINGS) -> str:
    """Progress and output folder of one streaming job over one source table.

    New files continue the job's state. If a file that the job has seen changes
    its size or time or is gone, its rows can't be taken back, and a new state begins.
    """
    base = f"{shared_root(spark)}/streams-v{STATE_LAYOUT}/{name}-{source_key(root)}"
    listed = spark.read.format("binaryFile").load(table_path(root, table)).select("path", "length", "modificationTime")
    now = {(r.path, r.length, r.modificationTime) for r in listed.collect()}
    seen = _read_if_there(spark, f"{base}/files", "state int, path string, length bigint, modificationTime timestamp")
    state = seen.agg(F.max("state").alias("state")).first().state
    known = {tuple(r) for r in seen.where(F.col("state") == state).drop("state").collect()} if state is not None else set()
    if state is None or not known <= now:
        state, known = (0 if state is None else state + 1), set()
    if now - known:
        fresh = spark.createDataFrame([(state, *f) for f in now - known], seen.schema)
        fresh.coalesce(1).write.mode("append").parquet(f"{base}/files")
    return f"{base}/state-{state}"


def _read_if_there(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The Parquet rows in ``folder``, none if it has not been written yet."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def table_stream(spark: SparkSession, root: str, name: str, schema: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A raw table of ``root`` as a stream of its Parquet files.

    A table stored as a folder of part files is streamed as that folder; a
    table stored as one file is streamed from its parent folder, filtered to
    that file name (a file stream source needs a folder).
    """
    path = table_path(root, name)
    listed = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    single_file = len(listed) == 1 and listed[0].path.rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def booking_stream(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The bookings table of ``root`` as a stream of its Parquet files."""
    keep_last_repeated_key(spark)
    return table_stream(spark, root, BOOKINGS, BOOKING_SCHEMA, files_per_batch)


def run_to_end(writer, folder: str) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    query = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()


# -- row-level outputs through the exactly-once file sink ---------------------


def run_stream_dedup_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Emit each distinct raw booking row once, however far apart its copies arrive."""
    folder = state_folder(spark, "dedup_bookings", root)
    distinct_rows = booking_stream(spark, root).dropDuplicates(BOOKING_COLUMNS)
    run_to_end(distinct_rows.writeStream.format("parquet").option("path", f"{folder}/output"), folder)
    return spark.read.parquet(f"{folder}/output").select(*BOOKING_COLUMNS)


def run_stream_unknown_airport_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per streamed booking row and role whose airport the airport table lacks."""
    folder = state_folder(spark, "unknown_airport_alerts", root)
    stream = booking_stream(spark, root)
    codes = stream.select("UniqueId", F.lit("origin").alias("role"), F.col("OriginAirportCode").alias("code")).unionByName(
        stream.select("UniqueId", F.lit("destination").alias("role"), F.col("DestinationAirportCode").alias("code"))
    )
    known = bounded_broadcast(
        read_airports(spark, root).select(F.col("AirportCode").alias("code")).where(F.col("code").isNotNull()).distinct()
    )
    alerts = codes.where(F.col("code").isNotNull()).join(known, "code", "left_anti").select("UniqueId", "role", "code")
    run_to_end(alerts.writeStream.format("parquet").option("path", f"{folder}/output"), folder)
    return spark.read.parquet(f"{folder}/output").select("UniqueId", "role", "code")


# -- aggregates kept as per-batch partials -------------------------------------


def _write_partial(df: DataFrame, folder: str, batch_id: int, kind: str = "partials", by: str | None = None) -> None:
    """Write a batch's partial into a new attempt folder; earlier attempts are left as they are."""
    attempt = f"{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(by) if by else writer).parquet(f"{folder}/{kind}/batch={batch_id}/attempt={attempt}")


ATTEMPT = re.compile(r"/batch=(\d+)/attempt=([0-9a-f]+)/")


def _partials(spark: SparkSession, folder: str, schema, kind: str = "partials", only_batch: int | None = None) -> DataFrame:
    """The latest attempt of every batch's partial (or of one batch's), with the partial's own columns.

    A batch replayed after a restart writes a second attempt; only the newest
    one is read, so the batch counts once. The choice is made from folder names.
    """
    empty = spark.createDataFrame([], schema)
    try:
        stored = spark.read.parquet(f"{folder}/{kind}")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return empty
    if "attempt" not in stored.columns:
        return empty
    attempts = {(int(m[1]), m[2]) for m in map(ATTEMPT.search, stored.inputFiles()) if m}
    newest = {batch: max(a for b, a in attempts if b == batch) for batch in {b for b, _ in attempts}}
    replaced = [a for b, a in attempts if a != newest[b]]
    if replaced:
        stored = stored.where(~F.col("attempt").cast("string").isin(replaced))
    if only_batch is not None:
        stored = stored.where(F.col("batch") == only_batch)
    return stored.select(*empty.columns)


def take_in(
    spark: SparkSession, folder: str, batch_id: int, partial: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame, Column]:
    """Store a batch's partial and return the groups it touches, all their partials, and how the two are matched.

    Only the buckets that hold these groups are read.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS)).cast("int")
    dealt = partial.withColumn("bucket", bucket)
    _write_partial(dealt.repartition("bucket"), folder, batch_id, by="bucket")
    own = _partials(spark, folder, dealt.schema, only_batch=batch_id)
    touched = own.select("bucket", *[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    buckets = [r.bucket for r in touched.select("bucket").distinct().collect()]
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    history = _partials(spark, folder, dealt.schema).where(F.col("bucket").isin(buckets))
    touched = touched.drop("bucket")
    return touched, history.join(touched, same, "left_semi").select(*partial.columns), same


def update_by_key(
    spark: SparkSession,
    folder: str,
    batch_id: int,
    partial: DataFrame,
    keys: list[str],
    summarise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Take a batch's partial into a result with one row per ``keys``, and return the whole result.

    Only groups that the batch touches are summarised again; all others are
    carried over from the result of the batch before.
    """
    touched, history, same = take_in(spark, folder, batch_id, partial, keys)
    fresh = summarise(history)
    before = _partials(spark, folder, fresh.schema, "results", batch_id - 1)
    carried = before.join(touched, same, "left_anti")
    _write_partial(carried.unionByName(fresh).coalesce(1), folder, batch_id, "results")
    return _partials(spark, folder, fresh.schema, "results", batch_id)


def latest_result(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The result of the last batch that ``update_by_key`` has taken in."""
    stored = _partials(spark, folder, schema, "results")
    last = max((int(m[1]) for m in map(ATTEMPT.search, stored.inputFiles()) if m), default=None)
    return stored if last is None else _partials(spark, folder, schema, "results", last)


HOURLY_PARTIAL = "window_start timestamp_ntz, UniqueId string, rows bigint"


def hourly_from_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count_distinct("UniqueId").alias("bookings")
    )


def run_stream_hourly_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Booking rows and distinct bookings per UTC hour of the booking time, late rows included."""
    folder = state_folder(spark, "hourly_bookings", root)
    store = TableStore(spark, "tarmac_streams")

    def batch(df: DataFrame, batch_id: int) -> None:
        timed = df.select("UniqueId", parse_booking_time(F.col("TransactionDateUTC")).alias("t")).where(
            F.col("t").isNotNull()
        )
        # Built from the wall-clock fields, so no session time zone is involved.
        hour_start = F.make_timestamp_ntz(F.year("t"), F.month("t"), F.dayofmonth("t"), F.hour("t"), F.lit(0), F.lit(0))
        partial = timed.groupBy(hour_start.alias("window_start"), "UniqueId").agg(
            F.count(F.lit(1)).alias("rows")
        )
        result = update_by_key(spark, folder, batch_id, partial, ["window_start"], hourly_from_partials)
        store.replace(result, "hourly_bookings")

    run_to_end(booking_stream(spark, root).writeStream.foreachBatch(batch), folder)
    return latest_result(spark, folder, hourly_from_partials(spark.createDataFrame([], HOURLY_PARTIAL)).schema)


COUNTRY_SUMS = ["bookings", "domestic", "international", "segment_sum", "n_rows"]


def country_changes(counts: DataFrame, batch_id: int) -> DataFrame:
    """Per origin country, how its sums change when ``batch_id`` arrives.

    ``counts`` has every row count of the batch's booking ids, with the batch
    that it came in. An id's share in the sums is taken with all its rows, less
    what it was with those of earlier batches: one more departure airport
    changes the segments of all rows that the id has.
    """
    earlier = F.when(F.col("since") < batch_id, F.array(F.lit(1), F.lit(-1))).otherwise(F.array(F.lit(1)))
    rows = counts.withColumn("sign", F.explode(earlier))
    departures = distinct_count_per_key(rows, ["sign", "UniqueId"], "DepartureAirportCode", "departures").select(
        F.col("sign").alias("_sign"), F.col("UniqueId").alias("_id"), "departures"
    )
    per_id = rows.groupBy("sign", "OriginCountry", "UniqueId").agg(
        F.sum("n_rows").alias("n_rows"),
        F.bool_or(F.col("JourneyType") == "Domestic").alias("domestic"),
        F.bool_or(F.col("JourneyType") == "International").alias("international"),
    )
    joined = per_id.join(departures, (F.col("sign") == F.col("_sign")) & F.col("UniqueId").eqNullSafe(F.col("_id")))
    known = F.col("UniqueId").isNotNull()
    shares = {
        "bookings": known.cast("bigint"),
        "domestic": (known & F.col("domestic")).cast("bigint"),
        "international": (known & F.col("international")).cast("bigint"),
        "segment_sum": F.col("n_rows") * F.col("departures"),
        "n_rows": F.col("n_rows"),
    }
    return joined.groupBy("OriginCountry").agg(*(F.sum(F.col("sign") * shares[c]).alias(c) for c in COUNTRY_SUMS))


def summary_of_sums(sums: DataFrame) -> DataFrame:
    """The country summary's columns from its sums."""
    return sums.select(
        "OriginCountry",
        F.col("bookings").alias("TransactionCount"),
        F.col("domestic").alias("DomesticTransactions"),
        F.col("international").alias("InternationalTransactions"),
        (F.col("segment_sum") / F.col("n_rows")).alias("AverageSegmentsPerTransaction"),
    )


def run_stream_country_summary(spark: SparkSession, root: str) -> DataFrame:
    """Keep the per-origin-country summary current while booking rows stream in.

    Spark's state store lets each distinct enriched row through once. A batch
    stores them as counts per booking id, country, journey type and departure
    airport, and corrects the countries' sums for the ids that it brings, so an
    id that is reissued or repeated later is pooled exactly as in the batch model.
    """
    folder = state_folder(spark, "country_summary", root)
    store = TableStore(spark, "tarmac_streams")
    locations = stg_locations(read_airports(spark, root))
    schema = "OriginCountry string, " + ", ".join(f"{c} bigint" for c in COUNTRY_SUMS)

    def batch(df: DataFrame, batch_id: int) -> None:
        partial = df.groupBy("UniqueId", "OriginCountry", "JourneyType", "DepartureAirportCode").agg(
            F.count(F.lit(1)).alias("n_rows"), F.lit(batch_id).cast("bigint").alias("since")
        )
        _, history, _ = take_in(spark, folder, batch_id, partial, ["UniqueId"])
        before = _partials(spark, folder, schema, "results", batch_id - 1)
        both = before.unionByName(country_changes(history, batch_id))
        sums = both.groupBy("OriginCountry").agg(*(F.sum(c).alias(c) for c in COUNTRY_SUMS))
        _write_partial(sums.coalesce(1), folder, batch_id, "results")
        store.replace(summary_of_sums(_partials(spark, folder, schema, "results", batch_id)), "country_summary")

    new_rows = enriched_base(stg_transactions(booking_stream(spark, root)), locations)
    run_to_end(new_rows.writeStream.foreachBatch(batch), folder)
    return summary_of_sums(latest_result(spark, folder, schema))


ROUTE_PARTIAL = "OriginAirportCode string, DestinationAirportCode string, UniqueId string, NumberOfPassengers int"


def run_stream_route_counts(spark: SparkSession, root: str) -> DataFrame:
    """Keep bookings and largest party per airport pair current while booking rows stream in.

    Each batch contributes one row per pair and booking id, so an id that
    arrives again counts once however far apart its rows are.
    """
    folder = state_folder(spark, "route_counts", root)
    store = TableStore(spark, "tarmac_streams")
    pair = ["OriginAirportCode", "DestinationAirportCode"]

    def batch(df: DataFrame, batch_id: int) -> None:
        largest = F.max("NumberOfPassengers").alias("NumberOfPassengers")
        partial = stg_transactions(df).groupBy(*pair, "UniqueId").agg(largest)
        store.replace(update_by_key(spark, folder, batch_id, partial, pair, route_counts), "route_counts")

    run_to_end(booking_stream(spark, root).writeStream.foreachBatch(batch), folder)
    return latest_result(spark, folder, route_counts(spark.createDataFrame([], ROUTE_PARTIAL)).schema)


# The final results of the streaming jobs, stated over the whole table.
STREAM_HOURLY_BOOKINGS_SQL = r"""
WITH t AS (
  SELECT UniqueId, CASE WHEN regexp_full_match(regexp_replace(regexp_replace(TransactionDateUTC, '\s*UTC\s*', '', 'g'), '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
    THEN try_cast(regexp_replace(regexp_replace(regexp_replace(TransactionDateUTC, '\s*UTC\s*', '', 'g'), '^\s+|\s+$', '', 'g'), '(\.\d{3})\d+$', '\1') AS TIMESTAMP) END AS t
  FROM bookings
)
SELECT date_trunc('hour', t) AS window_start, count(*) AS rows, count(DISTINCT UniqueId) AS bookings
FROM t WHERE t IS NOT NULL GROUP BY 1
"""

STREAM_UNKNOWN_AIRPORT_ALERTS_SQL = """
SELECT UniqueId, 'origin' AS role, OriginAirportCode AS code FROM bookings
WHERE OriginAirportCode IS NOT NULL AND OriginAirportCode NOT IN (SELECT AirportCode FROM airports WHERE AirportCode IS NOT NULL)
UNION ALL
SELECT UniqueId, 'destination', DestinationAirportCode FROM bookings
WHERE DestinationAirportCode IS NOT NULL AND DestinationAirportCode NOT IN (SELECT AirportCode FROM airports WHERE AirportCode IS NOT NULL)
"""
