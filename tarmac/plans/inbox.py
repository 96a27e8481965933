"""Jobs over the JSON inbox: listing, reading, loading, profiling and merging landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.json import is_long_integer, null_safe_size, variant_kind
from tarmac.operators.normalize import coerce_timestamps, decide
from tarmac.plans.models import country_summary, stg_locations, stg_transactions, transactions_enriched
from tarmac.plans.pipeline import run_checks, staging_checks
from tarmac.sources import landing, loader
from tarmac.sources.landing import VERSION
from tarmac.sources.loader import leaf_text, restrict
from tarmac.sources.store import TableStore
from tarmac.sources.tables import AIRPORT_COLUMNS, BOOKING_COLUMNS, read_airports, read_landing_files, source_key


def _current_json(spark: SparkSession, root: str):
    lines = read_landing_files(spark, root)
    files = landing.json_manifest(lines)
    return lines, files


def run_latest_landing_per_path(spark: SparkSession, root: str) -> DataFrame:
    return landing.latest_landing(read_landing_files(spark, root))


def run_json_manifest(spark: SparkSession, root: str) -> DataFrame:
    return _current_json(spark, root)[1]


def run_table_name_map(spark: SparkSession, root: str) -> DataFrame:
    return landing.table_name_map(_current_json(spark, root)[1]).select("path", "table_name", "collision")


def _parsed_current(spark: SparkSession, root: str) -> DataFrame:
    lines, files = _current_json(spark, root)
    return landing.parse_versions(landing.lines_of(lines, files)).status


def run_read_json_lines(spark: SparkSession, root: str) -> DataFrame:
    s = _parsed_current(spark, root)
    return s.select(
        "path",
        F.when(F.col("lines_ok"), F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        F.col("lines_records").alias("records"),
    )


def run_read_json_document(spark: SparkSession, root: str) -> DataFrame:
    s = _parsed_current(spark, root)
    return s.select(
        "path",
        F.when(F.col("document_ok"), F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        F.col("document_records").alias("records"),
    )


def run_read_json_auto(spark: SparkSession, root: str) -> DataFrame:
    return _parsed_current(spark, root).select("path", "layout", "status", "records")


def run_skip_empty_input(spark: SparkSession, root: str) -> DataFrame:
    s = _parsed_current(spark, root)
    return s.where(F.col("status") != "error").select("path", (F.col("status") == "empty").alias("skipped"))


def run_malformed_file_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Report current JSON files that fail to parse and copy their lines to a quarantine table."""
    lines, files = _current_json(spark, root)
    status = loader.materialize(spark, landing.parse_versions(landing.lines_of(lines, files)).status, "status")
    failing = status.where(F.col("status") == "error").select("path", "landed_at", "first_bad_line", "n_lines")
    store = TableStore(spark, "tarmac_quarantine")
    store.replace(landing.lines_of(lines, failing), "malformed_files")
    return failing


def _directory(spark: SparkSession, root: str, write: bool, numbered: bool = False) -> loader.DirectoryLoad:
    store = TableStore(spark, "tarmac_inbox")
    return loader.load_directory(spark, read_landing_files(spark, root), store, write, numbered)


def run_load_json_directory(spark: SparkSession, root: str) -> DataFrame:
    audit = _directory(spark, root, write=True).audit
    return audit.select("path", "table_name", "status", "rows_read", "columns_read", "rows_written")


def run_load_audit(spark: SparkSession, root: str) -> DataFrame:
    audit = _directory(spark, root, write=True).audit
    return audit.where(F.col("status") == "loaded").select(
        "path", "rows_read", "columns_read", "utc_cleaned", "datetime_converted", "rows_written"
    )


def run_unloaded_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Why each current JSON file was not loaded, and which earlier version its table still holds.

    Only the earlier versions of failed and empty files are read for that.
    """
    lines = read_landing_files(spark, root)
    audit = loader.load_directory(spark, lines, TableStore(spark, "tarmac_inbox")).audit
    unloaded = audit.where(F.col("status") != "loaded").select(*VERSION, "status", "reason")
    unread = unloaded.where(F.col("status") != "collision").select("path", F.col("landed_at").alias("current_at"))
    earlier = _all_json_versions(lines).join(unread, "path").where(F.col("landed_at") < F.col("current_at"))
    readable = landing.parse_versions(landing.lines_of(lines, earlier)).status.where(F.col("status") == "ok")
    serving = readable.groupBy("path").agg(F.max("landed_at").alias("serving_landed_at"))
    return unloaded.join(serving, "path", "left").select("path", "landed_at", "status", "reason", "serving_landed_at")


def run_loaded_table_values(spark: SparkSession, root: str) -> DataFrame:
    """Load the inbox and read all tables back as one long table of typed values."""
    loaded = _directory(spark, root, write=True).loaded
    return loader.table_values(spark, loaded.written)


def _loaded_profile(spark: SparkSession, root: str, numbered: bool = False):
    result = _directory(spark, root, write=False, numbered=numbered)
    keep = loader.loaded_versions(result.audit)
    return result, restrict(result.loaded.profile, keep), keep


def run_flatten_nested(spark: SparkSession, root: str) -> DataFrame:
    return _loaded_profile(spark, root)[1].select("path", "column_name")


def run_infer_table_schema(spark: SparkSession, root: str) -> DataFrame:
    return _loaded_profile(spark, root)[1].select("path", "column_name", "data_type")


def run_normalize_nulls(spark: SparkSession, root: str) -> DataFrame:
    result, profile, _ = _loaded_profile(spark, root)
    sizes = result.audit.select(*VERSION, "rows_read")
    return (
        profile.where(F.col("n_nan") > 0)
        .join(sizes, VERSION)
        .select(
            "path",
            "column_name",
            F.col("n_nan").alias("nan_values"),
            (F.col("rows_read") - F.col("non_null") + F.col("n_nan")).alias("nulls_after"),
        )
    )


def run_json_key_profile(spark: SparkSession, root: str) -> DataFrame:
    profile = _loaded_profile(spark, root)[1]
    return profile.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("present").cast("bigint").alias("records_present"),
        F.sum(F.col("non_null") - F.col("n_nan")).cast("bigint").alias("records_with_value"),
    )


def run_arrays_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Every record of each column whose first non-null value is an array, as JSON text."""
    result, profile, keep = _loaded_profile(spark, root, numbered=True)
    array_columns = profile.where(F.col("first_kind") == "ARRAY").select(*VERSION, "column_name")
    records = restrict(result.loaded.records, keep).select(*VERSION, "record_no")
    grid = records.join(array_columns, VERSION)
    cells = result.loaded.cells.join(array_columns, [*VERSION, "column_name"], "left_semi").select(
        *VERSION, "record_no", "column_name", leaf_text(F.col("value")).alias("value_json")
    )
    # Spark takes the texts for far smaller than they are and would broadcast them.
    return grid.join(cells.hint("merge"), [*VERSION, "record_no", "column_name"], "left").select(
        "path", "record_no", "column_name", "value_json"
    )


# -- reloading, drift and merging over every version --------------------------


def _all_json_versions(lines: DataFrame) -> DataFrame:
    return lines.where(landing.is_json_path(F.col("path"))).select(*VERSION).distinct()


def run_replace_table(spark: SparkSession, root: str) -> DataFrame:
    """Reload paths landed more than once, version by version, and report the final table."""
    lines = read_landing_files(spark, root)
    versions = _all_json_versions(lines)
    multi = versions.groupBy("path").agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") >= 2)
    result = loader.analyse(spark, lines, versions.join(multi.select("path"), "path", "left_semi"))
    status = result.parsed.status
    ok = status.where(F.col("status") == "ok").select(*VERSION, "records")
    per_path = ok.groupBy("path").agg(
        F.min("landed_at").alias("first_at"),
        F.max("landed_at").alias("last_at"),
        F.max_by("records", "landed_at").alias("final_rows"),
    )
    cols = result.profile.select(*VERSION, "column_name")
    first_cols = cols.join(per_path.select("path", F.col("first_at").alias("landed_at")), VERSION)
    last_cols = cols.join(per_path.select("path", F.col("last_at").alias("landed_at")), VERSION)
    both = first_cols.select("path", "column_name", F.lit(1).alias("in_first")).join(
        last_cols.select("path", "column_name", F.lit(1).alias("in_last")), ["path", "column_name"], "full"
    )
    diff = both.groupBy("path").agg(
        F.count_if(F.col("in_last").isNotNull()).alias("final_columns"),
        F.count_if(F.col("in_first").isNotNull() & F.col("in_last").isNull()).alias("dropped_columns"),
        F.count_if(F.col("in_first").isNull() & F.col("in_last").isNotNull()).alias("added_columns"),
    )
    # Replaying the versions in landed_at order leaves each table holding its
    # last readable version, so only that version is written, replacing the
    # table (schema and rows) in one step.
    store = TableStore(spark, "tarmac_reloads")
    result.specs = loader.collect_specs(result.profile)
    finals = per_path.select("path", F.col("last_at").alias("landed_at")).collect()
    problems = loader.write_tables(store, result, [(r.path, r.landed_at, landing_table_name(r.path)) for r in finals])
    if problems:
        raise RuntimeError("tables not replaced: " + "; ".join(f"{path}: {reason}" for path, _, reason in problems))
    return (
        multi.join(per_path, "path", "left")
        .join(diff, "path", "left")
        .select(
            "path",
            "versions",
            F.col("final_rows").cast("bigint").alias("final_rows"),
            F.when(F.col("final_rows").isNotNull(), F.coalesce("final_columns", F.lit(0))).cast("bigint").alias("final_columns"),
            F.when(F.col("final_rows").isNotNull(), F.coalesce("dropped_columns", F.lit(0))).cast("bigint").alias("dropped_columns"),
            F.when(F.col("final_rows").isNotNull(), F.coalesce("added_columns", F.lit(0))).cast("bigint").alias("added_columns"),
        )
    )


def landing_table_name(path: str) -> str:
    return path.rsplit("/", 1)[-1].replace(".json", "").lower()


def run_schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Column changes between consecutive readable versions of each JSON path."""
    lines = read_landing_files(spark, root)
    versions = _all_json_versions(lines)
    multi = versions.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("path")
    result = loader.analyse(spark, lines, versions.join(multi, "path", "left_semi"))
    ok = result.parsed.status.where(F.col("status") == "ok").select(*VERSION)
    order = Window.partitionBy("path").orderBy("landed_at")
    chain = ok.withColumn("prev_at", F.lag("landed_at").over(order)).where(F.col("prev_at").isNotNull())
    cols = result.profile.select(*VERSION, "column_name", "data_type")
    new = chain.join(cols, VERSION).select("path", "landed_at", "column_name", F.col("data_type").alias("new_type"))
    old = chain.join(
        cols.withColumnRenamed("landed_at", "prev_at"), ["path", "prev_at"]
    ).select("path", "landed_at", "column_name", F.col("data_type").alias("old_type"))
    both = new.join(old, ["path", "landed_at", "column_name"], "full")
    change = (
        F.when(F.col("old_type").isNull(), F.lit("added"))
        .when(F.col("new_type").isNull(), F.lit("dropped"))
        .when(F.col("old_type") != F.col("new_type"), F.lit("retyped"))
    )
    return both.select("path", "landed_at", "column_name", change.alias("change"), "old_type", "new_type").where(
        F.col("change").isNotNull()
    )


def schema_registry(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Columns and types of every target table as of its latest readable version.

    ``first_seen`` is when the table first had the column. Names that several
    paths share are left out, since such files are never loaded.
    """
    versions = _all_json_versions(lines)
    names = versions.groupBy(landing.table_name_of(F.col("path")).alias("table_name")).agg(
        F.min("path").alias("path"), F.max("path").alias("_last")
    )
    own = names.where(F.col("path") == F.col("_last")).select("table_name", "path")
    result = loader.analyse(spark, lines, versions.join(own, "path", "left_semi"))
    ok = result.parsed.status.where(F.col("status") == "ok").select(*VERSION)
    latest = ok.groupBy("path").agg(F.max("landed_at").alias("landed_at"))
    columns = result.profile.join(ok, VERSION, "left_semi")
    seen = columns.groupBy("path", "column_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.max_by("data_type", "landed_at").alias("data_type"),
        F.min("landed_at").alias("first_seen"),
    )
    return seen.join(latest, VERSION).join(own, "path").select(
        "table_name", "column_name", "data_type", "landed_at", "first_seen"
    )


def run_landing_schema_registry(spark: SparkSession, root: str) -> DataFrame:
    """Replace the registry of table schemas and return it."""
    registry = schema_registry(spark, read_landing_files(spark, root))
    return TableStore(spark, "tarmac_registry").replace(registry, "table_schemas")


def _text_field(record, key: str):
    value = F.try_variant_get(record, f"$.{key}", "variant")
    text = F.try_variant_get(value, "$", "string")
    return F.when((variant_kind(value) == "STRING") & ~is_long_integer(text), text)


def booking_candidates(records: DataFrame) -> DataFrame:
    """Records holding a non-empty string UniqueId, with the fields the merge keeps."""
    rec = F.col("record")
    segments = F.try_variant_get(rec, "$.Segment", "array<variant>")
    return records.select(
        _text_field(rec, "UniqueId").alias("UniqueId"),
        "path",
        "landed_at",
        "record_no",
        _text_field(rec, "OriginAirportCode").alias("OriginAirportCode"),
        _text_field(rec, "DestinationAirportCode").alias("DestinationAirportCode"),
        null_safe_size(segments).cast("int").alias("n_segments"),
    ).where(F.col("UniqueId").isNotNull() & (F.col("UniqueId") != ""))


def merge_latest(candidates: DataFrame) -> DataFrame:
    """One row per UniqueId: latest landed_at, then greater path, then larger record_no wins.

    A ``max`` over a struct ordered by those keys is a map-side-combined
    aggregate, so a much-repeated id never gathers in one task.
    """
    best = candidates.groupBy("UniqueId").agg(
        F.max(
            F.struct("landed_at", "path", "record_no", "OriginAirportCode", "DestinationAirportCode", "n_segments")
        ).alias("w")
    )
    return best.select(
        "UniqueId", "w.path", "w.landed_at", "w.record_no", "w.OriginAirportCode", "w.DestinationAirportCode",
        "w.n_segments",
    )


def run_landing_bookings_merge(spark: SparkSession, root: str) -> DataFrame:
    """Upsert booking records from every readable landed version into a table keyed by UniqueId.

    Versions already merged are remembered in a progress table; a rerun only
    reads new versions, and because the merge is idempotent, a stop between
    replacing the table and recording progress is harmless.
    """
    store = TableStore(spark, f"tarmac_merge_{source_key(root)}")
    lines = read_landing_files(spark, root)
    versions = _all_json_versions(lines)
    if store.exists("merged_versions"):
        versions = versions.join(store.read("merged_versions"), VERSION, "left_anti")
    versions = loader.materialize(spark, versions, "pending")
    if versions.isEmpty() and store.exists("bookings_merged"):
        return store.read("bookings_merged")
    result = loader.analyse(spark, lines, versions, numbered=True)
    readable = result.parsed.status.where(F.col("status") == "ok").select(*VERSION)
    fresh = booking_candidates(restrict(result.records, readable))
    if store.exists("bookings_merged"):
        fresh = fresh.unionByName(store.read("bookings_merged"))
    merged = store.replace(merge_latest(fresh).repartition("UniqueId"), "bookings_merged")
    store.append(versions, "merged_versions")
    return merged


def _number_field(record, path: str):
    """A JSON number as a double; NULL for anything else, NaN included."""
    value = F.try_variant_get(record, path, "variant")
    text = F.try_variant_get(value, "$", "string")
    number = F.when(is_long_integer(text), leaf_text(value).try_cast("double")).when(
        variant_kind(value).isin("BIGINT", "DECIMAL", "DOUBLE", "FLOAT"), F.try_variant_get(value, "$", "double")
    )
    return F.nanvl(number, F.lit(None).cast("double"))


def fare_revenue(records: DataFrame, airports: DataFrame) -> DataFrame:
    """Fares booked per origin country and currency, from records of landed files.

    The fare travels with its record through the merge, so each booking counts
    once, with its latest fare. It counts in every distinct country that the
    airports name for its origin.
    """
    record = F.col("record")
    currency = F.try_variant_get(record, "$.Fare.Currency", "variant")
    fares = records.select(
        _text_field(record, "UniqueId").alias("UniqueId"),
        F.struct(
            "landed_at",
            "path",
            "record_no",
            _text_field(record, "OriginAirportCode").alias("origin"),
            _number_field(record, "$.Fare.Amount").alias("amount"),
            F.when(variant_kind(currency) == "STRING", F.try_variant_get(currency, "$", "string")).alias("currency"),
        ).alias("version"),
    ).where(F.col("UniqueId") != "")
    latest = fares.groupBy("UniqueId").agg(F.max("version").alias("version")).select("version.*").where(F.col("amount").isNotNull())
    countries = airports.select("AirportCode", "CountryName").distinct()
    # Airports have few codes: fares are summed per code before they meet the countries.
    per_origin = latest.groupBy("origin", "currency").agg(F.count(F.lit(1)).alias("bookings"), F.sum("amount").alias("total_fare"))
    placed = per_origin.join(countries, F.col("origin") == F.col("AirportCode"), "left")
    return placed.groupBy(F.col("CountryName").alias("origin_country"), "currency").agg(
        F.sum("bookings").alias("bookings"),
        F.sum("total_fare").alias("total_fare"),
        (F.sum("total_fare") / F.sum("bookings")).alias("average_fare"),
    )


def run_landing_fare_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Fare revenue from every readable version of the landed files."""
    lines = read_landing_files(spark, root).where(landing.is_json_path(F.col("path")))
    parsed = landing.parse_versions(lines, stage=lambda df, name: loader.materialize(spark, df, name))
    readable = parsed.status.where(F.col("status") == "ok")
    return fare_revenue(restrict(parsed.records, readable), read_airports(spark, root))


def run_landing_country_summary(spark: SparkSession, root: str) -> DataFrame:
    """From the current landed files to the published per-origin-country summary."""
    result = _directory(spark, root, write=True)
    keep = loader.loaded_versions(result.audit)
    records = restrict(result.loaded.records, keep)
    rec = F.col("record")
    def present(key: str):
        return F.try_variant_get(rec, f"$.{key}", "variant").isNotNull()

    def fields(keys):
        return [leaf_text(F.try_variant_get(rec, f"$.{k}", "variant")).alias(k) for k in keys]

    # Files write dates in different layouts, so the times are parsed before staging.
    bookings = records.where(present("UniqueId")).select(*fields(BOOKING_COLUMNS))
    bookings = coerce_timestamps(bookings, decide(bookings, ["TransactionDateUTC"]))
    airports = records.where(present("AirportCode")).select(*fields(AIRPORT_COLUMNS))
    store = TableStore(spark, "tarmac_inbox_models")
    locations = store.replace(stg_locations(airports), "stg_locations")
    staging = store.replace(stg_transactions(bookings, parse_time=lambda parsed: parsed), "stg_transactions")
    run_checks(store, staging_checks(staging, locations))
    enriched = store.replace(transactions_enriched(staging, locations), "int_transactions_enriched")
    return store.replace(country_summary(enriched), "mart_transactions_summary")


def run_ingest_json_table(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the largest current booking file of the inbox into its own typed table and return it."""
    lines, files = _current_json(spark, root)
    status = landing.parse_versions(landing.lines_of(lines, files)).status
    best = status.where(F.col("status") == "ok").orderBy(F.desc("records"), "path").select(*VERSION).limit(1)
    result = loader.analyse(spark, lines, best)
    result.specs = loader.collect_specs(result.profile)
    row = best.first()
    if row is None:
        return spark.createDataFrame([], "path string")
    store = TableStore(spark, "tarmac_ingest")
    table = loader.typed_table(
        loader.file_records(result.records, row.path, row.landed_at), result.specs.get((row.path, row.landed_at), [])
    )
    return store.replace(table, landing_table_name(row.path))


# -- reference SQL (DuckDB) over the landing table ------------------------------

LATEST_LANDING_PER_PATH_SQL = """
WITH v AS (
  SELECT path, landed_at, count(*) AS n_lines, (sum(strlen(text)) + count(*) - 1)::BIGINT AS n_bytes
  FROM landing_files GROUP BY path, landed_at
)
SELECT path, max(landed_at) AS landed_at, count(*) AS versions,
       arg_max(n_lines, landed_at) AS n_lines, arg_max(n_bytes, landed_at) AS n_bytes
FROM v GROUP BY path
"""

JSON_MANIFEST_SQL = """
SELECT path, max(landed_at) AS landed_at FROM landing_files
WHERE path IS NOT NULL GROUP BY path HAVING suffix(path, '.json')
"""

TABLE_NAME_MAP_SQL = f"""
WITH n AS (
  SELECT path, lower(replace(regexp_extract(path, '[^/]*$'), '.json', '')) AS table_name FROM ({JSON_MANIFEST_SQL}) f
)
SELECT path, table_name, count(*) OVER (PARTITION BY table_name) > 1 AS collision FROM n
"""
