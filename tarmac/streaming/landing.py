"""Continuous loading of landed JSON file versions.

The landing table is read as a stream. The lines of a file version may arrive
over several batches, so every batch stores its lines first and then reloads
the tables it touched from all lines that have arrived: each version is parsed
whole, and the newest readable version of a table is what the table holds,
whatever order the versions arrive in.

Lines and audit rows are written under their batch id. A replayed batch
replaces its own, and of several audit rows of a version the latest batch's
counts, so no version is skipped or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources import landing, loader
from tarmac.sources.landing import VERSION
from tarmac.sources.store import TableStore
from tarmac.sources.tables import LANDING_FILES, stored
from tarmac.streaming.bookings import FILES_PER_BATCH, _partials, _write_partial, run_to_end, state_folder, table_stream

LANDING_SCHEMA = "path string, line_no bigint, text string, landed_at timestamp"
AUDIT_SCHEMA = "path string, landed_at timestamp, table_name string, status string, records bigint, batch_id bigint"


def load_tables(spark: SparkSession, lines: DataFrame, store: TableStore) -> DataFrame:
    """Load the newest readable version of every table in ``lines``; return an audit row for each version."""
    result = loader.analyse(spark, lines)
    audit = result.parsed.status.select(
        *VERSION,
        landing.table_name_of(F.col("path")).alias("table_name"),
        F.when(F.col("status") == "ok", F.lit("loaded"))
        .when(F.col("status") == "empty", F.lit("empty"))
        .otherwise(F.lit("failed"))
        .alias("status"),
        F.col("records").cast("bigint").alias("records"),
    )
    audit = loader.materialize(spark, audit, "stream-audit")
    result.specs = loader.collect_specs(result.profile)
    newest = (
        audit.where(F.col("status") == "loaded")
        .groupBy("table_name")
        .agg(F.max(F.struct("landed_at", "path")).alias("v"))
        .select("v.path", "v.landed_at", "table_name")
        .collect()
    )
    problems = loader.write_tables(store, result, [(r.path, r.landed_at, r.table_name) for r in newest])
    return loader.with_failed_writes(audit, problems)


def latest_audit(audits: DataFrame) -> DataFrame:
    """One audit row per version: the one of the last batch that touched its table."""
    row = F.struct("table_name", "status", "records")
    return audits.groupBy(*VERSION).agg(F.max_by(row, "batch_id").alias("row")).select(*VERSION, "row.*")


def run_stream_landing_loads(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Load every JSON file version that has landed since the last run; return the audit of all versions."""
    folder = state_folder(spark, "landing_loads", root, LANDING_FILES)
    store = TableStore(spark, "tarmac_stream_inbox")
    table_name = landing.table_name_of(F.col("path"))

    def batch(df: DataFrame, batch_id: int) -> None:
        _write_partial(df.where(landing.is_json_path(F.col("path"))), f"{folder}/lines", batch_id)
        arrived = _partials(spark, f"{folder}/lines", LANDING_SCHEMA).withColumn("table_name", table_name)
        touched = stored(df.select(table_name.alias("table_name")).distinct(), "touched")
        lines = arrived.join(touched, "table_name", "left_semi").drop("table_name")
        audit = load_tables(spark, lines, store)
        _write_partial(audit.withColumn("batch_id", F.lit(batch_id).cast("bigint")), folder, batch_id)

    stream = table_stream(spark, root, LANDING_FILES, LANDING_SCHEMA, files_per_batch)
    run_to_end(stream.writeStream.foreachBatch(batch), folder)
    return latest_audit(_partials(spark, folder, AUDIT_SCHEMA))
