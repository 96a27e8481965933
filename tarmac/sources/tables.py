"""Reading the raw tables and choosing where a job may write.

Raw tables are Parquet files named after the table inside one directory.
Scans go through ``spark.read.parquet`` so that column pruning and filter
pushdown reach the reader.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOOKINGS = "bookings"
AIRPORTS = "airports"
LANDING_FILES = "landing_files"

BOOKING_COLUMNS = [
    "UniqueId",
    "TransactionDateUTC",
    "Itinerary",
    "OriginAirportCode",
    "DestinationAirportCode",
    "OneWayOrReturn",
    "Segment",
]
AIRPORT_COLUMNS = ["AirportCode", "CountryName", "Region"]

# Largest dimension that may be broadcast to every task. Larger inputs fall
# back to a shuffled join.
BROADCAST_ROW_LIMIT = 2_000_000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Give a CPU-heavy input at least one partition per core.

    Large inputs already scan as many splits and are returned unchanged; a
    small input stored in few row groups would otherwise parse its JSON on a
    handful of cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_bookings(spark: SparkSession, root: str) -> DataFrame:
    """The raw bookings; their Segment text may repeat a key, like any landed JSON."""
    keep_last_repeated_key(spark)
    return spread(read_table(spark, root, BOOKINGS).select(*BOOKING_COLUMNS))


def read_airports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, AIRPORTS).select(*AIRPORT_COLUMNS)


def keep_last_repeated_key(spark: SparkSession) -> None:
    """Let JSON objects repeat a key, the last value standing; Spark rejects them otherwise.

    Spark offers this only as a setting of the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_landing_files(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, LANDING_FILES).select("path", "line_no", "text", "landed_at"))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The row count is checked with one cheap job; beyond the bound the frame is
    returned unchanged and Spark plans a shuffled join (with AQE skew handling).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def shared_root(spark: SparkSession) -> str:
    """Shared folder for intermediate state: ``spark.checkpoint.dir`` when the
    cluster names one. A local session may do without; then it is a folder
    under the warehouse directory."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/_tarmac_state"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext has a checkpoint directory and return it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark) + "/checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


@contextmanager
def whole_variants(spark: SparkSession) -> Iterator[None]:
    """Store VARIANT values in one piece while this lasts, not split into a column per field.

    Rows that are read back whole, once or twice, don't repay the splitting.
    Spark offers this only as a setting of the session.
    """
    name = "spark.sql.variant.inferShreddingSchema"
    before = spark.conf.get(name, "true")
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, name: str, by: str | None = None, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared state root and read it back.

    Steps that use the rows more than once then read the stored copy, column by
    column, instead of parsing their source again. With ``by``, each value of
    that column gets a folder, so that reading its rows alone opens no others.
    ``rows_per_file`` splits larger files; 0 sets no limit.
    """
    spark = df.sparkSession
    folder = fresh_folder(f"{shared_root(spark)}/steps", name)
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
    with whole_variants(spark):
        (writer.partitionBy(by) if by else writer).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def source_key(root: str) -> str:
    """A short stable key for a source directory, to keep incremental state per source."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def fresh_folder(base: str, prefix: str) -> str:
    """A new, unique folder name below ``base`` (not created here)."""
    return f"{base.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"
