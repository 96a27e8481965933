"""The full refresh: raw tables to checked, published models.

Order of work, as one Spark application:

1. publish ``stg_locations`` and ``stg_transactions`` as tables;
2. run the three declared staging checks on the published tables, keep each
   check's offending rows as a table and write the check report (a failing
   check is recorded and does not stop the later models);
3. publish ``int_transactions_enriched`` from the stored staging tables;
4. publish ``mart_transactions_summary`` from the stored enriched table.

Every step reads what the previous step stored, so each model is computed
once and lineage is cut at every layer. Each table is replaced whole
(schema and rows) only after its new version is fully written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.quality import Check, check_report, not_null, unique
from tarmac.plans.models import country_summary, stg_locations, stg_transactions, transactions_enriched
from tarmac.sources.store import TableStore, publish_view
from tarmac.sources.tables import read_airports, read_bookings

MODEL_TABLES = [
    "stg_locations",
    "stg_transactions",
    "int_transactions_enriched",
    "mart_transactions_summary",
]


def staging_checks(staging: DataFrame, locations: DataFrame) -> list[Check]:
    """The three declared staging checks."""
    return [
        Check("stg_transactions", "UniqueId", "not_null", not_null(staging, "UniqueId")),
        Check("stg_locations", "AirportCode", "not_null", not_null(locations, "AirportCode")),
        Check("stg_locations", "AirportCode", "unique", unique(locations, "AirportCode")),
    ]


def run_checks(store: TableStore, checks: list[Check]) -> DataFrame:
    """Store each check's offending rows and the check report; return the report table."""
    stored = []
    for check in checks:
        name = f"failures__{check.model}__{check.column}__{check.name}"
        stored.append(Check(check.model, check.column, check.name, store.replace(check.violations, name)))
    return store.replace(check_report(stored), "staging_check_report")


@dataclass
class RefreshOutputs:
    stg_locations: DataFrame
    stg_transactions: DataFrame
    check_report: DataFrame
    enriched: DataFrame
    summary: DataFrame


def publish_models(spark: SparkSession, root: str, store: TableStore, with_checks: bool = True) -> RefreshOutputs:
    locations = store.replace(stg_locations(read_airports(spark, root)), "stg_locations")
    staging = store.replace(stg_transactions(read_bookings(spark, root)), "stg_transactions")
    report = run_checks(store, staging_checks(staging, locations)) if with_checks else None
    enriched = store.replace(transactions_enriched(staging, locations), "int_transactions_enriched")
    summary = store.replace(country_summary(enriched), "mart_transactions_summary")
    return RefreshOutputs(locations, staging, report, enriched, summary)


def run_staging_check_report(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, "tarmac_checks")
    locations = stg_locations(read_airports(spark, root))
    staging = store.replace(stg_transactions(read_bookings(spark, root)), "stg_transactions")
    return run_checks(store, staging_checks(staging, locations))


def run_publish_model_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store the four models as tables and report the row count of each."""
    store = TableStore(spark, "tarmac_models")
    publish_models(spark, root, store, with_checks=False)
    counts = [
        store.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in MODEL_TABLES
    ]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def run_publish_model_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish the four models as session views and report the rows each one yields.

    Views store nothing: every read recomputes the model from the raw tables,
    which suits models read rarely; ``run_publish_model_tables`` stores them.
    """
    locations = publish_view(stg_locations(read_airports(spark, root)), "stg_locations")
    staging = publish_view(stg_transactions(read_bookings(spark, root)), "stg_transactions")
    enriched = publish_view(transactions_enriched(staging, locations), "int_transactions_enriched")
    publish_view(country_summary(enriched), "mart_transactions_summary")
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
        for name in MODEL_TABLES
    ]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def run_refresh_booking_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh from the raw tables; returns the published country summary."""
    store = TableStore(spark, "tarmac_analytics")
    return publish_models(spark, root, store).summary


STAGING_CHECK_REPORT_SQL = """
SELECT 'stg_transactions' AS model, 'UniqueId' AS column_name, 'not_null' AS check_name,
       (SELECT count(*) FROM ({stg}) s WHERE UniqueId IS NULL) AS failures
UNION ALL SELECT 'stg_locations', 'AirportCode', 'not_null', (SELECT count(*) FROM airports WHERE AirportCode IS NULL)
UNION ALL SELECT 'stg_locations', 'AirportCode', 'unique',
       (SELECT count(*) FROM (SELECT AirportCode FROM airports WHERE AirportCode IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
"""


def staging_check_report_sql() -> str:
    from tarmac.plans.models import STG_TRANSACTIONS_SQL

    body = STAGING_CHECK_REPORT_SQL.replace("{stg}", STG_TRANSACTIONS_SQL)
    return f"SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({body}) r"


def model_row_counts_sql(name_column: str) -> str:
    """Rows of each of the four models, in DuckDB over bookings and airports."""
    from tarmac.plans.models import COUNTRY_SUMMARY_SQL, STG_TRANSACTIONS_SQL, TRANSACTIONS_ENRICHED_SQL

    parts = [
        ("stg_locations", "SELECT * FROM airports"),
        ("stg_transactions", STG_TRANSACTIONS_SQL),
        ("int_transactions_enriched", TRANSACTIONS_ENRICHED_SQL),
        ("mart_transactions_summary", COUNTRY_SUMMARY_SQL),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {name_column}, (SELECT count(*) FROM ({sql}) m) AS row_count" for name, sql in parts
    )
