"""Data checks: each returns the offending rows; no rows means the check passes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, all columns kept, repeats kept."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-null value of ``column`` held by two or more rows, with its row count."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))
    return counts.where(F.col("n_records") > 1).select(
        F.col(column).alias("unique_field"), "n_records"
    )


@dataclass(frozen=True)
class Check:
    """One declared check: its target and the frame of its violations."""

    model: str
    column: str
    name: str
    violations: DataFrame


def check_report(checks: Sequence[Check]) -> DataFrame:
    """One row per check: (model, column_name, check_name, failures, status).

    ``failures`` is the number of violation rows (offending rows for not-null,
    repeated values for unique). All counts run as one Spark job.
    """
    parts = [
        c.violations.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(c.model).alias("model"),
            F.lit(c.column).alias("column_name"),
            F.lit(c.name).alias("check_name"),
            "failures",
        )
        for c in checks
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )
