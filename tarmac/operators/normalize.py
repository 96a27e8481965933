"""Normalisation of arbitrary tables of text columns.

* UTC stripping: a text column is flagged when any value contains 'UTC' as a
  whole word; every value of a flagged column then loses each 'UTC' with its
  surrounding white space and is trimmed.
* Datetime detection: a text column holds datetimes when the best single one
  of six shapes matches strictly more than 80% of its non-null (stripped)
  values. The whole column is profiled, not a sample.
* Timestamp coercion: detected columns are parsed to UTC ``timestamp_ntz``.

Both decisions come from one distributed profile: the table is unpivoted to
(column, value) cells and aggregated per column with map-side combining, so
the only thing that reaches the driver is one small row per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarmac.functions.timestamps import (
    DATETIME_PATTERNS,
    coerce_datetime,
    has_utc_word,
    starts_with_pattern,
    strip_utc,
)

DATETIME_SHARE = 0.8


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def text_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per text column: utc_flagged, non_null, best_matches and is_datetime.

    Pattern counts are taken on the values as they will be after UTC
    stripping (stripped when the column is flagged, raw otherwise).
    """
    columns = list(columns) if columns is not None else text_columns(df)
    cells = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
                    for c in columns
                ]
            )
        ).alias("cell")
    ).select("cell.column_name", "cell.value")
    value = F.col("value")
    stripped = strip_utc(value)
    aggregates = [
        F.bool_or(F.coalesce(has_utc_word(value), F.lit(False))).alias("utc_flagged"),
        F.count(value).alias("non_null"),
    ]
    for i, pattern in enumerate(DATETIME_PATTERNS):
        aggregates.append(F.count_if(starts_with_pattern(value, pattern)).alias(f"raw_{i}"))
        aggregates.append(F.count_if(starts_with_pattern(stripped, pattern)).alias(f"stripped_{i}"))
    profile = cells.groupBy("column_name").agg(*aggregates)
    raw_best = F.greatest(*[F.col(f"raw_{i}") for i in range(len(DATETIME_PATTERNS))])
    stripped_best = F.greatest(*[F.col(f"stripped_{i}") for i in range(len(DATETIME_PATTERNS))])
    best = F.when(F.col("utc_flagged"), stripped_best).otherwise(raw_best)
    return profile.select(
        "column_name",
        "utc_flagged",
        "non_null",
        best.alias("best_matches"),
        ((F.col("non_null") > 0) & (best > F.col("non_null") * F.lit(DATETIME_SHARE))).alias("is_datetime"),
    )


@dataclass(frozen=True)
class TextDecisions:
    utc_flagged: frozenset[str]
    datetime: frozenset[str]


def decide(df: DataFrame, columns: Sequence[str] | None = None) -> TextDecisions:
    """Run the profile and bring the per-column decisions to the driver (one small row per column)."""
    rows = text_profile(df, columns).select("column_name", "utc_flagged", "is_datetime").collect()
    return TextDecisions(
        frozenset(r.column_name for r in rows if r.utc_flagged),
        frozenset(r.column_name for r in rows if r.is_datetime),
    )


def apply_utc_strip(df: DataFrame, flagged: frozenset[str]) -> DataFrame:
    return df.select(
        *[strip_utc(F.col(f"`{c}`")).alias(c) if c in flagged else F.col(f"`{c}`") for c in df.columns]
    )


def strip_utc_marker(df: DataFrame, decisions: TextDecisions | None = None) -> DataFrame:
    """Strip UTC markers from every text column in which any value holds the word UTC."""
    decisions = decisions or decide(df)
    return apply_utc_strip(df, decisions.utc_flagged)


def coerce_timestamps(df: DataFrame, decisions: TextDecisions | None = None) -> DataFrame:
    """UTC-strip flagged columns, then parse the detected datetime columns to ``timestamp_ntz``."""
    decisions = decisions or decide(df)
    stripped = apply_utc_strip(df, decisions.utc_flagged)
    return stripped.select(
        *[
            coerce_datetime(F.col(f"`{c}`")).alias(c) if c in decisions.datetime else F.col(f"`{c}`")
            for c in stripped.columns
        ]
    )
