"""Aggregate helpers that Spark has no single built-in for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_distinct_if(value: Column, condition: Column) -> Column:
    """Exact number of distinct non-null ``value`` among rows meeting ``condition``; 0 if none."""
    return F.count_distinct(F.when(condition, value))


def distinct_count_per_key(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Number of distinct ``value`` (NULL not counted) per ``keys`` group, NULL keys being one group.

    Spark has no distinct window aggregate. Instead of a window over the key,
    which would put a hot key's rows into one task, this first reduces to the
    distinct (keys, value) pairs with map-side combining, then counts per key.
    The result has one row per key and is joined back where every row needs it.
    """
    pairs = df.select(*keys, value).distinct()
    return pairs.groupBy(*keys).agg(F.count(value).alias(name))
