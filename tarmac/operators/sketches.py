"""Approximate and sampled summaries with bounded error, for dashboards and audits at scale.

* distinct counts use HyperLogLog++ (``approx_count_distinct``) with a chosen
  relative standard deviation;
* quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``)
  with a rank-error bound of 1/accuracy;
* heavy hitters count keys with a map-side-combined aggregate, so even a key
  holding a third of all rows is reduced inside every task before the
  shuffle; the counts are exact, which is within any error bound;
* sampling draws each key independently with a seeded hash, so the choice is
  stable across reruns and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, name: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null ``value`` per ``keys`` (HyperLogLog++, relative error ``rsd``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias(name))


def approx_quantiles(df: DataFrame, column: str, quantiles: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """One row per q: a value of ``column`` whose rank error is at most 1/accuracy."""
    values = df.where(F.col(column).isNotNull())
    summary = values.agg(F.percentile_approx(column, list(quantiles), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("v").alias("value"))
    return summary.select(F.explode(pairs).alias("p")).select("p.q", "p.value")


def heavy_hitters(df: DataFrame, keys: Sequence[str], share: float) -> DataFrame:
    """Keys whose row count is at least ``share`` of all rows, with their counts.

    Counting runs as a map-side-combined aggregate, so a key holding a large
    share of the rows is reduced in every task before any shuffle; the
    threshold filter keeps at most 1/share keys.
    """
    total = df.count()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(total * share))


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Keep each distinct ``key`` independently with probability ``fraction``."""
    return df.where(in_hash_sample([key], fraction, seed))


def in_hash_sample(keys: Sequence[str], fraction: float, seed: int = 42) -> Column:
    """Whether a row's keys fall into a sample of the given fraction.

    The decision is a function of the keys and the seed only (a 64-bit hash
    reduced to [0, 1) in steps of 1e-9), so all rows with equal keys are kept
    or dropped together.
    """
    unit = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1_000_000_000)) / F.lit(1e9)
    return unit < F.lit(fraction)
