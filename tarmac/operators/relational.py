"""Relational building blocks: unnesting JSON arrays and dimension lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.json import json_elements
from tarmac.sources.tables import bounded_broadcast


def explode_json_array(
    df: DataFrame,
    column: str,
    keep: Sequence[str],
    position: str = "position",
    element: str = "element",
) -> DataFrame:
    """One row per element of the JSON array text in ``column``.

    This is an inner unnest: NULL, '[]', invalid JSON and non-array values
    produce no rows, so their parent row vanishes. ``position`` counts from 1
    in array order; ``element`` is a VARIANT.
    """
    exploded = df.select(
        *keep, F.posexplode(json_elements(F.col(column))).alias("_position", element)
    )
    return exploded.select(*keep, (F.col("_position") + 1).alias(position), element)


def lookup(
    df: DataFrame,
    dimension: DataFrame,
    on: str,
    key: str,
    columns: Mapping[str, str],
    broadcast_limit: int | None = None,
) -> DataFrame:
    """Left equi-join of ``df.on`` against ``dimension.key`` adding ``columns`` (source -> alias).

    Keys compare as exact text; a NULL key matches nothing; a key listed
    several times in the dimension yields one row per match. The dimension is
    broadcast only when its row count is within the bound.
    """
    right = dimension.select(
        F.col(key).alias("_lookup_key"), *[F.col(c).alias(a) for c, a in columns.items()]
    )
    right = bounded_broadcast(right) if broadcast_limit is None else bounded_broadcast(right, broadcast_limit)
    joined = df.join(right, F.col(on) == F.col("_lookup_key"), "left")
    return joined.drop("_lookup_key")
