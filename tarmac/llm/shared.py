"""Helpers that the training-data operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.sources.tables import ensure_checkpoint_dir, fresh_folder, shared_root


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows in the shared checkpoint folder.

    Later steps read the rows from there, so neither several uses nor a lost
    executor repeats the work above it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sized(df: DataFrame) -> DataFrame:
    """Like ``stored``, but as a Parquet table, whose size Spark knows when it plans a join.

    A small table is then broadcast by Spark's own threshold and the other side
    is not shuffled; a large one is joined by a shuffle as usual.
    """
    spark = df.sparkSession
    folder = fresh_folder(shared_root(spark), "sized")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def ranked(df: DataFrame, *order: Column | str) -> DataFrame:
    """The rows of ``df`` with ``rank``, their place from 1 in the given order.

    Rows are sorted over many partitions; a row's rank is its place in its own
    one after all rows of the earlier ones.
    """
    placed = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)).withColumn("_place", F.monotonically_increasing_id())
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    sizes = {r._part: r.n for r in placed.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}  # one row per partition
    parts = sorted(sizes)
    before = accumulate((sizes[p] for p in parts[:-1]), initial=0)
    firsts = df.sparkSession.createDataFrame(list(zip(parts, before, strict=False)), "_part long, _before long")
    rank = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(F.broadcast(firsts), "_part").select(*df.columns, rank.alias("rank"))


def text_bytes(column: str = "text") -> Column:
    """The text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias(column)


def without(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id and text are not in ``listed`` (doc_id, text_key)."""
    same = docs["doc_id"].eqNullSafe(listed["doc_id"]) & (F.xxhash64(docs["text"]) == listed["text_key"])
    return docs.join(listed, same, "left_anti")


def map_rows(
    df: DataFrame, schema: str, rows: Callable[[Iterator[tuple]], Iterable[tuple]], batch_rows: int = 1000
) -> DataFrame:
    """Apply a generator over all rows of a partition, in Arrow batches.

    ``rows`` gets an iterator of input tuples (columns in order) and yields
    output tuples. Output goes out every ``batch_rows`` rows, so memory stays
    bounded for partitions of any size.
    """
    target = _arrow_schema(df, schema)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def incoming() -> Iterator[tuple]:
            for batch in source:
                # A few rows at a time: a batch may hold many long texts.
                for start in range(0, batch.num_rows, 256):
                    part = batch.slice(start, 256)
                    yield from zip(*(c.to_pylist() for c in part.columns), strict=True)

        pending: list[tuple] = []
        for row in rows(incoming()):
            pending.append(row)
            if len(pending) >= batch_rows:
                yield _batch(pending, target)
                pending = []
        if pending:
            yield _batch(pending, target)

    return df.mapInArrow(batches, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _arrow_schema(df: DataFrame, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(ddl))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of ``key``; all rows if there are fewer.

    The choice does not depend on partitioning, so a repeated run fits the
    same model.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < int((1 << 30) * rows / total))
