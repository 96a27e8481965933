"""A catalog of the published models' columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.pipeline import MODEL_TABLES, publish_models
from tarmac.sources.store import TableStore

PROFILE_SCHEMA = "model string, column_name string, position int, data_type string"


def column_profile(models: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls and exact distinct values of every column of the given models.

    All columns of all models are counted in one pass: rows become (column,
    value) pairs, which tasks combine before they are shuffled by both, so that
    neither a frequent value nor a column lands in one task.
    """
    spark = next(iter(models.values())).sparkSession
    columns = [(m, f.name, i, f.dataType.simpleString()) for m, df in models.items() for i, f in enumerate(df.schema, 1)]

    def pairs(model: str, df: DataFrame) -> DataFrame:
        cells = [F.struct(F.lit(i).alias("position"), F.col(c).cast("string").alias("value")) for i, c in enumerate(df.columns, 1)]
        return df.select(F.lit(model).alias("model"), F.inline(F.array(*cells)))

    every = reduce(DataFrame.unionAll, (pairs(m, df) for m, df in models.items()))
    counted = every.groupBy("model", "position", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counted.groupBy("model", "position").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_nulls"),
        F.count("value").alias("n_distinct"),
    )
    named = spark.createDataFrame(columns, PROFILE_SCHEMA).join(totals, ["model", "position"], "left")
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_rows", "n_nulls", "n_distinct")]  # models without rows
    return named.select("model", "column_name", "position", "data_type", *zero)


def run_model_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Publish the four models and profile their columns."""
    store = TableStore(spark, "tarmac_catalog")
    publish_models(spark, root, store, with_checks=False)
    return column_profile({name: store.read(name) for name in MODEL_TABLES})
