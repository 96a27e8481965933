"""Cleans a document corpus and packs it into training sequences.

Each stage reads the documents that the stage before it wrote. Null and empty
texts show no language and go in the first stage, as do texts without letters.
Of rows that repeat a text one stays, that with the smallest doc_id, and an
empty table gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.decontaminate import drop_contaminated
from tarmac.llm.language import keep_identified
from tarmac.llm.packing import pack_documents
from tarmac.llm.secrets import redact_secrets
from tarmac.llm.simhash import keep_one_per_group
from tarmac.llm.tokens import tokenizer_path
from tarmac.sources.tables import read_table, shared_root


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters, which show no language."""
    return keep_identified(docs)


def deduplicated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return keep_one_per_group(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts."""
    return redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lays the documents' tokens into sequences of fixed length."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", identified),
    ("near_duplicates", deduplicated),
    ("decontamination", decontaminated),
    ("secrets", redacted),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
