"""Labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shared import bounded_sample, stored, text_bytes


def fold(doc_id: Column, folds: int) -> Column:
    """Fold number of a document, from a checksum of its id's text; null for a null id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """(doc_id, label, text) of about ``rows`` labelled documents, spread over a few partitions.

    ``labels`` has doc_id and label (0 or 1); rows with a null in either are
    left out. The sample of labels is bounded, so the text table is filtered
    by a broadcast of it and never shuffled.
    """
    known = labels.select("doc_id", F.col("label").cast("double").alias("label")).dropna().dropDuplicates(["doc_id"])
    chosen = F.broadcast(bounded_sample(known, "doc_id", rows))
    return stored(docs.select("doc_id", text_bytes()).join(chosen, "doc_id").select("doc_id", "label", "text").repartition(8))
