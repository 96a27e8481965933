"""Packing tokenised documents into fixed-length sequences along a Hilbert curve.

Each document's token ids are counted into hashed buckets, the count vector is
projected to a few dimensions, and the cell it falls into gives a key along a
Hilbert curve: documents with close keys use similar words. Documents are
range-sorted by that key and laid end to end, so a sequence holds neighbours
and only the last sequence of a partition needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import batched

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.hilbert import grid_cells, hilbert_keys
from tarmac.llm.shared import map_rows, stored, text_bytes
from tarmac.llm.tokens import tokenizer_path, word_tokenizer
from tarmac.sources.tables import read_table

SEQUENCE_LENGTH = 2048
END_ID = 1
BUCKETS = 256
DIMENSIONS = 6
GRID_BITS = 10


def _projection() -> np.ndarray:
    return np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS))


def document_point(ids: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """A document's hashed token counts, projected to a few roughly normal coordinates."""
    counts = np.bincount((ids * np.uint32(2654435761)) >> np.uint32(24), minlength=BUCKETS)
    weights = np.sqrt(counts)  # damps the few very common tokens
    weights -= weights.mean()
    return weights @ projection / max(float(np.linalg.norm(weights)), 1e-9)


def tokenised(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, curve_key, ids): the document's place on the curve and its token ids, the end id last."""

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        tokenizer, projection = word_tokenizer(tokenizer_file), _projection()
        for some in batched(source, 128):
            ids = [np.append(tokenizer.encode(text), np.uint32(END_ID)) for _, text in some]
            points = np.stack([document_point(x, projection) for x in ids])
            keys = hilbert_keys(grid_cells(points, GRID_BITS), GRID_BITS).tolist()
            for (doc_id, _), key, own in zip(some, keys, ids, strict=True):
                yield doc_id, key, _narrow(own)

    return map_rows(docs.select("doc_id", text_bytes()), "doc_id long, curve_key long, ids binary", rows, 500)


def _narrow(ids: np.ndarray) -> bytes:
    """Ids in two bytes each when all fit, with a leading byte that tells the width."""
    if ids.max() < 1 << 16:
        return b"\x02" + ids.astype("<u2").tobytes()
    return b"\x04" + ids.astype("<u4").tobytes()


def _wide(stored_ids: bytes) -> np.ndarray:
    return np.frombuffer(stored_ids, f"<u{stored_ids[0]}", offset=1).astype("<u4")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Columns: doc_id, start and length (token positions in the document),
    ids_crc32, doc_tokens (with the end id), sequence_id, offset, ids. A null
    or empty text still yields its end id. Documents with equal keys are
    ordered by doc_id, so many copies spread over several partitions.
    """
    tokens = stored(tokenised(docs, tokenizer_file))
    ordered = tokens.repartitionByRange("curve_key", "doc_id").sortWithinPartitions("curve_key", "doc_id", "ids")

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        sequence, filled = TaskContext.get().partitionId() << 40, 0
        for doc_id, _, packed in source:
            ids, start = _wide(packed), 0
            while start < len(ids):
                piece = ids[start : start + length - filled]
                data = piece.tobytes()
                yield doc_id, start, len(piece), zlib.crc32(data), len(ids), sequence, filled, data
                start += len(piece)
                filled += len(piece)
                if filled == length:
                    sequence, filled = sequence + 1, 0

    schema = (
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
    return map_rows(ordered, schema, rows, 500)


def run_pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, without the ids themselves."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_path()).drop("ids")
