"""Draws documents so that their words come to resemble a target text collection.

Every run of consecutive words is a feature, and its checksum puts it into one
of a fixed number of buckets. A bucket that is more frequent in the target than
in the documents has a positive gain, and a document's weight is the sum of its
features' gains. Gumbel noise on the weights turns the documents with the
highest scores into a weighted random draw without replacement.

Checksums are computed for many features at once: distinct features of one
length lie in a matrix of bytes, and all their CRCs advance column by column.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.shared import map_rows, ranked, stored, text_bytes
from tarmac.sources.tables import read_table

BUCKETS = 10_000
LEAST_WORDS = 20  # shorter documents are never drawn
PERCENT = 10
SEED = 2024
PIECE = 64  # longest row of a checksum matrix
BATCH_BYTES = 4 << 20  # text whose features are hashed together

# A-Z become a-z, and every other ASCII character but digits and letters a blank.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def crc_table() -> np.ndarray:
    """CRC-32 remainders of all byte values (reflected polynomial 0xEDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


TABLE = crc_table()


def advance(state: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """CRC states after the bytes of each row, one column of all rows at a time."""
    for column in rows.T:
        state = TABLE[(state ^ column) & 0xFF] ^ (state >> 8)
    return state


def crc32_of(features: list[bytes]) -> np.ndarray:
    """CRC-32 of every feature, computed in one matrix per length.

    A feature longer than ``PIECE`` bytes is one matrix of pieces by itself,
    whose states are folded from the first piece to the last.
    """
    lengths = np.fromiter(map(len, features), np.int64, len(features))
    order = np.argsort(lengths, kind="stable")
    crcs = np.empty(len(features), np.uint32)
    starts = np.flatnonzero(np.diff(lengths[order], prepend=-1))
    for members in np.split(order, starts[1:]):
        length = int(lengths[members[0]]) if len(members) else 0
        if length > PIECE:
            crcs[members] = [long_crc(features[i]) for i in members]
        elif len(members):
            rows = np.frombuffer(b"".join([features[i] for i in members]), np.uint8).reshape(len(members), length)
            crcs[members] = advance(np.full(len(members), 0xFFFFFFFF, np.uint32), rows)
    return crcs ^ np.uint32(0xFFFFFFFF)


# What a state's four bytes turn into over PIECE zero bytes; the CRC is linear in its state.
SHIFTS = [
    advance(np.arange(256, dtype=np.uint32) << np.uint32(8 * k), np.zeros((256, PIECE), np.uint8)).tolist() for k in range(4)
]


def long_crc(feature: bytes) -> int:
    """CRC state after a feature of more than ``PIECE`` bytes."""
    head = len(feature) % PIECE
    state = int(advance(np.full(1, 0xFFFFFFFF, np.uint32), np.frombuffer(feature[:head], np.uint8)[None, :])[0])
    pieces = np.frombuffer(feature, np.uint8, offset=head).reshape(-1, PIECE)
    for own in advance(np.zeros(len(pieces), np.uint32), pieces).tolist():
        state = SHIFTS[0][state & 255] ^ SHIFTS[1][state >> 8 & 255] ^ SHIFTS[2][state >> 16 & 255] ^ SHIFTS[3][state >> 24] ^ own
    return state


def features_of(text: bytes, most_words: int) -> tuple[list[bytes], int]:
    """All runs of 1 to ``most_words`` consecutive words of a text, and its number of words."""
    words = text.translate(WORD_BYTES).split()
    runs = list(words)
    for n in range(2, most_words + 1):
        runs += map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    return runs, len(words)


def hashed(source: Iterator[tuple], most_words: int, buckets: int) -> Iterator[tuple[list[tuple], np.ndarray, np.ndarray]]:
    """Batches of (keys with word counts, end of each document's features, bucket of every feature).

    ``source`` gives rows that end with the text.
    """
    keys: list[tuple] = []
    ends: list[int] = []
    codes: list[np.ndarray] = []
    index: defaultdict[bytes, int] = defaultdict(count().__next__)
    size = total = 0

    def batch() -> tuple[list[tuple], np.ndarray, np.ndarray]:
        bucket = (crc32_of(list(index)) % buckets).astype(np.int64)
        return keys, np.array(ends), bucket[np.concatenate(codes)] if index else np.zeros(0, np.int64)

    for *key, text in source:
        runs, words = features_of(text, most_words)
        codes.append(np.fromiter(map(index.__getitem__, runs), np.int64, len(runs)))
        total += len(runs)
        size += len(text)
        keys.append((*key, words))
        ends.append(total)
        if size >= BATCH_BYTES:
            yield batch()
            keys, ends, codes, size, total = [], [], [], 0, 0
            index = defaultdict(count().__next__)
    if keys:
        yield batch()


def bucket_counts(texts: DataFrame, most_words: int, buckets: int) -> np.ndarray:
    """Features per bucket over all texts; one row per bucket and task is shuffled."""

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros(buckets, np.int64)
        for _, _, found in hashed(source, most_words, buckets):
            counts += np.bincount(found, minlength=buckets)
        for bucket in np.flatnonzero(counts).tolist():
            yield bucket, int(counts[bucket])

    parts = map_rows(texts.select(text_bytes()), "bucket int, n long", rows, buckets)
    counts = np.zeros(buckets, np.int64)
    for r in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket at most
        counts[r.bucket] = r.n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to its share in the documents, each count plus one."""
    buckets, s_all, t_all = len(documents), int(documents.sum()), int(target.sum())
    ratios = (target + 1.0) * (s_all + buckets) / ((documents + 1.0) * (t_all + buckets))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a Gumbel variate that depends on the document's id and the seed alone."""
    value = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((value + 0.5) / 2**32)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    most_words: int = 1,
    buckets: int = BUCKETS,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs``.

    ``target`` has a text column. Of the documents with at least
    ``least_words`` words the given percentage is drawn, highest scores first
    and ties to the smaller doc_id; ``rank`` is null for the others. Null and
    empty texts have no feature and weight 0. Rows that repeat a doc_id share
    their noise and are drawn one by one; a null doc_id comes last among ties.
    Without target texts all gains come from the documents alone.
    """
    gains = bucket_gains(bucket_counts(docs, most_words, buckets), bucket_counts(target, most_words, buckets))

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        for keys, ends, found in hashed(source, most_words, buckets):
            sums = np.concatenate([[0], np.cumsum(gains[found])])
            starts = np.concatenate([[0], ends[:-1]])
            for (doc_id, words), n, weight in zip(keys, (ends - starts).tolist(), (sums[ends] - sums[starts]).tolist(), strict=True):
                yield doc_id, n, weight, weight + noise(doc_id, seed), words >= least_words

    schema = "doc_id long, n_features long, weight long, score long, eligible boolean"
    scored = stored(map_rows(docs.select(F.col("doc_id").cast("long"), text_bytes()), schema, rows, 10_000))
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id")]
    drawn = percent * scored.where("eligible").count() // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    return ranked(scored, *order).select("doc_id", "n_features", "weight", "score", rank)


def run_resample_towards_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
