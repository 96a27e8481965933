"""SimHash near-duplicate groups through deletion-variant signatures.

A fingerprint holds 64 bits: a bit is set when more than half of the document's
word shingles have it set in their hash. Two documents are linked when their
fingerprints differ in at most ``max_bits`` bits. To find all such pairs by
equality joins, the fingerprint is cut into just so many segments that one of
them differs in at most one bit. Each segment is indexed once per position
with that bit deleted: equal segments and segments that differ in one bit share
such a variant. Candidates that meet on a variant are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.shared import map_rows, stored, text_bytes
from tarmac.operators.graph import connected_components
from tarmac.sources.tables import read_table

HASH_SEED = 42
BITS = 64
# Row b holds the bits of byte value b, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, words: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    tokens = text.lower().split()  # on bytes: A-Z only, ASCII white space only
    if not tokens:
        return 0
    count = max(1, len(tokens) - words + 1)
    shingles = map(b" ".join, zip(*(tokens[i : i + count] for i in range(min(words, len(tokens)))), strict=True))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, count)
    bytes_ = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(bytes_[:, k], minlength=256) @ BYTE_BITS for k in range(8)])
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """(doc_id, text_key, fingerprint) for every document row."""

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, key, text in source:
            yield doc_id, key, fingerprint(text, words)

    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), text_bytes())
    return map_rows(keyed, "doc_id long, text_key long, fingerprint long", rows, 10_000)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, end) of just so many segments that one of them differs in at most one bit."""
    count = max_bits // 2 + 1
    edges = [BITS * i // count for i in range(count + 1)]
    return list(zip(edges, edges[1:], strict=False))


def _mask(low: int, high: int) -> int:
    return ((1 << high) - 1) ^ ((1 << low) - 1)


def deletion_variants(column: Column, max_bits: int) -> Column:
    """Array with the fingerprint's segments, each once per position with that bit deleted."""
    masks = [_signed(_mask(low, high) & ~(1 << bit)) for low, high in _segments(max_bits) for bit in range(low, high)]
    return F.array(*(column.bitwiseAND(F.lit(m)) for m in masks))


def first_shared_variant(pos: Column, differing: Column, max_bits: int) -> Column:
    """Whether ``pos`` is the first variant that two fingerprints share, given their differing bits.

    Equal segments share all their variants and count at the first one;
    segments that differ in one bit share only the variant without it.
    """
    segments = _segments(max_bits)
    chosen = pos.isin(*(low for low, _ in segments)) | (F.getbit(differing, pos) == 1)
    for low, high in segments[:-1]:
        apart = F.bit_count(differing.bitwiseAND(F.lit(_signed(_mask(low, high))))) >= 2
        chosen &= (pos < high) | apart
    return chosen


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(src, dst) pairs of different fingerprints within ``max_bits`` bits; ``prints`` holds each one once.

    The variants take many times the room of their fingerprints, by whose size
    Spark would choose to broadcast them, so they are joined by a shuffle.
    """
    index = prints.select("fingerprint", F.posexplode(deletion_variants(F.col("fingerprint"), max_bits)))
    a = index.select(F.col("pos"), F.col("col"), F.col("fingerprint").alias("src"))
    b = index.select(F.col("pos"), F.col("col"), F.col("fingerprint").alias("dst"))
    differing = F.col("src").bitwiseXOR(F.col("dst"))
    near = (F.col("src") < F.col("dst")) & (F.bit_count(differing) <= max_bits)
    same_variant = (a["pos"] == b["pos"]) & (a["col"] == b["col"])
    once = first_shared_variant(a["pos"], differing, max_bits)
    return a.join(b.hint("merge"), same_variant & near & once).select("src", "dst")


def near_duplicate_groups(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, text_key, fingerprint, root, component_id) for every document row.

    Tables with a row for each fingerprint are joined by a shuffle, so that the
    driver never holds them for a broadcast.

    ``root`` is one fingerprint of the group and ``component_id`` the smallest
    doc_id that links lead to. A null or
    wordless text has fingerprint zero and is linked like any other. Rows that
    repeat a doc_id each keep their row; a null doc_id never names a group
    unless the group has no other.
    """
    own = stored(fingerprints(docs, words))
    prints = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    pairs = stored(links(prints.select("fingerprint"), max_bits))
    ends = pairs.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    roots = connected_components(ends, pairs)
    placed = prints.join(roots.hint("merge"), prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = placed.join(smallest.hint("merge"), "root").select("fingerprint", "root", "component_id")
    return own.join(by_print.hint("merge"), "fingerprint").select("doc_id", "text_key", "fingerprint", "root", "component_id")


def keep_one_per_group(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest doc_id stays.

    A document without an id stays only if its group has no other, and of rows
    that repeat both id and text one stays.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    kept = near_duplicate_groups(docs, words, max_bits).groupBy("root").agg(first).select("first.doc_id", "first.text_key")
    marked = docs.withColumn("_text_key", F.xxhash64("text"))
    same = marked["doc_id"].eqNullSafe(kept["doc_id"]) & (marked["_text_key"] == kept["text_key"])
    return marked.join(kept.hint("merge"), same, "left_semi").dropDuplicates(["doc_id", "_text_key"]).select(*docs.columns)


def run_simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint as 16 hex digits."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
