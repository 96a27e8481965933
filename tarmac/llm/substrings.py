"""Exact removal of repeated passages through a hash-compared suffix sort.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier:
in a document with a smaller id, or earlier in the same one. Instead of sorting
every suffix of the corpus, each string is represented by one anchor inside it,
the short gram with the smallest hash. Equal strings have equal anchors in equal
places, so only text around equal anchors needs comparing.

1. Consecutive strings with the same anchor form a stretch. Stretches with equal
   content are repeats of the first one.
2. Where an anchor has several different stretches, these may agree in part.
   One stretch of each kind is cut out of its document, and the suffixes of
   all stretches of an anchor are merge-sorted; equal neighbours are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.shared import map_rows, stored, text_bytes
from tarmac.llm.suffixes import BASE, BYTE_VALUES, SuffixComparer, merge_sort
from tarmac.sources.tables import read_table

LENGTH = 100
GRAM = 32  # a power of two
LAST_ID = (1 << 63) - 1  # stands for a null doc_id, which comes after all others
SORTED_BYTES = 2_000_000  # of stretches sorted together


def gram_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """Polynomial hash of every ``size`` bytes in a row, by doubling."""
    found, width = BYTE_VALUES[text], 1
    while width < size:
        power = np.uint64(pow(int(BASE), width, 1 << 64))
        found = found[:-width] * power + found[width:]
        width *= 2
    found ^= found >> np.uint64(32)
    return found * np.uint64(0xD6E8FEB86659FD93)


def stretches(text: bytes, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, anchor place, first start, number of starts) of each run of strings with one anchor."""
    if len(text) < length:
        empty = np.zeros(0, np.int64)
        return empty.astype(np.uint64), empty, empty, empty
    hashes = gram_hashes(np.frombuffer(text, np.uint8), gram)
    # The smallest hash wins, then the leftmost gram: both are in one number.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    wanted, width = length - gram + 1, 1
    while width * 2 <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[: width - wanted], least[wanted - width :])
    places = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
    return hashes[places[starts]], places[starts], starts, np.diff(np.append(starts, len(places)))


def _stretch_table(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """A row for each stretch; ``repeated`` ones copy a stretch before them in the same batch of documents."""
    names = ["doc_id", "text_key", "anchor", "content", "start", "strings", "repeated"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_()]

    def rows(ids: list[int], keys: list[int], texts: list[bytes]) -> pa.RecordBatch:
        parts = []
        for doc_id, key, text in sorted(zip(ids, keys, texts, strict=True), key=lambda r: r[:2]):
            anchor, _, start, strings = stretches(text, length, gram)
            ends = (start + strings + length - 1).tolist()
            content = [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(start.tolist(), ends, strict=True)]
            size = len(start)
            parts.append(
                (np.full(size, doc_id), np.full(size, key), anchor.view(np.int64), np.array(content, np.uint64).view(np.int64), start, strings)
            )
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
        _, first, kind = np.unique(columns[2] ^ (columns[3] << 1), return_index=True, return_inverse=True)
        first = first[kind]  # a row that the table repeats is no earlier one
        repeated = (columns[0] != columns[0][first]) | (columns[1] != columns[1][first]) | (columns[4] != columns[4][first])
        # A known repeat needs no comparing: a key of its own spreads hot passages over all tasks.
        columns[2] = np.where(repeated, columns[0] * 1_000_003 + columns[4], columns[2])
        return pa.record_batch([pa.array(c, k) for c, k in zip([*columns, repeated], kinds, strict=True)], names=names)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for at in range(0, batch.num_rows, 2000):
                yield rows(*(c.to_pylist() for c in batch.slice(at, 2000).columns))

    schema = "doc_id long, text_key int, anchor long, content long, start int, strings int, repeated boolean"
    return docs.mapInArrow(batches, schema)


def _partial_repeats(source: Iterator[tuple], length: int) -> Iterator[tuple]:
    """Repeated strings among different stretches of one anchor; rows come ordered by anchor, document and start."""

    def solve(rows: list[tuple]) -> Iterator[tuple]:
        anchors, ids, keys, starts, shifts, texts = zip(*rows, strict=True)
        sizes = np.array([len(t) for t in texts])
        counts = sizes - length + 1
        owner = np.repeat(np.arange(len(rows)), counts)
        inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        suffix = np.repeat(np.cumsum(sizes) - sizes, counts) + inner
        # Equal strings hold the anchor in the same place, so only those meet.
        group = np.unique(np.array(anchors), return_inverse=True)[1][owner] * length + np.array(shifts)[owner] - inner
        grouped = np.argsort(group, kind="stable")
        comparer = SuffixComparer(np.frombuffer(b"".join(texts), np.uint8), length)
        order = grouped[merge_sort(comparer, suffix[grouped], group[grouped])]
        same = (group[order][1:] == group[order][:-1]) & comparer.equal(suffix[order][1:], suffix[order][:-1])
        again = np.sort(order[1:][same])
        new = np.append(True, (np.diff(again) != 1) | (np.diff(owner[again]) != 0)) if len(again) else np.zeros(0, bool)
        firsts = np.flatnonzero(new)
        lasts = np.append(firsts[1:], len(again)) - 1
        for a, b in zip(again[firsts], again[lasts] if len(again) else [], strict=True):
            row = owner[a]
            yield ids[row], keys[row], int(starts[row] + inner[a]), int(starts[row] + inner[b] + length)

    held: list[tuple] = []
    held_bytes = 0
    for row in source:
        if held and row[:4] == held[-1][:4]:
            continue  # the table repeats this document
        if held_bytes > SORTED_BYTES and row[0] != held[-1][0]:
            yield from solve(held)
            held, held_bytes = [], 0
        held.append(row)
        held_bytes += len(row[-1])
    if held:
        yield from solve(held)


def _keyed(docs: DataFrame) -> DataFrame:
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))
    return docs.select(order.alias("doc_id"), F.hash("text").alias("text_key"), text_bytes())


def repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """(doc_id, text_key, start, end) of repeated passages; spans of a document may overlap."""
    keyed = _keyed(docs)
    table = _stretch_table(keyed, length, gram)
    same_anchor = Window.partitionBy("anchor")
    same_content = Window.partitionBy("anchor", "content").orderBy("doc_id", "text_key", "start")
    own = F.struct("doc_id", "text_key", "start")
    known = stored(
        table.withColumn("kinds", F.min("content").over(same_anchor) != F.max("content").over(same_anchor))
        .withColumn("repeated", F.col("repeated") | (F.first(own).over(same_content) != own))
        .where(F.col("repeated") | F.col("kinds"))
        .select("doc_id", "text_key", "anchor", "start", "strings", "repeated")
    )
    whole = known.where("repeated").select("doc_id", "text_key", "start", (F.col("start") + F.col("strings") + length - 1).alias("end"))
    asked = (
        known.where(~F.col("repeated"))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("anchor", "start", "strings")).alias("wanted"))
    )

    def cut(source: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, key, text, wanted in source:
            anchor, place, start, _ = stretches(text, length, gram)
            at = dict(zip(start.tolist(), (place - start).tolist(), strict=True))
            for w in wanted:
                end = w["start"] + w["strings"] + length - 1
                yield w["anchor"], doc_id, key, w["start"], at[w["start"]], text[w["start"] : end]

    texts = keyed.join(asked, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "wanted")
    pieces = map_rows(texts, "anchor long, doc_id long, text_key int, start int, shift int, piece binary", cut)
    ordered = pieces.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "text_key", "start")
    partial = map_rows(
        ordered,
        "doc_id long, text_key int, start int, end int",
        lambda source: _partial_repeats(source, length),
    )
    return whole.unionByName(partial)


def merged_spans(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Sorted spans with touching and overlapping ones joined."""
    out: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or []):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every document row; ``kept`` is the remaining text's bytes.

    A null text counts as empty. A null doc_id comes after all others. Rows
    that repeat both doc_id and text are one document and share its result;
    rows that only share a doc_id are ordered by a hash of their texts.
    """
    spans = repeated_spans(docs, length, gram).distinct()
    by_doc = spans.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, found in source:
            gone = merged_spans(found)
            edges = [0, *(x for span in gone for x in span), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            yield None if doc_id == LAST_ID else doc_id, len(text), len(text) - len(kept), len(gone), kept

    joined = _keyed(docs).join(by_doc, ["doc_id", "text_key"], "left").select("doc_id", "text", "spans")
    return map_rows(joined, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", rows, 500)


def run_remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Extent of the repeated passages in every document, and a digest of what remains."""
    kept = remove_repeats(read_table(spark, root, "documents"))
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
