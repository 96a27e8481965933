"""Benchmark decontamination by spaced-seed hashing.

A seed is a hash of the words at fixed positions of a short window; a mask says
which positions count and which are ignored. The default masks find every
passage of 13 words with up to two substituted words. Shorter items have masks
of their own length that find every substitution the agreement allows, down to
one hash of all words for the shortest. Seeds of the benchmark items are joined with seeds of the documents, and around every hit the two
texts are compared word by word.

Documents are first probed against a bit filter of the benchmark's seeds. The
filter has a fixed size whatever the size of the benchmark, so it can be sent
to every task; it only spares the shuffle of seeds that match nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.shared import map_rows, sized, stored, text_bytes, without
from tarmac.sources.tables import read_table

MASKS = ("1101111", "110010111")
MIN_WORDS = 13
MIN_AGREEMENT = 0.8
LEAST_WORDS = 8  # a shorter match may be chance, and no reason to drop a document
FILTER_BITS = 24
BLOCK_BITS = 32_768  # bits in one row of Spark's bitmap aggregates
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Characters of scripts without spaces (Thai to Burmese, Khmer, kana, Han), each a word, and wide marks, which are none.
SPACELESS = re.compile(
    "([\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3041-\u30fa\u30fc-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff])"
    "|[\u3000-\u3004\u3008-\u3040\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]"
)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each lower-cased word; case, marks and spacing don't matter."""
    lower = text.decode("utf-8", "replace").lower()
    if SPACELESS.search(lower):
        lower = SPACELESS.sub(r" \1 ", lower)
    words = WORD.findall(lower.encode())
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def whole_masks(words: int, min_agreement: float) -> tuple[str, ...]:
    """Masks over all words of a short item, one of which ignores whatever words may be substituted.

    The words are dealt into blocks, and each mask ignores as many blocks as
    there may be substitutions.
    """
    spare = words - next(n for n in range(words + 1) if n >= min_agreement * words)
    count = min(words, max(5, spare + 3))
    block = [i * count // words for i in range(words)]
    return tuple("".join("01"[b not in left] for b in block) for left in combinations(range(count), spare))


def seeds(words: np.ndarray, masks: tuple[str, ...]) -> Iterator[tuple[np.ndarray, str]]:
    """For each mask the seed that starts at each word position."""
    for mask in masks:
        count = len(words) - len(mask) + 1
        if count > 0:
            total = np.full(count, xxhash.xxh3_64_intdigest(mask), np.uint64)
            for place, used in enumerate(mask):
                if used == "1":
                    total = total * np.uint64(0x9E3779B97F4A7C15) + words[place : place + count]
            yield total ^ (total >> np.uint64(29)), mask


def _probes(found: np.ndarray, filter_bits: int) -> list[np.ndarray]:
    """Three filter positions for each seed."""
    size = np.uint64((1 << filter_bits) - 1)
    return [(found >> np.uint64(shift)) & size for shift in (0, 20, 40)]


def benchmark_seeds(
    items: DataFrame, masks: tuple[str, ...], min_words: int, min_agreement: float, filter_bits: int
) -> DataFrame:
    """(seed, item_id, item_at, probes, n_words) for every masked window of every item.

    Items of fewer than ``min_words`` words have masks by their length, ``n_words``; it is null for longer ones.
    """

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        for item_id, text in source:
            words = word_hashes(text)
            short = len(words) if len(words) < min_words else None
            if not len(words):
                continue
            for found, _ in seeds(words, whole_masks(short, min_agreement) if short else masks):
                probes = np.stack(_probes(found, filter_bits), axis=1).astype(np.int64)
                for at, (seed, probe) in enumerate(zip(found.astype(np.int64).tolist(), probes.tolist(), strict=True)):
                    yield seed, item_id, at, probe, short

    schema = "seed long, item_id long, item_at int, probes array<long>, n_words int"
    return map_rows(items.select(F.col("item_id").cast("long"), text_bytes()), schema, rows)


def seed_filter(item_seeds: DataFrame, filter_bits: int) -> np.ndarray:
    """Bit filter of all seeds, as bytes; at most 2**filter_bits bits reach the driver."""
    place = F.explode("probes").alias("place")
    blocks = (
        item_seeds.select(place)
        .groupBy(F.floor(F.col("place") / BLOCK_BITS).alias("block"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("place") + 1)).alias("bits"))
    )
    out = np.zeros(max(1, (1 << filter_bits) // BLOCK_BITS) * BLOCK_BITS // 8, np.uint8)
    for row in blocks.collect():
        start = row.block * BLOCK_BITS // 8
        out[start : start + BLOCK_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return out


def _in_filter(found: np.ndarray, bits: np.ndarray, filter_bits: int) -> np.ndarray:
    inside = np.ones(len(found), bool)
    for probe in _probes(found, filter_bits):
        inside &= (bits[probe >> np.uint64(3)] >> (probe & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return inside


def best_overlap(doc: np.ndarray, item: np.ndarray, shift: int, min_words: int) -> tuple[int, int, int]:
    """(agreeing words, first document word, words compared) of the best aligned window.

    ``shift`` is the document position that item word 0 lies on. The window
    has ``min_words`` words, or all of a shorter item, and is widened to the
    whole item where that agrees as well.
    """
    low, high = max(0, -shift), min(len(item), len(doc) - shift)
    same = doc[low + shift : high + shift] == item[low:high]
    width = min(min_words, len(item))
    if len(same) < width:
        return 0, 0, width
    sums = np.concatenate(([0], np.cumsum(same)))
    windows = sums[width:] - sums[:-width]
    at = int(np.argmax(windows))
    return int(windows[at]), low + shift + at, width


def contaminated_documents(
    docs: DataFrame,
    items: DataFrame,
    masks: tuple[str, ...] = MASKS,
    min_words: int = MIN_WORDS,
    min_agreement: float = MIN_AGREEMENT,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """(doc_id, text_key, item_id, matched_words, window_words, doc_word) for every leaked item.

    A document holds an item when ``min_words`` words in a row (all words of a
    shorter item) agree with it in at least ``min_agreement`` of the places.
    A character of a script without spaces counts as a word. Texts without
    words on either side match nothing. Equal texts are compared once; ``text_key``
    tells rows apart that repeat a doc_id.
    """
    item_seeds = stored(benchmark_seeds(items, masks, min_words, min_agreement, filter_bits))
    bits = seed_filter(item_seeds, filter_bits)
    lengths = sorted(r.n_words for r in item_seeds.where("n_words is not null").select("n_words").distinct().collect())
    used = (*masks, *(m for n in lengths for m in whole_masks(n, min_agreement)))

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, key, text in source:
            words = word_hashes(text)
            hits, places = [], []
            for found, mask in seeds(words, used):
                at = np.flatnonzero(_in_filter(found, bits, filter_bits))
                if mask not in masks and "0" not in mask:  # equal seeds are whole equal items: the first stands for all
                    at = at[np.unique(found[at], return_index=True)[1]]
                hits += found[at].astype(np.int64).tolist()
                places += at.tolist()
            if hits:
                yield doc_id, key, words.tobytes(), hits, places

    schema = "doc_id long, text_key long, words binary, seeds array<long>, places array<int>"
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), text_bytes())
    probed = stored(map_rows(keyed, schema, rows, 500))
    texts = probed.dropDuplicates(["text_key"])
    hits = texts.select("text_key", F.explode(F.arrays_zip("seeds", "places")).alias("hit"))
    aligned = (
        hits.select("text_key", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("place"))
        .join(item_seeds.select("seed", "item_id", "item_at"), "seed")
        .select("text_key", "item_id", (F.col("place") - F.col("item_at")).alias("shift"))
        .distinct()
    )

    def item_rows(source: Iterator[tuple]) -> Iterator[tuple]:
        for item_id, text in source:
            yield item_id, word_hashes(text).tobytes()

    item_words = map_rows(
        items.select(F.col("item_id").cast("long"), text_bytes()), "item_id long, item_words binary", item_rows
    )

    def verify(source: Iterator[tuple]) -> Iterator[tuple]:
        for key, item_id, shift, doc, item in source:
            matched, at, width = best_overlap(
                np.frombuffer(doc, np.uint64), np.frombuffer(item, np.uint64), shift, min_words
            )
            if matched >= min_agreement * width:
                yield key, item_id, matched, width, at

    pairs = (
        aligned.join(texts.select("text_key", "words"), "text_key")
        .join(item_words, "item_id")
        .select("text_key", "item_id", "shift", "words", "item_words")
    )
    verified = map_rows(
        pairs, "text_key long, item_id long, matched_words int, window_words int, doc_word int", verify
    )
    found = F.struct("matched_words", "window_words", (-F.col("doc_word")).alias("from_end"))
    best = verified.groupBy("text_key", "item_id").agg(F.max(found).alias("m"))
    return (
        probed.select("doc_id", "text_key")
        .join(best, "text_key")
        .select(
            "doc_id",
            "text_key",
            "item_id",
            "m.matched_words",
            "m.window_words",
            (-F.col("m.from_end")).alias("doc_word"),
        )
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, least_words: int = LEAST_WORDS, **options: object) -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns.

    Only passages with at least ``least_words`` matching words count: an item
    such as "yes" stands in many documents that never saw the benchmark.
    """
    leaked = contaminated_documents(docs, items, **options).where(F.col("matched_words") >= least_words)
    return without(docs, sized(leaked.select("doc_id", "text_key").distinct()))


def run_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item and the extent of the overlap."""
    found = contaminated_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.drop("text_key")
