"""Document quality from random-indexing word vectors and a small network.

Every word gets a fixed random index vector; a word's own vector is the sum of
the index vectors that it stands next to in all documents. Words that are not
among the most frequent ones are read by their shape (capitals, digits, marks),
which has a vector of the same making. A document is the average of its words' vectors, and
a two-layer network with a calibrated temperature turns it into a probability.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.labelled import fold, labelled_texts
from tarmac.llm.shared import map_rows, text_bytes
from tarmac.sources.tables import read_table

SAMPLE_ROWS = 8000  # labelled documents that the network is fitted on
KNOWN_WORDS = 20_000
DIMENSIONS = 48
SIGNS = 6  # entries of an index vector that are not zero
COUNTED_AT_ONCE = 200_000  # different words that a task counts before it passes them on
WORDS_AT_ONCE = 200_000
HIDDEN = 24
REPEATED_WORD, REPEATED_LINE = b" again", b" line again"  # count as words of their own
RUNS = re.compile(rb"([A-Z])[A-Z]+|([a-z])[a-z]+|(0)0+|([^A-Za-z0])\4+")
CLASSES = bytes.maketrans(
    bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)),
    b"0" * 10 + b"A" * 26 + b"a" * 26 + b"a" * 128,
)


def shape(word: bytes) -> bytes:
    """'Aa' for 'Word', 'A!' for 'WORD!!', '0' for '2024'; starts with a blank, so it is never a word."""
    return b" " + RUNS.sub(lambda m: m[0][:1], word.translate(CLASSES))[:8]


class Vocabulary(dict):
    """Row number of a word: its own, its shape's, or the last row for anything else."""

    def __init__(self, units: list[bytes], remembered: int = 300_000):
        self.rows = {unit: i for i, unit in enumerate(units)}
        self.remembered = remembered
        super().__init__()

    def __missing__(self, word: bytes) -> int:
        if len(self) > self.remembered:
            self.clear()
        row = self.rows.get(word)
        if row is None:
            row = self.rows.get(shape(word), len(self.rows))
        self[word] = row
        return row


def _repeats(text: bytes, words: list[bytes]) -> tuple[int, int]:
    lines = [x for x in text.split(b"\n") if x]
    return sum(map(eq, words, words[1:])), len(lines) - len(set(lines))


def document_vector(text: bytes, vocabulary: Vocabulary, vectors: np.ndarray) -> np.ndarray:
    """Average word vector, with repeated words and lines weighed in; zero for a text without words."""
    words = text.split()
    if not words:
        return np.zeros(vectors.shape[1])
    rows = np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words))
    again, lines_again = _repeats(text, words)
    pooled = vectors[rows].sum(axis=0, dtype=float)
    pooled += again * vectors[vocabulary[REPEATED_WORD]]
    pooled += lines_again * len(words) / (text.count(b"\n") + 1) * vectors[vocabulary[REPEATED_LINE]]
    return pooled / len(words)


def frequent_units(docs: DataFrame, most: int) -> list[bytes]:
    """The most frequent words and word shapes of all documents."""

    def totals(counts: Counter[bytes]) -> Iterator[tuple]:
        shapes: Counter[bytes] = Counter()
        for word, count in counts.items():
            shapes[shape(word)] += count
        yield from counts.items()
        yield from shapes.items()

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        counts: Counter[bytes] = Counter()
        for (text,) in source:
            counts.update(text.split())
            if len(counts) > COUNTED_AT_ONCE:
                yield from totals(counts)
                counts = Counter()
        yield from totals(counts)

    counts = map_rows(docs.select(text_bytes()), "unit binary, times long", rows, 10_000)
    top = counts.groupBy("unit").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "unit").limit(most)
    found = {bytes(r.unit) for r in top.collect()} | {REPEATED_WORD, REPEATED_LINE}
    return sorted(found)


def index_vectors(units: list[bytes]) -> np.ndarray:
    """Sparse random vectors of -1, 0 and 1, the same for a unit in every run; a last row for unknown ones."""
    out = np.zeros((len(units) + 1, DIMENSIONS), np.float32)
    for row, unit in enumerate(units):
        random = np.random.default_rng(zlib.crc32(unit))
        out[row, random.choice(DIMENSIONS, SIGNS, replace=False)] = random.choice((-1.0, 1.0), SIGNS)
    return out


def neighbour_sums(units: np.ndarray, index: np.ndarray) -> np.ndarray:
    """For every row of ``index``, the sum of the index vectors next to it in a sequence of row numbers."""
    places = np.argsort(index == 0, axis=1, kind="stable")[:, :SIGNS]
    signs = np.take_along_axis(index, places, axis=1)
    sums = np.zeros(index.size)
    for at in range(0, len(units) - 1, WORDS_AT_ONCE):
        part = units[at : at + WORDS_AT_ONCE + 1]
        for unit, beside in ((part[1:], part[:-1]), (part[:-1], part[1:])):
            cells = unit[:, None] * DIMENSIONS + places[beside]
            sums += np.bincount(cells.ravel(), signs[beside].ravel(), index.size)
    return sums.reshape(index.shape)


def word_vectors(docs: DataFrame, units: list[bytes]) -> np.ndarray:
    """Each unit's index vector plus the normalised sum of those next to it in all documents.

    A task sends one row of sums per unit that it met, and these are added up
    by unit, so only one row per unit reaches the driver.
    """
    index = index_vectors(units)
    between = len(index)  # a row without a vector of its own parts the documents
    parted = np.vstack([index, np.zeros_like(index[:1])])

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        vocabulary, sums = Vocabulary(units), np.zeros(parted.shape)
        held, size = [], 0
        for (text,) in source:
            words = text.split()
            held += [np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words)), np.array([between])]
            size += len(words)
            if size > WORDS_AT_ONCE:
                sums += neighbour_sums(np.concatenate(held), parted)
                held, size = [], 0
        if held:
            sums += neighbour_sums(np.concatenate(held), parted)
        for unit in np.flatnonzero(sums[:between].any(axis=1)).tolist():
            yield unit, sums[unit].astype(np.int64).tobytes()

    def added(source: Iterator[tuple]) -> Iterator[tuple]:
        sums: dict[int, np.ndarray] = {}  # at most one entry per unit
        for unit, part in source:
            sums[unit] = sums.get(unit, 0) + np.frombuffer(part, np.int64)
        for unit, total in sums.items():
            yield unit, total.tobytes()

    schema = "unit int, sums binary"
    parts = map_rows(docs.select(text_bytes()), schema, rows)
    total = np.zeros(index.shape)
    for row in map_rows(parts.repartition("unit"), schema, added).collect():
        total[row.unit] = np.frombuffer(row.sums, np.int64)
    rows_of = {unit: i for i, unit in enumerate(units)}
    for unit, row in rows_of.items():
        if not unit.startswith(b" ") and shape(unit) in rows_of:
            total[rows_of[shape(unit)]] += total[row]
    return index + total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-6) * np.sqrt(SIGNS)


class Network:
    """Standardised input, one hidden layer, and a temperature fitted on rows kept aside."""

    def __init__(self, x: np.ndarray, y: np.ndarray, steps: int = 600, seed: int = 3):
        random = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        aside = random.random(len(y)) < 0.2
        if len(set(y[aside])) < 2 or len(set(y[~aside])) < 2:
            aside = np.zeros(len(y), bool)
        z = (x - self.mean) / self.scale
        self.weights = [
            random.standard_normal((z.shape[1], HIDDEN)) / np.sqrt(z.shape[1]),
            np.zeros(HIDDEN),
            random.standard_normal(HIDDEN) / np.sqrt(HIDDEN),
            np.array(0.0),
        ]
        self.temperature = 1.0
        self._fit(z[~aside], y[~aside], steps)
        check = aside if aside.any() else ~aside
        logits = self._logits(z[check])
        losses = {t: np.mean(np.logaddexp(0, np.where(y[check] == 1, -1, 1) * logits / t)) for t in np.geomspace(0.5, 8, 40)}
        self.temperature = min(losses, key=losses.__getitem__)

    def _logits(self, z: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh(z @ w1 + b1) @ w2 + b2

    def _fit(self, z: np.ndarray, y: np.ndarray, steps: int) -> None:
        """Adam on the mean log loss with a small weight penalty."""
        first = [np.zeros_like(w) for w in self.weights]
        second = [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            w1, b1, w2, b2 = self.weights
            hidden = np.tanh(z @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30))) - y) / len(y)
            back = np.outer(error, w2) * (1 - hidden**2)
            slopes = [z.T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, error.sum()]
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.99 * second[i] + 0.01 * slope**2
                move = first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
                self.weights[i] = self.weights[i] - 0.02 * move

    def probability(self, x: np.ndarray) -> np.ndarray:
        logits = self._logits((x - self.mean) / self.scale) / self.temperature
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, score) for every document row; ``labels`` has doc_id and label (1 for good).

    Null and empty texts are scored as a text whose words cancel out. Without
    labelled documents of both kinds every score is the share of good labels
    (0.5 if there are no labels).
    """
    sample = labelled_texts(docs, labels, sample_rows)
    share = sample.agg(F.avg("label").alias("share")).first().share
    if share is None or share in (0.0, 1.0):
        return docs.select("doc_id", F.lit(0.5 if share is None else float(share)).alias("score"))
    units = frequent_units(docs, KNOWN_WORDS)
    vectors = word_vectors(docs, units).astype(np.float32)

    def pooled(source: Iterator[tuple]) -> Iterator[tuple]:
        vocabulary = Vocabulary(units)
        for doc_id, label, text in source:
            yield doc_id, label, document_vector(text, vocabulary, vectors).tolist()

    fitted = map_rows(sample, "doc_id long, label double, vector array<double>", pooled).collect()
    fitted.sort(key=lambda r: r.doc_id)
    network = Network(np.array([r.vector for r in fitted]), np.array([r.label for r in fitted]))

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        vocabulary = Vocabulary(units)
        for doc_id, text in source:
            yield doc_id, float(network.probability(document_vector(text, vocabulary, vectors)[None, :])[0])

    return map_rows(docs.select("doc_id", text_bytes()), "doc_id long, score double", rows)


def run_score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents outside the held-out quarter."""
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = fold(F.col("doc_id"), 4) == 2
    return score_quality(read_table(spark, root, "documents"), labels.where(~held_out)).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )
