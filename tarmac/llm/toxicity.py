"""Toxicity scores from gradient-boosted trees over dense text features.

The lexicon behind the features is mined from labelled documents: word
beginnings that occur in far more toxic than clean ones, whatever the language.
Further features tell how close lexicon words stand to an address in the second
person, and how much of the text is capitals, marks or words disguised with
digits and signs. Tree scores are calibrated by isotonic regression on labelled
documents that the trees did not see.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.labelled import fold, labelled_texts
from tarmac.llm.shared import map_rows, stored, text_bytes
from tarmac.sources.tables import read_table

SAMPLE_ROWS = 8000  # labelled documents that lexicon, trees and calibration are fitted on
LEXICON_TERMS = 5000
MIN_WEIGHT = 2.5  # natural log of how much likelier a term is in toxic documents
STEM_LENGTHS = range(4, 11)  # bytes; inflected words share their beginning
FOLDS = 3  # for terms that are mined from other documents than the trees learn from
LEAST_HELD = 50  # labels of either kind that calibration needs to itself
# Common insults that count even where the sample has too few labels to show them.
INSULTS = (
    "bastard bitch clown creep cretin disgusting dumb fool freak garbage idiot imbecile jerk loser lunatic moron pathetic"
    " pervert pig retard scum shit slut stupid trash ugly vermin whore worthless"
).split()
INSULT_WEIGHT = 4.0
WORD = re.compile(rb"[a-z\x80-\xff]+")
DISGUISED = re.compile(rb"[a-z]+[0-9@$*!][0-9a-z@$*!]*[a-z]")
PLAIN = bytes.maketrans(b"013457@$!", b"oieastasi")
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    w.encode()
    for w in "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre tú ti usted tus".split()
)
NEAR_WORDS = 5
FEATURES = (
    "hits per 100 words",
    "weight per 100 words",
    "largest weight",
    "hits near a second person",
    "second person per 100 words",
    "share of capitals",
    "marks per character",
    "disguised words per 100 words",
    "log words",
)


class TermWeights(dict):
    """Lexicon weight of a word through its beginnings; remembers words it has seen."""

    def __init__(self, terms: dict[bytes, float], remembered: int = 300_000):
        super().__init__()
        self.terms, self.remembered = terms, remembered

    def __missing__(self, word: bytes) -> float:
        if len(self) > self.remembered:
            self.clear()
        stems = (word[:n] for n in STEM_LENGTHS if len(word) >= n)
        weight = max(self.terms.get(stem, 0.0) for stem in (word, *stems))
        self[word] = weight
        return weight


def words_of(text: bytes) -> tuple[list[bytes], int]:
    """Lower-case words with disguises undone, and how many were disguised."""
    lowered = text.lower()
    undone, disguised = DISGUISED.subn(lambda m: m[0].translate(PLAIN, b"*"), lowered)
    return WORD.findall(undone), disguised


def features(text: bytes, weights: TermWeights) -> list[float]:
    """One value for each of ``FEATURES``; all zero for an empty text."""
    words, disguised = words_of(text)
    if not words:
        return [0.0] * len(FEATURES)
    count = len(words)
    weight = np.fromiter(map(weights.__getitem__, words), float, count)
    hits = np.flatnonzero(weight)
    persons = np.array([i for i, w in enumerate(words) if w in SECOND_PERSON], int)
    near = 0
    if len(hits) and len(persons):
        first = np.searchsorted(persons, hits - NEAR_WORDS)
        end = np.searchsorted(persons, hits + NEAR_WORDS, side="right")
        near = np.count_nonzero(end > first)
    codes = np.frombuffer(text, np.uint8)
    upper = np.count_nonzero((codes >= 65) & (codes <= 90))
    lower = np.count_nonzero((codes >= 97) & (codes <= 122))
    letters = upper + lower + np.count_nonzero(codes >= 128)
    blanks = np.count_nonzero(codes <= 32)
    return [
        100.0 * len(hits) / count,
        100.0 * float(weight.sum()) / count,
        float(weight.max()),
        float(near),
        100.0 * len(persons) / count,
        upper / max(1, upper + lower),
        (len(codes) - letters - blanks) / len(codes),
        100.0 * disguised / count,
        log(1 + count),
    ]


def mine_lexicon(sample: DataFrame, most: int = LEXICON_TERMS) -> dict[bytes, float]:
    """Word beginnings that mark toxic documents, with the log ratio of their document rates."""
    totals = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1.0, 0), totals.get(0.0, 0)

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        seen: dict[float, Counter] = {0.0: Counter(), 1.0: Counter()}
        for label, text in source:
            words = set(words_of(text)[0])
            seen[label].update({w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n})
        for term in seen[0.0].keys() | seen[1.0].keys():
            yield term, seen[1.0][term], seen[0.0][term]

    counts = map_rows(sample.select("label", "text"), "term binary, toxic long, clean long", rows, 10_000)
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (clean + 1.0))
    terms = (
        counts.groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= max(3, toxic // 100))
        .withColumn("weight", weight)
        .where(F.col("weight") >= MIN_WEIGHT)
        .orderBy(F.desc("toxic"), "term")
        .limit(most)
    )
    mined = {bytes(r.term): r.weight for r in terms.collect()}
    return {insult.encode(): INSULT_WEIGHT for insult in INSULTS} | mined


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, score) for every document row; ``labels`` has doc_id and label (1 for toxic).

    Null and empty texts are scored like texts without any feature. Without
    labelled documents of both kinds nothing can be learned, and every score is
    the share of toxic labels (0 if there are none).
    """
    sample = labelled_texts(docs, labels, sample_rows)
    share = sample.agg(F.avg("label").alias("share")).first().share or 0.0
    if share in (0.0, 1.0):
        return docs.select("doc_id", F.lit(float(share)).alias("score"))
    lexicon = mine_lexicon(sample)
    # Terms seem more telling in the documents they were mined from than in others. Each
    # document that the trees learn from is therefore described by the other folds' terms.
    own_fold = fold(F.col("doc_id") + F.lit(2), FOLDS)
    lexicons = [mine_lexicon(sample.where(own_fold != k)) for k in range(FOLDS)]

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        weights = TermWeights(lexicon)
        for doc_id, text in source:
            yield doc_id, features(text, weights)

    def label_rows(source: Iterator[tuple]) -> Iterator[tuple]:
        weights = [TermWeights(terms) for terms in lexicons]
        for doc_id, label, text, part in source:
            yield doc_id, label, features(text, weights[part])

    folded = sample.withColumn("part", own_fold.cast("int"))
    known = stored(map_rows(folded, "doc_id long, label double, features array<double>", label_rows).coalesce(2)).withColumn(
        "features", array_to_vector("features")
    )
    part = fold(F.col("doc_id") + F.lit(1), 4)
    trees = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.4, seed=1, minInstancesPerNode=3).fit(known.where(part != 0))
    raw = vector_to_array("probability")[1].alias("raw")
    kinds = known.where(part == 0).groupBy("label").count().collect()
    enough = len(kinds) == 2 and min(r["count"] for r in kinds) >= LEAST_HELD
    held = trees.transform(known.where(part == 0) if enough else known).select("label", raw)
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label").fit(held)
    every = map_rows(docs.select("doc_id", text_bytes()), "doc_id long, features array<double>", rows)
    scored = trees.transform(every.withColumn("features", array_to_vector("features"))).select("doc_id", raw)
    # A trace of the trees' own score keeps their order within a step of the calibration.
    return calibration.transform(scored).select("doc_id", (0.999 * F.col("prediction") + 0.001 * F.col("raw")).alias("score"))


def run_score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside the held-out fifth."""
    labels = read_table(spark, root, "labels").select("doc_id", F.col("toxic").alias("label"))
    held_out = fold(F.col("doc_id"), 5) == 0
    return score_toxicity(read_table(spark, root, "documents"), labels.where(~held_out)).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
