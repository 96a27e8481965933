"""Language identification by Bayesian evidence fusion.

Four kinds of evidence are multiplied as probabilities: how likely each
language writes the text (hashed letter trigrams), how often documents in that
language declare the given markup language, and a prior for the document's host,
smoothed towards the prior of its address suffix and that towards the prior of
the whole corpus. Priors and declaration rates are grouped counts over all
documents, so an unreliable declaration loses weight by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.shared import map_rows, sized, stored, text_bytes, without
from tarmac.sources.tables import read_table

SAMPLE_ROWS = 8000  # documents of each declared language that its trigram model is fitted on
COMMON_SHARE = 0.1  # of each language's trigrams, taken from the average of all languages
BUCKETS = 1 << 14
OVERLAP = 3  # trigrams share letters, so each counts as a third of a piece of evidence
LETTER = r"[A-Za-z]|[^\x00-\x7F]"  # what trigrams are made of
HOST_WEIGHT = 20.0  # documents that the parent's prior is worth in a host's or suffix's own

# Two-letter codes of ISO 639-1, each with the three-letter codes of ISO 639-2 for the same language.
ISO_CODES = """
ar ara, bg bul, bn ben, ca cat, cs ces cze, da dan, de deu ger, el ell gre, en eng, es spa, et est, eu baq eus, fa fas per,
fi fin, fr fra fre, ga gle, gl glg, he heb, hi hin, hr hrv, hu hun, hy arm hye, id ind, is ice isl, it ita, ja jpn,
ka geo kat, ko kor, lt lit, lv lav, mk mac mkd, ms may msa, nb nob, nl dut nld, nn nno, no nor, pl pol, pt por, ro ron rum,
ru rus, sk slk slo, sl slv, sq alb sqi, sr srp, sv swe, sw swa, ta tam, te tel, th tha, tr tur, uk ukr, ur urd, vi vie,
zh chi zho
"""
SHORT_CODES = {long: short for short, *longs in map(str.split, ISO_CODES.split(",")) for long in longs}


def _letter_table() -> np.ndarray:
    """Lower-cases A-Z and turns every other ASCII byte that is no letter into a blank."""
    table = np.full(256, 32, np.uint32)
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


def trigrams(text: bytes, letters: np.ndarray) -> np.ndarray:
    """How often each hashed trigram of letters occurs in the text."""
    codes = letters[np.frombuffer(text, np.uint8)]
    if not (codes != 32).any():
        return np.zeros(BUCKETS)
    codes = np.concatenate(([32], codes[(codes != 32) | np.append(True, codes[:-1] != 32)], [32])).astype(np.uint32)
    mixed = (codes[:-2] << np.uint32(16)) | (codes[1:-1] << np.uint32(8)) | codes[2:]
    blank = mixed == 0x202020
    hashed = (mixed * np.uint32(2654435761)) >> np.uint32(18)
    return np.bincount(hashed[~blank], minlength=BUCKETS).astype(float)


def primary_language(declared: Column) -> Column:
    """'de' for 'de-AT', 'DE_at' or 'deu'; null for a value that doesn't start with a language code."""
    code = F.regexp_extract(F.lower(F.trim(declared)), r"^([a-z]{2,3})([-_].*)?$", 1)
    short = F.create_map(*[F.lit(c) for pair in SHORT_CODES.items() for c in pair])
    return F.when(code != "", F.coalesce(F.try_element_at(short, code), code))


def host_of(address: Column) -> Column:
    """Host of a web address, or the value itself if it is a bare name."""
    bare = F.regexp_replace(F.lower(F.trim(address)), r"^[a-z][a-z0-9+.-]*://", "")
    return F.coalesce(F.regexp_extract(bare, r"^(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    """The part after the host's last dot; empty without a dot."""
    return F.regexp_extract(host, r"\.([^.]+)\.?$", 1)


def fit_trigrams(
    docs: DataFrame, declared: Column, sample_rows: int = SAMPLE_ROWS
) -> tuple[dict[str, int], np.ndarray]:
    """Declared languages with their documents, and log probabilities of trigrams (rows) in each (columns).

    Every language is fitted on about ``sample_rows`` of its own documents, or on all if it has fewer.
    """
    known = docs.select("doc_id", declared.alias("declared"), text_bytes()).where(F.col("declared").isNotNull())
    counts = {r.declared: r["count"] for r in known.groupBy("declared").count().orderBy("declared").collect()}
    if not counts:
        return {}, np.empty((BUCKETS, 0))
    languages = list(counts)
    whole = 1 << 30
    limits = F.create_map(*[F.lit(x) for c, n in counts.items() for x in (c, int(whole * min(1.0, sample_rows / n)))])
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col("doc_id")), F.lit(whole))
    sample = known.where(draw < F.element_at(limits, F.col("declared"))).select("declared", "text").repartition(8)

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        letters, sums = _letter_table(), {}
        for language, text in source:
            sums[language] = sums.get(language, 0) + trigrams(text, letters)
        for language, total in sums.items():
            yield language, total.astype(np.float32).tobytes()

    table = np.zeros((BUCKETS, len(languages)))
    for r in map_rows(sample, "language string, counts binary", rows, 50).collect():
        table[:, languages.index(r.language)] += np.frombuffer(r.counts, np.float32)
    # All languages give the same share to what others write, so that a small sample makes none more tolerant.
    common = ((table + 0.5) / (table + 0.5).sum(axis=0)).mean(axis=1, keepdims=True)
    own = table / np.maximum(table.sum(axis=0), 1.0)
    return counts, np.log((1 - COMMON_SHARE) * own + COMMON_SHARE * common)


def text_evidence(text: Column, table: np.ndarray) -> Column:
    """Log likelihood of the text in each language; null for a text without letters."""

    @F.pandas_udf("array<double>")
    def score(texts: pd.Series) -> pd.Series:
        letters = _letter_table()

        def one(value: bytes) -> np.ndarray | None:
            counts = trigrams(value, letters)
            used = np.flatnonzero(counts)
            return counts[used] @ table[used] / OVERLAP if len(used) else None

        return texts.map(one)

    return score(text)


def _counts_by(scored: DataFrame, languages: list[str], *keys: str) -> DataFrame:
    """For each key the number of documents whose text points to each language."""
    counted = [F.count(F.when(F.col("best") == i, 1)).cast("double") for i in range(len(languages))]
    return scored.groupBy(*keys).agg(F.array(*counted).alias("counts"))


def _smoothed(counts: Column, parent: Column) -> Column:
    """Shares of the counts, as if ``HOST_WEIGHT`` further documents followed the parent's shares."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b) + HOST_WEIGHT
    return F.zip_with(counts, parent, lambda c, p: (c + HOST_WEIGHT * p) / total)


def identify_languages(
    docs: DataFrame,
    declared: str | None = "lang",
    address: str | None = "source",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """(doc_id, text_key, language, probability, text_language, accepted) for every document row.

    ``declared`` names the column with the declared markup language and
    ``address`` the one with a web address or host name; without ``address``
    only the corpus prior is used. The languages are those that the
    declarations name; if they name none, every language stays null. Every text
    with letters is accepted, however unsure its language: two declared codes
    may stand for one language, and a text's own may never be declared. A text
    without letters (null and empty ones too) shows no language: its language
    is null and it is not accepted.
    ``text_key`` tells rows apart that repeat a doc_id.
    """
    said = primary_language(F.col(declared)) if declared else F.lit(None).cast("string")
    host = host_of(F.col(address)) if address else F.lit("")
    declarations, table = fit_trigrams(docs, said, sample_rows)
    languages = list(declarations)
    columns = ["doc_id", "text_key", "language", "probability", "text_language", "accepted"]
    if not languages:
        nothing = F.lit(None)
        return docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_key"),
            nothing.cast("string").alias("language"),
            nothing.cast("double").alias("probability"),
            nothing.cast("string").alias("text_language"),
            F.coalesce(F.col("text").rlike(LETTER), F.lit(False)).alias("accepted"),
        )
    count = len(languages)
    # A code that is rarely declared, by mistake perhaps, doesn't take texts that read the same in a common language.
    frequency = F.array(*[F.lit(float(np.log(n / sum(declarations.values())))) for n in declarations.values()])
    weighed = F.zip_with("evidence", frequency, lambda a, b: a + b)
    scored = stored(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_key"),
            said.alias("said"),
            host.alias("host"),
            text_evidence(text_bytes(), table).alias("evidence"),
        )
        .withColumn("weighed", weighed)
        .withColumn("best", F.array_position("weighed", F.array_max("weighed")) - 1)
        .drop("weighed")
    )
    names = F.array(*map(F.lit, languages))

    # P(declared value | language), a row for each declared value.
    per_language = [F.count(F.when((F.col("best") == i) & F.col("said").isNotNull(), 1)) for i in range(count)]
    totals = scored.agg(F.array(*[c.cast("double") for c in per_language]).alias("n")).first().n
    everyone = _counts_by(scored, languages).first().counts
    rates = _counts_by(scored.where(F.col("said").isNotNull()), languages, "said").select(
        "said", F.array(*[(F.col("counts")[i] + 0.1) / (totals[i] + 1.0) for i in range(count)]).alias("declared_rate")
    )
    # Priors: corpus, then address suffix, then host.
    corpus = F.array(*[F.lit((n + 1.0) / (sum(everyone) + count)) for n in everyone])
    hosts = _counts_by(scored, languages, "host").withColumn("suffix", suffix_of(F.col("host")))
    suffixes = hosts.groupBy("suffix").agg(
        F.array(*[F.sum(F.col("counts")[i]) for i in range(count)]).alias("suffix_counts")
    )
    priors = hosts.join(suffixes, "suffix").select(
        "host", _smoothed(F.col("counts"), _smoothed(F.col("suffix_counts"), corpus)).alias("prior")
    )

    even = F.array(*[F.lit(1.0)] * count)
    fused = F.zip_with(
        "evidence",
        F.zip_with("prior", F.coalesce("declared_rate", even), lambda a, b: F.log(a) + F.log(b)),
        lambda a, b: a + b,
    )

    def name_at(place: Column) -> Column:
        return F.when(F.col("evidence").isNotNull(), F.element_at(names, place.cast("int")))

    weights = F.transform("fused", lambda x: F.exp(x - F.array_max("fused")))
    return (
        scored.join(rates, "said", "left")
        .join(priors, "host")
        .withColumn("fused", fused)
        .withColumn("probability", 1.0 / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))
        .withColumn("language", name_at(F.array_position("fused", F.array_max("fused"))))
        .withColumn("text_language", name_at(F.col("best") + 1))
        .withColumn("accepted", F.col("evidence").isNotNull())
        .select(*columns)
    )


def keep_identified(docs: DataFrame, **options: object) -> DataFrame:
    """The documents that ``identify_languages`` accepts, with all their columns."""
    decided = identify_languages(docs, **options)
    return without(docs, sized(decided.where(~F.col("accepted")).select("doc_id", "text_key").distinct()))


def run_identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, from its text, declared language and source."""
    return identify_languages(read_table(spark, root, "documents")).drop("text_key")
