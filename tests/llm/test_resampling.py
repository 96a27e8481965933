"""Weighted draws towards a target, against a plain version. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarmac.llm import resampling


def test_checksums_of_all_lengths():
    rng = random.Random(3)
    features = [rng.randbytes(n) for n in [0, 1, 1, 5, 5, 5, 63, 64, 65, 127, 128, 129, 1000, 5, 100_003]]
    assert resampling.crc32_of(features).tolist() == [zlib.crc32(f) for f in features]
    assert resampling.crc32_of([]).tolist() == []


def features_of(text, most_words):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    return [" ".join(words[i : i + n]) for n in range(1, most_words + 1) for i in range(len(words) - n + 1)], len(words)


def plain_draw(docs, target, percent, most_words, buckets, least_words, seed):
    """Every document's (doc_id, features, weight, score, rank) by the definition."""

    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    s = Counter(bucket(f) for _, text in docs for f in features_of(text, most_words)[0])
    t = Counter(bucket(f) for text in target for f in features_of(text, most_words)[0])
    s_all, t_all = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s_all + buckets) / ((s[b] + 1) * (t_all + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, text in docs:
        features, words = features_of(text, most_words)
        weight = sum(gain[bucket(f)] for f in features)
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words))
    able = sorted((r for r in rows if r[4] >= least_words), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(able[: percent * len(able) // 100])}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


@pytest.mark.parametrize("most_words", [1, 2])
def test_draw_matches_the_definition(spark, prose, most_words):
    texts = [prose(i, 5 + i % 60).title() + ("" if i % 7 else " Ünder_score-É9 漢字 x") for i in range(300)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(400, None), (401, ""), (402, " .,! "), (403, "ü" * 5000)]
    target = [prose(i, 40) for i in range(20)] + [None]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(5)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resample(table, goal, 10, most_words, 500, 20, 7)
    assert sorted(tuple(r) for r in found.collect()) == plain_draw(docs, target, 10, most_words, 500, 20, 7)


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    found = resampling.resample(odd_docs, no_docs, percent=100, least_words=2).collect()
    assert len(found) == odd_docs.count()
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 7))
    assert resampling.resample(no_docs, odd_docs).count() == 0


def test_query_over_tables(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    found = resampling.run_resample_towards_benchmark(spark, root)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(tuple(r) for r in found.collect()) == plain_draw(docs, target, 10, 1, 10_000, 20, 2024)
