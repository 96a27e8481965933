"""Spelling variants against a comparison of all pairs of words. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tarmac.llm import spelling


def edits_apart(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_variants(texts, least_letters=5, least_count=3):
    counts = Counter()
    for text in texts:
        counts.update(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    words = {w: n for w, n in counts.items() if n >= least_count and len(w) >= least_letters}
    forms, rows = {}, []
    for word, n in words.items():
        near = [w for w in words if abs(len(w) - len(word)) < 2 and edits_apart(w, word) == 1]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 2 * n else None
        rows.append((word, n, len(near)))
    out = []
    for word, n, n_near in rows:
        root = word
        while forms[root]:
            root = forms[root]
        out.append((word, forms[word], root, n, n_near, words.get(forms[word])))
    return sorted(out)


def misspelt(rng, word):
    at, kind = rng.randrange(len(word)), rng.randrange(3)
    letter = rng.choice("abcdefgéßÀ")
    return word[:at] + (letter if kind else "") + word[at + (kind != 1) :]


@pytest.mark.parametrize(("cell", "leaf"), [(65_536, 32), (40, 4), (3, 1)])
def test_variants_match_all_pairs(spark, monkeypatch, cell, leaf):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf)
    rng = random.Random(cell)
    base = ["".join(rng.choices("abcdeilnoprst", k=rng.randint(5, 9))) for _ in range(60)]
    words = []
    for word in base:
        words += [word] * rng.randint(3, 60)
        for _ in range(4):
            words += [misspelt(rng, word)] * rng.randint(1, 20)
            words += [misspelt(rng, misspelt(rng, word))] * rng.randint(1, 9)
    words += ["aabbaabb", "bbaabbaa", "abababab", "babababa", "abababaa"] * 5
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 40]).title() + "." for i in range(0, len(words), 40)] + [None, "", "12 _ Ж", "x" * 3000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(4)
    found = spelling.spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(tuple(r) for r in found.collect()) == plain_variants(texts)


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    found = [tuple(r) for r in spelling.spelling_variants(odd_docs, 13, 2).collect()]
    assert sorted(found) == plain_variants([r.text for r in odd_docs.collect()], 13, 2)
    assert spelling.spelling_variants(no_docs).count() == 0


def test_one_letter_more_or_another():
    def rows(*words):
        return np.array([list(w.encode("latin-1")) for w in words], np.uint8)

    assert spelling.differ_by_one(rows("abc", "abc", "abc"), rows("abd", "acb", "abc")).tolist() == [True, False, False]
    longer = rows("xabc", "axbc", "abcx", "abbc", "acbb", "bacx")
    assert spelling.differ_by_one(rows(*["abc"] * 6), longer).tolist() == [True, True, True, True, False, False]
