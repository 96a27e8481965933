"""Groups spelling variants of words that differ by one letter.

A word is a point whose coordinates count its letters. One inserted or deleted
letter moves the point by one, one replaced letter by two, so near words lie in
neighbouring boxes of a k-d tree over these points. Words of one length form a
tree, which is searched for words of the same length and for those one letter
shorter; whether the letters also stand in the right order is then checked.

Counts are written in unary, one bit for "at least one" and one for "at least
two" of a letter. The distance of two points, or of a point and a box, is then
a number of differing bits. The upper levels of each length's tree are fitted on
a bounded sample of words and deal the vocabulary out to Spark's tasks; each
task grows the rest of the tree over all words of its cell.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shared import bounded_sample, map_rows, stored, text_bytes

LEAST_LETTERS = 5
LEAST_COUNT = 3
RATIO = 2  # how much more frequent a word's form must be
SAMPLE_WORDS = 200_000
CELL_WORDS = 65_536
LEAF_WORDS = 32
BATCH_PAIRS = 1 << 21
HELD_WORDS = 400_000  # distinct words that a task counts before it passes them on

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def word_counts(docs: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """(word, n) over all texts; only A-Z is lower-cased. Tasks add up their own words before the shuffle."""

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        counts: Counter[str] = Counter()
        for (text,) in source:
            counts.update(RUN.findall(text.lower().decode(errors="replace")))
            if len(counts) >= HELD_WORDS:
                yield from ((w, n) for w, n in counts.items() if len(w) >= least_letters)
                counts.clear()
        yield from ((w, n) for w, n in counts.items() if len(w) >= least_letters)

    parts = map_rows(docs.select(text_bytes()), "word string, n long", rows, 10_000)
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def letter_bits(words: np.ndarray) -> np.ndarray:
    """Letter counts of equally long words (one row of Latin-1 codes each) in unary.

    Two bits for each of a-z; the other letters share twelve single bits. Capped
    and shared counts only make distances smaller, so no near word is missed.
    """
    bits = np.zeros(len(words), np.uint64)
    for letter in range(26):
        n = (words == 97 + letter).sum(axis=1)
        bits |= ((n > 0) | ((n > 1).astype(np.uint64) << np.uint64(1))).astype(np.uint64) << np.uint64(2 * letter)
    for group in range(12):
        bits |= ((words >= 192) & (words % 12 == group)).any(axis=1).astype(np.uint64) << np.uint64(52 + group)
    return bits


class LetterTree:
    """k-d tree over letter counts. Each node has a box: the bits that all its points have and those that any has."""

    def __init__(self, points: np.ndarray, leaf_size: int, whole_space: bool = False):
        """With ``whole_space`` the boxes cover all possible points, not just the given ones."""
        self.nodes: list[tuple[np.uint64, np.uint64, int, int]] = []  # all, any, first child or -1, leaf
        self.leaves: list[np.ndarray] = []
        todo = [(np.arange(len(points)), np.uint64(0), ~np.uint64(0))]
        self.nodes.append((*todo[0][1:], -1, -1))
        for at, (members, every, some) in enumerate(todo):
            own = points[members]
            if len(own) and not whole_space:
                every, some = np.bitwise_and.reduce(own), np.bitwise_or.reduce(own)
            bit = self._middle_bit(own) if len(own) > leaf_size else -1
            if bit < 0:
                self.nodes[at] = (every, some, -1, len(self.leaves))
                self.leaves.append(members)
                continue
            plane = np.uint64(1) << np.uint64(bit)
            self.nodes[at] = (every, some, len(todo), -1)
            has = own & plane != 0
            todo += [(members[~has], every, some & ~plane), (members[has], every | plane, some)]
            self.nodes += [self.nodes[at]] * 2

    @staticmethod
    def _middle_bit(points: np.ndarray) -> int:
        """The bit that halves the points best, -1 if all points are equal."""
        set_ = np.unpackbits(points.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        smaller = np.minimum(set_, len(points) - set_)
        return int(smaller.argmax()) if smaller.max() else -1

    def reach(self, queries: np.ndarray, lost: int, gained: int) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, positions of queries) for all leaves whose box may hold a point near a query.

        A near point lacks at most ``lost`` of the query's bits and has at most ``gained`` others.
        """
        todo = [(0, np.arange(len(queries)))]
        while todo:
            at, asked = todo.pop()
            every, some, child, leaf = self.nodes[at]
            own = queries[asked]
            asked = asked[(np.bitwise_count(own & ~some) <= lost) & (np.bitwise_count(every & ~own) <= gained)]
            if len(asked) and leaf >= 0:
                yield leaf, asked
            elif len(asked):
                todo += [(child, asked), (child + 1, asked)]


def differ_by_one(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``b`` is that of ``a`` with one letter replaced, or with one more if ``b`` is wider."""
    length = a.shape[1]
    if b.shape[1] == length:
        return (a != b).sum(axis=1) == 1
    ahead, behind = a != b[:, :-1], (a != b[:, 1:])[:, ::-1]
    same_start = np.where(ahead.any(axis=1), ahead.argmax(axis=1), length)
    same_end = np.where(behind.any(axis=1), behind.argmax(axis=1), length)
    return same_start + same_end >= length


def near_pairs(
    tree: LetterTree, points: np.ndarray, words: np.ndarray, asked: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (in ``asked``, in ``words``) of all near words; ``asked`` is as long as ``words`` or one letter shorter."""
    lost = 1 if asked.shape[1] == words.shape[1] else 0
    queries = letter_bits(asked)
    for leaf, own in tree.reach(queries, lost, 1):
        members = tree.leaves[leaf]
        step = max(1, BATCH_PAIRS // len(members))
        for start in range(0, len(own), step):
            some = own[start : start + step]
            q, p = queries[some, None], points[members]
            i, j = np.nonzero((np.bitwise_count(q & ~p) <= lost) & (np.bitwise_count(p & ~q) <= 1))
            i, j = some[i], members[j]
            right = differ_by_one(asked[i], words[j])
            yield i[right], j[right]


def matrix(words: bytes, length: int) -> np.ndarray:
    return np.frombuffer(words, np.uint8).reshape(-1, length)


class Near:
    """Number of near words and the best of them, for each word of a list."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        self.words, self.counts = words, counts
        self.n_near = np.zeros(len(words), np.int64)
        self.best_n = np.zeros(len(words), np.int64)
        self.best = np.zeros(len(words), object)

    def add(self, own: np.ndarray, other: np.ndarray, words: np.ndarray, counts: np.ndarray) -> None:
        """Pairs of positions in this list and in another one."""
        if not len(own):
            return
        self.n_near += np.bincount(own, minlength=len(self.words))
        texts = np.ascontiguousarray(words[other]).view(f"S{words.shape[1]}").ravel()
        order = np.lexsort((texts, -counts[other], own))
        firsts = order[np.flatnonzero(np.diff(own[order], prepend=-1))]
        for at, n, text in zip(own[firsts].tolist(), counts[other[firsts]].tolist(), texts[firsts].tolist(), strict=True):
            if n > self.best_n[at] or (n == self.best_n[at] and text < self.best[at]):
                self.best_n[at], self.best[at] = n, text

    def rows(self) -> Iterator[tuple[str, int, str, int]]:
        for at in np.flatnonzero(self.n_near):
            word = self.words[at].tobytes().decode("latin-1")
            yield word, int(self.n_near[at]), self.best[at].decode("latin-1"), int(self.best_n[at])


def search_cell(length: int, points: list[tuple], asked: Iterator[tuple]) -> Iterator[tuple[str, int, str, int]]:
    """Near words between a cell's words and all that are asked for; both as (length, words, counts)."""
    words = matrix(b"".join(w for _, w, _ in points), length)
    counts = np.frombuffer(b"".join(n for _, _, n in points), np.int64)
    bits = letter_bits(words)
    tree = LetterTree(bits, LEAF_WORDS)
    own = Near(words, counts)

    def search(held: list[tuple[bytes, bytes]], width: int) -> Iterator[tuple[str, int, str, int]]:
        queries = matrix(b"".join(w for w, _ in held), width)
        query_counts = np.frombuffer(b"".join(n for _, n in held), np.int64)
        near = Near(queries, query_counts)
        for i, j in near_pairs(tree, bits, words, queries):
            near.add(i, j, words, counts)
            if width < length:  # words of one length ask for each other, shorter ones ask for both sides
                own.add(j, i, queries, query_counts)
        yield from near.rows()

    for width, same in groupby(asked, key=lambda r: r[0]):
        held, size = [], 0
        for _, some, n in same:
            held.append((some, n))
            size += len(n) // 8
            if size >= CELL_WORDS:
                yield from search(held, width)
                held, size = [], 0
        if held:
            yield from search(held, width)
    yield from own.rows()


def cells_of(words: DataFrame) -> dict[int, LetterTree]:
    """Upper levels of each length's tree, with about ``CELL_WORDS`` words of the vocabulary in a leaf."""
    sample = bounded_sample(words, "word", SAMPLE_WORDS)
    sizes = {r.length: r.n for r in words.groupBy(F.length("word").alias("length")).agg(F.count(F.lit(1)).alias("n")).collect()}
    by_length = defaultdict(list)
    for r in sample.select("word").collect():
        by_length[len(r.word)].append(r.word.encode("latin-1"))
    return {
        length: LetterTree(letter_bits(matrix(b"".join(own), length)), max(1, CELL_WORDS * len(own) // sizes[length]), True)
        for length, own in by_length.items()
    }


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form_n, form) for each word with near words; the form is the most frequent near one."""
    cells = cells_of(words)
    whole = LetterTree(np.zeros(0, np.uint64), 1, True)  # for lengths that the sample has not met

    def deal(source: Iterator[tuple]) -> Iterator[tuple]:
        held: dict[int, list[tuple]] = defaultdict(list)

        def packed() -> Iterator[tuple]:
            for length, some in held.items():
                letters = matrix(b"".join(w for w, _ in some), length)
                counts = np.array([n for _, n in some], np.int64)
                bits = letter_bits(letters)
                for target, lost, gained, asks in ((length, 0, 0, 0), (length, 1, 1, 1), (length + 1, 0, 1, 1)):
                    for leaf, own in cells.get(target, whole).reach(bits, lost, gained):
                        yield target, leaf, asks, length, letters[own].tobytes(), counts[own].tobytes()
            held.clear()

        for number, (word, n) in enumerate(source, 1):
            held[len(word)].append((word.encode("latin-1"), n))
            if number % CELL_WORDS == 0:
                yield from packed()
        yield from packed()

    schema = "length int, leaf int, asks int, width int, words binary, counts binary"
    dealt = stored(map_rows(words.select("word", "n"), schema, deal, 64))
    # Words that a tree can't part evenly are split into shares, and each share is searched by itself.
    filled = dealt.where("asks = 0").groupBy("length", "leaf").agg(
        F.ceil(F.sum(F.octet_length("counts")) / F.lit(8 * CELL_WORDS)).cast("int").alias("shares")
    )
    shared = dealt.join(filled, ["length", "leaf"])
    share = F.when(F.col("asks") == 0, F.array(F.pmod(F.xxhash64("words"), F.col("shares")).cast("int")))
    spread = shared.withColumn("share", F.explode(share.otherwise(F.sequence(F.lit(0), F.col("shares") - 1))))
    cell = ["length", "leaf", "share"]
    parts = max(1, min(2 * filled.count(), 100_000))
    together = spread.repartition(parts, *cell).sortWithinPartitions(*cell, "asks", "width")

    def search(source: Iterator[tuple]) -> Iterator[tuple]:
        for (length, _, _), rows in groupby(source, key=lambda r: r[:3]):
            points, asked = [], iter(())
            for asks, some in groupby(rows, key=lambda r: r[3]):
                if asks:
                    asked = (r[4:] for r in some)
                    break
                points = [r[4:] for r in some]
            if points:
                yield from search_cell(length, points, asked)

    found = map_rows(
        together.select(*cell, "asks", "width", "words", "counts"), "word string, n_near long, form string, form_n long", search, 10_000
    )
    best = F.min(F.struct((-F.col("form_n")).alias("less"), F.col("form"))).alias("best")
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return near.select("word", "n_near", (-F.col("best.less")).alias("form_n"), F.col("best.form").alias("form"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) after following each word's form to the last one.

    A form is always more frequent than its word, so there are no circles, and
    each round doubles the steps taken.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = moved.select("word", "root")
        if moved.where(F.col("next").isNotNull()).isEmpty():
            return roots


def spelling_variants(
    docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: float = RATIO
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the texts that is long and frequent enough.

    Words are runs of Latin letters. ``form`` is the most frequent word that
    differs by one inserted, deleted or replaced letter (ties: the first in
    code-point order), if it occurs at least ``ratio`` times as often as the
    word, which must be more than once; else null. ``root`` follows forms to the
    last one. Null, empty and wordless texts add nothing, and repeated rows
    count each time.
    """
    words = stored(word_counts(docs, least_letters, least_count))
    near = words.join(near_words(words), "word", "left")
    better = F.col("form_n") >= F.lit(ratio) * F.col("n")
    placed = stored(
        near.select(
            "word",
            F.when(better, F.col("form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(better, F.col("form_n")).alias("form_n"),
        )
    )
    roots = last_forms(placed.where(F.col("form").isNotNull()))
    return placed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
