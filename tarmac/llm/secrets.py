"""Secret scanning with linked credential parts.

Some finds are reported by themselves: password-like assignments, cloud access
ids and long hexadecimal keys. Other text only counts as part of a credential
when its counterparts are near: a login name, a random-looking string or an
address alone is harmless, together they open a door. Parts are joined on
overlapping intervals within one scope (a paragraph), and a weak part is
reported only if the interval around it also holds the parts that complete it.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.shared import map_rows, text_bytes
from tarmac.sources.tables import read_table

REACH = 300  # characters between parts of one credential
PLACEHOLDER = "[secret]"
SPANS = "array<struct<kind:string,start:int,end:int>>"

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
STRONG_KINDS = ("assign", "access", "hex")

# Weak parts: a named login, a long random-looking string, an address of a service.
LOGIN = re.compile(
    r"""\b(?:user(?:name)?|login|client_?id|account)["']?\x20{0,3}[:=]\x20{0,3}["']?([\w.@-]{3,})""",
    re.ASCII | re.IGNORECASE,
)
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
ADDRESS = re.compile(
    r"""\b(?:[a-z][a-z0-9+]{1,15}://[^\s"'<>]+|(?:host|endpoint|server)["']?\x20{0,3}[:=]\x20{0,3}["']?[\w.:-]{3,})""",
    re.ASCII | re.IGNORECASE,
)
QUERY = re.compile("[?#]")  # ends the path of an address
WEAK_KINDS = ("login", "random", "address")
ORDER = {kind: i for i, kind in enumerate(STRONG_KINDS + WEAK_KINDS)}


class Part(NamedTuple):
    """A piece of text that can belong to a credential; ``role`` is identifier, secret or endpoint."""

    start: int
    end: int
    kind: str
    role: str


def strong_parts(text: str) -> list[Part]:
    """Finds that are secrets by themselves."""
    found = [Part(m.start(), m.end(), "assign", "secret") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [Part(m.start(), m.end(), "access", "identifier") for m in ACCESS.finditer(text)]
    return found + [Part(m.start(), m.end(), "hex", "secret") for m in HEX.finditer(text)]


def _random_looking(value: str) -> bool:
    return any(c.isdigit() for c in value) and value != value.lower() and value != value.upper()


def weak_parts(text: str) -> list[Part]:
    """Finds that only count in company. The path of an address is no secret, however random it looks."""
    found = [Part(*m.span(), "login", "identifier") for m in LOGIN.finditer(text)]
    addresses = [Part(*m.span(), "address", "endpoint") for m in ADDRESS.finditer(text)]
    starts = [a.start for a in addresses]
    for m in RANDOM.finditer(text):
        at = bisect_right(starts, m.start()) - 1
        in_path = at >= 0 and m.start() < addresses[at].end and not QUERY.search(text, starts[at], m.start())
        if not in_path and _random_looking(m[0]):
            found.append(Part(*m.span(), "random", "secret"))
    return found + addresses


def _near(others: tuple[list[int], list[int]], part: Part, scope: tuple[int, int], reach: int) -> bool:
    """Whether one of the others (sorted starts, sorted ends) lies beside ``part`` within its reach and scope.

    A part that overlaps this one says nothing new and completes nothing.
    """
    starts, ends = others
    low, high = max(scope[0], part.start - reach), min(scope[1], part.end + reach)
    before, after = bisect_right(ends, part.start), bisect_left(starts, part.end)
    return (before > 0 and ends[before - 1] > low) or (after < len(starts) and starts[after] < high)


def linked_parts(text: str, strong: list[Part], reach: int = REACH) -> list[Part]:
    """Weak parts whose counterparts lie in the same paragraph within ``reach`` characters.

    A secret needs an identifier or an endpoint; an identifier or an endpoint
    needs a secret. Parts that overlap a strong find are left to that find.
    """
    weak = weak_parts(text)
    if not weak:
        return []
    taken = sorted((s.start, s.end) for s in strong)
    covered = list(accumulate((end for _, end in taken), max))  # furthest end so far

    def free(part: Part) -> bool:
        before = bisect_left(taken, (part.end, 0))
        return before == 0 or covered[before - 1] <= part.start

    weak = [p for p in weak if free(p)]
    parts = strong + weak
    others = {}
    for role in ("identifier", "secret", "endpoint"):
        own = [p for p in parts if p.role == role]
        others[role] = sorted(p.start for p in own), sorted(p.end for p in own)
    breaks = [0, *(m.end() for m in re.finditer(r"\n\s*\n", text)), len(text) + 1]
    linked = []
    for part in weak:
        at = bisect_left(breaks, part.start + 1)
        scope = (breaks[at - 1], breaks[at])
        needed = ("identifier", "endpoint") if part.role == "secret" else ("secret",)
        if any(_near(others[role], part, scope, reach) for role in needed):
            linked.append(part)
    return linked


def find_parts(text: str, reach: int = REACH) -> list[Part]:
    """All reported spans, ordered by start and then by kind as listed."""
    strong = strong_parts(text)
    return sorted(strong + linked_parts(text, strong, reach), key=lambda p: (p.start, ORDER[p.kind], p.end))


def scan_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """(doc_id, spans) for every document row; spans hold kind, start and end in code points, end exclusive.

    A null or empty text has no spans. Rows that repeat a doc_id are scanned each by itself.
    """

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in source:
            parts = find_parts(text.decode("utf-8", "replace"), reach)
            yield doc_id, [{"kind": p.kind, "start": p.start, "end": p.end} for p in parts]

    return map_rows(docs.select("doc_id", text_bytes()), f"doc_id long, spans {SPANS}", rows, 10_000)


def redact(text: str, reach: int = REACH) -> str:
    """The text with every reported span replaced; overlapping spans become one placeholder."""
    out, done = [], 0
    for part in find_parts(text, reach):
        if part.start >= done:
            out += [text[done : part.start], PLACEHOLDER]
        done = max(done, part.end)
    return "".join(out) + text[done:] if out else text


def redact_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """The documents with secrets replaced in ``text`` and ``n_chars`` brought in line; null texts stay null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redact(t, reach), na_action="ignore")

    changed = docs.withColumn("text", clean("text"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.char_length("text").cast(kind))
    return changed


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secret spans of every document, with counts and a digest of the finds that stand by themselves."""
    spans = F.col("spans")
    own = F.filter(spans, lambda s: s["kind"].isin(*STRONG_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scan_secrets(read_table(spark, root, "documents")).select(
        "doc_id",
        *map(count, STRONG_KINDS),
        F.sha2(joined(own).cast("binary"), 256).alias("base_sha256"),
        joined(spans).alias("spans"),
    )
