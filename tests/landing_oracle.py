"""A plain-Python statement of the landed-file reading rules, used as a test oracle.

It reads the whole landing table into memory, so it is only for the small
test tables.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

import duckdb


def load_versions(root: str) -> dict[tuple[str, object], list[tuple[int, str]]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    rows = con.sql(
        f"SELECT path, landed_at, line_no, text FROM read_parquet('{root}/landing_files.parquet')"
    ).fetchall()
    versions = defaultdict(list)
    for path, landed_at, line_no, text in rows:
        versions[(path, landed_at)].append((line_no, text))
    for key in versions:
        versions[key].sort()
    return versions


def current(versions):
    latest = {}
    for path, landed_at in versions:
        if path not in latest or landed_at > latest[path]:
            latest[path] = landed_at
    return {(p, t): versions[(p, t)] for p, t in latest.items()}


def content(lines) -> str:
    return "\n".join(text for _, text in lines)


def one_value(text: str):
    """(True, value) when the text is exactly one JSON value."""
    try:
        return True, json.loads(text)
    except ValueError:
        return False, None


def record_line(text: str):
    """Records of a valid JSON Lines line, or None when the line is not valid."""
    if not text.strip():
        return []
    ok, value = one_value(text)
    if not ok:
        return None
    if isinstance(value, dict):
        return [value]
    if isinstance(value, list) and all(isinstance(v, dict) for v in value):
        return list(value)
    return None


def read_auto(lines):
    """(layout, status, records list or None)."""
    ok, value = one_value(content(lines).strip())
    if ok:
        if isinstance(value, dict):
            records = [value]
        elif isinstance(value, list):
            records = list(value)
        else:
            return "document", "error", None
        layout = "document"
    else:
        records = []
        for _, text in lines:
            got = record_line(text)
            if got is None:
                return None, "error", None
            records.extend(got)
        layout = "lines"
    keyed = [r for r in records if isinstance(r, dict) and r]
    status = "empty" if not records or not keyed else "ok"
    return layout, status, records


def flatten(record, prefix=""):
    out = {}
    if not isinstance(record, dict):
        return out
    for key, value in record.items():
        name = f"{prefix}{key}"
        if isinstance(value, dict) and value:
            out.update(flatten(value, name + "."))
        else:
            out[name] = value
    return out


def is_nan(value) -> bool:
    return isinstance(value, float) and math.isnan(value)


def read_lines(lines):
    """(status, records) reading every non-blank line as a record line."""
    total = 0
    for _, text in lines:
        got = record_line(text)
        if got is None:
            return "error", None
        total += len(got)
    return "ok", total


def read_document(lines):
    ok, value = one_value(content(lines).strip())
    if ok and isinstance(value, dict):
        return "ok", 1
    if ok and isinstance(value, list):
        return "ok", len(value)
    return "error", None


def first_bad_line(lines):
    bad = [n for n, text in lines if record_line(text) is None]
    return min(bad) if bad else None


def table_name(path: str) -> str:
    return path.rsplit("/", 1)[-1].replace(".json", "").lower()


def loaded_files(versions):
    """{path: records} of current JSON files that load (readable, non-empty, no name collision)."""
    names = {}
    for path, _ in versions:
        if path.endswith(".json"):
            names.setdefault(table_name(path), []).append(path)
    out = {}
    for (path, _), lines in versions.items():
        if not path.endswith(".json") or len(names[table_name(path)]) > 1:
            continue
        _, status, records = read_auto(lines)
        if status == "ok":
            out[path] = records
    return out, names


def columns_of(records):
    cols = {}
    for i, rec in enumerate(records):
        for name, value in flatten(rec).items():
            cols.setdefault(name, []).append((i, value))
    return cols


DATE_SHAPES = [
    r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?",
    r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}",
    r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}",
    r"\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}",
    r"\d{4}-\d{2}-\d{2}",
    r"\d{2}/\d{2}/\d{4}",
]


def infer_type(values) -> str:
    import re

    present = [v for v in values if v is not None]
    if not present:
        return "string"
    if all(isinstance(v, bool) for v in present):
        return "boolean"
    ints = [v for v in present if isinstance(v, int) and not isinstance(v, bool)]
    floats = [v for v in present if isinstance(v, float)]
    if len(ints) == len(present) and all(-(2**63) <= v < 2**63 for v in ints):
        return "bigint"
    if floats and len(ints) + len(floats) == len(present) and all(-(2**63) <= v < 2**63 for v in ints):
        return "double"
    if all(isinstance(v, str) for v in present):
        word = re.compile(r"(?<!\w)UTC(?!\w)")
        texts = present
        if any(word.search(v) for v in texts):
            texts = [re.sub(r"\s*UTC\s*", "", v).strip() for v in texts]
        best = max(sum(1 for v in texts if re.match(p, v, re.ASCII)) for p in DATE_SHAPES)
        if best > 0.8 * len(texts):
            return "timestamp_ntz"
    return "string"


def schema_of(records) -> dict[str, str]:
    return {name: infer_type([v for _, v in vals]) for name, vals in columns_of(records).items()}
