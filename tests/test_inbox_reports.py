"""Inbox reports against a plain-Python reading of the same landed files."""

import re

import pytest

import landing_oracle as ref
from tarmac.plans import inbox
from tarmac.functions.timestamps import DATETIME_PATTERNS

UTC_WORD = re.compile(r"(?<!\w)UTC(?!\w)")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def current(root):
    return {k: v for k, v in ref.current(ref.load_versions(root)).items() if k[0].endswith(".json")}


def test_single_layout_readers(spark, root, current):
    lines_got = {r.path: (r.status, r.records) for r in inbox.run_read_json_lines(spark, root).collect()}
    doc_got = {r.path: (r.status, r.records) for r in inbox.run_read_json_document(spark, root).collect()}
    assert lines_got == {p: ref.read_lines(ls) for (p, _), ls in current.items()}
    assert doc_got == {p: ref.read_document(ls) for (p, _), ls in current.items()}


def test_skip_and_quarantine(spark, root, current):
    skipped = {r.path: r.skipped for r in inbox.run_skip_empty_input(spark, root).collect()}
    failing = {r.path: (r.first_bad_line, r.n_lines) for r in inbox.run_malformed_file_quarantine(spark, root).collect()}
    expected_skip, expected_fail = {}, {}
    for (path, _), lines in current.items():
        _, status, _ = ref.read_auto(lines)
        if status == "error":
            expected_fail[path] = (ref.first_bad_line(lines), len(lines))
        else:
            expected_skip[path] = status == "empty"
    assert skipped == expected_skip
    assert failing == expected_fail


def _text_profile(values):
    """(utc flagged, marked as datetime) for a column's non-null values."""
    texts = [v for v in values if v is not None]
    if not texts or not all(isinstance(v, str) for v in texts):
        flagged = any(isinstance(v, str) and UTC_WORD.search(v) for v in texts)
        return flagged, False
    flagged = any(UTC_WORD.search(v) for v in texts)
    if flagged:
        texts = [re.sub(r"\s*UTC\s*", "", v).strip() for v in texts]
    best = max(sum(1 for v in texts if re.match(p, v, re.ASCII)) for p in DATETIME_PATTERNS)
    return flagged, best > 0.8 * len(texts)


def test_load_audit(spark, root, current):
    loaded, names = ref.loaded_files(current)
    got = {r.path: tuple(r)[1:] for r in inbox.run_load_audit(spark, root).collect()}
    expected = {}
    for path, records in loaded.items():
        cols = ref.columns_of(records)
        profiles = [_text_profile([v for _, v in vals]) for vals in cols.values()]
        expected[path] = (len(records), len(cols), sum(f for f, _ in profiles), sum(d for _, d in profiles), len(records))
    assert got == expected


def test_nan_and_key_profiles(spark, root, current):
    loaded, _ = ref.loaded_files(current)
    nan_expected, keys_expected = {}, {}
    for path, records in loaded.items():
        for name, vals in ref.columns_of(records).items():
            nans = sum(1 for _, v in vals if ref.is_nan(v))
            with_value = sum(1 for _, v in vals if v is not None and not ref.is_nan(v))
            if nans:
                nan_expected[(path, name)] = (nans, len(records) - with_value)
            files, present, valued = keys_expected.get(name, (0, 0, 0))
            keys_expected[name] = (files + 1, present + len(vals), valued + with_value)
    nan_got = {(r.path, r.column_name): (r.nan_values, r.nulls_after) for r in inbox.run_normalize_nulls(spark, root).collect()}
    keys_got = {r.column_name: (r.files, r.records_present, r.records_with_value) for r in inbox.run_json_key_profile(spark, root).collect()}
    assert nan_got == nan_expected
    assert keys_got == keys_expected
