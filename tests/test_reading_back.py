"""Values of the loaded tables and reasons for unloaded files, against plain readings of the landed files."""

import datetime as dt
import json
import re

import pytest

import landing_oracle as ref
from tarmac.plans import inbox
from test_timestamps_and_streams import coerce

ROOTS = ["sf0.001", "odd"]


def as_read(value):
    """A value as the long table shows it, with JSON text parsed so that its spelling doesn't matter."""
    return json.dumps(value, sort_keys=True) if isinstance(value, (list, dict, float)) else value


def expected_values(records):
    schema = ref.schema_of(records)
    flat = [ref.flatten(r) for r in records]
    for name, kind in schema.items():
        own = [(r.get("UniqueId"), r.get(name)) for r in flat]
        stripped = any(isinstance(v, str) and re.search(r"(?<!\w)UTC(?!\w)", v) for _, v in own)
        for uid, value in own:
            if isinstance(value, str) and stripped:
                value = re.sub(r"\s*UTC\s*", "", value).strip()
            if kind == "timestamp_ntz" and value is not None:
                value = coerce(value)
            elif kind == "double" and value is not None:
                value = float(value)
            elif kind == "string" and isinstance(value, (int, dict)):
                value = json.dumps(value)
            if value is not None and not ref.is_nan(value):
                yield uid, name, kind, "json" if isinstance(value, list) else "other", as_read(value)


@pytest.mark.parametrize("scale", ROOTS)
def test_loaded_tables_read_back(spark, data_dir, scale):
    loaded, _ = ref.loaded_files(ref.current(ref.load_versions(f"{data_dir}/{scale}")))
    expected = [(ref.table_name(path), *row) for path, records in loaded.items() for row in expected_values(records)]
    found = []
    for r in inbox.run_loaded_table_values(spark, f"{data_dir}/{scale}").collect():
        held = [v for v in r[4:] if v is not None]
        assert len(held) == 1
        value = json.loads(r.json_value) if r.json_value is not None else held[0]
        found.append((r.table_name, r.UniqueId, r.column_name, r.data_type, "json" if r.json_value is not None else "other", as_read(value)))
    assert len(found) == len(expected)
    assert sorted(found, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("scale", ROOTS)
def test_unloaded_files_name_the_version_they_serve(spark, data_dir, scale):
    versions = {k: v for k, v in ref.load_versions(f"{data_dir}/{scale}").items() if k[0].endswith(".json")}
    status = {k: ref.read_auto(v)[1] for k, v in versions.items()}
    loaded, names = ref.loaded_files(ref.current(versions))
    expected = {}
    for path, landed_at in ref.current(versions):
        if path not in loaded:
            shared = len(names[ref.table_name(path)]) > 1
            earlier = [t for (p, t), s in status.items() if p == path and t < landed_at and s == "ok"]
            label = "collision" if shared else {"error": "failed", "empty": "empty"}[status[path, landed_at]]
            expected[path] = (landed_at.replace(tzinfo=None), label, None if shared or not earlier else max(earlier).replace(tzinfo=None))
    rows = inbox.run_unloaded_file_report(spark, f"{data_dir}/{scale}").collect()
    assert {r.path: (r.landed_at, r.status, r.serving_landed_at) for r in rows} == expected
    assert all(r.reason and r.reason.strip() for r in rows) and len(rows) == len(expected)


def test_reasons_when_nothing_loads(spark, tmp_path):
    """Both files are made up: one breaks after a good version, the other is empty from the start."""
    first, second = dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2)
    rows = [("in/a.json", 1, '{"v": 1}', first), ("in/a.json", 1, '{"v": ', second), ("in/b.json", 1, "", first)]
    spark.createDataFrame(rows, "path string, line_no long, text string, landed_at timestamp").write.parquet(f"{tmp_path}/landing_files.parquet")
    found = {r.path: tuple(r)[1:] for r in inbox.run_unloaded_file_report(spark, str(tmp_path)).collect()}
    assert found == {"in/a.json": (second, "failed", "no valid JSON at line 1", first), "in/b.json": (first, "empty", "no records", None)}
    assert inbox.run_loaded_table_values(spark, str(tmp_path)).count() == 0
