"""Jobs over every landed version (reloads, drift, merging) and array columns, against plain Python."""

import json

import pytest

import landing_oracle as ref
from tarmac.plans import inbox


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def versions(root):
    return {k: v for k, v in ref.load_versions(root).items() if k[0].endswith(".json")}


def _by_path(versions):
    paths = {}
    for (path, landed_at), lines in versions.items():
        paths.setdefault(path, []).append((landed_at, lines))
    for path in paths:
        paths[path].sort(key=lambda x: x[0])
    return paths


def test_replace_table(spark, root, versions):
    expected = {}
    for path, vs in _by_path(versions).items():
        if len(vs) < 2:
            continue
        ok = [(t, ref.read_auto(ls)[2]) for t, ls in vs if ref.read_auto(ls)[1] == "ok"]
        if not ok:
            expected[path] = (len(vs), None, None, None, None)
            continue
        first, last = set(ref.columns_of(ok[0][1])), set(ref.columns_of(ok[-1][1]))
        expected[path] = (len(vs), len(ok[-1][1]), len(last), len(first - last), len(last - first))
    got = {r.path: tuple(r)[1:] for r in inbox.run_replace_table(spark, root).collect()}
    assert got == expected


def test_schema_drift(spark, root, versions):
    expected = set()
    for path, vs in _by_path(versions).items():
        ok = [(t, ref.schema_of(ref.read_auto(ls)[2])) for t, ls in vs if ref.read_auto(ls)[1] == "ok"]
        for (_, old), (t, new) in zip(ok, ok[1:]):
            for col in set(old) | set(new):
                if col not in old:
                    expected.add((path, t, col, "added", None, new[col]))
                elif col not in new:
                    expected.add((path, t, col, "dropped", old[col], None))
                elif old[col] != new[col]:
                    expected.add((path, t, col, "retyped", old[col], new[col]))
    got = {
        (r.path, r.landed_at.replace(tzinfo=None), r.column_name, r.change, r.old_type, r.new_type)
        for r in inbox.run_schema_drift_report(spark, root).collect()
    }
    expected = {(p, t.replace(tzinfo=None) if hasattr(t, "tzinfo") else t, *rest) for p, t, *rest in expected}
    assert got == expected


def test_bookings_merge(spark, root, versions):
    best = {}
    for (path, landed_at), lines in versions.items():
        _, status, records = ref.read_auto(lines)
        if status != "ok":
            continue
        for i, rec in enumerate(records, start=1):
            uid = rec.get("UniqueId") if isinstance(rec, dict) else None
            if not isinstance(uid, str) or uid == "":
                continue
            rank = (landed_at, path, i)  # a later file wins, then a later record of it
            if uid not in best or rank > best[uid][0]:
                seg = rec.get("Segment")

                def text(key, rec=rec):
                    return rec.get(key) if isinstance(rec.get(key), str) else None

                best[uid] = (rank, (path, landed_at.replace(tzinfo=None), i, text("OriginAirportCode"),
                                    text("DestinationAirportCode"), len(seg) if isinstance(seg, list) else None))
    got = {r.UniqueId: (r.path, r.landed_at.replace(tzinfo=None), r.record_no, r.OriginAirportCode,
                        r.DestinationAirportCode, r.n_segments)
           for r in inbox.run_landing_bookings_merge(spark, root).collect()}
    assert got == {k: v for k, (_, v) in best.items()}


def test_arrays_to_json(spark, root, versions):
    current = {k: v for k, v in ref.current(versions).items()}
    loaded, _ = ref.loaded_files(current)
    expected = {}
    for path, records in loaded.items():
        for name, vals in ref.columns_of(records).items():
            first = next((v for _, v in vals if v is not None), None)
            if not isinstance(first, list):
                continue
            present = dict(vals)
            for i in range(len(records)):
                expected[(path, i + 1, name)] = present.get(i)
    got = {}
    for r in inbox.run_arrays_to_json(spark, root).collect():
        value = r.value_json
        if value is not None and value.startswith("["):
            value = json.loads(value)
        got[(r.path, r.record_no, r.column_name)] = value
    assert got == expected
