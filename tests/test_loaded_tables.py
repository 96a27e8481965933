"""Tables read back after loading awkward JSON. All records are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.functions.json import json_int_field, parse_json_value
from tarmac.sources.loader import load_directory
from tarmac.sources.store import TableStore

LANDED = dt.datetime(2025, 3, 1)
FILES = {
    "inbox/keys.json": ['{"café": "x", "say \\"hi\\"": 1, "id": 1, "ID": 2, "a": {"b": 3}}', '{"a.b": 4, "id": 5}'],
    "inbox/deep.json": ['{"a": {"b": {"c": 1}}}'],
    "inbox/flat.json": ['{"a": "x"}'],
    "inbox/a-b.json": ['{"v": "dash"}'],
    "inbox/a_b.json": ['{"v": "line"}'],
    "inbox/mixed.json": ['{"v": NaN}', '{"v": "text"}'],
    "inbox/twice.json": ['{"v": 1, "v": 2}'],
    "inbox/bad.json": ['{"v": 1}] junk'],
}


def landed(spark, files):
    rows = [(path, i + 1, text, LANDED) for path, lines in files.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no long, text string, landed_at timestamp")


def test_loaded_tables_hold_the_files_values(spark):
    store = TableStore(spark, "awkward_json")
    audit = {r.table_name: r.status for r in load_directory(spark, landed(spark, FILES), store).audit.collect()}
    assert audit.pop("bad") == "failed" and set(audit.values()) == {"loaded"}
    keys = [r.asDict() for r in store.read("keys").orderBy("`a.b`").collect()]
    assert [k["a.b"] for k in keys] == [3, 4]
    assert keys[0]["café"] == "x" and keys[0]['say "hi"'] == 1
    assert {keys[0][c] for c in keys[0] if c.lower().startswith("id")} == {1, 2}
    assert store.read("deep").columns == ["a.b.c"] and store.read("flat").columns == ["a"]
    assert store.read("a-b").first().v == "dash" and store.read("a_b").first().v == "line"
    assert store.read("twice").first().v == 2
    assert sorted(r.v or "" for r in store.read("mixed").collect()) == ["", "text"]


def test_a_load_without_readable_files_is_reported(spark):
    files = {"inbox/one.json": ["{broken"], "inbox/two.json": [""]}
    audit = load_directory(spark, landed(spark, files), TableStore(spark, "unreadable")).audit
    assert {r.table_name: (r.status, r.reason) for r in audit.collect()} == {
        "one": ("failed", "no valid JSON at line 1"),
        "two": ("empty", "no records"),
    }


def test_a_failed_write_is_reported_with_its_reason(spark, monkeypatch):
    store = TableStore(spark, "failing_writes")
    publish = store.publish

    def refuse_one(location, name):
        if name == "two":
            raise OSError("no space left")
        return publish(location, name)

    monkeypatch.setattr(store, "publish", refuse_one)
    files = {"inbox/one.json": ['{"v": 1}'], "inbox/two.json": ['{"v": 2}']}
    audit = {r.table_name: r for r in load_directory(spark, landed(spark, files), store).audit.collect()}
    assert (audit["one"].status, audit["one"].rows_written, audit["one"].reason) == ("loaded", 1, None)
    assert (audit["two"].status, audit["two"].rows_written, audit["two"].reason) == ("failed", 0, "no space left")
    assert audit["two"].rows_read is None


def test_files_of_one_schema_are_written_together_or_one_by_one(spark, monkeypatch):
    """Three files share their columns; when a job over several files fails, each is written by itself."""
    store = TableStore(spark, "shared_writes")
    write, jobs = store.write, []

    def count(df, name, by=None):
        if by:
            jobs.append(df.columns)
        return write(df, name, by)

    monkeypatch.setattr(store, "write", count)
    files = {f"inbox/{n}.json": ['{"v": %d, "w": "x"}' % n, '{"w": "y"}'] for n in range(3)} | {"inbox/other.json": ['{"v": 1.5}']}
    load_directory(spark, landed(spark, files), store)
    assert sorted(map(len, jobs)) == [2, 3]
    assert [sorted((r.v or 0, r.w) for r in store.read(str(n)).collect()) for n in range(3)] == [sorted([(0, "y"), (n, "x")]) for n in range(3)]

    def refuse_many(df, name, by=None):
        if by and df.select(by).distinct().count() > 1:
            raise OSError("too large")
        return write(df, name, by)

    monkeypatch.setattr(store, "write", refuse_many)
    audit = load_directory(spark, landed(spark, files | {"inbox/0.json": ['{"v": 7, "w": "z"}']}), store).audit
    assert audit.where("status = 'loaded'").count() == 4
    assert store.read("0").first().v == 7 and store.read("1").count() == 2


LONG = "-1234567890123456789012345678901234567890"


def test_integers_of_any_length_keep_their_digits(spark):
    number = LONG[1:]
    files = {
        "inbox/long.json": ['{"a": %s, "b": 1.5, "c": [%s, "%s"], "d": "x %s, \\" %s", "e": {"f": %s}}' % (LONG, LONG, number, number, number, number),
                            '{"a": 7, "b": %s}' % number],
        "inbox/pretty.json": ["[", '{"a":', f"{LONG}", "}", "]"],
        "inbox/id.json": ['{"a": 12345678901234567890}', '{"a": %se2}' % number],
    }
    store = TableStore(spark, "long_integers")
    profile = load_directory(spark, landed(spark, files), store).loaded.profile.collect()
    assert {(r.path[6:-5], r.column_name): r.data_type for r in profile if r.column_name in "ab"} == {
        ("long", "a"): "string", ("long", "b"): "string", ("pretty", "a"): "string", ("id", "a"): "string"
    }
    first, second = store.read("long").orderBy("a").collect()
    assert (first.a, first.b, first.c, first.d) == (LONG, "1.5", f'[{LONG},"{number}"]', f'x {number}, " {number}')
    assert first["e.f"] == number and (second.a, second.b) == ("7", number)
    assert store.read("pretty").first().a == LONG


def test_a_failed_replace_keeps_the_old_table(spark, monkeypatch):
    store = TableStore(spark, "replaced")
    store.replace(spark.range(3), "t")
    with pytest.raises(Exception, match="(?i)divi"):
        store.replace(spark.range(3).select(F.expr("1 div (id - id)").alias("other")), "t")
    assert store.read("t").count() == 3
    store.replace(spark.range(2).withColumnRenamed("id", "other"), "t")
    assert store.read("t").columns == ["other"]


@pytest.mark.parametrize(
    ("text", "valid"),
    [('{"a":1}', True), ("[1, 2]", True), ('{"a":1}] junk', False), ('[{"a":1}]]', False), ("{'a':1}", False), ("1,2", False), ("", False)],
)
def test_exactly_one_json_value(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(parse_json_value(F.col("t")).isNotNull().alias("ok")).first()
    assert row.ok is valid


def test_an_integer_string_holds_nothing_else(spark):
    text = '{"a": "3\\n", "b": "+3"}'
    value = parse_json_value(F.col("t"))
    row = spark.createDataFrame([(text,)], "t string").select(json_int_field(value, "a"), json_int_field(value, "b")).first()
    assert tuple(row) == (None, 3)


def test_a_large_array_loads_and_broken_lines_are_not_assembled(spark):
    record = '{"id": %d, "filler": "' + "x" * 2000 + '"}'
    array = ["[", *((record % i) + ("," if i < 9999 else "") for i in range(10_000)), "]"]
    broken = ['{"id": 1}', '{"id": 2', '{"id": 3}']
    store = TableStore(spark, "large_json")
    lines = landed(spark, {"inbox/array.json": array, "inbox/lines.json": broken})
    audit = {r.table_name: (r.status, r.rows_written) for r in load_directory(spark, lines, store).audit.collect()}
    assert audit == {"array": ("loaded", 10_000), "lines": ("failed", 0)}
    assert store.read("array").agg(F.sum("id")).first()[0] == sum(range(10_000))
