"""Timestamp coercion and streamed file loads against plain-Python readings."""

import datetime as dt
import re

import duckdb
import pytest

import landing_oracle as ref
from pyspark.sql import functions as F
from tarmac.plans import cleaning
from tarmac.sources.store import TableStore
from tarmac.streaming import landing as streamed_landing

LAYOUTS = [
    (r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d+)?", "ymd"),
    (r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:?\d{2})?", "iso"),
    (r"(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})", "mdy"),
    (r"(\d{4})/(\d{2})/(\d{2}) (\d{2}):(\d{2}):(\d{2})", "ymd"),
    (r"(\d{4})-(\d{2})-(\d{2})", "ymd"),
    (r"(\d{2})/(\d{2})/(\d{4})", "mdy"),
]


def coerce(text):
    """Read one stripped value under the six layouts, UTC, truncated to milliseconds."""
    for pattern, order in LAYOUTS:
        m = re.fullmatch(pattern, text, re.ASCII)
        if not m:
            continue
        g = m.groups()
        if order == "mdy":
            month, day, year = g[0], g[1], g[2]
        else:
            year, month, day = g[0], g[1], g[2]
        hour, minute, second = (g[3], g[4], g[5]) if len(g) > 3 else ("0", "0", "0")
        frac = g[6] if len(g) > 6 and g[6] else ""
        try:
            value = dt.datetime(int(year), int(month), int(day), int(hour), int(minute), int(second),
                                int((frac[1:] + "000")[:3]) * 1000 if frac else 0)
        except ValueError:
            return None
        offset = g[7] if len(g) > 7 else None
        if offset and offset != "Z":
            digits = offset.replace(":", "")
            minutes = int(digits[1:3]) * 60 + int(digits[3:5])
            value -= dt.timedelta(minutes=minutes if digits[0] == "+" else -minutes)
        return value
    return None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_coerce_timestamps_on_bookings(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    raw = [r[0] for r in duckdb.sql(f"SELECT TransactionDateUTC FROM read_parquet('{root}/bookings.parquet')").fetchall()]
    flagged = any(v is not None and re.search(r"(?<!\w)UTC(?!\w)", v) for v in raw)
    stripped = [None if v is None else (re.sub(r"\s*UTC\s*", "", v).strip() if flagged else v) for v in raw]
    expected = sorted((str(coerce(v)) if v is not None else "None") for v in stripped)
    got = sorted(str(r.TransactionDateUTC) for r in cleaning.run_coerce_timestamps(spark, root).collect())
    assert got == expected


class Stopped(Exception):
    """Stands for a lost driver between two steps of a batch."""


def stop_at_call(monkeypatch, module, name, number):
    """Let the given call of a module's function fail, and count the calls."""
    calls, original = [], getattr(module, name)

    def counted(*args, **kwargs):
        calls.append(name)
        if len(calls) == number:
            raise Stopped
        return original(*args, **kwargs)

    monkeypatch.setattr(module, name, counted)
    return calls


@pytest.mark.parametrize("part_files", [1, 3])
def test_stream_landing_loads(spark, data_dir, tmp_path, monkeypatch, part_files):
    """One audit row per version and whole tables, also when versions arrive in parts and the job stops midway."""
    source = f"{data_dir}/sf0.001"
    root = str(tmp_path / "raw")
    spark.read.parquet(f"{source}/landing_files.parquet").repartition(part_files).write.parquet(f"{root}/landing_files.parquet")
    expected, tables = {}, {}
    for (path, landed_at), lines in ref.load_versions(source).items():
        if path.endswith(".json"):
            _, status, records = ref.read_auto(lines)
            label = {"ok": "loaded", "empty": "empty", "error": "failed"}[status]
            table = ref.table_name(path)
            expected[(path, landed_at.replace(tzinfo=None))] = (table, label, None if records is None else len(records))
            if status == "ok":
                tables[table] = max(tables.get(table, (landed_at, path, 0)), (landed_at, path, len(records)))
    if part_files > 1:
        calls = stop_at_call(monkeypatch, streamed_landing, "load_tables", 2)
        with pytest.raises(Exception, match="Stopped"):
            streamed_landing.run_stream_landing_loads(spark, root, files_per_batch=1)
        assert len(calls) == 2
    result = streamed_landing.run_stream_landing_loads(spark, root, files_per_batch=1)
    got = {(r.path, r.landed_at.replace(tzinfo=None)): (r.table_name, r.status, r.records) for r in result.collect()}
    assert got == expected and result.count() == len(expected)
    store = TableStore(spark, "tarmac_stream_inbox")
    assert {t: store.read(t).count() for t in tables} == {t: rows for t, (_, _, rows) in tables.items()}


def test_stream_resumes_over_part_files(spark, data_dir, tmp_path, monkeypatch):
    """A summary job that stops in its second batch gives the batch result after a restart."""
    from compare import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark
    from tarmac.plans import models
    from tarmac.streaming import bookings as streamed

    source = f"{data_dir}/sf0.001"
    root = str(tmp_path / "raw")
    spark.read.parquet(f"{source}/bookings.parquet").repartition(3).write.parquet(f"{root}/bookings.parquet")
    spark.read.parquet(f"{source}/airports.parquet").write.parquet(f"{root}/airports.parquet")
    original = streamed.booking_stream
    monkeypatch.setattr(streamed, "booking_stream", lambda spark, root: original(spark, root, files_per_batch=1))
    # A batch writes its partial and then its result; the second one stops between the two.
    calls = stop_at_call(monkeypatch, streamed, "_write_partial", 4)
    with pytest.raises(Exception, match="Stopped"):
        streamed.run_stream_country_summary(spark, root)
    expected = rows_of_duckdb(duckdb_over(source), models.COUNTRY_SUMMARY_SQL)
    assert_same_rows(rows_of_spark(streamed.run_stream_country_summary(spark, root)), expected)
    assert len(calls) == 8
    assert_same_rows(rows_of_spark(streamed.run_stream_country_summary(spark, root)), expected)


def test_row_streams_over_part_files(spark, data_dir, tmp_path):
    from compare import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark
    from tarmac.plans import checks
    from tarmac.streaming import bookings as streamed

    source = f"{data_dir}/odd"
    root = str(tmp_path / "raw")
    spark.read.parquet(f"{source}/bookings.parquet").repartition(5).write.parquet(f"{root}/bookings.parquet")
    spark.read.parquet(f"{source}/airports.parquet").write.parquet(f"{root}/airports.parquet")
    con = duckdb_over(source)
    assert_same_rows(rows_of_spark(streamed.run_stream_dedup_bookings(spark, root)),
                     rows_of_duckdb(con, checks.DISTINCT_BOOKING_ROWS_SQL))
    assert_same_rows(rows_of_spark(streamed.run_stream_hourly_bookings(spark, root)),
                     rows_of_duckdb(con, streamed.STREAM_HOURLY_BOOKINGS_SQL))
    assert_same_rows(rows_of_spark(streamed.run_stream_unknown_airport_alerts(spark, root)),
                     rows_of_duckdb(con, streamed.STREAM_UNKNOWN_AIRPORT_ALERTS_SQL))


def test_keyed_results_over_batches_restarts_and_replaced_files(spark, data_dir, tmp_path, monkeypatch):
    """Results stay right over many batches, a stop midway, new files and a replaced table."""
    from compare import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark
    from tarmac.plans import analytics, checks, models
    from tarmac.streaming import bookings as streamed

    root = str(tmp_path / "raw")
    spark.read.parquet(f"{data_dir}/sf0.001/airports.parquet").write.parquet(f"{root}/airports.parquet")
    rows = spark.read.parquet(f"{data_dir}/sf0.001/bookings.parquet")
    rows.sample(0.5, seed=1).repartition(3).write.parquet(f"{root}/bookings.parquet")
    original = streamed.booking_stream
    monkeypatch.setattr(streamed, "booking_stream", lambda spark, root: original(spark, root, files_per_batch=1))
    jobs = [
        (streamed.run_stream_route_counts, analytics.ROUTE_COUNTS_SQL),
        (streamed.run_stream_hourly_bookings, streamed.STREAM_HOURLY_BOOKINGS_SQL),
        (streamed.run_stream_dedup_bookings, checks.DISTINCT_BOOKING_ROWS_SQL),
        (streamed.run_stream_country_summary, models.COUNTRY_SUMMARY_SQL),
    ]

    def all_right():
        con = duckdb_over(str(tmp_path / "none"))
        for name in ("bookings", "airports"):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet/*.parquet')")
        for job, sql in jobs:
            assert_same_rows(rows_of_spark(job(spark, root)), rows_of_duckdb(con, sql))

    with monkeypatch.context() as patch:
        stop_at_call(patch, streamed, "_write_partial", 4)  # after the second batch's partial, before its result
        with pytest.raises(Exception, match="Stopped"):
            streamed.run_stream_route_counts(spark, root)
    all_right()
    rows.sample(0.3, seed=2).coalesce(1).write.mode("append").parquet(f"{root}/bookings.parquet")
    all_right()
    rows.sample(0.2, seed=3).repartition(2).write.mode("overwrite").parquet(f"{root}/bookings.parquet")
    all_right()


def test_a_batch_reads_only_the_groups_it_touches(spark, tmp_path):
    from tarmac.streaming import bookings as streamed

    folder, seen = str(tmp_path / "state"), []

    def total(rows):
        seen.append({r.k for r in rows.select("k").distinct().collect()})
        return rows.groupBy("k").agg(F.sum("v").alias("v"))

    batches = [[("a", 1), ("b", 2), (None, 3)], [("b", 5)], [(None, 1), ("c", 1)]]
    for n, rows in enumerate(batches):
        result = streamed.update_by_key(spark, folder, n, spark.createDataFrame(rows, "k string, v long"), ["k"], total)
    assert seen == [{"a", "b", None}, {"b"}, {None, "c"}]
    assert {r.k: r.v for r in result.collect()} == {"a": 1, "b": 7, None: 4, "c": 1}


def test_country_sums_change_only_by_the_ids_of_a_batch(spark):
    """Sums corrected batch by batch equal those of all rows, for ids that return with new airports or countries."""
    from tarmac.streaming import bookings as streamed

    columns = "UniqueId string, OriginCountry string, JourneyType string, DepartureAirportCode string, n_rows long, since long"
    rows = [
        ("a", "X", "Domestic", "P", 2, 0), ("b", "X", "International", "P", 1, 0), (None, None, "International", None, 1, 0),
        ("a", "X", "International", "Q", 1, 1), ("a", "Y", "Domestic", "Q", 1, 1),
        (None, "X", "Domestic", "P", 3, 2), ("c", "Y", "Domestic", None, 2, 2),
    ]
    sums = {}
    for n in range(3):
        ids = {r[0] for r in rows if r[5] == n}
        known = spark.createDataFrame([r for r in rows if r[5] <= n and r[0] in ids], columns)
        for r in streamed.country_changes(known, n).collect():
            sums[r[0]] = tuple(map(sum, zip(sums.get(r[0], (0,) * 5), r[1:], strict=True)))
    # bookings, domestic, international, departure airports summed over rows, rows
    assert sums == {"X": (2, 1, 2, 2 * 3 + 1 + 1 * 3, 7), "Y": (2, 2, 0, 2, 3), None: (0, 0, 0, 1, 1)}


def test_a_stream_batch_reads_its_lines_for_parsing_only(spark, monkeypatch):
    """All lines of a batch are loaded, so none are looked up by their version first."""
    monkeypatch.setattr(streamed_landing.landing, "lines_of", lambda lines, versions: pytest.fail("looked up"))
    lines = spark.sql("""SELECT 'in/a.json' path, 1L line_no, '{"v": 1}' text, timestamp'2025-03-01' landed_at""")
    audit = streamed_landing.load_tables(spark, lines, TableStore(spark, "one_batch")).collect()
    assert [(r.table_name, r.status, r.records) for r in audit] == [("a", "loaded", 1)]
