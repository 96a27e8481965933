"""Plans whose work must follow the input: texts parsed once, no join that multiplies rows, no large broadcast."""

import pytest
from pyspark.sql import functions as F

from tarmac.functions.json import json_elements, parse_json_value
from tarmac.plans import inbox, learning, models, segments
from tarmac.sources.landing import line_facts, object_levels
from tarmac.sources.loader import load_directory
from tarmac.sources.store import TableStore

BOOKING = "UniqueId string, TransactionDateUTC string, OriginAirportCode string, DestinationAirportCode string, Itinerary string, OneWayOrReturn string, Segment string"
SEGMENT = '[{"DepartureAirportCode": "AAA", "ArrivalAirportCode": "BBB"}, {"DepartureAirportCode": "BBB", "ArrivalAirportCode": "CCC"}]'


def bookings(spark):
    ends = [("AAA", "CCC"), ("AAA", "ZZZ"), ("CCC", "DDD"), (None, "AAA")]
    return spark.createDataFrame([(str(i), None, a, b, None, "Return", SEGMENT) for i, (a, b) in enumerate(ends)], BOOKING)


def airports(spark):
    rows = [("AAA", "X"), ("AAA", "Y"), ("AAA", "X"), ("CCC", "Y"), ("CCC", None), ("DDD", None), (None, "X")]
    return spark.createDataFrame([(*r, "R") for r in rows], "AirportCode string, CountryName string, Region string")


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_connections_parse_each_text_once(spark):
    assert optimized(segments.connections(bookings(spark).repartition(2))).count("from_json") == 1


def test_trip_features_parse_each_text_once(spark):
    assert optimized(learning.segment_features(bookings(spark).repartition(2))).count("from_json") == 1


def test_repeated_airports_do_not_multiply_rows(spark):
    repeated = airports(spark).repartition(2)
    plan = optimized(models.enriched_base(models.stg_transactions(bookings(spark)), repeated))
    assert plan.count("Aggregate [AirportCode") == 2


def test_departure_counts_are_never_broadcast(spark):
    rows = models.enriched_base(models.stg_transactions(bookings(spark)), airports(spark))
    last_join = next(line for line in optimized(models.with_departure_counts(rows)).splitlines() if "Join" in line)
    assert "strategy=merge" in last_join


def test_array_texts_are_never_broadcast(spark, data_dir):
    result = inbox.run_arrays_to_json(spark, f"{data_dir}/sf0.001")
    last_join = next(line for line in optimized(result).splitlines() if "Join" in line)
    assert "strategy=merge" in last_join


def test_international_shares_equal_those_of_the_enriched_rows(spark):
    staging = models.stg_transactions(bookings(spark).union(bookings(spark)))
    international = (F.col("JourneyType") == "International").cast("double")
    rows = models.enriched_base(staging, airports(spark))
    expected = {r[0]: r[1] for r in rows.groupBy("DepartureAirportCode").agg(F.avg(international)).collect()}
    found = {r.code: r.international_share for r in learning.international_shares(staging, airports(spark)).collect()}
    assert found == expected and 0 < found["AAA"] < 1


def test_elements_are_built_by_the_parser(spark):
    """Not copied out of a value that holds the whole array."""
    plan = optimized(bookings(spark).repartition(2).select(json_elements(F.col("Segment")).alias("e")))
    assert "from_json" in plan and "$, ArrayType(VariantType" not in plan


@pytest.mark.parametrize(
    ("text", "levels"),
    [
        ('{"a": 1, "b": [1, 2], "c": {}}', 2),
        ('{"a": 1, "b": [{"c": 2}]}', 1),
        ('{"a": {"b": [{"c": 2}]}, "d": {"e": 1}}', 2),
        ('{"a b": {"c>`<d": 1}}', 2),
        ('{"a>b": {"c>": {"d": 1}}}', 3),
        ('{"a": {"b": {"c": {"d": 1}}}}', 3),
        ("7", 1),
    ],
)
def test_levels_of_objects_are_known_from_the_schema(spark, text, levels):
    row = spark.createDataFrame([(text,)], "t string").select(object_levels(F.schema_of_variant(parse_json_value(F.col("t"))))).first()
    assert row[0] == levels


def landed(spark, files):
    rows = [(path, i, line) for path, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "path string, line_no long, text string").withColumn("landed_at", F.lit("2025-01-01").cast("timestamp"))


def test_lines_carry_their_record_counts(spark):
    """So that counting the records of a file doesn't read their values again."""
    lines = landed(spark, {"a.json": ['{"a": 1}', '[{"a": 1}, {}]', '[1, {"a": 1}]', "", "{broken"]})
    facts = line_facts(lines).orderBy("line_no").select("n_records", "n_keyed", "record_line").collect()
    assert [tuple(r) for r in facts] == [(1, 1, True), (2, 1, True), (2, 1, False), (0, 0, True), (0, 0, False)]


def test_tables_of_one_folder_share_its_schema(spark):
    """A published table doesn't read the columns of its files again."""
    store = TableStore(spark, "shared_schema")
    load_directory(spark, landed(spark, {f"{n}.json": ['{"v": %d}' % n] for n in range(3)}), store)
    for n in range(3):
        described = spark.sql(f"DESCRIBE EXTENDED {store.qualified(str(n))}").where("col_name = 'View Text'").first()
        assert "parquet.`" not in described.data_type
        assert store.read(str(n)).columns == ["v"] and store.read(str(n)).first().v == n


def test_stored_files_follow_the_rows_and_not_the_landed_files(spark):
    """Sixty made-up files of one record each are kept, and written as tables, in a few files."""
    landed = spark.range(60).selectExpr("concat('in/f', id, '.json') path", "1L line_no", """concat('{"v": ', id, '}') text""", "timestamp'2025-03-01' landed_at")
    store = TableStore(spark, "few_stored_files")
    loaded = load_directory(spark, landed, store).loaded
    assert len(loaded.written) == 60
    written = [file for folder in {t.folder for t in loaded.written} for file in spark.read.parquet(folder).inputFiles()]
    assert len(written) <= 10 and len(loaded.records.inputFiles()) <= 10
    assert [store.read(f"f{i}").collect() for i in (0, 7, 59)] == [[(0,)], [(7,)], [(59,)]]
