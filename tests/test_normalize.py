"""UTC stripping and datetime detection on small made-up columns."""

from tarmac.operators.normalize import coerce_timestamps, decide, strip_utc_marker


def frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "c string")


def test_strip_only_when_word_present(spark):
    assert [r.c for r in strip_utc_marker(frame(spark, ["DUTCH"])).collect()] == ["DUTCH"]
    out = [r.c for r in strip_utc_marker(frame(spark, ["DUTCH", "x UTC", "UTC", None])).collect()]
    assert out == ["DH", "x", "", None]


def test_detection_threshold_is_strict(spark):
    dates = ["2020-01-02"] * 81 + ["junk"] * 19
    assert "c" in decide(frame(spark, dates)).datetime
    dates = ["2020-01-02"] * 80 + ["junk"] * 20
    assert "c" not in decide(frame(spark, dates)).datetime
    mixed = ["2020-01-02"] * 50 + ["01/02/2020"] * 50
    assert "c" not in decide(frame(spark, mixed)).datetime
    assert "c" not in decide(frame(spark, ["2020/01/02"] * 10)).datetime


def test_coerced_junk_becomes_null(spark):
    values = ["2020-01-02 03:04:05 UTC"] * 9 + ["soon"]
    rows = coerce_timestamps(frame(spark, values)).collect()
    assert sum(r.c is None for r in rows) == 1
