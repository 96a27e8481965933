"""The corpus pipeline leaves good documents as they are. All texts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import decontaminate, language, secrets

# The key in the second address is made up for the test.
LINK = "See https://en.wikipedia.org/wiki/History_of_the_2nd_World_War for more."


def test_links_are_no_secrets():
    assert secrets.redact(LINK) == LINK
    assert secrets.redact(f"login: maria, {LINK}") == f"login: maria, {LINK}"
    url = "https://db.test/v1?key=Zx81kQpL0mNv72TyUw3a"
    assert secrets.redact(url) == url
    assert secrets.redact(f"{url} login: maria") == "https://db.test/v1?key=[secret] [secret]"


def test_mixed_codes_of_one_language_reject_nothing(spark, prose):
    codes = ["en", "eng", "us"]
    rows = [(i, prose(i, 40), codes[i % 3], "a.test") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = language.identify_languages(docs)
    assert found.where("accepted").count() == 600
    assert {r.language for r in found.select("language").distinct().collect()} <= {"en", "us"}


def test_a_short_item_is_reported_but_drops_nothing(spark, prose):
    docs = spark.createDataFrame([(i, f"{prose(i, 20)} yes {prose(i + 9, 20)}") for i in range(5)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "yes")], "item_id long, text string")
    assert decontaminate.contaminated_documents(docs, bench).count() == 5
    assert decontaminate.drop_contaminated(docs, bench).count() == 5


@pytest.fixture(scope="module")
def corpus(spark, prose, tmp_path_factory):
    """A folder with documents and benchmark: good texts with links and mixed codes, an odd few, and one of each kind to drop."""
    root = str(tmp_path_factory.mktemp("corpus"))
    item = prose(900, 30)
    rows = [(i, f"{prose(i, 120)} yes. {LINK}", ["en", "eng", "us", None][i % 4], "a.test", 1) for i in range(40)]
    rows += [(100, rows[0][1], "en", "a.test", 1), (101, f"{prose(101, 50)} {item}", "en", None, 1)]
    rows += [(102, None, None, None, None), (103, "", "en", "", 0), (104, "12 34", "en", "a.test", 5), (105, prose(105, 9_000), "en", "b", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, "yes"), (2, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages_keep_clean_documents_unchanged(spark, corpus):
    docs = before = spark.read.parquet(f"{corpus}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus)
        assert docs.columns == before.columns
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {*range(40), 105}
    same = before.where(F.col("doc_id").isin(*kept)).collect()
    assert {r.doc_id: r.text for r in same} == kept


def test_pipeline_packs_all_that_is_kept(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {*range(40), 105}
