"""Tables with a row for each fingerprint stay off the driver."""

from tarmac.llm import simhash


def test_fingerprints_are_never_broadcast(spark):
    docs = spark.createDataFrame([(i, f"a b c d e {i}") for i in range(4)], "doc_id long, text string").repartition(2)
    plan = simhash.near_duplicate_groups(docs)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert len(joins) == 4 and all("strategy=merge" in line for line in joins)
