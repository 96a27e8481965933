"""Connected components against a plain union of edges."""

import random

import pytest

from tarmac.operators.graph import connected_components


@pytest.mark.parametrize("kind", ["chain", "random", "dense", "none"])
def test_components_match_a_plain_union(spark, kind):
    rng = random.Random(4)
    size = 60
    edges = {
        "chain": [(i, i + 1) for i in range(size - 1)],
        "random": [(rng.randrange(size), rng.randrange(size)) for _ in range(40)],
        "dense": [(i, j) for i in range(20) for j in range(i)],
        "none": [],
    }[kind]
    group = list(range(size))
    for _ in range(size):
        for a, b in edges:
            group[a] = group[b] = min(group[a], group[b])
    nodes = spark.range(size).toDF("node")
    found = connected_components(nodes, spark.createDataFrame(edges, "src long, dst long"))
    assert dict(found.collect()) == dict(enumerate(group))
