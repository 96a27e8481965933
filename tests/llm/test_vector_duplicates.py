"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np
import pytest

from tarmac.llm import vector_duplicates


def plain_groups(data, threshold):
    """Links per vector and smallest linked position, from all pairs in double precision."""
    units = data / np.sqrt((data**2).sum(axis=1, keepdims=True))
    near = units @ units.T >= threshold
    np.fill_diagonal(near, False)
    group = np.arange(len(data))
    while True:
        lower = np.minimum(group, np.where(near, group, len(data)).min(axis=1))
        if (lower == group).all():
            return near.sum(axis=1), group
        group = lower


def vectors_with_copies(random, width):
    base = random.standard_normal((500, width))
    noisy = [base[i % 40] + random.standard_normal(width) * random.uniform(0.01, 0.5) for i in range(400)]
    hub = [base[499] + random.standard_normal(width) * 0.1 for _ in range(300)]
    return np.concatenate([base, noisy, hub, base[:30], base[:5] * 1e-30]).astype("f4")


@pytest.mark.parametrize(("width", "kind", "threshold"), [(12, "float", 0.95), (12, "double", 0.8), (1100, "float", 0.95)])
def test_links_match_all_pairs(spark, width, kind, threshold):
    data = vectors_with_copies(np.random.default_rng(width), width)
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(5000, None), (5001, []), (5002, [0.0] * width), (5003, [float("nan")] * width), (5004, [None] * width), (5005, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, f"vec_id long, embedding array<{kind}>").repartition(5)
    found = {r.vec_id: r for r in vector_duplicates.near_duplicate_vectors(table, threshold, 128).collect()}
    links, group = plain_groups(data.astype(float), threshold)
    assert [found[i].n_links for i in range(len(data))] == links.tolist()
    assert [found[i].component_id for i in range(len(data))] == group.tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)
    assert links.max() > 250 and len(found) == len(rows) + len(odd)


def test_repeated_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.1]), (None, [0.0, 1.0]), (2, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = [tuple(r) for r in vector_duplicates.near_duplicate_vectors(table).collect()]
    assert sorted(found, key=str) == sorted(
        [(1, 2, 1, True), (1, 2, 1, False), (None, 2, 1, False), (None, 1, 2, False), (2, 1, 2, True)], key=str
    )
    assert vector_duplicates.near_duplicate_vectors(table.limit(0)).count() == 0


def test_far_blocks_never_meet(spark):
    """Tight groups far from each other: a block meets only itself."""
    random = np.random.default_rng(1)
    data = np.repeat(np.eye(8), 100, axis=0) + random.standard_normal((800, 8)) * 0.01
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "row long, embedding array<double>")
    blocks = vector_duplicates.curve_blocks(table, "f8", 100)
    pairs = vector_duplicates.block_pairs(blocks, 0.95).collect()
    n = blocks.count()
    assert n <= len(pairs) < n * (n + 1) // 4


def test_query_over_tables(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    data = np.array([r.embedding for r in spark.read.parquet(f"{root}/embeddings.parquet").orderBy("vec_id").collect()])
    found = vector_duplicates.run_near_duplicate_vectors(spark, root).orderBy("vec_id").toPandas()
    links, group = plain_groups(data, 0.95)
    assert found.columns.tolist() == ["vec_id", "n_links", "component_id", "kept"]
    assert found.n_links.tolist() == links.tolist()
    assert found.component_id.tolist() == found.vec_id.to_numpy()[group].tolist()
