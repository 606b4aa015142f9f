"""The vector tree against brute force."""

import numpy as np

from blotter.llm.vector_tree import nearest_vectors


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)) + 3 * rng.normal(size=(20, 16))[rng.integers(0, 20, 3000)]
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16), (9300, [None] + [1.0] * 15), (9400, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(table, "vec_id % 100 = 0").collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(found) == set(range(0, 3000, 100))
    hits = 0
    for query, near in found.items():
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10]
        hits += len({v for v, _ in near.values()} & set(best.tolist()))
        assert sorted(near) == list(range(1, 11))
        assert all(np.isclose(score, distance[v]) for v, score in near.values())
    assert hits >= 0.9 * 10 * len(found)
    assert [v for v, _ in (found[200][k] for k in range(1, 11))] == list(range(100, 110))


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(4)], "vec_id long, embedding array<double>")
    assert [r["vec_id"] for r in nearest_vectors(few, "vec_id = 0").orderBy("rank").collect()] == [1, 2, 3]
    assert nearest_vectors(few.limit(0), "true").count() == 0
