import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.pivot_search import nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int"
FIFTH = "vec_id % 5 = 0"


def nearest_plainly(ids, x, query, k):
    score = x @ x[query]
    order = [i for i in np.lexsort((ids, -score)) if i != query][:k]
    return [(int(ids[i]), score[i]) for i in order]


def test_few_vectors_match_all_pairs(spark):
    """With so few vectors every one is ranked, so the result is exact."""
    rng = np.random.default_rng(1)
    x = (rng.standard_normal((120, 6)) * rng.lognormal(0, 0.5, (120, 1))).astype(np.float32)
    x[40:80] = x[5]
    odd = [None, [], [0.0] * 6, [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [9.0] * 5]
    rows = [(i, v.tolist(), None) for i, v in enumerate(x)] + [(500 + 5 * i, v, 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows + rows[:20] + [(None, rows[0][1], 1)], SCHEMA).repartition(6)
    got = nearest_vectors(table, FIFTH, 7).toPandas()
    assert sorted(set(got["query_id"])) == list(range(0, 120, 5))
    for query, own in got.groupby("query_id"):
        own = own.sort_values("rank")
        want = nearest_plainly(np.arange(120), x.astype(float), query, 7)
        assert list(own["rank"]) == list(range(1, 8)) and list(own["vec_id"]) == [i for i, _ in want]
        assert np.allclose(own["score"], [s for _, s in want], rtol=1e-12)


def test_most_neighbours_are_found_among_many_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 16))
    x = (centres[rng.integers(30, size=6000)] + rng.standard_normal((6000, 16))) * rng.lognormal(0, 0.2, (6000, 1))
    x = x.astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], SCHEMA)
    got = nearest_vectors(table, F.col("vec_id") % 50 == 0).groupBy("query_id").agg(F.collect_list("vec_id").alias("found"))
    found = {r["query_id"]: set(r["found"]) for r in got.collect()}
    hits = [len(found[q] & {i for i, _ in nearest_plainly(np.arange(6000), x.astype(float), q, 20)}) for q in range(0, 6000, 50)]
    assert all(len(f) == 20 for f in found.values()) and np.mean(hits) > 0.95 * 20


def test_too_few_candidates_and_none(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [2.0, 1.0], 1)], SCHEMA)
    assert [tuple(r) for r in nearest_vectors(two, FIFTH).collect()] == [(0, 1, 1, 2.0)]
    assert nearest_vectors(two.where("vec_id = 1"), FIFTH).count() == 0
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), FIFTH).count() == 0
