import numpy as np

from tidemark.llm.near_vectors import near_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((12, 24))
    rows = []
    for i in range(400):
        noise = rng.choice([0, 0.05, 0.12, 0.2]) * rng.standard_normal(24)
        rows.append((i, (base[rng.integers(12)] + noise).astype(np.float32).tolist(), int(rng.integers(3))))
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0], [1.0, 2.0]]
    rows += [(400 + i, v, 1) for i, v in enumerate(odd)] + [(500, rows[0][1], None), (501, rows[0][1], None)]
    got = {r.vec_id: tuple(r) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    x = np.array([r[1] for r in rows[:400]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:400]])
    near = (x @ x.T >= 0.98) & (label[:, None] == label) & ~np.eye(400, dtype=bool)
    group = np.arange(400)
    for _ in range(400):
        group = np.minimum(group, np.where(near, group, 400).min(1))
    assert len(got) == len(rows)
    for i in range(400):
        assert got[i] == (i, near[i].sum(), group[i], group[i] == i)
    assert got[406] == (406, 1, 406, True) and got[407] == (407, 1, 406, False)
    assert all(got[i] == (i, 0, i, True) for i in (*range(400, 406), 500, 501))


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
