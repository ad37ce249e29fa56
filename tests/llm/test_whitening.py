import numpy as np

from tidemark.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def test_components_match_an_eigendecomposition(spark):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((300, 6)) * [5, 3, 2, 1, 0.5, 0.2] @ np.linalg.qr(rng.standard_normal((6, 6)))[0] + 40
    rows = [(i, v.astype(np.float32).tolist(), 0) for i, v in enumerate(x)]
    copies = [(1000 + i, rows[7][1], 0) for i in range(200)]
    odd = [(2000 + i, v, 0) for i, v in enumerate([None, [], [None] * 6, [float("nan")] * 6, [1.0] * 5])]
    got = whiten(spark.createDataFrame(rows + copies + odd, SCHEMA).repartition(4), 4).toPandas()
    whole = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(whole, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = (n * fit - sums) / n
    value, axes = np.linalg.eigh(centred.T @ centred / n)
    value, axes = value[::-1], axes[:, ::-1]
    assert len(got) == 4 * 500 and got["identity_error"].max() < 1e-9 and set(got["n"]) == {n}
    for k in range(4):
        own = got[got["component"] == k + 1].set_index("vec_id")
        want = (n * whole - sums) / n @ axes[:, k] / np.sqrt(value[k])
        have = own.loc[range(300), "whitened"].to_numpy()
        assert min(abs(have - want).max(), abs(have + want).max()) < 1e-9
        assert np.allclose(own["explained"], value[k] / value.sum())
        assert (own.loc[range(300), "deviation"] == ((n * whole - sums) ** 2).sum(1)).all()
        assert (own.loc[range(1000, 1200), "whitened"] == have[7]).all()


def test_dependent_and_constant_dimensions_are_no_components(spark):
    rng = np.random.default_rng(8)
    a, b = rng.integers(-50, 50, (2, 200))
    rows = [(i, [float(x), float(y), float(x + y), 3.0], 0) for i, (x, y) in enumerate(zip(a, b, strict=True))]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert set(got["component"]) == {1, 2} and got["identity_error"].max() < 1e-6


def test_equal_or_no_vectors_give_no_row(spark):
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
