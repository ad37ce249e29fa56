import hashlib

import numpy as np

from tidemark.llm.vector_codes import Codebook, encode

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def coded_plainly(rows, entries, rounds):
    """Codes, errors and codebooks with every distance computed."""
    x = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 1024).astype(np.int64).reshape(len(rows), 4, -1)
    first = np.argsort([r[0] for r in rows], kind="stable")[:entries]
    books = [x[first, p].copy() for p in range(4)]

    def assign():
        apart = [((x[:, p, None] - books[p]) ** 2).sum(2) for p in range(4)]
        return [a.argmin(1) for a in apart], sum(a.min(1) for a in apart)

    for _ in range(rounds):
        found, _ = assign()
        for p in range(4):
            for e in set(found[p]):
                own = x[found[p] == e, p]
                books[p][e] = [int(s) // len(own) for s in own.sum(0)]
    found, error = assign()
    codes = ["".join(f"{found[p][i]:02x}" for p in range(4)) for i in range(len(rows))]
    return codes, error, hashlib.sha256(",".join(str(v) for b in books for v in b.ravel()).encode()).hexdigest()


def test_search_finds_the_first_of_the_nearest_entries():
    rng = np.random.default_rng(3)
    for low, high in ((-3, 3), (-400, 400), (-2 ** 25, 2 ** 25)):
        book = Codebook(rng.integers(low, high, (256, 5)))
        points = np.r_[rng.integers(low, high, (2000, 5)), book.entries]
        apart = ((points[:, None] - book.entries) ** 2).sum(2)
        entry, distance = book.nearest(points)
        assert (entry == apart.argmin(1)).all() and (distance == apart.min(1)).all()


def test_codes_match_a_plain_version(spark):
    rng = np.random.default_rng(4)
    rows = [(int(i), rng.standard_normal(8).round(1).tolist(), [None, 1, 2][i % 3]) for i in rng.permutation(600)]
    rows += [(700 + i, rows[0][1], 1) for i in range(40)]
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1.0] * 7]
    table = spark.createDataFrame(rows + [(-1 - i, v, 1) for i, v in enumerate(odd)], SCHEMA).repartition(5)
    got = {r.vec_id: r for r in encode(table, entries=32, rounds=3).collect()}
    codes, error, digest = coded_plainly(rows, 32, 3)
    assert len(got) == len(rows)
    for (vec_id, _, label), code, own in zip(rows, codes, error, strict=True):
        total = sum(int(e) for e, r in zip(error, rows, strict=True) if r[2] == label)
        assert tuple(got[vec_id]) == (vec_id, code, own, total, digest)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0, 3.0], 1), (1, [1.0, 2.0, 3.0], 1), (2, [0.0, 0.0, 0.0], None)], SCHEMA)
    assert [(r.vec_id, r.error) for r in encode(few).orderBy("vec_id").collect()] == [(1, 0), (1, 0), (2, 0)]
    assert encode(spark.createDataFrame([], SCHEMA)).count() == 0
