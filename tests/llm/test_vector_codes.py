"""Vector codes against k-means by full distance tables; all vectors are made up."""

import hashlib

import numpy as np

from luxlake.llm.ball_tree import BallTree
from luxlake.llm.vector_codes import encode_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"  # the last one clashes with a result


def test_balls_assign_like_a_full_table():
    rng = np.random.default_rng(1)
    for n, width, spread in ((1, 4, 9), (70, 1, 3), (3000, 4, 2), (3000, 3, 200), (900, 2, 0)):
        x = np.floor(rng.normal(0, spread, (n, width))).astype(np.int64)
        entries = x[:40]
        owner, sums, counts = BallTree(x).nearest(x, entries)
        want = ((x[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
        assert (owner == want).all()
        assert all((sums[k] == x[want == k].sum(axis=0)).all() and counts[k] == (want == k).sum() for k in range(len(entries)))


def _expected(rows, parts=16, entries=64, rounds=2):
    x = np.floor(np.array([r[1] for r in rows], dtype=np.float32).astype(float) * 256).astype(np.int64)
    x = x[np.argsort([r[0] for r in rows], kind="stable")].reshape(len(rows), parts, -1)
    books = [x[:entries, p].copy() for p in range(parts)]
    near = lambda p: ((x[:, p][:, None] - books[p]) ** 2).sum(axis=2)
    for _ in range(rounds):
        for p in range(parts):
            own = near(p).argmin(axis=1)
            for k in set(own):
                books[p][k] = x[own == k, p].sum(axis=0) // (own == k).sum()
    code = np.stack([near(p).argmin(axis=1) for p in range(parts)], axis=1)
    error = sum(near(p).min(axis=1) for p in range(parts))
    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.ravel()).encode()).hexdigest()
    labels = [r[2] for r in sorted(rows, key=lambda r: r[0])]
    total = {label: int(sum(e for e, other in zip(error, labels) if other == label)) for label in set(labels)}
    return [(i, bytes(c.tolist()).hex(), int(e), total[label], digest)
            for i, c, e, label in zip(sorted(r[0] for r in rows), code, error, labels)]


def test_codes_equal_plain_k_means(spark):
    rng = np.random.default_rng(2)
    rows = [(int(i), rng.normal(0, 0.3, 32).tolist(), [None, 1, 2][i % 3], "x") for i in rng.permutation(400)]
    rows += [(1000 + i, rows[i % 3][1], 1, "x") for i in range(30)]  # copies
    odd = [(2000, None, 1, "x"), (-5, [float("nan")] * 32, 1, "x"), (-4, [None] + [0.0] * 31, None, "x"), (-3, [float("inf")] * 32, 2, "x")]
    found = encode_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(3))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(tuple(r) for r in found.collect()) == _expected(rows)


def test_few_empty_and_uneven_vectors(spark):
    few = [(i, [i / 10 + k / 100 for k in range(16)], None, "x") for i in range(3)]
    assert sorted(tuple(r) for r in encode_vectors(spark.createDataFrame(few, SCHEMA)).collect()) == _expected(few)
    uneven = encode_vectors(spark.createDataFrame(few + [(9, [1.0], None, "x"), (None, few[0][1], None, "x")], SCHEMA)).collect()
    assert {r.vec_id: r.error for r in uneven} == {0: 0, 1: 0, 2: 0, 9: None, None: 0}
    assert encode_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert encode_vectors(spark.createDataFrame([(1, None, 1, "x")], SCHEMA)).count() == 0
    assert [r.code for r in encode_vectors(spark.createDataFrame([(1, [0.5] * 3, 1, "x")], SCHEMA)).collect()] == [None]
