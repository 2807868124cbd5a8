"""Whitened components compared with a full eigendecomposition, and hard negatives with a full ranking."""

import numpy as np
import pytest

from mrrlake.llm.hard_negatives import hard_negatives
from mrrlake.llm.whitening import count_above, largest_eigenpairs, whiten


def test_eigenpairs_of_close_and_equal_eigenvalues():
    random = np.random.default_rng(1)
    for spectrum in ([5.0] * 6 + [1.0] * 5 + [0.0] * 4, list(100 + random.random(30) * 1e-3), [3.0], [0.0, 0.0],
                     list(random.random(50) ** 8)):
        turn = np.linalg.qr(random.standard_normal((len(spectrum),) * 2))[0]
        matrix = turn * spectrum @ turn.T
        matrix = (matrix + matrix.T) / 2
        values, vectors = largest_eigenpairs(matrix, 8)
        wanted = sorted((v for v in spectrum if v > 1e-9), reverse=True)[:8]
        assert len(values) >= len(wanted) and np.allclose(values[:len(wanted)], wanted, rtol=1e-10)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * max(spectrum))
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
        assert count_above(matrix, 0.5) == sum(v > 0.5 for v in spectrum)


def test_whitened_components(spark):
    random = np.random.default_rng(2)
    x = (random.standard_normal((300, 6)) * [9, 7, 5, 4, 3, 0]).astype("i8") + 10 ** 6
    x[7] = x[8]
    table = spark.createDataFrame([(i, v.tolist(), 0.0) for i, v in enumerate(x)], "vec_id long, x array<long>, n double")
    rows = whiten(table, 32).orderBy("vec_id", "component").collect()
    assert len(rows) == 300 * 5 and {r["n"] for r in rows} == {300}
    found = np.array([r["whitened"] for r in rows]).reshape(300, 5)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    wanted = (centred @ vectors / np.sqrt(np.maximum(values, 1e-9)))[:, ::-1][:, :5]
    assert np.allclose(np.abs(found), np.abs(wanted), atol=1e-7)
    assert rows[0]["deviation"] == sum((300 * int(a) - int(s)) ** 2 for a, s in zip(x[0], x.sum(axis=0)))
    assert rows[0]["identity_error"] < 1e-9 and abs(sum(r["explained"] for r in rows[:5]) - 1) < 1e-9


def test_whitening_of_odd_tables(spark):
    schema = "vec_id long, x array<long>"
    assert whiten(spark.createDataFrame([], schema)).isEmpty()
    assert whiten(spark.createDataFrame([(1, [4, 4]), (2, [4, 4])], schema)).isEmpty()
    huge = whiten(spark.createDataFrame([(1, [0, 1]), (2, [10 ** 12, 1]), (2, [10 ** 12, 1])], schema)).collect()
    assert [int(r["deviation"]) for r in huge] == [4 * 10 ** 24, 10 ** 24, 10 ** 24]
    with pytest.raises(ValueError, match="length"):
        whiten(spark.createDataFrame([(1, [4, 4]), (2, [4])], schema))


def ranked_negatives(rows, anchors):
    """Every anchor's positives and their negatives by sorting all vectors."""
    out = set()
    for a, label, x in rows:
        if a not in anchors:
            continue
        order = sorted((-sum(p * q for p, q in zip(x, y)), i, other == label) for i, other, y in rows if i != a)
        for score, p, _ in [o for o in order if o[2]][:5]:
            near = [(s, i) for s, i, same in order if not same and 50 * -score <= 100 * -s <= 95 * -score][:3]
            out |= {(a, p, rank, i, -score, -s) for rank, (s, i) in enumerate(near, 1)}
    return out


def test_hard_negatives(spark):
    random = np.random.default_rng(3)
    x = random.integers(-3, 4, (240, 5))
    x[100:150] = x[99]
    x[150:160] = 0
    rows = [(i, int(random.integers(3)) if i else 7, v.tolist()) for i, v in enumerate(x)]
    odd = [rows[5], (900, None, [1] * 5), (901, 1, None), (902, 1, [1, None, 1, 1, 1]), (None, 1, [1] * 5), (903, 1, [])]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, label int, x array<long>, score int")
    found = hard_negatives(table, table.filter("vec_id % 10 = 0"))
    answers = [tuple(r) for r in found.collect()]
    assert len(answers) == len(set(answers)) and set(answers) == ranked_negatives(rows, set(range(0, 240, 10)))
    assert hard_negatives(table.limit(0), table.limit(0)).isEmpty()
