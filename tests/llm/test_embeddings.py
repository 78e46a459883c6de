"""Jobs over embeddings against plain numpy, on rows made up for the tests and on the given tables."""

import math

import numpy as np
import pytest
from table_helpers import tables_dir

from sessionrank.llm import neighbours, vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


def _table(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(folder / "embeddings.parquet"))
    return str(folder)


def _odd_rows(seed=1, n=60, size=6):
    """Vectors with copies, near copies and one of each unusable kind."""
    rng = np.random.default_rng(seed)
    rows = [(i, [float(x) for x in rng.normal(size=size).astype(np.float32)], 0) for i in range(n)]
    rows += [(n + i, rows[i][1], None) for i in range(5)]
    rows += [(n + 5 + i, [*rows[0][1][1:], float(i)], 0) for i in range(5)]
    bad = [None, [], [1.0] * (size - 1) + [None], [math.nan] * size, [math.inf] * size, [1.0] * (size + 1)]
    return rows + [(1000 + i, v, 0) for i, v in enumerate(bad)]


def _usable(rows, size):
    return {i: v for i, v, _ in rows if v is not None and len(v) == size and None not in v and np.isfinite(v).all()}


def test_whitening_of_odd_rows(spark, tmp_path):
    rows = _odd_rows()
    found = whitening.whitened_embeddings(spark, _table(spark, tmp_path, rows)).collect()
    _compare_whitened(found, _usable(rows, 6), 6)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whitening_of_tables(spark, name):
    folder = tables_dir(name)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    _compare_whitened(whitening.whitened_embeddings(spark, folder).collect(), _usable(rows, 64), 8)


def _compare_whitened(found, usable, components):
    ids = list(usable)
    x = np.floor(1024 * np.array([usable[i] for i in ids], float)).astype(int) + 100_000
    n, total = len(ids), x.sum(axis=0)
    centred = x - total / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert sorted((r.vec_id, r.component) for r in found) == sorted((i, k + 1) for i in ids for k in range(components))
    deviation = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, total, strict=True)) for i, row in zip(ids, x, strict=True)}
    assert all(r.deviation == deviation[r.vec_id] and r.n == n and r.identity_error < 1e-9 for r in found)
    for k in range(components):
        mine = {r.vec_id: r.whitened for r in found if r.component == k + 1}
        expected = centred @ directions[:, -1 - k] / np.sqrt(values[-1 - k])
        got = np.array([mine[i] for i in ids])
        assert np.allclose(got, expected * np.sign(got @ expected), atol=1e-9)
    shares = {r.component: r.explained for r in found}
    assert np.allclose([shares[k + 1] for k in range(components)], values[::-1][:components] / values.sum(), rtol=1e-9)


def test_whitening_without_variance(spark, tmp_path):
    for name, rows in (("none", []), ("null", [(1, None, 1)]), ("equal", [(i, [1.0, 2.0], 1) for i in range(4)])):
        (tmp_path / name).mkdir()
        assert whitening.whitened_embeddings(spark, _table(spark, tmp_path / name, rows)).count() == 0


def test_eigenvectors_of_clusters():
    """Eigenvalues that single precision cannot tell apart still get their own vectors."""
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.normal(size=(12, 12)))[0].astype(np.longdouble)
    for _ in range(4):  # a turn that is orthogonal beyond double precision
        turn = turn @ (1.5 * np.eye(12, dtype=np.longdouble) - 0.5 * turn.T @ turn)
    values = np.array([5, 4 + 1e-9, 4, 4 - 1e-9, 3, 2, 2, 1, 1e-3, 1e-3 + 1e-10, 0, 0], np.longdouble)
    got, found = whitening.eigenvectors((turn * values) @ turn.T)
    assert np.allclose(got.astype(float), np.sort(values)[::-1].astype(float), atol=1e-15)
    assert np.abs(found.T @ found - np.eye(12)).max() < 1e-15
    for k in range(4):
        assert abs(abs(found[:, k] @ turn[:, k]) - 1) < 1e-15


def test_exact_products():
    rows = np.array([[2**30, -3], [2**30 - 1, 5], [-(2**30), 7]])
    exact = [[sum(int(a) * int(b) for a, b in zip(x, y, strict=True)) for y in rows.T] for x in rows.T]
    assert whitening.products(rows).tolist() == exact
    assert whitening.deviations(rows, 10**6, np.array([1, 2]))[0] is None


def test_usable_takes_the_most_frequent_length(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [3.0], 0), (3, [4.0], 0)], SCHEMA)
    rows, size = vectors.usable(df, "embedding")
    assert size == 1 and {r.vec_id for r in rows.collect()} == {2, 3}


def _exact_neighbours(usable, count):
    found = {}
    lengths = {i: math.sqrt(math.fsum(x * x for x in v)) for i, v in usable.items()}
    for i in (i for i in usable if i % 50 == 0 and lengths[i]):
        scores = [(math.fsum(a * b for a, b in zip(usable[i], v, strict=True)) / lengths[i] / lengths[j], j) for j, v in usable.items() if j != i and lengths[j]]
        found[i] = sorted(((round(s, 12), j) for s, j in scores), key=lambda x: (-x[0], x[1]))[:count]
    return found


def test_neighbours_of_odd_rows(spark, tmp_path):
    """With many copies, ties go to the smaller id."""
    rows = _odd_rows(n=300)
    rows += [(2000 + i, rows[0][1], 0) for i in range(50)] + [(3000, [0.0] * 6, 0), (None, rows[1][1], 0)]
    got = neighbours.nearest_embeddings(spark, _table(spark, tmp_path, rows)).collect()
    expected = _exact_neighbours(_usable([r for r in rows if r[0] is not None], 6), 5)
    found = {i: [(round(r.score, 12), r.vec_id) for r in sorted(got) if r.query_id == i] for i in expected}
    assert [r["rank"] for r in sorted(got)] == [1, 2, 3, 4, 5] * len(expected)
    assert all(found[i] == expected[i] for i in (0, 2000))
    assert sum(len({*found[i]} & {*expected[i]}) for i in expected) >= 0.9 * 5 * len(expected)


@pytest.mark.parametrize("name", ["sf0.01", "odd", "sf0.1"])
def test_neighbours_found_in_tables(spark, name):
    folder = tables_dir(name)
    usable = _usable([tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()], 64)
    expected = _exact_neighbours(usable, 5)
    got = neighbours.nearest_embeddings(spark, folder).collect()
    found = {(r.query_id, r.vec_id): r.score for r in got}
    wanted = {(i, j): s for i, best in expected.items() for s, j in best}
    assert len(got) == len(wanted)
    assert len(found.keys() & wanted.keys()) >= 0.9 * len(wanted)
    assert all(abs(found[k] - wanted[k]) < 1e-11 for k in found.keys() & wanted.keys())


def test_neighbours_in_split_cells(spark, tmp_path, monkeypatch):
    """Cells dealt over several tasks give the same answer as whole ones."""
    rows = _odd_rows(n=300)
    whole = neighbours.nearest_embeddings(spark, _table(spark, tmp_path, rows)).collect()
    monkeypatch.setattr(vectors, "BLOCK_ENTRIES", 1800)
    assert sorted(neighbours.nearest_embeddings(spark, str(tmp_path)).collect()) == sorted(whole)


def test_neighbours_of_few_rows(spark, tmp_path):
    for name, rows in (("none", []), ("one", [(0, [1.0, 2.0], 1)]), ("two", [(0, [1.0, 2.0], 1), (3, [2.0, 4.0], 1)])):
        (tmp_path / name).mkdir()
        assert neighbours.nearest_embeddings(spark, _table(spark, tmp_path / name, rows)).count() == (name == "two")
