from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import whitening
from ledgerline.llm.queries import whitened_embeddings


def matrices() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    turned = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    return {
        "random": np.linalg.qr(rng.normal(size=(3000, 64)), "r"),
        "one": np.array([[3.0]]),
        "zero": np.zeros((5, 5)),
        "equal values": np.linalg.qr(np.diag([5.0] * 12 + [3.0] * 12 + [1e-3] * 16) @ turned, "r"),
        "values over twelve decades": np.linalg.qr(np.diag(np.logspace(0, -12, 40)) @ turned, "r"),
        "fewer rows than columns": np.linalg.qr(rng.normal(size=(90, 5)) @ rng.normal(size=(5, 30)), "r"),
        "almost equal values": np.diag(np.abs(np.arange(-10.0, 11)) + 1e-3) + np.diag(np.ones(20), 1),
    }


@pytest.mark.parametrize("name", matrices())
def test_directions_of_a_matrix(name):
    matrix = matrices()[name]
    values, directions = whitening.principal_directions(matrix)
    want = np.linalg.svd(matrix)[1]
    assert len(values) == np.count_nonzero(want > 1e-13 * want[0])
    assert np.allclose(values, want[: len(values)], rtol=1e-9, atol=0)
    assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-9)
    assert np.allclose(matrix.T @ (matrix @ directions), directions * values**2, atol=1e-12 * max(want[0], 1) ** 2)


def check(got: list, vectors: dict[int, list], components: int) -> None:
    """Holds whitened rows against a dense eigenvalue solver, either sign of a component allowed."""
    x = np.array([[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for v in vectors.values()], object)
    n, sums = len(x), x.sum(0)
    far = (x * n - sums).astype(object)
    values, directions = np.linalg.eigh(np.cov(x.astype(float).T, bias=True))
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    want = (far / n).astype(float) @ directions / np.sqrt(values)
    at = {key: i for i, key in enumerate(vectors)}
    found = np.zeros_like(want)
    assert len(got) == found.size
    for r in got:
        i, c = at[r.vec_id], r.component - 1
        found[i, c] = r.whitened
        assert r.n == n and r.deviation == (far[i] ** 2).sum()
        assert r.explained == pytest.approx(values[c] / np.trace(np.cov(x.astype(float).T, bias=True)), rel=1e-6)
        assert 0 <= r.identity_error < 1e-9
    assert np.allclose(found * np.sign((found * want).sum(0)), want, atol=1e-6)


def test_embeddings_equal_a_dense_solver(spark, odd):
    stored = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    check(whitened_embeddings(spark, odd).collect(), {r.vec_id: r.embedding for r in stored if r.embedding}, 32)


def test_odd_vectors(spark, tmp_path):
    rng = np.random.default_rng(4)
    good = {i: v for i, v in enumerate(rng.normal(size=(300, 3)).round(3).tolist())}
    bad = [None, [], [1.0, None, 2.0], [math.nan, 0.0, 0.0], [0.0, -math.inf, 0.0], [5.0, 5.0]]
    rows = [*good.items(), *[(1000 + i, v) for i, v in enumerate(bad)]]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_embeddings(spark, str(tmp_path)).collect()
    check(got, good, 32)


@pytest.mark.parametrize("rows", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 9, [None]])
def test_vectors_without_spread_have_no_components(spark, tmp_path, rows):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id long, embedding array<float>")
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).count() == 0


def test_many_triangles_and_long_distances(spark, monkeypatch):
    monkeypatch.setattr(whitening, "TRIANGLES", 2)
    entry = ((F.xxhash64("id", F.lit(7)) % 2_000_000_000), (F.xxhash64("id") % 1000))
    df = spark.range(3000, numPartitions=9).select(F.array(*entry).alias("x"))
    learned = whitening.learn_whitening(df, 2)
    assert whitening.identity_error(df, learned) < 1e-9
    # The squared distance of such far vectors does not fit in a long.
    assert df.select(whitening.whitened(F.col("x"), learned).alias("w")).where("w.deviation IS NULL").count() > 2000
