"""Clusters and whitened components of vectors, against plain computations on small tables made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from lakemask.llm import clustering, whitening

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, distance string, v string, component string"


@pytest.fixture(scope="module")
def embeddings(spark, tmp_path_factory):
    """Vectors around a few points, with ties, repeated rows and rows that cannot be used."""
    draw = np.random.default_rng(5)
    points = draw.normal(size=(6, 64))[draw.integers(0, 6, 300)] + draw.normal(size=(300, 64)) * 0.2
    points[100:130] = np.round(points[100:130])
    rows = [(i, p) for i, p in enumerate(points.astype(np.float32).tolist())]
    rows += [rows[3], rows[3], (None, rows[4][1])]
    bad = [None, [], [1.0] * 63, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] + [0.0] * 63]
    folder = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame([(i, v, "x", "x", "x", "x") for i, v in rows] + [(900 + i, v, *"xxxx") for i, v in enumerate(bad)],
                          SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return folder, rows


@pytest.fixture(scope="module")
def no_embeddings(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("no-vectors"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return folder


def test_clusters_equal_a_search_of_all_centroids(spark, embeddings):
    folder, rows = embeddings
    x = np.floor(np.array([v for _, v in rows], float) * 256).astype(np.int64)
    place = [hashlib.sha256(f"2:{i}".encode()).hexdigest() if i is not None else "~" for i, _ in rows]
    centroids = x[sorted(range(len(rows)), key=lambda i: (place[i], x[i].tolist()))[:40]]
    for step in range(6):
        distances = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster, distance = distances.argmin(axis=1), distances.min(axis=1)
        if step < 5:
            centroids = np.array([x[cluster == c].sum(axis=0) // (cluster == c).sum() if (cluster == c).any() else centroids[c]
                                  for c in range(len(centroids))])
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    expected = [(i, c, d, distance[cluster == c].sum(), distance.sum(), names[c])
                for (i, _), c, d in zip(rows, cluster.tolist(), distance.tolist())]
    found = clustering.embedding_clusters(spark, folder).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str((i, c, d, int(s), int(t), n)) for i, c, d, s, t, n in expected)


def test_pivots_never_rule_out_the_nearest_centroid():
    draw = np.random.default_rng(1)
    points, centroids = draw.integers(-3, 4, (2000, 5)), draw.integers(-3, 4, (50, 5))
    pivots = clustering._pivots(centroids, 4)
    cluster, distance = clustering.nearest(points, clustering._to_pivots(points, pivots), centroids, pivots)
    all_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (cluster == all_distances.argmin(axis=1)).all() and (distance == all_distances.min(axis=1)).all()


def test_whitened_components_equal_those_of_the_covariance_matrix(spark, embeddings):
    folder, rows = embeddings
    x = np.floor(np.array([v for _, v in rows], float) * 1024).astype(np.int64) + 100_000
    off = len(x) * x - x.sum(axis=0)
    covariance = (off / len(x)).T @ (off / len(x)) / len(x)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    white = off / len(x) @ vectors / np.sqrt(values)
    found = whitening.embedding_components(spark, folder).toPandas()
    assert len(found) == 8 * len(rows) and set(found.n) == {len(rows)} and found.identity_error.max() < 1e-10
    for component, part in found.groupby("component"):
        assert np.allclose(part.explained, values[component - 1] / np.trace(covariance), rtol=1e-12)
        got, want = part[part.vec_id < 300].sort_values(["vec_id", "whitened"]), white[:, component - 1]
        want = np.concatenate([want[:4], want[[3, 3]], want[4:300]])
        sign = np.sign(got.whitened.to_numpy() @ want)
        assert np.allclose(got.whitened * sign, want, atol=1e-9)
        assert sorted(part.deviation) == sorted((off ** 2).sum(axis=1))


@pytest.mark.parametrize("dim, k", [(1, 3), (5, 8), (40, 40), (300, 8)])
def test_eigenpairs_of_matrices_with_repeated_eigenvalues(dim, k):
    turn = np.linalg.qr(np.random.default_rng(dim).normal(size=(dim, dim)))[0]
    spectrum = np.repeat(np.arange(dim // 2 + 1, 0, -1.0), 2)[:dim]
    matrix = turn * spectrum @ turn.T
    values, vectors = whitening.leading_eigenpairs(lambda columns: matrix @ columns, dim, k)
    assert np.allclose(values, spectrum[:k], rtol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * spectrum[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([([3, 4],)] * 3, "v array<bigint>")
    assert len(whitening.fit(same, 2).values) == 0
    line = spark.createDataFrame([([i, 2 * i],) for i in range(5)], "v array<bigint>")
    assert np.allclose(whitening.fit(line, 2).values, [10])


def test_empty_tables(spark, no_embeddings):
    assert clustering.embedding_clusters(spark, no_embeddings).count() == 0
    assert whitening.embedding_components(spark, no_embeddings).count() == 0
