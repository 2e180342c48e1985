import numpy as np
import pytest
from pyspark.sql import functions as F

from rolegraph.operators import vectors


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5))
    df = spark.createDataFrame([(list(map(float, r)),) for r in x], "f array<double>")
    comps, ratios = vectors.principal_components(df, "f", 3)
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(3):
        v = vecs[:, j]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(comps[:, j], v, atol=1e-8)
        assert comps[np.argmax(np.abs(comps[:, j])), j] > 0
    assert np.allclose(ratios, vals[:3] / vals.sum(), atol=1e-10)
    proj = df.select(*vectors.project(F.col("f"), comps, ["p1", "p2", "p3"])).collect()
    assert np.allclose(np.array([[r.p1, r.p2, r.p3] for r in proj]), x @ comps, atol=1e-8)


def test_pca_line_fixture(spark):
    df = spark.createDataFrame([([10.0, 1.0, 5.0],), ([11.0, 2.0, 5.0],), ([12.0, 3.0, 5.0],)], "f array<double>")
    comps, _ = vectors.principal_components(df, "f", 1)
    got = sorted(r.p for r in df.select(*vectors.project(F.col("f"), comps, ["p"])).collect())
    assert got == pytest.approx([7.7782, 9.1924, 10.6066], abs=1e-4)


def test_kmeans_fixed_point_and_blobs(spark):
    rng = np.random.default_rng(1)
    centres = np.array([[0, 0], [10, 10], [0, 10]], dtype=float)
    pts = np.concatenate([c + rng.normal(scale=0.3, size=(40, 2)) for c in centres])
    df = spark.createDataFrame([(list(map(float, p)),) for p in pts], "p array<double>")
    fitted = np.array(vectors.fit_centres(df, "p", 3))
    assert np.allclose(np.sort(fitted, axis=0), np.sort(centres, axis=0), atol=0.3)
    idx, _ = vectors.nearest_centre(F.col("p"), fitted.tolist())
    labels = np.array([r.c for r in df.select(idx.alias("c")).collect()])
    for i, c in enumerate(fitted):
        assert np.allclose(pts[labels == i].mean(axis=0), c, atol=1e-9)
    assert vectors.kmeans_cost(df, "p", fitted.tolist()) == pytest.approx(
        sum(((pts[labels == i] - c) ** 2).sum() for i, c in enumerate(fitted))
    )
    few = spark.createDataFrame([([1.0, 1.0],), ([1.0, 1.0],), ([2.0, 2.0],)], "p array<double>")
    assert len(vectors.fit_centres(few, "p", 5)) <= 2
