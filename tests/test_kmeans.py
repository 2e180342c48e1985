"""One k-means loop for all numbers of clusters, on made-up points."""

import numpy as np
from pyspark.sql import functions as F

from rolegraph.operators import vectors
from rolegraph.operators.vectors import fit_kmeans, hash_sample, kmeans_elbow, kmeans_fits


def frame(spark, points, parts=3):
    return spark.createDataFrame([(i, list(map(float, p))) for i, p in enumerate(points)], "id long, point array<double>").repartition(parts)


def nearest(points, centres):
    return ((points[:, None] - np.array(centres)) ** 2).sum(axis=2)


def test_every_centre_is_the_mean_of_its_points(spark):
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(c, 0.3, (60, 3)) for c in ((0, 0, 0), (4, 0, -900), (0, 5, 2), (4, 5, 2))])
    fits = fit_kmeans(frame(spark, points), "point", range(1, 12))
    for k, centres in fits.items():
        assert len(centres) == k and centres == sorted(centres)
        near = nearest(points, centres).argmin(axis=1)
        np.testing.assert_allclose(centres, [points[near == c].mean(axis=0) for c in range(k)], atol=1e-9)
    assert nearest(points, fits[4]).min(axis=1).max() < 4


def test_fits_do_not_depend_on_partitions_or_order(spark):
    points = np.random.default_rng(8).random((3000, 2)) * 1e3
    one = fit_kmeans(frame(spark, points, 1), "point", [3, 9])
    assert one == fit_kmeans(frame(spark, points, 17).orderBy(F.desc("id")), "point", [3, 9])


def test_rounds_take_no_more_tasks_than_points_keep_busy(spark, monkeypatch):
    taken = []
    sums = vectors._round_sums

    def counted(points, *args):
        taken.append(points.rdd.getNumPartitions())
        return sums(points, *args)

    monkeypatch.setattr(vectors, "_round_sums", counted)
    points = np.random.default_rng(5).random((5000, 2))
    one = fit_kmeans(frame(spark, points, 40), "point", [3])
    assert set(taken) == {1}
    taken.clear()
    monkeypatch.setattr(vectors, "TASK_ROWS", 1000)
    assert fit_kmeans(frame(spark, points, 40), "point", [3]) == one
    assert set(taken) == {5}


def test_most_rounds_need_no_pass_over_the_points(spark, monkeypatch):
    passes = []
    sums = vectors._round_sums
    monkeypatch.setattr(vectors, "_round_sums", lambda *args: passes.append(1) or sums(*args))
    points = np.random.default_rng(4).random((6000, 2)).round(2)
    few = fit_kmeans(frame(spark, points), "point", [2, 12])
    n = len(passes)
    monkeypatch.setattr(vectors, "BORDER_ROWS", 0)
    assert fit_kmeans(frame(spark, points), "point", [2, 12]) == few
    assert 3 * n < len(passes) - n


def test_few_equal_and_no_points(spark):
    few = frame(spark, [(1, 1), (1, 1), (2, 0), (1, 1)])
    assert fit_kmeans(few, "point", [1, 2, 5]) == {1: [[1.25, 0.75]], 2: [[1, 1], [2, 0]], 5: [[1, 1], [2, 0]]}
    assert fit_kmeans(few.limit(0), "point", [2]) == {2: []}
    assert fit_kmeans(frame(spark, [(0, 0)] * 3), "point", [2]) == {2: [[0, 0]]}


def test_elbow_scores_all_points_with_centres_of_the_sample(spark):
    points = np.random.default_rng(1).random((400, 2))
    df = frame(spark, points)
    chosen = [r.id for r in df.where(hash_sample(F.col("id"), 0.1, 99)).collect()]
    assert 20 < len(chosen) < 70
    got = {r.k: r for r in kmeans_elbow(df, "point", "id", [2, 5, 80]).collect()}
    assert got[5].centers == fit_kmeans(df.where(F.col("id").isin(chosen)), "point", [5])[5]
    assert got[80].centers == fit_kmeans(df, "point", [80])[80]
    for r in got.values():
        np.testing.assert_allclose(r.cost, nearest(points, r.centers).min(axis=1).sum())
    fits = {(r.k, r.cluster): r for r in kmeans_fits(df, "point", [2, 5]).collect()}
    assert len(fits) == 7 and sum(r["size"] for (k, _), r in fits.items() if k == 5) == 400
