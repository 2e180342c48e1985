"""Vector analytics on ``array<double>`` features: PCA and k-means.

MLlib computes the covariance (PCA). k-means is a loop of one job per round that
serves all numbers of clusters at once. The driver only holds model-sized state
(a d x d covariance, k centres). Results are deterministic: components get a
sign rule, clusters are numbered by their sorted centres, and sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType


def _vectors(df: DataFrame, features: str) -> DataFrame:
    return df.select(array_to_vector(F.col(features)).alias("_v"))


def principal_components(df: DataFrame, features: str, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Leading ``k`` unit eigenvectors of the mean-centred covariance of ``features``.

    Returns (components as a d x k array, explained variance ratio of every
    component up to k). Each component is signed so that its largest-magnitude
    entry is positive.
    """
    model = PCA(k=k, inputCol="_v", outputCol="_p").fit(_vectors(df, features))
    pc = model.pc.toArray().copy()
    for j in range(pc.shape[1]):
        col = pc[:, j]
        if col[int(np.argmax(np.abs(col)))] < 0:
            pc[:, j] = -col
    return pc, np.asarray(model.explainedVariance.toArray())


def pca_variance_curve(spark: SparkSession, df: DataFrame, features: str, max_k: int = 9) -> DataFrame:
    """Explained and cumulative variance ratio for k = 1..max_k, from one fit."""
    _, ratios = principal_components(df, features, max_k)
    cum = np.cumsum(ratios)
    rows = [(k + 1, float(ratios[k]), float(min(cum[k], 1.0))) for k in range(len(ratios))]
    schema = StructType(
        [StructField("k", IntegerType()), StructField("explained", DoubleType()), StructField("cumulative", DoubleType())]
    )
    return spark.createDataFrame(rows, schema)


def project(features: Column, components: np.ndarray, names: Sequence[str]) -> list[Column]:
    """Uncentred dot products of ``features`` with each component, as columns.

    The loadings are literals in the expression, so the projection stays in
    generated code with no model broadcast or Python round trip.
    """
    out = []
    for j, name in enumerate(names):
        terms = [features[i] * F.lit(float(components[i, j])) for i in range(components.shape[0])]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        out.append(total.alias(name))
    return out


#: Distinct points that the start of a fit is chosen from.
START_ROWS = 4096
#: Points that one task of a round takes. With fewer, a round is mostly the start of tasks.
TASK_ROWS = 20_000
#: Points near the borders of clusters that a pass brings to the driver for one k, about; never more than four times as many.
BORDER_ROWS = 16_384
#: Rows whose whole numbers are added up at once: below 2**53, so exact in doubles.
EXACT_ROWS = 1 << 22
#: Numbers are added up as whole multiples of this share of a power of two above the largest one.
UNIT = 2.0**-30


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each centre, added up dimension by dimension."""
    total = np.zeros((len(points), len(centres)))
    for x, c in zip(points.T, centres.T):
        total += (x[:, None] - c) ** 2
    return total


def _start(sample: np.ndarray, k: int, seed: int) -> np.ndarray:
    """``k`` of the sample's points, each drawn by its squared distance to those before it, then moved
    to the middle of the sample's points nearest to them until they rest."""
    rng = np.random.default_rng([seed, k])
    chosen = [int(rng.integers(len(sample)))]
    while len(chosen) < min(k, len(sample)):
        far = _squares(sample, sample[chosen]).min(axis=1)
        chosen.append(int(rng.choice(len(sample), p=far / far.sum())) if far.sum() > 0 else len(chosen))
    centres = sample[chosen]
    for _ in range(100):
        near = _squares(sample, centres).argmin(axis=1)
        size = np.bincount(near, minlength=len(centres))
        sums = np.stack([np.bincount(near, x, len(centres)) for x in sample.T], axis=1)
        moved = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
        if np.array_equal(moved, centres):
            break
        centres = moved
    return centres


def _slack(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """How far all centres may move before a point can change its nearest one."""
    squares = _squares(points, centres)
    if squares.shape[1] < 2:
        return np.full(len(points), np.inf)
    two = np.sqrt(np.partition(squares, 1, axis=1)[:, :2])
    return (two[:, 1] - two[:, 0]) / 2


def _round_sums(
    points: DataFrame, features: str, centres: dict[int, np.ndarray], scale: float, bands: dict[int, float], limit: int
) -> DataFrame:
    """For each k, centre and dimension: how many points are nearest, and the sum of their coordinates.

    Coordinates are split into two whole numbers, so sums do not depend on the
    order or partitioning of the points. ``far`` is the farthest of these points.
    The row of the first dimension also has the ``border``: the centre's points
    with less slack than the k's band, each as its number of copies and its
    coordinates. It is not ``listed`` where a task has more than ``limit`` of them.
    """
    width = len(next(iter(centres.values()))[0])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = {k: np.zeros(len(c), np.int64) for k, c in centres.items()}
        sums = {k: np.zeros((2, len(c), width), np.int64) for k, c in centres.items()}
        far = {k: [(-1.0, [0.0] * width)] * len(c) for k, c in centres.items()}
        border = {k: np.zeros((0, width + 1)) for k in centres}
        listed = dict.fromkeys(centres, True)
        for rows in (part for batch in batches for part in _slices(batch, width)):
            high = np.rint(rows / (scale * UNIT))
            parts = high, np.rint((rows / (scale * UNIT) - high) / UNIT)
            for k, own in centres.items():
                squares = _squares(rows, own)
                near = squares.argmin(axis=1)
                if listed[k] and bands[k] > 0:
                    close = _slack(rows, own) < bands[k]
                    border[k] = np.concatenate([border[k], np.column_stack([near[close], rows[close]])])
                    listed[k] = len(border[k]) <= limit
                squares = squares[np.arange(len(rows)), near]
                n[k] += np.bincount(near, minlength=len(own))
                for total, part in zip(sums[k], parts):
                    total += np.stack([np.bincount(near, x, len(own)) for x in part.T], axis=1).astype(np.int64)
                most = np.full(len(own), -1.0)
                np.maximum.at(most, near, squares)
                ends = np.flatnonzero(squares == most[near])
                order = ends[np.lexsort((*rows[ends].T[::-1], squares[ends]))]
                last = np.full(len(own), -1)
                last[near[order]] = order
                for c in np.flatnonzero(last >= 0):
                    far[k][c] = max(far[k][c], (float(squares[last[c]]), rows[last[c]].tolist()))

        def of_border(k: int, c: int, d: int) -> list[float]:
            if d or not listed[k]:
                return []
            different, copies = np.unique(border[k][border[k][:, 0] == c, 1:], axis=0, return_counts=True)
            return np.column_stack([copies, different]).ravel().tolist()

        rows = [(k, c, d, n[k][c], sums[k][0, c, d], sums[k][1, c, d], far[k][c][0], far[k][c][1], of_border(k, c, d), listed[k])
                for k, own in centres.items() for c in range(len(own)) for d in range(width)]
        columns = list(zip(*rows))
        types = [pa.int32()] * 3 + [pa.int64()] * 3 + [pa.float64()] + [pa.list_(pa.float64())] * 2 + [pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array(map(_plain, x), t) for x, t in zip(columns, types)],
                                         ["k", "cluster", "dim", "n", "high", "low", "far", "point", "border", "listed"])

    schema = ("k int, cluster int, dim int, n long, high long, low long, far double, point array<double>,"
              " border array<double>, listed boolean")
    return points.select(features).mapInArrow(add_up, schema).groupBy("k", "cluster", "dim").agg(
        F.sum("n").alias("n"), F.sum(F.col("high").cast("decimal(20,0)")).alias("high"),
        F.sum(F.col("low").cast("decimal(20,0)")).alias("low"), F.max(F.struct("far", "point")).alias("far"),
        F.flatten(F.collect_list("border")).alias("border"), F.min("listed").alias("listed"))


def _slices(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return (rows[first:first + EXACT_ROWS] for first in range(0, len(rows), EXACT_ROWS))


def _plain(value):
    return value.item() if isinstance(value, np.generic) else value


def _whole(points: np.ndarray, scale: float) -> np.ndarray:
    """Coordinates as whole multiples of ``scale * UNIT**2``, as :func:`_round_sums` adds them up."""
    high = np.rint(points / (scale * UNIT))
    low = np.rint((points / (scale * UNIT) - high) / UNIT)
    return high.astype(np.int64).astype(object) * int(1 / UNIT) + low.astype(np.int64).astype(object)


def _middles(size: np.ndarray, sums: np.ndarray, scale: float) -> np.ndarray:
    """The middle of each centre's points; zeros for a centre without points."""
    unit = Fraction(UNIT) ** 2 * Fraction(scale)
    return np.array([[float(x * unit / n) if n else 0.0 for x in own] for n, own in zip(size, sums)])


def _next_rounds(
    rows: list[Row], centres: np.ndarray, scale: float, band: float, seen: set[bytes]
) -> tuple[np.ndarray, bool]:
    """The centres after this pass and all rounds that need no other one, and whether they rest.

    While no centre has moved as far as the band, only points of the border can
    have changed their nearest centre. Their moves are taken off one sum and
    added to another, so these rounds are the same as over all points. A centre
    without points goes to the farthest point of all, which takes a pass.
    """
    size, sums = np.zeros(len(centres), object), np.zeros(centres.shape, object)
    border, near = [np.zeros((0, centres.shape[1] + 1))], []
    for r in rows:
        size[r["cluster"]] = r["n"]
        sums[r["cluster"], r["dim"]] = int(r["high"]) * int(1 / UNIT) + int(r["low"])
        if r["border"]:
            border.append(np.reshape(r["border"], (-1, centres.shape[1] + 1)))
            near += [r["cluster"]] * len(border[-1])
    border, near = np.concatenate(border), np.array(near, int)
    copies, border = border[:, 0].astype(np.int64).astype(object), border[:, 1:]
    whole = _whole(border, scale) * copies[:, None]
    moved = _middles(size, sums, scale)
    farthest = sorted({(r["far"]["far"], tuple(r["far"]["point"])) for r in rows if r["far"]["far"] > 0}, reverse=True)
    for empty, (_, point) in zip(np.flatnonzero(size == 0), farthest):
        moved[empty] = point
    passed, last = centres, centres
    while True:
        # A round that comes to centres seen before only swaps points that are equally near.
        if np.array_equal(moved, last) or moved.tobytes() in seen:
            return moved, True
        seen.add(moved.tobytes())
        last = moved
        # A tenth of the band is left for rounding.
        if not all(r["listed"] for r in rows) or np.sqrt(((last - passed) ** 2).sum(axis=1).max()) >= 0.9 * band:
            return last, False
        now = _squares(border, last).argmin(axis=1)
        switched = np.flatnonzero(now != near)
        for at, sign in ((near[switched], -1), (now[switched], 1)):
            np.add.at(size, at, sign * copies[switched])
            np.add.at(sums, at, sign * whole[switched])
        if not size.all():
            return last, False
        near, moved = now, _middles(size, sums, scale)


def fit_kmeans(df: DataFrame, features: str, ks: Sequence[int], seed: int = 1) -> dict[int, list[list[float]]]:
    """k-means centres (squared Euclidean) for every k, fitted to a fixed point, sorted ascending.

    Each centre is the mean of the points nearest to it. With fewer distinct
    points than k, each distinct point is a centre; without points there are none.

    All k advance in the same jobs, until each rests. A job is one pass over the
    points. It also brings a bounded number of points near the borders of clusters
    to the driver, which is all that the next rounds depend on while centres move
    little, so most rounds need no pass of their own. Starts are
    chosen from the ``START_ROWS`` distinct points with the lowest hashes, and
    sums are exact, so a fit depends on the points and the seed alone: not on
    their order, their number of partitions or the cluster. Points are never
    sorted. A fit can take many passes, so points are first dealt over as many
    tasks as they keep busy.
    """
    given = df.select(F.col(features).cast("array<double>").alias(features)).persist()
    count = given.count()
    tasks = max(1, -(-count // TASK_ROWS))
    points = given.repartition(tasks).persist()
    try:
        # Hashes in single precision, then order by value: the last digits of a point change neither.
        rough = F.xxhash64(F.col(features).cast("array<float>"))
        lowest = points.distinct().orderBy(rough, features).limit(START_ROWS).collect()
        if not lowest:
            return {k: [] for k in ks}
        sample = np.array(sorted(r[0] for r in lowest))
        largest = points.select(F.array_max(F.transform(features, F.abs)).alias("x")).agg(F.max("x")).first()[0]
        scale = 2.0 ** np.ceil(np.log2(largest or 1.0))
        resting = {k: sample for k in ks if k >= len(sample) and len(sample) < START_ROWS}
        active = {k: _start(sample, k, seed) for k in ks if k not in resting}
        seen: dict[int, set[bytes]] = {k: set() for k in active}
        share = min(0.1, BORDER_ROWS / max(count, 1))
        while active:
            bands = {k: float(np.quantile(_slack(sample, c), share)) if len(c) > 1 else 0.0 for k, c in active.items()}
            # A band must be far wider than the rounding of distances.
            bands = {k: band if band > scale * UNIT else 0.0 for k, band in bands.items()}
            rows = _round_sums(points, features, active, scale, bands, -(-4 * BORDER_ROWS // tasks)).collect()
            for k, centres in list(active.items()):
                active[k], rests = _next_rounds([r for r in rows if r["k"] == k], centres, scale, bands[k], seen[k])
                if rests:
                    resting[k] = active.pop(k)
    finally:
        points.unpersist()
        given.unpersist()
    return {k: sorted(map(list, resting[k].tolist())) for k in ks}


def fit_centres(df: DataFrame, features: str, k: int, seed: int = 1) -> list[list[float]]:
    """The centres of :func:`fit_kmeans` for one k."""
    return fit_kmeans(df, features, [k], seed)[k]


def centres_frame(spark: SparkSession, centres: Sequence[Sequence[float]]) -> DataFrame:
    """Centres as ``(cluster, dim, value)`` rows, dims counted from 1."""
    rows = [(i, d + 1, float(v)) for i, c in enumerate(centres) for d, v in enumerate(c)]
    schema = StructType(
        [StructField("cluster", IntegerType()), StructField("dim", IntegerType()), StructField("value", DoubleType())]
    )
    return spark.createDataFrame(rows, schema)


def _sq_dist(features: Column, centre: Sequence[float]) -> Column:
    total = None
    for i, v in enumerate(centre):
        d = features[i] - F.lit(float(v))
        total = d * d if total is None else total + d * d
    return total


def nearest_centre(features: Column, centres: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(index of the nearest centre, squared distance to it), ties to the lower index.

    The centres are literals in the expression, so assignment is a narrow,
    code-generated projection.
    """
    best = F.least(*[_sq_dist(features, c) for c in centres]) if len(centres) > 1 else _sq_dist(features, centres[0])
    index = F.lit(len(centres) - 1)
    for i in range(len(centres) - 2, -1, -1):
        index = F.when(_sq_dist(features, centres[i]) == best, F.lit(i)).otherwise(index)
    return index.cast("int"), best


def kmeans_cost(df: DataFrame, features: str, centres: Sequence[Sequence[float]]) -> float:
    """Sum over all rows of the squared distance to the nearest centre."""
    _, d = nearest_centre(F.col(features), centres)
    return float(df.agg(F.sum(d)).first()[0] or 0.0)


def kmeans_fits(df: DataFrame, features: str, ks: Sequence[int] = range(2, 20), seed: int = 1) -> DataFrame:
    """k-means on all points for each k: ``(k, cluster, center, size, cost)``.

    Clusters are numbered from 0 in ascending order of their centres; ``cost``
    is the sum of the squared distances of a cluster's points to its centre.
    One pass over the points serves all k.
    """
    return _fitted_clusters(df, features, fit_kmeans(df, features, ks, seed))


def _fitted_clusters(df: DataFrame, features: str, centres: dict[int, list[list[float]]]) -> DataFrame:
    def distance(centre: Column) -> Column:
        squares = F.zip_with(F.col(features), centre, lambda x, y: (x - y) * (x - y))
        return F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)

    placed = []
    for k, own in centres.items():
        given = F.array(*(F.array(*map(F.lit, c)) for c in own))
        nearest = F.array_min(F.transform(given, lambda c, i: F.struct(distance(c).alias("distance"), i.alias("at"))))
        placed.append(F.struct(F.lit(k).alias("k"), nearest["at"].alias("at"), nearest["distance"].alias("distance")))
    members = df.select(F.explode(F.array(*placed)).alias("m")).groupBy("m.k", "m.at").agg(
        F.count("*").alias("size"), F.sum("m.distance").alias("cost"))
    named = df.sparkSession.createDataFrame(
        [(k, i, c) for k, own in centres.items() for i, c in enumerate(own)], "k int, at int, center array<double>")
    order = Window.partitionBy("k").orderBy("at")
    return members.join(named, ["k", "at"]).select(
        "k", (F.row_number().over(order) - 1).alias("cluster"), "center", "size", "cost")


def hash_sample(ids: Column, fraction: float, seed: int) -> Column:
    """Whether a row is in the sample: its id's hash with the seed is among the lowest ``fraction``."""
    number = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), ids.cast("string"))), 1, 8), 16, 10).cast("double")
    return number < fraction * 2**32


def kmeans_elbow(
    df: DataFrame, features: str, row_id: str, ks: Sequence[int] = range(2, 20), fraction: float = 0.1,
    sample_seed: int = 99, seed: int = 1,
) -> DataFrame:
    """``(k, centers, cost)`` of k-means for each k: fitted on a sample, scored on every row.

    The sample is chosen by a hash of ``row_id``, so it is the same whatever the
    order of the rows. A k with more centres than the sample has distinct points
    is fitted on all points. Centres are sorted; ``cost`` is the sum of the
    squared distances of all points to their nearest centre.
    """
    sample = df.where(hash_sample(F.col(row_id), fraction, sample_seed)).select(features).persist()
    distinct = sample.distinct().count()
    centres = fit_kmeans(sample, features, [k for k in ks if k <= distinct], seed)
    if len(centres) < len(ks):
        centres |= fit_kmeans(df, features, [k for k in ks if k > distinct], seed)
    sample.unpersist()
    centres = {k: c for k, c in centres.items() if c}
    if not centres:
        return df.sparkSession.createDataFrame([], "k int, centers array<array<double>>, cost double")
    costs = {r["k"]: r["cost"] for r in _fitted_clusters(df, features, centres).groupBy("k").agg(F.sum("cost").alias("cost")).collect()}
    rows = [(int(k), centres[k], float(costs[k])) for k in sorted(centres)]
    return df.sparkSession.createDataFrame(rows, "k int, centers array<array<double>>, cost double")
