"""Approximate nearest neighbours by inner product, with balanced posting lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolegraph.llm.common import stored

#: Vectors that the lists' centres are learned from: those with the lowest hashes, at most this number.
FIT_ROWS = 100_000
#: Sampled vectors that a centre is the mean of, at least. Each task holds all centres and their graph.
ROWS_PER_CENTRE = 8
#: Numbers in the vectors, and in the queries, that one task compares at a time.
PART_VALUES = 1 << 20


def balanced_centres(points: np.ndarray, lists: int, seed: int = 3) -> np.ndarray:
    """Centres of groups of equal size, from halving the points again and again.

    Each group is split across the line between two centres at the median.
    """
    rng, groups = np.random.default_rng(seed), [points]
    while len(groups) < lists and len(groups[0]) > 1:
        group = groups.pop(0)  # the largest, as halves are appended in order
        a, b = group[rng.choice(len(group), 2, replace=False)]
        for _ in range(4):
            order = np.argsort(group @ (b - a), kind="stable")
            half = len(group) // 2
            a, b = group[order[:half]].mean(axis=0), group[order[half:]].mean(axis=0)
        groups += [group[order[half:]], group[order[:half]]]
    return np.stack([g.mean(axis=0) for g in groups])


class CentreGraph:
    """Centres, each linked to others in all directions, near and far.

    A centre is linked to another unless one of its nearer links is closer to
    that other than itself. So from any centre some link leads nearer to any
    other one, and no group of centres is out of reach, however far it lies.
    """

    def __init__(self, centres: np.ndarray):
        self.centres = centres.astype(np.float32)
        self.squares = (self.centres**2).sum(axis=1)
        links = [self._links_of(k) for k in range(len(centres))]
        self.counts = np.array([len(x) for x in links])
        self.starts = np.cumsum(self.counts) - self.counts
        self.links = np.concatenate(links).astype(np.int64)
        middle = self.centres - self.centres.mean(axis=0)
        self.entry = int((middle**2).sum(axis=1).argmin())

    def _from(self, k: int, others: np.ndarray) -> np.ndarray:
        return self.squares[others] + self.squares[k] - 2 * self.centres[others] @ self.centres[k]

    def _links_of(self, k: int) -> np.ndarray:
        left = np.delete(np.arange(len(self.centres)), k)
        far = self._from(k, left)
        order = np.argsort(far, kind="stable")
        left, far, links = left[order], far[order], []
        while len(left):
            links.append(left[0])
            apart = self._from(left[0], left[1:]) >= far[1:]
            left, far = left[1:][apart], far[1:][apart]
        return np.array(links, np.int64)

    def near(self, points: np.ndarray, ratio: float, least: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each point its near centres, nearest first, and how far they are.

        Near are the ``least`` nearest and all within ``ratio`` of the nearest.
        The walk starts in the middle and follows the links of every centre that
        is near by what was seen so far, until these lead to no nearer ones.
        """
        found = []
        for at in range(0, len(points), 1024):
            found += self._walk(points[at : at + 1024].astype(np.float32), ratio, least)
        return found

    def _walk(self, points: np.ndarray, ratio: float, least: int) -> list[tuple[np.ndarray, np.ndarray]]:
        n, own = len(points), (points**2).sum(axis=1)
        seen = np.zeros(n * len(self.centres), bool)
        best = np.full((n, least), np.inf, np.float32)
        point, centre = np.arange(n), np.full(n, self.entry)
        parts = []
        while len(point):
            seen[point * len(self.centres) + centre] = True
            products = np.einsum("ij,ij->i", points[point], self.centres[centre])
            far = np.sqrt(np.maximum(own[point] + self.squares[centre] - 2 * products, 0))
            order = np.lexsort((far, point))
            point, centre, far = point[order], centre[order], far[order]
            nth = np.arange(len(point)) - np.searchsorted(point, point)
            top = nth < least
            new = np.full((n, least), np.inf, np.float32)
            new[point[top], nth[top]] = far[top]
            best = np.sort(np.hstack([best, new]), axis=1)[:, :least]
            limit = np.maximum(best[:, -1], ratio * best[:, 0])
            close = far <= limit[point]
            point, centre = point[close], centre[close]
            parts.append((point, centre, far[close]))
            counts = self.counts[centre]
            step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            ahead = np.repeat(point, counts) * len(self.centres) + self.links[np.repeat(self.starts[centre], counts) + step]
            point, centre = np.divmod(np.unique(ahead[~seen[ahead]]), len(self.centres))
        point, centre, far = (np.concatenate(x) for x in zip(*parts))
        close = far <= limit[point]
        point, centre, far = point[close], centre[close], far[close]
        order = np.lexsort((centre, far, point))
        ends = np.cumsum(np.bincount(point, minlength=n))[:-1]
        return list(zip(np.split(centre[order], ends), np.split(far[order], ends)))


def usable(vector: Column) -> Column:
    """Whether a vector is not null or zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def nearest(
    vectors: DataFrame, queries: DataFrame, count: int = 20, list_rows: int = 256, ratio: float = 1.15,
    boundary: float = 1.02, copies: int = 3, least: int = 12,
) -> DataFrame:
    """For each query, ``count`` rows of ``vectors`` with (nearly) the largest inner products.

    Both tables have ``vec_id`` and ``embedding``. Vectors that are null or zero,
    or have null or non-finite components or another length than most, take no
    part. A row is not its own neighbour. Equal scores go to the smaller
    ``vec_id``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``,
    the exact inner product in double precision.

    Vectors get one more component that makes them equally long, so that the
    nearest ones have the largest inner product. Balanced lists of about
    ``list_rows`` vectors are learned from a sample of ``FIT_ROWS``; every vector
    is put in the list of its nearest centre and in up to ``copies`` - 1 others
    that are at most ``boundary`` times as far. A query reads the lists of its
    ``least`` nearest centres and all within ``ratio`` of the nearest one, and
    all lists if these hold too few vectors. Near centres are found by a walk
    over a graph of the centres, which every task holds. Their number grows with
    the table up to ``FIT_ROWS`` / ``ROWS_PER_CENTRE``; beyond, lists get longer
    and are compared in several parts.
    Of equal vectors only those that can be in a result, the smallest ``count``
    + 1 ids, are compared.
    """
    shape = (
        vectors.filter(usable(F.col("embedding")))
        .select(F.size("embedding").alias("width"), F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x).alias("square"))
        .groupBy("width").agg(F.count("*").alias("n"), F.max("square").alias("square")).orderBy(F.desc("n"), "width").first()
    )
    spark = vectors.sparkSession
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"query_id {id_type}, vec_id {id_type}, score double"
    ranking = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def ranked(found: DataFrame) -> DataFrame:
        return (
            found.withColumn("rank", F.row_number().over(ranking)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score")
        )

    if shape is None:
        return ranked(spark.createDataFrame([], schema))
    width, longest = shape.width, shape.square**0.5

    def clean(df: DataFrame) -> DataFrame:
        fits = usable(F.col("embedding")) & (F.size("embedding") == width) & F.col("vec_id").isNotNull()
        return df.filter(fits).select("vec_id", "embedding")

    same = Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id")
    rows = stored(
        clean(vectors).withColumn("nth", F.row_number().over(same)).filter(F.col("nth") <= count + 1).drop("nth"), "vectors")
    total = rows.count()

    def lifted(values: np.ndarray) -> np.ndarray:
        return np.column_stack([values, np.sqrt(np.maximum(0, longest**2 - (values**2).sum(axis=1)))])

    # Twice the rows needed lie below this hash, so that no task sends on more than its share.
    highest = min(2.0**63, 2.0**65 * FIT_ROWS / max(total, 1) - 2.0**63)
    hashed = F.xxhash64("vec_id")
    lowest = rows.filter(hashed.cast("double") <= highest).orderBy(hashed, "vec_id").limit(FIT_ROWS)
    sample = matrix(lowest.toArrow().sort_by("vec_id")["embedding"], width)
    if not len(sample):
        return ranked(spark.createDataFrame([], schema))
    lists = min(total // list_rows, len(sample) // ROWS_PER_CENTRE) + 1
    graph = CentreGraph(balanced_centres(lifted(sample), lists))
    lists = len(graph.centres)

    @F.arrow_udf("array<int>")
    def own_lists(found: pa.Array) -> pa.Array:
        near = graph.near(lifted(matrix(found, width)), boundary, least)
        return pa.array([c[far <= boundary * far[0]][:copies] for c, far in near], pa.list_(pa.int32()))

    posted = stored(rows.withColumn("lists", own_lists("embedding")), "posting-lists")
    sizes = np.zeros(lists, int)
    for r in posted.groupBy(F.get("lists", F.lit(0)).alias("list")).count().collect():
        sizes[r["list"]] = r["count"]

    @F.arrow_udf("array<int>")
    def read_lists(found: pa.Array) -> pa.Array:
        points = matrix(found, width)
        points = np.column_stack([points / np.linalg.norm(points, axis=1, keepdims=True) * longest, np.zeros(len(points))])
        everything = np.arange(lists)
        chosen = (c if sizes[c].sum() > count else everything for c, _ in graph.near(points, ratio, least))
        return pa.array(chosen, pa.list_(pa.int32()))

    asked = stored(clean(queries).withColumn("lists", read_lists("embedding")), "vector-queries")
    # Lists are dealt over bins, so that a task sends on one ranking for all lists that it holds.
    part_rows = max(1, PART_VALUES // width)
    parts_needed = int(sizes.sum()) * copies // part_rows + 1
    bins = min(lists, parts_needed)
    list_parts, query_parts = -(-parts_needed // bins), asked.count() // part_rows + 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own_bins = F.explode(F.array_distinct(F.transform("lists", lambda x: x % bins))).alias("bin")
    left = asked.select("vec_id", "embedding", "lists", own_bins, deal(query_parts).alias("q")).withColumn("v", every(list_parts))
    right = posted.select("vec_id", "embedding", "lists", own_bins, deal(list_parts).alias("v")).withColumn("q", every(query_parts))

    def in_lists(rows: pa.Table, bin_: int) -> np.ndarray:
        """Which lists of the bin each row belongs to or reads."""
        numbers = rows["lists"].combine_chunks()
        row, number = np.repeat(np.arange(len(rows)), numbers.value_lengths().to_numpy()), numbers.flatten().to_numpy()
        held = np.zeros((len(rows), -(-lists // bins)), np.float32)
        here = number % bins == bin_
        held[row[here], number[here] // bins] = 1
        return held

    def compare(asking: pa.Table, posts: pa.Table) -> pa.Table:
        query_id, vec_id = asking["vec_id"].to_numpy(), posts["vec_id"].to_numpy()
        q, v, s = [query_id[:0]], [vec_id[:0]], [np.zeros(0)]
        if len(asking) and len(posts):
            a, b = matrix(asking["embedding"], width), matrix(posts["embedding"], width)
            reads, held = (in_lists(rows, asking["bin"][0].as_py()) for rows in (asking, posts))
            k = min(count, len(b))
            for at in range(0, len(a), 256):
                rough = a[at : at + 256] @ b.T
                rough[reads[at : at + 256] @ held.T == 0] = -np.inf
                rough[query_id[at : at + 256, None] == vec_id] = -np.inf
                least = np.partition(rough, len(b) - k, axis=1)[:, len(b) - k, None]
                i, j = np.nonzero((rough >= least - 1e-9 * longest**2) & np.isfinite(rough))
                q.append(query_id[at + i])
                v.append(vec_id[j])
                s.append((a[at + i] * b[j]).sum(axis=1))
        return pa.table({"query_id": np.concatenate(q), "vec_id": np.concatenate(v), "score": np.concatenate(s)})

    keys = ("bin", "q", "v")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, schema)
    return ranked(found.dropDuplicates(["query_id", "vec_id"]))
