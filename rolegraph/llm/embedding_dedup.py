"""Group near-duplicate vectors by an exact cosine join that stops early on most pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolegraph.llm.common import stored
from rolegraph.llm.components import connected_components, local_roots
from rolegraph.llm.neighbours import matrix, usable
from rolegraph.operators.ranking import with_positions

#: Bound on the number of tiles, whose limits each task holds. Larger tables have larger tiles.
MOST_TILES = 1 << 16
#: Rounding errors of single precision that no pair may be lost by.
SLACK = 1e-4
#: Rows of one tile, and pairs of rows, that are compared at a time.
ROWS_AT_A_TIME, PAIRS_AT_A_TIME = 512, 1 << 16


def unit_rows(values: np.ndarray) -> np.ndarray:
    """Each row divided by its length, safe for very large and very small numbers."""
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values**2).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthonormal axes as columns, those that hold most of the unit vectors' squares first.

    Each task sums the products of its own vectors; Spark adds up the sums.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = unit_rows(matrix(batch.column(0), width))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "value"])

    sums = vectors.select("embedding").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(width * width)
    for row in sums.collect():
        total[row["cell"]] = row["value"]
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


class TileLimits:
    """The first and last row of each tile, in the order of group and place along the axis."""

    def __init__(self, rows: list):
        groups = np.array([(r["low"]["group"], r["high"]["group"]) for r in rows])
        places = np.array([(r["low"]["place"], r["high"]["place"]) for r in rows])
        self.groups = np.unique(groups)
        self.low, self.high = (self.key(groups[:, k], places[:, k]) for k in (0, 1))

    def key(self, group: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Numbers that sort by group, then place: NumPy orders complex numbers like pairs."""
        at = np.searchsorted(self.groups, group)
        known = self.groups[np.minimum(at, len(self.groups) - 1)] == group
        return 2 * at + known + 1j * place

    def near(self, group: np.ndarray, place: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """The first and last tile that can hold rows of the group at most ``reach`` away."""
        first = np.searchsorted(self.high, self.key(group, place - reach), "left")
        last = np.searchsorted(self.low, self.key(group, place + reach), "right") - 1
        return first, last


def linked_pairs(
    a: np.ndarray, b: np.ndarray, same: np.ndarray, axes: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of ``a``, row of ``b``) of unit vectors with at least the ``threshold`` cosine.

    Products are summed along the leading axes first. What the other axes can
    add is at most the product of both rows' lengths along them, so a pair is
    left as soon as that cannot reach the threshold. Pairs that remain are
    compared in double precision. ``same`` says which pairs may link.
    """
    width = a.shape[1]
    steps = [s for s in (8, 16, 32) if s < width] + [width]
    turned_a, turned_b = (a @ axes).astype(np.float32), (b @ axes).astype(np.float32)
    rest = [{s: np.sqrt((t[:, s:] ** 2).sum(axis=1)) for s in steps} for t in (turned_a, turned_b)]
    lead = steps[0]
    bound = np.column_stack([turned_a[:, :lead], rest[0][lead]]) @ np.column_stack([turned_b[:, :lead], rest[1][lead]]).T
    left, right = np.nonzero((bound >= threshold - SLACK) & same)
    for at in range(0, len(left), PAIRS_AT_A_TIME):
        i, j = left[at : at + PAIRS_AT_A_TIME], right[at : at + PAIRS_AT_A_TIME]
        total = np.zeros(len(i), np.float32)
        for begin, end in zip([0, *steps], steps):
            total += np.einsum("ij,ij->i", turned_a[i, begin:end], turned_b[j, begin:end])
            stays = total + rest[0][end][i] * rest[1][end][j] >= threshold - SLACK
            i, j, total = i[stays], j[stays], total[stays]
        linked = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
        yield i[linked], j[linked]


def compare_tiles(rows: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Links between two tiles, or inside one: for each linked row their number and the smallest id reached."""
    rows = rows.sort_by("vec_id")
    ids, copies, home = (rows[c].to_numpy() for c in ("vec_id", "copies", "home"))
    labels = rows["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    units = unit_rows(matrix(rows["embedding"], len(axes)))
    inside = rows["low"][0] == rows["high"][0]
    left, right = np.flatnonzero(home == rows["low"][0].as_py()), np.flatnonzero(home == rows["high"][0].as_py())
    links, root = np.zeros(len(ids)), np.arange(len(ids))
    for at in range(0, len(left), ROWS_AT_A_TIME):
        part = left[at : at + ROWS_AT_A_TIME]
        same = labels[part, None] == labels[right]
        if inside:
            same &= part[:, None] < right
        for i, j in linked_pairs(units[part], units[right], same, axes, threshold):
            i, j = part[i], right[j]
            links += np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
            root = local_roots(len(ids), root[i], root[j])[root]
    found = np.flatnonzero(links)
    return pa.table({"vec_id": ids[found], "links": links[found].astype(np.int64), "root": ids[root[found]]})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, tile_rows: int = 4096) -> DataFrame:
    """Link vectors of the same ``label`` whose cosine is at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable, itself included) and
    ``kept`` (it is its own ``component_id``), one row for each row of
    ``vectors``; other columns play no part. No pair is lost and none is made up.

    Rows link with nothing, and are kept, if their vector is null, zero, has
    null or non-finite components or another length than most, or if their
    ``label`` or ``vec_id`` is null. Equal vectors are compared once and counted
    as often as they occur. Different vectors under one ``vec_id`` count as one
    node of the links.

    Vectors are turned onto their principal axes and sorted by label and place
    along the first one. Tiles of ``tile_rows`` consecutive vectors are compared
    with those tiles only that hold vectors near enough along this axis, each
    pair of tiles in a task of its own. A task returns counts and one link for
    each row, never all pairs.
    """
    digest = [F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), F.col("embedding")).alias("h2")]
    fits = usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    clean = vectors.filter(fits).select("vec_id", "label", "embedding", *digest)
    common = clean.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if common is None:
        alone = F.col("vec_id").cast("long")
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), alone.alias("component_id"), F.lit(True).alias("kept"))
    width = common["width"]
    distinct = stored(
        clean.filter(F.size("embedding") == width).groupBy("label", "h1", "h2")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.min_by("embedding", "vec_id").alias("embedding")),
        "distinct-vectors")
    axes = principal_axes(distinct, width)
    tile_rows = max(tile_rows, -(-distinct.count() // MOST_TILES))

    @F.arrow_udf("double")
    def along_first_axis(found: pa.Array) -> pa.Array:
        return pa.array(unit_rows(matrix(found, width)) @ axes[:, 0])

    placed = distinct.withColumn("group", F.xxhash64("label")).withColumn("place", along_first_axis("embedding"))
    tiled = stored(
        with_positions(placed, ["group", "place", "vec_id", "h1"])
        .withColumn("home", F.floor(F.col("position") / tile_rows).cast("int")), "vector-tiles")
    order = F.struct("group", "place")
    limits = TileLimits(
        tiled.groupBy("home").agg(F.min(order).alias("low"), F.max(order).alias("high")).orderBy("home").collect())
    reach = (2 - 2 * threshold) ** 0.5 + SLACK

    @F.arrow_udf("struct<first: int, last: int>")
    def near_tiles(group: pa.Array, place: pa.Array) -> pa.Array:
        first, last = limits.near(group.to_numpy(), place.to_numpy(), reach)
        return pa.StructArray.from_arrays([pa.array(first, pa.int32()), pa.array(last, pa.int32())], ["first", "last"])

    sent = (
        tiled.withColumn("near", near_tiles("group", "place"))
        .select("vec_id", "copies", "label", "embedding", "home", F.explode(F.sequence("near.first", "near.last")).alias("other"))
        .withColumn("low", F.least("home", "other")).withColumn("high", F.greatest("home", "other")).drop("other")
    )
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    found = stored(
        sent.groupBy("low", "high").applyInArrow(
            lambda rows: compare_tiles(rows, axes, threshold), f"vec_id {id_type}, links long, root {id_type}"), "vector-links")
    links = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    linked = links.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
    of_copies = distinct.select("label", "h1", "h2", F.col("vec_id").alias("first_id"), "copies").join(linked, "first_id", "left")
    rows = vectors.select("vec_id", *(F.when(fits, c).alias(n) for n, c in (("label", F.col("label")), ("h1", digest[0]), ("h2", digest[1]))))
    component = F.coalesce("component", "first_id", "vec_id").cast("long")
    return rows.join(of_copies, ["label", "h1", "h2"], "left").select(
        "vec_id", (F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
