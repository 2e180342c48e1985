"""Weighted directed graphs held as DataFrames, many networks at once.

Every operator takes ``keys``, the columns naming a network (for example
season, season type and mode, or team and season), so one job analyses all
networks together: each network's vertices and edges are spread over the
cluster by hash of (keys, vertex) rather than gathered in one task.

Vertices are ``(*keys, id)``; edges are ``(*keys, src, dst, weight)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolegraph.session import RoundTables, cut_lineage


def build_vertices(links: DataFrame, keys: Sequence[str], src: str = "src", name: str = "name") -> DataFrame:
    """Distinct senders of each network, with their name: ``(*keys, id, name)``.

    Taken before any roster filter, so a sender whose links all leave the
    roster is still a vertex. A sender has one name per network; ``max`` keeps
    it while ignoring null cells.
    """
    return (
        links.where(F.col(src).isNotNull())
        .groupBy(*keys, F.col(src).alias("id"))
        .agg(F.max(name).alias("name"))
    )


def restrict_to_roster(links: DataFrame, keys: Sequence[str], src: str = "src", dst: str = "dst") -> DataFrame:
    """Keep links whose receiver also sends in the same network (a self semi-join)."""
    roster = links.where(F.col(src).isNotNull()).select(*keys, F.col(src).alias("_member")).distinct()
    cond = [links[k].eqNullSafe(roster[k]) for k in keys] + [links[dst] == roster["_member"]]
    return links.where(F.col(src).isNotNull()).join(roster, cond, "left_semi")


def roster_links(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summed link weights between rostered players, fractions kept."""
    kept = restrict_to_roster(links, keys)
    return kept.groupBy(*keys, "src", "dst").agg(F.sum("weight").alias("weight"))


def build_edges(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Integer edges: each link's weight floored, summed per pair, kept above 0.

    Parallel edges are never expanded into rows; the weight carries their count.
    """
    kept = restrict_to_roster(links, keys)
    floored = kept.select(*keys, "src", "dst", F.floor("weight").cast("bigint").alias("w"))
    summed = floored.groupBy(*keys, "src", "dst").agg(F.sum("w").alias("weight"))
    return summed.where(F.col("weight") > 0)


def in_degrees(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total weight received per vertex; vertices without in-edges are absent."""
    return edges.groupBy(*keys, F.col("dst").alias("id")).agg(F.sum("weight").alias("in_degree"))


def out_degrees(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total weight sent per vertex; vertices without out-edges are absent."""
    return edges.groupBy(*keys, F.col("src").alias("id")).agg(F.sum("weight").alias("out_degree"))


def degrees(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Weight sent plus received per vertex; a self-edge counts twice."""
    ends = edges.select(*keys, F.explode(F.array("src", "dst")).alias("id"), "weight")
    return ends.groupBy(*keys, "id").agg(F.sum("weight").alias("degree"))


def all_degrees(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """In-, out- and total degree per vertex touching an edge, in one aggregation."""
    ends = edges.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(0).cast("bigint").alias("i"), F.col("weight").alias("o")),
                F.struct(F.col("dst").alias("id"), F.col("weight").alias("i"), F.lit(0).cast("bigint").alias("o")),
            )
        ).alias("e"),
    )
    out = ends.groupBy(*keys, F.col("e.id").alias("id")).agg(
        F.sum("e.i").alias("in_degree"), F.sum("e.o").alias("out_degree")
    )
    return out.withColumn("degree", F.col("in_degree") + F.col("out_degree"))


ROWS_PER_PARTITION = 500_000


class LoopEdges:
    """The edge table of a loop, cut so that no task holds a hub alone.

    ``edges`` has the columns ``keys``, ``a`` (the end whose state is sent),
    ``b`` (the end that receives) and ``marker``: each vertex needs one marker
    edge to itself, which brings its own state along. The table is written once,
    dealt by what each round joins on.

    A vertex with more than ``most`` edges is cut into parts: its edges are dealt
    over them by a hash of ``b``, and its state is sent to each. What arrives at
    a vertex is added up in every part before it is shuffled. There are at most
    edges / ``most`` such hubs. Without hubs the state needs no shuffle of its own.
    """

    def __init__(self, edges: DataFrame, keys: Sequence[str], most: int = ROWS_PER_PARTITION):
        self.keys = list(keys)
        ends = [*self.keys, "a"]
        sizes = edges.groupBy(*ends).agg(F.count("*").alias("_n"))
        rows, largest = sizes.agg(F.sum("_n"), F.max("_n")).first()
        self.cut = (largest or 0) > most
        if self.cut:
            hubs = sizes.where(F.col("_n") > most).select(*ends, F.ceil(F.col("_n") / most).cast("int").alias("_parts"))
            parts = F.coalesce("_parts", F.lit(1))
            part = F.when(F.col("marker"), 0).otherwise(F.pmod(F.xxhash64("b"), parts)).cast("int")
            edges = edges.join(F.broadcast(hubs), ends, "left").withColumn("part", part).withColumn("parts", parts).drop("_parts")
            ends.append("part")
        self.on = ends
        # Every round's join runs one task per partition, so a small graph should not pay for hundreds of them.
        cap = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        self.table = cut_lineage(edges.repartition(max(1, min(cap, -(-(rows or 0) // ROWS_PER_PARTITION))), *ends))

    def start(self, *state: Column) -> DataFrame:
        """One row for each vertex, with the given columns of ``id``."""
        vertices = self.table.where("marker").select(*self.keys, F.col("a").alias("id"), *(["parts"] if self.cut else []))
        return vertices.select("*", *state)

    def carried(self) -> list[Column]:
        """Aggregates by which the next state learns into how many parts its vertex is cut."""
        return [F.max(F.when(F.col("marker"), F.col("parts"))).alias("parts")] if self.cut else []

    def send(self, state: DataFrame) -> DataFrame:
        """Every edge with the state of its ``a``."""
        state = state.withColumnRenamed("id", "a")
        if self.cut:
            state = state.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
        return state.join(self.table, self.on)


def label_propagation(
    vertices: DataFrame, edges: DataFrame, keys: Sequence[str], max_iter: int = 5, rounds_per_table: int = 5,
    most_edges: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Synchronous label propagation for exactly ``max_iter`` rounds.

    Each vertex starts with its own id. In a round every edge (u, v, w) gives
    ``w`` votes for u's label to v and ``w`` votes for v's label to u; a vertex
    with votes takes the label with most votes, ties to the lowest label, and a
    vertex without votes keeps its label. Returns ``(*keys, id, label)``.

    Every vertex also has a marker edge to itself that carries its own label
    with no votes, so one join of the labels with the edge table (see
    :class:`LoopEdges`, also for ``most_edges``) yields both the votes and the
    fallback: each round reads the previous labels once, and several rounds
    chain in one plan before the state is written to the checkpoint folder.
    """
    keys = list(keys)

    def ends(df: DataFrame, a: str, b: str, weight: Column, marker: bool) -> DataFrame:
        return df.select(*keys, F.col(a).alias("a"), F.col(b).alias("b"), weight.alias("weight"), F.lit(marker).alias("marker"))

    no_votes = F.lit(0).cast(edges.schema["weight"].dataType)
    both = ends(edges, "src", "dst", F.col("weight"), False).unionByName(
        ends(edges, "dst", "src", F.col("weight"), False)).unionByName(ends(vertices, "id", "id", no_votes, True))
    loop = LoopEdges(both, keys, most_edges)
    labels = loop.start(F.col("id").alias("label"))
    rounds = RoundTables(vertices.sparkSession, "label-propagation")
    for i in range(max_iter):
        tally = (
            loop.send(labels)
            .groupBy(*keys, "b", "label")
            .agg(F.sum(F.when(~F.col("marker"), F.col("weight"))).alias("votes"), F.min("marker").alias("kept"), *loop.carried())
        )
        # A voted label beats the kept one; then most votes; then the lowest label.
        order = F.struct("kept", (-F.coalesce(F.col("votes"), F.lit(0))).alias("v"), F.col("label").alias("l"))
        labels = tally.groupBy(*keys, F.col("b").alias("id")).agg(
            F.min_by("label", order).alias("label"), *([F.max("parts").alias("parts")] if loop.cut else []))
        if (i + 1) % rounds_per_table == 0 or i + 1 == max_iter:
            labels, _ = rounds.keep(labels)
    return labels.select(*keys, "id", "label")


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    keys: Sequence[str],
    reset: float = 0.15,
    tol: float = 0.01,
    rounds_per_table: int = 4,
    most_edges: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """PageRank in delta form, weighted by edge weight, unnormalised.

    Every vertex starts with ``rank = delta = reset``. In each round every
    vertex with ``delta > tol`` sends ``delta * w / out(v)`` along each
    out-edge; a vertex's new delta is ``(1 - reset)`` times what it received
    (0 if nothing) and is added to its rank. Rounds repeat while some vertex
    has ``delta > tol``; mass reaching a vertex without out-edges stops there.
    Returns ``(*keys, id, pagerank)``.

    Each vertex has a marker edge to itself that carries its rank, so a round
    is one join of the state with the written edge table (see
    :class:`LoopEdges`, also for ``most_edges``) and one grouped sum. A round
    after convergence changes nothing (nobody sends), so ``rounds_per_table``
    rounds chain in one plan; the state is then written to the checkpoint folder
    and the number of vertices still above the tolerance is observed in the same
    job. The loop always ends, as the deltas shrink geometrically.
    """
    if not (0 < reset <= 1 and tol > 0):
        raise ValueError("reset must be above 0 and at most 1, and tol above 0")
    keys = list(keys)
    damping = 1.0 - reset
    out_w = edges.groupBy(*keys, "src").agg(F.sum("weight").alias("_out"))
    shares = edges.join(out_w, [*keys, "src"]).select(
        *keys, F.col("src").alias("a"), F.col("dst").alias("b"), (F.col("weight") / F.col("_out")).alias("share"),
        F.lit(False).alias("marker"))
    own = vertices.select(*keys, F.col("id").alias("a"), F.col("id").alias("b"), F.lit(None).cast("double").alias("share"),
                          F.lit(True).alias("marker"))
    loop = LoopEdges(shares.unionByName(own), keys, most_edges)
    state = loop.start(F.lit(reset).alias("rank"), F.lit(reset).alias("delta"))
    rounds = RoundTables(vertices.sparkSession, "pagerank")
    while True:
        for _ in range(rounds_per_table):
            marker = F.col("marker")
            sent = F.when(~marker & (F.col("delta") > tol), F.col("delta") * F.col("share"))
            merged = loop.send(state).groupBy(*keys, F.col("b").alias("id")).agg(
                F.max(F.when(marker, F.col("rank"))).alias("rank"),
                F.coalesce(F.sum(sent), F.lit(0.0)).alias("_in"),
                *loop.carried(),
            )
            state = merged.select(
                *keys,
                "id",
                *(["parts"] if loop.cut else []),
                (F.col("rank") + F.lit(damping) * F.col("_in")).alias("rank"),
                (F.lit(damping) * F.col("_in")).alias("delta"),
            )
        state, seen = rounds.keep(state, F.count(F.when(F.col("delta") > tol, 1)).alias("active"))
        if seen["active"] == 0:
            break
    return state.select(*keys, "id", F.col("rank").alias("pagerank"))


def normalize_ranks(ranks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rescale each network's ranks to sum to its vertex count, keeping ratios."""
    totals = ranks.groupBy(*keys).agg(F.sum("pagerank").alias("_sum"), F.count("*").alias("_n"))
    return ranks.join(totals, list(keys)).select(
        *keys, "id", (F.col("pagerank") * F.col("_n") / F.col("_sum")).alias("pagerank")
    )
