"""k-medoids on edit distance, as a DataFrame loop.

Sequences are clustered as distinct values weighted by how many rows hold them.
Each sequence is named by its printed list text, which also orders sequences
(binary string order) for every tie rule.

One alternation is:

* **assign**: each sequence goes to its nearest medoid, ties to the lowest.
  The k medoids (model-sized, at most k strings) are inlined as literals, so
  assignment is a narrow projection with no join;
* **update**: in each cluster the member with the least weighted sum of
  distances to the members becomes the medoid, keeping the incumbent on a tie,
  else the lowest. The first round measures all pairs within each cluster, block
  by block, so a cluster holding most sequences is spread over many tasks. From
  then on every member keeps its sum, and only sequences that switched cluster
  are measured again.

Alternation stops when no medoid changes (a fixed point). Several runs (for
example k = 1..14) advance together in the same jobs, each until its own fixed
point. The start is the k sequences with the lowest md5 of their printed text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from rolegraph.functions.arrays import list_text, symbol_distance, symbols
from rolegraph.functions.edit_distance import edit_distances, symbol_codes
from rolegraph.operators.distances import default_buckets, pair_partitions
from rolegraph.session import RoundTables, cut_lineage


def distinct_sequences(df: DataFrame, seq: str, metric: str = "token") -> DataFrame:
    """Distinct sequences with their weight: ``(key, features, sym, weight)``.

    ``key`` is the printed list text; ``sym`` is what the metric compares.
    """
    counted = df.groupBy(F.col(seq).alias("features")).agg(F.count("*").alias("weight"))
    sym = symbols(F.col("features"), metric)
    return counted.select(list_text(F.col("features")).alias("key"), "features", sym.alias("sym"), "weight")


def _literal(sym: Row) -> Column:
    wide = F.array(*[F.lit(t) for t in sym.wide]).cast("array<int>")
    return F.struct(F.lit(sym.text).alias("text"), wide.alias("wide"))


# A run's medoids: for each cluster number, the medoid's key and symbols.
Medoids = dict[int, tuple[str, Row]]


def _assignment(members: DataFrame, runs: dict[int, Medoids]) -> DataFrame:
    """Add ``cluster``, ``medoid`` and ``distance``: each row's nearest medoid in its run, ties to the lowest."""
    listed = F.array(
        *[
            F.struct(
                F.lit(run).alias("run"),
                F.array(*[F.struct(F.lit(key).alias("medoid"), F.lit(c).alias("cluster"), _literal(sym).alias("sym"))
                          for c, (key, sym) in medoids.items()]).alias("medoids"),
            )
            for run, medoids in runs.items()
        ]
    )
    own = F.get(F.filter(listed, lambda r: r["run"] == F.col("run")), F.lit(0))["medoids"]
    placed = F.transform(own, lambda m: F.struct(
        symbol_distance(F.col("sym"), m["sym"]).alias("distance"), m["medoid"].alias("medoid"), m["cluster"].alias("cluster")))
    kept = [c for c in members.columns if c not in ("cluster", "medoid", "distance")]
    near = members.select(*kept, F.array_min(placed).alias("_near"))
    return near.select(*kept, *[F.col(f"_near.{c}").alias(c) for c in ("cluster", "medoid", "distance")])


def _candidate_costs(members: DataFrame, max_candidates: int) -> DataFrame:
    """Exact costs of a capped candidate set per cluster: the incumbent plus the
    ``max_candidates`` members with the lowest hash of their key.

    The candidate table has at most ``(max_candidates + 1) * k`` rows whatever
    the data, so it is broadcast to the members and a hot cluster needs no
    shuffle of its members at all.
    """
    w = Window.partitionBy("run", "cluster").orderBy(F.xxhash64("key"), "key")
    ranked = members.withColumn("_r", F.row_number().over(w))
    cands = ranked.where((F.col("_r") <= max_candidates) | (F.col("key") == F.col("medoid"))).select(
        "run", "cluster", F.col("key").alias("cand"), F.col("sym").alias("cand_sym")
    )
    joined = members.join(F.broadcast(cands), ["run", "cluster"])
    cost = symbol_distance(F.col("sym"), F.col("cand_sym")).cast("long") * F.col("weight")
    costs = joined.groupBy("run", "cluster", "medoid", "cand", "cand_sym").agg(F.sum(cost).alias("cost"))
    return costs.withColumnsRenamed({"cand": "key", "cand_sym": "sym"})


# The most members of a cluster in one block, and the least for which blocks are made smaller to use all tasks.
# These are for sequences of up to 64 symbols; the time of a distance grows with the square of their length.
_BLOCK, _SMALL_BLOCK = 4096, 2048


def _block_sums(table: pa.Table) -> pa.Table:
    """What the rows of two blocks add to each other's sums of distances.

    Each distance between a row of one ``side`` and one of the other is measured
    once. A row that ``takes`` gets the distances times the others' ``effect``.
    """
    sides = []
    for side in (0, 1):
        rows = table.filter(pc.equal(table["side"], side))
        codes = [symbol_codes(t, w) for t, w in zip(rows["text"].to_pylist(), rows["wide"].to_pylist())]
        sides.append((len(rows), rows, codes, rows["effect"].to_numpy()))
    sides.sort(key=lambda s: s[0])
    (few, fewer, ones, effect), (many, more, others, effects) = sides
    own, theirs = np.zeros(few, np.int64), np.zeros(many, np.int64)
    if few:
        for i, distances in enumerate(edit_distances(ones, others)):
            own[i] = distances @ effects
            theirs += distances * effect[i]
    out = pa.table({
        "run": pa.concat_arrays([*fewer["run"].chunks, *more["run"].chunks]), "id": pa.concat_arrays([*fewer["id"].chunks, *more["id"].chunks]),
        "change": np.concatenate([own, theirs]), "distances": np.repeat([many, 0], [few, many]),
        "takes": pa.concat_arrays([*fewer["takes"].chunks, *more["takes"].chunks])})
    return out.filter(pc.or_(out["takes"], pc.greater(out["distances"], 0))).select(["run", "id", "takes", "change", "distances"])


def _sums(sides: DataFrame, pairs: float) -> DataFrame:
    """Per ``(run, id)`` the change of its sum over all pairs of blocks, and how many distances that took.

    A few megabytes of rows can make billions of ``pairs``, so the pairs of blocks
    are dealt over partitions whose number grows with them, and small partitions
    are not put together.
    """
    keys = ["run", "cluster", "part", "low", "high"]
    parts = pair_partitions(sides, pairs, _BLOCK)
    measured = sides.where(F.col("text").isNotNull()).repartition(parts, *keys).groupBy(*keys).applyInArrow(
        _block_sums, "run int, id long, takes boolean, change long, distances long")
    return measured.groupBy("run", "id").agg(
        F.sum(F.when(F.col("takes"), F.col("change")).otherwise(0)).alias("_change"), F.sum("distances").alias("_distances"))


def _sizes(members: DataFrame, cluster: str = "cluster") -> tuple[float, float, float]:
    """Members of the largest cluster, of all clusters, and the pairs within clusters.

    Sequences of more than 64 symbols count for more than one member.
    """
    clusters = members.groupBy("run", cluster).agg(F.count("*").alias("n"), F.max(F.length("sym.text")).alias("longest"))
    n = F.col("n").cast("double")
    largest, rows, pairs, longest = clusters.agg(F.max(n), F.sum(n), F.sum(n * n) / 2, F.max("longest")).first()
    weight = max(1.0, (longest or 0) / 64)
    return (largest or 0) * weight, (rows or 0) * weight, (pairs or 0) * weight**2


def _blocks(rows: float, members: DataFrame) -> int:
    """Over how many blocks to deal the ``rows`` of the largest cluster."""
    return max(1, math.ceil(rows / _BLOCK), min(math.ceil(rows / _SMALL_BLOCK), default_buckets(members)))


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int")


_ROW = ["run", "id", "sym.text", "sym.wide"]


def _first_sums(members: DataFrame, buckets: int | None) -> DataFrame:
    """Each member's weighted distances to its whole cluster; different blocks are compared once."""
    largest, _, measured = _sizes(members)
    blocks = buckets or _blocks(largest, members)
    own = members.withColumn("_own", _block(blocks)).withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = own.select(*_ROW, "cluster", F.lit(0).alias("part"), F.least("_own", "_other").alias("low"),
                       F.greatest("_own", "_other").alias("high"), F.col("weight").alias("effect"),
                       F.explode(F.when(F.col("_own") == F.col("_other"), F.array(F.lit(0), F.lit(1))).otherwise(
                           F.array((F.col("_own") > F.col("_other")).cast("int")))).alias("side"))
    # Within a block every pair is measured from both ends, so one side takes.
    return _sums(pairs.withColumn("takes", (F.col("low") != F.col("high")) | (F.col("side") == 0)), measured)


def _changed_sums(members: DataFrame, buckets: int | None) -> DataFrame:
    """What the members that switched cluster change in the sums of both clusters.

    A switched member (``before`` differs from ``cluster``) is measured against
    all members of its new cluster, for its own new sum and for theirs, and
    against those who stayed in the old one, to be taken off theirs. Both sides
    are dealt over blocks, and each block of one meets each of the other.
    """
    moved = F.col("before") != F.col("cluster")
    largest, _, _ = _sizes(members)
    left, switched, _ = _sizes(members.where(moved), "before")
    joined, _, _ = _sizes(members.where(moved))
    blocks, switched_blocks = buckets or _blocks(largest, members), buckets or max(1, math.ceil(max(left, joined) / _BLOCK))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Part 1: the new cluster, with all its members; part -1: the old one, with those who stayed.
    parts = F.when(moved, F.array(F.lit(1))).otherwise(F.array(F.lit(1), F.lit(-1)))
    held = members.select(*_ROW, "cluster", F.explode(parts).alias("part"), "key", F.col("weight").alias("effect"), (~moved).alias("takes"))
    held = held.withColumn("low", _block(blocks)).withColumn("high", every(switched_blocks)).withColumn("side", F.lit(0))
    sides = F.array(F.struct("cluster", F.lit(1).alias("part")), F.struct(F.col("before").alias("cluster"), F.lit(-1).alias("part")))
    both = members.where(moved).select(*_ROW, "key", "weight", F.inline(sides))
    both = both.select("*", (F.col("weight") * F.col("part")).alias("effect"), (F.col("part") > 0).alias("takes"),
                               _block(switched_blocks).alias("high"), F.lit(1).alias("side")).withColumn("low", every(blocks))
    return _sums(held.drop("key").unionByName(both.drop("key", "weight")), 2 * switched * largest)


def _with_sums(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Members with their running ``cost``: the change alone if they switched cluster, else added to the last one."""
    before = F.when(F.col("before") == F.col("cluster"), F.col("cost")).otherwise(0)
    return members.join(changes.hint("shuffle_hash"), ["run", "id"], "left").select(
        "run", "id", "key", "sym", "weight", "cluster", "medoid",
        (before + F.coalesce("_change", F.lit(0))).cast("long").alias("cost"), F.coalesce("_distances", F.lit(0)).alias("distances"))


def _choose(costs: DataFrame) -> dict[int, Medoids]:
    """Per cluster the least-cost member, keeping the incumbent on a tie, else the lowest."""
    order = F.struct("cost", F.col("key") != F.col("medoid"), "key")
    best = costs.groupBy("run", "cluster").agg(F.min_by(F.struct("key", "sym"), order).alias("b"))
    out: dict[int, Medoids] = {}
    for row in best.collect():
        out.setdefault(row["run"], {})[row["cluster"]] = (row["b"]["key"], row["b"]["sym"])
    return out


def kmedoids_runs(
    seqs: DataFrame,
    ks: Sequence[int],
    buckets: int | None = None,
    max_candidates: int | None = None,
    history: list[int] | None = None,
) -> tuple[DataFrame, dict[int, int]]:
    """Run k-medoids for every k in ``ks`` on ``distinct_sequences`` output.

    Returns (final assignment ``(run, key, medoid, distance, weight)`` where
    ``run`` is the requested k, and the effective k of each run, capped at the
    number of distinct sequences). The tie rules make sure that the alternation
    ends. ``history`` gets the number of distances measured for the sums of each
    round.
    """
    seqs = cut_lineage(seqs.select("key", "sym", "weight"))
    n = seqs.count()
    if n == 0:
        empty = seqs.select(
            F.lit(0).alias("run"), "key", F.col("key").alias("medoid"), F.lit(0).alias("distance"), "weight"
        ).limit(0)
        return empty, {k: 0 for k in ks}
    # The start: the lowest md5 values (ties by key); each run takes a prefix.
    start = (
        seqs.select("key", "sym", F.md5(F.col("key")).alias("h"))
        .orderBy("h", "key")
        .limit(min(max(ks), n))
        .collect()
    )
    medoids: dict[int, Medoids] = {k: {c: (r["key"], r["sym"]) for c, r in enumerate(start[: min(k, n)])} for k in ks}
    rounds = RoundTables(seqs.sparkSession, "k-medoids")
    # The written rows keep their order, so each has the same number whenever they are read.
    every_run = seqs.withColumn("id", F.monotonically_increasing_id()).withColumn("run", F.explode(F.array(*map(F.lit, sorted(set(ks))))))
    active, state = set(ks), None
    while active:
        runs = {k: medoids[k] for k in sorted(active)}
        if max_candidates is not None:
            new = _choose(_candidate_costs(_assignment(every_run.where(F.col("run").isin(list(runs))), runs), max_candidates))
        else:
            if state is None:
                members = _assignment(every_run, runs).withColumn("before", F.lit(-1)).withColumn("cost", F.lit(0)).persist()
                changes = _first_sums(members, buckets)
            else:
                before = state.where(F.col("run").isin(list(runs))).withColumnRenamed("cluster", "before")
                members = _assignment(before.drop("medoid", "distances"), runs).persist()
                changes = _changed_sums(members, buckets)
            state, seen = rounds.keep(_with_sums(members, changes), F.sum("distances").alias("distances"))
            members.unpersist()
            if history is not None:
                history.append(seen["distances"])
            new = _choose(state)
        active = {k for k in active if {c: key for c, (key, _) in new[k].items()} != {c: key for c, (key, _) in medoids[k].items()}}
        medoids |= {k: new[k] for k in active}
    # Assignment depends only on the written sequences and the medoids, so it is left to the reader.
    final = _assignment(every_run, medoids)
    return final.select("run", "key", "medoid", "distance", "weight"), {k: len(m) for k, m in medoids.items()}


def kmedoids(
    df: DataFrame,
    seq: str,
    k: int = 5,
    metric: str = "token",
    buckets: int | None = None,
    max_candidates: int | None = None,
) -> DataFrame:
    """Cluster the distinct sequences of ``df[seq]`` around ``k`` medoids.

    One row per distinct sequence: ``features``, ``medoid`` (the medoid's
    sequence), ``distance`` to it and ``weight``.

    With ``max_candidates`` the update step only tries the incumbent and that
    many hash-chosen members per cluster (in the spirit of CLARA), costing
    ``n * (max_candidates + 1)`` distances per round instead of the sum of
    squared cluster sizes. Assignment and the reported distances stay exact
    and the total cost never rises, but the fixed point can differ from the
    exact alternation's.
    """
    seqs = cut_lineage(distinct_sequences(df, seq, metric))
    assigned, _ = kmedoids_runs(seqs, [k], buckets=buckets, max_candidates=max_candidates)
    # Sequences grow with the input, so they meet in a shuffle. A medoid is its own nearest one: k rows to broadcast.
    placed = assigned.join(seqs.select("key", "features").hint("shuffle_hash"), "key")
    medoids = placed.where(F.col("key") == F.col("medoid")).select("medoid", F.col("features").alias("medoid_features"))
    return placed.join(F.broadcast(medoids), "medoid").select(
        "features", F.col("medoid_features").alias("medoid"), F.col("distance").cast("int"), "weight")


def kmedoids_elbow(
    df: DataFrame, seq: str, ks: Sequence[int] = range(1, 15), penalty: int = 25, pivot: int = 5, metric: str = "token"
) -> DataFrame:
    """Weighted k-medoids error and penalised cost ``error + (k - pivot) * penalty`` per k."""
    seqs = cut_lineage(distinct_sequences(df, seq, metric))
    assigned, _ = kmedoids_runs(seqs, list(ks))
    errors = assigned.groupBy(F.col("run").alias("k")).agg(
        F.sum(F.col("distance").cast("long") * F.col("weight")).alias("error")
    )
    spark = df.sparkSession
    all_k = spark.createDataFrame([(int(k),) for k in ks], "k int")
    out = all_k.join(errors, "k", "left").select(
        "k", F.coalesce(F.col("error"), F.lit(0)).cast("bigint").alias("error")
    )
    return out.withColumn("penalised", (F.col("error") + (F.col("k") - pivot) * penalty).cast("bigint"))
