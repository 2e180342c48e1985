"""Connected components of a distributed edge table."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rolegraph.session import scratch_path


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each of ``n`` nodes over edges a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while not np.array_equal(new, jumped := new[new]):
            new = jumped
        if np.array_equal(new, root):
            return root
        root = new


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``edges`` (``a``, ``b``, longs).

    A component is named by its smallest node. Nodes whose only edges lead to
    themselves, and edges with a null end, are left out.

    Two steps alternate until the edges no longer change. In the first, every
    node links its larger neighbours to its smallest one; in the second, its
    smaller neighbours. What remains are stars around the smallest nodes, after
    a number of rounds that grows with the logarithm of the longest chain. Each
    step's result is written as files, so that a node with very many neighbours
    is a skewed key of a join, which Spark splits, and not of a group.
    """
    spark = edges.sparkSession

    def keep(df: DataFrame) -> tuple[DataFrame, tuple]:
        seen = Observation(f"edges-{uuid.uuid4().hex}")
        path = scratch_path(spark, "components")
        counted = df.observe(
            seen, F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("sum"),
        )
        counted.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path), (seen.get["n"], seen.get["sum"])

    links, state = keep(
        edges.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("peer"))
        .distinct()
    )
    while state[0]:
        both = links.union(links.select("peer", "node"))
        low, _ = keep(both.groupBy("node").agg(F.least(F.min("peer"), F.col("node")).alias("low")))
        links, _ = keep(
            both.filter(F.col("peer") > F.col("node")).join(low, "node")
            .select(F.col("peer").alias("node"), F.col("low").alias("peer")).distinct()
        )
        low, _ = keep(links.groupBy("node").agg(F.min("peer").alias("low")))
        links, now = keep(
            links.join(low, "node").filter(F.col("peer") != F.col("low"))
            .select(F.col("peer").alias("node"), F.col("low").alias("peer"))
            .union(low).distinct()
        )
        if now == state:
            break
        state = now
    members = links.select("node", F.col("peer").alias("component"))
    return members.union(members.select("component", "component").distinct())
