"""Deal documents to shards of nearly equal size, with equal texts together."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolegraph.llm.common import numbered, stored

#: Parts of a shard's fair share: a group of at least one part is scheduled on its own.
PARTS = 1024


def longest_first(sizes: dict, shards: int) -> dict:
    """Give each entry, the largest first, to the shard with the least so far."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for name, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed[name] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Longest-processing-time sharding of whole groups of equal texts.

    A row's size is the number of UTF-8 bytes of its text plus 1. Rows with
    equal texts (null equals null) get the same shard. Groups of at least
    1/``PARTS`` of a shard's fair share, of which there are at most
    ``shards * PARTS``, are scheduled one by one. Smaller groups are first
    bundled with others whose texts have a length of the same power of two, so
    that bundles of the shortest texts come last and level the shards.

    Returns ``doc_id``, ``size``, ``text_crc32`` (null counts as empty),
    ``shard`` and ``slot``, a gapless number from 0 in each shard. Rows that
    repeat are all kept. The driver sees sizes of bundles and large groups only.
    """
    rows = stored(
        documents.select(
            "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.xxhash64("text").alias("h1"),
            F.xxhash64(F.lit(1), F.col("text")).alias("h2"),
        ).withColumn("bundle", F.floor(F.log2("size")) * PARTS + F.pmod("h1", F.lit(PARTS))),
        "sharding-rows",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("h1", "h2", "bundle").agg(F.sum("size").alias("size"))
    large = F.col("size") * shards * PARTS >= total
    units = (
        groups.groupBy(F.when(large, F.col("h1")).alias("h1"), F.when(large, F.col("h2")).alias("h2"),
                       F.when(~large, F.col("bundle")).alias("bundle"))
        .agg(F.sum("size").alias("size")).collect()
    )
    placed = longest_first({(u.h1 or 0, u.h2 or 0, -1 if u.bundle is None else u.bundle): u.size for u in units}, shards)
    session = documents.sparkSession
    alone = session.createDataFrame([(a, b, s) for (a, b, c), s in placed.items() if c < 0], "h1 long, h2 long, own int")
    bundled = session.createDataFrame([(c, s) for (_, _, c), s in placed.items() if c >= 0], "bundle long, shared int")
    dealt = (
        rows.join(F.broadcast(alone), ["h1", "h2"], "left").join(F.broadcast(bundled), "bundle", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard"))
    )
    return numbered(dealt, "shard", "doc_id", "slot").select("doc_id", "size", "text_crc32", "shard", "slot")
