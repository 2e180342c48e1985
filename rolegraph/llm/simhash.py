"""Near-duplicate documents by SimHash fingerprints and a Gray-order index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rolegraph.llm.common import stored
from rolegraph.llm.components import connected_components, local_roots
from rolegraph.operators.ranking import with_positions

SEED = 42
#: Children of an inner node of the index.
FAN = 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    Words are separated by ASCII white space, A-Z count as a-z, and every
    occurrence of a shingle votes. Fewer words than a shingle takes are one
    shingle; no word gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterator = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounds the memory for very long texts
        bits = np.unpackbits(hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8))
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The fingerprint of each text as a long."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = (fingerprint(t.as_py(), shingle_words) for t in texts.cast(pa.binary()))
        return pa.array(found, pa.int64())

    return of(text)


def gray_rank(bits: Column) -> Column:
    """The place of a 64-bit pattern in the Gray code, as a long that sorts alike.

    Neighbours in this order differ in few bits, so a run of patterns has many
    bits in common.
    """
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits.bitwiseXOR(F.lit(-(2**63)))


class GrayIndex:
    """Bit patterns in Gray order below nodes that hold what their members share.

    A leaf is a pattern or a group of patterns, given by the bits that are one
    in all of its members (``ones``) and in any of them (``any_ones``). A node
    above holds the same for up to ``FAN`` neighbours. On the way down more
    bits become fixed, so differences from a query only add up, and a node whose
    fixed bits already differ too much rules out everything below it.
    """

    def __init__(self, ones: np.ndarray, any_ones: np.ndarray):
        self.levels = [(ones, ~(ones ^ any_ones))]
        while len(ones) > FAN:
            starts = np.arange(0, len(ones), FAN)
            ones, any_ones = np.bitwise_and.reduceat(ones, starts), np.bitwise_or.reduceat(any_ones, starts)
            self.levels.append((ones, ~(ones ^ any_ones)))

    def search(self, queries: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, leaf) that can be within ``distance`` bits, in blocks."""
        for at in range(0, len(queries), 2048):
            block = queries[at : at + 2048]
            top = len(self.levels[-1][0])
            query, node = np.repeat(np.arange(len(block)), top), np.tile(np.arange(top), len(block))
            for depth in range(len(self.levels) - 1, -1, -1):
                ones, fixed = self.levels[depth]
                near = np.bitwise_count((block[query] ^ ones[node]) & fixed[node]) <= distance
                query, node = query[near], node[near]
                if depth:
                    node = (node[:, None] * FAN + np.arange(FAN)).ravel()
                    query = np.repeat(query, FAN)
                    there = node < len(self.levels[depth - 1][0])
                    query, node = query[there], node[there]
            yield query + at, node


def linked_fingerprints(prints: DataFrame, distance: int, run_rows: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect all ``node`` whose ``print`` is near.

    ``prints`` has one row for each distinct fingerprint. They are cut into equal
    runs in Gray order: four for each shuffle partition, so that all cores have
    work, and more where a run would exceed ``run_rows``. A run's shared bits are
    one leaf of a small index, 20 bytes for each run, that tells to which later
    runs a fingerprint must be compared. Each run is then searched through an index of its own. Of
    all links found there only enough are returned to keep the same nodes
    connected.
    """
    runs = 4 * int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    run_rows = min(run_rows, prints.count() // runs + 1)
    placed = with_positions(prints.withColumn("rank", gray_rank(F.col("print"))), ["rank"])
    dealt = stored(placed.select("print", "node", "rank", F.floor(F.col("position") / run_rows).cast("int").alias("run")), "gray-runs")
    shared = dealt.groupBy("run").agg(F.bit_and("print").alias("ones"), F.bit_or("print").alias("any")).toArrow().sort_by("run")
    names, ones, any_ones = (shared[c].to_numpy() for c in ("run", "ones", "any"))
    index = GrayIndex(ones.view(np.uint64), any_ones.view(np.uint64))

    @F.arrow_udf("array<int>")
    def visits(found: pa.Array, home: pa.Array) -> pa.Array:
        """The run of each fingerprint and the later ones that can hold a near one."""
        bits, own = found.to_numpy(zero_copy_only=False).view(np.uint64), home.to_numpy(zero_copy_only=False)
        parts = [(q, names[leaf]) for q, leaf in index.search(bits, distance)]
        query, run = (np.concatenate(x) for x in zip(*parts)) if parts else (np.array([], int), names[:0])
        later = run >= own[query]
        query, run = query[later], run[later]
        order = np.argsort(query, kind="stable")
        ends = np.concatenate([[0], np.cumsum(np.bincount(query, minlength=len(bits)))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(run[order], pa.int32()))

    def link(table: pa.Table) -> pa.Table:
        """Connect the members of a run with each other and with its visitors."""
        bits = table["print"].to_numpy().view(np.uint64)
        node, member = table["node"].to_numpy(), table["run"].to_numpy() == table["visited"].to_numpy()
        order = np.argsort(node, kind="stable")
        bits, node, member = bits[order], node[order], member[order]
        leaves = np.flatnonzero(member)
        leaves = leaves[np.argsort(table["rank"].to_numpy()[order][leaves], kind="stable")]
        root = np.arange(len(node))
        if len(leaves):
            a, b = [], []
            for query, leaf in GrayIndex(bits[leaves], bits[leaves]).search(bits, distance):
                other = leaves[leaf]
                a.append(query[query != other])
                b.append(other[query != other])
            root = local_roots(len(node), np.concatenate(a), np.concatenate(b))
        linked = root != np.arange(len(node))
        return pa.table({"a": node[linked], "b": node[root[linked]]})

    return (
        dealt.withColumn("visited", F.explode(visits("print", "run")))
        .groupBy("visited").applyInArrow(link, "a long, b long")
    )


def near_duplicates(
    documents: DataFrame, shingle_words: int = 3, distance: int = 2, run_rows: int = 4096
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by few differing bits.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest
    ``doc_id`` that can be reached over fingerprints at ``distance`` or fewer
    differing bits. Null and empty texts have fingerprint zero and are linked
    like any other. Rows without a ``doc_id`` get the component of their
    fingerprint if a row with one shares it, else null.

    At most ``run_rows`` distinct fingerprints are compared with each other, and
    with those that visit them, in one task. Repeated rows are kept and grouped.
    """
    found = stored(
        documents.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("print")), "fingerprints"
    )
    distinct = found.groupBy("print").agg(F.min("doc_id").alias("node"))
    links = linked_fingerprints(distinct.filter(F.col("node").isNotNull()), distance, run_rows)
    components = connected_components(links)
    named = stored(
        distinct.join(components, "node", "left")
        .select("print", F.coalesce("component", "node").alias("component_id")),
        "fingerprint-components",
    )
    return found.join(named, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")
