"""Edit distances between sequences, for every pair of rows.

All-pairs work is an equi-join on *bucket pairs*: every row gets a hash bucket
``b`` in ``[0, B)`` and is sent to the ``B`` bucket pairs it takes part in, so
each of the ``B(B+1)/2`` join keys holds an even share of the pairs whatever
the data, and no Cartesian product is planned. Within-group variants add the
group columns to the key, which also splits a hot group over all its bucket
pairs.

Token distance encodes each integer token as one character
(:func:`rolegraph.functions.arrays.symbols`) and uses Spark's built-in,
character-based ``levenshtein``; text distance applies the same function to the
printed list text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolegraph.functions.arrays import symbol_distance, symbols


# The most rows in a bucket when the number of rows is known: two buckets make about four million pairs.
BUCKET_ROWS = 2048


def default_buckets(df: DataFrame) -> int:
    """Smallest B with B(B+1)/2 at least the session's shuffle partitions."""
    target = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, math.ceil((math.sqrt(8 * target + 1) - 1) / 2))


def pair_partitions(df: DataFrame, pairs: float, side: int) -> int:
    """Partitions for so many ``pairs``: those of the session, or more, so that each has about ``side`` x ``side`` pairs."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), math.ceil(pairs / side**2))


def bucket_join(left: DataFrame, right: DataFrame, keys: Sequence[str], pairs: float = 0) -> DataFrame:
    """Inner join of rows dealt over buckets, with every bucket's pairs in a task of the shuffle.

    The pairs are the work here, not the rows. A few megabytes of rows can make
    billions of ``pairs``, so neither side is broadcast, and small partitions are
    not put together.
    """
    parts = pair_partitions(left, pairs, BUCKET_ROWS)
    return left.repartition(parts, *keys).hint("merge").join(right.repartition(parts, *keys), list(keys))


def all_pairs(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    buckets: int | None = None,
    pairs: float = 0,
) -> DataFrame:
    """Every unordered pair of different rows of ``df`` (within ``group_cols``).

    Columns of the two rows come back prefixed ``a_`` and ``b_``; the ``a`` row
    is the smaller of the two in ``order_cols`` order, which must be unique
    (within a group). With the number of ``pairs``, tasks grow in number with them.
    """
    order_cols, group_cols = list(order_cols), list(group_cols)
    B = buckets or default_buckets(df)
    cols = df.columns
    tagged = df.withColumn("_bk", F.pmod(F.xxhash64(*order_cols), F.lit(B)).cast("int"))
    partners = F.sequence(F.lit(0), F.lit(B - 1))
    # Left copies go to pairs (b, j) with j >= b, right copies to (i, b) with i <= b.
    left = tagged.select(
        *[F.col(c).alias(f"a_{c}") for c in cols],
        *[F.col(g).alias(f"_g_{g}") for g in group_cols],
        F.col("_bk").alias("_lo"),
        F.explode(F.filter(partners, lambda j: j >= F.col("_bk"))).alias("_hi"),
    )
    right = tagged.select(
        *[F.col(c).alias(f"b_{c}") for c in cols],
        *[F.col(g).alias(f"_g_{g}") for g in group_cols],
        F.explode(F.filter(partners, lambda i: i <= F.col("_bk"))).alias("_lo"),
        F.col("_bk").alias("_hi"),
    )
    keys = [f"_g_{g}" for g in group_cols] + ["_lo", "_hi"]
    joined = bucket_join(left, right, keys, pairs)
    a_key = F.struct(*[F.col(f"a_{c}") for c in order_cols])
    b_key = F.struct(*[F.col(f"b_{c}") for c in order_cols])
    same_bucket = F.col("_lo") == F.col("_hi")
    kept = joined.where((~same_bucket) | (a_key < b_key))
    # Across buckets each pair appears once, in either orientation: put the smaller first.
    swap = a_key > b_key
    out = kept.select(
        *[F.when(swap, F.col(f"b_{c}")).otherwise(F.col(f"a_{c}")).alias(f"a_{c}") for c in cols],
        *[F.when(swap, F.col(f"a_{c}")).otherwise(F.col(f"b_{c}")).alias(f"b_{c}") for c in cols],
    )
    return out


def token_distance(a: Column, b: Column, threshold: int | None = None) -> Column:
    """Levenshtein distance between two integer arrays, one token per symbol."""
    return symbol_distance(symbols(a), symbols(b), threshold)


def text_distance(a: Column, b: Column, threshold: int | None = None) -> Column:
    """Levenshtein distance between the printed list texts of two arrays."""
    return symbol_distance(symbols(a, "text"), symbols(b, "text"), threshold)


def sequence_distances(
    df: DataFrame,
    id_cols: Sequence[str],
    seq: str,
    metric: str = "token",
    group_cols: Sequence[str] = (),
    max_distance: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Edit distance for every unordered pair of rows (within ``group_cols``).

    Returns ``a_<id>``, ``b_<id>`` for each id column, the group columns and
    ``distance``. With ``max_distance``, only pairs at most that far apart are
    kept: a length test rules pairs out before the distance is computed, and
    the bounded ``levenshtein`` stops early above the threshold.
    """
    id_cols, group_cols = list(id_cols), list(group_cols)
    base = df.select(
        *group_cols, *[c for c in id_cols if c not in group_cols], symbols(F.col(seq), metric).alias("_sym")
    )
    ids = [c for c in id_cols if c not in group_cols]
    if max_distance is None:
        return _row_distances(base, ids, group_cols, buckets)
    return _near_row_pairs(base, ids, group_cols, max_distance, buckets)


# Rows with equal sequences that share one row while distances are measured.
_COPIES = 256


def _row_distances(base: DataFrame, ids: list[str], group_cols: list[str], buckets: int | None) -> DataFrame:
    """Distances of all row pairs, measured once for each pair of different sequences.

    Rows with equal sequences are put together, at most ``_COPIES`` at a time, and
    taken apart again when the distance is known. Rows are counted first, so that
    the number of tasks grows with the pairs and none gets longer.
    """
    n = F.col("count").cast("double")
    largest, pairs = base.groupBy(*group_cols).count().agg(F.max(n), F.sum(n * n) / 2).first()
    buckets = buckets or max(default_buckets(base), math.ceil((largest or 0) / BUCKET_ROWS))
    by_id = Window.partitionBy(*group_cols, "_sym").orderBy(*ids)
    held = base.withColumn("_part", F.floor((F.row_number().over(by_id) - 1) / _COPIES)).groupBy(
        *group_cols, "_sym", "_part").agg(F.collect_list(F.struct(*ids)).alias("_rows"))
    different = all_pairs(held, ["_sym", "_part"], group_cols, buckets, pairs or 0).select(
        *[F.col(f"a_{g}").alias(g) for g in group_cols], F.col("a__rows").alias("_a"), F.col("b__rows").alias("_b"),
        symbol_distance(F.col("a__sym"), F.col("b__sym")).cast("int").alias("distance"))
    equal = held.select(*group_cols, F.col("_rows").alias("_a"), F.col("_rows").alias("_b"), F.lit(0).alias("distance"))

    def rows(pairs: DataFrame) -> DataFrame:
        one = pairs.select(*group_cols, "distance", "_b", F.explode("_a").alias("_x"))
        return one.select(*group_cols, "distance", "_x", F.explode("_b").alias("_y"))

    apart = rows(different).where(F.col("_x") != F.col("_y")).select(
        *group_cols, "distance", F.least("_x", "_y").alias("_x"), F.greatest("_x", "_y").alias("_y"))
    both = apart.unionByName(rows(equal).where(F.col("_x") < F.col("_y")))
    return both.select(*group_cols, *[F.col(f"_x.{c}").alias(f"a_{c}") for c in ids],
                       *[F.col(f"_y.{c}").alias(f"b_{c}") for c in ids], "distance")


def _near_row_pairs(base: DataFrame, ids: list[str], group_cols: list[str], t: int, buckets: int | None) -> DataFrame:
    """Row pairs within distance ``t``: equal sequences pair at distance 0
    (bucket-pair join within each sequence), different ones through the
    blocked candidate search on distinct sequences."""
    same = all_pairs(base, ids, [*group_cols, "_sym"], buckets).select(
        *[F.col(f"a_{g}").alias(g) for g in group_cols],
        *[F.col(f"a_{c}") for c in ids], *[F.col(f"b_{c}") for c in ids], F.lit(0).alias("distance"),
    )
    distinct = base.select("_sym").distinct().select(F.col("_sym").alias("key"), F.col("_sym").alias("sym"))
    near = near_sequence_pairs(distinct, "key", "sym", t)
    a = base.select(*group_cols, *[F.col(c).alias(f"a_{c}") for c in ids], F.col("_sym").alias("key_a"))
    b = base.select(*group_cols, *[F.col(c).alias(f"b_{c}") for c in ids], F.col("_sym").alias("key_b"))
    crossed = near.join(a, "key_a").join(b, ["key_b", *group_cols])
    a_key = F.struct(*[F.col(f"a_{c}") for c in ids])
    b_key = F.struct(*[F.col(f"b_{c}") for c in ids])
    swap = a_key > b_key
    oriented = crossed.select(
        *group_cols,
        *[F.when(swap, F.col(f"b_{c}")).otherwise(F.col(f"a_{c}")).alias(f"a_{c}") for c in ids],
        *[F.when(swap, F.col(f"a_{c}")).otherwise(F.col(f"b_{c}")).alias(f"b_{c}") for c in ids],
        "distance",
    )
    return same.unionByName(oriented)


def near_candidates(seqs: DataFrame, key: str, text: str, max_distance: int) -> DataFrame:
    """Pairs ``(key_a, key_b)``, ``key_a < key_b``, that may lie within ``max_distance`` edits.

    ``seqs`` holds one row per sequence: a unique ``key`` and ``text`` with one
    character per token. No pair within the distance is missing.

    The shorter text of a pair, ``a``, is cut into ``t + 1`` segments; ``t``
    edits spoil at most ``t`` of them. Before segment ``i`` (from 0) there are
    ``i`` others and after it ``t - i``, so if it is the one to look for, at most
    ``i`` edits lie before it and ``t - i`` after it. That leaves few places of
    ``b`` where it can stand: those within ``i`` of its own place counted from
    the start, and within ``t - i`` of it counted from the end. Segments and
    these pieces meet on (length of ``a``, ``i``, content).

    Texts of at most ``t`` tokens cannot be cut. Two of them are always within
    ``t`` edits; a longer text within ``t`` edits shares a token with them.
    """
    t = int(max_distance)
    base = seqs.select(F.col(key).alias("k"), F.col(text).alias("s"), F.length(text).alias("n"))

    def cut(i: int, n: Column) -> tuple[Column, Column]:
        first = F.floor(n * i / (t + 1)).cast("int")
        return first, F.floor(n * (i + 1) / (t + 1)).cast("int") - first

    def segment(i: int) -> Column:
        first, size = cut(i, F.col("n"))
        return F.struct(F.lit(i).alias("i"), F.substring("s", first + 1, size).alias("piece"))

    def places(i: int) -> Column:
        (first, size), longer = cut(i, F.col("na")), F.col("n") - F.col("na")
        low = F.greatest(first - i, first + longer - (t - i), F.lit(0))
        high = F.least(first + i, first + longer + (t - i), F.col("n") - size)
        return F.struct(F.lit(i).alias("i"), size.alias("size"), low.alias("low"), high.alias("high"))

    long = base.where(F.col("n") > t)
    segments = long.select(F.col("k").alias("ka"), F.col("n").alias("na"), F.inline(F.array(*map(segment, range(t + 1)))))
    lengths = F.sequence(F.greatest(F.col("n") - t, F.lit(t + 1)), F.col("n"))
    pieces = (
        long.select("k", "s", "n", F.explode(lengths).alias("na"))
        .select("k", "s", "n", "na", F.inline(F.filter(F.array(*map(places, range(t + 1))), lambda p: p["low"] <= p["high"])))
        .select("k", "s", "n", "na", "i", "size", F.explode(F.sequence("low", "high")).alias("at"))
        .select(F.col("k").alias("kb"), F.col("n").alias("nb"), "na", "i", F.substring("s", F.col("at") + 1, F.col("size")).alias("piece"))
        .distinct()
    )
    cut_pairs = segments.join(pieces, ["na", "i", "piece"]).where((F.col("na") < F.col("nb")) | (F.col("ka") < F.col("kb")))

    tokens = F.array_distinct(F.transform(F.sequence(F.lit(1), F.col("n")), lambda at: F.substring("s", at, F.lit(1))))
    short = base.where(F.col("n") <= t)
    shared = short.where(F.col("n") > 0).select(F.col("k").alias("ka"), F.col("n").alias("na"), F.explode(tokens).alias("token")).join(
        long.where(F.col("n") <= 2 * t).select(F.col("k").alias("kb"), F.col("n").alias("nb"), F.explode(tokens).alias("token")), "token"
    ).where(F.col("nb") - F.col("na") <= t)
    return (
        cut_pairs.select("ka", "kb").unionByName(shared.select("ka", "kb"))
        .select(F.least("ka", "kb").alias("key_a"), F.greatest("ka", "kb").alias("key_b")).distinct()
        .unionByName(all_pairs(short.select("k"), ["k"]).select(F.col("a_k").alias("key_a"), F.col("b_k").alias("key_b")))
    )


def near_sequence_pairs(seqs: DataFrame, key: str, sym: str, max_distance: int) -> DataFrame:
    """Pairs of distinct sequences whose edit distance is at most ``max_distance``.

    ``seqs`` holds one row per distinct sequence: a unique ``key`` and its
    symbols ``sym`` (one character per token). Returns
    ``(key_a, key_b, distance)`` with ``key_a < key_b``. Candidates come from
    :func:`near_candidates`; the exact bounded ``levenshtein`` then decides.
    """
    syms = seqs.select(F.col(key).alias("k"), F.col(sym).alias("s"))
    scored = (
        near_candidates(syms.withColumn("text", F.col("s.text")), "k", "text", max_distance)
        .join(syms.withColumnRenamed("k", "key_a").withColumnRenamed("s", "sa"), "key_a")
        .join(syms.withColumnRenamed("k", "key_b").withColumnRenamed("s", "sb"), "key_b")
        .withColumn("distance", symbol_distance(F.col("sa"), F.col("sb"), int(max_distance)))
    )
    return scored.where(F.col("distance") >= 0).select("key_a", "key_b", F.col("distance").cast("int"))
