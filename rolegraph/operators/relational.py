"""Relational building blocks: eligibility, fills, rates, scaling, packing,
joins of cluster labels, window picks and ranked cuts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolegraph.operators.ranking import with_positions


def qualify_rows(
    df: DataFrame,
    amount: str = "mp",
    units: str = "g",
    period: str = "yr",
    min_rate: float = 15.0,
    min_units: int = 50,
    periods: tuple[int, int] = (2010, 2016),
) -> DataFrame:
    """Keep rows with ``units > min_units``, ``amount / units > min_rate`` (both
    strict) and ``period`` within ``periods`` inclusive. A null amount fails."""
    rate = F.try_divide(F.col(amount), F.col(units))
    # Separate conjuncts (a null fails each): the unit and period bounds reach the scan.
    return (
        df.where(F.col(units) > min_units)
        .where(F.col(period).between(*periods))
        .where(rate > min_rate)
    )


def fill_missing(df: DataFrame, cols: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replace nulls in ``cols`` by ``value``."""
    return df.na.fill(value, subset=list(cols))


def select_segment(df: DataFrame, where: Column | None = None, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows matching ``where`` (teams, seasons or a class label), projected to ``cols``."""
    out = df if where is None else df.where(where)
    return out if cols is None else out.select(*cols)


def per_unit_rates(df: DataFrame, cols: Sequence[str], units: str = "g", prefix: str = "r_") -> DataFrame:
    """Add ``prefix + c`` = ``c / units`` for every column in ``cols`` (null for 0 units)."""
    return df.withColumns({f"{prefix}{c}": F.try_divide(F.col(c), F.col(units)) for c in cols})


def feature_ranges(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Global minimum and maximum of each column, in one aggregation pass.

    Returns one row per column: ``(feature, min_value, max_value)``; the column
    name is given without its rate prefix by the caller's choice of ``cols``.
    """
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"min__{c}"), F.max(c).alias(f"max__{c}")]
    wide = df.agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("feature"), F.col(f"min__{c}").alias("min_value"), F.col(f"max__{c}").alias("max_value"))
                for c in cols
            ]
        )
    )
    return wide.select(stack.alias("r")).select("r.*")


def fit_ranges(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Minimum and maximum of every column from one aggregation pass.

    Like fitting a scaler model: the result is 2 x len(cols) numbers, whatever
    the number of rows.
    """
    row = df.agg(*[F.min(c).alias(f"lo_{i}") for i, c in enumerate(cols)],
                 *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"lo_{i}"], row[f"hi_{i}"]) for i, c in enumerate(cols)}


def min_max_scale(df: DataFrame, cols: Sequence[str], ranges: dict[str, tuple[float, float]] | None = None,
                  suffix: str = "") -> DataFrame:
    """``(x - min) / (max - min)`` with min and max over all rows; a constant
    column scales to 0.0. The bounds enter the plan as literals."""
    ranges = ranges if ranges is not None else fit_ranges(df, cols)
    scaled = {}
    for c in cols:
        lo, hi = ranges[c]
        if lo is None or hi is None or not hi > lo:
            scaled[f"{c}{suffix}"] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            scaled[f"{c}{suffix}"] = (F.col(c) - F.lit(float(lo))) / F.lit(float(hi - lo))
    return df.withColumns(scaled)


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns, in order, into one ``array<double>`` column."""
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in cols]))


def unpack_features(df: DataFrame, col: str, names: Sequence[str]) -> DataFrame:
    """Split an array column into one column per name, in order."""
    return df.withColumns({n: F.col(col)[i] for i, n in enumerate(names)})


def attach_clusters(df: DataFrame, assignments: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Inner equi-join of cluster ids onto source rows by the full row key."""
    return df.join(assignments, on, "inner")


def lookup_labels(df: DataFrame, labels: DataFrame, on: Sequence[str], label: str = "label", default: int = 0) -> DataFrame:
    """Each row's label by key, or ``default`` when the key has none."""
    return df.join(labels, list(on), "left").withColumn(label, F.coalesce(F.col(label), F.lit(default)))


def entities_by_sequence(df: DataFrame, labelled: DataFrame, seq: str) -> DataFrame:
    """Rows of ``df`` whose sequence equals a labelled sequence exactly (equi-join on the array)."""
    return df.join(labelled, seq, "inner")


def node_attributes(communities: DataFrame, ranks: DataFrame, on: Sequence[str]) -> DataFrame:
    """Community and rank per vertex, with display size ``pagerank^2 * 100``."""
    return communities.join(ranks, list(on)).withColumn("size", F.pow("pagerank", 2) * 100)


def distinct_assignments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct rows over ``cols``."""
    return df.select(*cols).distinct()


def cluster_rosters(df: DataFrame, label: str, members: Sequence[str]) -> DataFrame:
    """Per label, the sorted distinct member structs of its rows."""
    return df.groupBy(label).agg(F.array_sort(F.collect_set(F.struct(*members))).alias("members"))


def first_n_per_group(df: DataFrame, keys: Sequence[str], order_by: str, n: int = 3, rank_col: str = "rank") -> DataFrame:
    """The ``n`` rows with the smallest ``order_by`` per group, numbered 1..n.

    ``order_by`` must be a total order within a group. Spark plans the
    ``rank <= n`` filter as a per-partition group limit before the shuffle,
    so a hot group ships at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def share_weights(df: DataFrame, keys: Sequence[str], amount: str = "mp", slots: int = 10, out: str = "weight") -> DataFrame:
    """``ceil(amount * slots / total)``, total the group's non-null amounts.

    Null when the amount is null or the total is 0. Totals come from a grouped
    aggregation joined back rather than a window, so no group is sorted whole.

    Amounts are added and divided as decimals of nine places, so that neither
    the order of the rows nor a rounding error moves a share that is an exact
    fraction of ``slots``.
    """
    exact = F.col(amount).try_cast("decimal(27,9)")
    totals = df.groupBy(*keys).agg(F.sum(exact).alias("_total"))
    joined = df.join(totals, list(keys), "left")
    share, total = exact * slots, F.when(F.col("_total") != 0, F.col("_total"))
    whole = F.call_function("div", share, total)
    rest = share - whole * total
    w = whole + F.when((rest != 0) & ((rest > 0) == (total > 0)), 1).otherwise(0)
    return joined.withColumn(out, w.cast("int")).drop("_total")


def dense_cluster_ids(df: DataFrame, cluster: str, order_by: Sequence[str], out: str = "label") -> DataFrame:
    """Renumber clusters 0.. by the smallest ``order_by`` tuple among their rows.

    Returns ``(cluster, out)``, one row per cluster. The ordering runs on one
    row per cluster (the per-cluster minimum comes from a partial
    aggregation), so its single sorted partition holds k rows, not the data.
    """
    firsts = df.groupBy(cluster).agg(F.min(F.struct(*order_by)).alias("_first"))
    return firsts.select(cluster, (F.row_number().over(Window.orderBy("_first")) - 1).cast("int").alias(out))


def dense_codes(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Zero-based codes of the distinct ``value``s per group, in ascending order.

    Returns ``(*keys, value, out)``. The distinct values are numbered over all
    groups at once, in ranges, and each group's first number is taken off, so a
    group with very many values takes many tasks.
    """
    keys = list(keys)
    placed = with_positions(df.select(*keys, value).distinct(), [*keys, value], "_at")
    firsts = placed.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.min("_at").alias("_first"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return placed.join(firsts, same).select(*keys, value, (F.col("_at") - F.col("_first")).cast("int").alias(out))


def ranked(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int, position: str = "position") -> DataFrame:
    """Top ``n`` rows per group in ``order_by`` order, numbered 1..n."""
    w = Window.partitionBy(*keys).orderBy(*order_by) if keys else Window.orderBy(*order_by)
    return df.withColumn(position, F.row_number().over(w).cast("int")).where(F.col(position) <= n)


def union_periods(dfs: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of same-schema tables, matched by column name."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
