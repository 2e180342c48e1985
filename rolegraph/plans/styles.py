"""Style classes of team signatures and the role patterns inside them.

Signatures (archived files, or those built from lineups) are clustered by
k-medoids on edit distance; classes are numbered by the earliest
(season, team) they hold. Role baskets (distinct role ids of a signature)
feed FP-growth, overall and within one class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rolegraph.functions.arrays import list_text, sequence_items
from rolegraph.operators import distances as dist
from rolegraph.operators import kmedoids as kmed
from rolegraph.operators import patterns as pat
from rolegraph.operators import relational as rel
from rolegraph.session import cut_lineage, scratch_path
from rolegraph.sources import signatures as sig
from rolegraph.sources.csv import with_list_text, write_by_period, write_csv_table
from rolegraph.sources.tables import read_table

ROW_ID = ["source_file", "idx"]

# Reference SQL (DuckDB) for the queries whose result plain SQL can state.
_PARSED_SQL = """
WITH t AS (
  SELECT *, regexp_full_match(features, '\\s*\\[\\s*(\\d+\\s*(,\\s*\\d+\\s*)*)?\\]\\s*') AS shape_ok,
         regexp_replace(regexp_extract(features, '\\[(.*)\\]', 1), '\\s', '', 'g') AS inner_text
  FROM signature_files
),
p AS (
  SELECT *, CASE WHEN NOT shape_ok THEN NULL
                 WHEN inner_text = '' THEN CAST([] AS INTEGER[])
                 ELSE list_transform(string_split(inner_text, ','), lambda x: TRY_CAST(x AS INTEGER)) END AS seq
  FROM t
)
SELECT *, coalesce(seq IS NOT NULL AND NOT list_contains(list_transform(seq, lambda x: x IS NULL), true), false) AS ok
FROM p
"""

SIGNATURE_LOAD_SQL = "WITH q AS (" + _PARSED_SQL + ") SELECT source_file, idx, team, season, seq AS features FROM q WHERE ok"

SIGNATURE_REJECTS_SQL = "WITH q AS (" + _PARSED_SQL + ") SELECT source_file, idx, team, season, features FROM q WHERE NOT ok"

SIGNATURE_BASKETS_SQL = (
    "WITH s AS (" + SIGNATURE_LOAD_SQL + ") "
    "SELECT source_file, idx, team, season, features, list_sort(list_distinct(features)) AS items FROM s"
)

# Token distance over one ASCII character per role id (role ids stay below 95).
SIGNATURE_TOKEN_DISTANCES_SQL = (
    "WITH s AS (" + SIGNATURE_LOAD_SQL + "), "
    "t AS (SELECT source_file, idx, array_to_string(list_transform(features, lambda x: chr(32 + x)), '') AS sym FROM s) "
    "SELECT a.source_file AS file_a, a.idx AS idx_a, b.source_file AS file_b, b.idx AS idx_b, "
    "CAST(levenshtein(a.sym, b.sym) AS INTEGER) AS distance "
    "FROM t a JOIN t b ON (a.source_file < b.source_file OR (a.source_file = b.source_file AND a.idx < b.idx))"
)

SEASON_SIGNATURE_DISTANCES_SQL = (
    "WITH s AS (" + SIGNATURE_LOAD_SQL + "), "
    "t AS (SELECT source_file, idx, season, array_to_string(list_transform(features, lambda x: chr(32 + x)), '') AS sym FROM s) "
    "SELECT a.season, a.source_file AS file_a, a.idx AS idx_a, b.source_file AS file_b, b.idx AS idx_b, "
    "CAST(levenshtein(a.sym, b.sym) AS INTEGER) AS distance "
    "FROM t a JOIN t b ON a.season = b.season "
    "AND (a.source_file < b.source_file OR (a.source_file = b.source_file AND a.idx < b.idx))"
)

SIGNATURE_NEAR_PAIRS_SQL = "SELECT * FROM (" + SIGNATURE_TOKEN_DISTANCES_SQL + ") WHERE distance <= 10"

# Frequent sets by enumerating every subset of the (small) role alphabet.
FREQUENT_ROLE_SETS_SQL = (
    "WITH b AS (" + SIGNATURE_BASKETS_SQL + "), "
    "al AS (SELECT coalesce(list_sort(list_distinct(flatten(list(items)))), []) AS alphabet FROM b), "
    "m AS (SELECT range AS mask FROM range(1, (SELECT CAST(1 AS BIGINT) << len(alphabet) FROM al))), "
    "c AS (SELECT list_filter(alphabet, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS items FROM m, al) "
    "SELECT c.items, count(*) AS freq FROM c JOIN b ON list_has_all(b.items, c.items) "
    "GROUP BY c.items HAVING count(*) >= ceil(0.3 * (SELECT count(*) FROM b))"
)

ROLE_ASSOCIATION_RULES_SQL = (
    "WITH f AS (" + FREQUENT_ROLE_SETS_SQL + "), n AS (SELECT count(*) AS n FROM (" + SIGNATURE_BASKETS_SQL + ")), "
    "r AS (SELECT items, freq, unnest(items) AS c FROM f WHERE len(items) > 1), "
    "ra AS (SELECT list_filter(items, lambda x: x <> c) AS antecedent, [c] AS consequent, freq, c FROM r) "
    "SELECT ra.antecedent, ra.consequent, ra.freq / fa.freq AS confidence, "
    "(ra.freq / fa.freq) / (fc.freq / n.n) AS lift, ra.freq / n.n AS support "
    "FROM ra JOIN f fa ON fa.items = ra.antecedent JOIN f fc ON fc.items = [ra.c] CROSS JOIN n "
    "WHERE ra.freq / fa.freq >= 0.3"
)

ROLE_PREDICTIONS_SQL = (
    "WITH b AS (" + SIGNATURE_BASKETS_SQL + "), r AS (" + ROLE_ASSOCIATION_RULES_SQL + "), "
    "hits AS (SELECT b.source_file, b.idx, r.consequent[1] AS c FROM b JOIN r "
    "         ON list_has_all(b.items, r.antecedent) AND NOT list_contains(b.items, r.consequent[1])) "
    "SELECT b.source_file, b.idx, b.items, "
    "coalesce(list_sort(list_distinct(list(h.c) FILTER (WHERE h.c IS NOT NULL))), CAST([] AS INTEGER[])) AS prediction "
    "FROM b LEFT JOIN hits h ON b.source_file = h.source_file AND b.idx = h.idx GROUP BY b.source_file, b.idx, b.items"
)

TOP_ROLE_SETS_SQL = (
    "SELECT CAST(position AS INTEGER) AS position, items, freq FROM ("
    "SELECT *, row_number() OVER (ORDER BY freq DESC, items) AS position FROM (" + FREQUENT_ROLE_SETS_SQL + ")) "
    "WHERE position <= 20"
)

SIGNATURE_TEXT_DISTANCES_SQL = (
    "WITH s AS (" + SIGNATURE_LOAD_SQL + "), "
    "t AS (SELECT source_file, idx, '[' || array_to_string(features, ', ') || ']' AS sym FROM s) "
    "SELECT a.source_file AS file_a, a.idx AS idx_a, b.source_file AS file_b, b.idx AS idx_b, "
    "CAST(levenshtein(a.sym, b.sym) AS INTEGER) AS distance "
    "FROM t a JOIN t b ON (a.source_file < b.source_file OR (a.source_file = b.source_file AND a.idx < b.idx))"
)


# --- loading -----------------------------------------------------------------

def signature_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived signatures with list text parsed into integer arrays."""
    return sig.load_signatures(read_table(spark, data_dir, "signature_files"))


def signature_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived signature lines whose list text does not parse."""
    return sig.signature_rejects(read_table(spark, data_dir, "signature_files"))


def run_signature_load(spark: SparkSession, data_dir: str, table_path: str, quarantine_path: str) -> None:
    """Write the parsed signature table and the quarantined lines as Parquet."""
    signature_load(spark, data_dir).write.mode("overwrite").parquet(table_path)
    signature_rejects(spark, data_dir).write.mode("overwrite").parquet(quarantine_path)


def baskets_of(signatures: DataFrame) -> DataFrame:
    return signatures.withColumn("items", sequence_items(F.col("features")))


def signature_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed signature with its basket of distinct role ids."""
    return baskets_of(signature_load(spark, data_dir)).select(
        "source_file", "idx", "team", "season", "features", "items"
    )


# --- distances -----------------------------------------------------------------

def _pairs(df: DataFrame, metric: str, group=(), max_distance=None) -> DataFrame:
    out = dist.sequence_distances(df, ROW_ID, "features", metric, group, max_distance)
    return out.select(
        *group,
        F.col("a_source_file").alias("file_a"),
        F.col("a_idx").alias("idx_a"),
        F.col("b_source_file").alias("file_b"),
        F.col("b_idx").alias("idx_b"),
        "distance",
    )


def signature_token_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token edit distance for every unordered pair of parsed signatures."""
    return _pairs(signature_load(spark, data_dir), "token")


def signature_text_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character edit distance between printed list texts, every pair."""
    return _pairs(signature_load(spark, data_dir), "text")


def season_signature_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token edit distance for every pair of signatures of the same season."""
    return _pairs(signature_load(spark, data_dir), "token", ["season"])


def signature_near_pairs(spark: SparkSession, data_dir: str, max_distance: int = 10) -> DataFrame:
    """Signature pairs whose token edit distance is at most ``max_distance``."""
    return _pairs(signature_load(spark, data_dir), "token", max_distance=max_distance)


# --- clustering ----------------------------------------------------------------

def style_kmedoids_of(signatures: DataFrame, k: int = 5, metric: str = "token") -> DataFrame:
    return kmed.kmedoids(signatures, "features", k, metric)


def style_kmedoids(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """k-medoids (token distance) of all distinct parsed signatures."""
    return style_kmedoids_of(signature_load(spark, data_dir), k)


def style_kmedoids_2016(spark: SparkSession, data_dir: str, season: int = 2016, k: int = 5) -> DataFrame:
    """k-medoids (token distance) of one season's signatures."""
    return style_kmedoids_of(signature_load(spark, data_dir).where(F.col("season") == season), k)


def style_kmedoids_text(spark: SparkSession, data_dir: str, season: int = 2016, k: int = 3) -> DataFrame:
    """k-medoids on character distance of printed lists, one season."""
    return style_kmedoids_of(signature_load(spark, data_dir).where(F.col("season") == season), k, "text")


def kmedoids_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised k-medoids cost for k = 1..14 (all runs advance together)."""
    return kmed.kmedoids_elbow(signature_load(spark, data_dir), "features", range(1, 15), 25, 5)


def logged_signatures(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The signatures logged after each game, one per delivery: (parsed, lines that do not parse)."""
    log = read_table(spark, data_dir, "signature_log").dropDuplicates(["sig_id"])
    return sig.parse_list_column(log)


def logged_signature_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Exact k-medoids of every distinct signature in the log of games."""
    return style_kmedoids_of(logged_signatures(spark, data_dir)[0], k)


def run_logged_signature_clusters(spark: SparkSession, data_dir: str, table_path: str, quarantine_path: str) -> None:
    """Write the clusters of logged signatures and the quarantined lines as Parquet."""
    logged_signature_clusters(spark, data_dir).write.mode("overwrite").parquet(table_path)
    logged_signatures(spark, data_dir)[1].write.mode("overwrite").parquet(quarantine_path)


def label_signatures(rows: DataFrame, clusters: DataFrame, group_cols=("season", "team")) -> DataFrame:
    """Attach ``label`` to every row: its sequence's cluster, classes numbered
    0.. by the smallest (season, team) among their rows.

    ``clusters`` is a k-medoids result (features, medoid, ...). The class
    table has one row per cluster (at most k), so ordering it is bounded work.
    Clusters hold every sequence and are joined in a shuffle, not broadcast.
    """
    key_rows = rows.withColumn("_key", list_text(F.col("features")))
    key_med = clusters.select(list_text(F.col("features")).alias("_key"), list_text(F.col("medoid")).alias("_medoid"))
    tagged = key_rows.join(key_med.hint("shuffle_hash"), "_key")
    labels = rel.dense_cluster_ids(tagged, "_medoid", list(group_cols), "label")
    return tagged.join(labels, "_medoid")


def style_classes_of(signatures: DataFrame, k: int = 5) -> DataFrame:
    sigs = signatures.persist()
    clusters = style_kmedoids_of(sigs, k)
    labelled = label_signatures(sigs, clusters)
    return baskets_of(labelled)


def style_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed signature with its basket and style class (k = 5, all seasons)."""
    return style_classes_of(signature_load(spark, data_dir)).select(
        "source_file", "idx", "team", "features", "season", "items", "label"
    )


def run_style_classes(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the labelled signature table as CSV with list text."""
    write_csv_table(style_classes(spark, data_dir), out_path)


def style_classes_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled table as exported: arrays as list text."""
    return with_list_text(style_classes(spark, data_dir))


def latest_season_signatures(log: DataFrame, season: int) -> DataFrame:
    """``(team, season, features)`` after each team's last game of ``season``, from parsed log rows.

    Of several rows for one game the greatest ``sig_id`` counts.
    """
    of_season = log.where(F.col("season") == season)
    return of_season.groupBy("team", "season").agg(F.max_by("features", F.struct("game", "sig_id")).alias("features"))


def refresh_season(spark: SparkSession, archive: str, log: DataFrame, season: int, rejects: str) -> None:
    """Write one season of the signature archive anew from the log of signatures after each game.

    ``archive`` holds one folder per season. Only that of ``season`` is replaced,
    and only if the log has a usable row for it. Log rows of the season whose
    list text does not parse are written to ``rejects``.
    """
    usable, unusable = sig.parse_list_column(log.where(F.col("season") == season), "features")
    unusable.write.mode("overwrite").parquet(rejects)
    write_by_period(latest_season_signatures(usable, season), archive, "season", fmt="parquet")


def signature_season_refresh(spark: SparkSession, data_dir: str, season: int = 2016) -> DataFrame:
    """The signature archive after one season was written anew, all seasons together."""
    root = scratch_path(spark, "signature-archive")
    columns = ["team", "season", "features"]
    write_by_period(signature_load(spark, data_dir).select(*columns), f"{root}/archive", "season", fmt="parquet")
    refresh_season(spark, f"{root}/archive", read_table(spark, data_dir, "signature_log"), season, f"{root}/rejects")
    return spark.read.schema("team string, season int, features array<int>").parquet(f"{root}/archive").select(*columns)


def team_style_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's style class by season, beside that of its season before."""
    return style_history(style_classes(spark, data_dir))


def style_history(classes: DataFrame) -> DataFrame:
    """One row per (team, season), from its first line; a team's first season has no previous one."""
    first = classes.groupBy("team", "season").agg(F.min_by("label", F.struct(*ROW_ID)).alias("label"))
    by_season = Window.partitionBy("team").orderBy("season")
    out = first.withColumns({f"previous_{c}": F.lag(c).over(by_season) for c in ("season", "label")})
    return out.withColumn("changed", F.col("label") != F.col("previous_label"))


def class_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (team, season) members of each style class, sorted."""
    return rel.cluster_rosters(style_classes(spark, data_dir), "label", ["team", "season"])


def class_medoids(signatures: DataFrame) -> DataFrame:
    """``(features, label)``: the medoid of each style class, at most five rows."""
    labelled = label_signatures(signatures, style_kmedoids_of(signatures))
    return labelled.where(F.col("_key") == F.col("_medoid")).select("features", "label").distinct()


def teams_by_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signature rows equal to a class medoid, with that class's label."""
    sigs = signature_load(spark, data_dir).persist()
    medoids = class_medoids(sigs)
    return rel.entities_by_sequence(sigs, medoids, "features").select("label", "source_file", "idx", "team", "season")


# --- patterns ------------------------------------------------------------------

def _empty_itemsets(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "items array<int>, freq bigint")


def _empty_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "antecedent array<int>, consequent array<int>, confidence double, lift double, support double"
    )


def frequent_role_sets(spark: SparkSession, data_dir: str, min_support: float = 0.3) -> DataFrame:
    """Frequent role-id sets over all signature baskets."""
    model = pat.fit_patterns(signature_baskets(spark, data_dir), "items", min_support, 0.3)
    return pat.frequent_itemsets(model)


def role_association_rules(spark: SparkSession, data_dir: str, min_support: float = 0.3, min_confidence: float = 0.3) -> DataFrame:
    """Association rules over all signature baskets."""
    model = pat.fit_patterns(signature_baskets(spark, data_dir), "items", min_support, min_confidence)
    return pat.association_rules(model)


def role_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role ids suggested for each basket by the overall rules."""
    baskets = signature_baskets(spark, data_dir).persist()
    model = pat.fit_patterns(baskets, "items", 0.3, 0.3)
    return pat.predict_items(model, baskets.select("source_file", "idx", "items"))


def class_baskets(classes: DataFrame, label: int) -> DataFrame:
    return rel.select_segment(classes, F.col("label") == label, ["items"])


def class_patterns(classes: DataFrame, label: int = 4, min_support: float = 0.5, min_confidence: float = 0.6):
    """(itemsets, rules ranked by confidence) within one class; empty for an empty class."""
    spark = classes.sparkSession
    baskets = class_baskets(classes, label).persist()
    if baskets.limit(1).count() == 0:
        return _empty_itemsets(spark), _empty_rules(spark)
    model = pat.fit_patterns(baskets, "items", min_support, min_confidence)
    rules = pat.association_rules(model).orderBy(F.col("confidence").desc(), "antecedent", "consequent")
    return pat.frequent_itemsets(model), rules


def class_frequent_sets(spark: SparkSession, data_dir: str, label: int = 4) -> DataFrame:
    """Frequent role sets within one style class (support 0.5)."""
    return class_patterns(style_classes(spark, data_dir), label)[0]


def class_association_rules(spark: SparkSession, data_dir: str, label: int = 4) -> DataFrame:
    """Rules within one style class (support 0.5, confidence 0.6), by confidence."""
    return class_patterns(style_classes(spark, data_dir), label)[1]


def rules_of_every_class(classes: DataFrame, min_support: float = 0.5, min_confidence: float = 0.6) -> DataFrame:
    """Association rules within each style class, with its ``label``.

    One FP-growth fit per class; there are as many classes as medoids.
    """
    rules = _empty_rules(classes.sparkSession).withColumn("label", F.lit(0))
    for row in classes.select("label").distinct().orderBy("label").collect():
        found = class_patterns(classes, row.label, min_support, min_confidence)[1]
        rules = rules.unionByName(found.withColumn("label", F.lit(row.label)))
    return rules.select("label", "antecedent", "consequent", "confidence", "lift", "support")


def class_rules_of_archive(spark: SparkSession, files: str, out_dir: str) -> DataFrame:
    """Style classes of all archived signature CSV files, and the rules of every class.

    Writes the labelled table to ``out_dir/classes`` as CSV and the lines that do
    not parse to ``out_dir/rejects``; returns the rules.
    """
    archive = sig.read_signature_archive(spark, files)
    out_dir = out_dir.rstrip("/")
    sig.signature_rejects(archive).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    labelled = style_classes_of(sig.load_signatures(archive))
    classes = cut_lineage(labelled.select(*ROW_ID, "team", "features", "season", "items", "label"))
    write_csv_table(classes, f"{out_dir}/classes")
    return rules_of_every_class(classes)


def top_role_sets(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent role sets, ties by items ascending."""
    sets = frequent_role_sets(spark, data_dir)
    w = Window.orderBy(F.col("freq").desc(), F.col("items").asc())
    return sets.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= n).select(
        "position", "items", "freq"
    )
