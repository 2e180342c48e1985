"""Player roles: statistics -> eligible seasons -> per-game rates -> min-max
scaling -> PCA -> k-means roles.

The clean-load jobs validate deliveries; the role chain follows the eligibility
rule (over 50 games, over 15 minutes per game, years 2010-2016) on the
delivered rows, with missing statistics counted as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolegraph.functions.text import strip_whitespace
from rolegraph.operators import relational as rel
from rolegraph.operators import vectors
from rolegraph.sources.csv import write_csv_table
from rolegraph.sources.tables import PLAYER_SEASONS, STAT_COLUMNS, read_table

PLAYER_COLUMNS = [f.name for f in PLAYER_SEASONS.fields]
RATE_COLUMNS = [f"r_{c}" for c in STAT_COLUMNS]
PC_COLUMNS = ["pc1", "pc2", "pc3"]
ROLE_COLUMNS = ["player", "team_id", "yr", "prediction"]
ROLE_YEARS = (2010, 2016)  # the seasons that roles are learned from
LATER_YEARS = (2017, 2**31 - 1)


_STATS = ", ".join(STAT_COLUMNS)
_FILLED = ", ".join(f"coalesce({c}, 0) AS {c}" for c in STAT_COLUMNS)
_RATES = ", ".join(f"coalesce({c}, 0) / g AS r_{c}" for c in STAT_COLUMNS)

# Reference SQL (DuckDB) for the queries whose result plain SQL can state.
PLAYER_STATS_LOAD_SQL = f"""
SELECT DISTINCT stat_id, player_id, regexp_replace(player, '^\\s+|\\s+$', '', 'g') AS player,
       team_id, yr, g, mp, {_STATS}
FROM player_seasons
WHERE g >= 0 AND (mp IS NULL OR mp >= 0) AND yr BETWEEN 1900 AND 2100
"""

PLAYER_STATS_REJECTS_SQL = f"""
SELECT DISTINCT stat_id, player_id, player, team_id, yr, g, mp, {_STATS}
FROM player_seasons
WHERE NOT coalesce(g >= 0 AND (mp IS NULL OR mp >= 0) AND yr BETWEEN 1900 AND 2100, false)
"""

DISTINCT_ROLE_ROWS_SQL = "SELECT DISTINCT player, team_id, yr, prediction FROM role_sheets"

QUALIFIED_PLAYER_SEASONS_SQL = f"""
SELECT DISTINCT stat_id, player_id, player, team_id, yr, g, mp, {_FILLED}
FROM player_seasons
WHERE g > 50 AND mp / g > 15 AND yr BETWEEN 2010 AND 2016
"""

PER_GAME_RATES_SQL = f"""
SELECT stat_id, player, team_id, yr, {_RATES}
FROM (SELECT DISTINCT * FROM player_seasons)
WHERE g > 50 AND mp / g > 15 AND yr BETWEEN 2010 AND 2016
"""

FEATURE_RANGES_SQL = "WITH r AS (" + PER_GAME_RATES_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, min(r_{c}) AS min_value, max(r_{c}) AS max_value FROM r" for c in STAT_COLUMNS
)


_SCALED = ", ".join(
    f"CASE WHEN max(r_{c}) OVER () > min(r_{c}) OVER () "
    f"THEN (r_{c} - min(r_{c}) OVER ()) / (max(r_{c}) OVER () - min(r_{c}) OVER ()) ELSE 0.0 END"
    for c in STAT_COLUMNS
)
SCALED_FEATURES_SQL = (
    "SELECT stat_id, player, team_id, yr, [" + _SCALED + "] AS features FROM (" + PER_GAME_RATES_SQL + ")"
)


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """player_seasons as delivered, repeated deliveries included."""
    return read_table(spark, data_dir, "player_seasons")


def _valid():
    return (F.col("g") >= 0) & (F.col("mp").isNull() | (F.col("mp") >= 0)) & F.col("yr").between(1900, 2100)


# Repeated deliveries are verbatim copies (same stat_id, same values), so every
# row filter below runs before the de-duplication: the filter reaches the
# Parquet scan and only surviving rows are shuffled by stat_id.

def player_stats_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean statistics: one row per valid stat_id, player trimmed of outer white space."""
    df = deliveries(spark, data_dir).where(_valid()).dropDuplicates(["stat_id"])
    return df.withColumn("player", strip_whitespace(F.col("player"))).select(*PLAYER_COLUMNS)


def player_stats_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined deliveries: g < 0, mp < 0 or yr outside 1900..2100, columns unchanged."""
    invalid = ~F.coalesce(_valid(), F.lit(False))
    return deliveries(spark, data_dir).where(invalid).dropDuplicates(["stat_id"]).select(*PLAYER_COLUMNS)


def run_player_stats_load(spark: SparkSession, data_dir: str, clean_path: str, quarantine_path: str) -> None:
    """Write the clean statistics table and its quarantine as Parquet."""
    player_stats_load(spark, data_dir).write.mode("overwrite").parquet(clean_path)
    player_stats_rejects(spark, data_dir).write.mode("overwrite").parquet(quarantine_path)


def distinct_role_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published role sheets without repeated (player, team_id, yr, prediction) rows."""
    return rel.distinct_assignments(read_table(spark, data_dir, "role_sheets"), ROLE_COLUMNS)


def qualified_from(stats: DataFrame, years: tuple[int, int] = ROLE_YEARS) -> DataFrame:
    """Eligible seasons of the delivered rows, one per stat_id, nulls filled with 0."""
    eligible = rel.qualify_rows(stats, periods=years).dropDuplicates(["stat_id"])
    return rel.fill_missing(eligible, STAT_COLUMNS, 0.0)


def qualified_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible player seasons with null statistics filled by 0."""
    return qualified_from(deliveries(spark, data_dir)).select(*PLAYER_COLUMNS)


def rates_from(stats: DataFrame, years: tuple[int, int] = ROLE_YEARS) -> DataFrame:
    q = qualified_from(stats, years)
    return rel.per_unit_rates(q, STAT_COLUMNS, "g").select("stat_id", "player", "team_id", "yr", *RATE_COLUMNS)


def per_game_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each of the twenty statistics divided by games, for eligible seasons."""
    return rates_from(deliveries(spark, data_dir))


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global min and max of every per-game rate, one row per statistic."""
    rates = per_game_rates(spark, data_dir)
    out = rel.feature_ranges(rates, RATE_COLUMNS)
    return out.withColumn("feature", F.regexp_replace("feature", "^r_", ""))


def scaled_from(stats: DataFrame) -> DataFrame:
    return _scaled(rates_from(stats))


def _scaled(rates: DataFrame, ranges: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    scaled = rel.min_max_scale(rates, RATE_COLUMNS, ranges)
    return rel.assemble_features(scaled, RATE_COLUMNS, "features").select(
        "stat_id", "player", "team_id", "yr", "features"
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaled rates packed into one 20-value feature array per stat_id."""
    return scaled_from(deliveries(spark, data_dir))


def pca_variance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained and cumulative variance of the first 1..9 principal components."""
    return vectors.pca_variance_curve(spark, scaled_features(spark, data_dir), "features", 9)


def projected_from(stats: DataFrame) -> DataFrame:
    scaled = scaled_from(stats).persist()
    components, _ = vectors.principal_components(scaled, "features", 3)
    return scaled.select("stat_id", "player", "team_id", "yr", *vectors.project(F.col("features"), components, PC_COLUMNS))


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each eligible season projected (uncentred) onto the three leading components."""
    return projected_from(deliveries(spark, data_dir))


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadings and explained variance of the three leading components."""
    components, ratios = vectors.principal_components(scaled_features(spark, data_dir), "features", 3)
    rows = [
        (j + 1, STAT_COLUMNS[i], float(components[i, j]), float(ratios[j]))
        for j in range(components.shape[1])
        for i in range(components.shape[0])
    ]
    return spark.createDataFrame(rows, "component int, feature string, loading double, explained double")


def _points(projected: DataFrame) -> DataFrame:
    return projected.withColumn("point", F.array(*PC_COLUMNS))


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means centres and cost for k = 2..19: fit on a 10% sample (seed 99), score all rows."""
    pts = _points(pca_projection(spark, data_dir)).persist()
    return vectors.kmeans_elbow(pts, "point", "stat_id", range(2, 20), 0.1, 99, 1)


def role_count_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role clusters of all projected seasons for every k from 2 to 19, for choosing their number."""
    return vectors.kmeans_fits(_points(pca_projection(spark, data_dir)).persist(), "point")


def _role_centres(points: DataFrame) -> list[list[float]]:
    return vectors.fit_centres(points, "point", 10, seed=1)


def role_cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten role centres in projected space, numbered by sorted coordinates."""
    pts = _points(pca_projection(spark, data_dir))
    return vectors.centres_frame(spark, _role_centres(pts))


def roles_from(stats: DataFrame) -> DataFrame:
    """Role per eligible season: ``(player, team_id, yr, prediction)``, distinct."""
    pts = _points(projected_from(stats)).persist()
    centres = _role_centres(pts)
    idx, _ = vectors.nearest_centre(F.col("point"), centres)
    return rel.distinct_assignments(pts.withColumn("prediction", idx), ROLE_COLUMNS)


def role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of every eligible player season from its statistics."""
    return roles_from(deliveries(spark, data_dir))


def later_season_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of every eligible season after those that the roles were learned from.

    Ranges, components and centres come from the earlier seasons alone, so a new
    season never moves an old role, and its scaled rates may leave [0, 1].
    """
    stats = deliveries(spark, data_dir)
    rates = rates_from(stats).persist()
    ranges = rel.fit_ranges(rates, RATE_COLUMNS)
    learned = _scaled(rates, ranges).persist()
    components, _ = vectors.principal_components(learned, "features", 3)
    loadings = vectors.project(F.col("features"), components, PC_COLUMNS)
    centres = _role_centres(_points(learned.select(*loadings)))
    learned.unpersist()
    rates.unpersist()
    later = _scaled(rates_from(stats, LATER_YEARS), ranges)
    points = _points(later.select("stat_id", "player", "team_id", "yr", *loadings))
    role, _ = vectors.nearest_centre(F.col("point"), centres)
    listed = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centres])
    return points.withColumn("prediction", role).select(
        "stat_id", "player", "team_id", "yr", *PC_COLUMNS, "prediction", F.get(listed, F.col("prediction")).alias("center")
    )


def run_role_clusters(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the role table as CSV with a header."""
    write_csv_table(role_clusters(spark, data_dir), out_path)
