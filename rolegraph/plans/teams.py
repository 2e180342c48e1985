"""Team profiles clustered into styles on raw pace, rebounding and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolegraph.functions.text import period_start_year
from rolegraph.operators import relational as rel
from rolegraph.operators import vectors
from rolegraph.plans.styles import team_style_history
from rolegraph.sources.tables import read_table

PROFILE_FEATURES = ["pace", "reb_rate", "pts", "opp_pts"]
PROFILE_COLUMNS = ["profile_id", "team", "season", *PROFILE_FEATURES]


def profile_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct profile_id with all four metrics present, packed as ``point``."""
    # Copies share every value, so dropping incomplete rows first is equivalent and prunes earlier.
    df = read_table(spark, data_dir, "team_seasons").dropna(subset=PROFILE_FEATURES).dropDuplicates(["profile_id"])
    return rel.assemble_features(df.select(*PROFILE_COLUMNS), PROFILE_FEATURES, "point")


def _centres(points: DataFrame, k: int = 5) -> list[list[float]]:
    return vectors.fit_centres(points, "point", k, seed=1)


def team_profile_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each profile with the style cluster of its nearest k-means centre."""
    pts = profile_points(spark, data_dir).persist()
    idx, _ = vectors.nearest_centre(F.col("point"), _centres(pts, k))
    return pts.select(*PROFILE_COLUMNS, idx.alias("prediction"))


def team_profile_centers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k style centres as ``(cluster, dim, value)``."""
    return vectors.centres_frame(spark, _centres(profile_points(spark, data_dir), k))


def team_profile_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means centres and cost for k = 2..19, fitted on a 10% sample (seed 42), scored on all profiles."""
    return vectors.kmeans_elbow(profile_points(spark, data_dir).persist(), "point", "profile_id", range(2, 20), 0.1, 42, 1)


def class_results(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Average pace, rebounds, points and margin of the team seasons in each style class.

    ``history`` has one ``label`` per ``team`` and ``season`` (start year).
    Profiles without a class are left out; team seasons without a profile count
    in ``team_seasons`` only.
    """
    own = profiles.dropDuplicates(["profile_id"]).withColumn("season", period_start_year(F.col("season")))
    joined = history.select("team", "season", "label").join(own, ["team", "season"], "left")
    return joined.groupBy("label").agg(
        F.count_distinct("team", "season").alias("team_seasons"), F.count("profile_id").alias("profiles"),
        *[F.avg(c).alias(c) for c in PROFILE_FEATURES], F.avg(F.col("pts") - F.col("opp_pts")).alias("margin"))


def style_class_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the style classes play."""
    return class_results(team_style_history(spark, data_dir), read_table(spark, data_dir, "team_seasons"))


def team_style_count_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Style clusters of all team profiles for every k from 2 to 19, for choosing their number."""
    return vectors.kmeans_fits(profile_points(spark, data_dir).persist(), "point")
