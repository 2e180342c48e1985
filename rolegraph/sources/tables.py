"""Declared schemas of the league tables and a reader that applies them.

Every job reads its inputs through :func:`read_table`, so scans carry a declared
schema (no inference pass) and Spark prunes columns and pushes filters into the
Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The twenty per-player statistics, in the order used for feature vectors.
STAT_COLUMNS = [
    "fg", "fga", "fg3", "fg3a", "fg2", "fg2a", "ft", "fta", "orb", "drb",
    "trb", "ast", "stl", "blk", "tov", "pts", "fg_pct", "fg2_pct", "fg3_pct", "efg_pct",
]

PLAYER_SEASONS = StructType(
    [
        StructField("stat_id", LongType()),
        StructField("player_id", LongType()),
        StructField("player", StringType()),
        StructField("team_id", StringType()),
        StructField("yr", IntegerType()),
        StructField("g", IntegerType()),
        StructField("mp", DoubleType()),
    ]
    + [StructField(c, DoubleType()) for c in STAT_COLUMNS]
)

TEAM_SEASONS = StructType(
    [
        StructField("profile_id", LongType()),
        StructField("team", StringType()),
        StructField("season", StringType()),
        StructField("pace", DoubleType()),
        StructField("reb_rate", DoubleType()),
        StructField("pts", DoubleType()),
        StructField("opp_pts", DoubleType()),
    ]
)

LINEUPS = StructType(
    [
        StructField("row_id", LongType()),
        StructField("lineup", StringType()),
        StructField("tm", StringType()),
        StructField("season", StringType()),
        StructField("mp", DoubleType()),
    ]
)

ROLE_SHEETS = StructType(
    [
        StructField("player", StringType()),
        StructField("team_id", StringType()),
        StructField("yr", IntegerType()),
        StructField("prediction", IntegerType()),
    ]
)

PASS_DASHBOARDS = StructType(
    [
        StructField("dash_id", LongType()),
        StructField("player_id", LongType()),
        StructField("season", StringType()),
        StructField("season_type", StringType()),
        StructField("per_mode", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("ingested_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

SIGNATURE_FILES = StructType(
    [
        StructField("idx", LongType()),
        StructField("team", StringType()),
        StructField("features", StringType()),
        StructField("season", IntegerType()),
        StructField("source_file", StringType()),
    ]
)

SIGNATURE_LOG = StructType(
    [
        StructField("sig_id", LongType()),
        StructField("team", StringType()),
        StructField("season", IntegerType()),
        StructField("game", IntegerType()),
        StructField("features", StringType()),
    ]
)

SCHEMAS = {
    "player_seasons": PLAYER_SEASONS,
    "team_seasons": TEAM_SEASONS,
    "lineups": LINEUPS,
    "role_sheets": ROLE_SHEETS,
    "pass_dashboards": PASS_DASHBOARDS,
    "signature_files": SIGNATURE_FILES,
    "signature_log": SIGNATURE_LOG,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core before per-row heavy work.

    A small file can arrive as a single partition, which would leave one task
    parsing every JSON body or splitting every lineup. Large inputs already
    have many partitions and are returned unchanged, so no shuffle is added
    where the data is big.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
