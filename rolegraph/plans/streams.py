"""Stream jobs over the arriving tables of a data folder, run to completion.

Each call takes a fresh folder below the session's checkpoint root for its
output, quarantine and progress, runs the stream over everything available and
returns the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rolegraph.plans.styles import class_medoids, signature_load
from rolegraph.session import scratch_path
from rolegraph.streaming import dashboards as stream
from rolegraph.streaming import styles


def _either(data_dir: str, name: str = "pass_dashboards") -> str:
    """A pattern that matches table ``name``, be it one file or a folder of part files."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def dashboard_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened pass rows, ingested as a stream with de-duplicated deliveries."""
    root = scratch_path(spark, "dashboard-ingest")
    source = stream.read_dashboard_stream(spark, _either(data_dir))
    query = stream.start_ingest(source, f"{root}/table", f"{root}/quarantine", f"{root}/progress")
    query.awaitTermination()
    return stream.read_ingested(spark, f"{root}/table").select(*stream.INGEST_SCHEMA_COLUMNS)


def pass_degrees_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass degrees per network, maintained from the dashboard stream."""
    root = scratch_path(spark, "pass-degrees")
    source = stream.read_dashboard_stream(spark, _either(data_dir))
    query = stream.start_degree_maintenance(source, f"{root}/state", f"{root}/progress")
    query.awaitTermination()
    return stream.read_degrees(spark, f"{root}/state")


def season_style_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each team stayed in one style class, from the signatures after each game."""
    root = scratch_path(spark, "style-spells")
    medoids = [(r.features, r.label) for r in class_medoids(signature_load(spark, data_dir).persist()).collect()]
    source = styles.read_signature_stream(spark, _either(data_dir, "signature_log"))
    query = styles.start_labelling(source, medoids, f"{root}/games", f"{root}/quarantine", f"{root}/progress")
    query.awaitTermination()
    return styles.style_spells(styles.read_games(spark, f"{root}/games"))
