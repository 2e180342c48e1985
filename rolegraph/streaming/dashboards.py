"""Pass dashboards as a stream: exactly-once ingestion and maintained degrees.

Both jobs read a folder of arriving dashboard files with Structured Streaming
and keep their progress in a checkpoint folder, so a stopped job restarts from
its last committed micro-batch: Spark replays an unfinished batch with the same
id and the same input, and every write below is keyed by that id, so a replay
overwrites instead of doubling.

* :func:`start_ingest` drops deliveries whose ``dash_id`` an earlier batch has
  written, however late they come, then appends flattened rows and quarantines
  unusable bodies, one folder per batch.
* :func:`start_degree_maintenance` keeps the current dashboard of every
  (player, season, season type, mode) per network: each batch merges its
  fetches into the networks it touches (the newest fetch wins whatever the
  arrival order) and rewrites only those networks and their degrees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rolegraph.operators import graph
from rolegraph.sources import dashboards as dash
from rolegraph.sources.tables import PASS_DASHBOARDS

INGEST_SCHEMA = (
    "dash_id bigint, pos int, ingested_at timestamp, per_mode string, season string, season_type string, "
    "player_id bigint, player string, team_name string, team_id bigint, team_abbreviation string, "
    "pass_type string, g int, pass_to string, pass_teammate_player_id bigint, frequency double, pass double, "
    "ast double, fgm double, fga double, fg_pct double, fg2m double, fg2a double, fg2_pct double, fg3m double, "
    "fg3a double, fg3_pct double"
)
INGEST_SCHEMA_COLUMNS = [c.strip().split(" ")[0] for c in INGEST_SCHEMA.split(",")]
REJECT_SCHEMA = "dash_id bigint, player_id bigint, season string, season_type string, per_mode string, ingested_at timestamp"
DEGREE_SCHEMA = "season string, season_type string, per_mode string, id bigint, degree bigint"


def read_dashboard_stream(
    spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", files_per_trigger: int | None = None
) -> DataFrame:
    """Arriving dashboard files of ``source_dir`` (matching ``file_glob``) as a stream.

    ``source_dir`` may be a glob pattern that matches a folder or a single file.
    """
    reader = spark.readStream.schema(PASS_DASHBOARDS).option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def start_ingest(
    stream: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start exactly-once ingestion of a dashboard stream.

    The ids of each batch are kept beside ``table_path``, in a folder of the
    same name with ``_ids`` at its end.
    """
    ids_path = f"{table_path}_ids"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.select("dash_id").distinct().write.mode("overwrite").parquet(f"{ids_path}/batch={batch_id}")
        written = spark.read.schema("dash_id bigint, batch bigint").parquet(ids_path).where(F.col("batch") < batch_id)
        fresh = batch.dropDuplicates(["dash_id"]).join(written, "dash_id", "left_anti")
        parsed = dash.parse_bodies(fresh).persist()
        rows = dash.flatten_rows(parsed, ["dash_id", "ingested_at"]).select(
            "dash_id", "pos", "ingested_at",
            F.col("body_per_mode").alias("per_mode"),
            F.col("body_season").alias("season"),
            F.col("body_season_type").alias("season_type"),
            *[name for _, name, _ in dash.PASS_FIELDS],
        )
        rows.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")
        parsed.where(~F.col("usable")).select(*dash.REJECT_COLUMNS).write.mode("overwrite").parquet(
            f"{quarantine_path}/batch={batch_id}"
        )
        parsed.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested pass table written by :func:`start_ingest`."""
    return spark.read.schema(INGEST_SCHEMA).parquet(table_path)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.schema(REJECT_SCHEMA).parquet(quarantine_path)


CURRENT_SCHEMA = (
    "player_id bigint, season string, season_type string, per_mode string, fetched_at timestamp, "
    "dash_id bigint, pos int, src bigint, dst bigint, weight double"
)
MANIFEST_SCHEMA = "net string, version bigint"


def _network_id() -> "F.Column":
    """A path-safe name for a network: hex digest of its key."""
    return F.md5(F.concat_ws("|", *[F.col(c) for c in dash.NETWORK]))


def _manifest(spark: SparkSession, state_path: str, batch_id: int) -> dict[str, int]:
    """Network -> the batch that last rewrote it, as of ``batch_id`` (one row per network)."""
    if batch_id < 0:
        return {}
    rows = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{state_path}/manifest/v={batch_id}").collect()
    return {r["net"]: r["version"] for r in rows}


def start_degree_maintenance(
    stream: DataFrame,
    state_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a job that maintains pass degrees per network from a dashboard stream.

    State is kept per network: ``current_v<b>/net=<id>`` holds the pass rows of
    the newest fetch of every dashboard key of that network (with a marker
    row for a fetch with no passes) and ``degrees_v<b>/net=<id>`` its degrees,
    where ``b`` is the batch that last changed the network; ``manifest/v=<b>``
    maps every network to that batch. A micro-batch reads and rewrites only
    the networks its rows touch, so its work follows the batch, not the whole
    history. A replayed batch reads the manifest of the batch before it and
    overwrites its own folders, so replays neither lose nor double anything.
    """
    spark = stream.sparkSession

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.select("*", *[F.col(c).alias(f"_k_{c}") for c in dash.DASHBOARD_KEY])
        parsed = dash.parse_bodies(keyed)
        rows = dash.flatten_rows(
            parsed, ["dash_id", "fetched_at", *[f"_k_{c}" for c in dash.DASHBOARD_KEY]], empty_marker=True
        ).select(
            *[F.col(f"_k_{c}").alias(c) for c in dash.DASHBOARD_KEY],
            "fetched_at", "dash_id", "pos",
            F.col("player_id").alias("src"),
            F.col("pass_teammate_player_id").alias("dst"),
            F.coalesce(F.col("pass"), F.lit(0.0)).alias("weight"),
        ).withColumn("net", _network_id()).persist()
        touched = [r["net"] for r in rows.select("net").distinct().collect()]
        manifest = _manifest(spark, state_path, batch_id - 1)
        if touched:
            _merge_networks(rows, touched, manifest, batch_id)
        manifest.update({n: batch_id for n in touched})
        spark.createDataFrame(sorted(manifest.items()), MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{state_path}/manifest/v={batch_id}"
        )
        rows.unpersist()

    def _merge_networks(rows: DataFrame, touched: list[str], manifest: dict[str, int], batch_id: int) -> None:
        old = _read_versions(spark, state_path, "current", CURRENT_SCHEMA, {n: manifest[n] for n in touched if n in manifest})
        merged = old.unionByName(rows)
        newest = F.max(F.struct("fetched_at", "dash_id")).over(Window.partitionBy(*dash.DASHBOARD_KEY))
        current = (
            merged.withColumn("_newest", newest)
            .where(F.col("_newest.dash_id") == F.col("dash_id"))
            .drop("_newest")
            .dropDuplicates(["dash_id", "pos"])
        )
        current.write.mode("overwrite").partitionBy("net").parquet(f"{state_path}/current_v{batch_id}")
        saved = spark.read.schema(CURRENT_SCHEMA + ", net string").parquet(f"{state_path}/current_v{batch_id}")
        links = saved.where(F.col("pos").isNotNull() & F.col("src").isNotNull())
        edges = graph.build_edges(links.select("net", *dash.NETWORK, "src", "dst", "weight"), ["net", *dash.NETWORK])
        graph.degrees(edges, ["net", *dash.NETWORK]).write.mode("overwrite").partitionBy("net").parquet(
            f"{state_path}/degrees_v{batch_id}"
        )

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _read_versions(spark: SparkSession, state_path: str, table: str, schema: str, versions: dict[str, int]) -> DataFrame:
    """Rows of ``table`` for each network at its recorded version.

    Each version folder is partitioned by network, so the filter on ``net``
    prunes to the listed networks' folders.
    """
    out = spark.createDataFrame([], schema + ", net string")
    by_version: dict[int, list[str]] = {}
    for net, v in versions.items():
        by_version.setdefault(v, []).append(net)
    for v, nets in sorted(by_version.items()):
        part = spark.read.schema(schema + ", net string").parquet(f"{state_path}/{table}_v{v}")
        out = out.unionByName(part.where(F.col("net").isin(sorted(nets))))
    return out


def read_degrees(spark: SparkSession, state_path: str) -> DataFrame:
    """Degrees of every network after the newest micro-batch that was written."""
    versions = spark.read.schema(f"{MANIFEST_SCHEMA}, v bigint").parquet(f"{state_path}/manifest")
    manifest = _manifest(spark, state_path, versions.agg(F.max("v")).first()[0])
    return _read_versions(spark, state_path, "degrees", DEGREE_SCHEMA, manifest).drop("net")
