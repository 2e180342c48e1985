"""Style classes from game to game, from the stream of signatures after each game.

:func:`start_labelling` writes one folder of labelled games and one of rejected
rows for each micro-batch. Progress is kept in a checkpoint folder; a stopped job
restarts from it, and a batch that runs again overwrites its own folders.
:func:`style_spells` derives the spells from all games written so far, so a game
that arrives late changes them as if it had come in time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rolegraph.functions.arrays import list_text, symbol_distance, symbols
from rolegraph.sources.signatures import parse_list_column
from rolegraph.sources.tables import SIGNATURE_LOG

GAME_SCHEMA = "sig_id bigint, team string, season int, game int, label int"


def read_signature_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Arriving Parquet files of logged signatures; ``source_dir`` may be a pattern."""
    reader = spark.readStream.schema(SIGNATURE_LOG)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def nearest_label(seq: Column, medoids: list[tuple[list[int], int]]) -> Column:
    """The label of the medoid with the fewest token edits to ``seq``.

    Ties go to the medoid whose printed list comes first; null without medoids.
    """
    if not medoids:
        return F.lit(None).cast("int")
    listed = [(F.array(*map(F.lit, tokens)).cast("array<int>"), label) for tokens, label in medoids]
    ranked = [
        F.struct(symbol_distance(symbols(seq), symbols(m)).alias("d"), list_text(m).alias("text"), F.lit(label).alias("label"))
        for m, label in listed
    ]
    return F.array_min(F.array(*ranked))["label"]


def start_labelling(
    stream: DataFrame,
    medoids: list[tuple[list[int], int]],
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Label every logged signature with the style class of its nearest medoid.

    Rows whose list text does not parse go to ``quarantine_path`` unchanged.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        usable, unusable = parse_list_column(batch, "features")
        games = usable.select("sig_id", "team", "season", "game", nearest_label(F.col("features"), medoids).alias("label"))
        games.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")
        unusable.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_games(spark: SparkSession, table_path: str) -> DataFrame:
    """All labelled games written by :func:`start_labelling`, repeated deliveries included."""
    return spark.read.schema(GAME_SCHEMA).parquet(table_path)


def style_spells(games: DataFrame) -> DataFrame:
    """The longest runs of games of a team season in one style class.

    Of several rows for one game the greatest ``sig_id`` counts. Missing game
    numbers do not end a spell.
    """
    season = ["team", "season"]
    once = games.groupBy(*season, "game").agg(F.max_by("label", "sig_id").alias("label"))
    in_order = Window.partitionBy(*season).orderBy("game")
    starts = (~F.col("label").eqNullSafe(F.lag("label").over(in_order))).cast("int")
    numbered = once.withColumn("starts", starts).withColumn("spell", F.sum("starts").over(in_order))
    return numbered.groupBy(*season, "spell").agg(
        F.min("game").alias("first_game"), F.max("game").alias("last_game"),
        F.count("*").alias("games"), F.first("label").alias("label"),
    ).drop("spell")
