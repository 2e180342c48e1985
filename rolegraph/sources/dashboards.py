"""Raw pass-dashboard responses: JSON bodies to typed pass rows.

A body is ``{"resource", "parameters": {...}, "resultSets": [{"name", "headers",
"rowSet"}, ...]}``. Rows of a result set are positional and follow their own
``headers``; header lists drift between versions (``TEAM_ABBREVIATION`` is
present in some seasons only), so every field is resolved by header name.

Bodies are parsed once with ``from_json`` against a declared schema whose row
cells are strings: JSON numbers arrive as their text and are cast afterwards,
so integers, fractions and nulls in one row all survive. Unusable bodies (empty,
cut off, error messages, no result sets) parse to nulls and are quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rolegraph.sources.tables import spread

BODY_SCHEMA = (
    "struct<parameters: struct<PerMode: string, Season: string, SeasonType: string, PlayerID: string>,"
    " resultSets: array<struct<name: string, headers: array<string>, rowSet: array<array<string>>>>, end_of_body: string>"
)

# Header name of each pass-row field, the output column and its type, in output order.
PASS_FIELDS = [
    ("PLAYER_ID", "player_id", "bigint"),
    ("PLAYER_NAME_LAST_FIRST", "player", "string"),
    ("TEAM_NAME", "team_name", "string"),
    ("TEAM_ID", "team_id", "bigint"),
    ("TEAM_ABBREVIATION", "team_abbreviation", "string"),
    ("PASS_TYPE", "pass_type", "string"),
    ("G", "g", "int"),
    ("PASS_TO", "pass_to", "string"),
    ("PASS_TEAMMATE_PLAYER_ID", "pass_teammate_player_id", "bigint"),
    ("FREQUENCY", "frequency", "double"),
    ("PASS", "pass", "double"),
    ("AST", "ast", "double"),
    ("FGM", "fgm", "double"),
    ("FGA", "fga", "double"),
    ("FG_PCT", "fg_pct", "double"),
    ("FG2M", "fg2m", "double"),
    ("FG2A", "fg2a", "double"),
    ("FG2_PCT", "fg2_pct", "double"),
    ("FG3M", "fg3m", "double"),
    ("FG3A", "fg3a", "double"),
    ("FG3_PCT", "fg3_pct", "double"),
]

INGEST_COLUMNS = ["dash_id", "pos", "ingested_at", "per_mode", "season", "season_type"] + [
    name for _, name, _ in PASS_FIELDS
]

REJECT_COLUMNS = ["dash_id", "player_id", "season", "season_type", "per_mode", "ingested_at"]

NETWORK = ["season", "season_type", "per_mode"]
DASHBOARD_KEY = ["player_id", "season", "season_type", "per_mode"]


# What the path of a response file says about the request.
RESPONSE_KEYS = {"season": "string", "season_type": "string", "per_mode": "string", "player_id": "bigint",
                 "fetched_at": "bigint", "dash_id": "bigint"}


def _path_key(path: Column, key: str) -> Column:
    """The value of ``key=value`` in a decoded path; null if it is missing or stands for null."""
    value = F.regexp_extract(path, f"[/,]{key}=([^/,]*)", 1)
    plain = F.try_url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))
    return F.when(~value.isin("", "__HIVE_DEFAULT_PARTITION__"), plain)


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw responses, one JSON file each, as rows of ``pass_dashboards``.

    The path of a file names ``season=2014-15``, ``season_type=``,
    ``per_mode=``, ``player_id=``, ``fetched_at=`` (microseconds since 1970) and
    ``dash_id=``, each as a folder or, separated by commas, in the file's name.
    A folder of its own for every file takes long to list. ``ingested_at`` is
    when the file was written. A file of zero bytes gives no row, because
    Spark's table readers pass over it; :func:`read_response_folders` keeps such files.
    """
    files = spark.read.schema("value string").text(path, wholetext=True, recursiveFileLookup=True)
    uri = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    named = files.select("value", F.col("_metadata.file_modification_time").alias("ingested_at"), F.try_url_decode(uri).alias("_path"))
    stem = F.regexp_replace("_path", r"\.json$", "")
    keys = {k: _path_key(stem, k).try_cast(dtype) for k, dtype in RESPONSE_KEYS.items()}
    return named.select(
        keys["dash_id"].alias("dash_id"),
        *[keys[k].alias(k) for k in DASHBOARD_KEY],
        F.timestamp_micros(keys["fetched_at"]).alias("fetched_at"),
        "ingested_at",
        F.col("value").alias("body"),
    )


def read_response_folders(spark: SparkSession, path: str) -> DataFrame:
    """Raw responses, one JSON file each, as ``(path, body)``; names mean nothing.

    ``path`` may name a folder, a pattern or several of them, separated by
    commas. Files of zero bytes are kept, with an empty body. Many small files
    share a task.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = spark.sparkContext.wholeTextFiles(path, parts)
    return spark.createDataFrame(files, "path string, body string")


def _cell(value: Column, dtype: str) -> Column:
    """Cast a JSON cell (its text) to ``dtype``; integers may be written as 78.0."""
    if dtype == "string":
        return value
    if dtype in ("int", "bigint"):
        return F.coalesce(value.try_cast(dtype), value.try_cast("double").try_cast(dtype))
    return value.try_cast(dtype)


def parse_bodies(dashboards: DataFrame) -> DataFrame:
    """Add ``_body`` (the parsed body) and ``usable``.

    A body is usable when it is valid JSON holding ``resultSets`` whose first
    element has ``headers`` and ``rowSet``. The parser ignores text after the
    end of a value, so the body is parsed as the first of two elements of a
    list. The second one holds the body's hash, which no text inside the body
    can stand for: unless it is found, something else ended the list.

    The parsed list is a column of its own, so that it is computed once. Do not
    filter on ``usable`` right after this: Spark moves a filter below the parse
    and repeats it there. Aggregate or explode first.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    mark = F.xxhash64("body").cast("string")
    text = F.concat(F.lit("["), "body", F.lit(',{"end_of_body":"'), mark, F.lit('"}]'))
    listed = dashboards.withColumn("_listed", F.from_json(text, f"array<{BODY_SCHEMA}>", strict))
    ended = (F.size("_listed") == 2) & (F.get("_listed", F.lit(1))["end_of_body"] == mark)
    parsed = listed.withColumn("_body", F.when(ended, F.get("_listed", F.lit(0)))).drop("_listed")
    first = F.try_element_at(F.col("_body.resultSets"), F.lit(1))
    usable = (
        F.col("_body").isNotNull()
        & F.col("_body.resultSets").isNotNull()
        & (F.size("_body.resultSets") > 0)
        & first["headers"].isNotNull()
        & first["rowSet"].isNotNull()
    )
    return parsed.withColumn("usable", F.coalesce(usable, F.lit(False)))


def _header_positions(headers: Column) -> list[Column]:
    return [F.array_position(headers, h).cast("int").alias(f"_at_{name}") for h, name, _ in PASS_FIELDS]


def flatten_rows(parsed: DataFrame, keep: list[str], empty_marker: bool = False) -> DataFrame:
    """One row per entry of the first rowSet of each usable body.

    ``keep`` columns of the dashboard row are carried along; ``pos`` is the
    1-based position in the rowSet; per_mode, season and season_type of the
    body's parameters are returned as ``body_per_mode`` etc. With
    ``empty_marker`` a usable body with an empty rowSet yields one row with a
    null ``pos``, so that it can still win as the newest fetch.

    Usable bodies are chosen inside the generator rather than by a filter: a
    filter on ``usable`` would be pushed below the projection and parse every
    body a second time.
    """
    first = F.try_element_at(F.col("_body.resultSets"), F.lit(1))
    rows = first["rowSet"]
    indexed = F.arrays_zip(F.sequence(F.lit(1), F.size(rows)).alias("p"), rows.alias("r"))
    marker = F.array(F.struct(F.lit(None).cast("int").alias("p"), F.lit(None).cast("array<string>").alias("r")))
    empty = F.array().cast(indexed_type())
    entries = F.when(F.size(rows) > 0, indexed).otherwise(marker if empty_marker else empty)
    picked = F.when(F.col("usable"), entries).otherwise(empty)
    located = parsed.select(
        *keep,
        F.col("_body.parameters.PerMode").alias("body_per_mode"),
        F.col("_body.parameters.Season").alias("body_season"),
        F.col("_body.parameters.SeasonType").alias("body_season_type"),
        *_header_positions(first["headers"]),
        F.explode(picked).alias("_e"),
    )
    fields = []
    for _, name, dtype in PASS_FIELDS:
        at = F.col(f"_at_{name}")
        value = F.when(at > 0, F.try_element_at(F.col("_e.r"), at))
        fields.append(_cell(value, dtype).alias(name))
    return located.select(
        *keep,
        "body_per_mode",
        "body_season",
        "body_season_type",
        F.col("_e.p").cast("int").alias("pos"),
        *fields,
    )


def indexed_type() -> str:
    return "array<struct<p:int,r:array<string>>>"


def ingest_dashboards(dashboards: DataFrame) -> DataFrame:
    """Typed pass rows of every usable dashboard, one per (dash_id, pos).

    Repeated deliveries of a dash_id are verbatim copies; they are removed after
    flattening, on the narrow typed rows, so the JSON text is never shuffled.
    """
    rows = flatten_rows(parse_bodies(spread(dashboards)), ["dash_id", "ingested_at"])
    out = rows.select(
        "dash_id",
        "pos",
        "ingested_at",
        F.col("body_per_mode").alias("per_mode"),
        F.col("body_season").alias("season"),
        F.col("body_season_type").alias("season_type"),
        *[name for _, name, _ in PASS_FIELDS],
    )
    return out.dropDuplicates(["dash_id", "pos"])


def reject_dashboards(dashboards: DataFrame) -> DataFrame:
    """Dashboards whose body is not usable, one row per dash_id (its copies are equal)."""
    judged = parse_bodies(spread(dashboards)).groupBy(*REJECT_COLUMNS).agg(F.max("usable").alias("usable"))
    return judged.where(~F.col("usable")).select(*REJECT_COLUMNS)


def latest_dashboards(dashboards: DataFrame) -> DataFrame:
    """The current usable dashboard per (player_id, season, season_type, per_mode).

    The newest fetch wins (greatest fetched_at, then dash_id); arrival order
    plays no part. This is a partial-aggregated ``max`` over a struct, so a hot
    key never gathers its rows in one task.
    """
    fetch = F.when(F.col("usable"), F.struct("fetched_at", "dash_id", "ingested_at"))
    best = parse_bodies(spread(dashboards)).groupBy(*DASHBOARD_KEY).agg(F.max(fetch).alias("_best"))
    return best.where(F.col("_best").isNotNull()).select(
        *DASHBOARD_KEY,
        F.col("_best.dash_id").alias("dash_id"),
        F.col("_best.fetched_at").alias("fetched_at"),
        F.col("_best.ingested_at").alias("ingested_at"),
    )


def current_links(dashboards: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Pass rows of the current dashboards, as links of their network.

    Columns: season, season_type, per_mode (the network, from the dashboard
    row), dash_id, pos, src (PLAYER_ID), dst (PASS_TEAMMATE_PLAYER_ID),
    weight (PASS as double, null as 0), name (PLAYER_NAME_LAST_FIRST),
    team_id, plus any ``extra`` pass fields.

    Bodies are parsed once: the flattened rows (with a marker row for an
    empty rowSet, which can still be the newest fetch) are compared with the
    newest (fetched_at, dash_id) of their dashboard key over a window keyed by
    player, season, type and mode, so only narrow typed rows are shuffled.
    Repeated deliveries are then dropped by (dash_id, pos).
    """
    # The dashboard key is carried under its own names, next to the pass row's player_id.
    keyed = dashboards.select("*", *[F.col(c).alias(f"_k_{c}") for c in DASHBOARD_KEY])
    parsed = parse_bodies(spread(keyed))
    rows = flatten_rows(parsed, ["dash_id", "fetched_at", *[f"_k_{c}" for c in DASHBOARD_KEY]], empty_marker=True)
    newest = F.max(F.struct("fetched_at", "dash_id")).over(Window.partitionBy(*[f"_k_{c}" for c in DASHBOARD_KEY]))
    rows = rows.withColumn("_newest", newest)
    current = rows.where((F.col("_newest.dash_id") == F.col("dash_id")) & F.col("pos").isNotNull())
    current = current.dropDuplicates(["dash_id", "pos"])
    return current.select(
        *[F.col(f"_k_{c}").alias(c) for c in NETWORK],
        "dash_id",
        "pos",
        F.col("player_id").alias("src"),
        F.col("pass_teammate_player_id").alias("dst"),
        F.coalesce(F.col("pass"), F.lit(0.0)).alias("weight"),
        F.col("player").alias("name"),
        "team_id",
        *(extra or []),
    )


def unusable_responses(responses: DataFrame) -> DataFrame:
    """Paths of response files whose body is not usable."""
    judged = parse_bodies(responses.select("path", "body")).groupBy("path").agg(F.max("usable").alias("usable"))
    return judged.where(~F.col("usable")).select("path")


def response_links(responses: DataFrame) -> DataFrame:
    """Pass rows of every usable response, as links of the network that its own parameters name.

    Columns are those of :func:`current_links` without ``dash_id``, with
    ``path`` instead. A season, season type or mode that the body lacks is null.
    """
    rows = flatten_rows(parse_bodies(responses.select("path", "body")), ["path"])
    return rows.select(
        *[F.col(f"body_{c}").alias(c) for c in NETWORK],
        "path",
        "pos",
        F.col("player_id").alias("src"),
        F.col("pass_teammate_player_id").alias("dst"),
        F.coalesce(F.col("pass"), F.lit(0.0)).alias("weight"),
        F.col("player").alias("name"),
        "team_id",
    )


def _pass_counts(result_set: Column, made: bool) -> Column:
    """The entries of a result set as ``array<struct<made, player, teammate, pass>>``."""
    def cell(row: Column, header: str, dtype: str) -> Column:
        at = F.array_position(result_set["headers"], header).cast("int")
        return _cell(F.when(at > 0, F.try_element_at(row, at)), dtype)

    entries = F.transform(
        result_set["rowSet"],
        lambda row: F.struct(
            F.lit(made).alias("made"),
            cell(row, "PLAYER_ID", "bigint").alias("player"),
            cell(row, "PASS_TEAMMATE_PLAYER_ID", "bigint").alias("teammate"),
            F.coalesce(cell(row, "PASS", "double"), F.lit(0.0)).alias("pass"),
        ),
    )
    return F.coalesce(entries, F.array().cast("array<struct<made:boolean,player:bigint,teammate:bigint,pass:double>>"))


def reported_passes(dashboards: DataFrame) -> DataFrame:
    """Passes as both players report them, from the current dashboards.

    One row per entry: the network, ``src``, ``dst``, ``pass`` and ``made``: true
    if the passer reports it (first result set), false if the receiver does
    (result set ``PassesReceived``). The newest fetch of a dashboard is kept by a
    partial aggregate, so many fetches of one player never meet in one task.
    """
    sets = F.col("_body.resultSets")
    received = F.get(F.filter(sets, lambda s: s["name"] == "PassesReceived"), F.lit(0))
    entries = F.concat(_pass_counts(F.get(sets, F.lit(0)), True), _pass_counts(received, False))
    newest = F.when(F.col("usable"), F.struct("fetched_at", "dash_id"))
    current = (
        parse_bodies(spread(dashboards))
        .select(*DASHBOARD_KEY, newest.alias("_at"), entries.alias("_entries"))
        .groupBy(*DASHBOARD_KEY)
        .agg(F.max_by("_entries", "_at").alias("_entries"))
    )
    rows = current.select(*NETWORK, F.explode("_entries").alias("e"))
    made = F.col("e.made")
    return rows.select(
        *NETWORK,
        F.when(made, F.col("e.player")).otherwise(F.col("e.teammate")).alias("src"),
        F.when(made, F.col("e.teammate")).otherwise(F.col("e.player")).alias("dst"),
        F.col("e.pass").alias("pass"),
        made.alias("made"),
    )
