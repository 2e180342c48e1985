"""Passing networks from raw pass dashboards.

A league network is (season, season_type, per_mode); a team network adds the
TEAM_ID of the pass row. Links come from the current dashboard of every
player (the newest usable fetch). All networks of a kind are analysed
together by the operators of :mod:`rolegraph.operators.graph`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rolegraph.functions.text import period_start_year
from rolegraph.operators import graph
from rolegraph.operators import relational as rel
from rolegraph.session import cut_lineage
from rolegraph.sources import dashboards as dash
from rolegraph.sources.csv import write_csv_table
from rolegraph.sources.tables import read_table

NET = dash.NETWORK

# Reference SQL (DuckDB) for the queries whose result plain SQL can state.
_USABLE_SQL = """
SELECT DISTINCT *,
       coalesce(CASE WHEN json_valid(body)
                     THEN json_type(body, '$.resultSets[0].headers') = 'ARRAY'
                          AND json_type(body, '$.resultSets[0].rowSet') = 'ARRAY' END, false) AS usable
FROM pass_dashboards
"""

DASHBOARD_REJECTS_SQL = (
    "WITH u AS (" + _USABLE_SQL + ") "
    "SELECT dash_id, player_id, season, season_type, per_mode, ingested_at FROM u WHERE NOT usable"
)

def _graph_sql(team: bool) -> dict[str, str]:
    """Reference SQL for the network queries; ``team`` adds TEAM_ID to the network key."""
    net = (["team_id"] if team else []) + ["season", "season_type", "per_mode"]
    cols = ", ".join(net)
    on = lambda a, b: " AND ".join(f"{a}.{c} = {b}.{c}" for c in net)
    links = """
WITH u AS (""" + _USABLE_SQL + """),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, season_type, per_mode
                                 ORDER BY fetched_at DESC, dash_id DESC) AS rn
    FROM u WHERE usable)
  WHERE rn = 1
),
h AS (
  SELECT dash_id, season, season_type, per_mode,
         CAST(json_extract(body, '$.resultSets[0].headers') AS VARCHAR[]) AS headers,
         CAST(json_extract(body, '$.resultSets[0].rowSet') AS JSON[]) AS rs
  FROM cur
),
r AS (SELECT dash_id, season, season_type, per_mode, headers, CAST(unnest(rs) AS VARCHAR[]) AS cells FROM h)
SELECT season, season_type, per_mode,
       TRY_CAST(cells[list_position(headers, 'TEAM_ID')] AS BIGINT) AS team_id,
       TRY_CAST(cells[list_position(headers, 'PLAYER_ID')] AS BIGINT) AS src,
       TRY_CAST(cells[list_position(headers, 'PASS_TEAMMATE_PLAYER_ID')] AS BIGINT) AS dst,
       coalesce(TRY_CAST(cells[list_position(headers, 'PASS')] AS DOUBLE), 0) AS weight,
       cells[list_position(headers, 'PLAYER_NAME_LAST_FIRST')] AS name
FROM r
"""
    keep = "src IS NOT NULL" + (" AND team_id IS NOT NULL" if team else "")
    q = {}
    q["links"] = f"SELECT * FROM ({links}) WHERE {keep}"
    roster = f"SELECT DISTINCT {cols}, src AS member FROM l"
    q["roster_links"] = (
        f"WITH l AS ({q['links']}), m AS ({roster}) "
        f"SELECT {', '.join('l.' + c for c in net)}, l.src, l.dst, sum(l.weight) AS weight "
        f"FROM l JOIN m ON {on('l', 'm')} AND l.dst = m.member GROUP BY ALL"
    )
    q["edges"] = (
        f"WITH l AS ({q['links']}), m AS ({roster}), e AS ("
        f"SELECT {', '.join('l.' + c for c in net)}, l.src, l.dst, CAST(sum(floor(l.weight)) AS BIGINT) AS weight "
        f"FROM l JOIN m ON {on('l', 'm')} AND l.dst = m.member GROUP BY ALL) SELECT * FROM e WHERE weight > 0"
    )
    q["vertices"] = f"WITH l AS ({q['links']}) SELECT {cols}, src AS id, max(name) AS name FROM l GROUP BY ALL"
    q["degrees"] = (
        f"WITH e AS ({q['edges']}), ends AS ("
        f"SELECT {cols}, dst AS id, weight AS i, 0 AS o FROM e UNION ALL SELECT {cols}, src, 0, weight FROM e) "
        f"SELECT {cols}, id, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree, "
        f"CAST(sum(i) + sum(o) AS BIGINT) AS degree FROM ends GROUP BY ALL"
    )
    # Delta-form PageRank as a recursive query. Every vertex also has a marker
    # edge to itself (share NULL) that carries its rank into the next round, so
    # each round reads the previous one once. Rounds after convergence send
    # nothing and change nothing, so a fixed 100 rounds give the converged ranks.
    q["pagerank"] = (
        f"WITH RECURSIVE e AS ({q['edges']}), v AS ({q['vertices']}), "
        f"o AS (SELECT {cols}, src, sum(weight) AS out_w FROM e GROUP BY ALL), "
        f"s AS (SELECT {', '.join('e.' + c for c in net)}, e.src, e.dst, e.weight / o.out_w AS share "
        f"      FROM e JOIN o ON {on('e', 'o')} AND e.src = o.src "
        f"      UNION ALL SELECT {cols}, id, id, NULL FROM v), "
        f"pr(it, {cols}, id, rank, delta) AS ("
        f"  SELECT 0, {cols}, id, CAST(0.15 AS DOUBLE), CAST(0.15 AS DOUBLE) FROM v "
        f"  UNION ALL "
        f"  SELECT it + 1, {cols}, id, rank + 0.85 * sent, 0.85 * sent FROM ("
        f"    SELECT p.it, {', '.join('p.' + c for c in net)}, s.dst AS id, "
        f"           max(CASE WHEN s.share IS NULL THEN p.rank END) AS rank, "
        f"           coalesce(sum(CASE WHEN s.share IS NOT NULL AND p.delta > 0.01 THEN p.delta * s.share END), 0) AS sent "
        f"    FROM pr p JOIN s ON {on('p', 's')} AND p.id = s.src "
        f"    WHERE p.it < 100 GROUP BY ALL)"
        f") "
        f"SELECT {cols}, id, rank AS pagerank FROM pr WHERE it = 100"
    )
    # Five synchronous rounds of label propagation. Edges vote both ways; a
    # marker edge per vertex (real = false) carries its own label as fallback.
    q["communities"] = (
        f"WITH RECURSIVE e AS ({q['edges']}), v AS ({q['vertices']}), "
        f"b AS (SELECT {cols}, src AS a, dst AS b, weight, true AS real FROM e "
        f"      UNION ALL SELECT {cols}, dst, src, weight, true FROM e "
        f"      UNION ALL SELECT {cols}, id, id, 0, false FROM v), "
        f"lp(it, {cols}, id, label) AS ("
        f"  SELECT 0, {cols}, id, id FROM v "
        f"  UNION ALL "
        f"  SELECT it + 1, {cols}, id, "
        f"         arg_min(label, struct_pack(kept := NOT real, v := -coalesce(votes, 0), l := label)) FROM ("
        f"    SELECT p.it, {', '.join('p.' + c for c in net)}, b.b AS id, p.label, "
        f"           sum(CASE WHEN b.real THEN b.weight END) AS votes, bool_or(b.real) AS real "
        f"    FROM lp p JOIN b ON {on('p', 'b')} AND p.id = b.a "
        f"    WHERE p.it < 5 GROUP BY ALL) "
        f"  GROUP BY ALL"
        f") "
        f"SELECT {cols}, id, label FROM lp WHERE it = 5"
    )
    q["report"] = (
        f"WITH v AS ({q['vertices']}), d AS ({q['degrees']}), c AS ({q['communities']}), r AS ({q['pagerank']}) "
        f"SELECT {', '.join('v.' + c for c in net)}, v.id, v.name, coalesce(d.in_degree, 0) AS in_degree, "
        f"coalesce(d.out_degree, 0) AS out_degree, coalesce(d.degree, 0) AS degree, c.label, r.pagerank, "
        f"r.pagerank * r.pagerank * 100 AS size "
        f"FROM v LEFT JOIN d ON {on('v', 'd')} AND v.id = d.id "
        f"JOIN c ON {on('v', 'c')} AND v.id = c.id JOIN r ON {on('v', 'r')} AND v.id = r.id"
    )
    return q


_LEAGUE_SQL = _graph_sql(team=False)
_TEAM_SQL = _graph_sql(team=True)
_NET = "season, season_type, per_mode"

ROSTER_LINKS_SQL = _LEAGUE_SQL["roster_links"]
PASS_EDGES_SQL = _LEAGUE_SQL["edges"]
PASS_VERTICES_SQL = _LEAGUE_SQL["vertices"]
PASS_DEGREES_SQL = f"SELECT {_NET}, id, degree FROM ({_LEAGUE_SQL['degrees']})"
PASS_IN_DEGREES_SQL = f"SELECT {_NET}, id, in_degree FROM ({_LEAGUE_SQL['degrees']}) WHERE in_degree > 0"
PASS_OUT_DEGREES_SQL = f"SELECT {_NET}, id, out_degree FROM ({_LEAGUE_SQL['degrees']}) WHERE out_degree > 0"
PASS_PAGERANK_SQL = _LEAGUE_SQL["pagerank"]
PASS_COMMUNITIES_SQL = _LEAGUE_SQL["communities"]
PASS_PAGERANK_NORMALIZED_SQL = (
    f"WITH r AS ({PASS_PAGERANK_SQL}) SELECT {_NET}, id, "
    "pagerank * count(*) OVER w / sum(pagerank) OVER w AS pagerank FROM r "
    "WINDOW w AS (PARTITION BY season, season_type, per_mode)"
)
NETWORK_REPORT_SQL = _LEAGUE_SQL["report"]
NETWORK_NODE_ATTRIBUTES_SQL = f"SELECT {_NET}, id, name, label, pagerank, size FROM ({NETWORK_REPORT_SQL})"
TOP_RANKED_PASSERS_SQL = (
    f"SELECT {_NET}, CAST(position AS INTEGER) AS position, id, name, pagerank FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY {_NET} ORDER BY pagerank DESC, id) AS position "
    f"FROM ({NETWORK_REPORT_SQL})) WHERE position <= 20"
)
_NAME_CODES_SQL = (
    f"SELECT {_NET}, name, CAST(dense_rank() OVER (PARTITION BY {_NET} ORDER BY name) - 1 AS INTEGER) AS code "
    f"FROM (SELECT DISTINCT {_NET}, name FROM ({PASS_VERTICES_SQL}) WHERE name IS NOT NULL)"
)
NETWORK_LINK_CODES_SQL = (
    f"WITH l AS ({ROSTER_LINKS_SQL}), v AS ({PASS_VERTICES_SQL}), c AS ({_NAME_CODES_SQL}), "
    f"vc AS (SELECT v.season, v.season_type, v.per_mode, v.id, c.code FROM v JOIN c "
    f"       ON v.season = c.season AND v.season_type = c.season_type AND v.per_mode = c.per_mode AND v.name = c.name) "
    f"SELECT l.season, l.season_type, l.per_mode, l.src, l.dst, s.code AS source, t.code AS target, l.weight / 50 AS value "
    f"FROM l LEFT JOIN vc s ON l.season = s.season AND l.season_type = s.season_type AND l.per_mode = s.per_mode AND l.src = s.id "
    f"LEFT JOIN vc t ON l.season = t.season AND l.season_type = t.season_type AND l.per_mode = t.per_mode AND l.dst = t.id"
)
NETWORK_NODE_CODES_SQL = (
    f"WITH a AS ({NETWORK_NODE_ATTRIBUTES_SQL}), c AS ({_NAME_CODES_SQL}) "
    f"SELECT a.season, a.season_type, a.per_mode, a.id, a.name, c.code AS name_code, "
    f"CAST(dense_rank() OVER (PARTITION BY a.season, a.season_type, a.per_mode ORDER BY a.label) - 1 AS INTEGER) AS community, "
    f"a.size FROM a LEFT JOIN c ON a.season = c.season AND a.season_type = c.season_type "
    f"AND a.per_mode = c.per_mode AND a.name = c.name"
)
RANKED_PLAYER_ROLES_SQL = (
    f"WITH r AS ({NETWORK_REPORT_SQL}), roles AS (SELECT DISTINCT player, yr, prediction FROM role_sheets) "
    f"SELECT r.season, r.season_type, r.per_mode, r.id, r.name, r.pagerank, "
    f"CAST(coalesce(min(roles.prediction), -1) AS INTEGER) AS role "
    f"FROM r LEFT JOIN roles ON replace(r.name, ', ', ',') = roles.player "
    f"AND CAST(substr(r.season, 1, 4) AS INTEGER) + 1 = roles.yr GROUP BY ALL"
)
ROLE_PASS_FLOWS_SQL = f"""
WITH l AS ({ROSTER_LINKS_SQL}), r AS ({RANKED_PLAYER_ROLES_SQL}),
f AS (
  SELECT {_NET}, s.role AS passer_role, d.role AS receiver_role, count(*) AS links, sum(l.weight) AS passes
  FROM l JOIN (SELECT {_NET}, id AS src, role FROM r) s USING ({_NET}, src)
         JOIN (SELECT {_NET}, id AS dst, role FROM r) d USING ({_NET}, dst)
  GROUP BY ALL
)
SELECT *, passes / nullif(sum(passes) OVER (PARTITION BY {_NET}, passer_role), 0) AS share FROM f
"""
_TEAM_NET = "team_id, season, season_type, per_mode"
TEAM_NETWORK_PAGERANK_SQL = _TEAM_SQL["pagerank"]
TEAM_NETWORK_COMMUNITIES_SQL = _TEAM_SQL["communities"]
TEAM_NETWORK_DEGREES_SQL = _TEAM_SQL["degrees"]
TEAM_NETWORK_REPORT_SQL = _TEAM_SQL["report"]

def _ingest_sql() -> str:
    def cell(header: str, dtype: str) -> str:
        v = f"cells[list_position(headers, '{header}')]"
        if dtype == "string":
            return v
        if dtype in ("int", "bigint"):
            t = "INTEGER" if dtype == "int" else "BIGINT"
            return f"coalesce(TRY_CAST({v} AS {t}), CAST(trunc(TRY_CAST({v} AS DOUBLE)) AS {t}))"
        return f"TRY_CAST({v} AS DOUBLE)"

    fields = ",\n       ".join(f"{cell(h, t)} AS {name}" for h, name, t in dash.PASS_FIELDS)
    return (
        "WITH u AS (" + _USABLE_SQL + "),\n"
        "h AS (SELECT dash_id, ingested_at, json_extract_string(body, '$.parameters.PerMode') AS per_mode,\n"
        "             json_extract_string(body, '$.parameters.Season') AS season,\n"
        "             json_extract_string(body, '$.parameters.SeasonType') AS season_type,\n"
        "             CAST(json_extract(body, '$.resultSets[0].headers') AS VARCHAR[]) AS headers,\n"
        "             CAST(json_extract(body, '$.resultSets[0].rowSet') AS JSON[]) AS rs\n"
        "      FROM u WHERE usable),\n"
        "r AS (SELECT dash_id, ingested_at, per_mode, season, season_type, headers,\n"
        "             CAST(unnest(rs) AS VARCHAR[]) AS cells, unnest(range(1, len(rs) + 1)) AS pos FROM h)\n"
        "SELECT dash_id, CAST(pos AS INTEGER) AS pos, ingested_at, per_mode, season, season_type,\n       "
        + fields + "\nFROM r"
    )


DASHBOARD_INGEST_SQL = _ingest_sql()

DASHBOARD_LATEST_SQL = (
    "WITH u AS (" + _USABLE_SQL + "), r AS (SELECT *, row_number() OVER (PARTITION BY player_id, season, "
    "season_type, per_mode ORDER BY fetched_at DESC, dash_id DESC) AS rn FROM u WHERE usable) "
    "SELECT player_id, season, season_type, per_mode, dash_id, fetched_at, ingested_at FROM r WHERE rn = 1"
)

PASS_COUNT_RECONCILIATION_SQL = (
    "WITH u AS (" + _USABLE_SQL + "), cur AS (SELECT * FROM u WHERE usable QUALIFY row_number() OVER "
    "(PARTITION BY player_id, season, season_type, per_mode ORDER BY fetched_at DESC, dash_id DESC) = 1),\n"
    "s AS (SELECT season, season_type, per_mode, true AS made, json_extract(body, '$.resultSets[0]') AS rs FROM cur\n"
    "      UNION ALL SELECT season, season_type, per_mode, false, list_filter(CAST(json_extract(body, '$.resultSets') AS JSON[]),\n"
    "             lambda x: json_extract_string(x, '$.name') = 'PassesReceived')[1] FROM cur),\n"
    "r AS (SELECT season, season_type, per_mode, made, CAST(json_extract(rs, '$.headers') AS VARCHAR[]) AS headers,\n"
    "             CAST(unnest(CAST(json_extract(rs, '$.rowSet') AS JSON[])) AS VARCHAR[]) AS cells FROM s),\n"
    "e AS (SELECT season, season_type, per_mode, made, TRY_CAST(cells[list_position(headers, 'PLAYER_ID')] AS BIGINT) AS p,\n"
    "             TRY_CAST(cells[list_position(headers, 'PASS_TEAMMATE_PLAYER_ID')] AS BIGINT) AS t,\n"
    "             coalesce(TRY_CAST(cells[list_position(headers, 'PASS')] AS DOUBLE), 0) AS n FROM r),\n"
    "g AS (SELECT season, season_type, per_mode, CASE WHEN made THEN p ELSE t END AS src, CASE WHEN made THEN t ELSE p END AS dst,\n"
    "             sum(n) FILTER (WHERE made) AS made, sum(n) FILTER (WHERE NOT made) AS received FROM e GROUP BY ALL)\n"
    "SELECT *, round(made - received, 2) AS difference FROM g"
)
TEAM_NET = ["team_id", *NET]


def _dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pass_dashboards")


# --- ingestion -----------------------------------------------------------------

def dashboard_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the first result set of every usable dashboard."""
    return dash.ingest_dashboards(_dashboards(spark, data_dir)).select(*dash.INGEST_COLUMNS)


def dashboard_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboards whose body is unusable."""
    return dash.reject_dashboards(_dashboards(spark, data_dir))


def run_dashboard_ingest(spark: SparkSession, data_dir: str, table_path: str, quarantine_path: str) -> None:
    """Write the flattened pass table and the quarantined dashboards as Parquet."""
    dashboard_ingest(spark, data_dir).write.mode("overwrite").parquet(table_path)
    dashboard_rejects(spark, data_dir).write.mode("overwrite").parquet(quarantine_path)


def dashboard_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current dashboard per player, season, season type and mode."""
    return dash.latest_dashboards(_dashboards(spark, data_dir))


# --- league networks -----------------------------------------------------------

class Network:
    """Links, vertices and integer edges of every network of one kind."""

    def __init__(self, links: DataFrame, keys: list[str]):
        self.keys = keys
        self.links = links.persist()
        self.vertices = graph.build_vertices(self.links, keys).persist()
        self.edges = graph.build_edges(self.links, keys).persist()

    def release(self) -> None:
        """Drop the cached links, vertices and edges once every result is written."""
        for df in (self.edges, self.vertices, self.links):
            df.unpersist()

    def pagerank(self) -> DataFrame:
        return graph.pagerank(self.vertices, self.edges, self.keys)

    def communities(self) -> DataFrame:
        return graph.label_propagation(self.vertices, self.edges, self.keys, 5)

    def report(self) -> DataFrame:
        """Degrees (0 where absent), community, PageRank and size per vertex."""
        k = self.keys
        degs = graph.all_degrees(self.edges, k)
        out = (
            self.vertices.join(degs, [*k, "id"], "left")
            .join(self.communities(), [*k, "id"])
            .join(self.pagerank(), [*k, "id"])
        )
        return out.select(
            *k,
            "id",
            "name",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("in_degree", "out_degree", "degree")],
            "label",
            "pagerank",
            (F.pow("pagerank", 2) * 100).alias("size"),
        )


def league_network(spark: SparkSession, data_dir: str) -> Network:
    return league_network_of(_dashboards(spark, data_dir))


def league_network_of(dashboards: DataFrame) -> Network:
    return Network(dash.current_links(dashboards).where(F.col("src").isNotNull()), NET)


def team_network(spark: SparkSession, data_dir: str) -> Network:
    links = dash.current_links(_dashboards(spark, data_dir)).where(
        F.col("src").isNotNull() & F.col("team_id").isNotNull()
    )
    return Network(links, TEAM_NET)


def roster_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed pass counts between rostered players, fractions kept."""
    net = league_network(spark, data_dir)
    return graph.roster_links(net.links, NET)


def pass_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players of each network with their name."""
    return league_network(spark, data_dir).vertices


def pass_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer pass-count edges of each network."""
    return league_network(spark, data_dir).edges


def pass_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.in_degrees(league_network(spark, data_dir).edges, NET)


def pass_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.out_degrees(league_network(spark, data_dir).edges, NET)


def pass_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.degrees(league_network(spark, data_dir).edges, NET)


def pass_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-round label propagation communities of each network."""
    return league_network(spark, data_dir).communities()


def pass_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnormalised weighted PageRank of each network."""
    return league_network(spark, data_dir).pagerank()


def pass_pagerank_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank rescaled to sum to each network's vertex count."""
    return graph.normalize_ranks(pass_pagerank(spark, data_dir), NET)


def top_ranked_passers(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` highest-ranked players of each network, ties to the lower id."""
    net = league_network(spark, data_dir)
    ranks = net.pagerank().join(net.vertices, [*NET, "id"])
    top = rel.ranked(ranks, NET, [F.col("pagerank").desc(), F.col("id").asc()], n)
    return top.select(*NET, "position", "id", "name", "pagerank")


def passers_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """All players of each network by passes received, made and both, most first, ties to the lower id."""
    net = league_network(spark, data_dir)
    counted = [
        ("in", graph.in_degrees(net.edges, NET), "in_degree"), ("out", graph.out_degrees(net.edges, NET), "out_degree"),
        ("total", graph.degrees(net.edges, NET), "degree"),
    ]
    parts = [df.select(*NET, F.lit(m).alias("measure"), "id", F.col(c).alias("degree")) for m, df, c in counted]
    degrees = parts[0].unionByName(parts[1]).unionByName(parts[2])
    order = Window.partitionBy(*NET, "measure").orderBy(F.desc("degree"), "id")
    named = degrees.withColumn("position", F.row_number().over(order)).join(net.vertices, [*NET, "id"], "left")
    return named.select(*NET, "measure", "position", "id", "name", "degree")


def network_node_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community, rank and display size of every player."""
    net = league_network(spark, data_dir)
    out = net.vertices.join(net.communities(), [*NET, "id"])
    out = rel.node_attributes(out, net.pagerank(), [*NET, "id"])
    return out.select(*NET, "id", "name", "label", "pagerank", "size")


def _name_codes(vertices: DataFrame) -> DataFrame:
    return rel.dense_codes(vertices.where(F.col("name").isNotNull()), NET, "name", "code")


def network_link_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based name codes of link ends, weights divided by 50, for a viewer."""
    net = league_network(spark, data_dir)
    codes = _name_codes(net.vertices)
    names = net.vertices.join(codes, [*NET, "name"]).select(*NET, "id", "code")
    links = graph.roster_links(net.links, NET)
    src = names.select(*NET, F.col("id").alias("src"), F.col("code").alias("source"))
    dst = names.select(*NET, F.col("id").alias("dst"), F.col("code").alias("target"))
    out = links.join(src, [*NET, "src"], "left").join(dst, [*NET, "dst"], "left")
    return out.select(*NET, "src", "dst", "source", "target", (F.col("weight") / 50).alias("value"))


def network_node_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based name and community codes with sizes, for a viewer."""
    attrs = network_node_attributes(spark, data_dir).persist()
    codes = _name_codes(attrs)
    comm = rel.dense_codes(attrs, NET, "label", "community")
    out = attrs.join(codes, [*NET, "name"], "left").join(comm, [*NET, "label"])
    return out.select(*NET, "id", "name", F.col("code").alias("name_code"), "community", "size")


def network_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degrees, community and PageRank of every player of every network."""
    return league_network(spark, data_dir).report()


# Stands for a missing season, season type or mode while networks are told apart by equality.
UNNAMED = "\0"


def write_network(net: Network, out_dir: str) -> DataFrame:
    """Write links (fractional weights), communities, ranks and the report as CSV; return the report."""
    out_dir = out_dir.rstrip("/")

    def named(df: DataFrame) -> DataFrame:
        return df.withColumns({k: F.nullif(F.col(k), F.lit(UNNAMED)) for k in NET})

    write_csv_table(named(graph.roster_links(net.links, net.keys)), f"{out_dir}/links")
    report = cut_lineage(named(net.report()))
    write_csv_table(report.select(*net.keys, "name", "id", "label"), f"{out_dir}/communities")
    write_csv_table(report.select(*net.keys, "name", "id", "pagerank"), f"{out_dir}/ranks")
    write_csv_table(report, f"{out_dir}/report")
    net.release()
    return report


def run_network_report(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write links, communities, ranks and the report of every league network as CSV."""
    write_network(league_network(spark, data_dir), out_dir)


def report_response_files(spark: SparkSession, files: str, out_dir: str) -> DataFrame:
    """The network report of raw responses, one JSON file each.

    The many small files are read once, into a table in the checkpoint folder.
    Unusable ones go to ``out_dir/unusable``; links, communities, ranks and the
    report are written beside it.
    """
    responses = cut_lineage(dash.read_response_files(spark, files))
    dash.reject_dashboards(responses).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/unusable")
    return write_network(league_network_of(responses), out_dir)


def report_response_folders(spark: SparkSession, folders: str, out_dir: str) -> DataFrame:
    """The network report of folders of downloaded responses, one JSON file per player.

    Names of folders and files mean nothing: a body's parameters say which
    network it belongs to. Unusable files, empty ones among them, are listed by
    path in ``out_dir/unusable``; links, communities, ranks and the report are
    written beside it.
    """
    responses = cut_lineage(dash.read_response_folders(spark, folders))
    dash.unusable_responses(responses).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/unusable")
    links = dash.response_links(responses).where(F.col("src").isNotNull())
    links = links.withColumns({k: F.coalesce(F.col(k), F.lit(UNNAMED)) for k in NET})
    return write_network(Network(links, NET), out_dir)


def pass_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes between two players as the passer and as the receiver report them.

    A side without an entry is null: its response is missing. A difference
    points to a stale one.
    """
    passes = dash.reported_passes(_dashboards(spark, data_dir))
    counts = passes.groupBy(*NET, "src", "dst").agg(
        F.sum(F.when(F.col("made"), F.col("pass"))).alias("made"),
        F.sum(F.when(~F.col("made"), F.col("pass"))).alias("received"),
    )
    return counts.withColumn("difference", F.round(F.col("made") - F.col("received"), 2))


def ranked_player_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank table with each player's published role for the season, or -1."""
    net = league_network(spark, data_dir)
    ranks = net.pagerank().join(net.vertices, [*NET, "id"]).select(*NET, "id", "name", "pagerank")
    return with_published_roles(ranks, read_table(spark, data_dir, "role_sheets"))


def with_published_roles(players: DataFrame, role_sheets: DataFrame) -> DataFrame:
    """Add ``role``: the lowest published for the player's ``name`` in the season's end year, or -1."""
    roles = role_sheets.select("player", "yr", "prediction").distinct()
    keyed = players.withColumn("_player", F.regexp_replace(F.col("name"), ", ", ",")).withColumn(
        "_yr", period_start_year(F.col("season")) + 1
    )
    cond = (keyed["_player"] == roles["player"]) & (keyed["_yr"] == roles["yr"])
    matched = keyed.join(roles, cond, "left").groupBy(*players.columns).agg(F.min("prediction").alias("role"))
    return matched.withColumn("role", F.coalesce("role", F.lit(-1)).cast("int"))


def role_pass_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes between roles in each network, with each receiver role's share of the passer role's passes.

    Roles of a network are few, so the shares come from a window over one row
    for each pair of roles.
    """
    net = league_network(spark, data_dir)
    roles = with_published_roles(net.vertices.select(*NET, "id", "name"), read_table(spark, data_dir, "role_sheets"))
    passer = roles.select(*NET, F.col("id").alias("src"), F.col("role").alias("passer_role"))
    receiver = roles.select(*NET, F.col("id").alias("dst"), F.col("role").alias("receiver_role"))
    flows = (
        graph.roster_links(net.links, NET).join(passer, [*NET, "src"]).join(receiver, [*NET, "dst"])
        .groupBy(*NET, "passer_role", "receiver_role").agg(F.count("*").alias("links"), F.sum("weight").alias("passes"))
    )
    total = F.sum("passes").over(Window.partitionBy(*NET, "passer_role"))
    return flows.withColumn("share", F.try_divide("passes", total))


# --- team networks -------------------------------------------------------------

def team_network_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_network(spark, data_dir).pagerank()


def team_network_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_network(spark, data_dir).communities()


def team_network_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.all_degrees(team_network(spark, data_dir).edges, TEAM_NET)


def team_network_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_network(spark, data_dir).report()


def run_team_network_report(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write links, communities, ranks and the report of every team network as CSV."""
    write_network(team_network(spark, data_dir), out_dir)
