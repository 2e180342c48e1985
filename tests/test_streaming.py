import json
import tempfile
from datetime import datetime, timedelta


from rolegraph.operators import graph
from rolegraph.sources import dashboards as dash
from rolegraph.sources.tables import PASS_DASHBOARDS
from rolegraph.streaming import dashboards as stream

HEADERS = ["PLAYER_ID", "PLAYER_NAME_LAST_FIRST", "TEAM_ID", "PASS_TEAMMATE_PLAYER_ID", "PASS"]


def _body(player, links):
    # made-up pass rows for the test
    rows = [[player, f"P{player}, X", 10, dst, w] for dst, w in links]
    return json.dumps({"parameters": {"PerMode": "Totals", "Season": "2014-15", "SeasonType": "Regular Season"},
                       "resultSets": [{"name": "PassesMade", "headers": HEADERS, "rowSet": rows}]})


def _rows():
    t0 = datetime(2015, 1, 1)
    day = timedelta(days=1)
    return [
        # (dash_id, player, fetched, ingested, body)
        (1, 1, t0, t0, _body(1, [(2, 5.0), (3, 2.0)])),
        (2, 2, t0, t0 + day, _body(2, [(1, 4.0)])),
        (3, 3, t0, t0 + day, _body(3, [(1, 1.5), (9, 3.0)])),
        (4, 1, t0 + 3 * day, t0 + 3 * day, _body(1, [(2, 7.0)])),       # newer fetch replaces dash 1
        (4, 1, t0 + 3 * day, t0 + 3 * day, _body(1, [(2, 7.0)])),       # repeated delivery
        (5, 2, t0 - day, t0 + 5 * day, _body(2, [(1, 100.0)])),        # late, older fetch: no effect
        (6, 3, t0 + 4 * day, t0 + 6 * day, ""),                          # unusable
    ]


def _frame(spark, rows):
    data = [(d, p, "2014-15", "Regular Season", "Totals", f, i, b) for d, p, f, i, b in rows]
    return spark.createDataFrame(data, PASS_DASHBOARDS)


def _write_arrivals(spark, folder, rows, start):
    # each append adds one new file to the watched folder
    for r in rows:
        _frame(spark, [r]).coalesce(1).write.mode("append").parquet(folder)


def test_stream_ingest_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = _rows()
    src = f"{root}/src"
    _write_arrivals(spark, src, rows[:3], 0)
    q = stream.start_ingest(stream.read_dashboard_stream(spark, src, "*.parquet"),
                            f"{root}/t", f"{root}/q", f"{root}/c")
    q.awaitTermination()
    _write_arrivals(spark, src, rows[3:], 3)
    q = stream.start_ingest(stream.read_dashboard_stream(spark, src, "*.parquet"), f"{root}/t", f"{root}/q", f"{root}/c")
    q.awaitTermination()
    got = sorted((r.dash_id, r.pos, r["pass"]) for r in stream.read_ingested(spark, f"{root}/t").collect())
    want = sorted((r.dash_id, r.pos, r["pass"]) for r in dash.ingest_dashboards(_frame(spark, rows)).collect())
    assert got == want
    assert sorted(r.dash_id for r in stream.read_quarantine(spark, f"{root}/q").collect()) == [6]


def test_degree_maintenance_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = _rows()
    src = f"{root}/src"
    _write_arrivals(spark, src, rows[:4], 0)
    q = stream.start_degree_maintenance(stream.read_dashboard_stream(spark, src, "*.parquet", 1),
                                        f"{root}/s", f"{root}/c")
    q.awaitTermination()
    _write_arrivals(spark, src, rows[4:], 4)
    q = stream.start_degree_maintenance(stream.read_dashboard_stream(spark, src, "*.parquet", 1),
                                        f"{root}/s", f"{root}/c")
    q.awaitTermination()
    got = {r.id: r.degree for r in stream.read_degrees(spark, f"{root}/s").collect()}
    links = dash.current_links(_frame(spark, rows))
    edges = graph.build_edges(links, dash.NETWORK)
    want = {r.id: r.degree for r in graph.degrees(edges, dash.NETWORK).collect()}
    assert got == want
    # dash 4 replaced dash 1 (1->2 weight 7), dash 5 is older than dash 2, 3->9 leaves the roster
    assert want == {1: 7 + 4 + 1, 2: 7 + 4, 3: 1}
