import json
from datetime import datetime


from rolegraph.sources import dashboards as dash
from rolegraph.sources.signatures import load_signatures, signature_rejects
from rolegraph.sources.tables import PASS_DASHBOARDS, SIGNATURE_FILES

LIST_CASES = [
    ("[0, 6, 4, 1]", [0, 6, 4, 1]),
    ("  [1,2,3]  ", [1, 2, 3]),
    ("[]", []),
    ("[ 7 ,8 ]", [7, 8]),
    ("[007, 10]", [7, 10]),
    ("nan", None),
    ("[1, 2, 3", None),
    ("[1, -2]", None),
    ("[1, 2.5]", None),
    ("[1,, 2]", None),
    ("[99999999999]", None),
    ("", None),
]


def test_signature_parse_and_quarantine(spark):
    rows = [(i, "TEAM", text, 2016, "f.csv") for i, (text, _) in enumerate(LIST_CASES)]
    df = spark.createDataFrame(rows, SIGNATURE_FILES)
    good = {r.idx: r.features for r in load_signatures(df).collect()}
    bad = {r.idx: r.features for r in signature_rejects(df).collect()}
    for i, (text, expected) in enumerate(LIST_CASES):
        if expected is None:
            assert i in bad and bad[i] == text and i not in good
        else:
            assert good[i] == expected and i not in bad
    assert len(good) + len(bad) == len(LIST_CASES)


HEADERS_21 = [
    "PLAYER_ID", "PLAYER_NAME_LAST_FIRST", "TEAM_NAME", "TEAM_ID", "TEAM_ABBREVIATION", "PASS_TYPE", "G",
    "PASS_TO", "PASS_TEAMMATE_PLAYER_ID", "FREQUENCY", "PASS", "AST", "FGM", "FGA", "FG_PCT", "FG2M", "FG2A",
    "FG2_PCT", "FG3M", "FG3A", "FG3_PCT",
]
HEADERS_20 = [h for h in HEADERS_21 if h != "TEAM_ABBREVIATION"]


def _body(headers, rows, per_mode="Totals", indent=None):
    obj = {
        "resource": "passdashboard",
        "parameters": {"PerMode": per_mode, "Season": "2013-14", "SeasonType": "Regular Season", "PlayerID": 1},
        "resultSets": [{"name": "PassesMade", "headers": headers, "rowSet": rows}, {"name": "PassesReceived", "headers": [], "rowSet": []}],
    }
    return json.dumps(obj, indent=indent)


def _row(headers, values):
    return [values.get(h) for h in headers]


def _dash_frame(spark, bodies):
    t = datetime(2014, 1, 1)
    rows = [(i, 1, "2013-14", "Regular Season", "Totals", t, t, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PASS_DASHBOARDS)


def test_dashboard_fields_by_header_name(spark):
    # made-up players and teams for the test
    v21 = {"PLAYER_ID": 1, "PLAYER_NAME_LAST_FIRST": "Doe, Jan", "TEAM_ID": 10, "TEAM_ABBREVIATION": "AAA",
           "G": 70, "PASS_TEAMMATE_PLAYER_ID": 2, "PASS": 4.25, "FG_PCT": None}
    v20 = {"PLAYER_ID": 1, "PLAYER_NAME_LAST_FIRST": "Doe, Jan", "TEAM_ID": 10, "G": 70,
           "PASS_TEAMMATE_PLAYER_ID": 3, "PASS": 12, "FG_PCT": 0.5}
    bodies = [
        _body(HEADERS_21, [_row(HEADERS_21, v21)], "PerGame", indent=4),
        _body(HEADERS_20, [_row(HEADERS_20, v20), _row(HEADERS_20, v20)]),
        _body(HEADERS_20, []),
        "",
        '{"message": "Too many requests"}',
        _body(HEADERS_20, [_row(HEADERS_20, v20)])[:80],
        '{"resource": "passdashboard", "resultSets": []}',
        '{"resultSets": [{"name": "PassesMade", "rowSet": [[1, 2]]}]}',
    ]
    df = _dash_frame(spark, bodies)
    rows = dash.ingest_dashboards(df).orderBy("dash_id", "pos").collect()
    assert [(r.dash_id, r.pos) for r in rows] == [(0, 1), (1, 1), (1, 2)]
    assert rows[0].team_abbreviation == "AAA" and rows[1].team_abbreviation is None
    assert rows[0]["pass"] == 4.25 and rows[1]["pass"] == 12.0
    assert rows[0]["pass_teammate_player_id"] == 2 and rows[1]["pass_teammate_player_id"] == 3
    assert rows[0].fg_pct is None and rows[1].fg_pct == 0.5
    assert rows[0].per_mode == "PerGame" and rows[0].player == "Doe, Jan" and rows[0].g == 70
    rejects = sorted(r.dash_id for r in dash.reject_dashboards(df).collect())
    assert rejects == [3, 4, 5, 6, 7]


def test_latest_dashboard_ignores_arrival_order(spark):
    body = _body(HEADERS_20, [])
    rows = [
        (1, 7, "2013-14", "Regular Season", "Totals", datetime(2014, 1, 2), datetime(2014, 1, 3), body),
        (2, 7, "2013-14", "Regular Season", "Totals", datetime(2014, 1, 1), datetime(2014, 2, 1), body),
        (3, 7, "2013-14", "Regular Season", "Totals", datetime(2014, 1, 2), datetime(2014, 1, 2), body),
        (4, 7, "2013-14", "Regular Season", "Totals", datetime(2014, 3, 1), datetime(2014, 3, 1), "{bad"),
    ]
    df = spark.createDataFrame(rows, PASS_DASHBOARDS)
    out = dash.latest_dashboards(df).collect()
    assert len(out) == 1 and out[0].dash_id == 3
