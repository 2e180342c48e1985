"""Responses in folders without keys, strict bodies and outputs by season; all files are made up."""

import json

from rolegraph.plans import networks
from rolegraph.sources.dashboards import ingest_dashboards, latest_dashboards, reject_dashboards
from rolegraph.sources.tables import PASS_DASHBOARDS

HEADERS = ["PLAYER_ID", "PLAYER_NAME_LAST_FIRST", "PASS_TEAMMATE_PLAYER_ID", "PASS"]


def body(rows, **parameters):
    return json.dumps({"parameters": parameters, "resultSets": [{"name": "PassesMade", "headers": HEADERS, "rowSet": rows}]})


def test_folders_of_responses(spark, tmp_path):
    season = {"Season": "2015-16", "SeasonType": "Playoffs", "PerMode": "Totals"}
    files = {
        "GSW/1.json": body([[1, "A", 2, 4.5], [1, "A", 9, 1]], **season), "GSW/2.json": body([[2, "B", 1, 3]], **season),
        "MIA/1.json": body([[1, "A", 3, 2]]), "MIA/3.json": body([[3, "C", 1, 7]], Season=None),
        "MIA/4.json": "", "GSW/5.json": body([[5, "E", 1, 7]], **season)[:-9], "GSW/6.json": body([], **season) + "]",
    }
    for name, text in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text)
    report = networks.report_response_folders(spark, str(tmp_path / "in/*"), str(tmp_path / "out")).collect()
    assert sorted((r.season or "", r.per_mode, r.id, r.in_degree, r.out_degree) for r in report) == [
        ("", None, 1, 7, 2), ("", None, 3, 2, 7), ("2015-16", "Totals", 1, 3, 4), ("2015-16", "Totals", 2, 4, 3)]
    unusable = {r.path.split("/in/")[1] for r in spark.read.parquet(str(tmp_path / "out/unusable")).collect()}
    assert unusable == {"MIA/4.json", "GSW/5.json", "GSW/6.json"}
    links = spark.read.csv(str(tmp_path / "out/links"), header=True, inferSchema=True).where("season = '2015-16'")
    assert sorted((r.src, r.dst, r.weight) for r in links.collect()) == [(1, 2, 4.5), (2, 1, 3.0)]


def test_text_after_a_body_makes_it_unusable(spark):
    from datetime import datetime

    whole = body([[1, "A", 2, 3]])
    texts = [whole, f" {whole}\n", f"{whole}]", f"{whole}] more", f"{whole},{{}}] more", f"{whole}{whole}", f"[{whole}]", "", "1", "]"]
    at = datetime(2015, 1, 1)
    rows = [(k, k, "2014-15", "Playoffs", "Totals", at, at, text) for k, text in enumerate(texts)]
    dashboards = spark.createDataFrame(rows + rows[:3], PASS_DASHBOARDS)
    assert sorted(r.dash_id for r in reject_dashboards(dashboards).collect()) == list(range(2, 10))
    assert sorted(r.dash_id for r in latest_dashboards(dashboards).collect()) == [0, 1]
    assert sorted(r.dash_id for r in ingest_dashboards(dashboards).collect()) == [0, 1]
