"""Inputs that a lenient reader or writer would change or lose; all rows are made up."""

import json
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rolegraph.operators.vectors import kmeans_fits
from rolegraph.plans import networks, streams
from rolegraph.sources.dashboards import parse_bodies
from rolegraph.sources.signatures import parse_list_column
from rolegraph.sources.tables import PASS_DASHBOARDS
from rolegraph.streaming import dashboards as stream

BODY = json.dumps({"parameters": {"Season": "2014-15"}, "resultSets": [{"name": "PassesMade", "headers": ["PLAYER_ID"], "rowSet": [[5]]}]})


def test_list_text_with_line_breaks_and_many_integers(spark):
    long = "[" + ", ".join(["7"] * 100_000) + "]"
    texts = {"[1,\n2]": 2, " [ ] ": 0, long: 100_000, "[1, 2,]": None, "[1 2]": None, "[-1]": None, "nan": None, "[": None, "": None,
             "[3000000000]": None, "[,]": None}
    df = spark.createDataFrame([(t,) for t in texts], "features string").withColumn("text", F.col("features"))
    good, bad = parse_list_column(df)
    got = {r.text: len(r.features) for r in good.collect()} | {r.text: None for r in bad.collect()}
    assert got == texts


def test_only_valid_json_is_usable(spark):
    bodies = {BODY: True, f" {BODY}\n": True, f"{BODY} x": False, f"{BODY}{BODY}": False, f"{BODY},{BODY}": False,
              BODY.replace('"', "'"): False, BODY.replace("[5]", "[NaN]"): False, BODY[:-1]: False, "": False, None: False}
    got = parse_bodies(spark.createDataFrame([(b,) for b in bodies], "body string"))
    assert {r.body: r.usable for r in got.collect()} == bodies


def test_late_dashboards_are_kept_and_repeats_dropped(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def arrive(*rows):
        frame = [(i, 1, "2014-15", "Regular Season", "Totals", at, at, BODY) for i, at in rows]
        spark.createDataFrame(frame, PASS_DASHBOARDS).coalesce(1).write.mode("append").parquet(f"{root}/in")
        stream.start_ingest(stream.read_dashboard_stream(spark, f"{root}/in"), f"{root}/t", f"{root}/q", f"{root}/c").awaitTermination()

    arrive((1, datetime(2016, 1, 1)), (1, datetime(2016, 1, 1)))
    arrive((2, datetime(2012, 1, 1)), (1, datetime(2016, 1, 1)))
    arrive((3, datetime(2011, 1, 1)))
    assert sorted(r.dash_id for r in stream.read_ingested(spark, f"{root}/t").collect()) == [1, 2, 3]


def test_streams_read_a_folder_of_part_files(spark, sf_small, tmp_path):
    table = spark.read.schema(PASS_DASHBOARDS).parquet(f"{sf_small}/pass_dashboards.parquet")
    table.repartition(3).write.parquet(str(tmp_path / "pass_dashboards.parquet"))
    for folder in (sf_small, str(tmp_path)):
        assert streams.dashboard_stream_ingest(spark, folder).count() == networks.dashboard_ingest(spark, folder).count()
        got, want = streams.pass_degrees_stream(spark, folder), networks.pass_degrees(spark, folder)
        columns = ["season", "season_type", "per_mode", "id", "degree"]
        assert sorted(got.select(columns).collect()) == sorted(want.select(columns).collect())


def test_degrees_after_a_restart_without_new_data(spark, sf_small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    seen = []
    for _ in range(2):
        source = stream.read_dashboard_stream(spark, f"{sf_small}/pass_dashboards.parque[t]")
        stream.start_degree_maintenance(source, f"{root}/s", f"{root}/c").awaitTermination()
        seen.append(sorted(stream.read_degrees(spark, f"{root}/s").collect()))
    assert seen[0] == seen[1] != []


def test_fits_for_several_numbers_of_clusters(spark):
    points = [[float(x), float(y)] for x in (0, 1, 10, 11) for y in (0, 1)] * 2
    df = spark.createDataFrame([(p,) for p in points], "point array<double>")
    fits = kmeans_fits(df, "point", range(2, 10)).orderBy("k", "cluster").collect()
    two = [r for r in fits if r.k == 2]
    assert [(r.cluster, r.center, r["size"]) for r in two] == [(0, [0.5, 0.5], 8), (1, [10.5, 0.5], 8)]
    assert sum(r.cost for r in two) == pytest.approx(8.0)
    for k in range(2, 10):
        own = [r for r in fits if r.k == k]
        assert sum(r["size"] for r in own) == 16 and [r.cluster for r in own] == list(range(len(own)))


def test_players_by_degree(spark, sf_small):
    got = networks.passers_by_degree(spark, sf_small).toPandas()
    for _, group in got.groupby(["season", "season_type", "per_mode", "measure"]):
        ranked = group.sort_values(["degree", "id"], ascending=[False, True])
        assert ranked.position.tolist() == list(range(1, len(group) + 1))
    assert set(got.measure) == {"in", "out", "total"}
