"""Job writers: what they write reads back equal to the query they write."""

import os
import tempfile

from rolegraph.plans import networks, players, styles


def _out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_parquet_writers_round_trip(spark, sf_small):
    out = _out()
    players.run_player_stats_load(spark, sf_small, f"{out}/clean", f"{out}/bad")
    assert sorted(spark.read.parquet(f"{out}/clean").collect()) == sorted(players.player_stats_load(spark, sf_small).collect())
    assert spark.read.parquet(f"{out}/bad").count() == players.player_stats_rejects(spark, sf_small).count()
    styles.run_signature_load(spark, sf_small, f"{out}/sigs", f"{out}/sig_bad")
    assert sorted(spark.read.parquet(f"{out}/sigs").collect()) == sorted(styles.signature_load(spark, sf_small).collect())
    networks.run_dashboard_ingest(spark, sf_small, f"{out}/passes", f"{out}/dash_bad")
    assert spark.read.parquet(f"{out}/passes").count() == networks.dashboard_ingest(spark, sf_small).count()
    assert spark.read.parquet(f"{out}/dash_bad").count() == networks.dashboard_rejects(spark, sf_small).count()
