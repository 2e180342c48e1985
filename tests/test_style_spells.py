"""Spells of a style class from signatures that arrive in any order."""

import itertools
import random

from rolegraph.sources.tables import SIGNATURE_LOG
from rolegraph.streaming import styles

MEDOIDS = [([1, 1, 1, 1], 0), ([2, 2, 2, 2], 1), ([], 2)]


def test_nearest_label_and_its_ties(spark):
    rows = [([1, 1, 1, 2],), ([1, 1, 2, 2],), ([2, 2, 2],), ([],), ([7],), ([2_000_000] * 4,)]
    df = spark.createDataFrame(rows, "s array<int>")
    got = [r[0] for r in df.select(styles.nearest_label(df.s, MEDOIDS)).collect()]
    assert got == [0, 0, 1, 2, 2, 0]
    assert df.select(styles.nearest_label(df.s, [])).first()[0] is None


def test_spells_do_not_depend_on_arrival_or_restart(spark, tmp_path):
    rnd = random.Random(6)
    labels, texts = {}, {0: "[1, 1,1, 1]", 1: " [2, 2, 2, 3] "}
    rows = []
    for team, game in itertools.product("AB", range(1, 30)):
        if game % 7 == 0:
            rows.append((len(rows), team, 2015, game, "[1, 2"))  # does not parse: no game
            continue
        label = rnd.randrange(2)
        rows.append((len(rows), team, 2015, game, texts[1 - label]))
        rows.append((len(rows), team, 2015, game, texts[label]))  # the later delivery counts
        labels[team, game] = label
    rows += rows[:5]
    want = []
    for team in "AB":
        games = [(g, label) for (t, g), label in sorted(labels.items()) if t == team]
        for label, run in itertools.groupby(games, key=lambda x: x[1]):
            run = [g for g, _ in run]
            want.append((team, 2015, run[0], run[-1], len(run), label))

    for turn in range(2):
        rnd.shuffle(rows)
        root = f"{tmp_path}/{turn}"
        for part in (rows[:40], rows[40:]):  # the second start goes on where the first one ended
            spark.createDataFrame(part, SIGNATURE_LOG).write.mode("append").parquet(f"{root}/arrivals")
            stream = styles.read_signature_stream(spark, f"{root}/arrivals", files_per_trigger=2)
            styles.start_labelling(stream, MEDOIDS, f"{root}/games", f"{root}/rejects", f"{root}/progress").awaitTermination()
        spells = styles.style_spells(styles.read_games(spark, f"{root}/games"))
        got = [(r.team, r.season, r.first_game, r.last_game, r.games, r.label) for r in spells.collect()]
        assert sorted(got) == sorted(want)
        assert spark.read.parquet(f"{root}/rejects").select("sig_id").distinct().count() == 8
