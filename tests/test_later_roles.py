"""Roles of later seasons against a NumPy restatement."""

import numpy as np

from rolegraph.plans import players
from rolegraph.sources.tables import STAT_COLUMNS


def test_later_seasons_use_what_earlier_ones_taught(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.stat_id: r for r in players.later_season_roles(spark, folder).collect()}
    ranges = {r.feature: (r.min_value, r.max_value) for r in players.feature_ranges(spark, folder).collect()}
    loadings = np.zeros((len(STAT_COLUMNS), 3))
    for r in players.pca_components(spark, folder).collect():
        loadings[STAT_COLUMNS.index(r.feature), r.component - 1] = r.loading
    centres = np.zeros((10, 3))
    for r in players.role_cluster_centers(spark, folder).collect():
        centres[r.cluster, r.dim - 1] = r.value
    stats = players.deliveries(spark, folder).toPandas().drop_duplicates("stat_id")
    later = stats[(stats.g > 50) & (stats.mp / stats.g > 15) & (stats.yr > 2016)]
    assert set(later.stat_id) == set(got) and len(got) > 0
    for row in later.fillna(0.0).to_dict("records"):
        scaled = [(row[c] / row["g"] - ranges[c][0]) / (ranges[c][1] - ranges[c][0]) for c in STAT_COLUMNS]
        point = np.array(scaled) @ loadings
        found = got[row["stat_id"]]
        assert np.allclose([found.pc1, found.pc2, found.pc3], point)
        assert found.prediction == int(np.argmin(((centres - point) ** 2).sum(axis=1)))
        assert np.allclose(found.center, centres[found.prediction])


def test_how_style_classes_play(spark):
    """Made-up profiles: one delivered twice, one without a class, and missing values."""
    from rolegraph.plans.teams import class_results

    history = spark.createDataFrame([("A", 2014, 0), ("B", 2014, 0), ("A", 2015, 0), ("C", 2014, 2)], "team string, season int, label int")
    rows = [(1, "A", "2014-15", 90.0, 40.0, 100.0, 90.0), (1, "A", "2014-15", 90.0, 40.0, 100.0, 90.0),
            (2, "B", "2014-15", None, 50.0, 110.0, None), (3, "D", "2014-15", 1.0, 1.0, 1.0, 1.0), (4, "a", "2015-16", 1.0, 1.0, 1.0, 1.0)]
    profiles = spark.createDataFrame(rows, "profile_id long, team string, season string, pace double, reb_rate double, pts double, opp_pts double")
    got = {r.label: tuple(r)[1:] for r in class_results(history, profiles).collect()}
    assert got == {0: (3, 2, 90.0, 45.0, 105.0, 90.0, 10.0), 2: (1, 0, None, None, None, None, None)}
