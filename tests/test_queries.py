"""Whole-table queries against independent plain-Python versions and round trips."""

import os
import tempfile

import pytest

from rolegraph.plans import networks, styles
from tests.test_graph import _lpa_plain, _pagerank_plain
from tests.test_patterns import brute_itemsets
from tests.test_sequences import kmedoids_plain

NET = ["season", "season_type", "per_mode"]


@pytest.fixture(scope="module")
def folder(sf_small):
    return sf_small


def _by_network(rows, cols):
    out = {}
    for r in rows:
        out.setdefault(tuple(r[c] for c in NET), []).append(tuple(r[c] for c in cols))
    return out


def test_pagerank_and_communities_match_plain_python(spark, folder):
    vertices = _by_network(networks.pass_vertices(spark, folder).collect(), ["id"])
    edges = _by_network(networks.pass_edges(spark, folder).collect(), ["src", "dst", "weight"])
    ranks = {(tuple(r[c] for c in NET), r.id): r.pagerank for r in networks.pass_pagerank(spark, folder).collect()}
    labels = {(tuple(r[c] for c in NET), r.id): r.label for r in networks.pass_communities(spark, folder).collect()}
    assert len(ranks) == sum(len(v) for v in vertices.values())
    for net, vs in vertices.items():
        ids = [v[0] for v in vs]
        es = edges.get(net, [])
        ref_rank = _pagerank_plain(ids, es)
        ref_label = _lpa_plain(ids, es, 5)
        for v in ids:
            assert ranks[(net, v)] == pytest.approx(ref_rank[v], rel=1e-9, abs=1e-12)
            assert labels[(net, v)] == ref_label[v]


def test_normalized_ranks_sum_to_vertex_count(spark, folder):
    rows = networks.pass_pagerank_normalized(spark, folder).collect()
    sums, counts = {}, {}
    for r in rows:
        k = tuple(r[c] for c in NET)
        sums[k] = sums.get(k, 0.0) + r.pagerank
        counts[k] = counts.get(k, 0) + 1
    for k in sums:
        assert sums[k] == pytest.approx(counts[k])


def test_degrees_balance(spark, folder):
    ins = networks.pass_in_degrees(spark, folder).collect()
    outs = networks.pass_out_degrees(spark, folder).collect()
    assert sum(r.in_degree for r in ins) == sum(r.out_degree for r in outs)


def test_style_kmedoids_matches_plain_python(spark, folder):
    seqs = [r.features for r in styles.signature_load(spark, folder).collect()]
    got = {tuple(r.features): (tuple(r.medoid), r.distance, r.weight) for r in styles.style_kmedoids(spark, folder).collect()}
    assert got == kmedoids_plain(seqs, 5)


def test_frequent_role_sets_match_enumeration(spark, folder):
    baskets = [r.items for r in styles.signature_baskets(spark, folder).collect()]
    got = {tuple(r.items): r.freq for r in styles.frequent_role_sets(spark, folder).collect()}
    assert got == brute_itemsets(baskets, 0.3)


def test_pca_on_player_features_matches_numpy(spark, folder):
    import numpy as np

    from rolegraph.plans import players

    feats = players.scaled_features(spark, folder).orderBy("stat_id").collect()
    x = np.array([r.features for r in feats])
    assert ((x >= 0) & (x <= 1)).all()
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    comps = players.pca_components(spark, folder).collect()
    for j in range(3):
        v = vecs[:, j]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        got = np.array([r.loading for r in comps if r.component == j + 1])
        assert np.allclose(got, v, atol=1e-6)
        assert [r.explained for r in comps if r.component == j + 1][0] == pytest.approx(vals[j] / vals.sum(), abs=1e-9)
    curve = players.pca_variance_curve(spark, folder).orderBy("k").collect()
    assert [r.cumulative for r in curve] == pytest.approx(list(np.cumsum(vals[:9]) / vals.sum()), abs=1e-9)
    proj = {r.stat_id: (r.pc1, r.pc2, r.pc3) for r in players.pca_projection(spark, folder).collect()}
    signed = np.column_stack([vecs[:, j] if vecs[np.argmax(np.abs(vecs[:, j])), j] > 0 else -vecs[:, j] for j in range(3)])
    want = x @ signed
    for i, r in enumerate(feats):
        assert np.allclose(proj[r.stat_id], want[i], atol=1e-6)


def _assert_fixed_point(points, labels, centres):
    import numpy as np

    points, labels, centres = np.array(points), np.array(labels), np.array(centres)
    d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert (d[np.arange(len(points)), labels] <= d.min(axis=1) + 1e-9).all()
    for c in range(len(centres)):
        if (labels == c).any():
            assert np.allclose(points[labels == c].mean(axis=0), centres[c], atol=1e-9)


def test_role_clusters_are_a_kmeans_fixed_point(spark, folder):
    from rolegraph.plans import players

    proj = players.pca_projection(spark, folder).collect()
    centres = {}
    for r in players.role_cluster_centers(spark, folder).collect():
        centres.setdefault(r.cluster, {})[r.dim] = r.value
    cs = [[centres[c][d] for d in (1, 2, 3)] for c in sorted(centres)]
    assert cs == sorted(cs)
    roles = {(r.player, r.team_id, r.yr): r.prediction for r in players.role_clusters(spark, folder).collect()}
    pts = [(r.pc1, r.pc2, r.pc3) for r in proj]
    labels = [roles[(r.player, r.team_id, r.yr)] for r in proj]
    _assert_fixed_point(pts, labels, cs)


def test_team_profile_clusters_are_a_kmeans_fixed_point(spark, folder):
    from rolegraph.plans import teams

    rows = teams.team_profile_clusters(spark, folder).collect()
    centres = {}
    for r in teams.team_profile_centers(spark, folder).collect():
        centres.setdefault(r.cluster, {})[r.dim] = r.value
    cs = [[centres[c][d] for d in (1, 2, 3, 4)] for c in sorted(centres)]
    _assert_fixed_point([(r.pace, r.reb_rate, r.pts, r.opp_pts) for r in rows], [r.prediction for r in rows], cs)


def test_rules_match_enumeration(spark, folder):
    import math

    baskets = [r.items for r in styles.signature_baskets(spark, folder).collect()]
    sets = brute_itemsets(baskets, 0.3)
    n = len(baskets)
    want = {}
    for items, f in sets.items():
        for c in items:
            a = tuple(x for x in items if x != c)
            if a and f / sets[a] >= 0.3:
                want[(a, (c,))] = (f / sets[a], f / sets[a] / (sets[(c,)] / n), f / n)
    got = {(tuple(r.antecedent), tuple(r.consequent)): (r.confidence, r.lift, r.support)
           for r in styles.role_association_rules(spark, folder).collect()}
    assert set(got) == set(want)
    for k in want:
        assert all(math.isclose(x, y, rel_tol=1e-12) for x, y in zip(got[k], want[k]))
    top = styles.top_role_sets(spark, folder).orderBy("position").collect()
    ranked = sorted(sets.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert [(tuple(r.items), r.freq) for r in top] == ranked
