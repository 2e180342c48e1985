import hashlib
import itertools
import random

import pytest

from rolegraph.operators import kmedoids as kmed
from rolegraph.operators.distances import all_pairs, near_candidates, sequence_distances
from rolegraph.plans import styles


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        cur = [i]
        for j, y in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (x != y)))
        prev = cur
    return prev[-1]


def text(s):
    return "[" + ", ".join(str(x) for x in s) + "]"


def kmedoids_plain(seqs, k, metric="token"):
    """Plain-Python alternation with the same start, tie and stop rules."""
    weights = {}
    for s in seqs:
        weights[tuple(s)] = weights.get(tuple(s), 0) + 1
    items = sorted(weights, key=lambda s: text(s).encode())
    sym = (lambda s: list(s)) if metric == "token" else (lambda s: text(s))
    d = lambda a, b: lev(sym(a), sym(b))
    k = min(k, len(items))
    meds = sorted(sorted(items, key=lambda s: (hashlib.md5(text(s).encode()).hexdigest(), text(s).encode()))[:k],
                  key=lambda s: text(s).encode())
    while True:
        assign = {}
        for s in items:
            assign[s] = min(meds, key=lambda m: (d(s, m), text(m).encode()))
        new = []
        for m in meds:
            members = [s for s in items if assign[s] == m]
            cost = lambda c: sum(weights[x] * d(c, x) for x in members)
            best = min(members, key=lambda c: (cost(c), c != m, text(c).encode()))
            new.append(best)
        new = sorted(new, key=lambda s: text(s).encode())
        if new == meds:
            return {s: (assign[s], d(s, assign[s]), weights[s]) for s in items}
        meds = new


def test_kmedoids_fixture(spark):
    seqs = [[1, 1, 1, 1], [1, 1, 1, 2], [2, 1, 1, 1], [8, 8, 8, 8], [8, 8, 8, 9], [9, 8, 8, 8]]
    df = spark.createDataFrame([(s,) for s in seqs], "features array<int>")
    out = kmed.kmedoids(df, "features", 2).collect()
    assert sorted(tuple(r.medoid) for r in out) == sorted([(1, 1, 1, 1)] * 3 + [(8, 8, 8, 8)] * 3)
    assert sum(r.distance * r.weight for r in out) == 4
    elbow = {r.k: (r.error, r.penalised) for r in kmed.kmedoids_elbow(df, "features", [2], 25, 5).collect()}
    assert elbow[2] == (4, -71)


@pytest.mark.parametrize("metric,k", [("token", 3), ("text", 2), ("token", 9)])
def test_kmedoids_matches_plain_python(spark, metric, k):
    rnd = random.Random(11 + k)
    base = [[rnd.randint(0, 12) for _ in range(rnd.randint(0, 7))] for _ in range(6)]
    seqs = []
    for _ in range(30):
        s = list(rnd.choice(base))
        if s and rnd.random() < 0.6:
            s[rnd.randrange(len(s))] = rnd.randint(0, 12)
        seqs.append([2_000_000 + t if t > 10 else t for t in s])
    df = spark.createDataFrame([(s,) for s in seqs], "features array<int>").repartition(5)
    got = {tuple(r.features): (tuple(r.medoid), r.distance, r.weight) for r in kmed.kmedoids(df, "features", k, metric).collect()}
    ref = kmedoids_plain(seqs, k, metric)
    assert got == {s: (m, dd, w) for s, (m, dd, w) in ref.items()}


def test_only_switched_sequences_are_measured_again(spark):
    rnd = random.Random(2)
    seqs = {tuple(rnd.choice(range(4)) + 5 * (i % 3) for _ in range(rnd.randint(4, 9))) for i in range(90)}
    df = spark.createDataFrame([(list(s),) for s in seqs], "features array<int>")
    history = []
    ks = [1, 3, 6]
    found, effective = kmed.kmedoids_runs(kmed.distinct_sequences(df, "features"), ks, buckets=3, history=history)
    assert effective == {k: k for k in ks}
    got = {(r.run, r.key): (r.medoid, r.distance) for r in found.collect()}
    for k in ks:
        for s, (m, d, _) in kmedoids_plain([list(s) for s in seqs], k).items():
            assert got[k, text(s)] == (text(m), d)
    pairs = len(seqs) * (len(seqs) - 1) // 2
    assert len(history) > 1 and history[0] > pairs and max(history[1:]) < history[0] / 4


def test_kmedoids_sampled_never_worse_than_start(spark):
    rnd = random.Random(5)
    seqs = [[rnd.randint(0, 4) for _ in range(rnd.randint(1, 6))] for _ in range(40)]
    df = spark.createDataFrame([(s,) for s in seqs], "features array<int>")
    out = kmed.kmedoids(df, "features", 3, max_candidates=2).collect()
    # every sequence sits at its nearest medoid
    meds = {tuple(r.medoid) for r in out}
    for r in out:
        assert r.distance == min(lev(r.features, m) for m in meds)


def test_all_pairs_each_pair_once(spark):
    rows = [(f"f{i % 3}", i, i % 4) for i in range(23)]
    df = spark.createDataFrame(rows, "f string, i long, g int")
    for buckets in (1, 3, 7):
        got = [(r.a_f, r.a_i, r.b_f, r.b_i) for r in all_pairs(df, ["f", "i"], buckets=buckets).collect()]
        want = [(a[0], a[1], b[0], b[1]) for a, b in itertools.combinations(sorted(rows), 2)]
        assert sorted(got) == sorted(want)
        grouped = [(r.a_i, r.b_i) for r in all_pairs(df, ["f", "i"], ["g"], buckets=buckets).collect()]
        want_g = [(a[1], b[1]) for a, b in itertools.combinations(sorted(rows), 2) if a[2] == b[2]]
        assert sorted(grouped) == sorted(want_g)


def test_sequence_distances_and_threshold(spark):
    rnd = random.Random(3)
    ids = [*range(9), 2_000_000, 2_000_001, 2_000_002]
    rows = [("a.csv", i, [rnd.choice(ids) for _ in range(rnd.randint(0, 8))]) for i in range(15)]
    df = spark.createDataFrame(rows, "source_file string, idx long, features array<int>")
    got = {(r.a_idx, r.b_idx): r.distance for r in sequence_distances(df, ["source_file", "idx"], "features").collect()}
    near = {(r.a_idx, r.b_idx): r.distance for r in sequence_distances(df, ["source_file", "idx"], "features", max_distance=3).collect()}
    txt = {(r.a_idx, r.b_idx): r.distance for r in sequence_distances(df, ["source_file", "idx"], "features", "text").collect()}
    for (_, i, a), (_, j, b) in itertools.combinations(rows, 2):
        assert got[(i, j)] == lev(a, b)
        assert txt[(i, j)] == lev(text(a), text(b))
        if lev(a, b) <= 3:
            assert near[(i, j)] == lev(a, b)
        else:
            assert (i, j) not in near


def test_near_pairs_blocking_loses_nothing(spark):
    rnd = random.Random(21)
    patterns = [[rnd.randint(0, 9) for _ in range(rnd.randint(3, 9))] for _ in range(4)]
    rows = []
    for i in range(60):
        p = rnd.choice(patterns)
        s = (p * 10)[: rnd.choice([50, 50, 47, 12, 5, 0])]
        for _ in range(rnd.randint(0, 6)):
            if s and rnd.random() < 0.5:
                s = s[:]
                s[rnd.randrange(len(s))] = rnd.randint(0, 9)
            elif s and rnd.random() < 0.5:
                s = s[:]
                del s[rnd.randrange(len(s))]
            else:
                s = s[:] + [rnd.randint(0, 9)]
        rows.append(("f.csv", i, s))
    rows.append(("g.csv", 0, rows[0][2]))  # an exact repeat on another line
    df = spark.createDataFrame(rows, "source_file string, idx long, features array<int>")
    for t in (0, 4, 10):
        got = {(r.a_source_file, r.a_idx, r.b_source_file, r.b_idx): r.distance
               for r in sequence_distances(df, ["source_file", "idx"], "features", max_distance=t).collect()}
        want = {}
        for a, b in itertools.combinations(sorted(rows), 2):
            d = lev(a[2], b[2])
            if d <= t:
                want[(a[0], a[1], b[0], b[1])] = d
        assert got == want


def test_candidates_per_near_pair_stay_few_as_the_table_grows(spark):
    rnd = random.Random(4)

    def ratio(n):
        texts = set()
        while len(texts) < n:
            s = "".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(24, 30)))
            at = rnd.randrange(20)
            texts |= {s, s[:at] + "x" + s[at + 1:], s[:at] + s[at + 2:]}
        df = spark.createDataFrame([(s,) for s in sorted(texts)], "s string")
        got = {(r.key_a, r.key_b) for r in near_candidates(df, "s", "s", 3).collect()}
        families = sum(lev(a, b) <= 3 for a, b in got)
        assert families >= n * 0.9
        return len(got) / families

    assert ratio(300) < 1.5 and ratio(3000) < 1.5


def test_distances_are_measured_in_the_tasks_of_a_shuffle(spark, sf_small):
    """Few rows make many pairs: a broadcast would leave them to the few tasks that read the file."""
    for query in (styles.signature_token_distances, styles.signature_text_distances, styles.season_signature_distances):
        plan = query(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_distances_of_many_equal_sequences(spark):
    rows = [(i, [8]) for i in range(300)] + [(300, [8, 1]), (301, [])]
    df = spark.createDataFrame(rows, "id int, seq array<int>")
    found = sequence_distances(df, ["id"], "seq").groupBy("distance").count().collect()
    assert {r["distance"]: r["count"] for r in found} == {0: 300 * 299 // 2, 1: 600, 2: 1}


def test_classes_broadcast_only_a_row_for_each_medoid(spark):
    """Small tables tempt Spark to broadcast sequences, which grow with the input."""
    rows = [(f"T{i}", 2011, [i % 7, i % 5, i % 3, i % 11]) for i in range(60)]
    classes = styles.style_classes_of(spark.createDataFrame(rows, "team string, season int, features array<int>"), 3)
    assert len(classes.collect()) == 60
    final = classes._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "== Final Plan ==" in final
    # Medoids' sequences twice, for the classes and for their numbers, and these numbers.
    assert final.count("BroadcastHashJoin") == 3


def test_tasks_grow_in_number_with_the_pairs(spark, monkeypatch):
    """Made-up sequences: twice as many make four times the pairs, and no task gets more of them."""
    from rolegraph.operators import distances, kmedoids

    taken = []
    partitions = distances.pair_partitions
    counted = lambda *args: taken.append(partitions(*args)) or taken[-1]
    for module in (distances, kmedoids):
        monkeypatch.setattr(module, "pair_partitions", counted)
    monkeypatch.setattr(distances, "BUCKET_ROWS", 20)
    monkeypatch.setattr(kmedoids, "_BLOCK", 20)
    for n, least in ((100, 12), (200, 50)):
        df = spark.createDataFrame([(i, 1, [i % 7, i // 7, i % 5]) for i in range(n)], "id long, season int, seq array<int>")
        taken.clear()
        pairs = distances.sequence_distances(df, ["id"], "seq", group_cols=["season"])
        assert pairs.count() == n * (n - 1) // 2
        assert taken[0] >= least
        taken.clear()
        assert kmedoids.kmedoids(df, "seq", 1).count() == n
        assert taken[0] >= least
