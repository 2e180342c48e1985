from pyspark.sql import functions as F

from rolegraph.operators import relational as rel


def test_small_relational_operators(spark):
    rows = spark.createDataFrame([(1, "A", 2014, [1, 2]), (2, "B", 2014, [3]), (3, "A", 2015, [1, 2])],
                                 "id int, team string, season int, seq array<int>")
    labels = spark.createDataFrame([("A", 2014, 7)], "team string, season int, label int")
    got = {r.id: r.label for r in rel.lookup_labels(rows, labels, ["team", "season"], default=-1).collect()}
    assert got == {1: 7, 2: -1, 3: -1}
    medoids = spark.createDataFrame([([1, 2], 0)], "seq array<int>, label int")
    assert sorted(r.id for r in rel.entities_by_sequence(rows, medoids, "seq").collect()) == [1, 3]
    assert sorted(r.id for r in rel.attach_clusters(rows, labels, ["team", "season"]).collect()) == [1]
    seg = rel.select_segment(rows, F.col("team") == "A", ["id"])
    assert seg.columns == ["id"] and seg.count() == 2
    both = rel.union_periods([rows.where("season = 2014"), rows.where("season = 2015")])
    assert both.count() == 3
    packed = rel.unpack_features(rel.assemble_features(rows, ["id", "season"], "f"), "f", ["x", "y"])
    assert sorted((r.x, r.y) for r in packed.collect()) == [(1.0, 2014.0), (2.0, 2014.0), (3.0, 2015.0)]
    rosters = {r.label: [tuple(m) for m in r.members] for r in
               rel.cluster_rosters(rows.withColumn("label", F.lit(1)), "label", ["team", "season"]).collect()}
    assert rosters == {1: [("A", 2014), ("A", 2015), ("B", 2014)]}


def test_ranked_and_dense_codes(spark):
    df = spark.createDataFrame([("n", 1, 0.5, "b"), ("n", 2, 0.9, "a"), ("n", 3, 0.9, "b"), ("m", 4, 0.1, "z")],
                               "net string, id int, r double, name string")
    top = rel.ranked(df, ["net"], [F.col("r").desc(), F.col("id").asc()], 2).collect()
    assert sorted((t.net, t.position, t.id) for t in top) == [("m", 1, 4), ("n", 1, 2), ("n", 2, 3)]
    codes = {(r.net, r.name): r.code for r in rel.dense_codes(df, ["net"], "name", "code").collect()}
    assert codes == {("n", "a"): 0, ("n", "b"): 1, ("m", "z"): 0}


def test_first_n_per_group_and_share_weights(spark):
    rows = [("T", "2011-12", i, float(m)) for i, m in [(5, 10), (2, 30), (9, 60), (7, 0)]] + [("U", "2011-12", 1, None)]
    df = spark.createDataFrame(rows, "tm string, season string, row_id long, mp double")
    first = {(r.tm, r.row_id): r.rank for r in rel.first_n_per_group(df, ["tm", "season"], "row_id", 3).collect()}
    assert first == {("T", 2): 1, ("T", 5): 2, ("T", 7): 3, ("U", 1): 1}
    w = {r.row_id: r.weight for r in rel.share_weights(df, ["tm", "season"], "mp").collect()}
    assert w == {5: 1, 2: 3, 9: 6, 7: 0, 1: None}
