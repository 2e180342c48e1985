from pyspark.sql import functions as F
from rolegraph.operators import relational as rel

# Made-up players and lineups for the test.
ROLES = [("Ash,Al", "T", 2011, 1), ("Ashby,Bo", "T", 2011, 7), ("Birch,Cy", "T", 2012, 2), ("Cedar,Di", "T", 2013, 3)]
LINEUP_ROWS = [
    (1, "A. Ash | C. Birch", "T", "2011-12", 50.0),
    (2, "B. Ashby | D. Cedar", "T", "2011-12", 30.0),
    (3, "C. Birch | E. Elm", "T", "2011-12", 21.0),
    (4, "A. Ash | B. Ashby", "T", "2011-12", 900.0),
    (4, "A. Ash | B. Ashby", "T", "2011-12", 900.0),
    (9, "X. Oak", "U", "2012-13", None),
]


def test_qualify_and_scale(spark):
    rows = [(2010, 51, 816.0), (2016, 60, 1200.0), (2012, 50, 1000.0), (2012, 60, 900.0), (2009, 60, 1200.0),
            (2012, 0, 0.0), (2012, 60, None)]
    df = spark.createDataFrame(rows, "yr int, g int, mp double")
    kept = sorted((r.yr, r.g) for r in rel.qualify_rows(df).collect())
    assert kept == [(2010, 51), (2016, 60)]
    pts = spark.createDataFrame([(60, None), (60, 600.0), (80, 1600.0)], "g int, pts double")
    filled = rel.fill_missing(pts, ["pts"])
    rates = rel.per_unit_rates(filled, ["pts"], "g")
    scaled = rel.min_max_scale(rates.withColumn("c", F.lit(3.0)), ["r_pts", "c"])
    got = sorted((r.r_pts, r.c) for r in scaled.collect())
    assert got == [(0.0, 0.0), (0.5, 0.0), (1.0, 0.0)]
