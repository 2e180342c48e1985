from pyspark.sql import functions as F

from rolegraph.functions.arrays import list_text, sequence_items, tile_signature, token_string
from rolegraph.operators.distances import text_distance, token_distance


def test_list_text_and_items(spark):
    df = spark.createDataFrame([([0, 6, 4],), ([],), (None,)], "s array<int>")
    rows = df.select(list_text(F.col("s")).alias("t"), sequence_items(F.col("s")).alias("i")).collect()
    assert [r.t for r in rows] == ["[0, 6, 4]", "[]", None]
    assert rows[0].i == [0, 4, 6]


def test_tile_signature(spark):
    df = spark.createDataFrame([([1, 2, 7, 2],), ([],), ([5],)], "s array<int>")
    out = [r.f for r in df.select(tile_signature(F.col("s")).alias("f")).collect()]
    assert out[0] == [1, 2, 7, 2] * 10
    assert out[1] == []
    assert out[2] == [5] * 10


def test_token_string_roundtrip_wide_tokens(spark):
    # tokens above one byte, near the surrogate block and far beyond it
    seqs = [[0, 1, 255, 256, 55000, 55296, 70000], [3, 3], []]
    df = spark.createDataFrame([(s,) for s in seqs], "s array<int>")
    out = [r.t for r in df.select(token_string(F.col("s")).alias("t")).collect()]
    assert [len(t) for t in out] == [7, 2, 0]
    assert len(set(out[0])) == 7


# Distance cases: (a, b, token distance, text distance)
CASES = [
    ([1, 2], [2, 1], 2, 2),
    ([1, 2, 3], [1, 2], 1, 3),
    ([1, 2, 3, 4], [2, 3, 4, 1], 2, 4),
    ([1, 12], [11, 2], 2, 2),
    ([], [1, 2], 2, 4),
    ([300, 70000], [300, 70001], 1, 1),
    ([2_000_000, 1, 2_000_000], [1, 2_000_001], 2, 10),
    ([2_000_000, 1], [2_000_000, 1, 1], 1, 3),
    ([2_000_000, 1], [3, 1], 1, 7),
]


def test_token_and_text_distance(spark):
    df = spark.createDataFrame([(a, b) for a, b, _, _ in CASES], "a array<int>, b array<int>")
    rows = df.select(
        token_distance(F.col("a"), F.col("b")).alias("tok"), text_distance(F.col("a"), F.col("b")).alias("txt")
    ).collect()
    assert [r.tok for r in rows] == [c[2] for c in CASES]
    assert [r.txt for r in rows] == [c[3] for c in CASES]
