"""Periodic runs, near-duplicate vectors and resampling, each against a brute-force version."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rolegraph.llm.embedding_dedup import TileLimits, linked_pairs, near_duplicate_vectors
from rolegraph.llm.periodic_runs import collapse_runs, find_runs
from rolegraph.llm.queries import repeated_passages
from rolegraph.llm.resampling import resample, text_parts


def runs_by_brute_force(words):
    """Compares all words q apart, for every q."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted((s, n, q) for (s, n), q in found.items())


def periodic_texts():
    """Made-up texts of few words, many of them periodic, with every odd case."""
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "a\x0ba  a\ta\na\ra", "A a A a A a A a", "é é é é é é é", "x x " * 9]
    for size in (40, 200, 700):
        for _ in range(12):
            words = []
            while len(words) < size:
                part = [rng.choice("abcdefgh"[: rng.choice([1, 2, 8])]) for _ in range(rng.randrange(1, size // 5))]
                words += part * rng.choice([1, 1, 3, 4, 7])
            texts.append(" ".join(words))
    return texts + ["b " * 5_000 + " ".join(map(str, range(900))) * 5]


def test_periodic_runs_match_brute_force(spark):
    texts = periodic_texts()
    rows = [(k, t, "x", "y") for k, t in enumerate(texts)] + [(3, texts[5], "x", "y"), (None, texts[5], "x", "y"), (3, texts[5], "x", "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string, h1 string").repartition(5)
    found = find_runs(documents)
    assert set(found.columns) == set(documents.columns)
    got = found.withColumn("left", collapse_runs(F.col("text"), F.col("runs"))).collect()
    assert len(got) == len(rows)
    for row in got:
        words = (row.text or "").encode().split()
        runs = runs_by_brute_force(words)
        assert [(r.start, r.length, r.period) for r in row.runs] == runs
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert row.left == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
    assert find_runs(documents.limit(0)).count() == 0


def test_digests_of_periodic_runs(spark):
    documents = spark.createDataFrame([(1, "a b " * 4 + "c c c c c c c c"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in repeated_passages(documents).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(got[1]) == (1, 2, 0, 8, 2, 4000, sha("0,8,2\n8,8,1\n"), sha("a b c"))
    assert tuple(got[2]) == (2, 0, None, None, None, None, sha(""), sha(""))


def components(ids, links):
    """The smallest id that each id reaches over the links."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


@pytest.mark.parametrize("tile_rows", [7, 4096])
def test_near_duplicate_vectors_match_all_pairs(spark, tile_rows):
    rng = np.random.default_rng(4)
    seeds = rng.normal(size=(12, 24))
    vectors = [seeds[k % 12] * (1 + k % 3) + rng.normal(size=24) * 0.11 * (k % 4) for k in range(150)]
    rows = [(k, v.astype(np.float32).tolist(), k % 3 or None if k % 10 else 5) for k, v in enumerate(vectors)]
    rows += [(200 + k, rows[1][1], 1) for k in range(30)] + [(300, None, 1), (301, [0.0] * 24, 1), (302, [float("nan")] * 24, 1)]
    rows += [(303, [None] + [1.0] * 23, 1), (304, [1.0, 2.0], 1), (305, [1e38] * 24, 1), (306, [1e-38] * 24, 1), (None, rows[1][1], 1)]
    found = near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4), tile_rows=tile_rows)
    got = sorted(map(tuple, found.filter("vec_id is not null").collect()))
    whole = {i: np.array(v, np.float32).astype(float) for i, v, label in rows
             if i is not None and label is not None and v and len(v) == 24 and None not in v and np.isfinite(v).all() and any(v)}
    labels = {i: label for i, _, label in rows}
    unit = {i: v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max()) for i, v in whole.items()}
    links = [(a, b) for a in unit for b in unit if a != b and labels[a] == labels[b] and unit[a] @ unit[b] >= 0.98]
    count, low = Counter(a for a, _ in links), components([i for i, _, _ in rows if i is not None], links)
    assert len(links) > 900
    assert got == sorted((i, count[i], low[i], i == low[i]) for i, _, _ in rows if i is not None)
    assert found.filter("vec_id is null").collect()[0][1:] == (0, None, True)


def test_vectors_without_any_usable_row(spark):
    rows = spark.createDataFrame([(1, None, 2), (2, [0.0], 2)], "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, near_duplicate_vectors(rows).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert near_duplicate_vectors(rows.limit(0)).count() == 0


def test_products_stop_early_but_lose_no_pair():
    rng = np.random.default_rng(2)
    a = rng.normal(size=(60, 48))
    b = np.concatenate([a[:20] + rng.normal(size=(20, 48)) * 0.05, rng.normal(size=(40, 48))])
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    axes = np.linalg.qr(rng.normal(size=(48, 48)))[0]
    for threshold in (0.3, 0.98, 0.999):
        got = {(int(i), int(j)) for i_, j_ in linked_pairs(a, b, np.ones((60, 60), bool), axes, threshold) for i, j in zip(i_, j_)}
        assert got == set(zip(*map(np.ndarray.tolist, np.nonzero(a @ b.T >= threshold))))


def test_tiles_near_a_place_of_a_group():
    edge = lambda group, place: {"group": group, "place": place}
    limits = TileLimits([{"low": edge(1, 0.0), "high": edge(1, 0.5)}, {"low": edge(1, 0.6), "high": edge(4, 0.1)},
                         {"low": edge(4, 0.2), "high": edge(4, 0.9)}])
    first, last = limits.near(np.array([1, 1, 4, 3, 4]), np.array([0.1, 0.5, 0.15, 0.5, 0.8]), 0.2)
    assert first.tolist() == [0, 0, 1, 1, 2] and last.tolist() == [0, 1, 2, 1, 2]


def draws_by_brute_force(documents, target, percent, min_words):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    own, wanted = Counter(), Counter()
    for _, text in documents:
        own.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    total, aim = sum(own.values()) + 10_000, sum(wanted.values()) + 10_000
    out = []
    for doc_id, text in documents:
        n, found = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * total / ((own[b] + 1) * aim))) for b in found]
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        out.append([doc_id, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    drawn = sorted((r for r in out if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(drawn[: len(drawn) * percent // 100]):
        row[5] = rank + 1
    return sorted(map(tuple, out))


def test_resampling_matches_brute_force(spark):
    rng = random.Random(9)
    words = ["alpha", "Beta", "gäm", "δ", "x9", "one,two", "İz", "e-f", "q\x00r"]
    documents = [(k, " ".join(rng.choice(words[k % 4 :]) for _ in range(rng.randrange(60)))) for k in range(120)]
    documents += [(500, None), (501, ""), (502, " .,;"), (503, "long " * 120_000)]
    target = ["alpha Beta alpha", None, "", "Alpha beta, x9"]
    got = resample(spark.createDataFrame(documents, "doc_id long, text string").withColumn("rank", F.lit("clash")).repartition(6),
                   spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, got.collect())) == draws_by_brute_force(documents, target, 25, 20)


def test_resampling_of_rows_without_id_and_of_nothing(spark):
    rows = spark.createDataFrame([(None, "a " * 30), (1, "a " * 30), (1, "a " * 30)], "doc_id long, text string")
    got = sorted(resample(rows, rows.limit(0), percent=100).select("doc_id", "score", "rank").collect(), key=lambda r: r.rank or 0)
    assert got[0] == (None, None, None) and [r.rank for r in got[1:]] == [1, 2] and got[1].score == got[2].score
    assert resample(rows.limit(0), rows).count() == 0


def test_long_texts_are_split_between_words():
    text = "ab cd\n" * 100_000 + "x" * 300_000 + " end"
    parts = list(text_parts(text))
    assert "".join(parts) == text and len(parts) > 2 and all(p[-1] in " \n" for p in parts[:-1])
