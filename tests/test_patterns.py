import itertools
import math
import random

from rolegraph.operators import patterns as pat


def brute_itemsets(baskets, support):
    n = len(baskets)
    items = sorted({x for b in baskets for x in b})
    need = math.ceil(support * n)
    out = {}
    for size in range(1, len(items) + 1):
        for combo in itertools.combinations(items, size):
            f = sum(1 for b in baskets if set(combo) <= set(b))
            if f >= need:
                out[combo] = f
    return out


def test_fixture_baskets(spark):
    baskets = [[1, 2, 5], [1, 2, 3, 5], [1, 2], [3], []]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<int>")
    model = pat.fit_patterns(df, "items", 0.3, 0.6)
    sets = {tuple(r.items): r.freq for r in pat.frequent_itemsets(model).collect()}
    assert sets == {(1,): 3, (2,): 3, (1, 2): 3, (3,): 2, (5,): 2, (1, 5): 2, (2, 5): 2, (1, 2, 5): 2}
    rules = {(tuple(r.antecedent), tuple(r.consequent)): r for r in pat.association_rules(model).collect()}
    assert len(rules) == 9
    r = rules[((1, 2), (5,))]
    assert abs(r.confidence - 2 / 3) < 1e-12 and abs(r.lift - 5 / 3) < 1e-12 and abs(r.support - 0.4) < 1e-12
    preds = {tuple(r.items): r.prediction for r in pat.predict_items(model, df).collect()}
    assert preds[(1, 2)] == [5]
    assert all(v == [] for k, v in preds.items() if k != (1, 2))


def test_random_baskets_match_enumeration(spark):
    rnd = random.Random(9)
    baskets = [sorted(rnd.sample(range(7), rnd.randint(0, 5))) for _ in range(60)]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<int>")
    model = pat.fit_patterns(df, "items", 0.2, 0.3)
    got = {tuple(r.items): r.freq for r in pat.frequent_itemsets(model).collect()}
    assert got == brute_itemsets(baskets, 0.2)
    n = len(baskets)
    for r in pat.association_rules(model).collect():
        a, c = tuple(r.antecedent), r.consequent[0]
        both = tuple(sorted(a + (c,)))
        assert abs(r.confidence - got[both] / got[a]) < 1e-12
        assert abs(r.support - got[both] / n) < 1e-12
        assert abs(r.lift - r.confidence / (got[(c,)] / n)) < 1e-12
