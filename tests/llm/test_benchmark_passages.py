"""Benchmark passages in made-up texts of few words, against a search of every place."""

import random
import re

import pytest

from rolegraph.llm import decontamination
from rolegraph.llm.decontamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search(text, items, size):
    found, hit, held = words(text), set(), set()
    for item, item_text in items:
        own = words(item_text)
        length = min(size, len(own))
        cuts = {tuple(own[i : i + length]) for i in range(len(own) - length + 1)} - {()}
        for at in range(len(found)):
            if item is not None and tuple(found[at : at + length]) in cuts:
                hit |= set(range(at, at + length))
                held.add(str(item))
    return len(found), len(hit), sorted(held)


@pytest.mark.parametrize("power", [27, 15])
def test_passages_match_a_search_of_every_place(spark, monkeypatch, power):
    """A filter that is too small lets more places through and changes nothing."""
    monkeypatch.setattr(decontamination, "FILTER_POWER", power)
    monkeypatch.setattr(decontamination, "PART_WORDS", 200 if power == 15 else 1 << 19)
    rnd = random.Random(power)
    vocabulary = ["a", "B", "Käse", "7", "É", "dd", "İ", "x_y"]

    def text(low, high):
        return "".join(rnd.choice(vocabulary) + rnd.choice([" ", ", ", "\n", "-"]) for _ in range(rnd.randint(low, high)))

    items = [(k, text(0, 9)) for k in range(12)] + [(12, None), (None, text(5, 5)), (13, "a"), (13, text(6, 6))]
    docs = [(k, text(0, 60)) for k in range(150)] + [(150, None), (151, "")]
    docs += [(k + 200, f"{text(2, 5)} {items[k][1]} {text(2, 5)}") for k in range(12)] + docs[:9]
    size = 5
    found = find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), size).collect()
    want = [(doc, *search(t, items, size)) for doc, t in docs]
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found) == sorted(want)
    for r in found:
        assert len(set().union(*(range(s.start, s.end) for s in r.spans))) == r.n_hit
