"""Corpus operators on small made-up rows, each against a plain restatement."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rolegraph.llm.components import connected_components
from rolegraph.llm.decontamination import find_contamination
from rolegraph.llm.html_text import Page, extract_articles
from rolegraph.llm.language import FIT_ROWS, fit_language, sample_texts
from rolegraph.llm.line_dedup import drop_repeated_lines
from rolegraph.llm.neighbours import CentreGraph, balanced_centres, nearest
from rolegraph.llm.packing import END_ID, ids_crc32, pack, write_buckets
from rolegraph.llm.quality import fit_quality
from rolegraph.llm.sharding import longest_first, shard_documents
from rolegraph.llm.simhash import fingerprint, linked_fingerprints, near_duplicates
from rolegraph.llm.urls import judge_urls

# Made-up texts, with every odd case: null, empty, repeated rows, ties, a long text, other scripts.
LINE = "This line stands in several documents"
TEXTS = [
    (1, f"{LINE}\nonly here\nshort"), (2, f"\t{LINE.upper()} \nshort"), (3, None), (4, ""), (5, f"{LINE}\n{LINE}"),
    (6, "one two three four five six seven eight nine ten eleven twelve"), (6, "a second row with an id seen before"),
    (7, "x One, two three four five six seven eight nine ten y"), (8, "ein Käse und École\n\n"), (None, LINE), (9, "w " * 70_000),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns carry the names that operators use for their own results."""
    rows = [(i, t, "a", "b", "c", 1) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, spans string, component_id string, n_dropped int")


def test_repeated_lines_stay_in_the_first_document(docs):
    found = drop_repeated_lines(docs)
    assert set(found.columns) == {*docs.columns, "n_lines"}
    got = {(r.doc_id, r.text): (r.n_lines, r.n_dropped) for r in found.collect()}
    assert len(got) == len(TEXTS)
    assert got[1, f"{LINE}\nonly here\nshort"] == (3, 0)
    assert got[2, "short"] == (2, 1)
    assert got[5, ""] == (2, 2)
    assert got[3, ""] == got[4, ""] == (1, 0)
    assert got[8, "ein Käse und École\n\n"] == (3, 0)
    assert got[None, LINE] == (1, 0)


def test_near_duplicates_match_all_pairs(docs):
    got = [(r.doc_id, r.fingerprint, r.component_id) for r in near_duplicates(docs, run_rows=2).collect()]
    assert sorted(f for _, f, _ in got) == sorted(fingerprint((t or "").encode(), 3) for _, t in TEXTS)
    bits = np.array([f for _, f, _ in got], np.int64).view(np.uint64)
    label = np.array([float("inf") if i is None else i for i, _, _ in got])
    while True:
        new = np.array([label[np.bitwise_count(bits ^ b) <= 2].min() for b in bits])
        if (new == label).all():
            break
        label = new
    assert [c for _, _, c in got] == [None if x == float("inf") else x for x in label.tolist()]


def test_links_of_many_fingerprints_match_all_pairs(spark):
    """Made-up patterns: chains of patterns two bits apart, many of them across runs."""
    rng = np.random.default_rng(8)
    bits = [rng.integers(0, 2**64, 300, np.uint64)]
    for _ in range(6):
        flips = (np.uint64(1) << rng.integers(0, 64, (2, 300), np.uint64)) * rng.integers(0, 2, (2, 300), np.uint64)
        bits.append(bits[-1] ^ flips[0] ^ flips[1] ^ (np.uint64(1) << rng.integers(0, 64, 300, np.uint64)) * (rng.random(300) < 0.2).astype(np.uint64))
    bits = np.unique(np.concatenate(bits))
    rng.shuffle(bits)
    prints = spark.createDataFrame(pa.table({"node": np.arange(len(bits)), "print": bits.view(np.int64)}))
    want = np.arange(len(bits))
    near = np.bitwise_count(bits[:, None] ^ bits) <= 2
    while (new := np.where(near, want, len(bits)).min(axis=1)).tolist() != want.tolist():
        want = new
    for run_rows in (7, 100, 4096):
        found = connected_components(linked_fingerprints(prints, 2, run_rows)).collect()
        got = np.arange(len(bits))
        got[[r.node for r in found]] = [r.component for r in found]
        assert got.tolist() == want.tolist()


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(1, k) for k in range(2, 50)] + [(70, 70), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 100 for k in range(100, 161)} | {k: 1 for k in range(1, 50)}


def test_passages_of_the_benchmark(spark, docs):
    text = "ONE two three four five six seven eight nine ten eleven"
    items = [(10, text), (9, "Käse"), (8, None), (7, " .,"), (None, "short"), (11, text)]
    got = {(r.doc_id, r.n_words): r for r in find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got[6, 12].n_hit == 11 and got[6, 12]["items"] == ["10", "11"]
    assert got[7, 12].n_hit == 10 and [(s.start, s.end) for s in got[7, 12].spans] == [(1, 11)] * 2
    assert got[8, 4].n_hit == 1 and got[8, 4]["items"] == ["9"]
    assert got[3, 0].n_hit == 0 and got[9, 70_000].n_hit == 0
    assert len(got) == len(TEXTS)


def test_packing_round_trip(docs, tmp_path):
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(path)
    packed = pack(docs.filter("doc_id != 6"), path, longest=64)
    rows = packed.withColumn("crc", ids_crc32(F.col("ids"))).orderBy("doc_id", "start").collect()
    for doc_id, text in TEXTS:
        if doc_id in (None, 6):
            continue
        own = [r for r in rows if r.doc_id == doc_id]
        assert sum((r.ids for r in own), []) == whole.encode(text or "", add_special_tokens=False).ids + [END_ID]
        assert all(r.length == len(r.ids) and r.length & (r.length - 1) == 0 and r.length <= 64 for r in own)
        assert all(r.crc == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    assert len({r.sequence_id for r in rows}) == len(rows)
    write_buckets(packed, str(tmp_path / "packed"))
    assert (tmp_path / "packed" / "length=64").is_dir()


def test_shards_keep_equal_texts_together(spark):
    texts = [(k, f"text {k % 40} " * (k % 7 + 1)) for k in range(400)] + [(400 + k, "same") for k in range(200)] + [(600, None)]
    rows = shard_documents(spark.createDataFrame(texts, "doc_id long, text string"), shards=4).toPandas()
    assert sorted(rows.doc_id) == list(range(601))
    assert rows["size"].tolist() == [len((dict(texts)[i] or "").encode()) + 1 for i in rows.doc_id]
    assert rows.groupby(rows.doc_id.map(dict(texts)), dropna=False).shard.nunique().max() == 1
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in rows.groupby("shard").slot)
    loads = rows.groupby("shard")["size"].sum()
    assert loads.max() - loads.min() < 0.1 * loads.mean()
    assert longest_first({"a": 5, "b": 4, "c": 3, "d": 3}, 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_quality_and_language_on_unseen_texts(spark):
    rng = np.random.default_rng(1)
    make = lambda parts, n: " ".join("".join(rng.choice(parts, 3)) for _ in range(n))
    rows = []
    for k in range(240):
        good, lang = k % 3 > 0, ("xx", "yy")[k % 2]
        text = make(["ba", "do", "ki", "su", "re"] if lang == "xx" else ["öl", "ün", "ät", "ßo", "ik"], 30)
        rows.append((k, text if good else " ".join(w + "$$" for w in text.split()), lang, int(good)))
    rows += [(1000, None, None, 1), (1001, "", "xx", None), (1002, "123 !!", None, 0), (1003, "12", None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    seen, new = docs.filter("doc_id < 180 or doc_id >= 1000"), docs.filter("doc_id >= 180")
    quality = fit_quality(seen.drop("quality"), seen.select("doc_id", "quality"))
    language = fit_language(seen)
    got = new.select("*", quality.score(F.col("text")).alias("score"), language.predict(F.col("text")).alias("found")).collect()
    assert all(0 <= r.score <= 1 for r in got)
    assert all((r.score >= 0.5) == bool(r.quality) and r.found.language == r.lang for r in got if r.doc_id < 1000)
    assert [r.found.language for r in got if r.doc_id >= 1000] == ["und"] * 4


def test_language_sample_is_bounded_and_has_no_copies(spark):
    rows = spark.range(20_000).select(F.lit("xx").alias("lang"), F.when(F.col("id") < 9000, "copy").otherwise(F.concat(F.lit("text "), "id")).alias("text"))
    rows = rows.union(spark.createDataFrame([("yy", "one"), ("yy", "one"), ("yy", "two")], rows.schema))
    got = sample_texts(rows).toPandas()
    assert got.lang.value_counts().to_dict() == {"xx": FIT_ROWS, "yy": 2} and got.text.is_unique


def test_neighbours_equal_a_full_search_on_few_vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(900, 8)).round(3)
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + [(1000 + k, points[0].tolist()) for k in range(60)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [1.0] * 7 + [None]), (2004, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    asked = table.filter("vec_id % 100 = 0")
    got = {}
    for r in nearest(table, asked, count=5, ratio=2.0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for q in [k for k, _ in rows if k % 100 == 0]:
        score = {k: float((np.array(p) * dict(rows)[q]).sum()) for k, p in rows if k != q}
        assert got.pop(q) == sorted(score, key=lambda k: (-score[k], k))[:5]
    assert not got


@pytest.mark.parametrize("width, spread", [(12, 0.2), (32, 0.2), (64, 1.5)])
def test_walk_over_centres_finds_the_near_ones(width, spread):
    rng = np.random.default_rng(6)
    points = np.repeat(rng.normal(size=(40, width)) * 5, 500, axis=0) + rng.normal(size=(20_000, width)) * spread
    graph, asked = CentreGraph(balanced_centres(points, 800)), points[::40]
    far = np.linalg.norm(asked[:, None] - graph.centres, axis=2)
    limit = np.maximum(np.sort(far, axis=1)[:, 11], 1.15 * far.min(axis=1))
    got = graph.near(asked, ratio=1.15, least=12)
    shares = [np.isin(np.flatnonzero(f <= most), c).mean() for f, most, (c, _) in zip(far, limit, got)]
    assert np.mean(shares) > 0.97 and min(shares) > 0.5
    assert all(np.allclose(f[c], found, atol=1e-2) and (np.diff(found) >= 0).all() for f, (c, found) in zip(far, got))


@pytest.mark.parametrize("width", [12, 32, 64])
def test_neighbours_in_many_separate_clusters(spark, width):
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(16, width))
    middles *= 10 / np.linalg.norm(middles, axis=1, keepdims=True)
    points = np.repeat(middles, 4000, axis=0) + rng.normal(size=(64_000, width)) * 0.2
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    ids = pa.array(np.arange(len(points)))
    table = spark.createDataFrame(pa.table({"vec_id": ids, "embedding": pa.array(list(points))}))
    found = nearest(table, table.filter("vec_id % 400 = 7")).toPandas().groupby("query_id").vec_id.agg(set)
    assert len(found) == 160
    hits = []
    for q, got in found.items():
        scores = points @ points[q]
        scores[q] = -1
        hits.append(len(got & set(np.argsort(-scores)[:20].tolist())) / 20)
    assert min(np.array(hits).reshape(16, -1).mean(axis=1)) > 0.9


PAGE = """<html><head><title>no</title></head><body><nav><a href=/>menu</a></nav>
<div class="post-{n}"><h1>Head &amp; line</h1><p>First   <b>para</b>graph
here.<p>Second one.<ul><li>a point<li>another</ul><div class="comments"><p>a reader</p></div></div>
<aside>more</aside><form>sign up</form><script>var p = "<p>code</p>";</script><footer>&copy; us</footer></body></html>"""


def test_articles(spark):
    rows = [(k, "http://a.example/x", PAGE.format(n=k)) for k in range(3)] + [(8, None, None), (9, "http://b.example", "")]
    got = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    article = "Head & line\nFirst paragraph here.\nSecond one.\na point\nanother"
    assert got == {0: article, 1: article, 2: article, 8: "", 9: ""}


@pytest.mark.parametrize("start, end", [
    ('<div class="content no-sidebar">', "</div>"), ('<article class="post has-comments">', "</article>"),
    ('<div class="sidebar-right">', "</div>"), ('<form id="page-form"><div>', "</div></form>"), ('<main class="widget">', "</main>"),
])
def test_names_of_wrappers_do_not_hide_the_article(start, end):
    inside = "<h1>Head</h1><p>A first paragraph.</p><div class='left-sidebar'>more</div><div id='cookie-banner'>we bake</div>"
    comments = "<section class='comments-area'><article class='comment-body'>" + "a reader writes " * 20 + "</article></section>"
    page = Page(f"<body><div class=ad>buy</div>{start}{inside}{comments}{end}</body>")
    assert page.text("?") == "Head\nA first paragraph."


def test_articles_with_heading_and_lead_outside_the_text(spark):
    text = "".join(f"<p>Paragraph {k} of a long text.</p>" for k in range(80))
    menu = "<div class=links><a href=/a>one link</a><p><a href=/b>another</a></div>"
    bodies = {
        1: f'<div class="page"><h1><a href=/1>Head</a></h1><p>Lead</p><div class="text">{text}</div></div>',
        2: f'<div class="post"><h1>Head</h1><p>Lead</p><div class="content">{text}</div></div>',
        3: f'<h1>Head</h1><p>Lead</p><div class="story">{text}</div>',
    }
    rows = [(k, f"http://{k}.example/", f"<body>{menu if k < 3 else ''}{b}{'<div>All rights reserved</div>' if k < 3 else ''}") for k, b in bodies.items()]
    got = {r.page_id: r.text.split("\n") for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == dict.fromkeys(bodies, ["Head", "Lead", *(f"Paragraph {k} of a long text." for k in range(80))])


def test_url_rules_and_templates(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("bad.com/ads/", "block")]
    rows = ["http://a.Example.NET/en/1?x=/", "ftp://example.net/de", "http://example.net", "x", None, "https://notnet/"]
    rows += [f"http://bad.com/ads/{k}" for k in range(60)] + ["http://bad.com/adverts"] + [f"http://bad.com/news/{k}" for k in range(60)]
    got = {r.url: r for r in judge_urls(spark.createDataFrame([(u,) for u in rows], "url string"), rules).collect()}
    assert len(got) == len(rows)
    first = got[rows[0]]
    assert (first.host, first.path, first.rule, first.verdict) == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[rows[1]].rule == "net/" and got[rows[2]].rule is None and got["https://notnet/"].rule is None
    assert (got["x"].host, got["x"].path, got[None].host, got[None].path) == ("", "", "", "")
    assert got["http://bad.com/ads/3"].verdict == "block" and got["http://bad.com/news/3"].verdict == "allow"


def test_urls_of_a_host_with_many_first_segments(spark):
    clean = [f"http://x.example.com/topic{c}{d}/{k}" for c in "abcdefgh" for d in "abcdefgh" for k in range(2)]
    clean += [f"http://x.example.com/en/{k}" for k in range(20)]
    rows = [f"http://x.example.com/de/{k}" for k in range(2000)] + clean
    got = judge_urls(spark.createDataFrame([(u,) for u in rows], "url string"), [("example.com/de/", "block")]).collect()
    assert {r.url for r in got if r.verdict == "allow"} == set(clean)
    assert {r.template for r in got if r.url.startswith("http://x.example.com/en/")} == {"x.example.com/en"}


def test_urls_that_differ_in_deep_segments(spark):
    bad = [f"http://a.example/x/y/z/ads/{k}" for k in range(300)]
    clean = [f"http://a.example/x/y/z/news/{k}" for k in range(30)] + ["http://a.example/x/y/z"]
    got = judge_urls(spark.createDataFrame([(u,) for u in bad + clean], "url string"), [("a.example/x/y/z/ads/", "block")]).collect()
    assert {r.url for r in got if r.verdict == "allow"} == set(clean) and len(got) == len(bad + clean)


def test_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for found in (
        drop_repeated_lines(none), near_duplicates(none), find_contamination(none, items), shard_documents(none),
        nearest(vectors, vectors), extract_articles(pages), judge_urls(pages, [("net/", "block")]),
    ):
        assert found.collect() == []
    assert find_contamination(docs, items).filter("n_hit > 0").count() == 0
    text = F.col("text")
    scored = docs.select(fit_quality(docs, labels).score(text).alias("q"), fit_language(none.withColumn("lang", text)).predict(text).alias("l"))
    assert all(r.q == 0.5 and r.l.language == "und" for r in scored.collect())


def test_token_ids_are_those_of_the_whole_tokenizer():
    """Made-up words of many scripts, with capitals, marks and punctuation in odd places."""
    import random

    from tokenizers import Tokenizer

    from rolegraph.llm.packing import KnownWords, encode

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(1)
    signs = "abzABZ İIıßẞÉé\u0301\u0307ǅﬁΣσςΟЖж漢字ทม한글ⅣⅣ²½٣9_.,!'’-\u200d😀\t\n\u00a0\u2028"
    texts = ["İ.", "İSTANBULİ, x", "ΟΔΟΣ.", "ab. İ", ""] + ["".join(rng.choices(signs, k=rng.randrange(1, 25))) for _ in range(6000)]
    got = encode(texts, KnownWords(tokenizer))
    wrong = [t for t, ids in zip(texts, got) if ids.tolist() != tokenizer.encode(t, add_special_tokens=False).ids]
    assert wrong == []


def test_a_text_of_very_many_lines_takes_seconds(spark):
    import time

    lines = "\n".join(f"line number {k}" for k in range(200_000))
    rows = spark.createDataFrame([(1, "line number 77777"), (2, lines)], "doc_id long, text string")
    begun = time.monotonic()
    got = {r.doc_id: r for r in drop_repeated_lines(rows).collect()}
    assert time.monotonic() - begun < 60
    assert got[2].n_dropped == 1 and got[2].text == lines.replace("line number 77777\n", "")


def test_adverts_notices_and_headings_by_their_names():
    """Made-up pages: parts named after who serves them, and a heading in the article's own header."""
    page = ('<body><header>Site</header><div class="page"><h1>Title</h1><p>All of the text.</p><div class="google-ads">Buy</div>'
            '<div class="ad-slot-1">Buy</div><div id="gdpr">We use</div></div></body>')
    assert Page(page).text("?") == "Title\nAll of the text."
    assert Page('<article class="no-ads"><header><h1>Head</h1></header><p>Body of it</p></article>').text("?") == "Head\nBody of it"


def test_pages_that_are_nested_very_deeply_take_seconds():
    import time

    begun = time.monotonic()
    for html in ("<div>x" * 100_000, '<div class="ads">x' * 50_000, "<div>" * 50_000 + "</section>" * 50_000 + "end", "<b>x" * 50_000 + "<p>y" * 500):
        page = Page(html)
        assert len(page.scores()) and len(page.text("?"))
    assert time.monotonic() - begun < 120
