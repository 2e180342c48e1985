"""Each stage of the corpus pipeline on small tables of made-up texts."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

PASSAGE = "which of these seven rivers flows from the high mountains to the sea"
SHARED = "All of this line stands in two documents"


def sentence(k):
    """A made-up text of its own for each number."""
    return " ".join(f"{w}{k * 7 + i}" for i, w in enumerate("river stone cloud paper glass metal light water house field".split() * 3))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    items = spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string")
    items.write.parquet(f"{path}/benchmark.parquet")
    labels = [(k, int(k < 100)) for k in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def table(spark, rows):
    """Documents with extra columns that carry the names of the operators' own results."""
    named = [(i, t, -1, -2, "x", "y", "z") for i, t in rows]
    return spark.createDataFrame(named, "doc_id long, text string, n_lines int, n_hit int, items string, row string, whole string")


def result(stage, spark, docs, folder):
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    rows = found.collect()
    assert all(tuple(r)[2:] == (-1, -2, "x", "y", "z") for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


def test_poor_documents_go(spark, folder):
    rows = [(k, sentence(k) if k < 100 else "$$ !! " * 30 + str(k)) for k in range(200)] + [(500, sentence(500)), (501, "$$ !! " * 30)]
    got = {i for i, _ in result(pipeline.keep_good_quality, spark, table(spark, rows), folder)}
    assert got == {*range(100), 500}


def test_shared_lines_stay_once(spark, folder):
    rows = [(1, f"{SHARED}\nfirst"), (2, f"second\n{SHARED}"), (3, None), (None, "no id")]
    got = result(pipeline.drop_shared_lines, spark, table(spark, rows), folder)
    assert got == sorted([(1, f"{SHARED}\nfirst"), (2, "second"), (3, ""), (None, "no id")], key=str)


def test_one_of_each_group_stays(spark, folder):
    rows = [(k, sentence(k)) for k in range(20)] + [(100 + k, sentence(k).upper()) for k in range(10)] + [(300, None), (301, "")]
    got = {i for i, _ in result(pipeline.keep_one_of_each_group, spark, table(spark, rows), folder)}
    assert got == {*range(20), 300}


def test_documents_with_benchmark_passages_go(spark, folder):
    rows = [(1, f"He asked {PASSAGE.title()}, and why."), (2, "seven rivers flow"), (3, None), (4, "")]
    got = result(pipeline.drop_contaminated, spark, table(spark, rows), folder)
    assert got == sorted(rows[1:], key=str)


def test_empty_tables_pass_through(spark, folder):
    none = table(spark, [(1, "x")]).limit(0)
    for name, stage in pipeline.STAGES[:-1]:
        assert stage(spark, none, folder).collect() == [], name


def test_whole_pipeline_packs_what_is_left(spark, folder):
    if not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")):
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    rows = [(k, sentence(k) if k < 100 else "$$ !! " * 30 + str(k)) for k in range(200)]
    rows += [(600, sentence(3).replace(" ", "  ")), (602, sentence(4)), (601, f"{sentence(601)} {PASSAGE}")]
    table(spark, rows).select("doc_id", "text").write.parquet(f"{folder}/documents.parquet")
    packed = pipeline.run(spark, folder)
    totals = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    # The only line of 602 stands in an earlier document, so an empty text is left of it.
    assert {r.doc_id for r in totals if r.n > 1} == set(range(100)) and {r.doc_id for r in totals if r.n == 1} == {602}
    assert all(r.n == r["all"] for r in totals)
