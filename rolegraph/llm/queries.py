"""Each corpus operator over a whole table of a data folder.

Texts, vectors and lists are reduced to digests here, so that results stay
small; the operators themselves return them whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolegraph.llm.common import held_out
from rolegraph.llm.decontamination import find_contamination
from rolegraph.llm.embedding_dedup import near_duplicate_vectors
from rolegraph.llm.html_text import extract_articles
from rolegraph.llm.language import fit_language
from rolegraph.llm.line_dedup import drop_repeated_lines
from rolegraph.llm.neighbours import nearest
from rolegraph.llm.packing import ids_crc32, pack
from rolegraph.llm.periodic_runs import collapse_runs, find_runs
from rolegraph.llm.quality import fit_quality
from rolegraph.llm.resampling import resample
from rolegraph.llm.sharding import shard_documents
from rolegraph.llm.simhash import near_duplicates
from rolegraph.llm.urls import judge_urls


#: Documents that score less are of poor quality.
GOOD_QUALITY = 0.3
#: Hosts and paths that are judged by hand.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines were dropped as repeats, and a digest of the rest."""
    kept = drop_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the group of near-duplicates it is in."""
    found = near_duplicates(read(spark, data_dir, "documents"), shingle_words=3, distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items, and of which items."""
    found = find_contamination(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the probability that it is of good quality, learned from four fifths of the labels."""
    documents, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = fit_quality(documents, labels.filter(~held_out(F.col("doc_id"))))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every piece of every tokenised document with its place in a training sequence.

    ``tokenizer_path`` defaults to the word BPE file in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer_path or default_tokenizer()
    packed = pack(read(spark, data_dir, "documents"), path, longest=2048)
    return packed.select(
        "doc_id", "start", "length", ids_crc32(F.col("ids")).alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the most likely language of its text, learned from four fifths of the documents."""
    documents = read(spark, data_dir, "documents")
    model = fit_language(documents.filter(~held_out(F.col("doc_id"))))
    found = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"),
        F.col("found.accepted").alias("accepted"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its place in one of 16 shards of nearly equal bytes."""
    return shard_documents(read(spark, data_dir, "documents"), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0), count=20)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    found = extract_articles(read(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page again, by rules and by what its host's paths are like."""
    found = judge_urls(read(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return found.select("page_id", "host", "path", "rule", "verdict", "template")


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Per document, its longest periodic passage, and digests of all of them and of the text without their repeats."""
    found = find_runs(documents.select("doc_id", "text"))
    run = F.col("runs")
    longest = F.array_max(F.transform(run, lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform(run, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select("doc_id", F.size(run).cast("long").alias("n_runs"), longest.alias("longest"),
                        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
                        F.sha2(collapse_runs(F.col("text"), run), 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("longest.col2")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.col3")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector, how many others of its label are nearly the same, and the first of its group."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"), threshold=0.98)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words are like those of the benchmark."""
    drawn = resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), percent=25)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
