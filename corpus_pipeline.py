"""From raw documents to training sequences, in five stages.

Each stage is a function of (spark, docs, sf_dir) that returns a DataFrame;
:func:`run` writes what it returns as Parquet below the checkpoint folder and
hands the files to the next stage. All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolegraph.llm.common import stored
from rolegraph.llm.decontamination import find_contamination
from rolegraph.llm.line_dedup import drop_repeated_lines
from rolegraph.llm.packing import pack
from rolegraph.llm.quality import fit_quality
from rolegraph.llm.queries import GOOD_QUALITY, default_tokenizer, read
from rolegraph.llm.simhash import near_duplicates


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects.

    Null and empty texts are scored like any other. Without labels nothing is dropped.
    """
    model = fit_quality(docs, read(spark, sf_dir, "labels"))
    return docs.filter(model.score(F.col("text")) >= GOOD_QUALITY)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines that several documents share only in the first of them.

    Every row stays, with its other columns unchanged; null texts become empty.
    """
    kept = drop_repeated_lines(docs.select("doc_id", "text", F.struct("*").alias("whole")))
    return kept.select(*(F.col("text") if c == "text" else F.col(f"whole.`{c}`") for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates.

    All null and empty texts are one group. Rows without a ``doc_id`` stay, and
    so do repeated rows of a document that stays.
    """
    groups = near_duplicates(docs, shingle_words=3, distance=2)
    copies = groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item.

    Null and empty texts hold none and stay.
    """
    found = find_contamination(docs.select("text", F.struct("*").alias("whole")), read(spark, sf_dir, "benchmark"))
    return found.filter(F.col("n_hit") == 0).select("whole.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and cut it into sequences of up to 2,048 tokens.

    Null and empty texts are one token long, the one that ends each document.
    """
    return pack(docs, default_tokenizer(), longest=2048)


STAGES = [
    ("quality", keep_good_quality),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed sequences."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
