"""Archived team signatures: list text such as ``[0, 6, 4, 1]`` to integer arrays.

A line parses when its text, trimmed of outer white space, is ``[``, zero or more
non-negative decimal integers separated by commas with optional white space,
then ``]``. Lines that do not parse go to a quarantine instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolegraph.sources.csv import read_csv_table

# Columns of an archived CSV file, by position: the index column has an empty header.
ARCHIVE_COLUMNS = "idx bigint, team string, features string, season int"

WHITE = " \t\n\x0b\f\r"


def _parsed(df: DataFrame, text_col: str) -> DataFrame:
    text = F.btrim(F.col(text_col), F.lit(WHITE))
    bracketed = text.startswith("[") & text.endswith("]") & (F.length(text) >= 2)
    inner = F.btrim(F.substring(text, F.lit(2), F.length(text) - 2), F.lit(WHITE))
    # Pieces are tested one by one: a pattern over the whole list would recurse with its length.
    # Integers beyond the int range cannot be held: such lines are rejects too.
    pieces = F.transform(F.split(inner, ",", -1), lambda t: F.btrim(t, F.lit(WHITE)))
    ints = F.when(inner == "", F.array().cast("array<int>")).otherwise(
        F.transform(pieces, lambda t: F.when(t.rlike("^[0-9]+$"), t.try_cast("int")))
    )
    arr = F.when(bracketed, ints)
    fits = arr.isNotNull() & F.forall(arr, lambda t: t.isNotNull())
    return df.withColumn("_seq", arr).withColumn("_ok", F.coalesce(fits, F.lit(False)))


def parse_list_column(df: DataFrame, text_col: str = "features") -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (parsed rows with ``text_col`` as array<int>, rejected rows).

    Rejected rows keep every column unchanged.
    """
    tagged = _parsed(df, text_col)
    good = tagged.where("_ok").withColumn(text_col, F.col("_seq")).drop("_seq", "_ok")
    bad = tagged.where(~F.col("_ok")).drop("_seq", "_ok")
    return good, bad


def load_signatures(signature_files: DataFrame) -> DataFrame:
    """Parsed signature lines: (source_file, idx, team, season, features array<int>)."""
    good, _ = parse_list_column(signature_files, "features")
    return good.select("source_file", "idx", "team", "season", "features")


def signature_rejects(signature_files: DataFrame) -> DataFrame:
    """Signature lines whose list text does not parse, columns unchanged."""
    _, bad = parse_list_column(signature_files, "features")
    return bad.select("source_file", "idx", "team", "season", "features")


def read_signature_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every archived CSV file below ``path``, with the list text as it stands.

    Each file has a header and the columns index, team, features and season;
    ``source_file`` is the file's name. A file holds one season and is read by
    one task, because quoted list text may break over lines.
    """
    lines = read_csv_table(spark, path, ARCHIVE_COLUMNS, line_breaks=True)
    return lines.select("*", F.col("_metadata.file_name").alias("source_file"))
