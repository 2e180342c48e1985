"""Remove lines that repeat across documents, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolegraph.llm.common import ASCII_SPACE, ascii_lower, stored


def lines_of(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_repeated_lines(
    documents: DataFrame, min_chars: int = 10, min_documents: int = 2
) -> DataFrame:
    """Keep each widely shared line only in the first document that holds it.

    A line's key is the line without outer white space and with A-Z in lower
    case. Keys of at least ``min_chars`` characters that occur in
    ``min_documents`` documents or more stay in the smallest ``doc_id`` holding
    them and lose all their lines elsewhere. Repeats within one document are no
    reason to drop a line.

    Returns the input's columns with ``text`` shortened (and ``n_chars`` brought
    up to date, if present), plus ``n_lines`` (before dropping) and
    ``n_dropped``; columns of those names in the input are replaced. Rows
    without a ``doc_id`` take no part and keep their text; a null text becomes
    empty. Rows that repeat a ``doc_id`` count as one document.

    Only line hashes (128 bits) are counted and joined; whole texts are shuffled
    once, to meet the positions of their dropped lines.
    """
    key = F.btrim(ascii_lower(F.col("line")), F.lit(ASCII_SPACE))
    lines = (
        documents.filter(F.col("doc_id").isNotNull())
        .select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(lines_of(F.col("text"))).alias("at", "line"))
        .select("doc_id", "version", "at", key.alias("key"))
        .filter(F.char_length("key") >= min_chars)
        .select("doc_id", "version", "at",
                F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), F.col("key")).alias("h2"))
    )
    shared = stored(
        lines.groupBy("h1", "h2")
        .agg(F.count_distinct("doc_id").alias("n"), F.min("doc_id").alias("first_id"))
        .filter(F.col("n") >= min_documents)
        .select("h1", "h2", "first_id"),
        "shared-lines",
    )
    dropped = (
        lines.join(shared, ["h1", "h2"])
        .filter(F.col("doc_id") != F.col("first_id"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set("at").alias("dropped"))
        .select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "dropped")
    )
    whole = documents.select(F.struct("*").alias("row"))
    joined = whole.join(
        dropped, (F.col("row.doc_id") == F.col("_id")) & (F.xxhash64("row.text") == F.col("_version")), "left"
    )
    lines_here = lines_of(F.col("row.text"))
    last = F.size(lines_here) - 1
    left = F.array_except(F.sequence(F.lit(0), last), F.col("dropped"))
    # The lines are bound to a variable, as Spark would split the text again for every line that stays.
    joined_lines = F.transform(F.array(lines_here), lambda lines: F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))
    text = F.when(F.col("dropped").isNull(), F.coalesce("row.text", F.lit(""))).otherwise(F.get(joined_lines, F.lit(0)))
    out = {c: F.col(f"row.`{c}`") for c in documents.columns}
    out |= {
        "text": F.col("kept"),
        "n_lines": F.size(lines_here).cast("long"),
        "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long"),
    }
    if "n_chars" in documents.columns:
        out["n_chars"] = F.char_length("kept").cast("long")
    return joined.withColumn("kept", text).select(*(c.alias(name) for name, c in out.items()))
