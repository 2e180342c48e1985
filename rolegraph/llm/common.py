"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolegraph.session import scratch_path

# Space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def held_out(doc_id: Column, parts: int = 5) -> Column:
    """True for the fixed fifth of documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == 0, F.lit(False))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    What follows starts from files that every executor can read, so a lost
    executor repeats no earlier stage and two uses compute ``df`` once.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: str, key: str, name: str, buckets: int = 1024) -> DataFrame:
    """Add ``name``: a gapless number from 0 within each ``group``.

    Rows are dealt over ``buckets`` by a hash of ``key`` and numbered there;
    the counts of the buckets, at most groups x buckets rows, give each bucket
    its offset. No task holds a whole group. ``df`` is read twice, so it should
    come from files. Rows follow the order of bucket, then ``key``.
    """
    from pyspark.sql import Window

    df = df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(group, "_bucket").agg(F.count("*").alias("_n"))
        .select(group, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    own = Window.partitionBy(group, "_bucket").orderBy(key)
    return (
        df.withColumn("_nth", F.row_number().over(own) - 1)
        .join(F.broadcast(offsets), [group, "_bucket"])
        .withColumn(name, F.col("_before") + F.col("_nth"))
        .drop("_bucket", "_nth", "_before")
    )
