"""Positions in a total order, without bringing all rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolegraph.session import scratch_path


def with_positions(df: DataFrame, order_by: Sequence[str | Column], name: str = "position") -> DataFrame:
    """Add ``name``: each row's place, from 0, in the order of ``order_by`` over all rows.

    Rows are dealt over range partitions of the order, numbered in each, and
    moved on by the number of rows in earlier partitions, of which there is one
    count per partition. The ranges are written as a table in the checkpoint
    folder first, so that a lost executor cannot move them. Rows that tie in
    every column of the order get different positions; end the order with a key
    to fix them, and to let Spark cut ranges inside a value that very many rows
    share.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "positions")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartitionByRange(parts, *order_by).withColumn("_range", F.spark_partition_id())
    dealt.write.parquet(path)
    dealt = spark.read.schema(dealt.schema).parquet(path)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("_range").agg(F.count("*").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order_by)) - 1
    return (
        dealt.withColumn("_nth", place).join(F.broadcast(offsets), "_range")
        .withColumn(name, F.col("_before") + F.col("_nth")).drop("_range", "_nth", "_before")
    )
