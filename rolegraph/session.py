"""Session helpers: checkpoint location and scratch folders for iterative jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Iterative operators cut lineage with ``DataFrame.checkpoint()`` and
    streaming jobs keep their progress there, so on a cluster the folder must
    be on storage every executor can reach, and a cluster session without one
    is a configuration error. Only a single-machine session (``local`` master),
    where every task runs in one process, gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="rolegraph-checkpoints-")
        if root:
            sc.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared "
            "folder; iterative and streaming jobs keep their state there"
        )
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and return it.

    The input is cached first so that writing the checkpoint does not compute
    it twice; the returned DataFrame reads the checkpoint files and keeps the
    output partitioning, so joins on the same keys need no new shuffle.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


class RoundTables:
    """Round-by-round state of an iterative job, written as tables.

    Each round's state is written as Parquet below this run's folder in the
    checkpoint root and read back, so the next round's plan starts from a
    scan: the plan never grows with the number of rounds (a state used twice
    per round would otherwise double it each round), and a lost executor only
    recomputes the current round. Two folders alternate: round ``i`` reads the
    folder round ``i - 1`` wrote and overwrites the other one, which belongs to
    this run.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = scratch_path(spark, label)
        self.rounds = 0

    def keep(self, df: DataFrame, *metrics: Column) -> tuple[DataFrame, dict]:
        """Write ``df`` as this round's state and read it back.

        ``metrics`` (aggregate expressions) are observed during the same write
        job, so a loop can test for convergence without another pass.
        """
        path = f"{self.root}/round-{self.rounds % 2}"
        self.rounds += 1
        observed: dict = {}
        if metrics:
            obs = Observation(f"round-{uuid.uuid4().hex}")
            df.observe(obs, *metrics).write.mode("overwrite").parquet(path)
            observed = obs.get
        else:
            df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), observed
