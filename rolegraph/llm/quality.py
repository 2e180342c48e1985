"""Score document quality with a kernel ridge model on text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolegraph.llm.common import stored

#: Labelled documents to learn from; more are sampled down to about this number.
FIT_ROWS = 200_000
#: Partial sums that the driver adds up.
FIT_PARTS = 16

_KINDS = np.zeros((256, 8))
for _byte in range(256):
    _char = chr(_byte)
    _KINDS[_byte] = [
        "a" <= _char <= "z", "A" <= _char <= "Z", "0" <= _char <= "9", _char in " \t\r\x0b\x0c", _char == "\n",
        _char in ".,;:!?'\"-()", _byte < 128 and not _char.isalnum() and _char not in " \t\r\n\x0b\x0c.,;:!?'\"-()",
        _byte >= 192,  # the first byte of a character outside ASCII
    ]


def statistics(text: bytes | None) -> np.ndarray:
    """What the model sees of a text: lengths, shares of kinds of characters, and repetition."""
    text = text or b""
    kinds = np.zeros(256)
    for at in range(0, len(text), 1 << 22):  # bounds the memory for very long texts
        kinds += np.bincount(np.frombuffer(text[at : at + (1 << 22)], np.uint8), minlength=256)
    kinds = kinds @ _KINDS
    words, lines = text.lower().split(), text.split(b"\n")
    chars, n = max(1.0, kinds.sum()), max(1, len(words))
    distinct = len(set(words))
    return np.array([
        np.log1p(len(text)), np.log1p(len(words)), min(chars / n, 50.0), *(kinds / chars),
        distinct / n, np.log1p(distinct) / np.log1p(n), len(set(lines)) / len(lines),
        min(np.log1p(n / len(lines)), 8.0), kinds[5] / n, kinds[6] / n,
    ])


def statistics_of(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py()) for t in texts.cast(pa.binary())], pa.list_(pa.float64()))

    return of(text)


@dataclass
class QualityModel:
    """Ridge weights on random Fourier features, and the calibration of their sum."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Cosines whose inner products approximate a Gaussian kernel, and a constant."""
        waves = np.cos((stats - self.mean) / self.scale @ self.frequencies + self.phases)
        return np.column_stack([waves * np.sqrt(2 / len(self.phases)), np.ones(len(stats))])

    def raw_score(self, stats: Column) -> Column:
        @F.arrow_udf("double")
        def of(rows: pa.Array) -> pa.Array:
            values = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
            return pa.array(self.features(values) @ self.weights)

        return of(stats)

    def score(self, text: Column) -> Column:
        """The calibrated quality of each text, from 0 to 1; null and empty texts have one too."""

        @F.arrow_udf("double")
        def of(texts: pa.Array) -> pa.Array:
            values = np.array([statistics(t.as_py()) for t in texts.cast(pa.binary())]).reshape(len(texts), -1)
            if not len(values):
                return pa.array([], pa.float64())
            return pa.array(np.interp(self.features(values) @ self.weights, self.raw, self.calibrated))

        return of(text)


def fit_quality(
    documents: DataFrame, labels: DataFrame, features: int = 256, ridge: float = 1e-3, seed: int = 7
) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) what good documents look like.

    At most about ``FIT_ROWS`` labelled documents take part, chosen by a hash of
    their ``doc_id``; so few labels can go to every task, and texts stay where
    they are. A Gaussian kernel over their statistics is approximated by
    ``features`` random cosines; each partition sums its share of the normal
    equations, and the driver adds ``FIT_PARTS`` of these sums and solves them.
    Isotonic regression then turns the ridge score into the share of good
    documents. Labels that are null or neither 0 nor 1 are ignored, several labels
    of a document are averaged, and without any label every text scores 0.5.
    """
    known = (
        labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").alias("labelled")).agg(F.avg("quality").alias("label"))
    )
    share = min(1.0, FIT_ROWS / max(1, known.count()))
    known = known.filter(F.pmod(F.xxhash64("labelled"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = stored(
        documents.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("labelled"))
        .select("label", statistics_of(F.col("text")).alias("stats")),
        "quality-statistics",
    )
    width = len(statistics(b""))
    moments = rows.agg(F.count("*"), *(f(F.get("stats", F.lit(k))) for k in range(width) for f in (F.avg, F.stddev_pop))).first()
    rng = np.random.default_rng(seed)
    mean, deviation = (np.array([m or 0.0 for m in moments[s::2]]) for s in (1, 2))
    model = QualityModel(
        mean, np.where(deviation > 1e-9, deviation, 1.0), rng.normal(size=(width, features)) / np.sqrt(width),
        rng.uniform(0, 2 * np.pi, features), np.zeros(features + 1), np.zeros(1), np.full(1, 0.5))
    if not moments[0]:
        return model

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
            seen = model.features(values)
            total += seen.T @ np.column_stack([seen, batch.column(0).to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    parts = rows.coalesce(FIT_PARTS).mapInArrow(normal_equations, "part binary").collect()
    total = sum(np.frombuffer(p.part).reshape(features + 1, -1) for p in parts)
    penalty = ridge * moments[0] * np.eye(features + 1) / features
    penalty[-1, -1] = 1e-9
    model.weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    scored = stored(rows.select("label", model.raw_score(F.col("stats")).alias("features")), "quality-scores")
    steps = IsotonicRegression().fit(scored)
    model.raw, model.calibrated = np.array(steps.boundaries.toArray()), np.clip(steps.predictions.toArray(), 0, 1)
    return model
