"""Identify languages by averaged embeddings of hashed subwords."""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Different texts of each language to learn from, at most this number.
FIT_ROWS = 1500
BUCKETS = 1 << 13
#: Characters that are taken at a time, to bound the memory for very long texts.
PIECE = 1 << 20
UNKNOWN = "und"


def subwords(text: str, letters: np.ndarray) -> np.ndarray:
    """How often each bucket is hit by the words' runs of two and three letters.

    Runs count a word's borders as a letter; all else that is no letter only
    separates words.
    """
    counts = np.zeros(BUCKETS)
    for at in range(0, max(1, len(text)), PIECE):
        part = f" {text[at : at + PIECE + 2].lower()} "
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        codes = np.where(letters[codes], codes, 0)
        a, b, c = codes[:-2], codes[1:-1], codes[2:]
        mixed = a * np.uint64(0x9E3779B97F4A7C15) + b * np.uint64(0xC2B2AE3D27D4EB4F)
        two = mixed[(a > 0) | (b > 0)] >> np.uint64(51)
        three = (mixed + c * np.uint64(0x165667B19E3779F9))[b > 0] >> np.uint64(51)
        counts += np.bincount(two.astype(np.int64), minlength=BUCKETS)
        counts += np.bincount(three.astype(np.int64), minlength=BUCKETS)
    return counts


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool)


def softmax(values: np.ndarray) -> np.ndarray:
    grown = np.exp(values - values.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """``logits`` holds each subword's embedding times the output layer.

    Averaging and the output layer are linear, so a text's logits are the mean
    of its subwords' rows. ``accept`` is the probability below which a
    prediction is rejected.
    """

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    accept: float = 0.0

    def predict(self, text: Column) -> Column:
        """``language``, its probability ``score``, and whether that is enough to be ``accepted``.

        A text that is null or has no letter is ``und`` with score 0.
        """
        letters = np.packbits(letter_table())

        @F.arrow_udf("struct<language: string, score: double, accepted: boolean>")
        def of(texts: pa.Array) -> pa.Array:
            table = np.unpackbits(letters).astype(bool)
            names, scores = [], []
            for text in texts:
                counts = subwords(text.as_py() or "", table)
                total = counts.sum()
                if not total or not self.languages:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                p = softmax((counts @ self.logits / total + self.bias)[None] * self.sharpness)[0]
                names.append(self.languages[int(p.argmax())])
                scores.append(float(p.max()))
            accepted = [n != UNKNOWN and s >= self.accept for n, s in zip(names, scores)]
            return pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                ["language", "score", "accepted"])

        return of(text)


def sample_texts(documents: DataFrame) -> DataFrame:
    """``lang``, ``hash`` and ``text`` of the ``FIT_ROWS`` different texts of each language with the lowest hashes."""
    hashed = documents.select("lang", F.xxhash64("text").alias("hash"), "text")
    sizes = hashed.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n"))
    # Twice as many as needed pass by their hash alone, so that few texts are grouped and ranked.
    place = F.col("hash") / F.lit(2.0**64) + 0.5
    few = hashed.join(F.broadcast(sizes), "lang").filter(place * F.col("n") <= 2 * FIT_ROWS + 100)
    lowest = Window.partitionBy("lang").orderBy("hash")
    ranked = few.groupBy("lang", "hash").agg(F.min("text").alias("text")).withColumn("nth", F.row_number().over(lowest))
    return ranked.filter(F.col("nth") <= FIT_ROWS).drop("nth")


def fit_language(
    documents: DataFrame, width: int = 16, epochs: int = 12, rate: float = 2.0, seed: int = 5
) -> LanguageModel:
    """Learn to tell the values of ``lang`` apart from ``text``.

    Up to ``FIT_ROWS`` different texts of each language take part, chosen by a
    hash; what the driver gets of each is at most ``BUCKETS`` counts.
    Subword embeddings and a softmax layer are trained together by stochastic
    gradient descent. A fifth of the sample is kept out of this and calibrates
    the probabilities and the rejection threshold, which lets 99 of 100 right
    predictions pass. Rows without ``lang`` or without a letter teach nothing.
    """
    usable = documents.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    letters = np.packbits(letter_table())

    @F.arrow_udf("struct<bucket: array<int>, share: array<float>>")
    def sparse(texts: pa.Array) -> pa.Array:
        table = np.unpackbits(letters).astype(bool)
        counts = [subwords(t.as_py(), table) for t in texts]
        at = [np.flatnonzero(c) for c in counts]
        return pa.StructArray.from_arrays(
            [pa.array([a.astype(np.int32) for a in at], pa.list_(pa.int32())),
             pa.array([(c[a] / c.sum()).astype(np.float32) for c, a in zip(counts, at)], pa.list_(pa.float32()))],
            ["bucket", "share"])

    sample = sample_texts(usable).select("lang", "hash", sparse("text").alias("found")).collect()
    sample.sort(key=lambda r: (r.lang, r.hash))
    languages = sorted({r.lang for r in sample})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))

    rng = np.random.default_rng(seed)
    order = rng.permutation(len(sample))
    target = np.array([languages.index(sample[i].lang) for i in order])

    def dense(rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), BUCKETS), np.float32)
        for k, i in enumerate(rows):
            out[k, sample[order[i]].found.bucket] = sample[order[i]].found.share
        return out

    cut = len(sample) // 5 if len(sample) >= 50 else 0
    embeddings = rng.normal(0, 1 / np.sqrt(width), (BUCKETS, width)).astype(np.float32)
    output, bias = np.zeros((width, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(cut + rng.permutation(len(sample) - cut), max(1, (len(sample) - cut) // 32)):
            seen = dense(rows)
            mean = seen @ embeddings
            error = softmax(mean @ output + bias) - np.eye(len(languages), dtype=np.float32)[target[rows]]
            error /= len(rows)
            back = seen.T @ (error @ output.T)
            output -= step * mean.T @ error
            bias -= step * error.sum(axis=0)
            embeddings -= step * BUCKETS**0.5 * back
    model = LanguageModel(languages, (embeddings @ output).astype(float), bias.astype(float))
    if cut:
        logits = np.concatenate([dense(r) @ model.logits for r in np.array_split(np.arange(cut), cut // 100 + 1)]) + bias
        loss = {s: -np.log(softmax(logits * s)[np.arange(cut), target[:cut]] + 1e-12).mean() for s in (0.5, 0.7, 1, 1.4, 2, 3, 4)}
        model.sharpness = float(min(loss, key=loss.get))
        p = softmax(logits * model.sharpness)
        right = p.max(axis=1)[p.argmax(axis=1) == target[:cut]]
        model.accept = float(np.quantile(right, 0.01)) if len(right) else 0.0
    return model
