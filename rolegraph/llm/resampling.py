"""Draw the documents that are most like a target collection, by importance resampling."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from rolegraph.llm.common import stored
from rolegraph.operators.ranking import with_positions

#: What stands between words: every ASCII character but digits and letters.
BETWEEN_WORDS = r"[\x00-/:-`{-\x7F]+"
#: Characters that are split at a time, so that one very long text needs little memory.
PART_CHARS = 1 << 18


def text_parts(text: str) -> Iterator[str]:
    """``text`` in parts of about ``PART_CHARS`` characters that end at a space or line feed."""
    start = 0
    while len(text) - start > PART_CHARS:
        ends = [at + 1 for at in (text.find(" ", start + PART_CHARS), text.find("\n", start + PART_CHARS)) if at >= 0]
        end = min(ends, default=len(text))
        yield text[start:end]
        start = end
    yield text[start:]


def feature_buckets(text: str | None, splitter: Split, longest: int, buckets: int) -> tuple[int, list[int]]:
    """Number of words of ``text``, and the bucket of each run of up to ``longest`` words.

    A run's words are joined by one space; its bucket is the CRC-32 of that
    text. The CRC of a run goes on from the CRC of the run without its last word.
    """
    count, found, open_runs = 0, [], []
    for part in text_parts((text or "").encode().lower().decode()):
        for _, (start, end) in splitter.pre_tokenize_str(part):
            word = part[start:end].encode()
            following = b" " + word
            open_runs = [crc32(word), *(crc32(following, run) for run in open_runs[: longest - 1])]
            found += [run % buckets for run in open_runs]
            count += 1
    return count, found


def word_features(text: Column, longest: int, buckets: int) -> Column:
    """``struct<n_words: int, buckets: array<int>>`` of each text."""

    @F.arrow_udf("struct<n_words: int, buckets: array<int>>")
    def features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = Split(Regex(BETWEEN_WORDS), "removed")
        for batch in texts:
            counts, lists = [], []
            for one in batch:
                n, found = feature_buckets(one.as_py(), splitter, longest, buckets)
                counts.append(n)
                lists.append(np.array(found, np.int32))
            ends = np.append(0, np.cumsum([len(x) for x in lists]))
            values = np.concatenate([np.zeros(0, np.int32), *lists])
            held = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int32()), held], ["n_words", "buckets"])

    return features(text)


def histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    totals = np.zeros(buckets)
    for row in features.select(F.explode("found.buckets").alias("bucket")).groupBy("bucket").count().collect():
        totals[row["bucket"]] = row["count"]
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the logarithm of how much likelier each bucket is in the target, rounded down.

    One is added to every count, so that a bucket without features has a gain too.
    """
    ratio = (target + 1) * (source.sum() + len(source)) / ((source + 1) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def mean_gain(found: Column, gains: np.ndarray) -> Column:
    """The mean gain of each list of buckets, rounded down; 0 for an empty list."""

    @F.arrow_udf("long")
    def mean(lists: pa.Array) -> pa.Array:
        sums = np.append(0, np.cumsum(gains[lists.flatten().to_numpy(zero_copy_only=False)]))
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        return pa.array((sums[ends] - sums[ends - sizes]) // np.maximum(sizes, 1))

    return mean(found)


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, longest: int = 2,
    buckets: int = 10_000, seed: int = 7,
) -> DataFrame:
    """Draw ``percent`` of the documents, likelier the more their words are like those of ``target``.

    Features are all runs of 1 to ``longest`` words, hashed into ``buckets``. A
    document's ``weight`` is the mean gain of its features, where a bucket's
    gain says how much likelier it is in ``target`` than in ``documents``. Its
    ``score`` adds Gumbel noise that follows from ``seed`` and ``doc_id``, so
    the highest scores are a draw without replacement. Of the documents with at
    least ``min_words`` words, the highest scores are drawn, ties to the smaller
    ``doc_id``.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank``, which counts the drawn documents from 1 and is null for all others.
    Null and empty texts have no words and weight 0. Rows without a ``doc_id``
    have no score and are not drawn; rows that repeat are scored alike and drawn
    one by one. With an empty ``target`` a gain says only how rare a bucket is.

    Texts are split once: their buckets are written as a table, which the
    counts over all documents and the weights are then read from.
    """
    features = stored(
        documents.select("doc_id", word_features(F.col("text"), longest, buckets).alias("found")), "word-features")
    wanted = stored(target.select(word_features(F.col("text"), longest, buckets).alias("found")), "target-features")
    gains = bucket_gains(histogram(features, buckets), histogram(wanted, buckets))

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(
        features.select(
            "doc_id", F.col("found.n_words").cast("long").alias("n_words"),
            F.size("found.buckets").cast("long").alias("n_features"), mean_gain(F.col("found.buckets"), gains).alias("weight"),
        ).withColumn("score", F.col("weight") + noise), "resampling-scores")
    takes_part = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    draw = scored.filter(takes_part).count() * percent // 100
    placed = with_positions(scored.filter(takes_part), [F.desc("score"), F.col("doc_id")])
    rank = F.when(F.col("position") < draw, F.col("position") + 1).cast("long")
    return placed.withColumn("rank", rank).drop("position").unionByName(
        scored.filter(~takes_part).withColumn("rank", F.lit(None).cast("long")))
