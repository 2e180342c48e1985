"""Find benchmark passages inside documents by a prefix-filtered containment join."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rolegraph.llm.common import stored

#: Longest shingle by which windows are looked up, in words.
SHINGLE = 3
#: Groups of words, by hash, whose frequency in the documents is counted.
WORD_GROUPS = 1 << 14
#: Largest filter of window keys that goes to all tasks, as a power of two of its bits (16 MB).
FILTER_POWER = 27
#: Words that are searched at a time; a longer text is searched alone.
PART_WORDS = 1 << 19

_WORD = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_TO_WORDS = bytes(c if c in _WORD else ord(" ") for c in bytes(range(256)).lower())
_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd and irregular, so that products spread over all bits


def words(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters a-z (A-Z lower-cased) and non-ASCII characters, as UTF-8."""
    return (text or b"").translate(_TO_WORDS).split()


def in_parts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts as (number of the first, hashes of all words, words of each text)."""
    first, hashes, held = 0, [], 0
    for k, text in enumerate(texts.cast(pa.binary())):
        found = words(text.as_py())
        hashes.append(np.fromiter(map(crc32, found), np.uint32, len(found)))
        held += len(found)
        if held >= PART_WORDS or k == len(texts) - 1:
            yield first, np.concatenate(hashes), np.array([len(h) for h in hashes])
            first, hashes, held = k + 1, [], 0


def word_weights(documents: DataFrame) -> np.ndarray:
    """How common the words of each group are in all documents, on a logarithmic scale."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(WORD_GROUPS, np.int64)
        for batch in batches:
            for _, hashes, _ in in_parts(batch.column(0)):
                totals += np.bincount(hashes % WORD_GROUPS, minlength=WORD_GROUPS)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["words", "n"])

    counted = documents.select("text").mapInArrow(count, "words long, n long").groupBy("words").agg(F.sum("n").alias("n"))
    totals = np.zeros(WORD_GROUPS)
    for row in counted.collect():
        totals[row.words] = row.n
    return np.log1p(totals)


def window_keys(hashes: np.ndarray, counts: np.ndarray, length: int, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and key of every window of ``length`` words that lies within one text.

    The key stands for the window's rarest shingle, its place in the window and
    the window's length. Equal windows have equal keys, wherever they stand:
    with shingles ordered by rarity, the first one is all the prefix that two
    windows must share to be equal.
    """
    short, n = min(SHINGLE, length), len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    shingles = len(hashes) - short + 1
    code, weight = np.zeros(shingles, np.uint64), np.zeros(shingles)
    common = weights[hashes % WORD_GROUPS]
    for k in range(short):
        code = (code ^ hashes[k : k + shingles]) * _MIX
        weight += common[k : k + shingles]
    rarest, lowest, place = code[:n].copy(), weight[:n].copy(), np.zeros(n, np.uint64)
    for k in range(1, length - short + 1):
        c, w = code[k : k + n], weight[k : k + n]
        better = (w < lowest) | ((w == lowest) & (c < rarest))
        np.copyto(rarest, c, where=better)
        np.copyto(lowest, w, where=better)
        place[better] = k
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(hashes))
    start = np.flatnonzero(left[:n] >= length)
    key = (rarest[start] ^ (place[start] * np.uint64(64) + np.uint64(length))) * _MIX
    return start, (key ^ (key >> np.uint64(32))) * _MIX


def item_windows(benchmark: DataFrame, size: int, weights: np.ndarray) -> DataFrame:
    """The different windows of each item: ``item_id``, ``window`` (its words), ``length`` and ``key``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                found = words(text.as_py())
                length = min(size, len(found))
                hashes = np.fromiter(map(crc32, found), np.uint32, len(found))
                starts, keys = window_keys(hashes, np.array([len(found)]), length, weights) if found else ([], [])
                for k in range(0, len(starts), PART_WORDS):
                    part = starts[k : k + PART_WORDS].tolist()
                    yield pa.RecordBatch.from_arrays([
                        pa.array([item] * len(part), pa.string()),
                        pa.array([b" ".join(found[s : s + length]) for s in part], pa.binary()),
                        pa.array([length] * len(part), pa.int32()),
                        pa.array(keys[k : k + PART_WORDS].view(np.int64)),
                    ], ["item_id", "window", "length", "key"])

    items = benchmark.filter(F.col("item_id").isNotNull() & F.col("text").isNotNull())
    cuts = items.select(F.col("item_id").cast("string"), "text").mapInArrow(
        cut, "item_id string, window binary, length int, key long")
    return cuts.distinct()


def key_filter(windows: DataFrame) -> tuple[np.ndarray, int]:
    """Two bits for every window's key, at its first and its last bits: (bytes, how many bits tell the place).

    It has at least 256 bits for each window up to a size of 16 MB. More windows
    only let more places through, which the join then rejects.
    """
    power = min(FILTER_POWER, max(15, (256 * windows.count()).bit_length()))
    places = F.array(F.shiftrightunsigned("key", 64 - power) + 1, F.col("key").bitwiseAND((1 << power) - 1) + 1)
    maps = windows.select(F.explode(places).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bits = np.zeros(1 << (power - 3), np.uint8)
    for row in maps.collect():
        part = np.frombuffer(bytes(row.bits), np.uint8)
        bits[(row.part - 1) * len(part) :][: len(part)] = part
    return bits, power


def passes(keys: np.ndarray, bits: np.ndarray, power: int) -> np.ndarray:
    """Indices of the keys that have both their bits in the filter."""
    left = np.arange(len(keys))
    for place in (lambda k: k >> np.uint64(64 - power), lambda k: k & np.uint64((1 << power) - 1)):
        at = place(keys[left]).astype(np.int64)
        left = left[(bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1]
    return left


def candidates(documents: DataFrame, lengths: list[int], weights: np.ndarray, bits: np.ndarray, power: int) -> DataFrame:
    """Places of the documents that may hold a window: ``digest`` of the text, ``start`` and ``window``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, texts = batch.column(0), batch.column(1)
            for first, hashes, counts in in_parts(texts):
                ends = np.cumsum(counts)
                for length in lengths:
                    start, key = window_keys(hashes, counts, length, weights)
                    start = start[passes(key, bits, power)]
                    row = np.searchsorted(ends, start, "right")
                    start = start - (ends - counts)[row]
                    held, found, current = [], [], -1
                    for r, s in zip(row.tolist(), start.tolist()):
                        if r != current:
                            found, current = words(texts[first + r].cast(pa.binary()).as_py()), r
                        held.append(b" ".join(found[s : s + length]))
                    yield pa.RecordBatch.from_arrays(
                        [digests.take(pa.array(first + row)), pa.array(start), pa.array(held, pa.binary())],
                        ["digest", "start", "window"])

    texts = documents.filter(F.col("text").isNotNull()).select(F.md5("text").alias("digest"), "text")
    return texts.mapInArrow(search, "digest string, start long, window binary").distinct()


def joined_spans(found: DataFrame) -> DataFrame:
    """Join the spans (``start``, ``end``) of each text and item that overlap or touch."""
    earlier = Window.partitionBy("digest", "item_id").orderBy("start", "end")
    reached = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    numbered = found.withColumn("apart", apart).withColumn(
        "span", F.sum("apart").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("digest", "item_id", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))


def covered_words(spans: Column) -> Column:
    """How many words lie in at least one of the spans, which may overlap."""
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"])))
    none = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(in_order, none, lambda so_far, s: F.struct(
        F.greatest(so_far["end"], s["end"]).alias("end"),
        (so_far["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(so_far["end"], s["start"]))).alias("n"),
    ))["n"]


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    return pa.array([len(words(text.as_py())) for text in texts.cast(pa.binary())], pa.int64())


def find_contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Find the words of each document that lie in a passage of a benchmark item.

    A passage is any ``window_words`` consecutive words of an item, or the whole
    item if it is shorter. Words are runs of digits, letters and non-ASCII
    characters; A-Z count as a-z. Returns the input's columns with ``n_words``,
    ``n_hit`` (words inside a passage), ``items`` (sorted ``item_id`` strings)
    and ``spans`` (``item_id``, first word, word after the last); such columns
    in the input are replaced. Null texts have no words; items without words or
    without an ``item_id`` match nothing. Repeated rows each get the same result.

    Documents are read three times, however large the benchmark is: to count
    words, to look up the rarest shingle of every window in a filter of bounded
    size, and to attach what was found. Only places that pass the filter are
    shuffled, to be compared word for word with the windows of the benchmark.
    """
    weights = word_weights(documents)
    windows = stored(item_windows(benchmark, window_words, weights), "benchmark-windows")
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())
    places = candidates(documents, lengths, weights, *key_filter(windows))
    found = places.join(windows, "window").select("digest", "item_id", "start", (F.col("start") + F.col("length")).alias("end"))
    spans = F.array_sort(F.collect_list(F.struct("item_id", "start", "end")))
    hits = stored(joined_spans(found).groupBy("digest").agg(spans.alias("spans")), "benchmark-passages")

    rows = documents.select(F.struct("*").alias("row"), F.md5("text").alias("digest")).join(hits, "digest", "left")
    spans = F.coalesce("spans", F.array().cast(hits.schema["spans"].dataType))
    added = {
        "n_words": word_count("row.text"),
        "n_hit": covered_words(spans),
        "items": F.array_sort(F.array_distinct(spans["item_id"])),
        "spans": spans,
    }
    kept = [F.col(f"row.`{c}`") for c in documents.columns if c not in added]
    return rows.select(*kept, *(c.alias(name) for name, c in added.items()))
