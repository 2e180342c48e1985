"""Find passages in which the same words repeat again and again, and cut them to one period.

A document is cut into overlapping tiles, larger ones for longer periods. Each
tile is solved alone, and what it finds of a run is joined with what its
neighbours find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents that are cut into tiles together.
BATCH_ROWS = 256
RUNS = "array<struct<start: long, length: long, period: long>>"
#: A tile: the text's digest, twice its octave's shortest period, the tile's and its boundary's first word, and word codes.
TILE = "h1 long, h2 long, step int, start int, boundary int, words array<int>"
FRAGMENT = "h1 long, h2 long, period int, start int, end int"


def words(text: bytes | None) -> list[bytes]:
    """What stands between spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    return (text or b"").split()


def tiles_of(codes: np.ndarray, row: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Tiles that can hold a run, as ``(row, step, start, boundary, end)`` with places inside the row.

    ``codes`` are the word codes of all rows, ``row`` their rows and ``first``
    where each row begins. An octave holds the periods from step/2 to step - 1.
    Within a run every word comes again at most one period later, so only
    stretches in which all words come again in less than ``step`` are cut into
    tiles. There is a boundary every 1.5 ``step`` words, as a run has at least
    that many words after its first period. A tile reaches 2.5 ``step`` words to
    the left and 2 to the right of it, so tiles cover a run from end to end. Stretches and tiles that have one shorter period
    throughout hold no run of this octave.
    """
    def has_shorter_period(begin: int, end: int) -> bool:
        period = int(again[begin : max(begin + 1, end - step)].max())
        return period < step // 2 and np.array_equal(codes[begin : end - period], codes[begin + period : end])

    order = np.argsort(codes, kind="stable")
    again = np.full(len(codes), np.iinfo(np.int64).max)
    same = (codes[order[1:]] == codes[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    sizes = np.diff(np.append(first, len(codes)))
    step = 2
    while len(sizes) and 2 * step <= max(sizes.max(), 6):
        near = np.concatenate([[False], again < step, [False]])
        begins, ends = np.flatnonzero(~near[:-1] & near[1:]), np.flatnonzero(near[:-1] & ~near[1:])
        long_enough = ends - begins >= max(5, 3 * step // 2)
        for begin, end in zip(begins[long_enough].tolist(), ends[long_enough].tolist()):
            at = int(row[begin])
            origin, apart = int(first[at]), 3 * step // 2
            low, high = begin - origin, min(end - origin + step, int(sizes[at]))
            if has_shorter_period(begin, end):
                continue
            for boundary in range(low // apart * apart + apart, high + 1, apart):
                start, stop = max(low, boundary - 5 * step // 2), min(high, boundary + 2 * step)
                if not has_shorter_period(origin + start, origin + stop):
                    yield at, step, start, boundary, stop
        step *= 2


def common_prefixes(values: list[int]) -> list[int]:
    """The Z-function: how far ``values`` from each place on equals its own beginning."""
    n, found, left, right = len(values), [0] * len(values), 0, 0
    for i in range(1, n):
        k = min(right - i, found[i - left]) if i < right else 0
        while i + k < n and values[k] == values[i + k]:
            k += 1
        found[i] = k
        if i + k > right:
            left, right = i, i + k
    return found


def fragments_of(codes: list[int], boundary: int, step: int) -> list[tuple[int, int, int]]:
    """``(period, start, end)`` of what repeats around ``boundary``, for the periods of the tile's octave.

    For every period q, the words q apart are compared from the boundary to the
    right and to the left by one Z-function each. Pieces of at least two periods
    are returned, and of equal ones that with the smallest period, which is
    then the smallest period of the whole run.
    """
    longest = min(step - 1, boundary)
    if not longest:
        return []
    periods = np.arange(1, longest + 1)
    right = codes[boundary:]
    seen = common_prefixes([*right, -1, *codes[boundary - longest:]])
    forward = np.array(seen[len(right) + 1 : len(right) + 1 + longest])[::-1]
    backward = np.array([*common_prefixes(codes[:boundary][::-1]), 0])[periods]
    start, end = boundary - periods - backward, boundary + forward
    found = np.flatnonzero(end - start >= 2 * periods)
    _, smallest = np.unique(np.stack([start[found], end[found]]), axis=1, return_index=True)
    found = found[smallest]
    found = found[periods[found] >= step // 2]
    return list(zip(periods[found].tolist(), start[found].tolist(), end[found].tolist()))


def cut_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tiles of each text; rows are the text's digest and its bytes."""
    for whole in batches:
        for at in range(0, len(whole), BATCH_ROWS):
            h1, h2, texts = whole.slice(at, BATCH_ROWS).columns
            numbers: dict[bytes, int] = {}
            lists = [[numbers.setdefault(w, len(numbers)) for w in words(t.as_py())] for t in texts]
            sizes = np.array([len(x) for x in lists])
            codes = np.concatenate([np.array(x, np.int32) for x in lists])
            first = np.cumsum(sizes) - sizes
            tiles = []
            for tile in tiles_of(codes, np.repeat(np.arange(len(lists)), sizes), first):
                tiles.append(tile)
                if len(tiles) * tile[1] > 1 << 20:
                    yield tile_batch(h1, h2, codes, first, tiles)
                    tiles = []
            yield tile_batch(h1, h2, codes, first, tiles)


def tile_batch(h1: pa.Array, h2: pa.Array, codes: np.ndarray, first: np.ndarray, tiles: list[tuple]) -> pa.RecordBatch:
    row, step, start, boundary, end = np.array(tiles, np.int64).reshape(-1, 5).T
    held = [codes[first[r] + a : first[r] + b] for r, a, b in zip(row, start, end)]
    ends = np.append(0, np.cumsum(end - start))
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([codes[:0], *held])))
    return pa.RecordBatch.from_arrays(
        [h1.take(pa.array(row)), h2.take(pa.array(row)), *(pa.array(x, pa.int32()) for x in (step, start, boundary)), lists],
        ["h1", "h2", "step", "start", "boundary", "words"])


def solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each tile alone can tell of runs, with places counted in the whole text."""
    for batch in batches:
        rows, found = [], []
        steps, starts, boundaries = (batch.column(c).to_pylist() for c in ("step", "start", "boundary"))
        for k, (step, start, boundary) in enumerate(zip(steps, starts, boundaries)):
            for period, a, b in fragments_of(batch.column("words")[k].as_py(), boundary - start, step):
                rows.append(k)
                found.append((period, start + a, start + b))
        period, start, end = np.array(found, np.int64).reshape(-1, 3).T
        row = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("h1").take(row), batch.column("h2").take(row), *(pa.array(x, pa.int32()) for x in (period, start, end))],
            ["h1", "h2", "period", "start", "end"])


def join_fragments(fragments: DataFrame, least_words: int, least_periods: int) -> DataFrame:
    """Whole runs ``(h1, h2, start, end, period)`` from the pieces that tiles found.

    Pieces of one text and period belong to one run if they share at least one
    period; two different runs of that period always share less.
    """
    of_period = Window.partitionBy("h1", "h2", "period").orderBy("start", "end")
    reached = F.max("end").over(of_period.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") + F.col("period") > reached, F.lit(True)).cast("int")
    return (
        fragments.distinct().withColumn("begins", begins)
        .withColumn("run", F.sum("begins").over(of_period))
        .groupBy("h1", "h2", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .filter(F.col("end") - F.col("start") >= F.greatest(F.lit(least_words), least_periods * F.col("period")))
        .groupBy("h1", "h2", "start", "end").agg(F.min("period").alias("period"))
    )


def find_runs(documents: DataFrame, least_words: int = 6) -> DataFrame:
    """Find every stretch of words that repeats with a period, at least four times over.

    A run is a stretch of at least ``least_words`` words and four periods in
    which words one period apart are equal, with the smallest such period, as
    long as it can be. Words are what stands between ASCII white space; case
    counts.

    Returns the input's columns with ``runs``, an array of ``start`` (word
    number from 0), ``length`` and ``period`` in this order, which replaces a
    column of that name. It is empty for null and empty texts and for texts
    without a run. Texts are told apart by a digest of 128 bits, so that rows
    that repeat a text or a ``doc_id`` need no care and equal texts meet only as
    runs, not as documents.

    Tiles are dealt over all tasks by hash, so a very long text is solved by
    many of them. Only tiles in which every word soon comes again are sent.
    """
    h1, h2 = F.xxhash64("text"), F.xxhash64(F.lit(1), F.col("text"))
    texts = documents.filter(F.col("text").isNotNull()).select(
        h1.alias("h1"), h2.alias("h2"), F.encode("text", "UTF-8").alias("text"))
    tiles = texts.mapInArrow(cut_tiles, TILE).repartition("h1", "h2", "step", "boundary")
    runs = (
        join_fragments(tiles.mapInArrow(solve_tiles, FRAGMENT), least_words, 4)
        .groupBy(F.col("h1").alias("_h1"), F.col("h2").alias("_h2"))
        .agg(F.array_sort(F.collect_list(F.struct(
            F.col("start").cast("long").alias("start"), (F.col("end") - F.col("start")).cast("long").alias("length"),
            F.col("period").cast("long").alias("period")))).alias("_runs"))
    )
    row = documents.select(F.struct(*(c for c in documents.columns if c != "runs")).alias("row"))
    row_h1, row_h2 = F.xxhash64("row.text"), F.xxhash64(F.lit(1), F.col("row.text"))
    return row.join(runs, (row_h1 == F.col("_h1")) & (row_h2 == F.col("_h2")), "left").select(
        *(F.col(f"row.`{c}`") for c in documents.columns if c != "runs"),
        F.coalesce("_runs", F.array().cast(RUNS)).alias("runs"))


def collapse_runs(text: Column, runs: Column) -> Column:
    """The words of ``text`` joined by one space, with only the first period of each run."""

    @F.arrow_udf("string")
    def collapse(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for text_, found in zip(texts.cast(pa.binary()), lists):
            kept = words(text_.as_py())
            if found.is_valid and len(found):
                stays = np.ones(len(kept), bool)
                for run in found.as_py():
                    stays[run["start"] + run["period"] : run["start"] + run["length"]] = False
                kept = [w for w, stay in zip(kept, stays) if stay]
            out.append(b" ".join(kept).decode())
        return pa.array(out, pa.string())

    return collapse(text, runs)
