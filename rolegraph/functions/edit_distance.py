"""Edit distances of one sequence to many at once, with NumPy, for use inside tasks.

The columns of the edit matrix are kept as bits, 64 symbols of the sequence to a
word (Myers 1999, Hyyrö 2003), and advance for all other sequences together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from rolegraph.functions.arrays import OTHER

_ONE = np.uint64(1)
_TOP = np.uint64(63)
# Pairs that advance together: their words fit a processor's cache.
_CELLS = 8192


def symbol_codes(text: str, wide: Sequence[int]) -> np.ndarray:
    """One integer per symbol of a :func:`rolegraph.functions.arrays.symbols` value; equal symbols have equal codes."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    if len(wide):
        codes = np.where(codes == OTHER, np.asarray(wide, np.int64) + (1 << 33), codes)
    return codes


def edit_distances(ones: Sequence[np.ndarray], others: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """For each of ``ones``, its edit distance to every one of ``others``."""
    sizes = np.array([len(s) for s in others], np.int64)
    longest_first = np.argsort(-sizes, kind="stable")
    alphabet, codes = np.unique(np.concatenate([*ones, *(others[i] for i in longest_first)]), return_inverse=True)
    own, rest = np.split(codes, [sum(map(len, ones))])
    sizes = sizes[longest_first]
    # Row j holds symbol j of every sequence that is longer than j; these stand first.
    columns = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    columns[np.arange(columns.shape[1]) < sizes[:, None]] = rest
    columns = np.ascontiguousarray(columns.T)
    active = [int(np.searchsorted(-sizes, -j)) for j in range(len(columns))]
    owns = np.split(own, np.cumsum([len(one) for one in ones])[:-1])
    together = max(1, _CELLS // max(1, len(sizes)))
    for first in range(0, len(owns), together):
        some = owns[first:first + together]
        found = np.empty((len(some), len(sizes)), np.int64)
        found[:, longest_first] = _to_all(some, len(alphabet), columns, active, sizes).T
        yield from found


def _to_all(some: list[np.ndarray], symbols: int, columns: np.ndarray, active: list[int], sizes: np.ndarray) -> np.ndarray:
    """Distances with a row for each of the ``sizes`` and a column for each of ``some``."""
    lengths = np.array([len(one) for one in some])
    words = -(-int(lengths.max()) // 64)
    held = np.zeros((words, symbols, len(some)), np.uint64)
    for i, one in enumerate(some):
        places = np.arange(len(one))
        np.bitwise_or.at(held, (places // 64, one, i), _ONE << (places % 64).astype(np.uint64))
    shape = len(sizes), len(some)
    up, down = np.full((words, *shape), ~np.uint64(0)), np.zeros((words, *shape), np.uint64)
    eq, step, rise, fall, vertical = np.empty((5, *shape), np.uint64)
    for column, n in zip(columns, active):
        e, s, r, f, v = eq[:n], step[:n], rise[:n], fall[:n], vertical[:n]
        carry_up, carry_down = _ONE, None
        for w in range(words):
            u, d = up[w, :n], down[w, :n]
            np.take(held[w], column[:n], axis=0, out=e, mode="clip")
            np.bitwise_or(e, d, out=v)
            if carry_down is not None:
                e |= carry_down
            np.bitwise_and(e, u, out=s)
            s += u
            s ^= u
            s |= e
            np.bitwise_or(s, u, out=r)
            np.invert(r, out=r)
            r |= d
            np.bitwise_and(u, s, out=f)
            next_up, next_down = (r >> _TOP, f >> _TOP) if w + 1 < words else (None, None)
            r <<= _ONE
            r |= carry_up
            f <<= _ONE
            if carry_down is not None:
                f |= carry_down
            np.bitwise_and(r, v, out=d)
            np.bitwise_or(r, v, out=u)
            np.invert(u, out=u)
            u |= f
            carry_up, carry_down = next_up, next_down
    total = np.repeat(sizes[:, None], len(some), axis=1)
    for w in range(words):
        bits = np.clip(lengths - 64 * w, 0, 64)
        used = np.where(bits > 0, ~np.uint64(0) >> (64 - np.maximum(bits, 1)).astype(np.uint64), np.uint64(0))
        total += np.bitwise_count(up[w] & used)
        total -= np.bitwise_count(down[w] & used)
    return total
