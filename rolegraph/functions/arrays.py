"""Array expressions: list text, signature tiling, baskets and token strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token strings map each integer token to one Unicode code point so that the
# built-in character ``levenshtein`` measures token edits. Code points start
# above the C0 controls and skip the UTF-16 surrogate block.
_TOKEN_BASE = 0x20
_SURROGATE_START = 0xD800
_SURROGATE_SIZE = 0x800
OTHER = 0x1F
MAX_TOKEN = 0x10FFFF - _TOKEN_BASE - _SURROGATE_SIZE


def list_text(arr: Column) -> Column:
    """Printed list text: ``[`` then the elements joined by ``", "`` then ``]``.

    An empty array prints as ``[]``; a null array stays null.
    """
    return F.when(
        arr.isNotNull(),
        F.concat(F.lit("["), F.array_join(arr.cast("array<string>"), ", "), F.lit("]")),
    )


def sequence_items(seq: Column) -> Column:
    """The basket of a sequence: its distinct values sorted ascending."""
    return F.array_sort(F.array_distinct(seq))


def tile_signature(seq: Column, repeats: int = 10, length: int = 50) -> Column:
    """The first ``length`` entries of ``seq`` repeated ``repeats`` times."""
    return F.slice(F.flatten(F.array_repeat(seq, repeats)), 1, length)


def token_string(seq: Column) -> Column:
    """Encode an array of integers as a string, one character per token.

    The character edit distance of two strings is the token edit distance of
    the arrays, unless both hold tokens outside 0..:data:`MAX_TOKEN`: those have
    no character of their own and all become ``OTHER``. An array with a null
    element gives null. :func:`symbols` covers every integer.
    """
    def code_point(t: Column) -> Column:
        cp = t.cast("long") + F.lit(_TOKEN_BASE)
        own = F.when(cp >= _SURROGATE_START, cp + F.lit(_SURROGATE_SIZE)).otherwise(cp)
        return F.when(_has_character(t), own).otherwise(F.lit(OTHER))

    hexed = F.transform(seq, lambda t: F.lpad(F.hex(code_point(t)), 8, "0"))
    valid = F.forall(seq, lambda t: t.isNotNull())
    return F.when(valid, F.decode(F.unhex(F.array_join(hexed, "")), "UTF-32"))


def _has_character(token: Column) -> Column:
    return token.between(0, MAX_TOKEN)


def symbols(seq: Column, metric: str = "token") -> Column:
    """What the edit distance compares: ``struct<text: string, wide: array<int>>``.

    For the ``token`` metric ``text`` is the token string, and ``wide`` is the
    array itself if it holds a token without a character of its own, else
    empty. For the ``text`` metric ``text`` is the printed list. Equal arrays,
    and only those, have equal symbols.
    """
    none = F.array().cast("array<int>")
    if metric == "text":
        return F.struct(list_text(seq).alias("text"), none.alias("wide"))
    wide = F.when(F.exists(seq, lambda t: ~_has_character(t)), seq).otherwise(none)
    return F.struct(token_string(seq).alias("text"), wide.alias("wide"))


def symbol_distance(a: Column, b: Column, threshold: int | None = None) -> Column:
    """Edit distance between two :func:`symbols` columns; -1 above ``threshold``.

    Only equality between a token of ``a`` and one of ``b`` matters. If one side
    is wide, its odd tokens equal none of the other's, so the texts decide. If
    both are, every token is replaced by its first position in ``a`` (0: absent).
    """
    def levenshtein(x: Column, y: Column) -> Column:
        return F.levenshtein(x, y) if threshold is None else F.levenshtein(x, y, threshold)

    def placed(side: Column) -> Column:
        return token_string(F.transform(side["wide"], lambda t: F.array_position(a["wide"], t)))

    both_wide = (F.size(a["wide"]) > 0) & (F.size(b["wide"]) > 0)
    return F.when(both_wide, levenshtein(placed(a), placed(b))).otherwise(levenshtein(a["text"], b["text"]))
