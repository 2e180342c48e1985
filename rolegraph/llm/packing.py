"""Cut token sequences into power-of-two pieces, so that none crosses documents."""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

END_ID = 1
#: Words whose ids a task remembers.
KNOWN_WORDS = 800_000


def byte_signs() -> dict[int, str]:
    """The printable sign by which byte-level vocabularies write each byte."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + k) for k, b in enumerate(rest)}


class KnownWords(dict):
    """Token ids, as bytes, of each word asked for so far; words hold no space or line feed.

    A word of letters only is one unit for the vocabulary, so it goes straight
    to the model in lower case, if that is what the tokenizer does with it. A
    full stop or comma after such a word is a unit of its own. All else takes
    the tokenizer's full way, such as a word with a capital whose lower case
    is a letter and a combining mark.
    """

    def __init__(self, tokenizer):
        super().__init__({"": b""})
        self.tokenizer, self.split = tokenizer, tokenizer.model.tokenize
        self.signs = byte_signs()
        self.direct = all(self.by_model(w) == self.by_tokenizer(w) for w in ("Ab", "Überßé", "жЯ", "ndthatedness"))
        self.direct = self.direct and self.by_tokenizer("Ab,") == self.by_tokenizer("Ab") + self.by_tokenizer(",")

    def by_tokenizer(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def by_model(self, word: str) -> bytes:
        low = word.lower()
        if not low.isascii():
            low = low.encode().decode("latin-1").translate(self.signs)
        return array("I", [t.id for t in self.split(low)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        plain = word.isascii() or (is_normalized("NFC", word) and "Σ" not in word and word.lower().isalpha())
        if self.direct and word.isalpha() and plain:
            ids = self.by_model(word)
        elif self.direct and word[-1] in ".," and word[:-1].isalpha() and (word.isascii() or word[:-1].lower().isalpha()):
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = self.by_tokenizer(word)
        self[word] = ids
        return ids


def encode(texts: list[str | None], known: KnownWords) -> list[np.ndarray]:
    """Token ids of texts, for tokenizers whose tokens never reach across a space."""
    if len(known) > KNOWN_WORDS:
        known.clear()
        known[""] = b""
    cut = ((t or "").replace("\n", " ").split(" ") for t in texts)
    return [np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4") for words in cut]


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """``tokens`` as a sum of powers of two up to ``longest``, the largest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(longest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(documents: DataFrame, tokenizer_path: str, longest: int = 2048) -> DataFrame:
    """Tokenise documents and cut them into training sequences without padding.

    A document's ids end with ``END_ID``; null and empty texts have only that.
    They are cut into pieces whose lengths are powers of two, at most
    ``longest`` (itself one), and each piece is a sequence of its own. Batches
    are then made from sequences of equal ``length``. Nothing is padded, and no
    sequence holds parts of two documents.

    Returns one row for each piece: ``doc_id``, ``start`` (ids before it in its
    document), ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` (unique) and
    ``offset`` (always 0). The work needs no shuffle. ``tokenizer_path`` must
    exist on every executor.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("longest must be a power of two")
    schema = StructType([
        StructField("doc_id", documents.schema["doc_id"].dataType), StructField("start", LongType()),
        StructField("length", LongType()), StructField("ids", ArrayType(IntegerType())), StructField("doc_tokens", LongType()),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownWords(Tokenizer.from_file(tokenizer_path))
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                ids = [np.append(found, np.uint32(END_ID)) for found in encode(batch.column(1).to_pylist(), known)]
                lengths = [piece_lengths(len(x), longest) for x in ids]
                row = np.repeat(np.arange(len(ids)), [len(x) for x in lengths])
                length = np.concatenate(lengths).astype(np.int64)
                totals = np.array([len(x) for x in ids], np.int64)
                ends = np.cumsum(length)
                start = ends - length - (np.cumsum(totals) - totals)[row]
                pieces = pa.ListArray.from_arrays(
                    pa.array(np.append(0, ends), pa.int32()), pa.array(np.concatenate(ids).view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(start), pa.array(length), pieces, pa.array(totals[row])],
                    schema.names)

    return (
        documents.select("doc_id", "text").mapInArrow(cut, schema)
        .withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    )


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write packed sequences as Parquet, with a folder for each length."""
    packed.write.partitionBy("length").parquet(path)


def ids_crc32(ids: Column) -> Column:
    """CRC-32 of each list of ids, as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def of(lists: pa.Array) -> pa.Array:
        values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b].astype("<i4", copy=False)) for a, b in zip(ends, ends[1:])], pa.int64())

    return of(ids)
