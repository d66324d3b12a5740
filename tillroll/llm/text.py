"""Words of many documents at once, read straight from Arrow's UTF-8 buffers.

A word is a run of characters other than the six ASCII white-space
characters.  Those never occur inside a multi-byte UTF-8 character, so
words can be cut, lower-cased (A-Z) and hashed on bytes, whole slices of a
batch at a time, without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"

# Text handled at a time; a longer document is a slice of its own.
SLICE_BYTES = 2 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_RANDOM = np.random.default_rng(20150312)
BYTE_VALUE = _RANDOM.integers(0, 1 << 64, 256, np.uint64, endpoint=False) | np.uint64(1)
POWER = np.multiply.accumulate(np.full(1 << 16, 0x9E3779B97F4A7C17, np.uint64))


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    x = (x ^ np.uint64(seed)) * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(29)
    return x


@dataclass
class Slice:
    """Rows ``start`` to ``stop`` of a batch: their bytes and where each text begins and ends."""

    start: int
    stop: int
    data: np.ndarray
    offsets: np.ndarray


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a column of texts into runs of rows of at most ``limit`` bytes; null texts are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
        yield Slice(start, stop, data[ends[start]:ends[stop]], ends[start:stop + 1] - ends[start])
        start = stop


@dataclass
class Words:
    """The words of a slice in reading order; ``row`` counts from the slice's first row."""

    hashes: np.ndarray
    row: np.ndarray
    begin: np.ndarray
    end: np.ndarray

    def bounds(self, rows: int) -> np.ndarray:
        """Where each row's words begin, and after the last row their number."""
        return np.searchsorted(self.row, np.arange(rows + 1))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of true bytes, cut where a text ends."""
    if not len(inside):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    begin = inside.copy()
    begin[1:] &= ~inside[:-1] | edge[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(begin), np.flatnonzero(end) + 1


def hash_runs(data: np.ndarray, inside: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each run."""
    if not len(begin):
        return np.empty(0, np.uint64)
    lengths = end - begin
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    terms = BYTE_VALUE[data[inside]] * POWER[place & 0xFFFF]
    return mix(np.add.reduceat(terms, first) + lengths.astype(np.uint64))


def words(part: Slice, lower: bool = True) -> Words:
    inside = ~IS_SPACE[part.data]
    begin, end = runs(inside, part.offsets)
    hashes = hash_runs(LOWER[part.data] if lower else part.data, inside, begin, end)
    row = np.searchsorted(part.offsets, begin, "right") - 1
    return Words(hashes, row, begin, end)


def word_array(text: Column) -> Column:
    """The words of a text as an array; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def word_count(text: Column) -> Column:
    return F.size(word_array(text)).cast("long")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for each row, also where lambdas use it again and again."""
    return F.element_at(F.transform(F.array(value), body), 1)


def fold_of(doc_id: str, folds: int) -> Column:
    """CRC-32 of the id's text modulo ``folds``; rows without an id are in fold 1, so they are never held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(1))


def map_arrow(df: DataFrame, function, schema: str) -> DataFrame:
    """Apply ``function(batch)``, which yields record batches, to each Arrow batch of ``df``."""
    def over(batches):
        for batch in batches:
            if batch.num_rows:
                yield from function(batch)

    return df.mapInArrow(over, schema)
