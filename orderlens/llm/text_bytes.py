"""Vectorised access to the bytes of many texts at once.

Python tasks receive Arrow batches; these helpers lay the texts of a batch end to end,
find words and n-grams by array operations, and never loop over characters.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Texts are worked on in runs of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 18

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def fold(column: Column, modulus: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``modulus`` (null for a null id)."""
    return F.crc32(column.cast("string").cast("binary")) % modulus


def give_back_memory() -> None:
    """Return what freed arrays and strings have left in this process to the system.

    Spark keeps Python workers for later tasks, also of other jobs, and counts their memory as the executor's.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, text_column: str, limit: int = SLICE_BYTES, most_texts: int | None = None) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch, each of at most ``most_texts`` rows with about ``limit`` bytes of text or a single longer text."""
    index = batch.schema.get_field_index(text_column)
    lengths = np.array(pc.fill_null(pc.binary_length(batch.column(index)), 0), dtype=np.int64)
    start = 0
    total = np.concatenate(([0], np.cumsum(lengths)))
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(total, total[start] + limit, side="right")) - 1)
        end = min(end, start + (most_texts or batch.num_rows))
        yield batch.slice(start, end - start)
        start = end


class Texts:
    """The lower-cased (A-Z) UTF-8 bytes of several texts, each followed by a line break; null is empty."""

    def __init__(self, column: pa.Array):
        parts = [text or b"" for text in column.cast(pa.binary()).to_pylist()]
        self.count = len(parts)
        self.bytes = LOWER[np.frombuffer(b"\n".join([*parts, b""]), dtype=np.uint8)]
        ends = np.cumsum(np.array([len(text) + 1 for text in parts], dtype=np.int64))
        self.bounds = np.concatenate(([0], ends))

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The index of the text that holds each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def words(self, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end positions of the maximal runs of bytes that ``word_bytes`` (256 booleans) marks."""
        inside = np.zeros(len(self.bytes) + 2, dtype=np.int8)
        inside[1:-1] = word_bytes[self.bytes]
        edges = np.flatnonzero(np.diff(inside))
        return edges[::2], edges[1::2]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range, the same wherever the range stands."""
        power = np.full(len(self.bytes) + 1, _ODD, dtype=np.uint64)
        power[0] = 1
        np.cumprod(power, out=power)
        sums = np.zeros(len(self.bytes) + 1, dtype=np.uint64)
        np.cumsum((self.bytes.astype(np.uint64) + np.uint64(1)) * power[:-1], out=sums[1:])
        back = np.full(len(self.bytes) + 1, _ODD_INVERSE, dtype=np.uint64)
        back[0] = 1
        np.cumprod(back, out=back)
        return mix((sums[ends] - sums[starts]) * back[starts])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def runs_of_words(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive word hashes (one entry per possible start)."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, dtype=np.uint64)
    for step in range(length):
        total = total * _ODD + hashes[step:step + count]
    return mix(total)


def map_texts(docs: DataFrame, text_column: str, fields: list[T.StructField],
              make: Callable[[], Callable[[pa.Array], list[pa.Array]]], keep_text: bool = False,
              choose: Callable[[pa.RecordBatch], np.ndarray] | None = None, most_texts: int | None = None) -> DataFrame:
    """Add columns computed from the text by array code.

    ``make()`` runs once per task and returns the function from a run of texts to the new
    columns.  A column of ``docs`` with the name of a new one is replaced.  The text itself
    comes back from Python only with ``keep_text``.  ``choose`` marks the rows of a batch that stay.
    At most ``most_texts`` texts are handed over at once, for functions whose memory grows with their number.
    """
    new = {field.name.lower() for field in fields}
    kept = docs.select([F.col(f"`{name}`") for name in docs.columns if name.lower() not in new])
    returned = [i for i, name in enumerate(kept.columns) if keep_text or name != text_column]
    schema = T.StructType([*[kept.schema.fields[i] for i in returned], *fields])
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch.filter(pa.array(choose(batch))) if choose else batch, text_column, most_texts=most_texts):
                column = part.column(part.schema.get_field_index(text_column))
                yield pa.RecordBatch.from_arrays([*[part.column(i) for i in returned], *compute(column)], names=names)
        give_back_memory()

    return kept.mapInArrow(run, schema)


#: Bits of the filter that :func:`hash_filter` builds: 2 MB however many values it holds.
FILTER_BITS = 24


def hash_filter(values: DataFrame) -> np.ndarray:
    """A bitmap of the leading bits of the 64-bit hashes in the only column of ``values``."""
    rows = (values.toDF("hash").select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("bit")).groupBy(F.expr("int(bit div 32)").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 32)))").alias("bits"))).toPandas()
    bitmap = np.zeros(1 << (FILTER_BITS - 5), dtype="<u4")
    bitmap[rows["word"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64)
    return bitmap.view(np.uint8)


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for each hash that is certainly not in the filter."""
    bit = (hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bitmap[bit >> 3] >> (bit & 7) & 1).astype(bool)
