"""Words of UTF-8 text columns as numpy arrays.

Python tasks receive Arrow batches. The functions here read the text buffers of
a batch directly, so that splitting and hashing words costs a few vectorised
passes over the bytes and no Python object per word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Rows whose results a task holds at once, however many Spark sends together.
PIECE_ROWS = 1000
# Bytes of text handled at once; a longer document forms a slice of its own.
SLICE_BYTES = 1 << 18

# Bytes of rows that Spark sends to a Python worker at once; by default it sends 10,000 texts of any length.
BATCH_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans that is true within the given inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


# Everything but ASCII white space.
NON_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
# ASCII letters and digits, and every character beyond ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


@lru_cache(maxsize=2)
def _byte_values(fold: bool) -> np.ndarray:
    """One random value for each byte, with ``fold`` the same for both cases of A-Z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if fold:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        made = []
        for base in (_BASE, inverse):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        if size > SLICE_BYTES + 1:
            return made[0], made[1]
        _powers = made[0], made[1]
    return _powers


@dataclass
class Words:
    """Words of some documents; positions are bytes into ``data``."""

    data: np.ndarray
    doc_starts: np.ndarray  # first byte of each document
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # index of each document's first word, then the number of words

    def hashes(self, fold: bool = True) -> np.ndarray:
        """A 64-bit hash of each word, with ``fold`` the same for both cases of A-Z."""
        power, inverse = _power_tables(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_byte_values(fold)[self.data] * power[: len(self.data)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    column = batch.column(batch.schema.get_field_index(name))
    return column.cast(pa.string()).fill_null("")


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets.astype(np.int64)


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole documents of about ``SLICE_BYTES``: first row, end row, bytes, document offsets."""
    data, offsets = _buffers(column)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        cut = offsets[row : end + 1]
        yield row, end, data[cut[0] : cut[-1]], cut - cut[0]
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Words are maximal runs, within a document, of bytes for which ``inside`` is true."""
    word = inside[data]
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    begins[filled] = word[filled]
    closes = word.copy()
    closes[:-1] &= ~word[1:]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    closes[last] = word[last]
    starts = np.flatnonzero(begins)
    return Words(data, offsets[:-1], starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def windows_of(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive word hashes, in order."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _BASE + hashes[k : k + n]
    return mix(total)


def lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    sizes = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate([np.zeros(0, kind.to_pandas_dtype()), *arrays])
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(values, kind))


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``PIECE_ROWS`` at most."""
    for batch in batches:
        for start in range(0, len(batch), PIECE_ROWS):
            yield batch.slice(start, PIECE_ROWS)


def limit_batches(spark: SparkSession) -> None:
    """Have the session send rows to Python in batches of ``BATCH_BYTES``, unless it has a smaller limit."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    now = re.fullmatch(r"(\d+)([kmg]?)b?", spark.conf.get(name).lower())
    if not now or int(now[1]) << {"": 0, "k": 10, "m": 20, "g": 30}[now[2]] > BATCH_BYTES:
        spark.conf.set(name, str(BATCH_BYTES))


def numbered(docs: DataFrame) -> DataFrame:
    """The same rows with columns named by position, so that no name can clash with another.

    They are sent to Python in small batches.
    """
    limit_batches(docs.sparkSession)
    return docs.toDF(*[f"c{k}" for k in range(len(docs.columns))])


def map_text(
    docs: DataFrame, column: str, compute: Callable[[pa.Array], list[pa.Array]], added: str, keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with the columns ``added`` (a DDL string), which ``compute`` makes from each batch of texts.

    ``keep`` names the columns to return beside them, all by default. Null texts
    reach ``compute`` as empty ones.
    """
    names = docs.columns
    kept = list(range(len(names))) if keep is None else [names.index(name) for name in keep]
    at = names.index(column)
    new = StructType.fromDDL(added)
    read = kept if at in kept else [*kept, at]
    source = numbered(docs).select(*[f"c{k}" for k in read])
    fields = source.schema.fields[: len(kept)]
    made_names = [f.name for f in fields] + [f"n{k}" for k in range(len(new))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            made = compute(batch.column(read.index(at)).cast(pa.string()).fill_null(""))
            yield pa.RecordBatch.from_arrays(batch.columns[: len(kept)] + made, made_names)

    schema = StructType(fields)
    for k, field in enumerate(new):
        schema = schema.add(f"n{k}", field.dataType)
    return source.mapInArrow(run, schema).toDF(*[names[k] for k in kept], *new.names)
