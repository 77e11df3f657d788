"""Vectorised work on the UTF-8 bytes of a text column.

The functions here see a batch of texts as one flat byte array with document
offsets, and find and hash all its words with a few numpy passes instead of a
Python step per word. Hashes are 64-bit polynomials over a random table of
byte codes; they are the same in every task and every run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text handled at once; it bounds a task's working arrays. A longer text is a slice of its own.
SLICE_BYTES = 1 << 19

#: The characters between words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = b" \t\n\v\f\r"

_BASE = 0x9E3779B97F4A7C15 | 1
_U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x ^ (x >> _U64(33))
    x = x * _U64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> _U64(33))
    x = x * _U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U64(33))


BYTE_CODES = mix(np.arange(1, 257, dtype=_U64))


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64, for ``2**bits`` positions."""
    def table(b: int) -> np.ndarray:
        out = np.full(1 << bits, b, dtype=_U64)
        out[0] = 1
        return np.cumprod(out, dtype=_U64)
    return table(base), table(pow(base, -1, 1 << 64))


class Rolling:
    """Hash of any range of a sequence of 64-bit codes, in constant time per range."""

    def __init__(self, codes: np.ndarray, base: int = _BASE):
        bits = max(16, max(0, len(codes) - 1).bit_length())
        power, self.inverse = _powers(base, bits)
        self.sums = np.zeros(len(codes) + 1, dtype=_U64)
        np.cumsum(codes * power[:len(codes)], out=self.sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(_U64))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    total = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes as one array, and where each text starts and ends in it. Null texts are empty."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def byte_class(members: bytes) -> np.ndarray:
    """A lookup table that is true for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(members, dtype=np.uint8)] = True
    return table


_SPACES = byte_class(WHITESPACE)


class Words:
    """The words of a batch of texts.

    ``start`` and ``end`` are byte positions in ``data``; ``first`` has, for
    each document, the number of its first word (and the total at the end).
    """

    def __init__(self, column: pa.Array, separators: np.ndarray = _SPACES,
                 translate: np.ndarray | None = None):
        self.data, self.bounds = flat_bytes(column)
        if translate is not None:
            self.data = translate[self.data]
        inside = ~separators[self.data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        edges = self.bounds[:-1][self.bounds[:-1] < len(inside)]
        opens[edges] = inside[edges]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:] | opens[1:]
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, self.bounds)
        self._rolling: Rolling | None = None

    def __len__(self) -> int:
        return len(self.start)

    def document(self) -> np.ndarray:
        """The number of each word's document in the batch."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A 64-bit hash of every word, or of its first ``prefix`` bytes."""
        if self._rolling is None:
            self._rolling = Rolling(BYTE_CODES[self.data])
        end = self.end if prefix is None else np.minimum(self.end, self.start + prefix)
        return self._rolling.ranges(self.start, end)


def map_text(column: str, step: Callable[[pa.RecordBatch], pa.RecordBatch | None],
             limit: int = SLICE_BYTES, packed: bool = False) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that applies ``step`` to runs of rows of bounded text size.

    With ``packed``, the column was compressed by ``pack_text``; ``step`` gets the texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (_unpacked(batches, column, limit) if packed else batches):
            for part in slices(batch, column, limit):
                out = step(part)
                if out is not None and out.num_rows:
                    yield out
    return run


def _with_column(batch: pa.RecordBatch, column: str, values: pa.Array) -> pa.RecordBatch:
    return batch.set_column(batch.schema.get_field_index(column), column, values)


def pack_text(df: DataFrame, column: str = "text") -> DataFrame:
    """Compress a text column, text by text, before a shuffle that has to carry it. Null texts stay null."""
    schema = T.StructType([T.StructField(f.name, T.BinaryType()) if f.name == column else f for f in df.schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            for part in slices(batch, column):
                texts = part.column(column).cast(pa.binary()).to_pylist()
                yield _with_column(part, column, pa.array([t if t is None else pack(t) for t in texts], pa.binary()))
    return df.mapInArrow(run, schema)


def _unpacked(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for part in slices(batch, column, limit):
            texts = part.column(column).to_pylist()
            yield _with_column(part, column, pa.array([t if t is None else unpack(t) for t in texts], pa.binary()).cast(pa.string()))
