"""Whole texts as NumPy byte blocks: words, lines and their hashes without a Python loop.

Arrow hands a task its texts as one UTF-8 buffer with row offsets. The helpers
here cut that buffer into blocks of about a megabyte (a longer text is a block
of its own), so that the working arrays stay small whatever the row count.

Hashes are polynomials over random byte weights modulo 2**64, finished with a
bit mixer; equal spans always have equal hashes and different ones differ but
for a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WEIGHTS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.int64).astype(_U) * _U(2) + _U(1)

# space, tab, line feed, vertical tab, form feed, carriage return
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Block:
    """Consecutive rows of a batch: their bytes and where each row begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def per_row(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each row the mask marks."""
        total = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def byte_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, row offsets) of a string column; a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    data, offsets = byte_column(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def annotate(docs: DataFrame, new: str, measure: Callable[[Block], Sequence[pa.Array | np.ndarray]],
             keep: Sequence[str] = ("doc_id",), where: int | None = None) -> DataFrame:
    """The `keep` columns of every row, then `new` columns (a DDL string) that `measure` finds in its text.

    A kept column that has the name of a new one gives way to it. With `where`, only rows
    whose new column of that number is true are returned, without that column.
    """
    schema = StructType.fromDDL(new)
    names = schema.names
    keep = [c for c in dict.fromkeys(keep) if c not in names]
    source = docs.select(*dict.fromkeys(["text", *keep]))
    fields = [f for c in keep for f in source.schema if f.name == c]
    result = StructType(fields + [f for i, f in enumerate(schema) if i != where])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                own = batch.slice(block.first, block.rows)
                found = [x if isinstance(x, pa.Array) else pa.array(x) for x in measure(block)]
                wanted = found.pop(where) if where is not None else None
                out = pa.RecordBatch.from_arrays([*(own.column(c) for c in keep), *found], names=result.names)
                yield out if wanted is None else out.filter(wanted)

    return source.mapInArrow(run, result)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, _U)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers_to(n: int, base: int) -> np.ndarray:
    return _powers(1 << max(20, int(n).bit_length()), base)[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:end] for every span."""
    if not len(starts):
        return np.zeros(0, _U)
    total = np.zeros(len(data) + 1, _U)
    np.cumsum(_WEIGHTS[data] * _powers_to(len(data), _BASE), out=total[1:])
    value = (total[ends] - total[starts]) * _powers_to(len(data) + 1, _BASE_INVERSE)[starts]
    return mix(value + (ends - starts).astype(_U) * _U(0xD6E8FEB86659FD93))


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of marked bytes; no run crosses a row."""
    n = len(inside)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~cut[:-1]
    after = np.concatenate((inside[1:], [False])) & ~cut[1:]
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: runs of bytes other than ASCII white space."""
    return spans(~SPACE[block.data], block.offsets)


def lines(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the lines of every row, without their line feeds."""
    feeds = np.flatnonzero(block.data == 0x0A)
    starts = np.concatenate((block.offsets[:-1], feeds + 1))
    ends = np.concatenate((feeds, block.offsets[1:]))
    # a row's last line ends with the row, so both lists match once sorted by row and place
    key_start = np.concatenate((np.arange(block.rows), block.row_of(feeds)))
    key_end = np.concatenate((block.row_of(feeds), np.arange(block.rows)))
    return starts[np.lexsort((starts, key_start))], ends[np.lexsort((ends, key_end))]


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every `size` consecutive values; none if there are fewer."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, _U)
    out = np.zeros(n, _U)
    for j in range(size):
        out = out * _U(_BASE) + values[j:j + n]
    return mix(out)
