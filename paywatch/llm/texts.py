"""Text columns as byte arrays, so that tasks work on whole Arrow batches at once.

A slice holds the UTF-8 bytes of consecutive rows and the offset at which each
row begins.  Words, lines and their 64-bit hashes come from a few NumPy passes
over those bytes; no text is cut and no Python loop runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20

IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
TO_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def byte_columns(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and row offsets of a string or binary column; nulls count as empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if large else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole rows of about ``max_bytes``: first row, end row, bytes, offsets.

    A row longer than ``max_bytes`` makes a slice of its own.
    """
    data, offsets = byte_columns(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def in_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of ``column``, for work that needs far more memory than its text."""
    for batch in batches:
        for at, to, _, _ in slices(batch.column(column)):
            yield batch.slice(at, to - at)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def salt(k: int) -> np.uint64:
    """The k-th of a series of well-spread constants."""
    return np.uint64(k * 0x9E3779B97F4A7C15 % 2**64)


class SegmentHasher:
    """64-bit hashes of any segments of a byte array from one running sum.

    The sum weighs byte ``i`` with ``base**i`` modulo 2**64; a segment's hash is
    the difference of two sums, divided by ``base**start``.  Equal segments hash
    alike wherever they stand.
    """

    def __init__(self, seed: int = 1, fold_case: bool = False):
        random = np.random.Generator(np.random.PCG64(seed))
        self.table = random.integers(0, 2**64, 256, dtype=np.uint64)
        if fold_case:
            self.table = self.table[TO_LOWER]
        self.base = int(random.integers(0, 2**61)) * 8 + 5
        self.powers = self.inverses = np.ones(1, np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        if len(self.powers) <= len(data):
            n = max(2 * len(self.powers), len(data) + 1, SLICE_BYTES + 1)
            for name, base in (("powers", self.base), ("inverses", pow(self.base, -1, 2**64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.table[data] * self.powers[: len(data)], out=out[1:])
        return out

    def hashes(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, part_of_word: np.ndarray = ~IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of word bytes (any but spaces), and the first word of each row (with a final end)."""
    inside = part_of_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line split at ``\\n``, and the row it belongs to; an empty row is one empty line."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([offsets[1:], breaks]))
    per_row = 1 + np.diff(np.searchsorted(breaks, offsets))
    return starts, ends, np.repeat(np.arange(len(offsets) - 1), per_row)


def shingles(word_hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a row, its row and its first word.

    A row with fewer words gives its whole sequence as one shingle; a row without words gives none.
    """
    count = np.diff(first)
    if not len(word_hashes):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(count)), count)
    left = first[1:][row] - np.arange(len(word_hashes))
    padded = np.concatenate([word_hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(word_hashes), np.uint64)
    for k in range(size):
        part = mix(padded[k : k + len(word_hashes)] + salt(2 * k + 1))
        total += np.where(left > k, part, np.uint64(0))
    whole = (left >= size) | ((count[row] < size) & (left == count[row]))
    return mix(total[whole]), row[whole], np.flatnonzero(whole)


def as_signed(h: np.ndarray) -> np.ndarray:
    return h.view(np.int64)


def with_columns(df: DataFrame, columns: dict[str, str], worker: Callable[[], Callable[[pa.RecordBatch], dict]]) -> DataFrame:
    """Add columns computed from whole Arrow batches.

    ``worker`` runs once per task and returns the function that maps a batch to
    its new columns.  All other columns stay as they are; one of the same name
    as a new column is replaced.
    """
    new = T.StructType.fromDDL(", ".join(f"`{k}` {v}" for k, v in columns.items()))
    taken = {k.lower() for k in columns}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken]
    places = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in taken]
    names = [f.name for f in kept] + list(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = worker()
        for batch in batches:
            out = compute(batch)
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in places] + [out[k] for k in columns], names)

    return df.mapInArrow(run, T.StructType(kept + new.fields))


FILTER_BITS = 1 << 24


def mark_possible(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Add ``possible``: false only for rows whose ``key`` isn't among ``ids`` (one column).

    Rows ruled out need no shuffle to be joined with ``ids``.  The bit array
    behind it has a fixed size, so with very many ids it rules out fewer rows.
    """
    place = lambda c: F.pmod(F.xxhash64(F.col(c).cast("bigint")), F.lit(FILTER_BITS)) + 1
    name = ids.columns[0]
    found = ids.select(place(name).alias("p")).groupBy(F.bitmap_bucket_number("p").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")
    )
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in found.toLocalIterator():
        bits[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    shared = df.sparkSession.sparkContext.broadcast(bits.ravel())

    def worker():
        def compute(batch: pa.RecordBatch) -> dict:
            at = batch.column("possible").to_numpy() - 1
            return {"possible": pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)}

        return compute

    return with_columns(df.withColumn("possible", place(key)), {"possible": "boolean"}, worker)
