"""Compressing vectors to short codes, with exact integer arithmetic.

Vectors are cut into parts, and each part is replaced by the number of the nearest
entry in a small codebook that k-means fits for its position.  The distances from
every part to a few fixed pivots are computed once.  In each round, the distances
from the pivots to the entries bound from below how near an entry can be (the
triangle inequality); parts try entries in the order of those bounds and leave out
all that can't beat the best one found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.llm import texts as X
from paywatch.session import materialize

SCALE = 4096
# Squared distances of parts with components below this stay exact in 64 bits.
LARGEST = 1 << 26
PIVOTS = 4
# Parts whose distances are worked out together.
BLOCK = 1 << 15


def to_integers(values: np.ndarray) -> np.ndarray:
    return np.floor(values.astype(np.float64) * SCALE).astype(np.int64)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def nearest(parts: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest entry of ``book`` for each part (ties: the first), its squared distance, and how many distances that took."""
    between = np.sqrt(squared(pivots[:, None], book[None]).astype(np.float64))
    bound = np.zeros((len(parts), len(book)))
    for known, entry in zip(to_pivots.T.astype(np.float64), between):
        # Stored distances have 24 significant bits, so allow for their rounding.
        np.maximum(bound, np.abs(known[:, None] - entry) - (known[:, None] + entry) * 2.0**-22, out=bound)
    order = np.argsort(bound, axis=1, kind="stable")
    best = np.full(len(parts), -1)
    least = np.full(len(parts), np.iinfo(np.int64).max)
    left, evaluated = np.arange(len(parts)), 0
    for k in range(len(book)):
        entry = order[left, k]
        possible = bound[left, entry] ** 2 <= least[left]
        # Bounds rise along the order, so a part that can't gain here is done.
        left, entry = left[possible], entry[possible]
        if not len(left):
            break
        distance = squared(parts[left], book[entry])
        evaluated += len(left)
        better = (distance < least[left]) | ((distance == least[left]) & (entry < best[left]))
        best[left[better]], least[left[better]] = entry[better], distance[better]
    return best, least, evaluated


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.ascontiguousarray(X.byte_columns(column)[0]).view(kind).reshape(-1, width)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` is there and has finite components only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite)


def _prepared(kept: DataFrame, width: int, positions: int, pivots: np.ndarray) -> DataFrame:
    """Integer vectors and the distances from their parts to the pivots, both as packed arrays."""

    def worker():
        def compute(batch: pa.RecordBatch) -> dict:
            column = batch.column("embedding")
            values = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            if len(values) and np.abs(values).max() * SCALE >= LARGEST:
                raise ValueError(f"vectors must have components below {LARGEST // SCALE}")
            whole = to_integers(values)
            parts = whole.reshape(len(whole), positions, 1, -1)
            far = np.sqrt(squared(parts, pivots[None]).astype(np.float64)).astype(np.float32)
            pack = lambda rows: pa.array([r.tobytes() for r in rows], pa.binary())
            return {"whole": pack(whole), "to_pivots": pack(far)}

        return compute

    return X.with_columns(kept, {"whole": "binary", "to_pivots": "binary"}, worker)


def _assign(positions: int, width: int, pivots: np.ndarray, books: np.ndarray) -> Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A function from a batch to its parts, their entries and squared distances, each by row and position."""

    def run(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = _matrix(batch.column("whole"), np.int64, width).reshape(-1, positions, width // positions)
        known = _matrix(batch.column("to_pivots"), np.float32, positions * pivots.shape[1]).reshape(-1, positions, pivots.shape[1])
        entry, distance = np.empty((2, len(parts), positions), np.int64)
        for low in range(0, len(parts), BLOCK):
            own = slice(low, low + BLOCK)
            for p in range(positions):
                entry[own, p], distance[own, p], _ = nearest(parts[own, p], known[own, p], pivots[p], books[p])
        return parts, entry, distance

    return run


def _refined(prepared: DataFrame, positions: int, width: int, pivots: np.ndarray, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry moves to the mean of its parts, rounded down."""
    entries, size = books.shape[1], width // positions
    assign = _assign(positions, width, pivots, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((positions * entries, size + 1), np.int64)
        for batch in batches:
            parts, entry, _ = assign(batch)
            slot = (entry + np.arange(positions) * entries).ravel()
            total[:, size] += np.bincount(slot, minlength=len(total))
            order = np.argsort(slot, kind="stable")
            begin = np.flatnonzero(np.diff(slot[order], prepend=-1))
            if len(begin):
                total[slot[order][begin], :size] += np.add.reduceat(parts.reshape(-1, size)[order], begin, axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    sums = prepared.select("whole", "to_pivots").mapInArrow(run, "place bigint, value bigint")
    # One row per component of an entry, whatever the number of vectors.
    found = sums.groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")).cast("string").alias("value")).collect()
    total = np.zeros(positions * entries * (size + 1), object)
    for row in found:
        total[row.place] = int(row.value)
    total = total.reshape(positions, entries, size + 1)
    out = books.copy()
    for p, e in np.argwhere(total[:, :, size] > 0):
        out[p, e] = [t // total[p, e, size] for t in total[p, e, :size]]
    return out


def encode_vectors(vectors: DataFrame, positions: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (position, entry, component).

    Components are ``floor(4096 * x)``.  The codebooks start as the parts of the
    ``entries`` smallest ``vec_id`` (fewer vectors give fewer entries), and entries
    without parts stay.  Adds ``entry`` (array, one number per part) and ``error``
    (the parts' squared distances, summed) to the other columns, which replace any
    of those names.  Vectors that are null or hold null or non-finite components are
    left out; the others must share one length, a multiple of ``positions``, and stay
    below 16384 in each component.  Repeated rows each count.  Columns named ``whole``
    or ``to_pivots`` are dropped.
    """
    kept = usable_vectors(vectors)
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").select("embedding").limit(entries).collect()
    if not first:
        return kept.drop("embedding", "entry", "error").selectExpr("*", "CAST(NULL AS array<int>) AS entry", "0L AS error"), np.zeros((positions, 0, 0), np.int64)
    width = len(first[0].embedding)
    if width == 0 or width % positions or kept.where(F.size("embedding") != width).limit(1).count():
        raise ValueError(f"vectors must share one length that is a multiple of {positions}")
    books = to_integers(np.array([r.embedding for r in first])).reshape(len(first), positions, -1).swapaxes(0, 1)
    pivots = books[:, :PIVOTS]
    prepared = materialize(_prepared(kept, width, positions, pivots).drop("embedding", "entry", "error"), "vector-parts")
    for _ in range(rounds):
        books = _refined(prepared, positions, width, pivots, books)
    final = books

    def worker():
        assign = _assign(positions, width, pivots, final)

        def compute(batch: pa.RecordBatch) -> dict:
            _, entry, distance = assign(batch)
            ends = pa.array(np.arange(0, entry.size + 1, positions, dtype=np.int32))
            return {"entry": pa.ListArray.from_arrays(ends, pa.array(entry.ravel().astype(np.int32))), "error": pa.array(distance.sum(1))}

        return compute

    return X.with_columns(prepared, {"entry": "array<int>", "error": "bigint"}, worker).drop("whole", "to_pivots"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 over all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compressed_vectors(spark, folder: str) -> DataFrame:
    """Code and error of every usable vector, the error of all vectors with its label, and a digest of the codebooks."""
    coded, books = encode_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    coded = materialize(coded, "vector-codes")
    labels = coded.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("entry", lambda e: F.lower(F.lpad(F.hex(e), 2, "0"))), "")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("own"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
