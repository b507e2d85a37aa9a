"""Packing documents into training sequences of a fixed number of tokens.

Best fit in bulk rounds: documents and the gaps of open sequences are sorted by
size; all documents of a size take the next gap that is large enough, ranks
decide who gets which sequence, the gaps shrink, and the next round begins.
Sizes are at most the sequence length, so rounds work on counts per size, while
the documents themselves are ranked where they lie and never gathered.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from paywatch.llm import texts as X
from paywatch.llm.tokens import Encoder, default_tokenizer, share_tokenizer
from paywatch.session import materialize

SEQUENCE_TOKENS = 2048


def plan_rounds(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Match sizes to gaps: rows of (size, first rank, pieces, first sequence, offset).

    ``counts[s]`` is the number of pieces of size ``s``.  Pieces of a row go to
    as many consecutive sequences, at the same offset in each.
    """
    rows, sequences = [], 0
    gaps: list[int] = []
    bins: dict[int, list[tuple[int, int]]] = {}

    def give(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in bins:
                insort(gaps, gap)
                bins[gap] = []
            bins[gap].append((first, number))

    for size in range(capacity, 0, -1):
        left, rank = int(counts[size]), 0
        while left:
            place = bisect_left(gaps, size)
            if place == len(gaps):
                gap, first = capacity, sequences
                number = -(-left // (capacity // size))
                sequences += number
            else:
                gap = gaps[place]
                first, number = bins[gap].pop()
                if not bins[gap]:
                    del bins[gap], gaps[place]
            layers = gap // size
            used = min(number, -(-left // layers))
            give(gap, first + used, number - used)
            full = used
            for layer in range(layers):
                taken = min(used, left)
                if taken:
                    rows.append((size, rank, taken, first, capacity - gap + layer * size))
                give(gap - layer * size, first + taken, full - taken)
                rank, left, full = rank + taken, left - taken, taken
            give(gap - layers * size, first, full)
    return np.array(rows, np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens, each with its rank among equally long ones of its partition."""
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    kind = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, part = Encoder(shared.value), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in X.in_slices(batches):
            ids, offsets = encoder.encode(batch.column("text"), end_id)
            total = np.diff(offsets)
            number = -(-total // capacity)
            row = np.repeat(np.arange(len(total)), number)
            piece = np.arange(len(row)) - (np.cumsum(number) - number)[row]
            first = (total - 1) % capacity + 1
            start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
            length = np.where(piece == 0, first[row], capacity)
            ids, low = ids.astype("<u4", copy=False), offsets[row] + start
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(low.tolist(), (low + length).tolist())]
            order = np.argsort(length, kind="stable")
            again = np.arange(len(order)) - np.searchsorted(length[order], length[order])
            rank = np.empty(len(order), np.int64)
            rank[order] = again
            rank += seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                    pa.array(crc, pa.int64()), pa.array(np.full(len(row), part, np.int32)), pa.array(rank),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"],
            )

    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, part int, rank bigint"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Assign every document to training sequences of at most ``capacity`` tokens.

    A document is its token ids and ``end_id``; a null text is empty.  Only
    documents longer than a sequence are cut: into full pieces, after a first
    one that holds the rest.  Returns one row per piece: ``doc_id``, ``piece``,
    ``start`` and ``length`` in tokens, ``ids_crc32``, ``sequence_id`` and
    ``offset``, where the piece begins in its sequence.  Every row of ``docs`` is packed,
    also if its ``doc_id`` is null or repeated.
    """
    pieces = materialize(token_pieces(docs, tokenizer or default_tokenizer(), capacity, end_id), "pieces")
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(W.partitionBy("length").orderBy("part")) - F.col("n")
    ranks = per_part.select("length", "part", earlier.alias("earlier"))
    totals = per_part.groupBy("length").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(capacity + 1, np.int64)
    counts[totals["length"].to_numpy()] = totals["n"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(plan_rounds(counts, capacity))

    def worker():
        size, rank, _, sequence, offset = shared.value.T
        firsts = np.searchsorted(-size, -np.arange(capacity + 2))

        def compute(batch: pa.RecordBatch) -> dict:
            length, own = batch.column("length").to_numpy(), batch.column("rank").to_numpy() + batch.column("earlier").to_numpy()
            row = np.empty(len(length), np.int64)
            for n in np.unique(length):
                mine = length == n
                low, high = firsts[n], np.searchsorted(-size, -n, side="right")
                row[mine] = low + np.searchsorted(rank[low:high], own[mine], side="right") - 1
            return {"sequence_id": pa.array(sequence[row] + own - rank[row]), "offset": pa.array(offset[row])}

        return compute

    placed = X.with_columns(pieces.join(ranks, ["length", "part"]), {"sequence_id": "bigint", "offset": "bigint"}, worker)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(spark, folder: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
