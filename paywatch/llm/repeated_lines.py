"""Removing lines that many documents share.

Line hashes seen in several documents go into sharded minimal perfect hashes.
Each shard is a few compact arrays: a fingerprint, the number of documents and
the last document per line.  Documents probe those arrays; lines are never
joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.llm import texts as X
from paywatch.session import materialize

SHARD_LINES = 1_000_000
BROADCAST_BYTES = 64 << 20


class PerfectHash(NamedTuple):
    """Numbers a fixed set of 64-bit keys from 0 without gaps, in about three bits a key.

    Each level keeps the keys that have a bit of its array to themselves and
    passes the others on.  Other keys get any number or -1.
    """

    levels: np.ndarray
    bits: np.ndarray
    ranks: np.ndarray

    @staticmethod
    def build(keys: np.ndarray) -> PerfectHash | None:
        """None if keys repeat, which no number of levels can separate."""
        levels, parts = [], []
        while len(keys):
            if len(levels) == 64:
                return None
            size = -(-3 * len(keys) // 128) * 64
            place = X.mix(keys + X.salt(len(levels) + 1)) % np.uint64(size)
            count = np.bincount(place.astype(np.int64), minlength=size)
            parts.append(np.packbits(count == 1, bitorder="little").view(np.uint64))
            levels.append(size)
            keys = keys[count[place.astype(np.int64)] > 1]
        bits = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        ranks = np.cumsum(np.bitwise_count(bits), dtype=np.uint32) - np.bitwise_count(bits)
        return PerfectHash(np.array(levels, np.int64), bits, ranks.astype(np.uint32))

    def number(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, np.int64)
        left, before = np.arange(len(keys)), 0
        for level, size in enumerate(self.levels):
            place = (X.mix(keys[left] + X.salt(level + 1)) % np.uint64(size)).astype(np.int64) + before
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            lower = word[hit] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            out[left[hit]] = self.ranks[place[hit] >> 6] + np.bitwise_count(lower)
            left, before = left[~hit], before + int(size)
        return out


class Lines(NamedTuple):
    """The lines of a batch: where each stands, its row, and a 128-bit hash of its key if that is long enough."""

    starts: list[np.ndarray]
    ends: list[np.ndarray]
    row: np.ndarray
    eligible: np.ndarray
    a: np.ndarray
    b: np.ndarray


class LineReader:
    """Splits texts into lines and hashes their keys: stripped of outer spaces, A-Z lower-cased."""

    def __init__(self, min_chars: int):
        self.min_chars = min_chars
        self.hashers = X.SegmentHasher(11, True), X.SegmentHasher(12, True)

    def read(self, column: pa.Array) -> Lines:
        parts: list[list[np.ndarray]] = [[] for _ in range(6)]
        for at, _, data, offsets in X.slices(column):
            starts, ends, row = X.lines(data, offsets)
            solid = np.flatnonzero(~X.IS_SPACE[data])
            first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
            blank = first == last
            ends_at = np.append(solid, 0)
            low, high = np.where(blank, 0, ends_at[np.where(blank, 0, first)]), np.where(blank, 0, ends_at[last - 1] + 1)
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            eligible = (chars[high] - chars[low] >= self.min_chars) & ~blank
            for out, new in zip(parts, [starts, ends, row + at, eligible, *(h.hashes(h.sums(data), low, high) for h in self.hashers)]):
                out.append(new)
        join = lambda x, kind: np.concatenate(x) if x else np.zeros(0, kind)
        return Lines(parts[0], parts[1], *(join(p, k) for p, k in zip(parts[2:], (np.int64, bool, np.uint64, np.uint64))))


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("doc_id").cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)


def line_counts(docs: DataFrame, min_chars: int) -> DataFrame:
    """Per line key: in how many documents it occurs and the largest ``doc_id`` among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = LineReader(min_chars)
        for batch in batches:
            lines = reader.read(batch.column("text"))
            a, b, row = (x[lines.eligible] for x in (lines.a, lines.b, lines.row))
            order = np.lexsort((row, b, a))
            a, b, row = a[order], b[order], row[order]
            new = np.ones(len(a), bool)
            new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
            once = new.copy()
            once[1:] |= row[1:] != row[:-1]
            cut = np.flatnonzero(new)
            if len(cut):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(X.as_signed(a[cut])), pa.array(X.as_signed(b[cut])),
                        pa.array(np.add.reduceat(once.astype(np.int64), cut)), pa.array(np.maximum.reduceat(_ids(batch)[row], cut)),
                    ],
                    ["a", "b", "docs", "last"],
                )

    seen = docs.select("doc_id", "text").mapInArrow(run, "a bigint, b bigint, docs bigint, last bigint")
    return seen.groupBy("a", "b").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))


def _build_shard(table: pa.Table) -> pa.Table:
    a, b = (table[c].to_numpy().view(np.uint64) for c in ("a", "b"))
    seed, index = 0, None
    while index is None:
        seed += 1
        keys = X.mix(a + X.salt(seed) * b)
        index = PerfectHash.build(keys)
    place = index.number(keys)
    arrays = {"fingerprints": b, "docs": np.minimum(table["docs"].to_numpy(), 2**32 - 1).astype(np.uint32), "last": table["last"].to_numpy()}
    out = {"shard": table["shard"][:1], "seed": pa.array([seed])}
    out |= {k: pa.array([v.tobytes()], pa.binary()) for k, v in index._asdict().items()}
    for name, values in arrays.items():
        placed = np.empty_like(values)
        placed[place] = values
        out[name] = pa.array([placed.tobytes()], pa.binary())
    return pa.table(out)


SHARD_KINDS = {"levels": np.int64, "bits": np.uint64, "ranks": np.uint32, "fingerprints": np.uint64, "docs": np.uint32, "last": np.int64}
SHARD_SCHEMA = "shard bigint, seed bigint, " + ", ".join(f"{k} binary" for k in SHARD_KINDS)


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents, except in the largest ``doc_id`` that holds them.

    Lines are split at ``\\n``; a line's key drops outer spaces and the case of
    A-Z and needs ``min_chars`` code points.  Returns ``docs`` with the
    shortened ``text`` and the columns ``n_lines`` (before) and ``n_dropped``,
    which replace any of the same name.  A null text stays null and counts one
    empty line.  Each row counts as a document; rows that share the largest
    ``doc_id`` all keep the line, and a null ``doc_id`` is below all others.

    The index is broadcast in parts of at most ``broadcast_bytes``; a larger
    one takes several passes over the documents.
    """
    spark = docs.sparkSession
    repeated = materialize(line_counts(docs, min_chars).where(F.col("docs") >= min_docs), "repeated-lines")
    shards = max(1, -(-repeated.count() // min(SHARD_LINES, broadcast_bytes // 24)))
    index = materialize(
        repeated.withColumn("shard", F.pmod(F.xxhash64("b"), F.lit(shards))).groupBy("shard").applyInArrow(_build_shard, SHARD_SCHEMA),
        "line-index",
    )
    per_pass = max(1, broadcast_bytes // 24 // SHARD_LINES)
    out = docs.withColumns({"n_lines": F.lit(None).cast("bigint"), "n_dropped": F.lit(0).cast("bigint")})
    for low in range(0, shards, per_pass):
        rows = index.where(F.col("shard").between(low, low + per_pass - 1)).toArrow().to_pylist()
        held = spark.sparkContext.broadcast(rows)
        out = _probe(out, held, min_chars, min_docs)
        if low + per_pass < shards:
            out = materialize(out, "shortened")
            held.unpersist()
    return out


def _probe(docs: DataFrame, held, min_chars: int, min_docs: int) -> DataFrame:
    kind = dict(docs.dtypes)["text"]

    def worker():
        reader = LineReader(min_chars)
        shards = [{k: np.frombuffer(row[k], t) for k, t in SHARD_KINDS.items()} | {"seed": row["seed"]} for row in held.value]

        def compute(batch: pa.RecordBatch) -> dict:
            column = batch.column("text")
            lines, ids = reader.read(column), _ids(batch)
            drop = np.zeros(len(lines.row), bool)
            for shard in shards:
                left = np.flatnonzero(lines.eligible & ~drop)
                a, b = lines.a[left], lines.b[left]
                place = PerfectHash(shard["levels"], shard["bits"], shard["ranks"]).number(X.mix(a + X.salt(shard["seed"]) * b))
                known = (place >= 0) & (shard["fingerprints"][place] == b)
                left, place = left[known], place[known]
                drop[left] = (shard["docs"][place] >= min_docs) & (shard["last"][place] != ids[lines.row[left]])
            dropped = np.bincount(lines.row[drop], minlength=len(column))
            count = pa.array(np.bincount(lines.row, minlength=len(column)))
            before = batch.column("n_lines")
            return {
                "text": _without(column, lines, drop, dropped > 0),
                "n_lines": before if before.null_count == 0 else count,
                "n_dropped": pa.array(batch.column("n_dropped").to_numpy() + dropped),
            }

        return compute

    out = X.with_columns(docs, {"text": kind, "n_lines": "bigint", "n_dropped": "bigint"}, worker)
    return out.select(*docs.columns)


def _without(column: pa.Array, lines: Lines, drop: np.ndarray, changed: np.ndarray) -> pa.Array:
    """The texts without the dropped lines."""
    if not changed.any():
        return column
    out, first = [], 0
    for (at, to, data, offsets), starts, ends in zip(X.slices(column), lines.starts, lines.ends):
        bounds = np.searchsorted(lines.row[first : first + len(starts)], np.arange(at, to + 1))
        for i in np.flatnonzero(changed[at:to]):
            own = slice(bounds[i], bounds[i + 1])
            kept = ~drop[first : first + len(starts)][own]
            out.append(b"\n".join(data[s:e].tobytes() for s, e in zip(starts[own][kept], ends[own][kept])))
        first += len(starts)
    return pa.compute.replace_with_mask(column, pa.array(changed), pa.array(out, pa.binary()).cast(column.type))


def line_report(spark, folder: str) -> DataFrame:
    """Lines and dropped lines of every document, with a digest of what is left."""
    out = drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
