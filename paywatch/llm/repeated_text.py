"""Removing long passages that occur more than once in a corpus.

Every string of ``length`` bytes is assigned to the smallest hash among its short
byte grams, so equal strings meet in one place wherever they stand.  There, a
suffix order of the gathered stretches puts equal strings side by side; the
previous and next smaller positions in that order tell whether a string has an
earlier match (its longest previous factor reaches ``length``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.llm import texts as X
from paywatch.session import materialize

GRAM = 50
# Stretches are matched in chunks of about this size; matching takes some hundred times as much memory.
CHUNK_BYTES = 1 << 20


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every full window of ``width`` values."""
    blocks = -(-len(values) // width)
    padded = np.concatenate([values, np.full(blocks * width - len(values), values[-1])]).reshape(blocks, width)
    left = pick.accumulate(padded, axis=1).ravel()
    right = pick.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return pick(right[:n], left[width - 1 : width - 1 + n])


def stretches(data: np.ndarray, length: int, hasher: X.SegmentHasher) -> tuple[np.ndarray, ...]:
    """Runs of string starts in one text that share their smallest gram: its hash, first start, last start, weight.

    The weight is 2 where that gram occurs again in this text, else 1.
    """
    sums = hasher.sums(data)
    begin = np.arange(len(data) - GRAM + 1)
    grams = hasher.hashes(sums, begin, begin + GRAM)
    least = _sliding(grams, length - GRAM + 1, np.minimum)
    change = np.flatnonzero(least[1:] != least[:-1]) + 1
    first = np.concatenate([[0], change])
    last = np.concatenate([change - 1, [len(least) - 1]])
    # A gram is the smallest of some string if no string around it has a smaller one.
    around = np.concatenate([np.zeros(length - GRAM, np.uint64), least, np.zeros(length - GRAM, np.uint64)])
    chosen = np.sort(grams[grams == _sliding(around, length - GRAM + 1, np.maximum)])
    twice = np.unique(chosen[1:][chosen[1:] == chosen[:-1]])
    keys = least[first]
    return keys, first, last, 1 + np.isin(keys, twice)


def _text_ids(df: DataFrame) -> DataFrame:
    return df.withColumns({"text_a": F.xxhash64("text"), "text_b": F.xxhash64(F.lit(7), "text"), "n_bytes": F.octet_length("text").cast("bigint")})


def _find_stretches(docs: DataFrame, length: int) -> DataFrame:
    """All stretches of each document as arrays."""

    def worker():
        hasher = X.SegmentHasher(51)

        def compute(batch: pa.RecordBatch) -> dict:
            data, offsets = X.byte_columns(batch.column("text"))
            found = [stretches(data[a:b], length, hasher) for a, b in zip(offsets[:-1], offsets[1:]) if b - a >= length]
            sizes = np.zeros(len(offsets) - 1, np.int64)
            sizes[np.diff(offsets) >= length] = [len(f[0]) for f in found]
            bounds = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            columns = [np.concatenate(c) if found else np.zeros(0, np.int64) for c in (zip(*found) if found else [[]] * 4)]
            keys, first, last, weight = (c.astype(np.uint64).view(np.int64) for c in columns)
            as_list = lambda x, kind: pa.ListArray.from_arrays(bounds, pa.array(x.astype(kind)))
            return {"keys": as_list(keys, np.int64), "first": as_list(first, np.int32), "last": as_list(last, np.int32), "weight": as_list(weight, np.int8)}

        return compute

    return X.with_columns(docs, {"keys": "array<bigint>", "first": "array<int>", "last": "array<int>", "weight": "array<tinyint>"}, worker).drop("text")


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text of each stretch, keyed by its smallest gram."""
    for batch in batches:
        data, offsets = X.byte_columns(batch.column("text"))
        lists = batch.column("runs")
        runs = lists.flatten()
        row = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
        key, first, last = (runs.field(i).to_numpy(zero_copy_only=False) for i in range(3))
        low, high = offsets[row] + first, offsets[row] + last + length
        for at in range(0, len(row), 20_000):
            part = slice(at, at + 20_000)
            pieces = [data[a:b].tobytes() for a, b in zip(low[part].tolist(), high[part].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[part]), batch.column("doc_id").take(pa.array(row[part])), pa.array(first[part].astype(np.int64)), pa.array(pieces, pa.binary())],
                ["key", "doc_id", "first", "piece"],
            )


def suffix_ranks(data: np.ndarray, depth: int) -> np.ndarray:
    """Rank of every suffix by its first ``depth`` bytes, by doubling; suffixes with the same start tie."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    packed = np.zeros(len(data), np.uint64)
    for k in range(8):
        packed = (packed << np.uint64(8)) | padded[k : k + len(data)]
    known = 8
    ranks = _ranked(packed)
    while known < depth:
        step = min(known, depth - known)
        ahead = np.zeros(len(data), np.uint64)
        ahead[: len(data) - step] = ranks[step:] + np.uint64(1)
        ranks = _ranked((ranks << np.uint64(32)) | ahead)
        known += step
    return ranks


def _ranked(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    ordered = values[order]
    new = np.zeros(len(values), np.uint64)
    new[1:] = ordered[1:] != ordered[:-1]
    out = np.empty(len(values), np.uint64)
    out[order] = np.cumsum(new)
    return out


def matched_starts(data: np.ndarray, starts: np.ndarray, length: int, keep_first: bool) -> np.ndarray:
    """Which ``starts`` begin a string of ``length`` bytes that another start, or an earlier one, begins as well.

    ``starts`` ascend, so the order of equal suffixes by position makes the
    neighbour before each its previous smaller position.
    """
    ranks = suffix_ranks(data, length)[starts]
    order = np.argsort(ranks, kind="stable")
    same = ranks[order][1:] == ranks[order][:-1]
    out = np.zeros(len(starts), bool)
    out[order[1:][same]] = True
    if not keep_first:
        out[order[:-1][same]] = True
    return out


def _match(length: int, keep_first: bool):
    def spans(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by([("doc_id", "ascending"), ("first", "ascending")]).combine_chunks()
        data, offsets = X.byte_columns(table["piece"].combine_chunks())
        counts = np.diff(offsets) - length + 1
        row = np.repeat(np.arange(len(counts)), counts)
        inner = np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
        hit = matched_starts(data, offsets[row] + inner, length, keep_first)
        row, inner = row[hit], inner[hit]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (inner[1:] != inner[:-1] + 1)
        cut = np.flatnonzero(new)
        end = np.concatenate([cut[1:], [len(row)]])[: len(cut)] - 1
        first = table["first"].to_numpy()
        return pa.RecordBatch.from_arrays(
            [table["doc_id"].combine_chunks().take(pa.array(row[cut])), pa.array(first[row[cut]] + inner[cut]), pa.array(first[row[cut]] + inner[end] + length)],
            ["doc_id", "begin", "end"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("key").to_numpy()
            _, offsets = X.byte_columns(batch.column("piece"))
            cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            if held and held[-1].column("key")[-1].as_py() != keys[0]:
                cuts = np.concatenate([[0], cuts])
            at = 0
            # Only a change of key may end a chunk: equal strings share a key.
            for cut in cuts.tolist():
                if size + offsets[cut] - offsets[at] >= CHUNK_BYTES:
                    yield spans(pa.Table.from_batches([*held, batch.slice(at, cut - at)]))
                    held, size, at = [], 0, cut
            held.append(batch.slice(at))
            size += offsets[-1] - offsets[at]
        if held:
            yield spans(pa.Table.from_batches(held))

    return run


def remove_repeated_text(docs: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """Remove all bytes within strings of ``length`` bytes that occur elsewhere, in any document.

    With ``keep_first`` the first occurrence stays (by ``doc_id``, then by
    position); without it every copy goes.  Strings are compared on the input,
    overlaps count, and matches never cross documents.  Returns ``doc_id``,
    ``kept`` (binary: cuts may fall within a character), ``n_bytes``,
    ``n_removed`` and ``n_spans``, the number of separate cuts.  A null text is
    empty; a null ``doc_id`` counts as the smallest.  Of rows that repeat a text, one
    with the smallest ``doc_id`` stands for all when they are searched.
    """
    docs = docs.select(F.coalesce(F.col("doc_id"), F.lit(-(2**63))).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    same_text = ["text_a", "text_b", "n_bytes"]
    found = materialize(_find_stretches(_text_ids(docs), length), "stretches")
    copies = materialize(
        found.where(F.col("n_bytes") >= length).groupBy(*same_text).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "text-copies"
    )
    single = found.join(copies.select("doc_id", *same_text), ["doc_id", *same_text]).dropDuplicates(["doc_id", *same_text])
    runs = single.select("doc_id", F.explode(F.arrays_zip("keys", "first", "last", "weight")).alias("r")).select("doc_id", "r.*")
    shared = runs.groupBy("keys").agg(F.sum("weight").alias("n")).where("n > 1").select("keys")
    wanted = materialize(runs.join(shared, "keys").groupBy("doc_id").agg(F.collect_list(F.struct("keys", "first", "last")).alias("runs")), "shared-stretches")
    pieces = X.mark_possible(docs, wanted.select("doc_id"), "doc_id").where("possible").join(wanted, "doc_id").mapInArrow(lambda b: _cut(b, length), "key bigint, doc_id bigint, first bigint, piece binary")
    matches = pieces.repartition("key").sortWithinPartitions("key").mapInArrow(_match(length, keep_first), "doc_id bigint, begin bigint, end bigint")
    spans = matches.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))

    plan = copies.withColumnRenamed("doc_id", "first_id").join(spans.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
    todo = found.select("doc_id", *same_text).distinct().join(plan, same_text).where("copies > 1 OR spans IS NOT NULL")
    all_of_it = F.array(F.struct(F.lit(0).cast("bigint").alias("begin"), F.col("n_bytes").alias("end")))
    gone = F.when((F.col("copies") > 1) & (F.lit(not keep_first) | (F.col("doc_id") != F.col("first_id"))), all_of_it).otherwise(F.col("spans"))
    cuts = materialize(todo.select("doc_id", "text_a", "text_b", gone.alias("spans")), "cuts")

    def worker():
        def compute(batch: pa.RecordBatch) -> dict:
            data, offsets = X.byte_columns(batch.column("text"))
            lists = batch.column("spans")
            bounds = lists.offsets.to_numpy()
            begin, end = (lists.flatten().field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            bounds = bounds - bounds[0]
            kept, removed, number = [], np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for i in range(batch.num_rows):
                own = data[offsets[i] : offsets[i + 1]]
                if bounds[i] == bounds[i + 1]:
                    kept.append(own.tobytes())
                    continue
                depth = np.zeros(len(own) + 1, np.int64)
                np.add.at(depth, begin[bounds[i] : bounds[i + 1]], 1)
                np.add.at(depth, end[bounds[i] : bounds[i + 1]], -1)
                out = np.cumsum(depth)[:-1] > 0
                removed[i], number[i] = out.sum(), out[0] + (out[1:] & ~out[:-1]).sum()
                kept.append(own[~out].tobytes())
            return {"kept": pa.array(kept, pa.binary()), "n_removed": pa.array(removed), "n_spans": pa.array(number)}

        return compute

    marked = _text_ids(X.mark_possible(docs, cuts.select("doc_id"), "doc_id"))
    whole = marked.where("NOT possible").withColumn("spans", F.lit(None).cast(cuts.schema["spans"].dataType))
    joined = marked.where("possible").join(cuts, ["doc_id", "text_a", "text_b"], "left").unionByName(whole)
    out = X.with_columns(joined, {"kept": "binary", "n_removed": "bigint", "n_spans": "bigint"}, worker)
    return out.select(F.when(F.col("doc_id") != -(2**63), F.col("doc_id")).alias("doc_id"), "kept", "n_bytes", "n_removed", "n_spans")


def repeated_text_report(spark, folder: str) -> DataFrame:
    """What removing every copy of repeated 200-byte strings leaves of each document."""
    out = remove_repeated_text(spark.read.parquet(f"{folder}/documents.parquet"), 200, keep_first=False)
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
