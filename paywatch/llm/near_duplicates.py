"""Near-duplicate documents: an exact Jaccard join on word shingles, by groups.

Two documents link when their sets of shingles overlap by at least
``similarity`` (intersection over union).  Sets are ordered by shingle hash and
cut into ranges, more of them than two linked sets can differ in elements, so
linked documents agree on at least one whole range, and differ little in the
ranges after it.  Documents with the same range content and size band form a
group.  Those of a group that may also agree on the next ranges become
candidates; their links merge into clusters, and only then are members expanded
and verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.llm import texts as X
from paywatch.llm.components import component_labels
from paywatch.session import materialize

BLOCK_ROWS = 4000
BLOCK_SHINGLES = 4_000_000
# Text hashed at a time; its arrays take some fifty times as much.
HASHED_BYTES = 1 << 18
# Group keys that one task sorts.
BUCKET_KEYS = 1_000_000
# Ranges after a shared one that are sketched; of linked sets, some pair of sketches differs in no more bits.
NEXT_RANGES = 8
# Members of a group that are compared pair by pair; larger groups are searched.
PAIRED_MEMBERS = 32


def shingle_sets(column: pa.Array, size: int, hasher: X.SegmentHasher) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each slice of texts: its first row, the sorted distinct shingles of all rows, and the bounds per row."""
    for at, to, data, offsets in X.slices(column, HASHED_BYTES):
        starts, ends, first = X.words(data, offsets)
        values, row, _ = X.shingles(hasher.hashes(hasher.sums(data), starts, ends), first, size)
        order = np.lexsort((values, row))
        values, row = values[order], row[order]
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
        values, row = values[new], row[new]
        yield at, values, np.searchsorted(row, np.arange(to - at + 1))


def size_bands(largest: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Upper size of each band, and how many elements two linked sets may differ in when the smaller is in it.

    A set links only with sets of its own band and the two beside it.
    """
    uppers = [0]
    while uppers[-1] < largest:
        uppers.append((uppers[-1] + 1) * 100 // percent)
    uppers = np.array(uppers, np.int64)
    return uppers, uppers * (100 - percent) // percent


def range_groups(values: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Group keys of every set, with the set each belongs to."""
    keys, _, rows = sketched_groups(values, bounds, percent)
    return keys, rows


def sketched_groups(values: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group keys of every set, a sketch of what follows each range, and the set each belongs to.

    A set takes part in its own size band and in the one below.  Empty ranges
    give no key; where so many are empty that the others might all differ, the
    set joins one group kept for such sets in its band.

    The ranges of a band form a ring.  A sketch has 64 bits and each element of
    the next ``NEXT_RANGES`` ranges flips one, so two sketches differ in no more
    bits than the sets differ in elements there.  Linked sets have fewer
    differences and ranges empty in both than ranges.  So on the ring there is a
    place from which every run of ranges has fewer of them than its length: they
    share the range there, and their sketches differ in at most ``NEXT_RANGES`` bits.
    """
    sizes = np.diff(bounds)
    uppers, differ = size_bands(int(sizes.max(initial=0)), percent)
    own = np.searchsorted(uppers, sizes)
    spread = X.mix(values ^ np.uint64(0x5851F42D4C957F2D))
    flips = np.uint64(1) << (spread & np.uint64(63))
    whole = np.zeros(len(sizes), np.uint64)
    whole[sizes > 0] = np.bitwise_xor.reduceat(flips, bounds[:-1][sizes > 0]) if len(values) else 0
    keys, sketches, rows = [], [], []
    for down in (0, 1):
        band = own - down
        used = np.flatnonzero((band >= 1) & (sizes > 0))
        ranges = differ[np.maximum(band, 0)] + 1
        # Spare ranges for those that stay empty: one random set in a thousand has more of them.
        ranges = ranges + np.where(ranges > 1, 2 + ranges // 6, 0)
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = ((values >> np.uint64(32)) * ranges.astype(np.uint64)[row]) >> np.uint64(32)
        cut = np.ones(len(values), bool)
        cut[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1])
        cut = np.flatnonzero(cut)
        if not len(cut):
            continue
        content = np.add.reduceat(spread, cut)
        row, place = row[cut], place[cut]
        label = place + band[row].astype(np.uint64) * np.uint64(1 << 32)
        filled = np.bincount(row, minlength=len(sizes))
        keep = band[row] >= 1
        keys.append(X.mix(content + X.mix(label + np.uint64(1)))[keep])
        sketches.append(_next_ranges(np.bitwise_xor.reduceat(flips, cut), row, place.astype(np.int64), filled, ranges)[keep])
        rows.append(row[keep])
        sparse = used[filled[used] <= differ[band[used]]]
        keys.append(X.mix(band[sparse].astype(np.uint64) + np.uint64(0xA5A5 << 40)))
        # Small sets differ in so few elements that a sketch of the whole set tells them apart.
        sketches.append(np.where(differ[band[sparse]] <= NEXT_RANGES, whole[sparse], np.uint64(0)))
        rows.append(sparse)
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys, sketches, rows = np.concatenate(keys), np.concatenate(sketches), np.concatenate(rows)
    order = np.argsort(rows, kind="stable")
    return keys[order], sketches[order], rows[order]


def _next_ranges(flips: np.ndarray, row: np.ndarray, place: np.ndarray, filled: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """For each filled range, the combined ``flips`` of the ``NEXT_RANGES`` ranges after it on its set's ring."""
    upto = np.zeros(len(flips) + 1, np.uint64)
    np.bitwise_xor.accumulate(flips, out=upto[1:])
    at = row * (1 << 32) + place
    last = place + np.minimum(NEXT_RANGES, ranges[row] - 1)
    begin = (np.cumsum(filled) - filled)[row]
    over = last - ranges[row]
    straight = np.searchsorted(at, row * (1 << 32) + np.minimum(last, ranges[row] - 1), side="right")
    around = np.where(over >= 0, np.searchsorted(at, row * (1 << 32) + over, side="right"), begin)
    return upto[straight] ^ upto[1:] ^ upto[around] ^ upto[begin]


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per document: number of distinct shingles and a 128-bit hash of the set."""

    def worker():
        hasher = X.SegmentHasher(fold_case=True)

        def compute(batch: pa.RecordBatch) -> dict:
            n, hashes = [], ([], [])
            for _, values, bounds in shingle_sets(batch.column("text"), size, hasher):
                n.append(np.diff(bounds))
                for k, part in enumerate(hashes):
                    total = np.zeros(len(values) + 1, np.uint64)
                    np.cumsum(X.mix(values + X.salt(k + 1)), out=total[1:])
                    part.append(total[bounds[1:]] - total[bounds[:-1]])
            join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
            return {
                "n_shingles": pa.array(join(n, np.int64)),
                "set_a": pa.array(X.as_signed(join(hashes[0], np.uint64))),
                "set_b": pa.array(X.as_signed(join(hashes[1], np.uint64))),
            }

        return compute

    columns = {"n_shingles": "bigint", "set_a": "bigint", "set_b": "bigint"}
    return X.with_columns(docs.select("doc_id", "text"), columns, worker).drop("text")


def _first_of_each(keys: np.ndarray, sketches: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places that are the first (by node) of their key and sketch, in order of these, and for every place that node."""
    order = np.lexsort((nodes, sketches, keys))
    begins = np.ones(len(keys), bool)
    begins[1:] = (keys[order][1:] != keys[order][:-1]) | (sketches[order][1:] != sketches[order][:-1])
    head = np.empty_like(nodes)
    head[order] = nodes[order][np.maximum.accumulate(np.where(begins, np.arange(len(keys)), 0))]
    return order[begins], head


def _links(a: np.ndarray, b: np.ndarray) -> pa.Table:
    return pa.table({"a": a[a != b], "b": b[a != b]}).group_by(["a", "b"]).aggregate([])


def near_sketches(keys: np.ndarray, sketches: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all nodes of a key whose sketches differ in at most ``NEXT_RANGES`` bits; ``keys`` are sorted."""
    start = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
    size = np.diff(np.append(start, len(keys)))
    a, b = [nodes[:0]], [nodes[:0]]
    left = np.repeat(np.where(size <= PAIRED_MEMBERS, start + size, 0), size)
    at = np.arange(len(keys))
    for step in range(1, PAIRED_MEMBERS):
        at = at[at + step < left[at]]
        near = at[np.bitwise_count(sketches[at] ^ sketches[at + step]) <= NEXT_RANGES]
        a.append(nodes[near])
        b.append(nodes[near + step])
    for first, n in zip(start[size > PAIRED_MEMBERS], size[size > PAIRED_MEMBERS]):
        # Each member found is compared only with those not yet reached, so near copies cost little.
        sketch, node = sketches[first : first + n], nodes[first : first + n]
        while len(node):
            head, queue = node[0], [sketch[:1]]
            sketch, node = sketch[1:], node[1:]
            while queue and len(node):
                found = queue.pop()
                near = np.bitwise_count(sketch ^ found[-1]) <= NEXT_RANGES
                if len(found) > 1:
                    queue.append(found[:-1])
                if near.any():
                    a.append(node[near])
                    b.append(np.full(len(a[-1]), head))
                    queue.append(sketch[near])
                    sketch, node = sketch[~near], node[~near]
    return np.concatenate(a), np.concatenate(b)


def shared_keys(docs: DataFrame, size: int, percent: int, buckets: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all documents which share a group key and have sketches near each other.

    Keys travel packed, a row per slice and bucket.  Where several documents of a
    slice have a key and sketch, only one goes on under it and the others are linked
    to it at once, so that copies add one entry per slice.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = X.SegmentHasher(fold_case=True)
        for batch in X.in_slices(batches):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            parts = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
            for at, values, bounds in shingle_sets(batch.column("text"), size, hasher):
                own, sketches, row = sketched_groups(values, bounds, percent)
                parts.append((own, sketches, ids[row + at]))
            keys, sketches, nodes = (np.concatenate(p) for p in zip(*parts))
            # In order of their keys, and so of their buckets.
            order, head = _first_of_each(keys, sketches, nodes)
            done = _links(nodes, head)
            bucket = (keys[order] >> np.uint64(32)).astype(np.int64) * buckets >> 32
            cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(order))
            packed = [[x[order[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:])] for x in (keys, sketches, nodes)]
            own = bucket[cuts[:-1]].tolist()
            if done.num_rows:
                # Finished links need no key.
                own.append(int(done["a"][0].as_py()) % buckets)
                for column, links in zip(packed, (None, done["a"].to_numpy().tobytes(), done["b"].to_numpy().tobytes())):
                    column.append(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.int64()), *(pa.array(p, pa.binary()) for p in packed)], ["bucket", "keys", "sketches", "nodes"]
            )

    def unpack(table: pa.Table) -> pa.Table:
        open_, done = table.filter(pc.is_valid(table["keys"])), table.filter(pc.is_null(table["keys"]))
        join = lambda column, kind: np.frombuffer(b"".join(column.to_pylist()), kind)
        keys, sketches, nodes = (join(open_[c], kind) for c, kind in (("keys", np.uint64), ("sketches", np.uint64), ("nodes", np.int64)))
        order, head = _first_of_each(keys, sketches, nodes)
        a, b = near_sketches(keys[order], sketches[order], nodes[order])
        return _links(np.concatenate([nodes, a, join(done["sketches"], np.int64)]), np.concatenate([head, b, join(done["nodes"], np.int64)]))

    named = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    packed = named.mapInArrow(pack, "bucket bigint, keys binary, sketches binary, nodes binary")
    return packed.groupBy("bucket").applyInArrow(unpack, "a bigint, b bigint")


def link_sets(values: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first member of its component under the similarity links.

    Searches from one set at a time and compares it only with sets not yet
    reached, so a large group of near copies costs far less than all its pairs.
    """
    n = len(bounds) - 1
    root = np.full(n, -1)
    codes, values = np.unique(values, return_inverse=True)
    marked = np.zeros(len(codes), bool)
    sizes = np.diff(bounds)
    open_rows = np.arange(n)
    elements, starts = values, bounds[:-1]
    queue: list[int] = []
    for first in range(n):
        if root[first] >= 0:
            continue
        root[first] = first
        queue = [first]
        while queue and len(open_rows):
            live = root[open_rows] < 0
            if live.sum() < 0.7 * len(open_rows):
                picked = np.repeat(live, sizes[open_rows])
                open_rows, elements = open_rows[live], elements[picked]
                starts = np.concatenate([[0], np.cumsum(sizes[open_rows])])[:-1]
                if not len(open_rows):
                    break
            at = queue.pop()
            own = values[bounds[at] : bounds[at + 1]]
            marked[own] = True
            both = np.add.reduceat(marked[elements], starts, dtype=np.int64)
            marked[own] = False
            union = sizes[open_rows] + sizes[at] - both
            hit = open_rows[(100 * both >= percent * union) & (root[open_rows] < 0)]
            root[hit] = first
            queue.extend(hit.tolist())
    return root


def _verify(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(table: pa.Table) -> pa.RecordBatch:
            table = table.combine_chunks()
            values, offsets = X.byte_columns(table["shingles"].combine_chunks())
            values, bounds = np.ascontiguousarray(values).view(np.uint64), offsets // 8
            node, task = table["node"].to_numpy(), table["task"].to_numpy()
            cuts = np.flatnonzero(np.concatenate([[True], task[1:] != task[:-1], [True]]))
            root = np.arange(len(node))
            for a, b in zip(cuts[:-1], cuts[1:]):
                root[a:b] = a + link_sets(values[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a], percent)
            linked = root != np.arange(len(node))
            return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            task = batch.column("task").to_numpy()
            others = np.flatnonzero(task != task[-1])
            if len(others):
                yield links(pa.Table.from_batches([*held, batch.slice(0, int(others[-1]) + 1)]))
                held = [batch.slice(int(others[-1]) + 1)]
            elif held and held[-1].column("task")[0].as_py() != task[0]:
                yield links(pa.Table.from_batches(held))
                held = [batch]
            else:
                held.append(batch)
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def _with_sets(docs: DataFrame, size: int) -> DataFrame:
    def worker():
        hasher = X.SegmentHasher(fold_case=True)

        def compute(batch: pa.RecordBatch) -> dict:
            out = []
            for _, values, bounds in shingle_sets(batch.column("text"), size, hasher):
                out += [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            return {"shingles": pa.array(out, pa.binary())}

        return compute

    return X.with_columns(docs, {"shingles": "binary"}, worker).drop("text")


def near_duplicate_components(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Group documents into components of near duplicates.

    A-Z are lower-cased and words are runs of non-space characters.  A
    document's set holds its distinct runs of ``shingle_words`` words; a shorter
    text gives its whole word sequence as the one element.  Documents link when
    ``100 * intersection >= min_percent * union``.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` reachable by links.  A null or blank text has no shingles and is
    its own component.  Rows that repeat a ``doc_id`` count as one node and
    come back as often as they occur; rows with a null ``doc_id`` link to
    nothing and have a null component.  All other columns are ignored.

    Clusters above ``block_rows`` members or ``BLOCK_SHINGLES`` shingles are compared
    as pairs of blocks, so no task holds more than two blocks.
    """
    found = materialize(signatures(docs, shingle_words), "signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = found.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same_set).agg(F.min("doc_id").alias("node"))
    shingles = found.agg(F.sum("n_shingles")).first()[0] or 0
    # All but the smallest sets have fewer keys than shingles.
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-shingles // BUCKET_KEYS))
    linked = component_labels(shared_keys(docs, shingle_words, min_percent, buckets))
    # Of documents with equal sets, one is compared with the others.
    candidates = materialize(linked.join(classes.select("node", "n_shingles"), "node"), "candidates")
    blocks = F.ceil(F.greatest(F.count("*") / block_rows, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    counts = candidates.groupBy("component").agg(F.count("*").alias("members"), blocks.alias("blocks")).where("members > 1").drop("members")
    members = candidates.drop("n_shingles").join(counts, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    texts = X.mark_possible(docs.select(F.col("doc_id").alias("node"), "text"), members.select("node"), "node").where("possible")
    sets = _with_sets(texts.join(members, "node"), shingle_words)
    # A pair of blocks covers what lies within each, so only a single block is compared with itself.
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (other != F.col("block")) | (F.col("blocks") == 1))
    pairs = F.transform(others, lambda other: F.xxhash64("component", F.least("block", other), F.greatest("block", other)))
    work = sets.select("node", "shingles", F.explode(pairs).alias("task")).repartition("task").sortWithinPartitions("task")
    linked = component_labels(work.mapInArrow(_verify(min_percent), "a bigint, b bigint"))

    own = classes.join(linked, "node", "left").select(*same_set, F.coalesce("component", "node").alias("class_component"))
    return found.join(own, same_set, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("class_component", "doc_id")).alias("component_id"),
    )


def trigram_components(spark, folder: str) -> DataFrame:
    """Components of documents whose three-word shingles overlap by 90 percent or more."""
    return near_duplicate_components(spark.read.parquet(f"{folder}/documents.parquet"), 3, 90)


def keep_first_of_each(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """The documents that have the smallest ``doc_id`` of their component, and those without ``doc_id``."""
    found = near_duplicate_components(docs, shingle_words, min_percent)
    later = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)
