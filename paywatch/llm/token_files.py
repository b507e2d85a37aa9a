"""Token ids of a corpus as compressed files in document order, and reading them back."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from paywatch.llm import texts as X
from paywatch.llm.id_codec import CodedIds, decode_ids, encode_ids
from paywatch.llm.tokens import Encoder, default_tokenizer, share_tokenizer
from paywatch.session import work_folder

SEGMENT_IDS = 4_000_000
SEGMENT = (
    "part int, segment bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "used binary, shares binary, blocks array<binary>, sums array<bigint>"
)


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2, segment_ids: int = SEGMENT_IDS) -> None:
    """Encode all texts and write their ids to ``path`` in ascending ``doc_id`` order.

    Each document is followed by ``end_id``; a null text is empty.  A null
    ``doc_id`` comes first, and rows that share one stay together in any order.  The files
    are Parquet; each row is a segment of whole documents, closed after
    ``segment_ids`` ids, with its coded blocks.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer or default_tokenizer())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = Encoder(shared.value), TaskContext.get().partitionId(), 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def segment() -> pa.RecordBatch:
            ids = np.concatenate([h[2] for h in held])
            coded = encode_ids(ids)
            columns = [
                [part], [number], [len(ids)], [pa.concat_arrays([h[0] for h in held]).to_pylist()], [np.concatenate([h[1] for h in held])],
                [coded.used.astype("<u4").tobytes()], [coded.shares.astype("<u4").tobytes()], [coded.blocks], [coded.sums],
            ]
            kinds = [pa.int32(), *[pa.int64()] * 2, *[pa.list_(pa.int64())] * 2, *[pa.binary()] * 2, pa.list_(pa.binary()), pa.list_(pa.int64())]
            names = [c.split()[0] for c in SEGMENT.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in X.in_slices(batches):
            ids, offsets = encoder.encode(batch.column("text"), end_id)
            at = 0
            while at < batch.num_rows:
                room = segment_ids - sum(len(h[2]) for h in held)
                to = min(batch.num_rows, int(np.searchsorted(offsets, offsets[at] + room)))
                held.append((batch.column("doc_id").slice(at, to - at), np.diff(offsets[at : to + 1]), ids[offsets[at] : offsets[to]]))
                at = to
                if sum(len(h[2]) for h in held) >= segment_ids:
                    yield segment()
                    held, number = [], number + 1
        if held:
            yield segment()

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids`` and ``ids_crc32``.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    """
    files = spark.read.parquet(path)
    parts = sorted(map(tuple, files.groupBy("part").agg(F.sum("n_ids")).collect()))
    before = np.cumsum([0, *(n for _, n in parts)]).tolist()
    base = spark.createDataFrame([(p, b) for (p, _), b in zip(parts, before)], "part int, base bigint")
    inside = F.sum("n_ids").over(W.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    starts = files.select("part", "segment", "n_ids").withColumn("inside", inside).join(base, "part").select("part", "segment", (F.col("base") + F.col("inside")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                coded = CodedIds(np.frombuffer(row["used"], "<u4"), np.frombuffer(row["shares"], "<u4").astype(np.int64), row["blocks"], row["sums"])
                data = decode_ids(coded, row["n_ids"]).astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                texts = [data[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(row["lengths"], pa.int64()),
                        pa.array(texts, pa.binary()), pa.array([zlib.crc32(t) for t in texts], pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids", "ids_crc32"],
                )

    return files.join(starts, ["part", "segment"]).mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary, ids_crc32 bigint")


def token_file_digests(spark, folder: str) -> DataFrame:
    """Write the documents' token files to the shared work folder, and describe every document as read from them."""
    path = work_folder(spark, "token-files") + "/ids"
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return read_token_files(spark, path).drop("ids")
