"""Web pages as Zstandard-compressed WARC archives, written and read by Spark.

Every record is a Zstandard frame of its own.  An archive begins with a skippable
frame that holds the dictionary its records share, so each file can be read alone.
Pages whose payload an earlier page already has become short ``revisit`` records.

Spark's text writer puts a separator after each row.  Here the separator is an empty
skippable frame, which decoders pass over, so that archives are plain ``.zst`` streams
in any store that Spark can write to.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch.session import work_folder

FRAME_MAGIC = 0xFD2FB528
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Rows returned by the reader are handed on once they hold this much payload.
BATCH_BYTES = 4 << 20

RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def digest32(payload: bytes) -> str:
    """SHA-1 as upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?[0-9]+)>", record_id or "")
    return int(found[1]) if found else None


def _headers(first: str, fields: dict[str, object]) -> bytes:
    return "".join([first, "\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode()


def build_record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One WARC record of an HTTP response; with ``first``, the page that has the payload, a revisit of it."""
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        # A header can't hold line breaks or other control characters.
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7F]", lambda c: f"%{ord(c[0]):02X}", url or _record_id(page_id)[1:-1]),
        "WARC-Payload-Digest": f"sha1:{digest32(payload)}",
    }
    if first is not None:
        fields |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": _record_id(first)}
    block = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block += payload if first is None else b""
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return _headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def _split_headers(data: memoryview, what: str) -> tuple[str, dict[str, str], memoryview]:
    head = bytes(data[: 1 << 16])
    end = head.find(b"\r\n\r\n")
    if end < 0:
        raise ValueError(f"{what}: its headers don't end")
    first, *lines = head[:end].decode("utf-8", "replace").split("\r\n")
    fields = {}
    for line in lines:
        name, mark, value = line.partition(":")
        if not mark or not name.strip():
            raise ValueError(f"{what}: bad header line {line[:80]!r}")
        fields[name.strip().lower()] = value.strip()
    return first, fields, data[end + 4 :]


def _length(fields: dict[str, str], what: str) -> int:
    if not (value := fields.get("content-length", "")).isdecimal():
        raise ValueError(f"{what}: no valid Content-Length")
    return int(value)


def parse_record(record: bytes, what: str) -> dict:
    """The page in a response or revisit record; ``ValueError`` if its headers, lengths or digest don't agree."""
    version, fields, rest = _split_headers(memoryview(record), what)
    if not version.startswith("WARC/1.") or "warc-type" not in fields or "warc-record-id" not in fields:
        raise ValueError(f"{what}: not a WARC record")
    size = _length(fields, what)
    if len(rest) != size + 4 or bytes(rest[size:]) != b"\r\n\r\n":
        raise ValueError(f"{what}: {len(rest) - 4} bytes where its header says {size}")
    kind = fields["warc-type"]
    page = {
        "page_id": _page_id(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "record_type": kind,
        "refers_to": _page_id(fields.get("warc-refers-to")), "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload_bytes": None, "payload": None,
    }
    if kind in ("response", "revisit") and fields.get("content-type", "").startswith("application/http"):
        status, http, payload = _split_headers(rest[:size], what)
        if not status.startswith("HTTP/"):
            raise ValueError(f"{what}: no HTTP response in it")
        page["payload_bytes"] = _length(http, what) if "content-length" in http or kind == "revisit" else len(payload)
        if kind == "response":
            page["payload"] = bytes(payload)
            if len(payload) != page["payload_bytes"]:
                raise ValueError(f"{what}: a payload of {len(payload)} bytes where its header says {page['payload_bytes']}")
            if page["payload_digest"] not in (None, digest32(page["payload"])):
                raise ValueError(f"{what}: its payload doesn't match its digest")
    return page


class Frame(NamedTuple):
    """A frame's first four bytes as a number, and where it starts and ends."""

    magic: int
    start: int
    end: int


def frames(data: memoryview, name: str) -> Iterator[Frame]:
    """The frames of a Zstandard stream, found from their headers without decoding them."""
    at = 0
    while at < len(data):
        try:
            (magic,) = struct.unpack_from("<I", data, at)
            if magic in SKIPPABLE:
                end = at + 8 + struct.unpack_from("<I", data, at + 4)[0]
            elif magic == FRAME_MAGIC:
                checksum = 4 if data[at + 4] & 4 else 0
                end, last = at + zstandard.frame_header_size(data[at : at + 18]), False
                while not last:
                    block = int.from_bytes(data[end : end + 3], "little")
                    last = bool(block & 1) or end >= len(data)
                    # A run-length block holds one byte, whatever size it stands for.
                    end += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
                end += checksum
            else:
                raise ValueError(f"{name}: no Zstandard frame at byte {at}")
        except (struct.error, zstandard.ZstdError, IndexError) as error:
            raise ValueError(f"{name}: cut off at byte {at}") from error
        if end > len(data):
            raise ValueError(f"{name}: cut off at byte {at}")
        yield Frame(magic, at, end)
        at = end


def read_archive(data: bytes, name: str) -> Iterator[dict]:
    """The pages of one archive, one frame decoded at a time."""
    view = memoryview(data)
    decoder = zstandard.ZstdDecompressor()
    for frame in frames(view, name):
        if frame.magic == DICTIONARY_MAGIC and frame.start == 0:
            stored = bytes(view[8 : frame.end])
            # The dictionary may itself be compressed.
            if stored[:4] == struct.pack("<I", FRAME_MAGIC):
                stored = decoder.decompressobj().decompress(stored)
            decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stored))
        elif frame.magic == FRAME_MAGIC:
            what = f"{name}, record at byte {frame.start}"
            reader = decoder.decompressobj()
            try:
                record = reader.decompress(view[frame.start : frame.end])
            except zstandard.ZstdError as error:
                raise ValueError(f"{what}: {error}") from error
            yield parse_record(record, what)


def fit_dictionary(pages: DataFrame, size: int = 64 << 10, texts: int = 400, chars: int = 8000) -> bytes:
    """A shared dictionary from the first ``chars`` characters of up to ``texts`` pages, drawn by their hash; empty if there are too few."""
    rows = pages.where("html IS NOT NULL").select("html", F.xxhash64("html").alias("hash"))
    different = rows.agg(F.approx_count_distinct("hash")).first()[0]
    # Most pages are dropped where they are read, so what reaches the driver doesn't grow.
    near = F.pmod(F.xxhash64("hash"), F.lit(1 << 30)) <= (1 << 30) * 2.0 * texts / max(different, 1)
    drawn = rows.where(near).groupBy("hash").agg(F.min(F.left("html", F.lit(chars))).alias("html")).orderBy("hash").limit(texts)
    samples = [build_record(0, "", row.html.encode(), None, "") for row in drawn.collect()]
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, samples)) // 8), samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def repeated_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``payload_hash`` and smallest ``page_id`` of every payload of ``min_bytes`` or more that several pages have."""
    rows = pages.where(F.octet_length("html") >= min_bytes)
    return rows.groupBy("payload_hash").agg(F.count("*").alias("pages"), F.min("page_id").alias("first_page")).where("pages > 1").drop("pages")


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str = "2026-01-01T00:00:00Z", level: int = 3) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in the new folder ``path``.

    Of the pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the smallest ``page_id`` is stored whole and the others refer to it.  Rows that
    share that ``page_id`` are all stored whole, as is a payload that only rows
    without ``page_id`` have.  A null ``html`` is an empty payload, and a null ``url``
    is replaced by the record's name.  Other columns are ignored.  Each task writes
    one archive.
    """
    own = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    dictionary = fit_dictionary(own)
    hashed = own.withColumn("payload_hash", F.sha1(F.col("html").cast("binary")))
    known = hashed.join(repeated_payloads(hashed, min_revisit_bytes), "payload_hash", "left")
    marked = known.select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first_page")), F.col("first_page")).alias("first_page"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        coder = zstandard.ZstdCompressor(level=level, dict_data=own, write_checksum=True)
        out = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary] if dictionary else []
        held = 0
        for batch in batches:
            for row in zip(*batch.columns):
                page_id, url, html, first = (value.as_py() for value in row)
                out.append(coder.compress(build_record(page_id, url, html.encode(), first, date)))
                held += len(out[-1])
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["frame"])
                    out, held = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["frame"])

    marked.mapInArrow(run, "frame binary").select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read Zstandard WARC archives, one row per record.

    ``payload`` is null for revisits, whose ``payload_bytes`` and ``payload_digest``
    describe the page they refer to.  ``page_id`` and ``refers_to`` are null for
    records that this module didn't name, and the payload columns for records other
    than HTTP responses.  A record whose headers, lengths or digest don't agree, or
    an archive that is cut off, stops the job and is named.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORD.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

        def batch_of(pages: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([p[n] for p in pages], k) for n, k in zip(names, kinds)], names)

        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                held, size = [], 0
                for page in read_archive(content.as_py(), name.as_py()):
                    held.append(page)
                    size += len(page["payload"] or b"") + 200
                    if size >= BATCH_BYTES:
                        yield batch_of(held)
                        held, size = [], 0
                yield batch_of(held)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, RECORD)


def archived_pages(spark, folder: str) -> DataFrame:
    """Archive all pages in the shared work folder, and describe every page as read from there."""
    path = work_folder(spark, "web-archives") + "/warc"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
