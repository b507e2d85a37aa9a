"""Fill-in-the-middle forms, web archives and vector codes on small rows made up for the tests."""

import random
import struct

import numpy as np
import pytest
import zstandard

from paywatch.llm import fill_middle, vector_codes, web_archives
from paywatch.session import work_folder
from tests.llm.rows import LONG, ODD_TEXTS, odd_docs, prose

MARKED = ["a <P> b", "<S>", "x <M", "> y <", "<P", "P> <S", "<<M> >", "a< b <S c> d"]


def test_all_forms_restore_every_text(spark):
    texts = [*ODD_TEXTS, *MARKED, *(prose(i, i) for i in range(60))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "'x' AS restored", "'y' AS form")
    out = fill_middle.restore_texts(fill_middle.fill_in_middle(df, rate=100, suffix_first=50)).collect()
    assert len(out) == len(texts)
    for r in out:
        assert r.restored == (r.text or "")
        plain = not r.text or any(m in r.text for m in ("<P>", "<S>", "<M>"))
        assert (r.form == "plain") == plain
        assert len(r.output) == len(r.text or "") + 9 * (not plain)
    assert {r.form for r in out} == {"plain", "psm", "spm"}


def test_forms_of_odd_and_no_rows(spark):
    df = odd_docs(spark)
    out = fill_middle.fill_in_middle(df)
    assert out.count() == df.count()
    assert fill_middle.restore_texts(fill_middle.fill_in_middle(df.limit(0))).collect() == []


PAGES = [
    (1, "https://a.example/1", "<p>one</p>"), (2, "https://a.example/2 x\r\ny", "<p>one</p>"), (3, None, None), (4, "u", ""), (5, "ü", "é\r\n\r\nz"),
    (None, "u", "<p>one</p>"), (None, "u", "alone"), (None, "u", "alone"), (6, "u", LONG), (7, "u", LONG), (7, "u", LONG),
]


def test_archives_give_pages_back(spark):
    pages = spark.createDataFrame(PAGES, "page_id int, url string, html string").selectExpr("*", "'x' AS first_page", "'x' AS payload_hash")
    path = work_folder(spark, "archives") + "/warc"
    web_archives.write_archives(pages.repartition(3), path, min_revisit_bytes=1)
    found = sorted(web_archives.read_archives(spark, path).collect(), key=str)
    stored = {(r.page_id, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload).decode()) for r in found}
    assert stored == {
        (1, "response", None, "<p>one</p>"), (2, "revisit", 1, None), (None, "revisit", 1, None), (3, "response", None, ""), (4, "response", None, ""),
        (5, "response", None, "é\r\n\r\nz"), (None, "response", None, "alone"), (6, "response", None, LONG), (7, "revisit", 6, None),
    }
    assert len(found) == len(PAGES)
    assert {r.url for r in found if r.page_id in (2, 3)} == {"https://a.example/2%20x%0D%0Ay", "urn:page:3"}
    assert {(r.payload_bytes, r.payload_digest) for r in found if r.page_id == 7} == {(len(LONG), web_archives.digest32(LONG.encode()))}


def test_no_pages_give_no_records(spark):
    path = work_folder(spark, "archives") + "/warc"
    web_archives.write_archives(spark.createDataFrame([], "page_id int, url string, html string"), path)
    assert web_archives.read_archives(spark, path).collect() == []


def archive(records, dictionary=b"", compressed=False):
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    coder = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True, write_content_size=False)
    stored = zstandard.ZstdCompressor().compress(dictionary) if compressed else dictionary
    head = struct.pack("<II", web_archives.DICTIONARY_MAGIC, len(stored)) + stored if dictionary else b""
    return head + b"".join(coder.compress(r) for r in records)


@pytest.mark.parametrize("compressed", [False, True])
def test_dictionary_is_read_from_the_first_frame(compressed):
    records = [web_archives.build_record(i, "u", prose(i, 300).encode(), None, "d") for i in range(200)]
    dictionary = zstandard.train_dictionary(4000, records).as_bytes()
    # Runs of one byte are stored in blocks of another kind.
    records.append(web_archives.build_record(200, "u", b"a" * 700_000, None, "d"))
    data = archive(records, dictionary, compressed)
    assert [p["page_id"] for p in web_archives.read_archive(data, "f")] == list(range(201))
    with pytest.raises(ValueError, match="f, record at byte"):
        list(web_archives.read_archive(data[len(dictionary) + 8 :] if not compressed else archive(records[:1], dictionary)[len(dictionary) + 8 :], "f"))


def test_damaged_records_are_named():
    good = web_archives.build_record(1, "u", b"some payload", None, "d")
    bad = {
        "Content-Length|says": good.replace(b"Content-Length: 12", b"Content-Length: 13"),
        "digest": good.replace(b"some payload", b"same payload"),
        "where its header says": good + b"x",
        "not a WARC record": good.replace(b"WARC-Type", b"Type"),
        "headers don't end": good[:20],
        "bad header line": good.replace(b"WARC-Date: d", b"nothing"),
    }
    for message, record in bad.items():
        with pytest.raises(ValueError, match=f"^f, record at byte 0.*({message})"):
            list(web_archives.read_archive(archive([record]), "f"))
    with pytest.raises(ValueError, match="cut off"):
        list(web_archives.read_archive(archive([good])[:-3], "f"))
    with pytest.raises(ValueError, match="no Zstandard frame"):
        list(web_archives.read_archive(b"plain text", "f"))


def test_bounds_leave_out_entries_but_not_the_nearest():
    random_ = np.random.default_rng(1)
    centres = random_.integers(-9000, 9000, (16, 8))
    parts = centres[random_.integers(0, 16, 3000)] + random_.integers(-300, 300, (3000, 8))
    book = np.concatenate([centres, centres[:3]])
    pivots = centres[:4]
    known = np.sqrt(vector_codes.squared(parts[:, None], pivots[None]).astype(float)).astype(np.float32)
    entry, distance, evaluated = vector_codes.nearest(parts, known, pivots, book)
    every = vector_codes.squared(parts[:, None], book[None])
    assert np.array_equal(entry, every.argmin(1)) and np.array_equal(distance, every.min(1))
    assert evaluated < 0.3 * every.size


def test_codes_of_odd_vectors(spark):
    pick = random.Random(3)
    rows = [(i, [pick.uniform(-1, 1) for _ in range(8)], i % 2) for i in range(20)]
    rows += [(20, None, 1), (21, [float("nan")] * 8, 1), (22, [None] * 8, 1), (23, [float("inf")] * 8, None), rows[0], (None, rows[1][1], None)]
    df = spark.createDataFrame(rows, "vec_id int, embedding array<float>, label int").selectExpr("*", "'x' AS entry")
    coded, books = vector_codes.encode_vectors(df, positions=4, entries=3)
    found = coded.collect()
    assert len(found) == 22 and books.shape == (4, 3, 2)
    assert all(len(r.entry) == 4 and r.error >= 0 for r in found)
    few, books = vector_codes.encode_vectors(df.where("vec_id = 5"), positions=4)
    assert [r.error for r in few.collect()] == [0] and books.shape == (4, 1, 2)
    assert vector_codes.encode_vectors(df.limit(0))[0].collect() == []
    with pytest.raises(ValueError, match="share one length"):
        vector_codes.encode_vectors(df, positions=3)
