"""Token ids, their files and their packing."""

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from paywatch.llm import id_codec, packing, token_files
from paywatch.llm.tokens import Encoder, default_tokenizer
from paywatch.session import work_folder
from tests.llm.rows import ODD_TEXTS, docs, prose


def ids(text, end):
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids + [end]


def test_encoder_equals_the_tokenizer():
    texts = [*ODD_TEXTS, "it's  12\n\n x", "a\nb \nc\n d", "<|endoftext|> end", " lead", "tail ", " a　 b", "x\r\ny"]
    with open(default_tokenizer(), encoding="utf-8") as f:
        encoder = Encoder(f.read(), max_words=50)
    for _ in range(2):
        got, at = encoder.encode(pa.array(texts), 7)
        assert [got[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [ids(t, 7) for t in texts]


@pytest.mark.parametrize("values", [[], [5], [7] * 9000, range(3000), np.random.default_rng(1).zipf(1.3, 20_000) % 2**31])
def test_codec_round_trip(values):
    values = np.array(values, np.uint32)
    coded = id_codec.encode_ids(values, 1000)
    assert np.array_equal(id_codec.decode_ids(coded, len(values), 1000), values)


def test_codec_notices_damage():
    coded = id_codec.encode_ids(np.arange(5000, dtype=np.uint32) % 90)
    with pytest.raises(ValueError, match="damaged"):
        id_codec.decode_ids(coded._replace(blocks=[bytes(len(b)) for b in coded.blocks]), 5000)


def test_files_hold_documents_in_order(spark):
    texts = [prose(i, 5 * i) for i in range(30)]
    path = work_folder(spark, "ids") + "/files"
    token_files.write_token_files(docs(spark, texts).orderBy("text"), path, segment_ids=200)
    start = 0
    for i, row in enumerate(token_files.read_token_files(spark, path).orderBy("doc_id").collect()):
        assert np.frombuffer(row.ids, "<u4").tolist() == ids(texts[i], 2)
        assert (row.doc_id, row.start, row.n_tokens) == (i, start, len(ids(texts[i], 2)))
        start += row.n_tokens


def test_packing_is_gapless_and_tight(spark):
    texts = [prose(i, n) for i, n in enumerate([0, 1, 3, 10, 20, 30, 45, 60, 61, 62, 100, 150, 400] * 6)]
    rows = packing.pack_documents(docs(spark, texts).repartition(5), capacity=128).collect()
    held = {}
    for r in rows:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in held.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128
    total = sum(len(ids(t, 0)) for t in texts)
    assert sum(r.length for r in rows) == total and len(held) <= 1.05 * total / 128 + 1
    for i, t in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.length for r in own][1:] == [128] * (len(own) - 1)
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]


def test_rounds_place_every_piece_once():
    counts = np.random.default_rng(2).integers(0, 50, 101)
    counts[0] = 0
    plan = packing.plan_rounds(counts, 100)
    used = {}
    for size, _, pieces, first, offset in plan:
        for s in range(first, first + pieces):
            used.setdefault(s, []).append((offset, size))
    assert np.array_equal(np.bincount(plan[:, 0], plan[:, 2], 101), counts)
    for places in used.values():
        ends = np.cumsum([s for _, s in sorted(places)])
        assert ends[-1] <= 100 and [o for o, _ in sorted(places)] == [0, *ends[:-1]]
