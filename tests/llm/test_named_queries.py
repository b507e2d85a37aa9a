"""Every query over documents, pages and vectors against plain Python, column by column, on a table with odd rows."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from paywatch.llm import fill_middle, near_duplicates, packing, personal_data, quality, repeated_lines, repeated_text, token_files, vector_codes, web_archives
from paywatch.llm.tokens import default_tokenizer

SPACE = "\x20\x09-\x0D"
sha = lambda data: hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def texts(folder):
    rows = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    return [(r["doc_id"], r["text"] or "") for r in rows]


def values(df, *columns):
    return Counter(tuple(r[c] for c in columns) for r in df.collect())


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_report(spark, folder, texts):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    expected = Counter()
    for doc, text in texts:
        spans = [(m.start(), k, m.end()) for k, (p, good) in enumerate(kinds.values()) for m in re.finditer(p, text) if good(m[0])]
        named = ",".join(f"{list(kinds)[k]}:{a}:{b}" for a, k, b in sorted(spans))
        expected[doc, *(sum(s[1] == k for s in spans) for k in range(4)), sha(named)] += 1
    got = values(personal_data.personal_data_report(spark, folder), "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
    assert got == expected


def test_near_duplicates(spark, folder, texts):
    sets, holders, root = [], defaultdict(list), list(range(len(texts)))
    for i, (_, text) in enumerate(texts):
        w = re.findall(f"[^{SPACE}]+", "".join(c.lower() if c.isascii() else c for c in text))
        sets.append({tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set())
        shared = Counter(j for s in sets[i] for j in holders[s])
        for j, both in shared.items():
            if 100 * both >= 90 * (len(sets[i]) + len(sets[j]) - both):
                a, b = root[i], root[j]
                root = [min(a, b, key=lambda r: texts[r][0]) if r in (a, b) else r for r in root]
        for s in sets[i]:
            holders[s].append(i)
    least = defaultdict(lambda: 1 << 62)
    for i, (doc, _) in enumerate(texts):
        least[root[i]] = min(least[root[i]], doc)
    expected = Counter((doc, len(sets[i]), least[root[i]]) for i, (doc, _) in enumerate(texts))
    assert values(near_duplicates.trigram_components(spark, folder), "doc_id", "n_shingles", "component_id") == expected


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files(spark, folder, texts):
    tokenizer, start, expected = Tokenizer.from_file(default_tokenizer()), 0, Counter()
    for doc, text in sorted(texts):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected[doc, start, len(ids), crc(ids)] += 1
        start += len(ids)
    assert values(token_files.token_file_digests(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32") == expected


def test_packed_sequences(spark, folder, texts):
    tokenizer, expected = Tokenizer.from_file(default_tokenizer()), Counter()
    rows = packing.packed_sequences(spark, folder).collect()
    first = {(r.doc_id, r.piece): r.length for r in rows}
    for doc, text in texts:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        at = piece = 0
        while at < len(ids):
            size = first[doc, 0] if piece == 0 else 2048
            expected[doc, piece, at, len(ids[at : at + size]), crc(ids[at : at + size])] += 1
            at, piece = at + size, piece + 1
        assert len(ids) > 2048 or piece == 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected


def test_repeated_text(spark, folder, texts):
    data = [t.encode() for _, t in texts]
    count = Counter(hash(b[k : k + 200]) for b in data for k in range(len(b) - 199))
    expected = Counter()
    for (doc, _), b in zip(texts, data):
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - 199):
            if count[hash(b[k : k + 200])] > 1:
                gone[k : k + 200] = True
        kept = np.frombuffer(b, np.uint8)[~gone[:-1]].tobytes()
        expected[doc, len(b), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), sha(kept)] += 1
    got = values(repeated_text.repeated_text_report(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert got == expected


def test_repeated_lines(spark, folder, texts):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip("\x20\x09\x0a\x0b\x0c\x0d"))
    holders = defaultdict(set)
    for doc, text in texts:
        for line in text.split("\n"):
            holders[key(line)].add(doc)
    expected = Counter()
    for doc, text in texts:
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == doc]
        expected[doc, len(lines), len(lines) - len(kept), sha("\n".join(kept))] += 1
    assert values(repeated_lines.line_report(spark, folder), "doc_id", "n_lines", "n_dropped", "kept_sha256") == expected


def test_quality(spark, folder, texts):
    expected = Counter()
    for doc, text in texts:
        words = re.findall(f"[^{SPACE}]+", text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often, repeated = Counter(windows), set()
        for k, w in enumerate(windows):
            if often[w] > 1:
                repeated |= {k, k + 1, k + 2}
        lines = [x for x in text.split("\n") if re.search(f"[^{SPACE}]", x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected[doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed] += 1
    rows = quality.quality_report(spark, folder)
    assert values(rows, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected
    assert rows.where("base_failed AND kept").count() == 0


def test_rearranged_texts(spark, folder, texts):
    expected = Counter()
    for doc, text in texts:
        units = re.findall(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+", text)
        h = [int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4)]
        low, high = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
        form = "plain" if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50 else "spm" if h[3] % 100 < 80 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        chars = (None, None) if form == "plain" else (len(prefix), len(middle))
        expected[doc, len(units), form, *chars, sha(output), sha(text)] += 1
    got = values(fill_middle.rearranged_digests(spark, folder), "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
    assert got == expected


def test_archived_pages(spark, folder):
    pages = [(r["page_id"], (r["html"] or "").encode()) for r in pq.read_table(f"{folder}/pages.parquet").to_pylist()]
    first = {}
    for page, payload in sorted(pages):
        first.setdefault(payload, page)
    expected = Counter()
    for page, payload in pages:
        again = first[payload] != page
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page, len(payload), digest, "revisit" if again else "response", first[payload] if again else None] += 1
    got = values(web_archives.archived_pages(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert got == expected


def test_compressed_vectors(spark, folder):
    rows = [r for r in pq.read_table(f"{folder}/embeddings.parquet").to_pylist() if r["embedding"] and all(x is not None and np.isfinite(x) for x in r["embedding"])]
    whole = np.array([[int(np.floor(4096 * x)) for x in r["embedding"]] for r in rows]).reshape(len(rows), 8, -1)
    start = sorted(range(len(rows)), key=lambda i: rows[i]["vec_id"])[:16]
    books = whole[start].swapaxes(0, 1).copy()
    far = lambda p: ((whole[:, p, None] - books[p][None]) ** 2).sum(2)
    for _ in range(6):
        for p in range(8):
            own = far(p).argmin(1)
            for e in set(own.tolist()):
                books[p, e] = whole[own == e, p].sum(0) // (own == e).sum()
    codes = np.stack([far(p).argmin(1) for p in range(8)], 1)
    error = sum(far(p).min(1) for p in range(8))
    label_error = defaultdict(int)
    for r, e in zip(rows, error):
        label_error[r["label"]] += int(e)
    digest = sha(",".join(map(str, books.ravel().tolist())))
    expected = Counter((r["vec_id"], "".join(f"{c:02x}" for c in code), int(e), label_error[r["label"]], digest) for r, code, e in zip(rows, codes, error))
    got = values(vector_codes.compressed_vectors(spark, folder), "vec_id", "code", "error", "label_error", "codebooks_sha256")
    assert got == expected
