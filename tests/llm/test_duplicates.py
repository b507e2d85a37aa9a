"""Near duplicates, repeated lines and repeated passages against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from paywatch.llm import near_duplicates as N
from paywatch.llm import repeated_lines as R
from paywatch.llm import repeated_text as T
from tests.llm.rows import docs, prose


def edited(text: str, edits: int, seed: int) -> str:
    pick, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"edit{pick.randrange(9999)}"
    return " ".join(words)


def components(texts, size, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", t.lower())
        sets.append({tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return {i: (len(sets[i]), r) for i, r in enumerate(root)}


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, 4000), (5, 80, 7)])
def test_components_match_all_pairs(spark, size, percent, block):
    base = [prose(s, n) for s, n in ((1, 12), (2, 40), (3, 90), (4, 300))]
    texts = [edited(b, e, 10 * k + e) for k, b in enumerate(base) for e in (0, 0, 1, 1, 2, 2, 3, 4, 6, 8)] + ["", "a", "A", "a b", prose(9, 50)]
    got = N.near_duplicate_components(docs(spark, texts), size, percent, block_rows=block)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == components(texts, size, percent)


def test_linked_sets_share_a_group_key():
    random_ = np.random.default_rng(3)
    for n in range(1, 200, 3):
        base = np.unique(random_.integers(0, 2**64, n, dtype=np.uint64))
        for percent in (80, 90):
            lost = int(len(base) * (100 - percent) / 100)
            other = np.sort(random_.permutation(base)[lost:])
            keys, row = N.range_groups(np.concatenate([base, other]), np.array([0, len(base), len(base) + len(other)]), percent)
            assert set(keys[row == 0]) & set(keys[row == 1])


def test_texts_that_share_only_phrases_are_no_candidates(spark):
    phrases = [prose(k, 9) for k in range(20)]
    texts = [" ".join(f"{p} {prose(100 * i + k + 1000, 12)}" for k, p in enumerate(phrases)) for i in range(60)]
    texts.append(edited(texts[7], 3, 1))
    found = N.shared_keys(docs(spark, texts), 5, 80, 4).where("a <> b").distinct().collect()
    assert {frozenset((r.a, r.b)) for r in found} == {frozenset((7, 60))}


@pytest.mark.parametrize("members", [N.PAIRED_MEMBERS, 200])
def test_near_sketches_connect_each_key(members):
    random_ = np.random.default_rng(5)
    # Chains of sketches, each a few bits from the one before.
    flips = np.bitwise_or.reduce(np.uint64(1) << random_.integers(0, 64, (members, 6), dtype=np.uint64), axis=1)
    flips[:: members // 4] = random_.integers(0, 2**64, len(flips[:: members // 4]), dtype=np.uint64)
    sketches = np.tile(random_.permutation(np.bitwise_xor.accumulate(flips)), 2)
    keys, nodes = np.repeat(np.array([3, 9], np.uint64), members), np.arange(2 * members)

    def roots(pairs):
        root = list(range(2 * members))
        for a, b in pairs:
            low, high = sorted((root[a], root[b]))
            if low != high:
                root = [low if r == high else r for r in root]
        return root

    near = (np.bitwise_count(sketches[:, None] ^ sketches) <= N.NEXT_RANGES) & (keys[:, None] == keys)
    assert roots(zip(*N.near_sketches(keys, sketches, nodes))) == roots(np.argwhere(near))


@pytest.mark.parametrize("budget", [R.BROADCAST_BYTES, 24 * 3])
def test_repeated_lines(spark, budget):
    lines = [f"{k} this line is long enough to count as one, always" for k in range(12)]
    pick = random.Random(4)
    texts = ["\n".join(pick.choice([line, f"  {line.upper()}\t"]) for line in pick.sample(lines, 5)) + f"\nown {i}\nshort\n" for i in range(30)]
    holders = {k: {i for i, t in enumerate(texts) if line in t.lower()} for k, line in enumerate(lines)}
    expected = {}
    for i, t in enumerate(texts):
        keep = [x for x in t.split("\n") if not (x.strip()[:1].isdigit() and len(h := holders[int(x.split()[0])]) >= 5 and max(h) != i)]
        expected[i] = ("\n".join(keep), t.count("\n") + 1, t.count("\n") + 1 - len(keep))
    got = R.drop_repeated_lines(docs(spark, texts), broadcast_bytes=budget)
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == expected


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).integers(0, 2**64, 5000, dtype=np.uint64)
    index = R.PerfectHash.build(keys)
    assert sorted(index.number(keys)) == list(range(5000))
    assert R.PerfectHash.build(np.array([5, 5], np.uint64)) is None


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_text(spark, keep_first):
    passage = prose(7, 60)
    texts = ["é" + passage + "!", prose(8, 20) + passage, passage[:250], passage[:199], "ab" * 300, "q" * 201, prose(9, 80), prose(9, 80), "tail"]
    data = [t.encode() for t in texts]
    starts = [(b[k : k + 200], i, k) for i, b in enumerate(data) for k in range(len(b) - 199)]
    count, first = Counter(s for s, _, _ in starts), {}
    for s, i, k in starts:
        first.setdefault(s, (i, k))
    expected = {}
    for i, b in enumerate(data):
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            s = b[k : k + 200]
            if count[s] > 1 and not (keep_first and first[s] == (i, k)):
                gone[k : k + 200] = True
        expected[i] = (bytes(np.frombuffer(b, np.uint8)[~gone]), int(gone.sum()))
    got = T.remove_repeated_text(docs(spark, texts), 200, keep_first)
    assert {r.doc_id: (bytes(r.kept), r.n_removed) for r in got.collect()} == expected
