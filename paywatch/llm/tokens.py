"""Token ids of whole text columns, by the tokenizers library.

Byte-level BPE never merges across the space before a word, so a task encodes
each distinct word once and puts the ids of its texts together with NumPy.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import SparkSession

from paywatch.llm import texts as X

# White space beyond ASCII, in UTF-8. Texts with any of it are encoded whole.
WIDE_SPACES = ("\x85", "\xa0", " ", *map(chr, range(0x2000, 0x200B)), " ", " ", " ", " ", "　")
WORDS_PER_TEXT = 2000
# Encodings take far more memory than their ids, so few are held at once.
TEXTS_PER_CALL = 8


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def share_tokenizer(spark: SparkSession, path: str):
    """Broadcast a tokenizer file, so that executors need no copy of it."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class Encoder:
    """Encodes Arrow text columns and remembers the words it has seen.

    ``max_words`` bounds the memory; beyond it the words are learned anew.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self.whole = "|".join(map(_literal, [*added, *WIDE_SPACES]))
        self.hasher = X.SegmentHasher(41)
        self.max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, strings: list[bytes]) -> None:
        """Encode new words, many in one text; the tokens' lengths in bytes tell where each word ends."""
        joined = np.array([w[:1] == b" " and not w[-1:].isspace() for w in strings], bool)
        order = np.argsort(~joined, kind="stable")
        strings, hashes = [strings[i] for i in order], hashes[order]
        n = int(joined.sum())
        runs = [range(i, min(i + WORDS_PER_TEXT, n)) for i in range(0, n, WORDS_PER_TEXT)] + [range(i, i + 1) for i in range(n, len(strings))]
        texts = [b"".join(strings[r.start : r.stop]).decode() for r in runs]
        new = np.concatenate([
            np.array(e.ids, np.uint32)
            for at in range(0, len(texts), TEXTS_PER_CALL)
            for e in self.tokenizer.encode_batch(texts[at : at + TEXTS_PER_CALL], add_special_tokens=False)
        ])
        ends = np.searchsorted(np.cumsum(self.token_bytes[new]), np.cumsum([len(w) for w in strings])) + 1
        size = np.diff(ends, prepend=0)
        at = ends - size + len(self.ids)
        self.ids = np.concatenate([self.ids, new])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known)
        self.known, self.at, self.size = known[order], np.concatenate([self.at, at])[order], np.concatenate([self.size, size])[order]

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows with ``end_id`` after each, and the offset of each row; null is an empty text."""
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for at, to, data, offsets in X.slices(column):
            part, count = self._slice(column.slice(at, to - at), data, offsets, end_id)
            ids.append(part)
            counts.append(count)
        return np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(counts))])

    def _slice(self, column: pa.Array, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        solid = np.zeros(len(data) + 2, bool)
        solid[1:-1] = ~X.IS_SPACE[data]
        lone = solid[:-2] & solid[2:]
        space, line = (lone & (data == 32)), (lone & (data == 10))
        cut = np.zeros(len(data) + 1, bool)
        cut[:-1] |= space | line
        cut[1:] |= line
        cut[offsets] = True
        cut[-1] = False
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes = self.hasher.hashes(self.hasher.sums(data), starts, ends)
        distinct, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > self.max_words:
            self._forget()
        place = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != distinct[inside]
        if new.any():
            own = bytes(data)
            self._learn(distinct[new], [own[starts[i] : ends[i]] for i in first[new]])
            place = np.searchsorted(self.known, distinct)
        row = np.searchsorted(offsets, starts, side="right") - 1
        at, size = self.at[place][word], self.size[place][word]

        special = pa.compute.match_substring_regex(column, self.whole).fill_null(False).to_numpy(zero_copy_only=False)
        size[special[row]] = 0
        count = np.bincount(row, size, len(offsets) - 1).astype(np.int64)
        texts = np.flatnonzero(special)
        whole = {int(i): np.array(self.tokenizer.encode(column[int(i)].as_py(), add_special_tokens=False).ids, np.uint32) for i in texts}
        for i, own in whole.items():
            count[i] = len(own)
        count += 1
        begin = np.cumsum(count) - count
        out = np.empty(int(count.sum()), np.uint32)
        target = np.ones(len(out), bool)
        target[begin + count - 1] = False
        for i in whole:
            target[begin[i] : begin[i] + count[i]] = False
        out[target] = self.ids[np.repeat(at - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))]
        out[begin + count - 1] = end_id
        for i, own in whole.items():
            out[begin[i] : begin[i] + len(own)] = own
        return out, count


def _literal(text: str) -> str:
    return "".join(c if c.isalnum() or ord(c) > 127 else "\\" + c for c in text)
