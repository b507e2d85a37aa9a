"""Language of texts by a linear-chain conditional random field over their words.

Affixes, byte trigrams and a learned lexicon score each word for each language;
learned transitions let neighbours support each other, so that words of a text
that switches languages are labelled by their surroundings.  Forward-backward
gives each word's probabilities, and their mean decides the text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from paywatch.llm import texts as X

BUCKETS = 1 << 16
# Trigrams from this many places cover a word of LONGEST bytes; longer runs of letters are cut into several words.
TRIGRAMS = 9
LONGEST = TRIGRAMS + 2
LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])


class LanguageModel(NamedTuple):
    """``weights``: per feature and language; features from ``BUCKETS`` on are words of ``lexicon``."""

    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def cut_long(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut runs above ``LONGEST`` bytes into consecutive words between characters, so that all of a long word or an unspaced sentence counts."""
    step = LONGEST - 3
    pieces = np.where(ends - starts > LONGEST, -(-(ends - starts) // step), 1)
    first = np.cumsum(pieces) - pieces
    low = np.repeat(starts, pieces) + step * (np.arange(int(pieces.sum())) - np.repeat(first, pieces))
    for _ in range(3):
        low = low - ((data[low] & 0xC0) == 0x80) if len(low) else low
    high = np.append(low[1:], 0)[: len(low)]
    high[first + pieces - 1] = ends
    return low, high


class WordReader:
    """Splits texts into words of letters and finds the features of each distinct word."""

    def __init__(self):
        self.hasher = X.SegmentHasher(61, True)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature hashes of distinct words (last: the whole word; 0: none), the word at each place, and the first place of each row."""
        sums = self.hasher.sums(data)
        starts, ends, _ = X.words(data, offsets, LETTERS)
        starts, ends = cut_long(data, starts, ends)
        first = np.searchsorted(starts, offsets)
        whole, at, word = np.unique(self.hasher.hashes(sums, starts, ends), return_index=True, return_inverse=True)
        low, high = starts[at], ends[at]
        parts = []
        for k in (1, 2, 3):
            parts += [(low, np.minimum(low + k, high)), (np.maximum(high - k, low), high)]
        parts += [(np.minimum(low + k, high), np.minimum(low + k + 3, high)) for k in range(TRIGRAMS)]
        hashes = []
        for k, (a, b) in enumerate(parts):
            short = (b - a < 3) if k >= 6 else (b <= a)
            kind = X.salt(min(k, 6) + 1)
            hashes.append(np.where(short, np.uint64(0), X.mix(self.hasher.hashes(sums, a, b) + kind) | np.uint64(1)))
        return np.stack([*hashes, whole], 1), word, first


def features(hashes: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """Feature numbers of words; 0 stands for none."""
    out = np.where(hashes == 0, 0, 1 + hashes % np.uint64(BUCKETS - 1)).astype(np.int64)
    if len(lexicon):
        place = np.minimum(np.searchsorted(lexicon, hashes[:, -1]), len(lexicon) - 1)
        out[:, -1] = np.where(lexicon[place] == hashes[:, -1], BUCKETS + place, 0)
    else:
        out[:, -1] = 0
    return out


def word_probabilities(emission: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all rows in step: each word's label probabilities, and those of neighbouring pairs summed.

    ``emission`` (word, label) and ``transitions`` are positive factors.
    """
    length = np.diff(first)
    rows = np.argsort(-length, kind="stable")
    begin, size = first[:-1][rows], length[rows]
    longest, labels = int(size.max(initial=0)), emission.shape[1]
    active = np.searchsorted(-size, -np.arange(longest), side="left")
    forward = np.empty_like(emission)
    state = np.ones((len(rows), labels))
    for t in range(longest):
        at = begin[: active[t]] + t
        state = emission[at] * (state[: active[t]] @ transitions if t else 1.0)
        state /= state.sum(1, keepdims=True)
        forward[at] = state
    out, pairs = np.empty_like(emission), np.zeros((labels, labels))
    back = np.zeros((0, labels))
    for t in range(longest - 1, -1, -1):
        at = begin[: active[t]] + t
        if len(back) < active[t]:
            back = np.concatenate([back, np.ones((active[t] - len(back), labels))])
        both = forward[at] * back
        out[at] = both / both.sum(1, keepdims=True)
        if t:
            ahead = emission[at] * back
            joint = forward[at - 1].T @ (ahead / np.einsum("ni,ij,nj->n", forward[at - 1], transitions, ahead)[:, None])
            pairs += joint * transitions
            back = ahead @ transitions.T
            back /= back.sum(1, keepdims=True)
    return out, pairs


def train(texts: list[str], labels: list[str], rounds: int = 40, rate: float = 0.3, decay: float = 1e-4, seed: int = 1) -> LanguageModel:
    """Fit the field on labelled texts by gradient ascent.

    Texts are cut into short runs of words and shuffled, so that sequences switch
    languages and the transitions learn how far a neighbour can be trusted.
    """
    languages = sorted(set(labels))
    data, offsets = X.byte_columns(pa.array(texts, pa.string()))
    hashes, word, first = WordReader().words(data, offsets)
    own = np.repeat([languages.index(x) for x in labels], np.diff(first)).astype(np.int64)
    counts = np.bincount(word, minlength=len(hashes))
    lexicon = np.sort(hashes[counts >= 3, -1])
    numbers = features(hashes, lexicon)

    random = np.random.default_rng(seed)
    cuts = np.unique(np.concatenate([first, np.cumsum(random.integers(4, 40, len(word) // 4 + 1))]))
    cuts = cuts[cuts <= len(word)]
    runs = random.permutation(len(cuts) - 1)
    order = np.concatenate([np.arange(cuts[r], cuts[r + 1]) for r in runs]) if len(runs) else np.zeros(0, np.int64)
    word, own = word[order], own[order]
    sequences = np.append(np.arange(0, len(word), 64), len(word))
    inner = np.ones(len(word), bool)
    inner[sequences[:-1]] = False
    inner = np.flatnonzero(inner)
    n = len(languages)
    seen_pairs = np.bincount(own[inner - 1] * n + own[inner], minlength=n * n).reshape(n, n)

    weights, moves = np.zeros((BUCKETS + len(lexicon), n)), np.zeros((n, n))
    past, past_moves = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    for _ in range(rounds):
        score = weights[numbers].sum(1)
        emission = np.exp(score - score.max(1, keepdims=True))[word]
        chance, pairs = word_probabilities(emission, np.exp(moves), sequences)
        error = -chance
        error[np.arange(len(own)), own] += 1
        slope = np.empty_like(weights)
        for k in range(n):
            per_word = np.bincount(word, error[:, k], len(numbers))
            slope[:, k] = np.bincount(numbers.ravel(), np.repeat(per_word, numbers.shape[1]), len(weights))
        slope = slope / max(1, len(word)) - decay * weights
        slope[0] = 0
        past += slope**2
        weights += rate * slope / np.sqrt(past)
        step = (seen_pairs - pairs) / max(1, len(word))
        past_moves += step**2
        moves += rate * step / np.sqrt(past_moves)
    return LanguageModel(languages, lexicon, weights.astype(np.float32), moves)


def labelled_sample(labelled: DataFrame, texts_per_language: int, chars_per_text: int) -> DataFrame:
    """Up to ``texts_per_language`` different texts of each ``lang``, and of each a piece of ``chars_per_text`` from anywhere in it.

    Texts are drawn by their hash.  Those above a limit that follows the number of
    different texts in a language are dropped where they are read, so a few times
    ``texts_per_language`` meet in one task, however many there are.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("hash"))
    share = F.least(F.lit(1.0), 5.0 * texts_per_language / F.approx_count_distinct("hash"))
    # One row per language.
    limits = rows.groupBy("lang").agg(share.alias("share"))
    place = F.pmod(F.xxhash64("hash"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    begin = F.pmod("hash", F.greatest(F.length("text") - chars_per_text + 1, F.lit(1))) + 1
    drawn = (
        rows.join(F.broadcast(limits), "lang").where(place < F.col("share"))
        .select("lang", "hash", F.substring("text", begin.cast("int"), F.lit(chars_per_text)).alias("text")).groupBy("lang", "hash").agg(F.min("text").alias("text"))
    )
    order = F.row_number().over(W.partitionBy("lang").orderBy("hash"))
    return drawn.withColumn("n", order).where(F.col("n") <= texts_per_language)


def fit_language_model(labelled: DataFrame, texts_per_language: int = 200, chars_per_text: int = 1000) -> LanguageModel:
    """Train on a bounded sample: ``chars_per_text`` characters of up to ``texts_per_language`` texts of each ``lang``.

    Rows with a null ``lang`` or ``text`` are left out.  Without any labelled row the model knows no language.
    """
    sample = labelled_sample(labelled, texts_per_language, chars_per_text).orderBy("lang", "n").select("text", "lang").toArrow()
    if not sample.num_rows:
        return LanguageModel([], np.zeros(0, np.uint64), np.zeros((BUCKETS, 0), np.float32), np.zeros((0, 0)))
    return train(sample["text"].to_pylist(), sample["lang"].to_pylist())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the mean probability of that language over the words.

    Only ``text`` is looked at.  A null text or one without a letter gets ``und``
    and 0, as does every text if the model knows no language.  The two columns
    replace any of the same name.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def worker():
        languages, lexicon, weights, moves = shared.value
        reader, transitions, names = WordReader(), np.exp(moves), np.array(languages, object)

        def compute(batch: pa.RecordBatch) -> dict:
            best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for _, _, data, offsets in X.slices(batch.column("text")):
                hashes, word, first = reader.words(data, offsets)
                total = np.zeros((len(hashes), len(languages)))
                for column in features(hashes, lexicon).T:
                    total += weights[column]
                emission = np.exp(total - total.max(1, keepdims=True)) if len(total) else total
                chance, _ = word_probabilities(emission[word], transitions, first)
                sums = np.concatenate([np.zeros((1, len(languages))), np.cumsum(chance, 0)])
                mean = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)[:, None]
                best.append(mean.argmax(1))
                score.append(np.clip(mean.max(1), 0, 1))
            return {"lang_pred": pa.array(names[np.concatenate(best)], pa.string()), "score": pa.array(np.concatenate(score))}

        return compute

    found = X.with_columns(docs, {"lang_pred": "string", "score": "double"}, worker)
    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.withColumns({"lang_pred": F.when(letter, F.col("lang_pred")).otherwise("und"), "score": F.when(letter, F.col("score")).otherwise(0.0)})


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """The documents in a language that the model knows with at least ``min_score``."""
    return identify_language(docs, model).where((F.col("lang_pred") != "und") & (F.col("score") >= min_score)).select(*docs.columns)


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by a checksum of its id, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_languages(spark, folder: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_language_model(docs.where(~held_out()))
    return identify_language(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
