"""Finding benchmark questions in documents, also where their values were changed.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of template words are hash-joined with those of the benchmark, and the
values behind the placeholders must map to each other consistently.  Windows
made mostly of placeholders say little by themselves: they only match with equal
values, or within a longer window that matches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.llm import texts as X
from paywatch.session import materialize

WINDOW = 5
FILTER_BITS = 1 << 24
# Units of measure that become a placeholder after a number.
UNITS = (
    "mm cm m km in inch inches ft feet yd yards mi mile miles mg g kg t lb lbs oz ounce ounces ton tons "
    "ml cl l litre litres liter liters gallon gallons s sec second seconds min minute minutes h hour hours "
    "day days week weeks month months year years percent usd eur gbp dollar dollars euro euros cent cents "
    "degree degrees kmh mph kb mb gb tb w kw v hz"
).split()
NUMBER, NAME, UNIT = 1, 2, 3
# Plain words that a longer window needs to match with other values.
LEAST_PLAIN = 2


class TemplateReader:
    """Turns texts into template words: hash, kind of placeholder (0: none), hash of the value, row, and first byte."""

    def __init__(self):
        self.hasher = X.SegmentHasher(31, True)
        code = np.arange(256)
        self.digit = (code >= 48) & (code <= 57)
        self.upper = (code >= 65) & (code <= 90)
        self.solid = self.digit | self.upper | ((code >= 97) & (code <= 122)) | (code >= 128)
        data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
        starts, ends, _ = X.words(data, np.array([0, len(data)]))
        self.units = np.sort(self.hasher.hashes(self.hasher.sums(data), starts, ends))

    def read(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        # Upper-case Latin letters with accents are 0xC3 0x80-0x9E in UTF-8; 0x20 more is the lower-case letter.
        accented = np.zeros(len(data), bool)
        accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
        folded = data + accented.astype(np.uint8) * np.uint8(32)
        capital = self.upper[data]
        capital[:-1] |= accented[1:]

        starts, ends, _ = X.words(data, offsets)
        solid = np.flatnonzero(self.solid[data])
        first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
        some = first < last
        low, high = solid[first[some]], solid[last[some] - 1] + 1
        row = np.searchsorted(offsets, low, side="right") - 1

        count = lambda mask: np.concatenate([[0], np.cumsum(mask)])
        digits, letters, capitals, ends_line = count(self.digit[data]), count(self.solid[data] & ~self.digit[data]), count(capital), count(data == 10)
        value = self.hasher.hashes(self.hasher.sums(folded), low, high)
        kind = np.zeros(len(low), np.int64)
        number = (digits[high] > digits[low]) & ((letters[high] == letters[low]) | self.digit[data[low]])
        kind[number] = NUMBER
        place = np.searchsorted(self.units, value)
        is_unit = self.units[np.minimum(place, len(self.units) - 1)] == value
        kind[1:][is_unit[1:] & number[:-1] & (row[1:] == row[:-1])] = UNIT
        # A name begins with the word's only capital, and not where a sentence or line begins.
        stop = np.isin(data[ends[some] - 1], list(b".!?:;\"|"))
        inner = np.zeros(len(low), bool)
        inner[1:] = ~stop[:-1] & (row[1:] == row[:-1]) & (ends_line[low[1:]] == ends_line[high[:-1]])
        kind[inner & capital[low] & (capitals[high] - capitals[low] == 1) & (high - low > 2) & (kind == 0)] = NAME
        return np.where(kind > 0, X.mix(kind.astype(np.uint64)), value), kind, value, row, low

    def windows(self, column: pa.Array, size: int, long: int, lines: bool) -> Iterator[tuple[np.ndarray, ...]]:
        """Per slice: hash, row, first word and length of each window, the slot value of each word (0: none; the last two bits are its kind), the first word of each row, and words per row.

        Windows of ``size`` words of which most are placeholders are hashed with
        their values, and those of ``long`` words around them without.  With
        ``lines``, every line of fewer than ``size`` words is a window too.
        """
        for at, to, data, offsets in X.slices(column):
            word, kind, value, row, low = self.read(data, offsets)
            first = np.searchsorted(row, np.arange(to - at + 1))
            hashes, own, begin = X.shingles(word, first, size)
            length = np.minimum(size, first[own + 1] - begin)
            if lines:
                edge = np.searchsorted(low, np.sort(np.concatenate([offsets, np.flatnonzero(data == 10) + 1])))
                few = np.flatnonzero((np.diff(edge) > 0) & (np.diff(edge) < size))
                count = np.diff(edge)[few]
                ends = np.concatenate([[0], np.cumsum(count)])
                inside = np.repeat(edge[few] - ends[:-1], count) + np.arange(ends[-1])
                hashes = np.concatenate([hashes, X.shingles(word[inside], ends, size)[0]])
                own, begin, length = (np.concatenate(x) for x in ((own, row[edge[few]]), (begin, edge[few]), (length, count)))
            slot = np.concatenate([np.where(kind > 0, X.as_signed(value & ~np.uint64(3) | kind.astype(np.uint64)), 0), np.zeros(long, np.int64)])
            filled = np.concatenate([[0], np.cumsum(slot != 0)])
            dense = np.flatnonzero((filled[begin + length] - filled[begin]) * 2 >= size)
            values = np.zeros(len(dense), np.uint64)
            for k in range(size):
                part = X.mix(slot[begin[dense] + k].view(np.uint64) + X.salt(2 * k + 2))
                values += np.where(k < length[dense], part, np.uint64(0))
            hashes[dense] = X.mix(hashes[dense] + values)

            holds = np.zeros(len(slot) + 1, np.int64)
            holds[begin[dense] + 1] = 1
            holds = np.cumsum(holds)
            start = np.arange(len(word))
            start = start[(first[1:][row] - start >= long) & (holds[start + long - size + 1] > holds[start])]
            start = start[long - (filled[start + long] - filled[start]) >= LEAST_PLAIN]
            around = np.zeros(len(start), np.uint64)
            for k in range(long):
                around += X.mix(word[start + k] + X.salt(2 * k + 1))
            yield (
                np.concatenate([hashes, X.mix(around)]), np.concatenate([own, row[start]]) + at, np.concatenate([begin, start]),
                np.concatenate([length, np.full(len(start), long)]), slot, first, np.diff(first),
            )


def _lists(slots: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(slots) + 1, dtype=np.int32) * slots.shape[1]), pa.array(slots.ravel()))


def template_windows(table: DataFrame, key: str, size: int, long: int, only=None) -> DataFrame:
    """Template windows of each text: ``key``, ``window``, ``place``, ``length``, ``slots`` and ``n_words`` of the text.

    ``only`` is a broadcast bit array; windows whose bit isn't set are left out,
    and short lines are windows too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TemplateReader()
        bits = None if only is None else np.frombuffer(only.value, np.uint8)
        for batch in batches:
            found = zip(X.slices(batch.column("text")), reader.windows(batch.column("text"), size, long, only is not None))
            for (at, *_), (hashes, row, begin, length, slot, first, n_words) in found:
                if bits is not None:
                    bit = (hashes % np.uint64(FILTER_BITS)).astype(np.int64)
                    near = (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
                    hashes, row, begin, length = hashes[near], row[near], begin[near], length[near]
                slots = slot[begin[:, None] + np.arange(long)] * (np.arange(long) < length[:, None])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(key).take(pa.array(row)), pa.array(X.as_signed(hashes)), pa.array(begin - first[row - at]),
                        pa.array(length), _lists(slots), pa.array(n_words[row - at]),
                    ],
                    [key, "window", "place", "length", "slots", "n_words"],
                )

    kind = dict(table.dtypes)[key]
    return table.select(key, "text").mapInArrow(run, f"`{key}` {kind}, window bigint, place bigint, length bigint, slots array<bigint>, n_words bigint")


def agreeing_places(windows: list[dict]) -> list[int]:
    """Places of those windows at one distance whose values differ in the same way.

    A window counts if its values are equal, or if none contradicts the most
    frequent replacement of that value.  One number can stand for two things, but
    a name is one person: if a name gets several new ones and none of them
    prevails, only windows with equal values count.
    """
    votes = Counter((a, b) for _, a, b in {(x["at"], x["a"], x["b"]) for w in windows for x in w["pairs"]})
    most, new_names, renamed = Counter(), Counter(), Counter()
    for (a, b), n in votes.items():
        most[a] = max(most[a], n)
        if a != b and a & 3 == NAME:
            new_names[a] = max(new_names[a], n)
            renamed[a] += n
    one_person = all(2 * n > renamed[a] for a, n in new_names.items())
    equal = lambda w: all(x["a"] == x["b"] for x in w["pairs"])
    agrees = lambda w: one_person and all(votes[x["a"], x["b"]] == most[x["a"]] for x in w["pairs"])
    return sorted({p for w in windows if equal(w) or agrees(w) for p in w["places"]})


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_share: float = 0.5, min_words: int = 8, min_run: int = 50) -> DataFrame:
    """Documents that hold a benchmark item, with the item.

    Returns ``doc_id``, ``item_id``, ``n_words`` (words of the item found),
    ``share`` (of the item's words) and ``reworded`` (some number, name or unit
    differs).  An item counts as held when windows cover ``min_share`` of its
    words and at least ``min_words``, or ``min_run`` words of it in a row.  Windows at one distance between document
    and item must replace equal values by equal values; those that contradict the
    others show shared phrasing rather than the question, and are ignored (see
    ``agreeing_places``).  Case, accents' case and punctuation don't matter.

    An item under ``min_words`` words must be there as a whole and with equal
    values; one under ``window`` words, which ordinary sentences may contain by
    chance, also as a line of its own.  Null or empty texts hold nothing.  Repeated rows of either table count once; null ids are ignored.
    """
    spark = docs.sparkSession
    # No longer than the shortest item that counts.
    long = max(min_words, window + 1)
    texts = benchmark.where("item_id IS NOT NULL").select("item_id", "text").distinct()
    items = materialize(template_windows(texts, "item_id", window, long), "benchmark-windows")
    used = items.select(F.pmod("window", F.lit(FILTER_BITS)).alias("bit")).distinct().toArrow()["bit"].to_numpy()
    flags = np.zeros(FILTER_BITS, np.uint8)
    flags[used] = 1
    only = spark.sparkContext.broadcast(np.packbits(flags, bitorder="little").tobytes())

    own = items.select("item_id", "window", "length", F.col("place").alias("item_place"), F.col("slots").alias("item_slots"), F.col("n_words").alias("item_words"))
    hits = template_windows(docs.where("doc_id IS NOT NULL"), "doc_id", window, long, only).drop("n_words", "length").join(own, "window")
    brief = F.col("item_words") < min_words
    hits = hits.where(~brief | (F.col("item_slots") == F.col("slots")))
    values = F.transform(F.arrays_zip(F.col("item_slots").alias("a"), F.col("slots").alias("b")), lambda x, k: F.struct((F.col("item_place") + k).alias("at"), x["a"], x["b"]))
    # A longer window counts as all the shorter ones in it.
    places = F.sequence("item_place", F.col("item_place") + F.greatest(F.col("length") - window, F.lit(0)))
    aligned = hits.groupBy("doc_id", "item_id", "item_words", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.collect_set(F.struct(places.alias("places"), F.filter(values, lambda x: x["a"] != 0).alias("pairs"))).alias("windows")
    ).withColumn("pairs", F.array_distinct(F.transform(F.flatten("windows.pairs"), lambda x: F.struct(x["a"], x["b"]))))
    one_to_one = F.size(F.array_distinct("pairs.a")) == F.size("pairs")
    differs = F.exists("pairs", lambda x: x["a"] != x["b"])

    @F.arrow_udf("array<bigint>")
    def agreeing(windows: pa.Array) -> pa.Array:
        return pa.array([None if w is None else agreeing_places(w) for w in windows.to_pylist()], pa.list_(pa.int64()))

    # Only the few groups that contradict themselves are looked at value by value.
    counted = F.coalesce(agreeing(F.when(~one_to_one, F.col("windows"))), F.array_distinct(F.flatten("windows.places")))
    number = lambda n: F.lit(n).cast("bigint")

    def add(t, p):
        begin, end = F.when(p > t["end"], p).otherwise(t["begin"]), p + window
        return F.struct((t["n"] + end - F.greatest(t["end"], p)).alias("n"), begin.alias("begin"), end.alias("end"), F.greatest(t["run"], end - begin).alias("run"))

    covered = F.aggregate(F.sort_array("places"), F.struct(*[number(0).alias(k) for k in ("n", "begin", "end", "run")]), add)
    n_words = F.least("covered.n", "item_words")
    whole = F.size("places") == F.greatest(F.col("item_words") - window + 1, F.lit(1))
    return (
        aligned.select("doc_id", "item_id", "item_words", differs.alias("differs"), counted.alias("places"))
        .where(~brief | whole)
        .select("doc_id", "item_id", "item_words", "differs", F.explode("places").alias("place"))
        .groupBy("doc_id", "item_id", "item_words")
        .agg(F.collect_set("place").alias("places"), F.max("differs").alias("reworded"))
        .withColumn("covered", covered)
        .select("doc_id", "item_id", "item_words", n_words.alias("n_words"), (n_words / F.col("item_words")).alias("share"), "reworded", "covered.run")
        .where(brief | (F.col("share") >= min_share) & (F.col("n_words") >= min_words) | (F.col("run") >= min_run))
        .drop("item_words", "run")
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; those without ``doc_id`` stay."""
    return docs.join(benchmark_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def leaked_benchmark_items(spark, folder: str) -> DataFrame:
    """Every document that holds an item of the benchmark table."""
    return benchmark_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
