"""Quality rules whose limits follow the data.

Text statistics are summarised by mergeable quantile sketches per language and
source.  A document fails where it lies far outside the usual range of its own
group, so that no fixed cutoff has to suit every language and site.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywatch.llm import texts as X
from paywatch.session import materialize

STATISTICS = {k: "bigint" for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
# Characters that count as symbols.
SYMBOLS = b"#*$%&|<>"
# What is held against a group's usual range, with the least width taken for that
# range, so that a very uniform group rejects nothing for a tiny difference.
MEASURES = {
    "symbol_share": (("n_symbols", "word_chars"), 0.01),
    "word_length": (("word_chars", "n_words"), 1.0),
    "repeat_share": (("n_repeat_words", "n_words"), 0.05),
    "dup_line_share": (("n_dup_lines", "n_words"), 0.02),
}
# What depends on how a language is written: even a rare one is only compared with itself.
OF_LANGUAGE = {"word_length"}


def _repeats(values: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once in their row, and which of those aren't the first."""
    order = np.lexsort((values, row))
    same = (values[order][1:] == values[order][:-1]) & (row[order][1:] == row[order][:-1])
    any_, later = np.zeros(len(values), bool), np.zeros(len(values), bool)
    any_[order[1:][same]] = any_[order[:-1][same]] = True
    later[order[1:][same]] = True
    return any_, later


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add word, symbol and repetition counts of each text; a null text has none.

    ``word_chars``: code points in words.  ``n_dup_lines``: lines with a word
    that equal an earlier line.  ``n_repeat_words``: words within three-word
    windows found at least twice in the text.
    """
    symbol = np.isin(np.arange(256), list(SYMBOLS))

    def worker():
        hasher = X.SegmentHasher(21)

        def compute(batch: pa.RecordBatch) -> dict:
            parts: dict[str, list[np.ndarray]] = {k: [np.zeros(0, np.int64)] for k in STATISTICS}
            for _, _, data, offsets in X.slices(batch.column("text")):
                n = len(offsets) - 1
                sums = hasher.sums(data)
                starts, ends, first = X.words(data, offsets)
                total = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
                hashes, row, at = X.shingles(hasher.hashes(sums, starts, ends), first, 3)
                again = at[_repeats(hashes, row)[0]]
                repeated = np.zeros(len(starts) + 3, bool)
                for k in range(3):
                    repeated[again + k] = True
                low, high, line_row = X.lines(data, offsets)
                filled = np.searchsorted(starts, high) > np.searchsorted(starts, low)
                later = _repeats(hasher.hashes(sums, low, high)[filled], line_row[filled])[1]
                parts["n_words"].append(np.diff(first))
                parts["word_chars"].append(total(~X.IS_SPACE[data] & ((data & 0xC0) != 0x80)))
                parts["n_symbols"].append(total(symbol[data]))
                parts["n_dup_lines"].append(np.bincount(line_row[filled][later], minlength=n))
                parts["n_repeat_words"].append(np.diff(np.concatenate([[0], np.cumsum(repeated)])[first]))
            return {k: pa.array(np.concatenate(v).astype(np.int64)) for k, v in parts.items()}

        return compute

    return X.with_columns(docs, STATISTICS, worker)


def _measure(name: str) -> Column:
    (part, whole), _ = MEASURES[name]
    return F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))


def group_limits(measured: DataFrame, spread: float, min_group: int) -> DataFrame:
    """The usual range of every measure per ``lang`` and ``source``: columns ``<measure>_low`` and ``_high``.

    Sources keep a quantile sketch each.  One with fewer than ``min_group``
    documents takes its language's sketch, merged from those of its sources.
    A language with fewer takes the sketch of all languages, except for the
    measures ``OF_LANGUAGE``, where other languages say nothing about it.
    """
    sketches = materialize(
        measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(_measure(k)).alias(k) for k in MEASURES]),
        "quantile-sketches",
    )
    merged = sketches.groupBy(F.col("lang").alias("of_lang")).agg(
        F.sum("n").alias("n_lang"), *[F.kll_merge_agg_double(k).alias(f"{k}_lang") for k in MEASURES]
    )
    overall = sketches.agg(*[F.kll_merge_agg_double(k).alias(f"{k}_all") for k in MEASURES if k not in OF_LANGUAGE])
    both = sketches.join(merged, F.col("lang").eqNullSafe(F.col("of_lang"))).crossJoin(F.broadcast(overall))
    limits = []
    for name, (_, least) in MEASURES.items():
        sketch = F.when(F.col("n") >= min_group, F.col(name))
        if name in OF_LANGUAGE:
            sketch = sketch.otherwise(F.col(f"{name}_lang"))
        else:
            sketch = sketch.when(F.col("n_lang") >= min_group, F.col(f"{name}_lang")).otherwise(F.col(f"{name}_all"))
        # A sketch without values, as of texts without words, has no quantiles.
        filled = F.when(F.kll_sketch_get_n_double(sketch) > 0, sketch)
        low, high = (F.kll_sketch_get_quantile_double(filled, F.lit(q)) for q in (0.25, 0.75))
        width = spread * F.greatest(high - low, F.lit(least))
        limits += [(low - width).alias(f"{name}_low"), (high + width).alias(f"{name}_high")]
    return both.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *limits)


def judge_quality(
    measured: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, spread: float = 6.0, min_group: int = 200
) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents that have their text statistics.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in repeated windows.  Of the others,
    those are kept whose measures all lie within ``spread`` quartile distances
    of their group's quartiles.  Groups are languages and sources, null being a
    value like any other; one with fewer than ``min_group`` documents that pass
    the base rules is judged by a wider group's limits (see ``group_limits``).
    The two columns replace any of the same name.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed)
    limits = materialize(group_limits(judged.where("NOT base_failed"), spread, min_group), "quality-limits")
    inside = F.lit(True)
    for name in MEASURES:
        inside &= F.coalesce(_measure(name).between(F.col(f"{name}_low"), F.col(f"{name}_high")), F.lit(True))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return judged.join(limits, same, "left").withColumn("kept", ~F.col("base_failed") & inside).drop(*limits.columns)


def quality_report(spark, folder: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source")
    measured = materialize(text_statistics(docs).drop("text"), "text-statistics")
    return judge_quality(measured).select("doc_id", *STATISTICS, "base_failed", "kept")
