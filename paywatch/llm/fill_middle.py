"""Rearranging texts so that a model learns to fill in their middle.

A text is cut twice between words, and its three parts are written in another
order behind markers.  All texts of a slice move at once: the cuts say by how
much each part is displaced, a running sum over those changes gives every byte
its shift, and one scatter builds the output.  Restoring gathers the bytes back
from the places that the markers give away.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.llm import texts as X

FORMS = ["plain", "spm", "psm"]
SPM, PSM = 1, 2
# One letter each for prefix, suffix and middle, written as <P>, <S> and <M>.
LETTERS = b"PSM"
WIDTH = 3
# The parts in the order in which each form writes them: 0 prefix, 1 suffix, 2 middle.
WRITTEN = {SPM: (1, 0, 2), PSM: (0, 1, 2)}


class Moves(NamedTuple):
    """Where parts lie in the plain texts and in their rearranged forms: byte places, one row per part."""

    start: np.ndarray
    size: np.ndarray
    target: np.ndarray


def shifts(moves: Moves, length: int) -> np.ndarray:
    """The displacement of each of ``length`` plain bytes, from the changes at the parts' starts."""
    change = np.zeros(length + 1, np.int64)
    # The parts tile the bytes; an empty one shares its start with the next and must not count.
    filled = np.flatnonzero(moves.size)
    filled = filled[np.argsort(moves.start[filled])]
    shift = (moves.target - moves.start)[filled]
    change[moves.start[filled]] = np.diff(shift, prepend=0)
    return np.cumsum(change)[:length]


def markers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte place of every marker that lies within one row, and its row."""
    if len(data) < WIDTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")) & np.isin(data[1:-1], list(LETTERS)))
    row = np.searchsorted(offsets, at, side="right") - 1
    inside = at + WIDTH <= offsets[row + 1]
    return at[inside], row[inside]


def draw_cuts(draws: np.ndarray, units: np.ndarray, rate: int, suffix_first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Form and both cuts (in units) of each text from its four random numbers."""
    cuts = np.sort(draws[:, :2] % (units[:, None] + 1), axis=1)
    form = np.where(draws[:, 2] % 100 >= rate, 0, np.where(draws[:, 3] % 100 < suffix_first, SPM, PSM))
    return form, cuts[:, 0], cuts[:, 1]


def _hex_numbers(digest: pa.Array) -> np.ndarray:
    digits = X.byte_columns(digest)[0].reshape(-1, 64)[:, :32].astype(np.int64)
    return (digits - np.where(digits >= 97, 87, 48)).reshape(-1, 4, 8) @ 16 ** np.arange(7, -1, -1)


def rearrange(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, rate: int, suffix_first: int) -> dict[str, np.ndarray]:
    """The rearranged bytes of a slice of texts with their new offsets, and each text's units, form and part lengths."""
    rows = len(offsets) - 1
    _, ends, first = X.words(data, offsets)
    words = np.diff(first)
    # White space goes with the word after it, and forms a unit only at the end of a text.
    last = np.append(ends, 0)[np.maximum(first[1:] - 1, 0)]
    tail = (np.diff(offsets) > 0) & ((words == 0) | (last < offsets[1:]))
    units = words + tail
    form, low, high = draw_cuts(draws, units, rate, suffix_first)
    form[np.diff(offsets) == 0] = 0
    form[markers(data, offsets)[1]] = 0

    def place(unit: np.ndarray) -> np.ndarray:
        inner = np.append(ends, 0)[np.where((unit > 0) & (unit <= words), first[:-1] + unit - 1, 0)]
        return np.where(unit == 0, offsets[:-1], np.where(unit > words, offsets[1:], inner))

    cut_a, cut_b = np.where(form > 0, place(low), offsets[1:]), np.where(form > 0, place(high), offsets[1:])
    start = np.stack([offsets[:-1], cut_b, cut_a])
    size = np.stack([cut_a - offsets[:-1], offsets[1:] - cut_b, cut_b - cut_a])
    moved = np.concatenate([[0], np.cumsum(np.diff(offsets) + len(LETTERS) * WIDTH * (form > 0))])
    target = np.repeat(moved[None, :-1], 3, 0)
    out = np.empty(int(moved[-1]), np.uint8)
    for kind, order in WRITTEN.items():
        own = np.flatnonzero(form == kind)
        at = moved[own]
        for part in order:
            out[at], out[at + 1], out[at + 2] = ord("<"), LETTERS[part], ord(">")
            target[part, own] = at + WIDTH
            at = at + WIDTH + size[part, own]
    shift = shifts(Moves(start.ravel(), size.ravel(), target.ravel()), len(data))
    out[np.arange(len(data)) + shift] = data
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return {"data": out, "offsets": moved, "units": units, "form": form, "prefix": chars[cut_a] - chars[offsets[:-1]], "middle": chars[cut_b] - chars[cut_a]}


def restore(data: np.ndarray, offsets: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The plain bytes and offsets of rearranged texts, from their markers."""
    at, row = markers(data, offsets)
    at = at[form[row] > 0].reshape(-1, 3)
    start, size = np.repeat(offsets[None, :-1], 3, 0), np.zeros((3, len(form)), np.int64)
    size[0] = np.diff(offsets)
    own = np.flatnonzero(form > 0)
    begins, ends = at + WIDTH, np.column_stack([at[:, 1:], offsets[own + 1]])
    for kind, order in WRITTEN.items():
        mine = form[own] == kind
        for k, part in enumerate(order):
            start[part, own[mine]] = begins[mine, k]
            size[part, own[mine]] = ends[mine, k] - begins[mine, k]
    plain = np.concatenate([[0], np.cumsum(size.sum(0))])
    # Plain order is prefix, middle, suffix.
    begin = np.stack([plain[:-1], plain[:-1] + size[0] + size[2], plain[:-1] + size[0]])
    shift = shifts(Moves(begin.ravel(), size.ravel(), start.ravel()), int(plain[-1]))
    return data[np.arange(len(shift)) + shift], plain


def _strings(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    columns = [pa.LargeStringArray.from_buffers(len(o) - 1, pa.py_buffer(o.astype(np.int64)), pa.py_buffer(d)) for d, o in parts]
    return pa.concat_arrays(columns).cast(pa.string()) if columns else pa.array([], pa.string())


def fill_in_middle(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Rearrange ``rate`` percent of the texts, ``suffix_first`` percent of those with the suffix in front.

    Adds ``output``, ``form`` (plain, psm or spm), ``n`` (words, with one more for
    white space at the end), ``prefix_chars`` and ``middle_chars`` (null if plain);
    columns of the same name are replaced.  Cuts and form follow from ``seed`` and
    ``doc_id`` alone, so a repeated run gives the same output; rows without
    ``doc_id`` share one draw.  A null text is empty.  Empty texts and those that
    already hold a marker stay plain.
    """

    def worker():
        def compute(batch: pa.RecordBatch) -> dict:
            draws, found = _hex_numbers(batch.column("output")), []
            for at, to, data, offsets in X.slices(batch.column("text")):
                found.append(rearrange(data, offsets, draws[at:to], rate, suffix_first))
            join = lambda name: np.concatenate([f[name] for f in found]) if found else np.zeros(0, np.int64)
            form = join("form")
            return {
                "output": _strings([(f["data"], f["offsets"]) for f in found]),
                "form": pa.array(np.array(FORMS, object)[form], pa.string()),
                "n": pa.array(join("units")),
                "prefix_chars": pa.array(join("prefix"), mask=form == 0),
                "middle_chars": pa.array(join("middle"), mask=form == 0),
            }

        return compute

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    columns = {"output": "string", "form": "string", "n": "bigint", "prefix_chars": "bigint", "middle_chars": "bigint"}
    return X.with_columns(docs.withColumn("output", digest), columns, worker)


def restore_texts(arranged: DataFrame) -> DataFrame:
    """Add ``restored``, the plain text, to rows with ``output`` and ``form``."""

    def worker():
        def compute(batch: pa.RecordBatch) -> dict:
            form = np.array([FORMS.index(f) for f in batch.column("form").to_pylist()], np.int64)
            return {"restored": _strings([restore(data, offsets, form[at:to]) for at, to, data, offsets in X.slices(batch.column("output"))])}

        return compute

    return X.with_columns(arranged, {"restored": "string"}, worker)


def rearranged_digests(spark, folder: str) -> DataFrame:
    """Form, cuts and digests of every rearranged document, and of the text restored from it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    both = restore_texts(fill_in_middle(docs).drop("text"))
    digests = [F.sha2(c, 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return both.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
