"""CSV in and out: landed payment files, and exports for investigators.

Files are written with a header, fields quoted with ``"`` and quotes
doubled, a null as an empty unquoted field and an empty string as ``""``.
Reading uses the same conventions (and multi-line records), so every value
reads back unchanged and null stays distinct from the empty string.
"""

from __future__ import annotations

import csv
import datetime as dt
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paywatch import schemas as S
from paywatch.operators.numbering import number_rows

# Marker for "null" on read that never occurs in data: an unquoted empty
# field maps to it (hence to null) while a quoted "" stays an empty string.
_NULL_MARK = "\u0000"

# Spaces around values are data (``'CASH_OUT '`` is not ``'CASH_OUT'``): never trim them.
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_WRITE = {"header": "true", "quote": '"', "escape": '"', "escapeQuotes": "true", **_KEEP_SPACES}
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": _NULL_MARK,
    "mode": "FAILFAST",
    **_KEEP_SPACES,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files in the new folder ``path`` (an existing one is an error)."""
    df.write.mode("errorifexists").options(**_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV written by :func:`write_csv`, with a declared schema."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def export_csv(df: DataFrame, folder: str, name: str, as_of: dt.date | str) -> str:
    """Export ``df`` as ``<folder>/<name>_YYYYMMDD`` and return that path."""
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    path = f"{folder.rstrip('/')}/{name}_{day.strftime('%Y%m%d')}"
    write_csv(df, path)
    return path


def _checked_cast(name: str, dtype: T.DataType):
    text = F.col(name)
    value = text.try_cast(dtype)
    bad = F.raise_error(F.concat(F.lit(f"unparsable {name}: "), text))
    return F.when(text.isNotNull() & value.isNull(), bad).otherwise(value).cast(dtype).alias(name)


def file_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by the column names in their first line, read by one Spark job; empty files are left out."""
    begun = spark.read.text(path).filter("_metadata.file_block_start = 0")
    lines = begun.select("value", "_metadata.file_path", F.monotonically_increasing_id().alias("place"))
    first = lines.groupBy("file_path").agg(F.min_by("value", "place").alias("line"))
    by_header: dict[tuple[str, ...], list[str]] = {}
    # One row per file.
    for row in first.orderBy("file_path").toLocalIterator():
        if line := row.line.lstrip("\ufeff").rstrip("\r"):
            by_header.setdefault(tuple(next(csv.reader([line]))), []).append(unquote(row.file_path))
    return by_header


def read_payment_files(
    spark: SparkSession,
    path: str,
    schema: T.StructType = S.TRANSACTIONS,
    key: str | None = "tx_id",
    optional: Sequence[str] = (),
    keep_extra: bool = False,
) -> DataFrame:
    """Read landed payment CSV files into the declared schema.

    Columns are bound by the header of each file, not by position, so files
    may order their columns differently.  A header lacking a
    required column, or a value that does not parse to its type, stops the
    job with an error; a missing path does too.  Nothing is trimmed,
    case-folded, merged or dropped.  Without a ``key`` column, lines are
    numbered 1, 2, 3 ... in file order (file path, then position in it);
    with ``key=None`` every column must be there.  A file may lack the
    ``optional`` columns, which are then null in its rows.  ``keep_extra``
    keeps columns beyond the schema, as text.
    """
    # Payment lines never span lines, so the files are read splittable
    # (multi-line parsing would put each whole file in one task).
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", "false").option("inferSchema", "false")
    by_header = file_headers(spark, path)
    required = [f.name for f in schema.fields if f.name != key and f.name not in optional]
    for header, files in by_header.items():
        if missing := [c for c in required if c not in header]:
            raise ValueError(f"landed files {files[:3]} lack columns {missing}")
    if not by_header:
        raise ValueError(f"landed files at {path} have no header")
    keyed = key is None or all(key in header for header in by_header)
    declared = [f.name for f in schema.fields if keyed or f.name != key]
    extra = sorted({c for header in by_header for c in header} - {*schema.names}) if keep_extra else []
    place = [] if keyed else [
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"),
    ]
    parts = [
        reader.csv(files).select(
            *[F.col(f"`{c}`") if c in header else F.lit(None).cast("string").alias(c) for c in [*declared, *extra]],
            *place,
        )
        for header, files in by_header.items()
    ]
    raw = reduce(DataFrame.unionByName, parts)
    if not keyed:
        raw = number_rows(raw, ["_file", "_block", "_line"], id_col=key).drop("_file", "_block", "_line")
    return raw.select(*[_checked_cast(f.name, f.dataType) for f in schema.fields], *[F.col(f"`{c}`") for c in extra])


def load_report(table: DataFrame, n: int = 3) -> dict:
    """Row count, the first ``n`` rows by key, and the column names and types of a load."""
    return {
        "rows": table.count(),
        "first_rows": [r.asDict() for r in table.orderBy("tx_id").limit(n).collect()],
        "columns": table.dtypes,
    }
