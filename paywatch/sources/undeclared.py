"""Loading delimited files whose column types nobody declared.

Each value is tested against every type in one distributed pass, and a column gets the
first type that all its values have.  So a single odd value in the last line of any file
counts, and no value is lost or changed by the choice.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paywatch.sources.csv import READ_OPTIONS, file_headers
from paywatch.sources.tables import replace_table

# Types in the order in which they are tried, with the form their values have. Numbers
# with leading zeros, signs or spaces are text: they would not come back as they were.
FORMS = {
    "bigint": r"^(0|-?[1-9][0-9]{0,18})$",
    "double": r"^(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|-?Infinity)$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$",
}
# Whole numbers up to this size are exact as DOUBLE.
EXACT = 2**53


def has_type(value: Column, name: str) -> Column:
    """Whether a text is a value of a type, null for null."""
    fits = value.rlike(FORMS[name]) & value.try_cast(name).isNotNull()
    if name == "double":
        whole = value.rlike(r"^-?[0-9]+$")
        fits = fits & (~whole | F.coalesce(F.abs(value.try_cast("decimal(38,0)")) <= EXACT, F.lit(False)))
    return F.when(value.isNotNull(), fits)


def files_with_broken_lines(spark: SparkSession, path: str) -> set[str]:
    """The files under ``path`` in which a line may be only a part of a record, because a quoted field goes on after it."""
    line = F.regexp_replace("value", r"\r$", "")
    # Without doubled quotes and then without whole quoted fields, no quote is left in a line that is a record.
    rest = F.regexp_replace(F.replace(line, F.lit('""'), F.lit("")), r'(^|,)"[^"]*"(?=,|$)', "$1")
    # Lines of blanks alone are values here, but would be left out of a file read line by line.
    broken = rest.contains('"') | line.contains("\r") | line.rlike(r"^[\x00-\x20]+$")
    found = spark.read.text(path, lineSep="\n").where(broken).select("_metadata.file_path").distinct()
    return {unquote(row.file_path) for row in found.toLocalIterator()}


def read_as_text(spark: SparkSession, path: str) -> DataFrame:
    """All columns of headed files as text, by name; empty fields are null, as are columns that a file lacks.

    Fields may hold separators, quotes and line breaks.  Columns come in the order in
    which the files, by path, name them.  No file with a header is an error.  Several
    tasks share a large file, unless a field in it holds a line break.
    """
    by_header = file_headers(spark, path)
    names = list(dict.fromkeys(name for header in by_header for name in header))
    if not names:
        raise ValueError(f"no file at {path} has a header")
    for header in [*by_header, names]:
        if len({name.lower() for name in header}) < len(header):
            raise ValueError(f"column names must differ in more than case: {header}")
    broken, parts = files_with_broken_lines(spark, path), []
    alike = [(h, whole, [f for f in files if (f in broken) == whole]) for h, files in by_header.items() for whole in (False, True)]
    for header, whole, files in alike:
        if not files:
            continue
        schema = T.StructType([T.StructField(name, T.StringType()) for name in header])
        rows = spark.read.options(**READ_OPTIONS).option("multiLine", whole).schema(schema).csv(files)
        parts.append(rows.select(*[F.nullif(F.col(f"`{n}`"), F.lit("")).alias(n) if n in header else F.lit(None).cast("string").alias(n) for n in names]))
    return reduce(DataFrame.unionByName, parts)


def column_types(text: DataFrame) -> tuple[int, dict[str, tuple[str, int]]]:
    """The number of rows, and per column its type and how many values it has, from one pass."""
    tests = [F.count(F.lit(1)).alias("rows")]
    for k, name in enumerate(text.columns):
        value = F.col(f"`{name}`")
        tests += [F.count(value).alias(f"n{k}"), *[F.bool_and(has_type(value, t)).alias(f"{t}{k}") for t in FORMS]]
    found = text.agg(*tests).first()
    return found["rows"], {name: (next((t for t in FORMS if found[f"{t}{k}"]), "string"), found[f"n{k}"]) for k, name in enumerate(text.columns)}


def load_undeclared(spark: SparkSession, path: str, table_path: str, first_rows: int = 3) -> tuple[DataFrame, dict]:
    """Load files into a table with the types their values allow, replacing it; a failure leaves it as it was.

    Reports the rows, the columns with type and number of values, and the first rows.
    """
    text = read_as_text(spark, path)
    rows, columns = column_types(text)
    typed = text.select(*[F.col(f"`{name}`").cast(kind).alias(name) for name, (kind, _) in columns.items()])
    table = replace_table(typed, table_path)
    report = {"rows": rows, "columns": columns, "first_rows": [r.asDict() for r in table.limit(first_rows).collect()]}
    return table, report


def load_report_table(spark: SparkSession, reports: dict[str, dict]) -> DataFrame:
    """One row per table and column of several load reports."""
    rows = [
        (table, k, name, kind.upper(), report["rows"], filled)
        for table, report in reports.items()
        for k, (name, (kind, filled)) in enumerate(report["columns"].items(), 1)
    ]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, column_type string, row_count bigint, filled bigint")
