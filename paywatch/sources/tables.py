"""Reading and writing the monitoring tables as Parquet under a root folder.

A table named ``t`` lives at ``<root>/t.parquet``.  It is either plain Parquet
(a file or a folder of part files) or kept in versions:

- ``_data/<name>/``: the rows that one write added,
- ``_files/<name>/``: which data files make up a version, with the number of
  rows and the smallest and largest key in each,
- ``_current/<number>``: a small file that names a version's file list and its
  schema.  The highest number is the table.

That last file is written when all else is in place, so a job that fails at any
point leaves the table as it was.  Rows are written once, a version shares the
files it doesn't change with the one before, and running queries keep reading
theirs.  Earlier versions stay until someone deletes them.  Read such a table with
:func:`open_table`; Spark's own reader skips the folders and finds no data there.
One writer at a time: of two that finish together, the second fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Version(NamedTuple):
    """A state of a table: its number, the folder with its file list, its schema, key column and the writer's notes."""

    number: int
    files: str
    schema: T.StructType
    key: str | None
    notes: dict


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root``; with a schema, cast to it by column name."""
    df = open_table(spark, table_path(root, name))
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder or file exists, through the Hadoop file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def current_version(spark: SparkSession, path: str) -> Version | None:
    """The newest version of a table; None if it is plain Parquet or doesn't exist."""
    fs, folder = _fs(spark, f"{path}/_current")
    if not fs.exists(folder):
        return None
    number = max((s.getPath().getName() for s in fs.listStatus(folder)), default=None)
    if number is None:
        return None
    return version_of(spark, path, int(number))


def version_of(spark: SparkSession, path: str, number: int) -> Version:
    """An earlier version of a table."""
    stored = json.loads(spark.read.text(f"{path}/_current/{number:012d}", wholetext=True).first()[0])
    return Version(number, stored["files"], T.StructType.fromJson(stored["schema"]), stored["key"], stored["notes"])


def _file_list(spark: SparkSession, path: str, version: Version) -> DataFrame:
    return spark.read.parquet(f"{path}/{version.files}")


def _read_files(spark: SparkSession, path: str, schema: T.StructType, files: list[str]) -> DataFrame:
    """The rows of some of a table's files; columns that a file lacks are null in its rows."""
    if not files:
        return spark.createDataFrame([], T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields]))
    return spark.read.schema(schema).parquet(*[f"{path}/{f}" for f in files])


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a table, in versions or plain."""
    version = current_version(spark, path)
    if version is None:
        return spark.read.parquet(path)
    return _read_files(spark, path, version.schema, [r.file for r in _file_list(spark, path, version).select("file").collect()])


def _described(spark: SparkSession, path: str, folder: str, schema: T.StructType, key: str | None) -> DataFrame:
    """One row per data file of ``folder``: its rows and the range of its keys."""
    rows = spark.read.schema(schema).parquet(f"{path}/{folder}")
    value = F.col(key) if key else F.lit(None).cast("bigint")
    file = F.concat(F.lit(f"{folder}/" if folder else ""), F.col("_metadata.file_name"))
    return rows.select(file.alias("file"), value.alias("key")).groupBy("file").agg(
        F.count(F.lit(1)).alias("rows"), F.min("key").alias("low"), F.max("key").alias("high")
    )


def _publish(
    spark: SparkSession, path: str, before: Version | None, files: DataFrame, schema: T.StructType, key: str | None, notes: dict | None = None
) -> None:
    """Store a file list and make it the table's current version."""
    name = f"_files/{uuid.uuid4().hex}"
    files.coalesce(1).write.mode("errorifexists").parquet(f"{path}/{name}")
    number = before.number + 1 if before else 1
    fs, hpath = _fs(spark, f"{path}/_current/{number:012d}")
    # Fails if another writer has taken the number.
    out = fs.create(hpath, False)
    out.write(json.dumps({"files": name, "schema": schema.jsonValue(), "key": key, "notes": notes or {}}).encode())
    out.close()


def replace_table(df: DataFrame, path: str, key: str | None = None, notes: dict | None = None) -> DataFrame:
    """Make ``df`` the whole content of a table, as a new version, and return it read back.

    ``key`` names the column by which :func:`update_table` will look for rows.  An
    empty input leaves an empty table with the schema.  ``notes`` are kept with the version.  A plain Parquet folder at
    ``path`` keeps its files, which are no longer part of the table.
    """
    spark = df.sparkSession
    before = current_version(spark, path)
    data = f"_data/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{path}/{data}")
    _publish(spark, path, before, _described(spark, path, data, df.schema, key), df.schema, key, notes)
    return open_table(spark, path)


def _ranges_hit(keys: DataFrame, files: pd.DataFrame) -> list[str]:
    """The files whose range of keys holds at least one of ``keys`` (one column)."""
    files = files.dropna(subset=["low"])
    shared = keys.sparkSession.sparkContext.broadcast((files["low"].to_numpy(), files["high"].to_numpy()))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        low, high = shared.value
        hit = np.zeros(len(low), bool)
        for pdf in batches:
            values = np.sort(pdf.iloc[:, 0].dropna().to_numpy())
            hit |= np.searchsorted(values, low) < np.searchsorted(values, high, side="right")
        yield pd.DataFrame({"place": np.flatnonzero(hit)})

    places = sorted(r.place for r in keys.mapInPandas(run, "place long").distinct().collect()) if len(files) else []
    return files["file"].iloc[places].tolist()


def files_with_keys(spark: SparkSession, path: str, version: Version, keys: DataFrame) -> list[str]:
    """The data files that hold any of ``keys``: first by their ranges, then by looking into the key column of those."""
    possible = _ranges_hit(keys, _file_list(spark, path, version).toPandas())
    rows = _read_files(spark, path, version.schema, possible)
    if not possible:
        return []
    named = rows.select(F.col(version.key).alias("_key"), F.col("_metadata.file_name").alias("file"))
    found = named.join(keys.toDF("_key"), "_key", "left_semi").select("file").distinct()
    names = {r.file for r in found.collect()}
    return [f for f in possible if f.rsplit("/", 1)[-1] in names]


def rows_with_keys(spark: SparkSession, path: str, version: Version, keys: DataFrame) -> DataFrame:
    """The rows whose key is among ``keys`` (one column), read only from files that can hold them."""
    rows = _read_files(spark, path, version.schema, files_with_keys(spark, path, version, keys))
    return rows.join(keys.toDF(version.key), version.key, "left_semi").select(rows.columns)


def keyed_version(spark: SparkSession, path: str, key: str) -> Version:
    """The current version of a table, with the ranges of ``key`` per file; a plain Parquet folder is taken over as the first one."""
    version = current_version(spark, path)
    if version is None or version.key != key:
        schema = open_table(spark, path).schema
        files = _described(spark, path, "", schema, key) if version is None else _redescribed(spark, path, version, key)
        _publish(spark, path, version, files, schema, key, version.notes if version else None)
        version = current_version(spark, path)
    return version


def changed_rows(spark: SparkSession, path: str, since: Version, now: Version) -> tuple[DataFrame, DataFrame]:
    """The rows of the files that ``now`` no longer has, and of those that it has and ``since`` hadn't.

    Rows that were only written again are in both.
    """
    old, new = ({r.file for r in _file_list(spark, path, v).select("file").collect()} for v in (since, now))
    return _read_files(spark, path, now.schema, sorted(old - new)), _read_files(spark, path, now.schema, sorted(new - old))


def update_table(
    path: str, delivery: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], key: str, notes: dict | None = None
) -> tuple[DataFrame, dict]:
    """Bring a delivery into a table, rewriting only the files that hold its keys.

    ``merge`` takes the rows of those files and the delivery, and returns the rows
    to keep.  It may treat each ``key`` by itself only, since it doesn't see the
    other files.  ``delivery`` is read several times, so store it first if it is
    costly.  A plain Parquet folder is taken over as the first version.  Returns the
    table, and how many rows were added and files rewritten and kept.
    """
    spark = delivery.sparkSession
    before = keyed_version(spark, path, key)
    touched = files_with_keys(spark, path, before, delivery.select(key))
    merged = merge(_read_files(spark, path, before.schema, touched), delivery)
    data = f"_data/{uuid.uuid4().hex}"
    # Sorted by key over all files, so that later deliveries find few of them.
    merged.repartitionByRange(key).sortWithinPartitions(key).write.mode("errorifexists").parquet(f"{path}/{data}")
    old = _file_list(spark, path, before)
    kept = old.filter(~F.col("file").isin(touched)) if touched else old
    _publish(spark, path, before, kept.unionByName(_described(spark, path, data, merged.schema, key)), merged.schema, key, notes or before.notes)
    after = _file_list(spark, path, current_version(spark, path))
    rows = [files.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0] for files in (after, old)]
    return open_table(spark, path), {"rows_added": rows[0] - rows[1], "files_rewritten": len(touched), "files_kept": kept.count()}


def _redescribed(spark: SparkSession, path: str, version: Version, key: str) -> DataFrame:
    """The file list of a version with the ranges of another key."""
    folders = {r.file.rpartition("/")[0] for r in _file_list(spark, path, version).select("file").collect()}
    current = _file_list(spark, path, version).select("file")
    parts = [_described(spark, path, folder, version.schema, key) for folder in sorted(folders)]
    described = parts[0] if parts else spark.createDataFrame([], "file string, rows bigint, low bigint, high bigint")
    for part in parts[1:]:
        described = described.unionByName(part)
    return described.join(current, "file", "left_semi")
