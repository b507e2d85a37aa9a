"""Dense row numbers in a total order, computed without a single-task window.

A global ``row_number()`` moves every row into one task.  Instead the rows
are range-partitioned on the order key and sorted inside each partition,
then written once to the shared work folder, with each row's partition
and position as columns, so they stay fixed even if an executor is lost
and work is redone.
Each partition's row count gives its starting offset (one row per
partition, so that table stays small), and a row's number is its offset
plus its position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywatch.session import materialize

_PART = "_pw_part"
_SEQ = "_pw_seq"
_OFF = "_pw_off"


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    id_col: str = "row_id",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = start, start + 1, ... following ``order``.

    ``order`` must be a total order (a unique key) for the numbers to be
    reproducible.  ``partitions`` sets the number of range partitions; by
    default it follows ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_SEQ, F.monotonically_increasing_id())
    )
    ordered = materialize(ordered, "numbered")
    # One row per range partition: the running total of earlier partitions.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ordered.groupBy(_PART)
        .agg(F.count(F.lit(1)).alias("_pw_n"))
        .select(_PART, F.coalesce(F.sum("_pw_n").over(before), F.lit(0)).alias(_OFF))
    )
    position = F.col(_SEQ) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    return (
        ordered.join(F.broadcast(offsets), _PART)
        .withColumn(id_col, (F.col(_OFF) + position + F.lit(start)).cast("bigint"))
        .drop(_PART, _SEQ, _OFF)
    )
