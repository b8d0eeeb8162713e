"""Row numbers over tables of any size: no task sees more than its own range of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxtally.session import checkpointed

_ROW_BITS = 33  # monotonically_increasing_id: the partition's number, then the row's within it


def numbered(df: DataFrame, order: list[Column], by: str | None = None, out: str = "position") -> DataFrame:
    """``df`` with ``out``, the number from 1 of each row by ``order``, within each value of ``by`` if given.

    The rows are sorted in ranges.  A row's number is its place in its range
    plus the sizes of the ranges before; with ``by``, less the rows of earlier
    values.  So the largest group is spread like all others.
    """
    keys = [*([F.col(by).asc()] if by else []), *order]
    placed = checkpointed(df.repartitionByRange(*keys).sortWithinPartitions(*keys)).withColumn("_id", F.monotonically_increasing_id())
    placed = placed.withColumn("_part", F.shiftright("_id", _ROW_BITS))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_n")).select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    rows = (placed.join(F.broadcast(sizes), "_part")
            .withColumn(out, F.col("_before") + F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1) + 1).drop("_part", "_id", "_before"))
    if by is None:
        return rows
    starts = rows.groupBy(by).agg(F.min(out).alias("_start")).withColumnRenamed(by, "_by")
    return (rows.join(starts, F.col(by).eqNullSafe(F.col("_by"))).withColumn(out, F.col(out) - F.col("_start") + 1).drop("_by", "_start"))
