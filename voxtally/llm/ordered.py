"""Running totals over a whole table in a stated order, without sending the table through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxtally.session import checkpointed


def with_total_before(df: DataFrame, order: list[Column], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows that come before in ``order``.

    Rows are dealt to ranges; the ranges are stored before they are summed,
    so that both passes see the same ones.  Only one sum per range meets in
    one task.  ``order`` must put equal rows in a fixed order or leave only
    rows that are alike in ``value`` tied.
    """
    ranged = checkpointed(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sums = ranged.groupBy("_range").agg(F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(F.broadcast(bases), "_range")  # one row per range
            .withColumn(out, (F.col("_base") + F.col("_within")).cast("long")).drop("_range", "_within", "_base"))
