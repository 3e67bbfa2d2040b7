"""Running totals over long groups, in two levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total_before(rows: DataFrame, keys: Sequence[str], block: str, order: str, name: str, value: Column) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows of the same ``keys``, by block and then by ``order``.

    Rows are summed within their block and the totals of earlier blocks added, so a key with most of the rows is spread
    over its blocks.  Keys and blocks must not be NULL.
    """
    inside = Window.partitionBy(*keys, block).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*keys, block).agg(F.sum(value).alias("_sum"))
    blocks = blocks.select(*keys, block, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"))
    own = rows.withColumn("_own", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return own.join(blocks, [*keys, block]).withColumn(name, F.col("_own") + F.col("_earlier")).drop("_own", "_earlier")
