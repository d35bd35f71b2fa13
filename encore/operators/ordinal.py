"""Positions of rows in a total order, without a single-partition window.

A window with an ORDER BY and no PARTITION BY moves every row to one task. Instead, rows
are range-partitioned and sorted, each row takes its index inside its partition, and
each partition's offset is the number of rows in the partitions before it. Only one row
per partition reaches the offsets table, which is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import checkpoint_root

_INDEX_BITS = 33  # monotonically_increasing_id keeps the record index in its low 33 bits


def with_position_of_few(df: DataFrame, order: list[Column | str], name: str = "pos") -> DataFrame:
    """The same for a table known to be small, sorted in one task: far cheaper than a distributed sort."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def with_position(df: DataFrame, order: list[Column | str], name: str = "pos") -> DataFrame:
    """Add a 1-based position column following `order`; ties take an arbitrary order."""
    checkpoint_root(df.sparkSession)
    tagged = (df.orderBy(*order)
              .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"))
              .checkpoint(eager=True))
    counts = tagged.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    index = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), _INDEX_BITS)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + index + 1)
            .drop("_part", "_mono", "_offset"))


def with_shared_position(df: DataFrame, by: str, within: list[str] | None = None, name: str = "position") -> DataFrame:
    """Add 1 plus the number of rows with a larger `by`, so equal values share a position; optionally in each group.

    Only the distinct values are ordered, not the rows, so no group has to fit into one task.
    """
    keys = [*(within or []), by]
    values = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    larger = Window.partitionBy(*(within or [])).orderBy(F.desc(by)).rowsBetween(Window.unboundedPreceding, -1)
    places = values.select(*keys, (F.coalesce(F.sum("_rows").over(larger), F.lit(0)) + 1).alias(name))
    return df.join(places, keys)
