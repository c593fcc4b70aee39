"""Exact quantiles of a few very large groups, from counts per value.

Sorting a group would put all of it in one task. Counting equal values first
leaves one row per distinct value, and ranks are then found in two steps: among
ranges of ``RANGE`` values, then within the range that holds the rank. For
32-bit values neither step sorts more than ``RANGE`` rows of a group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE = 65536


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``(*keys, value, n)``, combined before the shuffle."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))


def exact_quantiles(counts: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, int]) -> DataFrame:
    """Per group, the values at ranks ``ceil(percent * n / 100)`` in ascending order, from rank 1.

    ``counts`` has one row per group and whole-number value with its count
    ``n``; ``percents`` maps result columns to percents. Null values and empty
    groups have no place in it.
    """
    keys = list(keys)
    ranged = counts.withColumn("_range", F.floor(F.col(value) / RANGE))
    ranges = ranged.groupBy(*keys, "_range").agg(F.sum("n").alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_range"))
    total = F.sum("_n").over(Window.partitionBy(*keys))
    ranks = F.array(*[F.struct(F.lit(name).alias("name"), F.expr(f"(_total * {int(percent)} + 99) div 100").alias("rank"))
                      for name, percent in percents.items()])
    wanted = (ranges.withColumn("_upto", upto).withColumn("_total", total)
              .select(*keys, "_range", "_upto", "_n", F.explode(ranks).alias("_q"))
              .where((F.col("_q.rank") <= F.col("_upto")) & (F.col("_q.rank") > F.col("_upto") - F.col("_n")))
              .select(*keys, "_range", F.col("_q.name").alias("_name"), (F.col("_q.rank") - F.col("_upto") + F.col("_n")).alias("_rest")))
    near = ranged.join(wanted, [*keys, "_range"])
    reached = F.sum("n").over(Window.partitionBy(*keys, "_name").orderBy(value))
    found = near.withColumn("_reached", reached).where(F.col("_reached") >= F.col("_rest"))
    return found.groupBy(*keys).agg(*[F.min(F.when(F.col("_name") == name, F.col(value))).alias(name) for name in percents])
