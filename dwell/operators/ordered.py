"""Skew-safe ordered scans per key.

Several jobs need, for each row, a value from the rows before or after it
within its key (the previous state of a device, the next close after an
open, the latest time seen so far). A plain window partitioned by the key
sends every row of a key to one task, so one busy device would bound the
whole job. These helpers cut each hot key into *slices*: contiguous ranges
of the ordering column holding about ``target_rows`` rows each. Windows then
run per (key, slice), and a small per-slice summary carries values across
slice borders with a second window whose size is the number of slices, not
the number of rows. Keys under the target keep a single slice, so ordinary
keys cost one window as before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per slice of a hot key: large enough that ordinary devices never split,
# small enough that one slice sorts comfortably inside one task.
DEFAULT_SLICE_ROWS = 250_000

SLICE = "_slice"

# Rows are spread over the spans of this length (an hour, for seconds) in which a key has any.
SPAN = 3600


def assign_slices(df: DataFrame, keys: Sequence[str], order: Column,
                  target_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Add ``_slice``, a non-decreasing function of ``order`` within each key.

    ``order`` must be numeric. Only keys with more than ``target_rows`` rows
    are split, into ranges as wide as ``target_rows`` rows are on average over
    the spans in which the key is active. Gaps in its history or a single odd
    value far away therefore cost an extra slice and do not widen the others.
    The per-key statistics are aggregated map-side first, and the table of
    hot keys has at most ``rows / target_rows`` entries, so it is broadcast;
    a shuffled join would leave all slices of a key in one task.
    """
    keys = list(keys)
    stats = (df.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_lo"), F.max(order).alias("_hi"),
                  F.approx_count_distinct(F.floor(order / SPAN)).alias("_spans")))
    active = F.least(F.col("_hi") - F.col("_lo") + 1, F.col("_spans") * SPAN)
    hot = (stats.where(F.col("_n") > F.lit(target_rows))
           .select(*keys, F.col("_lo").alias("_slice_lo"),
                   (active.cast("double") / F.ceil(F.col("_n") / F.lit(target_rows))).alias("_slice_width")))
    sliced = df.join(F.broadcast(hot), keys, "left")
    slice_id = F.coalesce(F.floor((order - F.col("_slice_lo")) / F.col("_slice_width")), F.lit(0)).cast("long")
    return sliced.withColumn(SLICE, slice_id).drop("_slice_lo", "_slice_width")


def _sliced(df: DataFrame, keys: list[str], slice_order: Column, target_rows: int) -> tuple[DataFrame, bool]:
    """Slices of ``df``: its own ``_slice`` column if it has one, else new ones."""
    if SLICE in df.columns:
        return df, True
    return assign_slices(df, keys, slice_order, target_rows), False


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column,
                   name: str, slice_order: Column, target_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Add ``name``: ``value`` on the previous row of the key in ``order``.

    ``slice_order`` is a numeric column that orders like the first element of
    ``order``. The first row of a key gets null. An input that already has
    ``_slice`` (from :func:`assign_slices`) keeps its slices and the column.
    """
    keys = list(keys)
    sliced, keep = _sliced(df, keys, slice_order, target_rows)
    inner = Window.partitionBy(*keys, SLICE).orderBy(*order)
    windowed = (sliced.withColumn("_inner_prev", F.lag(value).over(inner))
                .withColumn("_first", F.row_number().over(inner) == 1)
                .withColumn("_value", value))
    # Last value of each slice, ordered like the rows; computed from the
    # windowed rows so it reuses their shuffle.
    summary = (windowed.groupBy(*keys, SLICE)
               .agg(F.max_by("_value", F.struct(*order)).alias("_slice_last")))
    carry = summary.select(
        *keys, SLICE,
        F.lag("_slice_last").over(Window.partitionBy(*keys).orderBy(SLICE)).alias("_carry_prev"))
    out = windowed.join(carry, keys + [SLICE], "left")
    out = out.withColumn(name, F.when(F.col("_first"), F.col("_carry_prev")).otherwise(F.col("_inner_prev")))
    out = out.drop("_inner_prev", "_carry_prev", "_first", "_value")
    return out if keep else out.drop(SLICE)


def row_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str,
                slice_order: Column, target_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Add ``name``: the place of each row in its key's ``order``, from 0."""
    keys = list(keys)
    sliced, keep = _sliced(df, keys, slice_order, target_rows)
    numbered = sliced.withColumn("_inner", F.row_number().over(Window.partitionBy(*keys, SLICE).orderBy(*order)) - 1)
    sizes = numbered.groupBy(*keys, SLICE).agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1))
    out = numbered.join(sizes.select(*keys, SLICE, before.alias("_before")), keys + [SLICE], "left")
    out = out.withColumn(name, F.col("_inner") + F.coalesce("_before", F.lit(0))).drop("_inner", "_before")
    return out if keep else out.drop(SLICE)


def running_before(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column,
                   agg: str, name: str, slice_order: Column,
                   target_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Add ``name``: ``agg`` ('max' or 'min') of ``value`` over earlier rows of the key."""
    keys = list(keys)
    fn = {"max": F.max, "min": F.min}[agg]
    least_or_greatest = {"max": F.greatest, "min": F.least}[agg]
    sliced, keep = _sliced(df, keys, slice_order, target_rows)
    inner = (Window.partitionBy(*keys, SLICE).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, -1))
    windowed = sliced.withColumn("_inner", fn(value).over(inner)).withColumn("_value", value)
    summary = windowed.groupBy(*keys, SLICE).agg(fn("_value").alias("_slice_agg"))
    carry = summary.select(
        *keys, SLICE,
        fn("_slice_agg").over(Window.partitionBy(*keys).orderBy(SLICE)
                              .rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    out = windowed.join(carry, keys + [SLICE], "left")
    out = out.withColumn(name, least_or_greatest(F.col("_inner"), F.col("_carry")))
    out = out.drop("_inner", "_carry", "_value")
    return out if keep else out.drop(SLICE)


def next_match(df: DataFrame, keys: Sequence[str], order_desc: Sequence[Column],
               target: Column, name: str, slice_order: Column,
               target_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Add ``name``: the least ``target`` over this row and the rows after it.

    ``target`` is null on rows that are not candidates. ``order_desc`` is the
    row order *reversed* (latest first); rows placed before the current one
    in that order, and the row itself, are searched. This is a running
    minimum over a descending order, which Spark evaluates in one pass,
    unlike a frame that ends at unbounded following.
    """
    keys = list(keys)
    sliced = assign_slices(df, keys, slice_order, target_rows)
    inner = (Window.partitionBy(*keys, SLICE).orderBy(*order_desc)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    windowed = sliced.withColumn("_inner", F.min(target).over(inner))
    # The least target of a slice is the least running value in it.
    summary = windowed.groupBy(*keys, SLICE).agg(F.min("_inner").alias("_slice_min"))
    carry = summary.select(
        *keys, SLICE,
        F.min("_slice_min").over(Window.partitionBy(*keys).orderBy(F.desc(SLICE))
                                 .rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    out = windowed.join(carry, keys + [SLICE], "left")
    out = out.withColumn(name, F.least(F.col("_inner"), F.col("_carry")))
    return out.drop("_inner", "_carry", SLICE)
