"""Pairing of openings with closings.

An opening (state 1) is closed by the earliest closing (state 0) of the same
device strictly later in time and no later than the period end. Several
openings may share one closing, a closing in the same second does not
close, and openings without such a closing stay open. Because a closing is
later than its opening and the opening is inside the period, filtering the
readings to the period once serves both sides of the search.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.functions.time import duration_s, epoch_seconds
from dwell.operators.ordered import DEFAULT_SLICE_ROWS, next_match
from dwell.operators.period import in_period

OPEN, CLOSED = 1, 0


def device_key(df: DataFrame, mac_col: str = "mac") -> DataFrame:
    """MACs compare without case: store and group them upper-cased."""
    return df.withColumn(mac_col, F.upper(F.col(mac_col)))


def attach_closes(df: DataFrame, keys: Sequence[str] = ("mac",), time_col: str = "created_at",
                  state_col: str = "state", target_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Add ``closed_at`` to every opening row (null on other rows).

    ``closed_at`` is the earliest closing time of the same key strictly after
    the row. Rows are searched latest first; at equal times openings sort
    before closings, so a same-second closing is not seen by the opening.
    All rows are kept, so the caller can still aggregate over them.
    """
    t, s = F.col(time_col), F.col(state_col)
    with_close = next_match(
        df, keys,
        order_desc=[F.desc(time_col), F.desc(state_col)],
        target=F.when(s == CLOSED, t),
        name="_next_close",
        slice_order=epoch_seconds(t),
        target_rows=target_rows,
    )
    return (with_close
            .withColumn("closed_at", F.when(s == OPEN, F.col("_next_close")))
            .drop("_next_close"))


def pair_intervals(detections: DataFrame, start, end,
                   target_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Every opening in ``[start, end]`` with its closing in the period, or null.

    Columns: id, mac, opened_at, closed_at, duration_s.
    """
    rows = device_key(in_period(detections, start, end)).select("id", "mac", "created_at", "state")
    paired = attach_closes(rows, target_rows=target_rows).where(F.col("state") == OPEN)
    return paired.select(
        "id", "mac",
        F.col("created_at").alias("opened_at"),
        "closed_at",
        duration_s("created_at", "closed_at").alias("duration_s"),
    )


def completed(intervals: DataFrame) -> DataFrame:
    """Only the openings that closed within the period."""
    return intervals.where(F.col("closed_at").isNotNull())


def pair_within(detections: DataFrame, period_col: str, period_expr,
                target_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Pair openings with closings inside each calendar period of a column.

    ``period_expr`` maps ``created_at`` to the period it belongs to (a day,
    a week). Each period is its own report period: a closing in a later
    period does not close. Columns: id, mac, <period_col>, opened_at,
    closed_at, duration_s.
    """
    rows = (device_key(detections)
            .select("id", "mac", "created_at", "state")
            .withColumn(period_col, period_expr))
    paired = attach_closes(rows, keys=("mac", period_col), target_rows=target_rows)
    return (paired.where(F.col("state") == OPEN)
            .select("id", "mac", period_col,
                    F.col("created_at").alias("opened_at"), "closed_at",
                    duration_s("created_at", "closed_at").alias("duration_s")))


def opens(df: DataFrame, state_col: str = "state") -> DataFrame:
    """Readings that open (state 1)."""
    return df.where(F.col(state_col) == OPEN)


def closes(df: DataFrame, state_col: str = "state") -> DataFrame:
    """Readings that close (state 0); other codes neither open nor close."""
    return df.where(F.col(state_col) == CLOSED)
