"""Period filters: the first step of every report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def as_timestamp(value: str | dt.datetime | None, name: str) -> Column:
    """A zone-free timestamp literal; a missing bound is an error."""
    if value is None or (isinstance(value, str) and not value.strip()):
        raise ValueError(f"the period needs both bounds; {name} is missing")
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def check_period(start, end) -> tuple[Column, Column]:
    """Validate a period given as two bounds (or a two-element sequence)."""
    return as_timestamp(start, "start"), as_timestamp(end, "end")


def period_of(period) -> tuple:
    """Unpack a ``[from, to]`` period; anything but two elements is an error."""
    if not isinstance(period, (list, tuple)) or len(period) != 2:
        raise ValueError("a period is a sequence of exactly two bounds")
    return period[0], period[1]


def in_period(df: DataFrame, start, end, time_col: str = "created_at",
              date_col: str | None = None) -> DataFrame:
    """Rows with ``start <= time <= end``; a reversed period gives no rows.

    When the table is partitioned by a date column, pass it as ``date_col``
    so the same bounds also prune partitions.
    """
    lo, hi = check_period(start, end)
    out = df.where(F.col(time_col).between(lo, hi))
    if date_col:
        out = out.where(F.col(date_col).between(F.to_date(lo), F.to_date(hi)))
    return out


def trailing_period(as_of, days: int = 7) -> tuple[str, str]:
    """The dashboard default: ``days`` days ending at ``as_of`` cut to the minute."""
    if as_of is None:
        raise ValueError("as_of is required")
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    end = as_of.replace(second=0, microsecond=0)
    start = end - dt.timedelta(days=days)
    return start.strftime("%Y-%m-%d %H:%M:%S"), end.strftime("%Y-%m-%d %H:%M:%S")
