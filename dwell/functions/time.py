"""Time and duration expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest value a MySQL TIME column can show: 838:59:59.
TIME_CAP_SECONDS = 3020399


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_s(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (null if either is null)."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 of a zone-free timestamp."""
    return F.timestamp_diff("SECOND", _epoch(), col(ts))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-free timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch(), col(ts))


def add_seconds(ts: str | Column, seconds: str | Column) -> Column:
    return F.timestamp_add("SECOND", col(seconds), col(ts))


def truncate_ntz(unit: str, ts: str | Column) -> Column:
    """``date_trunc`` that stays zone-free (``date_trunc`` returns TIMESTAMP)."""
    return F.date_trunc(unit, col(ts)).cast("timestamp_ntz")


def hms(seconds: str | Column, cap: bool = True) -> Column:
    """Seconds as ``HH:MM:SS``; hours may pass 24 and keep at least two digits.

    With ``cap`` the value saturates at 838:59:59 like a MySQL TIME.
    """
    s = col(seconds).cast("long")
    if cap:
        s = F.least(s, F.lit(TIME_CAP_SECONDS))
    text = F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor(s % 3600 / 60), s % 60)
    return F.when(col(seconds).isNull(), F.lit(None).cast("string")).otherwise(text)


def format_ts(ts: str | Column) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(col(ts), "yyyy-MM-dd HH:mm:ss")


# Spanish day and month names, lower case, Monday first / January first.
SPANISH_WEEKDAYS = ["lunes", "martes", "miércoles", "jueves", "viernes", "sábado", "domingo"]
SPANISH_MONTHS = [
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
]


def spanish_long_date(ts: str | Column) -> Column:
    """Long Spanish date with time, e.g. ``lunes, 8 de enero de 2024 9:05:07``."""
    t = col(ts)
    weekdays = F.array(*[F.lit(d) for d in SPANISH_WEEKDAYS])
    months = F.array(*[F.lit(m) for m in SPANISH_MONTHS])
    # weekday(): 0 = Monday ... 6 = Sunday
    text = F.concat(
        F.element_at(weekdays, F.weekday(t) + 1), F.lit(", "),
        F.dayofmonth(t).cast("string"), F.lit(" de "),
        F.element_at(months, F.month(t)), F.lit(" de "),
        F.year(t).cast("string"), F.lit(" "),
        F.hour(t).cast("string"), F.lit(":"),
        F.date_format(t, "mm:ss"),
    )
    return F.when(t.isNull(), F.lit(None).cast("string")).otherwise(text)
