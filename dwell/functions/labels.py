"""Labels and bands shown to people."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwell.functions.time import col

# State labels of the report: 1 open, 0 closed, anything else unknown.
OPEN_LABEL = "Abierto"
CLOSED_LABEL = "Cerrado"
UNKNOWN_LABEL = "Desconocido"


def state_label(state: str | Column) -> Column:
    s = col(state)
    return (F.when(s == 1, F.lit(OPEN_LABEL))
            .when(s == 0, F.lit(CLOSED_LABEL))
            .otherwise(F.lit(UNKNOWN_LABEL)))


def battery_band(battery: str | Column) -> Column:
    """Dashboard colour band: under 20 danger, under 50 warning, else success."""
    b = col(battery)
    return (F.when(b < 20, F.lit("danger"))
            .when(b < 50, F.lit("warning"))
            .when(b.isNotNull(), F.lit("success")))


def hms_seconds(text: str | Column) -> Column:
    """Seconds of an ``H:M:S`` text (hours may exceed 24)."""
    parts = F.split(col(text), ":")
    return (F.element_at(parts, 1).cast("long") * 3600
            + F.element_at(parts, 2).cast("long") * 60
            + F.element_at(parts, 3).cast("long"))


def duration_text(seconds: str | Column) -> Column:
    """Readable duration of the dashboard cards.

    Under a minute: ``N segundos``; under an hour: minutes rounded half up,
    ``N min``; else hours to one decimal, ``X.Y horas``. The hours round the
    binary double ``s / 3600`` half up on its exact value, as JavaScript's
    ``toFixed(1)`` does: 4140 s is 1.15 stored slightly below the midpoint,
    so ``1.1``; 4500 s is exactly 1.25, so ``1.3``. The exact value of the
    double is ``n / 2**52`` with ``n`` an integer (hours are at least 1), so
    the rounding is done in exact integer arithmetic on ``n``.
    """
    s = col(seconds).cast("long")
    minutes = F.floor((s + 30) / 60)
    hours = s / F.lit(3600.0)
    # n = hours * 2**52 is exact; split it into whole hours and the fraction
    # so the half-up rounding stays in 64-bit integers.
    n = (hours * F.lit(float(2 ** 52))).cast("long")
    whole = F.shiftright(n, 52)
    frac = n.bitwiseAND(F.lit(2 ** 52 - 1))
    tenths = whole * 10 + F.shiftright(frac * 10 + F.lit(2 ** 51), 52)
    hours_text = F.format_string("%d.%d", F.floor(tenths / 10), tenths % 10)
    # Beyond 2048 hours n would overflow; durations shown here are capped at
    # 838:59:59, so the plain formatting only guards odd inputs.
    hours_text = F.when(s < 2048 * 3600, hours_text).otherwise(F.format_string("%.1f", hours))
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s < 60, F.concat(s.cast("string"), F.lit(" segundos")))
            .when(s < 3600, F.concat(minutes.cast("string"), F.lit(" min")))
            .otherwise(F.concat(hours_text, F.lit(" horas"))))
