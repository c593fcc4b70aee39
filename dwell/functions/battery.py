"""Battery calibration of the device firmware."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwell.functions.time import col

# ADC full scale (10 bits) and the voltage it reads, and the cell's empty and
# full levels in centivolts.
ADC_MAX = 1023
FULL_SCALE_VOLTS = 4.2
EMPTY_CV, FULL_CV = 300, 420


def centivolts(adc: str | Column) -> Column:
    """Centivolts as the firmware computes them.

    The voltage ``adc / 1023 * 4.2`` is computed in double and stored in a
    single-precision float; ``volts * 100`` is then a float product whose
    fraction is dropped.
    """
    volts = ((col(adc).cast("double") / F.lit(float(ADC_MAX))) * F.lit(FULL_SCALE_VOLTS)).cast("float")
    return (volts * F.lit(100.0).cast("float")).cast("int")


def battery_percent(adc: str | Column) -> Column:
    """Percent 0..100: centivolts mapped linearly from 300..420, truncated, clamped."""
    cv = centivolts(adc)
    scaled = F.try_divide((cv - F.lit(EMPTY_CV)) * F.lit(100), F.lit(FULL_CV - EMPTY_CV))
    truncated = F.when(scaled >= 0, F.floor(scaled)).otherwise(F.ceil(scaled)).cast("int")
    return F.least(F.greatest(truncated, F.lit(0)), F.lit(100))
