"""Approximate fleet statistics with fixed-size sketches.

HyperLogLog and quantile sketches merge map-side, so their shuffles carry
one small sketch per group and task whatever the data size or skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def daily_active_devices(detections: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (detections.groupBy(F.to_date("created_at").alias("day"))
            .agg(F.approx_count_distinct(F.upper("mac"), rsd).alias("devices_est")))


def open_duration_percentiles(completed: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per device: exact count and approximate 50/90/99th duration percentiles."""
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    agg = completed.groupBy("mac").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("mac", "n", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"),
                      F.col("q")[2].alias("p99_s"))


def top_devices(detections: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` devices with the most openings (state-1 readings).

    Per-device counts combine map-side into one row per device, so they are
    exact at the cost of an approximate sketch; the top ``k`` is taken with
    a bounded top-k instead of a full sort.
    """
    counts = (detections.where(F.col("state") == 1)
              .groupBy(F.upper("mac").alias("mac")).agg(F.count(F.lit(1)).alias("count_est")))
    top = counts.orderBy(F.desc("count_est"), "mac").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count_est"), "mac"))
    return top.select(rank.cast("int").alias("rank"), "mac", "count_est")
