"""Daily figures that changed after they were shown, because readings arrived late.

A device's day is published when the device's first reading of any later day
arrives. Ids grow in order of arrival, so readings of the day with a greater id
than that one are late. Only days with late readings are paired again, once
without and once with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions.time import duration_s
from dwell.operators.intervals import OPEN, attach_closes
from dwell.operators.ordered import DEFAULT_SLICE_ROWS


def report_corrections(detections: DataFrame, target_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """One row per device and day whose open time or number of openings changed after publication."""
    rows = detections.select("id", F.upper("mac").alias("mac"), F.to_date("created_at").alias("day"), "created_at", "state")
    # The window runs over one row per device and day, however many readings a day has.
    later_days = Window.partitionBy("mac").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy("mac", "day").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
            .withColumn("published_id", F.min("first_id").over(later_days))
            .where(F.col("last_id") > F.col("published_id")))
    late = F.col("id") > F.col("published_id")
    versions = F.when(late, F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    read_twice = (rows.join(days.select("mac", "day", "published_id"), ["mac", "day"])
                  .withColumn("late", late).withColumn("published", F.explode(versions)).drop("published_id"))
    paired = attach_closes(read_twice, keys=("mac", "day", "published"), target_rows=target_rows)
    open_s = F.when(F.col("state") == OPEN, duration_s("created_at", "closed_at"))

    def figures(name: str, rows) -> list:
        return [F.coalesce(F.sum(F.when(rows, open_s)), F.lit(0)).cast("long").alias(f"{name}_seconds"),
                F.count(F.when(rows, open_s)).alias(f"{name}_count")]

    compared = paired.groupBy("mac", "day").agg(*figures("published", F.col("published")), *figures("final", ~F.col("published")),
                                                F.count_if("late").alias("late_readings"))
    changed = (F.col("published_seconds") != F.col("final_seconds")) | (F.col("published_count") != F.col("final_count"))
    return compared.where(changed).select("mac", "day", "published_seconds", "final_seconds",
                                          "published_count", "final_count", "late_readings")
