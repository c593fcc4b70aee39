"""Dashboard cards: report rows made readable for people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.functions.labels import battery_band, duration_text, hms_seconds
from dwell.functions.time import spanish_long_date

REPORT_FIELDS = ["mac", "open_seconds", "open_hms", "avg_open_hms", "open_count", "latest_battery",
                 "latest_state", "longest_open_hms", "longest_opened_at", "first_opened_at", "last_opened_at"]


def status_cards(report: DataFrame) -> DataFrame:
    """Durations as text, battery and state bands, and long Spanish dates."""
    closed = F.coalesce(F.lower("latest_state") == "cerrado", F.lit(False))

    def long_date(c):
        return spanish_long_date(F.to_timestamp_ntz(F.col(c), F.lit("yyyy-MM-dd HH:mm:ss")))

    return report.select(
        "mac",
        duration_text(hms_seconds("open_hms")).alias("open_text"),
        duration_text(hms_seconds("avg_open_hms")).alias("avg_open_text"),
        duration_text(hms_seconds("longest_open_hms")).alias("longest_open_text"),
        battery_band("latest_battery").alias("battery_band"),
        F.when(closed, F.lit("primary")).otherwise(F.lit("danger")).alias("state_band"),
        F.when(closed, F.lit("closed")).otherwise(F.lit("open")).alias("door"),
        long_date("longest_opened_at").alias("longest_opened_long"),
        long_date("first_opened_at").alias("first_opened_long"),
        long_date("last_opened_at").alias("last_opened_long"),
    )


def report_docs(report: DataFrame) -> DataFrame:
    """Each report row as one JSON object with the eleven report columns."""
    doc = F.to_json(F.struct(*[F.col(c) for c in REPORT_FIELDS]), {"ignoreNullFields": "false"})
    return report.select("mac", doc.alias("doc"))
