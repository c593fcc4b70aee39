"""The dashboard kept current as uploads land: one card per device for the last days.

The period ends with the newest upload, so it moves on while uploads come in.
Each micro-batch is ingested, then only those devices get a new card that sent
something or had a reading enter or leave the period. Stored readings are read
by date, so a batch costs as much as the period holds, however long the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dwell.operators.cards import status_cards
from dwell.operators.period import in_period, trailing_period
from dwell.operators.report import device_report
from dwell.plans.ingest import IngestTables, run_ingest
from dwell.sources import store
from dwell.streaming import sinks
from dwell.streaming.ingest import load_name

DAYS = 7
CARDS = ("mac string, open_text string, avg_open_text string, longest_open_text string, battery_band string, state_band string, "
         "door string, longest_opened_long string, first_opened_long string, last_opened_long string")
NEWEST = "received_at timestamp_ntz"


def _newest_upload(spark: SparkSession, batch: DataFrame, epoch_id: int, path: str) -> tuple:
    """When the newest upload before this micro-batch and the newest one so far were received, or None."""
    sinks.upsert_batch(batch.agg(F.max("received_at").alias("received_at")), epoch_id, path)
    log = spark.read.schema(f"{NEWEST}, {sinks.BATCH} bigint").parquet(path).where(F.col(sinks.BATCH) <= epoch_id)
    earlier = F.when(F.col(sinks.BATCH) < epoch_id, F.col("received_at"))
    return tuple(log.agg(F.max(earlier), F.max("received_at")).first())


def card_changes(stored: DataFrame, fresh: DataFrame, before, now, days: int = DAYS) -> DataFrame:
    """New cards of all devices whose card may differ, with ``shown`` false for those that have none any more.

    ``fresh`` are the readings just stored, which ``stored`` holds too. ``before``
    and ``now`` are the ends of the earlier period and of the present one.
    """
    start, end = trailing_period(now, days)
    touched = fresh.select("mac")
    if before is not None:
        old_start, old_end = trailing_period(before, days)
        for low, high in ((old_start, start), (old_end, end)):
            touched = touched.unionByName(in_period(stored, low, high, date_col=store.EVENT_DATE).select("mac"))
    touched = touched.select(F.upper("mac").alias("mac")).distinct()
    readings = stored.withColumn("mac", F.upper("mac")).join(touched, "mac", "left_semi")
    cards = status_cards(device_report(readings, start, end, date_col=store.EVENT_DATE)).withColumn("shown", F.lit(True))
    return touched.join(cards, "mac", "left").fillna(False, ["shown"])


def start_dashboard(spark: SparkSession, uploads: DataFrame, tables: IngestTables, path: str, checkpoint: str,
                    days: int = DAYS, **trigger) -> StreamingQuery:
    """Ingest a stream of uploads into ``tables`` and keep the cards at ``path`` current.

    A query started again with the same checkpoint goes on where it stopped. A
    micro-batch that is repeated replaces what its first attempt wrote.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        load_id = load_name(epoch_id)
        run_ingest(spark, batch, tables, load_id)
        before, now = _newest_upload(spark, batch, epoch_id, f"{path}/newest_upload")
        if now is not None:
            stored = store.read_stored_detections(spark, tables.detections)
            fresh = store.read_stored_detections(spark, store.load_path(tables.detections, load_id))
            sinks.upsert_batch(card_changes(stored, fresh, before, now, days), epoch_id, f"{path}/cards")

    return (uploads.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_dashboard(spark: SparkSession, path: str) -> DataFrame:
    """The cards as they stand."""
    return sinks.read_keyed(spark, f"{path}/cards", ["mac"], f"{CARDS}, shown boolean").where("shown").drop("shown")
