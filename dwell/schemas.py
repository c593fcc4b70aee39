"""Declared schemas of the stored tables and of the job outputs.

Schemas are never inferred: wire data is parsed field by field and stored
tables are read with these types so a drifted file fails loudly.
"""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DETECTIONS = StructType([
    StructField("id", LongType(), False),
    StructField("created_at", TimestampNTZType(), False),
    StructField("modified_at", TimestampNTZType(), False),
    StructField("mac", StringType(), False),
    StructField("state", IntegerType(), False),
    StructField("battery", IntegerType(), False),
    StructField("uptime_s", LongType(), False),
])

UPLOADS = StructType([
    StructField("batch_id", LongType(), False),
    StructField("received_at", TimestampNTZType(), False),
    StructField("body", StringType(), False),
])

EDGES = StructType([
    StructField("mac", StringType(), False),
    StructField("wake_id", LongType(), False),
    StructField("seq", LongType(), False),
    StructField("t_ms", LongType(), False),
    StructField("level", IntegerType(), False),
])

CURSORS = StructType([
    StructField("mac", StringType(), False),
    StructField("wake_id", LongType(), False),
    StructField("next_seq", LongType(), False),
])

BATTERY_SAMPLES = StructType([
    StructField("sample_id", LongType(), False),
    StructField("mac", StringType(), False),
    StructField("wake_id", LongType(), False),
    StructField("t_ms", LongType(), False),
    StructField("adc", IntegerType(), False),
])

WAKE_LOG = StructType([
    StructField("wake_id", LongType(), False),
    StructField("mac", StringType(), False),
    StructField("started_at", TimestampNTZType(), False),
])

CONFIGS = StructType([
    StructField("device_id", LongType(), False),
    StructField("mac", StringType(), False),
    StructField("ssid", StringType(), True),
    StructField("use_static", BooleanType(), True),
    StructField("ip", StringType(), True),
    StructField("gateway", StringType(), True),
    StructField("subnet", StringType(), True),
    StructField("dns1", StringType(), True),
    StructField("dns2", StringType(), True),
    StructField("updated_at", TimestampNTZType(), False),
])

TABLES = {
    "detections": DETECTIONS,
    "uploads": UPLOADS,
    "edges": EDGES,
    "cursors": CURSORS,
    "battery_samples": BATTERY_SAMPLES,
    "wake_log": WAKE_LOG,
    "configs": CONFIGS,
}

DETECTION_COLUMNS = [f.name for f in DETECTIONS.fields]

# Column names of the relational detections table the API wrote, in order,
# keyed by our column names.
RELATIONAL_NAMES = {
    "id": "id",
    "created_at": "createdDate",
    "modified_at": "modifiedDate",
    "mac": "mac",
    "state": "estatus",
    "battery": "bateria",
    "uptime_s": "tiempoEncendido",
}
