"""dwell: Spark-native analytics for fleets of open/closed contact sensors.

Every job is a function from DataFrames to DataFrames, built from Spark SQL
expressions so Catalyst can push filters into the Parquet scans, prune
columns and keep the work inside whole-stage code generation.

Subpackages:

- ``sources``: declared-schema readers and writers (Parquet, JSON, JDBC).
- ``functions``: column expressions (durations, labels, IPv4 checks, ...).
- ``operators``: the table operators (pairing, reports, ingest, signal
  cleaning, energy, configuration audit, data quality, rollups).
- ``streaming``: Structured Streaming forms of ingest, status and pairing.
- ``plans``: runnable jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"
