"""Structured Streaming forms of ingest, status, pairing, debounce and windows.

Streams read landed Parquet files with declared schemas. Sinks are either
Spark's exactly-once file sink or ``foreachBatch`` writers that replace the
micro-batch's own partition, so a batch replayed after a restart leaves the
tables as one run would.
"""
