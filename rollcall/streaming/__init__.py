"""Near-real-time versions of the warehouse tables, built on Structured Streaming.

Rows can arrive months late and must not be dropped, so the streams have no watermark. State is kept on disk
in Spark's RocksDB state store, and each micro-batch emits only the rows that changed.
"""
