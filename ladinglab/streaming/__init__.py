"""Structured Streaming jobs that incrementally update warehouse tables from the feeds.

Each job takes a streaming DataFrame and a `Warehouse`, and returns the started query. Per-key state
is kept in Spark's state store, so a micro-batch looks up its own keys and then reads and writes
only the affected partitions. Rows and their duplicates can arrive weeks late and none may be
dropped as late data, so there is no watermark. Use the RocksDB state store for large jobs.
"""
