"""Structured Streaming jobs.

Every job reads a table folder as a file stream, keeps its progress and any
aggregation state in a checkpoint folder, and writes each micro-batch to a
Parquet table partitioned by batch id through ``foreachBatch``.  A replayed
batch after a restart rewrites its own partition (dynamic partition
overwrite), so the output neither loses nor repeats rows.
"""
