"""Structured Streaming jobs over landing folders of Parquet files.

Each job reads new files with the file stream source, keeps its progress
(offsets and, for aggregations, state) in a checkpoint folder, and writes
results so that a restart after a stop neither loses nor repeats input:
appends go through the file sink's transaction log, keyed results through
merges that are idempotent per micro-batch.
"""
