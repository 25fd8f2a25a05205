"""Structured Streaming versions of the ingest, scoring and statistics jobs.

Every stream reads files as they land in a folder (Parquet, one or more per
arrival), processes them in micro-batches and keeps its progress in a
checkpoint folder, so a stopped or failed stream restarts where it left off.
Outputs are written per micro-batch into a sub-folder named after the batch
id and replaced if that batch is replayed after a failure, so a restart never
loses or repeats a row.
"""
