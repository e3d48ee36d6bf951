"""Continuous ingestion and monitoring with Structured Streaming.

Each function returns a configured ``DataStreamWriter``; the caller sets the checkpoint location and trigger.
Every sink is idempotent under batch replay, so a query interrupted at any point resumes from its checkpoint
without losing or duplicating data. A query started from a new checkpoint counts as a new writer: a cell table
accepts all its batches, while a table partitioned by batch ID rejects them to avoid overwriting earlier ones.
"""
