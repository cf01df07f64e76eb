"""Structured Streaming jobs with exactly-once results, even for late or duplicate rows.

The jobs avoid watermarks, which would drop late rows. They track seen keys in the disk-backed RocksDB
state store and write either to Spark's file sink or to a `KeyedTable` versioned by batch ID, so
replaying a micro-batch after a failure is idempotent.
"""
