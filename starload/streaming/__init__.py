"""Structured Streaming jobs that process files as they arrive in a landing folder.

Extracts restate old cases and arrive out of order, so these jobs use no watermark and never drop
late data. State is therefore kept small per key and stored in RocksDB.
"""
