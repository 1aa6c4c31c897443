"""Structured Streaming jobs that ingest Parquet files from a folder and resume from checkpoints.

No watermarks are used: duplicates and late rows can arrive at any time, and each record must be
processed exactly once.
"""
