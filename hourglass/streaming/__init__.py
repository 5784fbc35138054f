"""Structured Streaming jobs that keep results current as rows arrive.

Each job reads a landing folder of Parquet files as a stream, checkpoints its
progress and aggregation state, and writes through ``foreachBatch`` so that a
restarted or replayed micro-batch never loses a row or counts one twice.
"""
