"""Structured Streaming jobs over a feed of row messages or a folder of CSV files.

Each job stores its checkpoint and results in its own folder, and resumes from that checkpoint on restart.
Every write is keyed by batch number, so replaying a batch is idempotent.
"""
