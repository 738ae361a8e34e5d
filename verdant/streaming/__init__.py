"""Structured Streaming jobs: request validation and scoring, running trip counts.

Sources are folders of Parquet files read as they arrive. Every query keeps
its progress in a checkpoint folder, so a stopped query resumes at the first
unprocessed file; sinks are exactly-once (the Parquet file sink's own log,
or epoch-tagged appends that readers de-duplicate).
"""
