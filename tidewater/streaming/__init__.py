"""Structured Streaming jobs: incremental ingest, streaming clean, keyed
latest-row upserts and running aggregates. Every query keeps a checkpoint, so
a restart resumes where the last committed batch ended."""
