"""Continuous ingestion jobs built on Structured Streaming.

Every job checkpoints its progress and resumes from that checkpoint. Writes are idempotent, so a
micro-batch can be safely replayed after a crash, and late-arriving rows are never dropped.
Per-key state is stored in the job's tables rather than in executor memory.
"""
