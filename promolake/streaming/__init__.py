"""Structured Streaming jobs: continuous ingestion, running aggregates, monitoring,
deduplication and upserts. Every query keeps its progress and state in a
checkpoint folder, so a stopped query restarts where it left off."""
