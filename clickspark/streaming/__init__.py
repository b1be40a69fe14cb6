"""Structured Streaming: topic ingestion, rollup upkeep and per-user state."""
