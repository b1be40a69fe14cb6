"""Preparing text for language-model training: mixing, near-duplicate and
benchmark removal, secret, licence, toxicity and quality scans, reply threads,
vector search and token counts. Each module holds one operator that takes and
returns DataFrames; ``queries`` holds the ready-to-run jobs."""
