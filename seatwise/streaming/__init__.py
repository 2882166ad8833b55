"""Structured Streaming jobs: keep the derived tables current while raw files keep arriving."""
