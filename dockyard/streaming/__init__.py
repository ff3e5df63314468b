"""Structured Streaming jobs: the transaction topic and append-only tables."""
