"""Structured Streaming jobs: word counts, keyed state, windows, log ingestion and online models."""
