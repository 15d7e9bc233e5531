"""Structured Streaming jobs: file ingestion, request validation, scoring, dedupe, merge and model swap."""
