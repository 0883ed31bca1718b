"""Structured Streaming jobs: detail-page upserts and request scoring."""
