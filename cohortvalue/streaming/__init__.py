"""Structured Streaming versions of scoring, the rollups and the forecast comparison."""
