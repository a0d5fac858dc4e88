"""Structured Streaming ingestion and scoring of the review feeds."""
