"""Preparation of language-model training data: filtering, deduplication, privacy, packing and output."""
