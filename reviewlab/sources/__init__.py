"""Readers of the review tables and export files, and preparation of the review feeds."""
