"""Training recipes, end-to-end jobs and one function per query over the review tables."""
