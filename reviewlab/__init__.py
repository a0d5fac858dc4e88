"""Sentiment classification of restaurant reviews on Apache Spark.

``functions`` holds column expressions, ``sources`` the table and file
readers and feed preparation, ``operators`` features, models, metrics and the
keyed table, ``plans`` the recipes, jobs and one function per query, and
``streaming`` the Structured Streaming jobs.
"""
