"""Feature tables, classifiers, cross-validation, metrics, sketches and the keyed upsert table."""
