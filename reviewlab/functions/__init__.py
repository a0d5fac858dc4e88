"""Column expressions: text cleaning and tokenizing, stop words, ratings, split buckets."""
