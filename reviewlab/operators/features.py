"""Fitted encoders and feature tables: label indexes, vocabularies, counts and TF-IDF.

Vocabularies are built with a total order (total count descending, then
term ascending), so they do not depend on partitioning, unlike
``CountVectorizer.fit``. All statistics are DataFrame aggregations with
map-side combining, which absorbs the skew of very frequent terms. Only
bounded results reach the driver: vocabularies (at most ``vocab_size`` terms
per fold), label lists and scalar counts.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.operators.token_counts import sequence_counts


def label_index(df: DataFrame, label_col: str = "label") -> DataFrame:
    """``(label, label_index, n_rows)``: labels numbered by descending frequency, ties by label.

    Index 0 is the most frequent label, so it need not be ``"0"``. The
    ranking window runs over one row per distinct label only.
    """
    counts = df.where(F.col(label_col).isNotNull()).groupBy(F.col(label_col).alias("label")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    order = Window.orderBy(F.desc("n_rows"), F.asc("label"))
    return counts.select("label", (F.row_number().over(order) - 1).cast("int").alias("label_index"), "n_rows")


def label_list(df: DataFrame, label_col: str = "label") -> list[str]:
    """Labels in index order, collected to the driver (a label set is small by nature)."""
    return [r["label"] for r in label_index(df, label_col).orderBy("label_index").collect()]


def encode_labels(labels: list[str], label_col: str = "label") -> Column:
    """Label index as a double for Spark ML; labels outside ``labels`` map to -1."""
    expr = F.lit(-1.0)
    for i, lab in reversed(list(enumerate(labels))):
        expr = F.when(F.col(label_col) == lab, F.lit(float(i))).otherwise(expr)
    return expr


def decode_labels(labels: list[str], index_col: str | Column = "prediction") -> Column:
    """Map a predicted index back to its label string."""
    idx = F.col(index_col) if isinstance(index_col, str) else index_col
    expr = F.lit(None).cast("string")
    for i, lab in reversed(list(enumerate(labels))):
        expr = F.when(idx == float(i), F.lit(lab)).otherwise(expr)
    return expr


def term_rows(docs: DataFrame, tokens_col: str, group_cols: list[str]) -> DataFrame:
    """One row per token occurrence and one per distinct token of each document, from one pass."""
    g = [F.col(c) for c in group_cols]
    tokens = F.col(tokens_col)
    rows = F.concat(
        F.transform(tokens, lambda t: F.struct(t.alias("term"), F.lit(1).alias("occ"), F.lit(0).alias("doc"))),
        F.transform(F.array_distinct(tokens),
                    lambda t: F.struct(t.alias("term"), F.lit(0).alias("occ"), F.lit(1).alias("doc"))))
    return docs.select(*g, F.explode(rows).alias("r")).select(*g, "r.term", "r.occ", "r.doc")


def term_stats(docs: DataFrame, tokens_col: str = "tokens", group_cols: list[str] | None = None) -> DataFrame:
    """``(group..., term, doc_freq, total_count)`` in one shuffle on the term.

    ``doc_freq`` counts documents containing the term and ``total_count`` its
    occurrences. They are combined before the shuffle, so a term that occurs
    in every document costs one row per map task, not one per token.
    """
    return sequence_counts(docs, tokens_col, group_cols or [], ["term"])


def top_terms(stats: DataFrame, vocab_size: int, min_df: int) -> DataFrame:
    """``(rank, term, doc_freq, total_count)``: the ``vocab_size`` most frequent terms with enough documents.

    Top-k runs as a bounded per-partition heap (``TakeOrderedAndProject``),
    so only ``vocab_size`` rows per task reach the final merge.
    """
    kept = (stats.where(F.col("doc_freq") >= min_df)
            .orderBy(F.desc("total_count"), F.asc("term")).limit(vocab_size))
    order = Window.orderBy(F.desc("total_count"), F.asc("term"))
    return kept.select((F.row_number().over(order) - 1).cast("int").alias("rank"), "term", "doc_freq", "total_count")


def build_vocabulary(docs: DataFrame, vocab_size: int, min_df: int, tokens_col: str = "tokens") -> DataFrame:
    """Vocabulary of ``docs``; ``rank`` is the feature index."""
    return top_terms(term_stats(docs, tokens_col), vocab_size, min_df)


ALL_ROWS = -1
N_FOLDS = 10
EMPTY_VOCABULARY_TERM = "\u0000"


def bucket_term_stats(docs: DataFrame, fold_col: str = "bucket", tokens_col: str = "tokens",
                      n_folds: int = N_FOLDS) -> DataFrame:
    """``(term, df_all, tc_all, df_0.., tc_0..)``: per-term totals and per-bucket shares, one row per term.

    Computed once, this serves the fold vocabularies of every vocabulary setting.
    """
    per_bucket = term_stats(docs, tokens_col, [fold_col])
    return per_bucket.groupBy("term").agg(
        F.sum("doc_freq").alias("df_all"), F.sum("total_count").alias("tc_all"),
        *[F.sum(F.when(F.col(fold_col) == f, F.col("doc_freq")).otherwise(0)).alias(f"df_{f}")
          for f in range(n_folds)],
        *[F.sum(F.when(F.col(fold_col) == f, F.col("total_count")).otherwise(0)).alias(f"tc_{f}")
          for f in range(n_folds)],
    )


def fold_vocabularies(docs: DataFrame, vocab_size: int, min_df: int, n_folds: int = N_FOLDS,
                      fold_col: str = "bucket", tokens_col: str = "tokens", wide: DataFrame | None = None) -> DataFrame:
    """Every fold's training vocabulary, plus that of all rows, from one set of term statistics.

    Statistics are gathered once per (bucket, term); a fold's training
    statistics are the totals minus its own bucket's. Returns
    ``(fold, rank, term, doc_freq, total_count)`` with ``fold = -1`` for the
    vocabulary of all rows. Each fold's top-k is a bounded heap per task, so
    no task ever holds more than ``vocab_size`` terms of a fold, however
    large the corpus vocabulary. Terms below ``min_df`` over all rows cannot
    pass it in any fold and are dropped first. ``wide`` may hold precomputed
    (and persisted) ``bucket_term_stats``.
    """
    wide = wide if wide is not None else bucket_term_stats(docs, fold_col, tokens_col, n_folds)
    candidates = wide.where(F.col("df_all") >= min_df)
    parts = [(ALL_ROWS, F.col("df_all"), F.col("tc_all"))] + [
        (f, F.col("df_all") - F.col(f"df_{f}"), F.col("tc_all") - F.col(f"tc_{f}")) for f in range(n_folds)]
    out = None
    for fold, doc_freq, total in parts:
        stats = candidates.select("term", doc_freq.cast("bigint").alias("doc_freq"),
                                  total.cast("bigint").alias("total_count"))
        top = top_terms(stats, vocab_size, min_df).select(F.lit(fold).alias("fold"), "*")
        out = top if out is None else out.unionByName(top)
    return out


def fold_vocabulary_lists(docs: DataFrame, vocab_size: int, min_df: int, n_folds: int = N_FOLDS,
                          fold_col: str = "bucket", wide: DataFrame | None = None) -> dict[int, list[str]]:
    """``fold_vocabularies`` collected as term lists, with the term statistics persisted meanwhile."""
    own = wide is None
    wide = bucket_term_stats(docs, fold_col, n_folds=n_folds).persist() if own else wide
    try:
        return collect_fold_vocabularies(fold_vocabularies(docs, vocab_size, min_df, n_folds, fold_col, wide=wide))
    finally:
        if own:
            wide.unpersist()


def collect_fold_vocabularies(vocabs: DataFrame) -> dict[int, list[str]]:
    """Terms per fold in rank order; bounded by folds x ``vocab_size``."""
    out: dict[int, list[tuple[int, str]]] = {}
    for r in vocabs.select("fold", "rank", "term").collect():
        out.setdefault(r["fold"], []).append((r["rank"], r["term"]))
    return {f: [t for _, t in sorted(v)] for f, v in out.items()}


def vocabulary_terms(vocab: DataFrame) -> list[str]:
    return [r["term"] for r in vocab.orderBy("rank").select("term").collect()]


def count_vectorizer(terms: list[str], input_col: str = "tokens", output_col: str = "features") -> CountVectorizerModel:
    """A vectorizer over a fixed vocabulary; term ``i`` of ``terms`` is feature ``i``."""
    if not terms:
        # An empty vocabulary becomes one term that never occurs: every vector is zero.
        terms = [EMPTY_VOCABULARY_TERM]
    return CountVectorizerModel.from_vocabulary(terms, inputCol=input_col, outputCol=output_col)


def sparse_entries(vector_col: str, index_name: str = "index", value_name: str = "value") -> Column:
    """Array of ``(index, value)`` structs of an ML vector's non-zero entries, built on the JVM."""
    vector = F.unwrap_udt(F.col(vector_col))
    values = vector["values"]
    indices = F.coalesce(vector["indices"], F.transform(values, lambda _, i: i))
    entries = F.zip_with(indices, values, lambda i, v: F.struct(i.alias(index_name), v.alias(value_name)))
    return F.filter(entries, lambda e: e[value_name] != 0.0)


def count_vectors_long(docs: DataFrame, vocab: DataFrame, key: str = "review_id",
                       tokens_col: str = "tokens") -> DataFrame:
    """``(key, term, term_index, tf)`` for vocabulary terms present in each document.

    Counting happens row by row in the JVM vectorizer, so no shuffle is
    needed; the index-to-term lookup joins the bounded vocabulary by broadcast.
    """
    terms = vocabulary_terms(vocab)
    if not terms:
        return docs.sparkSession.createDataFrame([], f"{key} bigint, term string, term_index int, tf bigint")
    vec = count_vectorizer(terms, tokens_col, "__cv").transform(docs.select(key, tokens_col))
    entries = vec.select(key, F.explode(sparse_entries("__cv", "term_index", "tf")).alias("e")).select(
        key, F.col("e.term_index").alias("term_index"), F.col("e.tf").cast("bigint").alias("tf"))
    lookup = F.broadcast(vocab.select(F.col("rank").alias("term_index"), "term"))
    return entries.join(lookup, "term_index").select(key, "term", "term_index", "tf")


def hashed_counts_long(docs: DataFrame, num_features: int, key: str = "review_id",
                       tokens_col: str = "tokens") -> DataFrame:
    """``(key, bucket, tf)``: tokens per hash bucket with Spark ML's ``HashingTF``.

    The bucket is MurmurHash3 (x86, 32-bit, seed 42) of the token's UTF-8
    bytes, read as signed, modulo ``num_features`` taken non-negative.
    """
    vec = HashingTF(inputCol=tokens_col, outputCol="__tf", numFeatures=num_features).transform(
        docs.select(key, tokens_col))
    return vec.select(key, F.explode(sparse_entries("__tf", "bucket", "tf")).alias("e")).select(
        key, F.col("e.bucket").alias("bucket"), F.col("e.tf").cast("bigint").alias("tf"))


def idf_table(hashed: DataFrame, n_docs: int, num_features: int, min_doc_freq: int = 0) -> DataFrame:
    """``(bucket, doc_freq, idf)`` for every bucket: ``ln((N+1)/(df+1))``, 0 below ``min_doc_freq``."""
    spark = hashed.sparkSession
    df_counts = hashed.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    buckets = spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    out = buckets.join(df_counts, "bucket", "left").fillna(0, ["doc_freq"])
    idf = F.when(F.col("doc_freq") >= min_doc_freq,
                 F.log((F.lit(float(n_docs)) + 1.0) / (F.col("doc_freq") + 1.0))).otherwise(F.lit(0.0))
    return out.select("bucket", F.col("doc_freq").cast("bigint").alias("doc_freq"), idf.alias("idf"))


def tfidf_long(hashed: DataFrame, idf: DataFrame, key: str = "review_id") -> DataFrame:
    """``(key, bucket, tf, weight)`` with ``weight = tf * idf``, unnormalized.

    The IDF table has one row per bucket, a size fixed by the hash width, so
    it is broadcast.
    """
    return hashed.join(F.broadcast(idf.select("bucket", "idf")), "bucket").select(
        key, "bucket", "tf", (F.col("tf") * F.col("idf")).alias("weight"))


def categorical_slots(counts: DataFrame, vocab: DataFrame, n_docs: int, max_categories: int = 4) -> DataFrame:
    """``(term_index, term, value, category)``: count slots with few distinct values, numbered.

    ``counts`` is long-form ``(key, term_index, tf)``. A slot's values are
    its distinct counts over all documents, plus 0 when some document lacks
    the term. Slots with at most ``max_categories`` values get one row per
    value, numbered in ascending order; others get one row with nulls.
    """
    present = counts.groupBy("term_index", F.col("tf").cast("double").alias("value")).agg(
        F.count(F.lit(1)).alias("n"))
    docs_with = present.groupBy("term_index").agg(F.sum("n").alias("n_with"))
    slots = vocab.select(F.col("rank").alias("term_index"), "term")
    zeros = (slots.join(docs_with, "term_index", "left").fillna(0, ["n_with"])
             .where(F.col("n_with") < n_docs).select("term_index", F.lit(0.0).alias("value")))
    values = present.select("term_index", "value").unionByName(zeros)
    w = Window.partitionBy("term_index")
    numbered = values.withColumn("n_values", F.count(F.lit(1)).over(w)).withColumn(
        "category", (F.row_number().over(w.orderBy("value")) - 1).cast("int"))
    categorical = numbered.where(F.col("n_values") <= max_categories).select("term_index", "value", "category")
    wide = (numbered.where(F.col("n_values") > max_categories).select("term_index").distinct()
            .select("term_index", F.lit(None).cast("double").alias("value"), F.lit(None).cast("int").alias("category")))
    return slots.join(categorical.unionByName(wide), "term_index").select("term_index", "term", "value", "category")
