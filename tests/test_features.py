import hashlib
import math
from collections import Counter

from pyspark.sql import functions as F

from murmur import bucket
from reviewlab.functions.splits import hash_bucket, text_bucket
from reviewlab.operators import features as feat

TINY = [(1, 0.0, "good good food"), (2, 0.0, "good staff"), (3, 0.0, "good food"), (4, 1.0, "bad food"),
        (5, 1.0, "bad")]


def tiny(spark):
    return spark.createDataFrame([(i, lab, t.split(" ")) for i, lab, t in TINY],
                                 "review_id long, label_idx double, tokens array<string>")


def test_vocabulary_idf_and_hash_buckets_of_tiny_corpus(spark):
    docs = tiny(spark)
    vocab = feat.build_vocabulary(docs, 10, 2)
    assert feat.vocabulary_terms(vocab) == ["good", "food", "bad"]
    for width, expected in [(10, [8, 3, 6]), (1000, [168, 653, 956]), (262144, [113432, 121133, 145380])]:
        hashed = feat.hashed_counts_long(spark.createDataFrame([(1, ["good", "food", "bad"])],
                                                               "review_id long, tokens array<string>"), width)
        got = sorted(r["bucket"] for r in hashed.collect())
        assert got == sorted(expected)
        assert [bucket(t, width) for t in ["good", "food", "bad"]] == expected
    counts = feat.count_vectors_long(docs, vocab)
    idf = {r["term_index"]: r for r in counts.groupBy("term_index").count().collect()}
    n = docs.count()
    weights = [math.log((n + 1) / (idf[i]["count"] + 1)) if idf[i]["count"] >= 3 else 0.0 for i in range(3)]
    assert [round(w, 6) for w in weights] == [0.405465, 0.405465, 0.0]


def test_hashed_counts_match_python_murmur(spark, medium):
    from reviewlab.plans import text_tables as tt
    docs = tt._training_rows(spark, medium).limit(300).persist()
    got = {(r["review_id"], r["bucket"]): r["tf"] for r in feat.hashed_counts_long(docs, 1000).collect()}
    want = Counter()
    for r in docs.collect():
        for t in r["tokens"]:
            want[(r["review_id"], bucket(t, 1000))] += 1
    assert got == dict(want)
    hashed = feat.hashed_counts_long(docs, 1000).checkpoint()
    idf = {r["bucket"]: r for r in feat.idf_table(hashed, docs.count(), 1000, 5).collect()}
    assert len(idf) == 1000
    df_counts = Counter(b for (_, b) in want)
    n = docs.count()
    for b, r in idf.items():
        assert r["doc_freq"] == df_counts.get(b, 0)
        expect = math.log((n + 1) / (df_counts.get(b, 0) + 1)) if df_counts.get(b, 0) >= 5 else 0.0
        assert abs(r["idf"] - expect) < 1e-12
    docs.unpersist()


def test_fold_vocabularies_equal_per_fold_builds(spark, medium):
    from reviewlab.plans import text_tables as tt
    docs = tt._training_rows(spark, medium).persist()
    all_folds = feat.collect_fold_vocabularies(feat.fold_vocabularies(docs, 50, 5, 10))
    for f in [0, 3, 9]:
        direct = feat.vocabulary_terms(feat.build_vocabulary(docs.where(F.col("bucket") != f), 50, 5))
        assert all_folds[f] == direct
    assert all_folds[feat.ALL_ROWS] == feat.vocabulary_terms(feat.build_vocabulary(docs, 50, 5))
    docs.unpersist()


def test_vocabulary_does_not_depend_on_partitioning(spark, medium):
    from reviewlab.plans import text_tables as tt
    docs = tt._training_rows(spark, medium)
    a = feat.vocabulary_terms(feat.build_vocabulary(docs.repartition(1), 200, 7))
    b = feat.vocabulary_terms(feat.build_vocabulary(docs.repartition(13, "tokens"), 200, 7))
    assert a == b and len(a) == 200


def test_split_buckets_match_md5(spark):
    ids = [0, 1, -5, 123456789012345678, -(2 ** 63)]
    df = spark.createDataFrame([(i, f"t{i}") for i in ids], "review_id long, text string")
    got = [r["b"] for r in df.select(hash_bucket("review_id").alias("b")).collect()]
    want = [int(hashlib.md5(f"100:{i}".encode()).hexdigest()[:8], 16) % 10 for i in ids]
    assert got == want
    got = [r["b"] for r in df.select(text_bucket("text").alias("b")).collect()]
    assert got == [int(hashlib.md5(f"100:t{i}".encode()).hexdigest()[:8], 16) % 10 for i in ids]


def test_categorical_slots(spark):
    counts = spark.createDataFrame([(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 0, 4), (5, 0, 5), (1, 1, 2)],
                                   "review_id long, term_index int, tf long")
    vocab = spark.createDataFrame([(0, "a"), (1, "b")], "rank int, term string")
    rows = feat.categorical_slots(counts, vocab, 5).orderBy("term_index", "value").collect()
    assert [(r["term_index"], r["value"], r["category"]) for r in rows] == [
        (0, None, None), (1, 0.0, 0), (1, 2.0, 1)]
