from pyspark.sql import functions as F

from reviewlab.functions import text as tx
from reviewlab.functions.ratings import binarize_rating, is_valid_rating
from reviewlab.functions.stopwords import default_stop_words, merge_stop_lists, remove_stop_words
from reviewlab.sources import reviews as rv

CLEANING = [
    ("Great food, GREAT staff!", "great food great staff", ["great", "food", "great", "staff"]),
    ("I don't like it.", "i dont like it", ["dont", "like"]),
    ("not good", "not good", ["good"]),
    ("well-done  steak ", "welldone  steak ", ["welldone", "steak"]),
    ("good\nfood\tnow", "good\nfood\tnow", ["good\nfood\tnow"]),
    ("Café “olé” ¡Sí!", "café “olé” ¡sí", ["café", "“olé”", "¡sí"]),
    ("5/5 $20", "55 20", ["55", "20"]),
    ("!!!", "", []),
    ("", "", []),
    (None, None, []),
]


def _rows(spark, values, schema="text string"):
    return spark.createDataFrame([(v,) for v in values], schema)


def test_clean_and_prepare_match_hand_checked_values(spark):
    df = _rows(spark, [c[0] for c in CLEANING]).withColumn("i", F.monotonically_increasing_id())
    out = rv.with_tokens(df.withColumn("cleaned", tx.clean_text("text"))).orderBy("i").collect()
    assert [r["cleaned"] for r in out] == [c[1] for c in CLEANING]
    assert [r["tokens"] for r in out] == [c[2] for c in CLEANING]


def test_cleaning_is_idempotent_and_leaves_no_ascii_upper(spark):
    text = "Ab-C, d'E! \"Q\" [x]{y} ~ 1/2 ÀÉ"
    df = _rows(spark, [text]).select(tx.clean_text("text").alias("a"))
    once = df.first()["a"]
    twice = df.select(tx.clean_text("a").alias("b")).first()["b"]
    assert once == twice
    assert not any("A" <= ch <= "Z" for ch in once)
    assert not any(ch in tx.ASCII_PUNCTUATION for ch in once)


def test_split_on_space_keeps_empty_tokens(spark):
    rows = _rows(spark, ["welldone  steak ", "", "a b c", None]).select(
        tx.split_on_space("text").alias("t")).collect()
    assert [r["t"] for r in rows] == [["welldone", "", "steak", ""], [""], ["a b", "c"], None]


def test_whitespace_tokenizer_drops_trailing_empty_tokens(spark):
    df = _rows(spark, ["welldone  steak ", "good\nfood\tnow", "", "   ", None, " lead"])
    out = tx.tokenize_whitespace(df, "text", "t").select("t", tx.token_count("t").alias("n")).collect()
    assert [r["t"] for r in out] == [["welldone", "", "steak"], ["good", "food", "now"], [""], [], [""], ["", "lead"]]
    assert [r["n"] for r in out] == [3, 3, 1, 0, 1, 2]


def test_collapse_whitespace_unicode_spaces(spark):
    text = "\t a  b\r\n c　 \x0b"
    out = _rows(spark, [text, "   ", None]).select(tx.collapse_whitespace("text").alias("c")).collect()
    assert [r["c"] for r in out] == ["a b c", "", None]


def test_binarize_rating_passes_anything_else_through(spark):
    values = ["1", "2", "3", "4", "5", "0", "6", "4.5", " 5", "5 ", "", "five", None]
    out = _rows(spark, values, "r string").select(binarize_rating("r").alias("s"), is_valid_rating("r").alias("v"))
    got = out.collect()
    assert [r["s"] for r in got] == ["0", "0", "0", "1", "1", "0", "6", "4.5", " 5", "5 ", "", "five", None]
    assert [r["v"] for r in got] == [True] * 5 + [False] * 8


def test_stop_words_keep_order_and_repeats_and_ignore_case(spark):
    assert len(default_stop_words()) == 181
    df = spark.createDataFrame([(["Food", "the", "", "food", "THE", "dont", "not"],)], "t array<string>")
    out = remove_stop_words(df, "t", "f", extra_words=["FOOD", " very"]).first()["f"]
    assert out == ["dont"]
    out = remove_stop_words(df, "t", "f").first()["f"]
    assert out == ["Food", "food", "dont"]


def test_stop_words_from_a_table(spark):
    df = spark.createDataFrame([(["b", "x", "a", "x", "", "the"],), (None,), ([],)], "t array<string>")
    extra = spark.createDataFrame([("A",), ("b",), ("c",), ("d",), (None,)], "word string")
    out = remove_stop_words(df, "t", "f", extra_words=extra).select("f").collect()
    assert sorted([r["f"] for r in out], key=str) == sorted([["x", "x"], None, []], key=str)


def test_merge_stop_lists_dedupes_lowercased(spark):
    # Made-up supplementary list with case variants, padding and a null.
    sw = spark.createDataFrame([("extra_en", "The"), ("extra_en", "the"), ("extra_en", " very"),
                                ("extra_en", None), ("extra_en", ""), ("extra_fr", "le"), ("extra_en", "Food")],
                               "list_name string, word string")
    out = {r["word"]: r["source"] for r in merge_stop_lists(spark, sw).collect()}
    assert out["the"] == "default" and out["food"] == "extra" and out[""] == "extra"
    assert out[" very"] == "extra" and "le" not in out
    assert len(out) == 181 + 3
