"""Spelling variants, fill-in-the-middle texts and SentencePiece ids on rows that the tests build."""

import os
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from reviewlab.llm.fill_in_middle import cut_text, fill_in_middle, restore_text
from reviewlab.llm.fm_index import WordIndex
from reviewlab.llm.pieces import DEFAULT_MODEL, PieceEncoder, decode_pieces, encode_pieces, load_pieces
from reviewlab.llm.spelling import spelling_variants, words_of

ODD_TEXTS = [None, "", " ", "a", "\n\t é", "two  words", "x <M> y", "<P", "<S><S", "ends with <", "emoji 😀😀 and ﬁ", "-" * 3000,
             "long " * 20_000, "two  words"]


def texts_table(spark, texts):
    """Rows with columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, pieces string, n int, `form.a` string")


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected_variants(counts):
    """By comparing every two words."""
    near = {w: [x for x in counts if one_letter_apart(w, x)] for w in counts}
    best = {w: min(x, key=lambda v: (-counts[v], v)) for w, x in near.items() if x}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("letters", ["ab", "abÿ"])
def test_index_finds_each_word_one_letter_away_once(letters):
    rng = random.Random(3)
    for _ in range(40):
        words = sorted({"".join(rng.choices(letters, k=rng.randint(1, 8))) for _ in range(rng.randint(1, 60))})
        exact = np.array([rng.randint(0, len(word)) for word in words])
        asked, near = WordIndex(words).one_change_away(np.arange(len(words)), exact)
        expected = [(i, j) for i, w in enumerate(words) for j, x in enumerate(words)
                    if len(x) >= len(w) and one_letter_apart(w, x) and x.endswith(w[len(w) - exact[i]:])]
        assert sorted(zip(asked, near)) == expected


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(5)
    base = ["".join(rng.choices("abcé", k=rng.randint(5, 9))) for _ in range(60)]
    counts = {}
    for word in base + ["aaaaa", "aaaaaa", "aaaaaaa", "z" * 3000, "z" * 3001, "Àaaaa"]:
        for _ in range(4):
            counts[word] = rng.choice([3, 6, 12, 24, 50])
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", "a", "ab", "é"]) + word[i + 1:]
            if len(word) < 5:
                break
    rows = [(word,) for word, n in counts.items() for _ in range(n)] + [("rares",)] * 2 + [("four",)] * 9 + [(None,)] * 5
    found = spelling_variants(spark.createDataFrame(rows, "word string").withColumn("n", F.lit("x")))
    assert {tuple(row) for row in found.collect()} == expected_variants(counts)


def test_chain_of_forms_ends_at_its_root(spark):
    chain = {"abcdefg": 3, "abcdefh": 6, "abcdeih": 12, "abcdjih": 24, "abckjih": 48, "ablkjih": 96}
    rows = [(word,) for word, n in chain.items() for _ in range(n)]
    found = spelling_variants(spark.createDataFrame(rows, "word string")).collect()
    assert {row.root for row in found} == {"ablkjih"}


def test_words_of_texts(spark):
    docs = texts_table(spark, [None, "", "It's ÀÉ-Été \n x1y", "×ß"])
    assert [tuple(r) for r in words_of(docs).collect()] == [
        (2, "it"), (2, "s"), (2, "ÀÉ"), (2, "Été"), (2, "x"), (2, "y"), (3, "×ß")]
    assert spelling_variants(words_of(docs)).count() == 0


def test_middle_moves_and_returns(spark):
    rng = random.Random(7)
    texts = ODD_TEXTS + ["".join(rng.choices("ab <>PSM1é😀", k=rng.randint(0, 12))) for _ in range(400)]
    moved = fill_in_middle(texts_table(spark, texts), "s", transformed_percent=100, suffix_first_percent=50)
    rows = {r.doc_id: r for r in moved.withColumn("back", restore_text(F.col("form"), F.col("output"))).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        row, text = rows[i], text or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        assert row.back == text and row.n == len(units)
        if not text or re.search("<[PSM]>", text):
            assert row.form == "plain" and row.output == text and row.prefix_chars is row.middle_chars is None
        else:
            a, b = row.prefix_chars, row.prefix_chars + row.middle_chars
            ends = {len("".join(units[:k])) for k in range(len(units) + 1)}
            assert {a, b} <= ends
            assert row.output == {"psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}",
                                  "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}[row.form]
    assert {r.form for r in rows.values()} == {"plain", "psm", "spm"}


def test_shares_of_forms(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("some text here").alias("text"))
    shares = {r.form: r["count"] / 4000 for r in fill_in_middle(docs, "s").groupBy("form").count().collect()}
    assert shares == pytest.approx({"plain": 0.1, "spm": 0.18, "psm": 0.72}, abs=0.03)


def test_long_text_is_cut_in_one_match():
    text = string.punctuation * 50_000
    assert cut_text(text, 7, 10) == (len(text), 7, 3)
    assert cut_text("word" * 500_000, 1, 0) == (1, 0, 2_000_000)


def test_pieces_round_trip(spark):
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    encoded = encode_pieces(texts_table(spark, ODD_TEXTS))
    rows = {r.doc_id: r for r in encoded.withColumn("text", decode_pieces(F.col("ids"))).collect()}
    for i, text in enumerate(ODD_TEXTS):
        ids = np.frombuffer(rows[i].ids, "<u4").tolist()
        assert ids == library.encode(text or "", add_bos=True, add_eos=True)
        assert rows[i].text == rows[i].decoded == library.decode(ids)


def with_character_map(path, rule):
    """The model of the tests with a character map that rewrites texts, such as ligatures to letters."""
    model, spec = ModelProto(), NormalizerSpec()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb") as file:
        model.ParseFromString(file.read())
    spec.ParseFromString(SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec())
    model.normalizer_spec.precompiled_charsmap = spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = True
    path.write_bytes(model.SerializeToString())
    return PieceEncoder(str(path))


@pytest.mark.parametrize("rule", [None, "nmt_nfkc"])
def test_pieces_point_at_their_source_bytes(tmp_path, rule):
    encoder = with_character_map(tmp_path / "pieces.model", rule) if rule else load_pieces()
    for text in [t or "" for t in ODD_TEXTS] + ["Ⅷ ﬁre ①②  ｶﾞ é ㌔ 𐍈", "  lead and trail  "]:
        ids, ends = encoder.encode(text)
        expected = encoder.model.encode(text, return_type="offset_mapping", return_bytes=True)
        assert ids[1:-1].tolist() == expected["ids"]
        assert ends[1:-1].tolist() == [end for _, end in expected["offsets"]]


def test_empty_tables(spark):
    docs = texts_table(spark, ODD_TEXTS).limit(0)
    assert fill_in_middle(docs, "s").count() == encode_pieces(docs).count() == 0
    assert spelling_variants(words_of(docs)).count() == 0
