"""Column expressions that clean and tokenize review text.

Every function here takes and returns a ``Column`` built only from Spark
built-in expressions or JVM-side ML transformers, so text preparation stays
inside whole-stage code generation and never crosses into Python workers.
"""

from __future__ import annotations

from pyspark.ml.feature import Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters that cleaning deletes, in ASCII order.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Code points with the Unicode White_Space property: the ASCII controls tab to
# carriage return, space, next line, no-break space, ogham space mark, the
# general punctuation spaces U+2000..U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
UNICODE_WHITE_SPACE = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

# The separators of whitespace tokenization: space, tab, newline, vertical
# tab, form feed and carriage return.
ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"

_PUNCT_CLASS = "[" + "".join("\\" + ch for ch in ASCII_PUNCTUATION) + "]"
_WS_RUN = "[" + "".join(f"\\x{{{cp:04X}}}" for cp in UNICODE_WHITE_SPACE) + "]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Lowercase text and delete the 32 ASCII punctuation characters.

    Everything else (spaces, tabs, newlines, digits, accents, curly quotes,
    emoji) is kept, so ``well-done`` becomes ``welldone`` and ``don't``
    becomes ``dont``. Null stays null. One regex pass replaces 32 string
    replacements and stays in generated code.
    """
    return F.regexp_replace(F.lower(_col(c)), _PUNCT_CLASS, "")


def collapse_whitespace(c: Column | str) -> Column:
    """Replace every run of Unicode white space with one space and trim the ends."""
    return F.trim(F.regexp_replace(_col(c), _WS_RUN, " "))


def split_on_space(c: Column | str) -> Column:
    """Split at every single space, keeping empty tokens: n spaces give n + 1 tokens."""
    return F.split(_col(c), " ", -1)


def prepared_tokens(c: Column | str) -> Column:
    """Space-split tokens of cleaned text, null text taken as empty.

    This is the token stream of the main training and scoring path, before
    stop words are removed.
    """
    return split_on_space(clean_text(F.coalesce(_col(c), F.lit(""))))


def tokenize_whitespace(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Lowercase and split at each ASCII white-space character with Spark ML's ``Tokenizer``.

    Empty tokens inside the text are kept and trailing ones dropped; text
    without a separator is one token, so ``""`` gives ``[""]``. Null input is
    taken as ``""`` because the tokenizer rejects null.
    """
    tmp = f"__{output_col}_in"
    staged = df.withColumn(tmp, F.coalesce(F.col(input_col), F.lit("")))
    out = Tokenizer(inputCol=tmp, outputCol=output_col).transform(staged)
    return out.drop(tmp)


def token_count(tokens: Column | str) -> Column:
    """Number of tokens, empty ones included."""
    return F.size(_col(tokens)).cast("int")
