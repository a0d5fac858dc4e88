"""Fill-in-the-middle training texts: a document's middle is moved behind what surrounds it.

A text is a sequence of units: a run of ASCII letters, or any other single
character. Both cuts fall between units, at places drawn from a hash of the
document's id, so that every run cuts alike. ``<P>``, ``<S>`` and ``<M>``
mark prefix, suffix and middle in the output.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*")
MARK = "<[PSM]>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def cut_text(text: str, first: int, second: int) -> tuple[int, int, int]:
    """(units, characters before the middle, characters in it); both draws are taken modulo units + 1."""
    ends = UNITS.fullmatch(text).ends(1)
    low, high = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
    start, stop = (ends[i - 1] if i else 0 for i in (low, high))
    return len(ends), start, stop - start


def cut_texts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    cuts = [cut_text(t.as_py(), a.as_py(), b.as_py()) for t, a, b in zip(texts, first, second)]
    return pa.StructArray.from_arrays(
        [pa.array(column, pa.int64()) for column in list(zip(*cuts)) or [()] * 3], ["n", "prefix_chars", "middle_chars"])


def draw(key: Column, salt: str, which: int) -> Column:
    """The ``which``-th 32-bit number of the key's hash, from 1."""
    digest = F.sha2(F.concat(F.lit(f"{salt}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * which - 7, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, salt: str, transformed_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row of ``docs`` (doc_id, text).

    ``form`` is psm (prefix, suffix, middle), spm (suffix, prefix, middle), or
    plain for a text left as it is: by the draw, because it is empty or null,
    or because it holds a mark itself. A null id draws like an empty one,
    repeated rows are cut alike, and other columns are ignored.
    """
    cut = F.arrow_udf(cut_texts, "n long, prefix_chars long, middle_chars long")
    text, key = F.coalesce("text", F.lit("")), F.col("doc_id")
    rows = docs.select("doc_id", text.alias("text"), cut(text, draw(key, salt, 1), draw(key, salt, 2)).alias("cut"))
    plain = (F.col("text") == "") | F.col("text").rlike(MARK) | (draw(key, salt, 3) % 100 >= transformed_percent)
    form = (F.when(plain, PLAIN).when(draw(key, salt, 4) % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST))
    before, within = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    prefix, middle = F.substring("text", F.lit(1), before), F.substring("text", before + 1, within)
    suffix = F.substring("text", before + within + 1, F.length("text"))
    output = (F.when(F.col("form") == PLAIN, F.col("text"))
              .when(F.col("form") == PREFIX_FIRST, F.concat(F.lit("<P>"), prefix, F.lit("<S>"), suffix, F.lit("<M>"), middle))
              .otherwise(F.concat(F.lit("<S>"), suffix, F.lit("<P>"), prefix, F.lit("<M>"), middle)))
    moved = F.col("form") != PLAIN
    return rows.withColumn("form", form).select(
        "doc_id", "cut.n", "form", F.when(moved, F.col("cut.prefix_chars")).alias("prefix_chars"),
        F.when(moved, F.col("cut.middle_chars")).alias("middle_chars"), output.alias("output"))


def restore_text(form: Column, output: Column) -> Column:
    """The original text. A mark cannot arise where a part meets a mark, so the output splits only at its own three."""
    parts = F.split(output, MARK)
    return (F.when(form == PLAIN, output)
            .when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
