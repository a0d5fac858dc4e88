import os

import pytest

from reviewlab.sources import tsv


def test_tsv_reader_follows_csv_defaults(spark, tmp_path):
    folder = tmp_path / "rated" / "2026-01-01"
    folder.mkdir(parents=True)
    lines = ["﻿5\tok", "1\t", "", "   ", "2\t\"a\tb\"", "3\tx\ty", "4", " 5\t\"say \\\"hi\\\"\""]
    (folder / "a.tsv").write_text("\r\n".join(lines) + "\r\n", encoding="utf-8")
    rows = tsv.read_labeled_tsv(spark, str(tmp_path / "rated")).collect()
    assert [(r["rating"], r["text"]) for r in rows] == [
        ("5", "ok"), ("1", None), ("2", "a\tb"), ("3", "x"), ("4", None), (" 5", 'say "hi"')]


def test_carriage_return_inside_a_line_is_text(spark, tmp_path):
    (tmp_path / "a.tsv").write_bytes(b"5\tgood\rfood\r\n1\tbad\n")
    assert [tuple(r) for r in tsv.read_labeled_tsv(spark, str(tmp_path)).collect()] == [("5", "good\rfood"), ("1", "bad")]


def test_line_of_other_space_characters_is_text(spark, tmp_path):
    lines = ["\u0085", "\u2028", " \t\x1f", "5\tgood\u0085"]
    (tmp_path / "a.tsv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    assert [tuple(r) for r in tsv.read_labeled_tsv(spark, str(tmp_path)).collect()] == [
        ("\u0085", None), ("\u2028", None), ("5", "good\u0085")]
    assert [r["text"] for r in tsv.read_unlabeled_tsv(spark, str(tmp_path)).collect()][:2] == lines[:2]


def test_line_parser_agrees_with_file_reader(spark, tmp_path):
    lines = ["﻿rating\ttext", "5\tok", "1\t", "", "\t", "2\t\"a\tb\"", "3\tx\ty", "4", "cont line",
             " 5\tpadded"]
    df = spark.createDataFrame([("rated/d/f.tsv", i + 1, l + "\r") for i, l in enumerate(lines)],
                               "file_name string, line_no long, line string")
    got = tsv.rated_line_statuses(df).orderBy("line_no").collect()
    assert [(r["line_no"], r["rating"], r["text"], r["status"]) for r in got] == [
        (1, "rating", "text", "quarantined"), (2, "5", "ok", "ok"), (3, "1", None, "ok"),
        (6, "2", "a\tb", "ok"), (7, "3", "x", "ok"), (8, "4", None, "ok"),
        (9, "cont line", None, "quarantined"), (10, " 5", "padded", "quarantined")]
    path = tmp_path / "f.tsv"
    path.write_text("\n".join(l + "\r" for l in lines) + "\n", encoding="utf-8")
    read = tsv.read_labeled_tsv(spark, str(path)).collect()
    assert [(r["rating"], r["text"]) for r in read] == [(r["rating"], r["text"]) for r in got]


def test_predictions_file_round_trip(spark, tmp_path):
    rows = [("Great\tfood\n\nand  staff ", "1"), ('She said "wow"', "1"), ("   ", "0"), (None, "0"),
            ("plain", "0")]
    df = spark.createDataFrame(rows, "text string, predicted_label string")
    out = str(tmp_path / "pred")
    tsv.write_predictions_tsv(df, out)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    back = tsv.read_predictions_tsv(spark, out).collect()
    assert [(r["text"], r["predicted_label"]) for r in back] == [
        ("Great food and staff", "1"), ('She said "wow"', "1"), (None, "0"), (None, "0"), ("plain", "0")]
    try:
        tsv.write_predictions_tsv(df, out)
        raise AssertionError("writing over an existing folder must fail")
    except Exception as e:
        assert "already exists" in str(e).lower() or "path" in str(e).lower()


def test_one_file_is_written_by_many_tasks(spark, tmp_path, monkeypatch):
    df = spark.range(0, 1000, 1, 4).selectExpr("concat('review ', id) AS text", "'1' AS predicted_label")
    monkeypatch.setattr(type(df), "repartition", lambda *a: pytest.fail("all lines go through one task"))
    tsv.write_predictions_tsv(df, str(tmp_path / "pred"))
    assert [p.name for p in tmp_path.iterdir()] == ["pred"]
    (part,) = (tmp_path / "pred").glob("part-*")
    assert part.read_text().splitlines() == [f"review {i}\t1" for i in range(1000)]
