"""Application forms and text helpers against a plain-Python rendering."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanlens.functions.columns import wrap_words
from loanlens.jobs import documents as jobs
from loanlens.plans import documents
from tests.conftest import tables_folder


def py_wrap(text: str, width: int = 80) -> list[str]:
    """Greedy wrap, one word at a time, as a reader would do it by hand."""
    lines: list[str] = []
    for word in re.split(r"[ \t\n\x0b\f\r]+", text):
        if not word:
            continue
        if lines and len(lines[-1]) + 1 + len(word) <= width:
            lines[-1] += " " + word
        else:
            lines.append(word)
    return lines


def py_form(r: dict) -> str:
    def t(v):
        return "" if v is None else str(v)
    amount = "" if r["loan_amount"] is None else f"{r['loan_amount']:,.2f}"
    desc = py_wrap(r["description"]) if r["description"] is not None else []
    lines = ["LOAN APPLICATION FORM", "Personal Information",
             f"Full Name: {t(r['first_name'])} {t(r['last_name'])}", f"Email: {t(r['email'])}",
             f"Phone Number: {t(r['phone_number'])}", "Application Details",
             f"Application Date: {t(r['application_date'])}", f"Product Type: {t(r['product_type'])}",
             f"Sub-product: {t(r['sub_product'])}", f"Requested Amount: ${amount}", "Loan Description:",
             *desc, f"Application Channel: {t(r['application_channel'])}", "INTERNAL USE ONLY - CONFIDENTIAL"]
    return "\n".join(lines)


def test_wrap_edge_cases(spark):
    long_word = "x" * 95
    cases = {
        "a  b\t\tc\n\nd": ["a b c d"],
        f"{long_word} tail": [long_word, "tail"],
        f"head {long_word}": ["head", long_word],
        "   ": [],
        "": [],
        " ".join(["word"] * 40): py_wrap(" ".join(["word"] * 40)),
        ("y" * 80) + " z": ["y" * 80, "z"],
        ("y" * 79) + " z": ["y" * 79, "z"],
        ("y" * 78) + " z": [("y" * 78) + " z"],
        "é" * 80 + " ü": ["é" * 80, "ü"],
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r["t"]: r["w"] for r in df.select("t", wrap_words("t").alias("w")).collect()}
    for text, expected in cases.items():
        assert got[text] == expected, text
    assert got[None] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_wrap_matches_python_on_whole_table(spark, folder):
    tables_dir = tables_folder(folder)
    got = {(r["application_id"], tuple(r["lines"])) for r in jobs.wrap_descriptions(spark, tables_dir).collect()}
    apps = pq.read_table(os.path.join(tables_dir, "loan_applications.parquet")).to_pylist()
    expected = {(a["application_id"], tuple(py_wrap(a["description"]))) for a in apps if a["description"] is not None}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forms_match_python_rendering(spark, folder):
    tables_dir = tables_folder(folder)
    got = sorted(tuple(r) for r in jobs.application_documents(spark, tables_dir).collect())
    details = [r.asDict() for r in jobs.application_details(spark, tables_dir).collect()]
    expected = sorted({(d["application_id"], "loan_application_" + d["application_id"], py_form(d)) for d in details})
    assert got == expected


def test_store_keeps_one_document_per_name(spark, tmp_path):
    # Made-up documents; two share a name.
    docs = spark.createDataFrame([("a", "n1", "body é"), ("b", "n1", "other"), ("c", "n2", "x")],
                                 "application_id string, name string, body string")
    path = documents.store_documents(docs, str(tmp_path / "store"))
    documents.store_documents(docs, path)
    scanned = sorted(tuple(r) for r in documents.scan_documents(spark.read.parquet(path)).collect())
    assert scanned == [("n1", len("other".encode())), ("n2", 1)]


def test_scan_objects_lists_files(spark, tmp_path):
    from loanlens.sources.objects import scan_objects
    folder = tmp_path / "objs"
    folder.mkdir()
    (folder / "loan_application_a.txt").write_text("héllo")
    rows = scan_objects(spark, str(folder)).select("name", "length").collect()
    assert [tuple(r) for r in rows] == [("loan_application_a", len("héllo".encode()))]


def test_blank_descriptions_get_fallback(spark):
    # Made-up application rows.
    df = spark.createDataFrame(
        [("a1", "Used Vehicle", "Auto Loan", 12500.0, None), ("a2", "FHA", "Home Loan", 1000.0, " \t "),
         ("a3", "VA", "Home Loan", 5.0, "kept")],
        "application_id string, sub_product string, product_type string, loan_amount double, description string")
    df = df.withColumn("loan_amount", F.col("loan_amount").cast("decimal(10,2)"))
    rows = sorted(tuple(r) for r in documents.fill_missing_descriptions(df).collect())
    assert rows == [("a1", "Application for Used Vehicle Auto Loan of $12,500.00."),
                    ("a2", "Application for FHA Home Loan of $1,000.00.")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_document_listing_matches_forms(spark, folder):
    tables_dir = tables_folder(folder)
    forms = {}
    for d in (r.asDict() for r in jobs.application_details(spark, tables_dir).collect()):
        name = "loan_application_" + d["application_id"]
        forms[name] = max(forms.get(name, ""), py_form(d))
    expected = sorted((name, len(body.encode("utf-8"))) for name, body in forms.items())
    got = sorted(tuple(r) for r in jobs.scan_stored_documents(spark, tables_dir).collect())
    assert got == expected


def test_wrap_matches_python_on_random_texts(spark):
    import random

    rng = random.Random(7)
    letters = "abcxyzéüøÅ"
    gaps = [" ", "  ", "\t", "\n", " \n\t "]
    texts = []
    for _ in range(300):
        words = ["".join(rng.choice(letters) for _ in range(rng.choice([1, 2, 5, 9, 20, 79, 80, 81, 100])))
                 for _ in range(rng.randint(0, 30))]
        text = "".join(w + rng.choice(gaps) for w in words)
        texts.append(rng.choice(["", " ", "\t"]) + text)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["w"] for r in df.select("i", wrap_words("t").alias("w")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == py_wrap(text), repr(text)


def test_wrapping_keeps_words_with_unicode_line_separators(spark):
    from loanlens.functions.columns import wrap_words

    text = "abc\u2028def ghi\x85 jkl \u2028"
    lines = spark.createDataFrame([(text,)], "t string").select(wrap_words("t", 8).alias("lines")).first().lines
    assert lines == ["abc\u2028def", "ghi\x85 jkl", "\u2028"]
