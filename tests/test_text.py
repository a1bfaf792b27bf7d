"""Cleaning and tokenising: Spark expressions against plain-Python statements of the rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests import brute
from textspace.functions import text as T
from textspace.operators.analysis import analyze, lexicon_conflicts

# Odd inputs: byte-order mark, U+FFFD, control separators, no-break spaces, CR LF,
# superscript and other-script digits, curly quotes, clitics, split words and fractions.
ODD_TEXTS = [
    "﻿Hello, World! It's re-shoot time.",
    "a\x0bb\x1cc d\te\r\nf g",
    "x² + y³ = z¹⁰ and ½ stays; ٣ and ७ go",
    "“Quoted” text with “inner”quotes”",
    "I cannot go, gonna stay; gotta wanna Cannot",
    "don't won't it's they'll we've 3.14 1,000 well-known",
    "� broken �",
    "",
    "   \t  ",
    "UPPER lower MiXeD",
    "ünïcödé açúcar não",
]


def _rows(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(len(texts), None)], "doc_id long, text string")


def test_strip_punctuation_and_digits_match_python(spark):
    df = _rows(spark, ODD_TEXTS)
    got = {
        r["doc_id"]: (r["p"], r["d"])
        for r in df.select(
            "doc_id", T.strip_punctuation(F.col("text")).alias("p"), T.strip_digits(F.col("text")).alias("d")
        ).collect()
    }
    for i, t in enumerate(ODD_TEXTS):
        assert got[i] == (brute.strip_punct(t), brute.strip_digits(t))
    assert got[len(ODD_TEXTS)] == (None, None)


def test_digit_class_is_python_isdigit():
    for code in (0x30, 0xB2, 0xB3, 0xB9, 0x2070, 0x2074, 0x0663, 0x096D, 0x2460, 0xFF15):
        assert chr(code).isdigit()
        assert f"\\x{{{code:x}}}" in T.digit_class() or "-" in T.digit_class()
    assert not "½".isdigit()


def test_clean_tokens_match_python(spark):
    df = _rows(spark, ODD_TEXTS)
    got = {r["doc_id"]: r["t"] for r in df.select("doc_id", T.clean_tokens(F.col("text")).alias("t")).collect()}
    for i, t in enumerate(ODD_TEXTS):
        assert got[i] == brute.clean_tokens(t), t
    assert got[len(ODD_TEXTS)] == []


def test_split_words_and_curly_quotes(spark):
    df = spark.createDataFrame([(1, "cannot “go” Gonna gonna")], "doc_id long, text string")
    toks = df.select(T.clean_tokens(F.col("text")).alias("t")).first()["t"]
    assert toks == ["can", "not", "“", "go", "”", "Gonna", "gon", "na"]


def test_raw_tokens(spark):
    df = spark.createDataFrame(
        [(1, "It's a well-known fact: 3.14 isn't 3. They'll've gone! rock'n'roll")], "doc_id long, text string"
    )
    toks = df.select(T.raw_tokens(F.col("text")).alias("t")).first()["t"]
    assert toks[:4] == ["It", "'s", "a", "well-known"]
    assert "3.14" in toks and "is" in toks and "n't" in toks and ":" in toks and "!" in toks
    assert "rock'n'roll" in toks


def test_analyze_keeps_order_and_drops_stops_case_sensitively(spark):
    texts = spark.createDataFrame(
        [(1, "The cat and the dog, THE end"), (2, None), (3, "the the")], "doc_id long, text string"
    )
    stops = spark.createDataFrame(
        [("the", "en"), ("and", "en"), ("and", "en"), ("gato", "pt")], "word string, lang string"
    )
    rows = analyze(texts, stops, "en").orderBy("doc_id", "pos").collect()
    assert [(r["doc_id"], r["pos"], r["term"]) for r in rows] == [
        (1, 0, "The"), (1, 1, "cat"), (1, 2, "dog"), (1, 3, "THE"), (1, 4, "end"),
    ]


def test_lemmas_apply_before_stop_words(spark):
    texts = spark.createDataFrame([(1, "was cats were")], "doc_id long, text string")
    stops = spark.createDataFrame([("be", "en"), ("was", "en")], "word string, lang string")
    lexicon = spark.createDataFrame([("cats", "cat"), ("were", "be"), ("was", "wa")], "term string, lemma string")
    rows = analyze(texts, stops, "en", lexicon=lexicon).orderBy("pos").collect()
    assert [r["term"] for r in rows] == ["wa", "cat"]
    assert [r["pos"] for r in rows] == [0, 1]


def test_lexicon_conflicts(spark):
    lexicon = spark.createDataFrame(
        [("a", "x"), ("a", "y"), ("a", "x"), ("b", "z"), ("b", "z"), ("C", "c")], "term string, lemma string"
    )
    rows = {r["term"]: (r["lemmas"], r["n_rows"]) for r in lexicon_conflicts(lexicon).collect()}
    assert rows == {"a": (["x", "y"], 3)}
