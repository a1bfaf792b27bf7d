"""Term counts: equal to the grouped term stream, without holding or sorting many rows in a task."""

from __future__ import annotations

from pyspark.sql import functions as F

from textspace.functions.text import ASCII_PUNCTUATION, clean_tokens, digit_characters
from textspace.functions.words import clean_words
from textspace.operators.analysis import analyze, analyzed_counts
from textspace.operators.weighting import term_counts

TEXTS = [
    (1, "the sea the sea, the shore! a1 a2 a"),
    (2, ""),
    (3, "..."),
    (4, None),
    (5, "of the"),
    (6, "Sea sea\tSEA sea"),
]


def _inputs(spark):
    stops = spark.createDataFrame([("the", "en"), ("of", "en"), ("sea", "xx")], "word string, lang string")
    return spark.createDataFrame(TEXTS, "doc_id bigint, text string"), stops


def test_counts_equal_the_grouped_terms(spark):
    texts, stops = _inputs(spark)
    expected = analyze(texts, stops).groupBy("doc_id", "term").agg(F.count("*"), F.min("pos")).collect()
    got = analyzed_counts(texts, stops).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))
    assert (1, "sea", 2, 0) in map(tuple, got) and (1, "a", 3, 3) in map(tuple, got)


def test_a_task_holds_the_terms_of_one_text(spark):
    plan = term_counts(*_inputs(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan


def test_plain_python_splits_texts_as_the_column_does(spark):
    odd = ["“gonna” go, can't! re-shoot", "a²b c d\x1ce 3.14 ٣x", "cannot cannotx", "é́ 😀 𝟙z", " \n"]
    expected = spark.createDataFrame([(t,) for t in odd], "text string").select(clean_tokens(F.col("text")).alias("t")).collect()
    deleted = frozenset(ASCII_PUNCTUATION + digit_characters())
    assert [clean_words(t, deleted) for t in odd] == [row.t for row in expected]
