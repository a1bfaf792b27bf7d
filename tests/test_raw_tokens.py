"""Raw tokens, word frequencies and corpus totals against Python's regular expressions."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest

from pyspark.sql import functions as F

from tests import brute
from textspace.functions.text import raw_tokens
from textspace.plans import corpus_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, tables_root):
    return os.path.join(tables_root, request.param)


def _latest_texts(folder):
    files = pd.read_parquet(os.path.join(folder, "corpus_files.parquet"), columns=["doc_id", "text", "modified_at"])
    files = files.sort_values(["doc_id", "modified_at"]).groupby("doc_id").tail(1)
    return {int(r.doc_id): (r.text if isinstance(r.text, str) else "") for r in files.itertuples()}


def test_tokenize_raw(spark, tables):
    got: dict[int, list[tuple[int, str]]] = {}
    for r in corpus_jobs.tokenize_raw(spark, tables).collect():
        got.setdefault(r["doc_id"], []).append((r["pos"], r["token"]))
    for d, text in _latest_texts(tables).items():
        want = brute.raw_tokens(text)
        assert [t for _, t in sorted(got.get(d, []))] == want, d


def test_word_frequencies_and_totals(spark, tables):
    texts = _latest_texts(tables)
    want = Counter(t for text in texts.values() for t in brute.raw_tokens(text))
    got = {r["term"]: r["n"] for r in corpus_jobs.word_frequency_report(spark, tables).collect()}
    assert got == dict(want)
    totals = corpus_jobs.corpus_totals(spark, tables).first()
    assert (totals["documents"], totals["tokens"], totals["terms"]) == (len(texts), sum(want.values()), len(want))


def test_word_of_very_many_parts(spark):
    word = "-".join(["part"] * 20_000)
    rows = spark.createDataFrame([(f"a {word}'s end. n't 's don't",)], "text string").select(raw_tokens(F.col("text"))).first()[0]
    assert rows == ["a", word, "'s", "end", ".", "n't", "'", "s", "do", "n't"]
