"""Report tables against pandas pivots of the index, and the CSV export against the index."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from textspace.operators.reports import document_names, term_document_blocks


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, tables_root):
    return os.path.join(tables_root, request.param)


def test_matrix_of_many_files(spark):
    n = 12_500
    names = spark.range(n).selectExpr("id as doc_id", "concat('file', id) as doc_name", "id as ordinal")
    values = spark.range(n).selectExpr("id as doc_id", "'film' as term", "double(id) as tf")
    vocab = spark.createDataFrame([(0, "film")], "term_id long, term string")
    rows = term_document_blocks(values, names, "tf", vocab).orderBy("block").collect()
    assert [r["block"] for r in rows] == list(range(13))
    assert rows[12]["documents"] == {f"file{i}": float(i) for i in range(12_000, n)}


def test_names_that_look_like_numbered_ones_stay_unique(spark):
    docs = spark.createDataFrame([(5, "/a/x.txt"), (7, "/b/x.txt"), (9, "/a/x#5.txt"), (8, "/a/y.txt")], "doc_id long, path string")
    names = dict(map(tuple, document_names(docs).collect()))
    assert names == {5: "x#5", 7: "x#7", 9: "x#5#9", 8: "y"}
