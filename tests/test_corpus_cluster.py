"""Latest versions, path-order numbering, seed clustering and dense-vector measures."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from textspace.operators import vectors
from textspace.sources.corpus import documents, with_ordinal


def _files(spark, rows):
    return spark.createDataFrame(
        rows,
        "doc_id long, path string, collection string, label string, text string, n_bytes long, "
        "modified_at timestamp, ingested_at timestamp",
    )


def test_documents_keep_latest_version_and_number_in_path_order(spark):
    from datetime import datetime as dt

    t1, t2, t3 = dt(2024, 1, 1), dt(2024, 2, 1), dt(2024, 3, 1)
    rows = [
        (1, "/data/corpora/c/b.txt", "c", None, "old", 3, t1, t1),
        (1, "/data/corpora/c/b.txt", "c", None, "new", 3, t3, t1),  # newer version arriving earlier
        (1, "/data/corpora/c/b.txt", "c", None, "new", 3, t3, t1),  # redelivered copy
        (2, "/data/corpora/c/B.txt", "c", None, "﻿bom text", 9, t2, t2),
        (3, "/data/corpora/c/a b é.txt", "c", None, None, 7, t2, t3),
    ]
    docs = {r["doc_id"]: r for r in documents(_files(spark, rows)).collect()}
    assert docs[1]["text"] == "new" and docs[1]["n_versions"] == 2
    assert docs[2]["text"] == "bom text"
    assert docs[3]["text"] == "" and docs[3]["readable"] is False
    # Binary path order: "/B" < "/a" < "/b".
    assert [docs[i]["ordinal"] for i in (2, 3, 1)] == [0, 1, 2]


def test_with_ordinal_across_many_partitions(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") * 7919 % 5000).alias("k"), F.col("id").alias("doc_id")
    ).repartition(13)
    got = with_ordinal(df, ["k", "doc_id"]).orderBy("k").collect()
    assert [r["ordinal"] for r in got] == list(range(5000))
    assert [r["k"] for r in got] == list(range(5000))


def test_dense_pair_measures(spark):
    vecs = spark.createDataFrame(
        [(1, 7, [1.0, 0.0, 2.0]), (2, 7, [0.0, 3.0, 4.0]), (3, 8, [0.0, 0.0, 0.0]), (4, 8, [1.0, 1.0, 1.0]), (5, 9, None)],
        "vec_id long, doc_id long, vector array<double>",
    )
    norms = {r["vec_id"]: r["norm"] for r in vectors.vector_norms(vecs).collect()}
    assert norms[1] == pytest.approx(math.sqrt(5)) and norms[3] == 0.0
    cos = {(r[0], r[1]): r[-1] for r in vectors.pair_cosine(vecs).collect()}
    assert cos[(1, 2)] == pytest.approx(8 / (math.sqrt(5) * 5))
