"""Streams over a landing folder: a restart between arrivals loses and repeats nothing."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from textspace.operators.search import positive_cosine, sparse_dots, top_positive
from textspace.plans.common import corpus_index, query_side
from textspace.plans.streaming_jobs import streaming_query_search
from textspace.session import cut_lineage
from textspace.streaming import jobs
from textspace.streaming.index_state import IndexStore

FILES_SCHEMA = (
    "doc_id long, path string, collection string, label string, text string, n_bytes long, "
    "modified_at timestamp, ingested_at timestamp"
)
D0 = datetime(2025, 3, 1, 10)


def _file_rows():
    rows = []
    texts = ["alpha beta gamma", "beta beta delta", "gamma delta epsilon", "alpha alpha zeta", "", None]
    for i, t in enumerate(texts):
        rows.append((i, f"/data/corpora/c/{i}.txt", "c" if i % 2 else "d", None, t, 10, D0, D0 + timedelta(hours=i)))
    rows.append((0, "/data/corpora/c/0.txt", "d", None, "alpha beta gamma", 10, D0, D0))  # redelivered
    rows.append((1, "/data/corpora/c/1.txt", "c", None, "delta delta", 10, D0 + timedelta(days=1), D0 + timedelta(days=3)))
    rows.append((6, "/data/corpora/c/6.txt", "c", None, "epsilon zeta", 10, D0 - timedelta(days=5), D0 + timedelta(days=1)))
    return rows


def _land(spark, rows, folder, name):
    spark.createDataFrame(rows, FILES_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_audit_stream_survives_restart(spark, scratch_dir):
    rows = _file_rows()
    landing = f"{scratch_dir}/landing"
    schema = spark.createDataFrame([], FILES_SCHEMA).schema
    _land(spark, rows[:6], landing, "part-a")
    jobs.ingest_audit_stream(spark, f"{landing}/*", schema, f"{scratch_dir}/audit")
    _land(spark, rows[6:], landing, "part-b")
    got = {
        (r["collection"], str(r["day"])): (r["rows"], r["new_files"], r["late"])
        for r in jobs.ingest_audit_stream(spark, f"{landing}/*", schema, f"{scratch_dir}/audit").collect()
    }
    want: dict = {}
    seen: set = set()
    for r in sorted(rows, key=lambda r: r[7]):
        key = (r[2], str(r[7].date()))
        n, new, late = want.get(key, (0, 0, 0))
        is_new = r[0] not in seen
        seen.add(r[0])
        want[key] = (n + 1, new + is_new, late + (r[7] > r[6] + timedelta(hours=24)))
    assert got == want


def test_query_stream_answers_each_query_once(spark, scratch_dir):
    rows = _file_rows()
    stops = spark.createDataFrame([("the", "en")], "word string, lang string")
    idx = corpus_index(spark.createDataFrame(rows, FILES_SCHEMA), stops)
    qschema = "query_id long, text string, target_label string, top_k int, submitted_at timestamp"
    queries = [(1, "alpha", None, 2, D0), (2, "delta zeta", None, None, D0), (3, None, None, 3, D0), (4, "BETA beta", None, 1, D0)]
    landing = f"{scratch_dir}/queries"
    spark.createDataFrame(queries[:2], qschema).coalesce(1).write.parquet(f"{landing}/a")
    schema = spark.createDataFrame([], qschema).schema
    args = (idx.index, idx.idf, idx.norms, stops, f"{scratch_dir}/hits")
    jobs.query_search_stream(spark, f"{landing}/*", schema, *args)
    spark.createDataFrame(queries[2:], qschema).coalesce(1).write.parquet(f"{landing}/b")
    got = sorted(tuple(r) for r in jobs.query_search_stream(spark, f"{landing}/*", schema, *args).collect())

    qs = query_side(spark.createDataFrame(queries, qschema), stops, idx.idf)
    scores = positive_cosine(sparse_dots(qs.weights, idx.index), qs.norms, idx.norms)
    hits = top_positive(scores, 10).join(qs.queries.select("query_id", "top_k"), "query_id")
    want = sorted(
        tuple(r) for r in hits.where(F.col("rank") <= F.col("top_k")).select("query_id", "doc_id", "score", "rank").collect()
    )
    assert got == want and len(got) == len(set((q, k) for q, _, _, k in got))


def test_audit_counts_a_file_on_its_earliest_day(spark, scratch_dir):
    schema, landing = spark.createDataFrame([], FILES_SCHEMA).schema, f"{scratch_dir}/landing"
    arrival = lambda day: [(1, "/data/corpora/c/1.txt", "c", None, "text", 4, D0, D0 + timedelta(days=day))]
    for name, day in (("part-a", 5), ("part-b", 2)):
        _land(spark, arrival(day), landing, name)
        found = jobs.ingest_audit_stream(spark, f"{landing}/*", schema, f"{scratch_dir}/audit").collect()
    assert {(r["day"].day, r["rows"], r["new_files"]) for r in found} == {(3, 1, 1), (6, 1, 0)}


def test_broken_state_is_not_taken_for_none(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/_commits")
    with open(f"{scratch_dir}/_commits/part-0.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception):
        IndexStore(spark, scratch_dir, spark.createDataFrame([], "word string, lang string")).current()


def test_search_stream_keeps_its_index_across_restarts(spark, small_tables, scratch_dir):
    first = sorted(streaming_query_search(spark, small_tables, scratch_dir).collect())
    assert first and sorted(streaming_query_search(spark, small_tables, scratch_dir).collect()) == first
    assert len(os.listdir(f"{scratch_dir}/corpus")) == 1


def test_search_stream_reads_a_search_index(spark, small_tables, scratch_dir):
    folder = os.path.dirname(cut_lineage(spark.range(1)).inputFiles()[0].removeprefix("file://"))
    before = set(os.listdir(os.path.dirname(folder)))
    assert streaming_query_search(spark, small_tables, scratch_dir).head(1)
    written = set(os.listdir(os.path.dirname(folder))) - before
    assert any(name.startswith("reading_plan") for name in written), "queries are compared with all postings of their terms"
