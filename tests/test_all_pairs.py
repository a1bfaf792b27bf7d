"""Jobs that return every query and document pair never move the pairs between tasks."""

from __future__ import annotations

import pytest

from textspace.operators import search
from textspace.operators.search import all_pairs
from textspace.plans import search_jobs


@pytest.mark.parametrize("job", [search_jobs.query_cosine, search_jobs.query_euclidean])
def test_pairs_are_not_shuffled(spark, small_tables, job):
    plan = job(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(query_id" not in plan


def test_pairs_in_several_slices_and_partitions(spark, monkeypatch):
    monkeypatch.setattr(search, "DEFAULT_BROADCAST_ROWS", 3)
    monkeypatch.setattr(search, "PAIRS_PER_TASK", 2)
    weights = spark.createDataFrame([(1, "a", 2), (1, "b", 3), (2, "b", 5), (3, "c", 0)], "query_id long, term string, w long")
    norms = spark.createDataFrame([(1, 13), (2, 25), (3, 0)], "query_id long, ssq long")
    index = spark.createDataFrame([(7, "a", 4), (7, "b", 1), (8, "b", 6), (8, "z", 9)], "doc_id long, term string, w long")
    docs = spark.createDataFrame([(7, 17, None), (8, 117, "x"), (9, 0, "y")], "doc_id long, ss long, label string")
    got = {(r["query_id"], r["doc_id"]): (r["dot"], r["ssq"], r["ss"], r["label"]) for r in all_pairs(weights, norms, index, docs).collect()}
    assert len(got) == 9
    assert got[1, 7] == (11, 13, 17, None) and got[1, 8] == (18, 13, 117, "x") and got[2, 8] == (30, 25, 117, "x")
    assert got[3, 7] == (0, 0, 17, None) and got[2, 9] == (0, 25, 0, "y")
