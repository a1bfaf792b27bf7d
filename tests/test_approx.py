"""Approximate queries against their exact counterparts on two table sizes."""

from __future__ import annotations

import os

import pytest
from textspace.plans import search_jobs
from textspace.plans.common import table
from textspace.sources.corpus import latest_versions


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request, tables_root):
    return os.path.join(tables_root, request.param)


def test_approx_top_relevant_recall_and_exact_scores(spark, folder):
    exact = {(r["query_id"], r["doc_id"]): r["score"] for r in search_jobs.top_relevant(spark, folder).collect()}
    approx = search_jobs.approx_top_relevant(spark, folder).collect()
    assert approx, "the approximate search returned nothing"
    for r in approx:
        assert r["score"] > 0
        if (r["query_id"], r["doc_id"]) in exact:
            assert r["score"] == exact[(r["query_id"], r["doc_id"])]
    per_query: dict[int, list[int]] = {}
    for q, d in exact:
        per_query.setdefault(q, []).append(d)
    got = {(r["query_id"], r["doc_id"]) for r in approx}
    shares = [sum((q, d) in got for d in docs) / len(docs) for q, docs in per_query.items()]
    assert sum(shares) / len(shares) >= 0.9
    ranks = {}
    for r in approx:
        ranks.setdefault(r["query_id"], []).append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 10 for v in ranks.values())
