"""The latest version of a file is chosen in small partitions, however many texts one task reads."""

from __future__ import annotations

from textspace.sources.corpus import latest_versions


def test_texts_are_not_sorted_where_they_are_read(spark):
    rows = [(1, "old", 1), (1, "new", 2), (1, "new", 2), (2, None, 1)]
    latest = latest_versions(spark.createDataFrame(rows, "doc_id long, text string, modified_at long"))
    assert sorted(map(tuple, latest.collect())) == [(1, "new", 2), (2, None, 1)]
    plan = latest._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert "Sort" in plan and "Sort" not in plan.split("Exchange")[-1]
