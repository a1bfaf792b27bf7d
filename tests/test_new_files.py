"""Matching newly arrived files with the index of the earlier ones, on a hand-worked case."""

from __future__ import annotations

from datetime import datetime

from textspace.plans.search_jobs import match_new_files

OLD, NEW = datetime(2026, 9, 30, 12), datetime(2026, 10, 2)


def test_new_files_are_matched_with_earlier_ones_only(spark, scratch_dir):
    rows = [
        (1, "red blue", "x", OLD, OLD), (2, "red green", "y", OLD, OLD), (3, "grey", None, OLD, OLD), (4, None, "y", OLD, OLD),
        (1, "green only", "z", NEW, NEW),  # a later version of an indexed file is neither new nor indexed
        (5, "blue unknown", "q", NEW, NEW), (5, "blue unknown", "q", NEW, NEW), (6, "red", "q", NEW, NEW), (7, None, None, NEW, NEW),
    ]
    files = spark.createDataFrame(rows, "doc_id long, text string, label string, modified_at timestamp, ingested_at timestamp")
    files.write.parquet(f"{scratch_dir}/corpus_files.parquet")
    spark.createDataFrame([("the", "en")], "word string, lang string").write.parquet(f"{scratch_dir}/stop_words.parquet")
    found = match_new_files(spark, scratch_dir, since="2026-10-01 00:00:00 UTC").collect()
    # With four indexed files idf(blue) = idf(green) = 0.602 and idf(red) = 0.301.
    assert sorted(map(tuple, found)) == [(5, 1, 1, 0.894, "x"), (6, 1, 1, 0.447, "x"), (6, 2, 2, 0.447, "y")]
