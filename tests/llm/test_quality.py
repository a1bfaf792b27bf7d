"""Quality scores on generated texts: held-out accuracy and odd rows."""

from __future__ import annotations

import random

import pytest

from textspace.llm.quality import SizeDifference, score_quality, text_dictionary

SYLLABLES = ["ta", "ren", "mo", "lis", "ka", "dor", "ve", "sun", "pi", "gal"]


def text(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randrange(1, 4))) for _ in range(rng.randrange(20, 200))]
    return " ".join(words if good else [f"{word}$$%" for word in words])


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(4)
    rows = [(i, text(rng, i % 4 > 0), "x", 0.5) for i in range(400)]
    rows += [(400, None, "x", 0.1), (401, "", None, None), (None, text(rng, True), "x", 0.9), (3, rows[3][1], "again", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string, score double")
    labels = spark.createDataFrame(
        [(i, int(i % 4 > 0)) for i in range(200)] + [(1, 1), (900, 1), (7, None), (9, 5)], "doc_id long, quality int"
    )
    return docs, labels


def test_held_out_texts_are_told_apart(tables):
    scores = score_quality(*tables).collect()
    assert len(scores) == 404
    assert all(0 <= row.score <= 1 for row in scores)
    wrong = [row for row in scores if 200 <= (row.doc_id or 0) < 400 and (row.score >= 0.5) != (row.doc_id % 4 > 0)]
    assert len(wrong) <= 2
    assert len({row.score for row in scores if row.doc_id in (400, 401)}) == 1
    assert len({row.score for row in scores if row.doc_id == 3}) == 1


def test_labels_of_one_kind_give_the_smoothed_share(tables):
    docs, labels = tables
    assert {row.score for row in score_quality(docs, labels.where("quality = 1")).collect()} == {152 / 153}  # 150 known documents and 900
    assert {row.score for row in score_quality(docs, labels.where("false")).collect()} == {0.5}
    assert score_quality(docs.where("false"), labels).count() == 0


def test_the_whole_text_counts():
    rng = random.Random(5)
    samples = [[text(rng, good).encode() for _ in range(50)] for good in (False, True)]
    difference = SizeDifference(*map(text_dictionary, samples))
    good, bad = text(rng, True) * 20, text(rng, False) * 20
    assert difference(good.encode()) > difference((good + bad).encode()) > difference(bad.encode())
    assert difference(None) == difference(b"") == 0
