"""Runs of repeated words against a search of every period, on generated sequences and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from textspace.llm.periodic_runs import find_runs, periodic_runs, run_digests
from textspace.llm.recompression import RunLengthGrammar


def every_run(words: list) -> list[tuple[int, int, int]]:
    """All runs, period by period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(6, 4 * period):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def generated(rng: random.Random) -> list[int]:
    words = [rng.randrange(rng.randrange(1, 4)) for _ in range(rng.randrange(80))]
    for _ in range(rng.randrange(3)):
        if words:
            start = rng.randrange(len(words))
            part = words[start : start + rng.randrange(1, 8)]
            words[start:] = (part * len(words))[: len(words) - start]
    return words


def test_extensions_equal_a_plain_comparison():
    rng = random.Random(5)
    for _ in range(150):
        words = generated(rng)
        left, right = np.triu_indices(len(words), 1)
        if not len(left):
            continue
        got = RunLengthGrammar(np.array(words)).extensions(left, right)
        for i, j, n in zip(left, right, got):
            assert words[i : i + n] == words[j : j + n]
            assert j + n == len(words) or words[i + n] != words[j + n]


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(6)
    total = 0
    for _ in range(1500):
        words = generated(rng)
        want = every_run(words)
        total += len(want)
        assert [tuple(run) for run in find_runs(np.array(words, np.int64)).tolist()] == want
    assert total > 500


def test_a_text_of_one_word_repeated_many_times():
    assert find_runs(np.zeros(100_000, np.int64)).tolist() == [[0, 100_000, 1]]


@pytest.fixture(scope="module")
def scanned(spark):
    texts = {
        1: "a b c d e",
        2: "so la la la la la la end",
        3: "x y x y",
        4: None,
        5: " \n ",
        6: "intro " + "one two three " * 5 + "out",
        7: "no no no no no",
        None: "z " * 8,
    }
    rows = [(i, text, "clash", 7) for i, text in texts.items()] + [(2, texts[2], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_runs long")
    return periodic_runs(docs).cache()


def test_runs_and_shortened_texts_of_odd_rows(scanned):
    rows = sorted(((r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in scanned.collect()), key=str)
    assert rows == sorted(
        [
            (1, [], "a b c d e"),
            (2, [(1, 6, 1)], "so la end"),
            (2, [(1, 6, 1)], "so la end"),
            (3, [], "x y x y"),
            (4, [], ""),
            (5, [], ""),
            (6, [(1, 15, 3)], "intro one two three out"),
            (7, [], "no no no no no"),
            (None, [(0, 8, 1)], "z"),
        ],
        key=str,
    )


def test_digests_name_the_run_of_most_repeats(spark):
    doc = "p q " * 5 + "r " * 7 + "s " * 7
    row = run_digests(periodic_runs(spark.createDataFrame([(1, doc), (2, "")], "doc_id long, text string"))).orderBy("doc_id")
    first, empty = row.collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 10, 7, 1, 7000)
    assert (empty.n_runs, empty.start, empty.exponent_milli) == (0, None, None)
    assert empty.runs_sha256 == empty.collapsed_sha256


def test_an_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
