"""TF-IDF index, query scoring, top-k and neighbours against a plain-Python model."""

from __future__ import annotations

import math

import pytest
from textspace.operators.search import nearest
from textspace.operators.weighting import substring_df

STOPS = {"the", "a", "of", "and"}

# Small corpus with repeated texts (tied scores), an empty and a null text, a
# document sharing no term with any query, and a term present in every document.
TEXTS = {
    1: "the cat sat on the mat zeta",
    2: "the dog sat on the log zeta",
    3: "cat and dog and cat again zeta",
    4: "the cat sat on the mat zeta",
    5: "",
    6: None,
    7: "quantum chromodynamics lattice zeta",
    8: "Cat CAT cat, cat! dog-house zeta",
    9: "mat mat mat log log zeta",
    10: "cannot gonna wanna zeta",
}
QUERIES = [
    (100, "cat mat", 3),
    (101, "  DOG  ", None),
    (102, "nothing-matches-here", 10),
    (103, None, 10),
    (104, "the cat sat on the mat zeta", 2),
    (105, "log can", 7),
]


def test_substring_df_matches_brute_force(spark):
    long_word = "x" * 60 + "tail"
    texts = {
        1: "amarelo ama re-shoot " + long_word,
        2: "AMA ama2ama abc",
        3: "",
        4: "prefix" + long_word + "suffix",
        5: "b" * 70,
    }
    terms = ["ama", "amarelo", "reshoot", "re", "shoot", "abc", "a", long_word, "b" * 65, "b" * 71, "zzz", "AMA"]
    df_texts = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    df_terms = spark.createDataFrame([(t,) for t in terms], "term string")
    got = {r["term"]: r["df"] for r in substring_df(df_texts, df_terms).collect()}
    want = {t: sum(1 for x in texts.values() if t in x) for t in terms}
    assert got == want
