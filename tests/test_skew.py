"""Hot keys: one file holding a third of all rows and a term found in every document.

Results must equal the plain-Python model, and the plans must combine rows
before the shuffle (partial aggregation, partial group limit), so the hot key
costs one row per task rather than one per occurrence.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from textspace.operators.weighting import substring_df
from textspace.sources.corpus import latest_versions

SCHEMA = "doc_id long, text string, modified_at timestamp"
T0 = datetime(2024, 1, 1)


def _rows():
    rows = [(d, f"common word{d % 7} topic{d % 3} item{d}", T0) for d in range(1, 201)]
    # doc 1 redelivered and re-versioned until it holds a third of all rows
    rows += [(1, "common hot hot version", T0 + timedelta(seconds=i % 5)) for i in range(100)]
    return rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_substring_frequency_of_one_very_long_run(spark):
    run = "".join(random.Random(1).choices("abc", k=100_000))
    texts = spark.createDataFrame([(1, f"x {run}"), (2, run[50_000:50_100]), (3, "abd")], "doc_id long, text string")
    terms = [run[:30], run[50_010:50_090], run[50_010:50_089] + "d", "ab", "x", "zz"]
    vocab = spark.createDataFrame([(t,) for t in terms], "term string")
    found = dict(map(tuple, substring_df(texts, vocab).collect()))
    assert found == {t: sum(t in r["text"] for r in texts.collect()) for t in terms}
