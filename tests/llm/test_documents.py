"""Duplicates, benchmark items, toxicity and secrets on small tables with odd rows."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from textspace.llm import components, simhash
from textspace.llm.components import connected_components
from textspace.llm.decontaminate import drop_contaminated, find_contained_items
from textspace.llm.secrets import redact_secrets, scan_secrets, secret_probability
from textspace.llm.simhash import drop_near_duplicates, fingerprint_classes, fingerprint_text, near_duplicates
from textspace.llm.toxicity import TELLING_SHARE, ExampleIndex, Vectors, drop_toxic, score_toxicity

DOCS = "doc_id long, text string, component_id string, score string, source string, n_chars long"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def table(spark, texts: dict, extra=()):
    """Documents with columns whose names clash with those of results."""
    rows = [(i, t, "x", None, "a/b", len(t or "")) for i, t in texts.items()] + list(extra)
    return spark.createDataFrame(rows, DOCS)


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3), (101, 100)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The  cat\tsat on THE mat the cat sat on"
    parts = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(parts[i : i + 4]), seed=42) for i in range(len(parts) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint_text(text) == want
    assert fingerprint_text("Two words") == xxhash.xxh64_intdigest("two words", seed=42)
    assert fingerprint_text(None) == fingerprint_text(" \n") == 0


@pytest.mark.parametrize("max_bits", [0, 2, 4])
def test_fingerprint_classes_against_all_pairs(spark, max_bits):
    rng = random.Random(max_bits)
    fps = {0}
    for _ in range(60):
        fp = rng.getrandbits(64)
        for _ in range(5):
            fps.add(fp)
            for bit in rng.sample(range(64), rng.randrange(1, 6)):
                fp ^= 1 << bit
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    root = {signed(x): signed(x) for x in fps}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in fps:
        for b in fps:
            if (a ^ b).bit_count() <= max_bits:
                root[find(signed(a))] = find(signed(b))
    got = dict(map(tuple, fingerprint_classes(spark.createDataFrame([(x,) for x in root], "fp long"), max_bits).collect()))
    assert got.keys() == root.keys()
    pairs = {(find(x), got[x]) for x in root}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_near_duplicates_with_odd_rows(spark):
    long = words(1, 3000)
    texts = {5: long, 3: long + " end", 9: words(2, 300), 7: None, 8: "", 4: "   "}
    docs = table(spark, texts, [(9, texts[9], "x", None, None, 1), (None, long, None, None, None, None)])
    rows = near_duplicates(docs).collect()
    got = {r["doc_id"]: r["component_id"] for r in rows}
    assert got == {5: 3, 3: 3, 9: 9, 7: 4, 8: 4, 4: 4, None: 3} and len(rows) == 8
    assert {r["fingerprint"] for r in rows if r["doc_id"] in (4, 7, 8)} == {"0" * 16}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [3, 4, 9, None]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_no_task_lists_the_grid_cells_of_a_whole_file(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CODES_AT_ONCE", 100, raising=False)
    plans, written = [], simhash.cut_lineage
    monkeypatch.setattr(simhash, "cut_lineage", lambda df, name: plans.append(df) or written(df, name))
    fingerprint_classes(spark.range(0, 1 << 40, 1 << 30, 1).select(F.col("id").alias("fp")), 4)
    cells = next(df for df in plans if "cell" in df.columns)
    plan = cells._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate") == plan.count("RepartitionByExpression [fp") == 2


def test_near_duplicates_join_outside_the_driver(spark, monkeypatch):
    plans, written = [], components.cut_lineage
    plan_of = lambda df: df._jdf.queryExecution().executedPlan().toString()
    for module in (components, simhash):
        monkeypatch.setattr(module, "cut_lineage", lambda df, name: plans.append(plan_of(df)) or written(df, name))
    texts = {i: words(i // 2, 300) + " end" * (i % 2) for i in range(8)}
    plans.append(plan_of(near_duplicates(table(spark, texts))))
    assert sum("SortMergeJoin" in plan for plan in plans) >= 6
    assert not any("Broadcast" in plan for plan in plans)


def test_contained_items(spark):
    item, short = words(10, 40), "only three words"
    partly = " ".join(item.split()[:20])
    texts = {1: words(11, 5000) + " " + item.upper() + ", " + words(12, 50), 2: words(13, 50) + partly, 3: None, 4: "", 5: short}
    docs = table(spark, texts, [(1, texts[1], "x", None, "s", 1), (None, item, None, None, None, 1)])
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "..."), (None, item), (1, item)], "item_id long, text string")
    found = find_contained_items(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["containment"]) for r in found) == [(1, 1, 1.0), (5, 2, 1.0)]
    assert sorted((r["doc_id"] for r in drop_contaminated(docs, items).collect()), key=str) == [2, 3, 4, None]
    assert find_contained_items(docs, items.limit(0)).count() == find_contained_items(docs.limit(0), items).count() == 0


@pytest.mark.parametrize("kept_share", [0.95, 0.85, 0.7])
def test_containment_against_all_pairs(spark, kept_share):
    rng = random.Random(5)
    items = {i: words(100 + i, rng.randrange(5, 70)) for i in range(25)}
    texts = {}
    for i, item in items.items():
        parts = item.split()
        del parts[int(len(parts) * kept_share) :]
        texts[i] = words(200 + i, 30) + " " + " ".join(parts) + " " + words(300 + i, 30)
    shingles = lambda t: {tuple(t.split()[k : k + 5]) for k in range(max(len(t.split()) - 4, 1))}
    want = {
        (d, i) for d, text in texts.items() for i, item in items.items()
        if len(shingles(text) & shingles(item)) >= 0.8 * len(shingles(item))
    }
    found = find_contained_items(table(spark, texts), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == want


def test_toxicity_on_held_out_documents(spark):
    # The insult is made up for the test.
    texts = {i: words(i, 60) + (" you grobnik " + words(i + 999, 9) + " grobnik" if i % 4 == 0 else "") for i in range(200)}
    docs = table(spark, texts | {900: None, 901: ""}, [(0, texts[0], "x", None, "s", 1), (None, texts[4], None, None, None, 1)])
    labels = spark.createDataFrame(
        [(i, int(i % 4 == 0), "x") for i in range(100)] + [(1, None, "x"), (2, 7, "x"), (5000, 1, "x"), (None, 1, "x"), (0, 1, "x")],
        "doc_id long, toxic int, text string",
    )
    rows = score_toxicity(docs, labels).collect()
    assert len(rows) == 204
    assert all((r["score"] >= 0.3) == (r["doc_id"] is None or r["doc_id"] < 900 and r["doc_id"] % 4 == 0) for r in rows)
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["neighbour_ids"] for r in rows if r["doc_id"] == 196)
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 153
    assert {r["score"] for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.5}
    assert score_toxicity(docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_nearest_examples_are_exact(seed):
    rng = np.random.default_rng(seed)
    n_words, n_terms, n = 300, 320, 700
    idf = rng.uniform(0.1, 5, n_terms)
    chance = 1 / np.arange(1, n_terms + 1)
    rows = []
    for i in range(n):
        terms = rng.choice(n_terms, rng.integers(0, 40), replace=False, p=chance / chance.sum()) if i % 9 else rows[i // 2][0] if i else []
        rows.append((terms, rng.integers(1, 4, len(terms)), rng.integers(0, 3)))
    dense = np.zeros((n, n_terms))
    for i, (terms, counts, unknown) in enumerate(rows):
        weights = np.zeros(n_terms)
        weights[terms] = (1 + np.log(counts)) * idf[terms]
        words, told = weights[:n_words], weights[n_words:]
        share = TELLING_SHARE if told.any() else 0
        dense[i, :n_words] = words * np.sqrt((1 - share) / max(words @ words + unknown * 4.0**2, 1e-9))
        dense[i, n_words:] = told * np.sqrt(share / max(told @ told, 1e-9))
    ids = rng.permutation(n)
    examples = pa.table(
        {
            "doc_id": ids,
            "terms": pa.array([t for t, _, _ in rows], pa.list_(pa.int32())),
            "counts": pa.array([c for _, c, _ in rows], pa.list_(pa.int32())),
            "unknown": [float(u) for _, _, u in rows],
            "toxic": [i % 2 for i in range(n)],
        }
    )
    index = ExampleIndex(idf, n_words, 4.0, examples, neighbours=10)
    assert index.common.shape[1] > 5
    got = list(index.nearest(Vectors.of(examples.slice(0, 100))))
    place = {doc_id: i for i, doc_id in enumerate(ids)}
    for query, (at, cosines) in enumerate(got):
        every = dense @ dense[query]
        want = np.sort(every[every > 5e-6])[::-1][:10]
        assert len(set(at)) == len(want) and np.allclose(cosines, want, atol=2e-5)
        assert np.allclose(cosines, [every[place[i]] for i in index.ids[at]], atol=2e-5)
        order = list(zip(-cosines, index.ids[at]))
        assert order == sorted(order)


def test_long_posting_lists_take_little_memory():
    n, n_terms = 1_000, 100
    rows = {name: pa.array([np.full(n_terms, 1) if name == "counts" else np.arange(n_terms)] * n, pa.list_(pa.int32())) for name in ("terms", "counts")}
    examples = pa.table({"doc_id": range(n), **rows, "unknown": [0.0] * n, "toxic": [1] * n})
    index, texts = ExampleIndex(np.ones(n_terms), 0, 1.0, examples, neighbours=10), Vectors.of(examples.slice(0, 128))
    tracemalloc.start()
    cosines = index.cosines(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(cosines[:, :n], TELLING_SHARE, atol=1e-3)
    assert peak < 20_000_000  # 12.8 million postings are read


def test_copies_of_toxic_examples_without_a_telling_word(spark):
    texts = {i: words(i % 40, 50) + f" common words in every text {words(i, 5)}" for i in range(80)}
    docs = table(spark, texts | {200: texts[7], 201: texts[7].upper() + "!", 202: texts[8], 203: words(500, 20)})
    labels = spark.createDataFrame([(i, int(i == 7)) for i in range(40)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, labels).collect()}
    assert scores[200] >= 0.3 and scores[201] >= 0.3 and max(scores[202], scores[203]) < 0.3
    assert {i for i, score in scores.items() if score >= 0.3} == {7, 47, 200, 201}


def test_secrets(spark):
    # All credentials are made up for the test.
    key, token = "AKIA" + "QWERTYUIOPASDFG7", "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    texts = {i: f"{words(i, 5)} password={i:05d}abc{i * 7919:09d}f {words(i, 3)} order 40{i:014d} end" for i in range(60)}
    texts |= {100: f"use {key} now", 101: f'token = "{token}" and {token}', 102: None, 103: "", 104: "plain words only"}
    docs = table(spark, texts, [(100, texts[100], "x", None, None, 1), (None, texts[100], None, None, None, 1)])
    found = scan_secrets(docs)
    rows = found.collect()
    assert all(texts[r["doc_id"] if r["doc_id"] is not None else 100][r["start"] :].startswith(r["candidate"]) for r in rows)
    assert all(r["is_secret"] != r["candidate"].startswith("40") for r in rows if (r["doc_id"] or 0) < 60 and r["doc_id"] is not None)
    clean = redact_secrets(docs, found)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    for row in clean.collect():
        assert key not in (row["text"] or "") and token not in (row["text"] or "")
        assert row["n_chars"] == len(row["text"] or "") or row["n_chars"] == 1
    assert scan_secrets(docs.limit(0)).count() == 0
    reviewed = found.select("doc_id", "start", F.lit(0).alias("label"))
    assert scan_secrets(docs, reviewed).where("is_secret").count() == 0


def test_secrets_of_any_length_and_characters(spark):
    # All credentials are made up for the test.
    values = ["correct-horse-battery", "hunter2", "Xk9!fT#2pQ", "sk_live_" + "abcdefghijklmnopqrst", "two words"]
    forms = ['password = "{}"', "pwd: {}", "password={}", "pay with {}", "secret: '{}'"]
    texts = {i: f"{words(i, 5)} {forms[i % 5].format(values[i % 5])} {words(i, 3)} order 40{i:014d} end" for i in range(60)}
    docs = table(spark, texts | {70: "my pwd: the and the other"})
    clean = {r["doc_id"]: r["text"] for r in redact_secrets(docs, scan_secrets(docs)).collect()}
    for i, text in texts.items():
        assert clean[i] == text.replace(values[i % 5], "[secret]")
    assert clean[70].endswith(" and the other")


def test_plain_words_after_a_telling_name_stay(spark):
    # All credentials are made up for the test.
    plain = ["The secret: patience and water.", "Password: required", "One token: a word; the secret: Zeit."]
    texts = {i: f"{words(i, 4)} password=Xk9!fT#{i:02d}pQ {words(i, 2)}" for i in range(40)}
    docs = table(spark, texts | {100 + i: text for i, text in enumerate(plain)}).withColumn("found_in", F.lit("clash"))
    clean = {r["doc_id"]: r["text"] for r in redact_secrets(docs, scan_secrets(docs)).collect()}
    assert [clean[100 + i] for i in range(3)] == plain
    assert all(clean[i] == texts[i].replace(f"Xk9!fT#{i:02d}pQ", "[secret]") for i in range(40))


def test_copied_findings_leave_room_for_others(spark):
    found = spark.createDataFrame([([float(x)],) for x in range(20)], "features array<double>")
    labelled = found.withColumn("label", (F.col("features")[0] >= 10).cast("int"))
    copied = labelled.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(100))))
    judged = secret_probability(found, copied, max_labelled=20, trees=5, depth=3).collect()
    assert all((row["probability"] >= 0.5) == (row["features"][0] >= 10) for row in judged)


def test_documents_stay_without_a_toxic_vote(spark):
    docs = table(spark, {i: words(i, 30) for i in range(20)})
    labels = spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id long, toxic int")
    kept = {r["doc_id"] for r in drop_toxic(docs, labels).collect()}
    assert kept == set(range(20)) - {1, 3, 5}
    assert drop_toxic(docs, labels.limit(0)).count() == 20
