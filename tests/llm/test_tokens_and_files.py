"""Tokens, packing, archives, URL verdicts and nearest vectors against plain statements of the same rules."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from textspace.llm.neighbours import nearest_vectors
from textspace.llm.packing import best_pattern, generate_patterns, pack_documents
from textspace.llm.token_files import WaveletMatrix, find_token, read_documents, write_token_files
from textspace.llm.token_trees import SegmentTree, apply_edits, build_token_trees, cut_leaves, edit_token_trees
from textspace.llm import tokens
from textspace.llm.tokens import WordEncoder, default_tokenizer
from textspace.llm.url_filter import judge_urls
from textspace.llm.warc import capture_history, merge_runs, write_archives

ODD_TEXTS = [
    "It's a  test.\tDon't, stop|here || <|endoftext|>x ÉCOLE é ̈a İx ΑΣ word. x.. 中文。 42nd", "", " \n ", None,
    "x" * 5000, "one two " * 3000, "ENERJİ. ENERJİ İ.. İx! don't'. l'eau&&& 3.14% ǅ, ΑΣ. the THE The",
]


@pytest.fixture(scope="module")
def plain():
    """Ids of a whole text, as the tokenizer gives them."""
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choices("ab cde. fé,1", k=rng.randrange(9000))) for _ in range(60)]
    rows = [(i * 3 % 67, t, "x", 1) for i, t in enumerate(texts)] + [(3, texts[1], "x", 1), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string, part int")


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_words_encode_like_whole_texts(plain):
    encoder = WordEncoder(default_tokenizer())
    for _ in range(2):
        assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(ODD_TEXTS)] == [plain(t) for t in ODD_TEXTS]


def test_western_words_go_straight_to_the_model(plain, monkeypatch):
    encoder = WordEncoder(default_tokenizer())
    text = "École naïve WORDS straße ÿ µ ªº Þing ijsland"
    monkeypatch.setattr(encoder, "_ids", None)  # the whole tokenizer is not called
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == plain(text)


def test_words_are_encoded_alike_after_they_were_forgotten(plain, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_KNOWN_WORDS", 40)
    rng, encoder = random.Random(9), WordEncoder(default_tokenizer())
    for _ in range(400):
        text = "".join(rng.choices(["a", "B", "cd", "É", "İ", "'s", "'", ".", "%", "&&", "7", " ", " ", "\t", "Σ"], k=rng.randrange(60)))
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == plain(text)
    assert len(encoder.known) + len(encoder.older) <= 100


def test_edits_equal_a_new_count(plain):
    rng, encoder = random.Random(8), WordEncoder.open(default_tokenizer())
    for _ in range(300):
        text = "".join(rng.choices("ab c\n. dé12", k=rng.randrange(1500)))
        leaves = cut_leaves(text)
        assert "".join(leaves) == text
        chars, tokens = SegmentTree.of(list(map(len, leaves))), SegmentTree.of([len(plain(leaf)) for leaf in leaves])
        edits = [
            {"start": rng.randrange(-2, len(text) + 3), "length": rng.randrange(300), "replacement": rng.choice(["", " ", "x", "a b"])}
            for _ in range(rng.randrange(5))
        ]
        new, encoded = apply_edits(text, edits, chars, tokens, encoder)
        assert (chars.sums[1], tokens.sums[1]) == (len(new), len(plain(new)))
        assert encoded <= sum(600 + e["length"] for e in edits)


def test_token_trees_of_odd_rows(spark, docs, plain):
    edits = "array(struct(0 as start, 1 as length, 'new ' as replacement), struct(null as start, 1 as length, 'x' as replacement))"
    for table in (docs, docs.selectExpr("*", f"if(doc_id = 9, null, {edits}) as edits")):
        rows = edit_token_trees(build_token_trees(table, default_tokenizer()), default_tokenizer()).collect()
        assert len(rows) == docs.count()
        assert all(row["tokens"][1] == len(plain(row["text"])) for row in rows)
    assert any(row["text"].startswith("new ") for row in rows)
    assert edit_token_trees(build_token_trees(docs.limit(0), default_tokenizer()), default_tokenizer()).count() == 0


@pytest.mark.parametrize("n", [0, 1, 700, 70_000])
def test_wavelet_matrix(n):
    rng = np.random.default_rng(n)
    ids = (rng.zipf(1.3, n) % 49_000).astype("<u4")
    matrix = WaveletMatrix.of(ids)
    assert (matrix.ids() == ids).all()
    assert all(matrix.access(at) == ids[at] for at in rng.integers(0, n, 50 if n else 0).tolist())
    for token in (0, 1, 2, 48_999, 70_000):
        assert matrix.count(token) == (ids == token).sum() and matrix.count(token, n // 2) == (ids[: n // 2] == token).sum()
        assert matrix.positions(token).tolist() == np.flatnonzero(ids == token).tolist()


def test_token_files_round_trip(spark, docs, plain, scratch_dir):
    write_token_files(docs, f"{scratch_dir}/tokens", default_tokenizer(), end_id=1)
    found = sorted(map(tuple, read_documents(spark, f"{scratch_dir}/tokens").collect()), key=lambda row: row[1])
    assert [row[0] for row in found] == sorted((r["doc_id"] for r in docs.collect()), key=lambda i: (i is not None, i))
    assert [row[1] for row in found] == np.cumsum([0] + [row[2] for row in found[:-1]]).tolist()
    want = sorted((str(r["doc_id"]), len(plain(r["text"])) + 1, crc([*plain(r["text"]), 1])) for r in docs.collect())
    assert sorted((str(doc_id), n, ids) for doc_id, _, n, ids in found) == want
    token = plain("one")[0]
    places = find_token(spark, f"{scratch_dir}/tokens", token).collect()
    assert len(places) == sum(plain(r["text"]).count(token) for r in docs.collect())
    write_token_files(docs.limit(0), f"{scratch_dir}/none", default_tokenizer(), end_id=1)
    assert read_documents(spark, f"{scratch_dir}/none").count() == 0


def test_patterns_hold_every_piece_in_few_sequences():
    rng = np.random.default_rng(4)
    for capacity in (16, 64):
        sizes, demand = np.unique(rng.integers(1, capacity + 1, 3000), return_counts=True)
        found = generate_patterns(sizes, demand, capacity)
        assert (found.counts.T @ found.uses == demand).all() and (found.counts @ sizes <= capacity).all()
        assert found.uses.sum() <= 1.02 * (sizes @ demand) / capacity + 2
    pattern, value = best_pattern(np.array([3, 5]), np.array([3.0, 5.5]), 11)
    assert pattern.tolist() == [2, 1] and value == 11.5


def test_packing(spark, docs, plain):
    rows = pack_documents(docs.where("doc_id is not null and doc_id <> 3"), default_tokenizer(), end_id=2, sequence_tokens=256).toPandas()
    texts = {r["doc_id"]: [*plain(r["text"]), 2] for r in docs.collect()}
    for row in rows.itertuples():
        ids = texts[row.doc_id]
        assert row.ids_crc32 == crc(ids[row.start : row.start + row.length]) and row.doc_tokens == len(ids)
    for by, at in (("doc_id", "start"), ("sequence_id", "offset")):
        ordered = rows.sort_values([by, at])
        assert (ordered.groupby(by).length.cumsum() - ordered.length == ordered[at]).all()
    filled = rows.groupby("sequence_id").length.sum()
    assert filled.max() <= 256 and filled.sum() == sum(len(ids) for i, ids in texts.items() if i not in (None, 3))
    assert len(filled) <= 1.05 * filled.sum() / 256 + 2
    assert pack_documents(docs, default_tokenizer()).count() >= docs.count()
    assert pack_documents(docs.limit(0), default_tokenizer()).count() == 0


def test_very_short_texts_fill_their_sequences(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "repeat('a ', int(id % 4)) as text").repartition(2)
    rows = pack_documents(docs, default_tokenizer()).groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(row["n"] == row["end"] <= 4096 for row in rows)
    assert len(rows) == -(-sum(row["n"] for row in rows) // 4096)


def test_merge_of_runs():
    rng = random.Random(1)
    for k in range(80):
        runs = [sorted(rng.choices(range(20), k=rng.randrange(6))) for _ in range(k % 9)]
        assert list(merge_runs(runs)) == sorted(sum(runs, []))


def test_archives_round_trip(spark, scratch_dir):
    big = "é WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40
    pages = [
        (1, "http://B.example.org/x y#z", big, "x"), (5, "http://a.example.org/", big, "x"), (4, None, big, "x"), (2, "no url", None, "x"),
        (3, "http://a.example.org/\r\nEvil: 1", "", "x"), (6, "http://a.example.org/", "short", "x"), (7, "http://a.example.org/", "short", "x"),
        (None, "http://a.example.org/", big, "x"), (5, "http://a.example.org/", big, "x"),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, digest string")
    write_archives(table, f"{scratch_dir}/warc")
    rows = capture_history(spark, f"{scratch_dir}/warc").collect()
    assert [r["url_key"] for r in rows] == sorted(r["url_key"] for r in rows)
    want = []
    for page, _, html, _ in pages:
        data, revisit = (html or "").encode(), html == big and page in (1, 4)
        want.append((str(page), len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 5 if revisit else None))
    got = [(str(r["page_id"]), r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    write_archives(table.limit(0), f"{scratch_dir}/none")
    assert capture_history(spark, f"{scratch_dir}/none").count() == 0


def test_url_verdicts(spark):
    rules = {"org/": "allow", "example.org/es/": "block"}
    urls = {
        1: ("HTTP://Www.Example.ORG/es/1?q#f", "www.example.org", "/es/1", "example.org/es/", "block"),
        2: ("x://example.org/en", "example.org", "/en", "org/", "allow"),
        3: ("x://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        4: (None, "", "", None, "allow"), 5: ("nothing", "", "", None, "allow"), 6: ("x://a.com?b/c", "a.com", "", None, "allow"),
    }
    rows = [(i, u[0], "x") for i, u in urls.items()] + [(100 + i, f"http://bad.net/{i}", "x") for i in range(50)]
    rows += [(200 + i, f"http://good.net/{i}", "x") for i in range(50)] + [(1, urls[1][0], "x"), (None, urls[2][0], "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    outcomes = spark.createDataFrame([(100 + i, 1) for i in range(30)] + [(200 + i, 0) for i in range(30)] + [(1, None), (None, 1)], "page_id long, bad int")
    found = judge_urls(pages, outcomes, rules).collect()
    assert len(found) == len(rows)
    for r in found:
        if r["page_id"] in urls:
            assert (r["host"], r["path"], r["rule"], r["verdict"]) == urls[r["page_id"]][1:]
        elif r["page_id"]:
            assert r["verdict"] == ("block" if r["host"] == "bad.net" else "allow")
    assert {r["verdict"] for r in judge_urls(pages, outcomes.limit(0), {}).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), outcomes, rules).count() == 0


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(1500, 16)).astype("f4")
    x[100:600] = x[100]  # a third are copies
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    rows += [(9000, None, 0), (9001, [0.0] * 16, 0), (9002, [float("nan")] * 16, 0), (9003, [None] * 16, 0), (9004, [1.0], 0), (None, x[0].tolist(), 0), rows[0]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, node int")
    asked = spark.createDataFrame([(i,) for i in [*range(0, 1500, 50), 9000, 9001, 9999]], "vec_id long")
    found = nearest_vectors(table, asked).toPandas()
    assert len(found) == 300
    for query, rows in found.groupby("query_id"):
        distances = np.sqrt(((x.astype(float) - x[query].astype(float)) ** 2).sum(1))
        distances[query] = np.inf
        true = np.lexsort((np.arange(1500), distances))[:10]
        rows = rows.sort_values("rank")
        assert np.allclose(rows.score, distances[rows.vec_id]) and rows["rank"].tolist() == list(range(1, 11))
        assert rows.vec_id.tolist() == true.tolist()
    assert nearest_vectors(table.limit(0), asked).count() == nearest_vectors(table.where("vec_id = 50"), asked).count() == 0


def test_one_huge_vector_does_not_hide_neighbours(spark):
    x = np.random.default_rng(7).normal(size=(1500, 16))
    x[3] = 1e8
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id % 50 = 3").select("vec_id")).toPandas()
    for query, rows in found.groupby("query_id"):
        distances = np.sqrt(((x - x[query]) ** 2).sum(1))
        distances[query] = np.inf
        want = np.sort(distances)[:10]
        assert np.allclose(rows.sort_values("rank").score, want, rtol=1e-12)
    assert len(found) == 300
