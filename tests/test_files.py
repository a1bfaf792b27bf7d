"""Folder-tree reader and frequency-file writer round trips."""

from __future__ import annotations

import os

from textspace.sources.files import corpus_from_files, read_text_files, write_frequencies


def test_folder_tree_becomes_labelled_corpus(spark, scratch_dir):
    root = os.path.join(scratch_dir, "reviews")
    files = {
        "pos/a.txt": "good film\n",
        "neg/b b.txt": "bad film",
        "açúcar/c.txt": "doce",
        "top.txt": "no class here",
        "neg/deep/d.txt": "nested",
        "pos/empty.txt": "",
        "pos/skip.md": "not a text file",
    }
    for rel, text in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
    rows = {
        os.path.relpath(r["path"], root): r
        for r in corpus_from_files(read_text_files(spark, root), root).collect()
    }
    assert set(rows) == {k for k in files if k.endswith(".txt")}
    assert (rows["pos/empty.txt"]["text"], rows["pos/empty.txt"]["n_bytes"], rows["pos/empty.txt"]["label"]) == ("", 0, "pos")
    assert rows["pos/a.txt"]["label"] == "pos" and rows["pos/a.txt"]["text"] == "good film\n"
    assert rows["neg/b b.txt"]["label"] == "neg"
    assert rows["açúcar/c.txt"]["label"] == "açúcar"
    assert rows["neg/deep/d.txt"]["label"] == "neg"
    assert rows["top.txt"]["label"] is None
    assert len({r["doc_id"] for r in rows.values()}) == len(rows)
    assert {r["collection"] for r in rows.values()} == {"reviews"}


def test_frequency_file_round_trip(spark, scratch_dir):
    freqs = spark.createDataFrame(
        [("film", 3), ("semi;colon", 1), ('say "hi"', 2), ("'s", 5), ("ação", 4), ("\x01", 6), ("\x02ab", 7)], "term string, n long"
    )
    out = os.path.join(scratch_dir, "freq")
    write_frequencies(freqs, out)
    lines = []
    for name in sorted(os.listdir(out)):
        if name.endswith(".csv"):
            with open(os.path.join(out, name), encoding="utf-8") as fh:
                lines += fh.read().splitlines()
    assert "film;3" in lines and "'s;5" in lines and "ação;4" in lines
    assert '"semi;colon";1' in lines and "\x01;6" in lines and "\x02ab;7" in lines
    back = spark.read.option("sep", ";").option("escape", '"').csv(
        out, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).collect()
    assert sorted((r[0], int(r[1])) for r in back) == sorted(tuple(r) for r in freqs.collect())
