"""Counting the clean words of many texts in plain Python."""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle

from textspace.functions.text import ASCII_PUNCTUATION, CURLY_QUOTES, SPLIT_CONTRACTIONS, digit_characters

# Rows that are passed on to Spark together.
BATCH_ROWS = 200_000


def clean_words(text: str, deleted: frozenset[str]) -> list[str]:
    """The same tokens as ``clean_tokens`` of the text functions; ``deleted`` are punctuation and digits."""
    # Several times faster than ``translate``, as a text has few different characters.
    for character in deleted.intersection(text):
        text = text.replace(character, "")
    for quote in CURLY_QUOTES:
        text = text.replace(quote, f" {quote} ")
    words = text.split()
    if not any(w in words for w in SPLIT_CONTRACTIONS):
        return words
    return [part for w in words for part in ((w[:3], w[3:]) if w in SPLIT_CONTRACTIONS else (w,))]


def count_words(dropped: frozenset[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``(id, term, n, first_pos)`` of ``(id, text as binary)`` batches; positions count the words that are not dropped."""
    # Executors need no installed copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    deleted = frozenset(ASCII_PUNCTUATION + digit_characters())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, terms, counts, places = [], [], [], []

            def flush() -> pa.RecordBatch:
                ids = batch.column(0).take(pa.array(rows, pa.int64()))
                columns = [ids, pa.array(terms, pa.string()), pa.array(counts, pa.int64()), pa.array(places, pa.int32())]
                return pa.RecordBatch.from_arrays(columns, [batch.schema.names[0], "term", "n", "first_pos"])

            for row, text in enumerate(batch.column(1)):
                words = [w for w in clean_words((text.as_py() or b"").decode("utf-8", "replace"), deleted) if w not in dropped]
                found = Counter(words)
                # Read backwards, a word's first place is the last one kept.
                first = dict(zip(reversed(words), range(len(words) - 1, -1, -1)))
                rows.extend([row] * len(found))
                terms.extend(found)
                counts.extend(found.values())
                places.extend(map(first.__getitem__, found))
                if len(rows) >= BATCH_ROWS:
                    yield flush()
                    rows, terms, counts, places = [], [], [], []
            yield flush()

    return run
