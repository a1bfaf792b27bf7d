"""Stretches of words that repeat with a fixed period, and texts without the repetitions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textspace.llm.recompression import RunLengthGrammar

MIN_REPEATS = 4
MIN_WORDS = 6
WORDS_AT_ONCE = 500_000
PAIRS_AT_ONCE = 1_000_000
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


@lru_cache(maxsize=16)
def harmonic_grid(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(position, period, words needed)`` of the candidates in texts of up to ``n`` words, by words needed.

    A run of at least four periods p repeats each of its first three periods one period later,
    so one multiple of 2 p has a whole repeated period after it.  All multiples together are n log n.
    """
    periods = np.arange(1, n // MIN_REPEATS + 1)
    counts = n // (2 * periods)
    period = np.repeat(periods, counts)
    place = np.arange(len(period)) - np.repeat(np.cumsum(counts) - counts, counts)
    position = 2 * period * place
    needed = np.maximum(position + 2 * period, MIN_REPEATS * period)
    order = np.argsort(needed, kind="stable")
    return position[order], period[order], needed[order]


def repeating_candidates(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grid positions and periods where the first, middle and last word of a period come again after it."""
    n = len(words)
    size = 1 << n.bit_length()
    # The grids of ordinary texts are kept; those of very long ones are made for one text only.
    position, period, needed = harmonic_grid(size) if size <= 1 << 16 else harmonic_grid.__wrapped__(n)
    end = np.searchsorted(needed, n, "right")
    position, period = position[:end], period[:end]
    for part in (lambda p: 0, lambda p: p - 1, lambda p: p // 2):
        at = position + part(period)
        again = words[at] == words[at + period]
        position, period = position[again], period[again]
    return position, period


class RunFinder:
    """Finds the runs of many texts with one grammar over all of them and one over their reverse."""

    def __init__(self):
        self.texts: list[np.ndarray] = []
        self.candidates: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, words: np.ndarray, position: np.ndarray, period: np.ndarray) -> None:
        self.texts.append(words)
        self.candidates.append((position, period))

    def runs(self) -> list[np.ndarray]:
        """Per added text the rows (start, length, smallest period) of its runs, by start and period."""
        ends = np.cumsum([len(words) for words in self.texts])
        starts = ends - [len(words) for words in self.texts]
        sequence = np.concatenate(self.texts)
        forward, backward = RunLengthGrammar(sequence), RunLengthGrammar(sequence[::-1])
        text = np.repeat(np.arange(len(self.texts)), [len(p) for p, _ in self.candidates])
        left = np.concatenate([p for p, _ in self.candidates]) + starts[text]
        period = np.concatenate([q for _, q in self.candidates])
        found = []
        for at in range(0, len(left), PAIRS_AT_ONCE):
            part = slice(at, at + PAIRS_AT_ONCE)
            i, q, t = left[part], period[part], text[part]
            after = np.minimum(forward.extensions(i, i + q), ends[t] - i - q)
            before = np.minimum(backward.extensions(len(sequence) - i - q, len(sequence) - i), i - starts[t])
            length = before + after + q
            long = length >= np.maximum(MIN_WORDS, MIN_REPEATS * q)
            rows = np.stack((t, i - before - starts[t], length, q), axis=1)[long]
            found.append(np.unique(rows, axis=0))
        rows = np.unique(np.concatenate(found), axis=0)
        # A stretch with period q also has the periods 2 q, 3 q, ...; the smallest comes first.
        smallest = np.append(True, (rows[1:, :3] != rows[:-1, :3]).any(axis=1))[: len(rows)]
        rows = rows[smallest]
        rows = rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]
        return np.split(rows[:, 1:], np.searchsorted(rows[:, 0], np.arange(1, len(self.texts))))


def find_runs(words: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of the runs in one sequence of word numbers."""
    position, period = repeating_candidates(words)
    if not len(position):
        return np.empty((0, 3), np.int64)
    finder = RunFinder()
    finder.add(words, position, period)
    return finder.runs()[0]


def first_periods(n: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``n`` words stay: all but those that some run has after its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:n] == 0


def _scan_texts(texts: list[bytes | None]) -> tuple[list[np.ndarray], list[bytes]]:
    """Runs and shortened text of every text; texts with candidates are searched together."""
    none = np.empty((0, 3), np.int64)
    runs, kept = [none] * len(texts), [b""] * len(texts)
    waiting: list[tuple[int, list[bytes]]] = []
    finder, n_waiting = RunFinder(), 0
    for at, text in enumerate(texts):
        words = (text or b"").split()
        numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        sequence = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        position, period = repeating_candidates(sequence)
        if len(position):
            finder.add(sequence, position, period)
            waiting.append((at, words))
            n_waiting += len(words)
        else:
            kept[at] = b" ".join(words)
        if waiting and (n_waiting >= WORDS_AT_ONCE or at == len(texts) - 1):
            for (place, old), found in zip(waiting, finder.runs()):
                runs[place] = found
                kept[place] = b" ".join(compress(old, first_periods(len(old), found)))
            waiting, finder, n_waiting = [], RunFinder(), 0
    return runs, kept


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``docs (doc_id, text)``.

    Words are what ASCII white space separates, numbered from 0.  A run is a stretch of at least
    six words and four periods whose words equal those one period earlier, as long as it can be;
    ``runs`` holds ``(start, length, period)`` with the smallest period, by start and period.
    ``collapsed`` is the text without the words that a run repeats, joined by single spaces.

    Null, empty and blank texts have no runs and an empty ``collapsed``.  Every input row
    gives one output row, repeated rows and null ids included; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = _scan_texts(batch.column("text").cast(pa.binary()).to_pylist())
            rows = np.concatenate([*runs, np.empty((0, 3), np.int64)])
            values = pa.StructArray.from_arrays([pa.array(column) for column in rows.T.copy()], fields=list(RUN))
            ends = np.cumsum([0, *map(len, runs)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists, pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"],
            )

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, schema)


def run_digests(scanned: DataFrame) -> DataFrame:
    """One row per document of ``periodic_runs``: its run of most repeats, and digests of all runs and of the text.

    The run with the greatest length to period counts, of equal ones that with the smallest
    start and period; documents without runs have nulls there.
    """
    repeats = lambda r: r["length"] / r["period"]
    best = F.array_max(
        F.transform("runs", lambda r: F.struct(repeats(r), -r["start"], -r["period"], r.alias("run")))
    )["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return scanned.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
