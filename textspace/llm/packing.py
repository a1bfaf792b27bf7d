"""Packing of tokenised documents into sequences of fixed length with little padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textspace.llm.tokens import WordEncoder
from textspace.session import broadcast_if_small, cut_lineage

STEP_TOKENS = 16  # piece lengths are rounded up to this for the choice of patterns
SHORT_TOKENS = 64  # pieces up to this length are bundled, so that rounding costs little
BUNDLE_TOKENS = 1_024  # length of a bundle, at most
LP_GAP = 2e-3  # the column generation stops this near to the bound


@dataclass
class Patterns:
    """Ways to fill a sequence: ``uses[j]`` sequences each hold ``counts[j, s]`` pieces of size ``sizes[s]``."""

    sizes: np.ndarray
    counts: np.ndarray
    uses: np.ndarray


def best_pattern(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The pieces of highest total value that fit into ``capacity``: an unbounded knapsack by dynamic programming."""
    by_size = np.full(capacity + 1, -1.0)
    by_size[sizes] = values
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        totals = best[room - 1 :: -1] + by_size[1 : room + 1] if room > 1 else by_size[1:2]
        chosen = totals.argmax()
        if totals[chosen] > best[room - 1]:
            best[room], last[room] = totals[chosen], chosen + 1
        else:  # one unit stays empty
            best[room] = best[room - 1]
    chosen, room = [], capacity
    while room > 0:
        if last[room]:
            chosen.append(last[room])
        room -= max(int(last[room]), 1)
    return np.bincount(np.searchsorted(sizes, chosen), minlength=len(sizes)), float(best[capacity])


def generate_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> Patterns:
    """Column generation for the cutting-stock problem over a histogram of piece sizes.

    The linear program asks for the fewest sequences that hold ``demand[s]`` pieces
    of each size.  Its prices go to the knapsack, which returns the pattern worth
    most; the pattern enters the basis until none is worth more than a sequence.
    Pattern uses are rounded down, and the few pieces left over are packed
    largest first.
    """
    basis = np.diag(capacity // sizes).astype(float)
    inverse, amounts = np.diag(1.0 / (capacity // sizes)), demand / (capacity // sizes)
    for step in range(20 * len(sizes)):
        prices = np.maximum(inverse.sum(0), 0)
        pattern, value = best_pattern(sizes, prices, capacity)
        if value <= 1 + LP_GAP:
            break
        direction = inverse @ pattern
        ratios = np.full(len(sizes), np.inf)
        rising = direction > 1e-9
        ratios[rising] = amounts[rising] / direction[rising]
        leaving = int(ratios.argmin())
        amounts = np.maximum(amounts - ratios[leaving] * direction, 0)
        amounts[leaving] = ratios[leaving]
        basis[:, leaving] = pattern
        if step % 200 == 199:  # against rounding errors
            inverse = np.linalg.inv(basis)
        else:
            row = inverse[leaving] / direction[leaving]
            inverse = inverse - np.outer(direction, row)
            inverse[leaving] = row
    patterns, uses = [], []
    left = demand.copy()
    for pattern, amount in sorted(zip(basis.T.astype(int).tolist(), amounts), key=lambda p: -p[1]):
        pattern = np.array(pattern)
        used = pattern > 0
        times = min(int(amount + 1e-6), int((left[used] // pattern[used]).min()))
        if times:
            patterns.append(pattern)
            uses.append(times)
            left = left - times * pattern
    while left.any():
        pattern, room = np.zeros(len(sizes), int), capacity
        for s in np.flatnonzero(left)[::-1]:
            pattern[s] = min(left[s], room // sizes[s])
            room -= pattern[s] * sizes[s]
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        patterns.append(pattern)
        uses.append(times)
        left = left - times * pattern
    return Patterns(sizes, np.array(patterns, int).reshape(len(patterns), len(sizes)), np.array(uses, int))


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, sequence_tokens: int) -> DataFrame:
    """The pieces of every document: whole sequences first, then the rest.

    ``part, size, place`` number the pieces of each size within the task that cut them.  Short
    pieces are gathered into bundles that are placed like one piece; ``slot`` numbers those of a bundle.
    """
    bundle_tokens = min(BUNDLE_TOKENS, sequence_tokens)

    def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = WordEncoder.open(tokenizer), TaskContext.get().partitionId()
        places = np.zeros(sequence_tokens // STEP_TOKENS + 2, int)
        end = end_id.to_bytes(4, "little")
        bundle: list[tuple] = []
        bundled = 0

        def placed(item: list[tuple], length: int) -> Iterator[tuple]:
            size = -(-length // STEP_TOKENS)
            yield from ((*piece, part, size, int(places[size]), slot) for slot, piece in enumerate(item))
            places[size] += 1

        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                ids += end
                for start in range(0, len(ids), 4 * sequence_tokens):
                    piece = ids[start : start + 4 * sequence_tokens]
                    length = len(piece) // 4
                    row = (doc_id, start // 4, length, zlib.crc32(piece), len(ids) // 4)
                    if length > SHORT_TOKENS:
                        rows += placed([row], length)
                        continue
                    if bundled + length > bundle_tokens:
                        rows += placed(bundle, bundled)
                        bundle, bundled = [], 0
                    bundle.append(row)
                    bundled += length
            yield _piece_batch(rows)
        if bundle:
            yield _piece_batch(list(placed(bundle, bundled)))

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(pieces_of, ", ".join(f"{c} long" for c in PIECE_COLUMNS))


PIECE_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "size", "place", "slot"]


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(PIECE_COLUMNS)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], PIECE_COLUMNS)


def place_pieces(pieces: DataFrame, patterns: Patterns) -> DataFrame:
    """Give the pieces of each size, in the order of ``rank``, to the sequences whose patterns ask for that size."""
    first_sequence = np.concatenate(([0], np.cumsum(patterns.uses)[:-1])) if len(patterns.uses) else np.zeros(0, int)
    asked = {}
    for s, size in enumerate(patterns.sizes.tolist()):
        using = np.flatnonzero(patterns.counts[:, s])
        each = patterns.counts[using, s]
        asked[size] = (np.cumsum(each * patterns.uses[using]), each, first_sequence[using])

    def sequences_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ranks = batch.column("size").to_numpy(), batch.column("rank").to_numpy()
            sequences = np.zeros(len(sizes), np.int64)
            for size in np.unique(sizes).tolist():
                mine = sizes == size
                upto, each, first = asked[size]
                pattern = np.searchsorted(upto, ranks[mine], side="right")
                within = ranks[mine] - np.concatenate(([0], upto))[pattern]
                sequences[mine] = first[pattern] + within // each[pattern]
            yield batch.append_column("sequence_id", pa.array(sequences))

    schema = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes) + ", sequence_id bigint"
    return pieces.mapInArrow(sequences_of, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, sequence_tokens: int = 4096) -> DataFrame:
    """Pack every row of ``docs (doc_id, text)``, tokenised and closed by ``end_id``, into sequences.

    Documents longer than a sequence are cut into whole sequences and a rest.
    Returns one row per piece: ``doc_id``; ``start``, the document's ids before the
    piece; ``length``; ``ids_crc32`` of its ids as little-endian 32-bit integers;
    ``doc_tokens``; ``sequence_id``; and ``offset``, its place there, without gaps from 0.

    Only the histogram of piece sizes, at most ``sequence_tokens / 16`` numbers, comes to
    Spark's driver.  Null and empty texts consist of the end id.  Repeated rows are
    packed each; a row without a doc_id is packed with a null one; other columns are ignored.
    """
    if sequence_tokens % STEP_TOKENS:
        raise ValueError(f"sequence_tokens must be a multiple of {STEP_TOKENS}")
    pieces = cut_lineage(cut_pieces(docs, tokenizer, end_id, sequence_tokens), "pieces")
    cut = cut_lineage(pieces.where("slot = 0").groupBy("size", "part").agg(F.count("*").alias("n")), "piece_counts")
    histogram = sorted(tuple(row) for row in cut.groupBy("size").agg(F.sum("n")).collect())
    sizes, demand = (np.array([row[i] for row in histogram], int) for i in (0, 1))
    patterns = generate_patterns(sizes, demand, sequence_tokens // STEP_TOKENS)

    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = cut.select("size", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(broadcast_if_small(before), ["size", "part"]).withColumn("rank", F.col("before") + F.col("place"))
    placed = place_pieces(ranked.drop("before", "part", "place"), patterns)
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank", "slot")
    ahead = F.sum("length").over(in_sequence.rowsBetween(Window.unboundedPreceding, -1))
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", F.coalesce(ahead, F.lit(0)).alias("offset")
    )
