"""Token ids in files of wavelet matrices: compact, and searchable without decoding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textspace.llm.tokens import WordEncoder

SHARD_TOKENS = 1 << 18
DOCS_AT_ONCE = 256
RANK_BYTES = 64  # bytes of a plane between two stored counts of ones
SHARD_SCHEMA = (
    "part int, shard int, start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "zeros array<long>, planes array<binary>, ranks array<binary>"
)


@dataclass
class WaveletMatrix:
    """A sequence of ids as bit planes, highest bit first.

    Each plane holds one bit of every id, in an order where the ids with a zero in
    the plane above come first.  ``zeros`` counts the zeros of each plane, and ``ranks``
    the ones before every 64th byte, so that ranks need only a short count.
    """

    length: int
    zeros: list[int]
    planes: list[bytes]
    ranks: list[bytes]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        width = int(ids.max()).bit_length() if len(ids) else 0
        rest = ids.astype(np.uint16 if width <= 16 else np.uint32)
        zeros, planes, ranks = [], [], []
        for level in range(width - 1, -1, -1):
            ones = (rest & rest.dtype.type(1 << level)).astype(bool)
            packed = np.packbits(ones)
            counts = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), RANK_BYTES), dtype=np.uint32)
            planes.append(packed.tobytes())
            ranks.append((np.cumsum(counts, dtype="<u4") - counts).astype("<u4").tobytes())
            rest = np.concatenate((rest[~ones], rest[ones]))
            zeros.append(len(ids) - int(counts.sum()))
        return cls(len(ids), zeros, planes, ranks)

    def ids(self) -> np.ndarray:
        """The whole sequence: each plane's order is undone from the lowest up."""
        found = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, (plane, zeros) in enumerate(zip(self.planes[::-1], self.zeros[::-1])):
            ones = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.length).view(bool)
            before = np.empty_like(found)
            before[~ones] = found[:zeros]
            before[ones] = found[zeros:] | found.dtype.type(1 << level)
            found = before
        return found.astype("<u4")

    def _ones_before(self, level: int, at: int) -> int:
        block, plane = at // 8 // RANK_BYTES, self.planes[level]
        if at == self.length:
            return self.length - self.zeros[level]
        within = np.unpackbits(np.frombuffer(plane[block * RANK_BYTES : at // 8 + 1], np.uint8))
        return int(np.frombuffer(self.ranks[level], "<u4")[block]) + int(within[: at - 8 * RANK_BYTES * block].sum())

    def access(self, at: int) -> int:
        """The id at one position."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        found = 0
        for level, plane in enumerate(self.planes):
            bit, ones = plane[at // 8] >> 7 - at % 8 & 1, self._ones_before(level, at)
            found = 2 * found + bit
            at = self.zeros[level] + ones if bit else at - ones
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the ids equal to ``token`` among the first ``end`` stand below the last plane."""
        start = 0
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            before, upto = self._ones_before(level, start), self._ones_before(level, end)
            if token >> len(self.planes) - 1 - level & 1:
                start, end = self.zeros[level] + before, self.zeros[level] + upto
            else:
                start, end = start - before, end - upto
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs among the first ``end`` ids."""
        start, end = self._range(token, self.length if end is None else end)
        return end - start

    def positions(self, token: int) -> np.ndarray:
        """All positions of ``token``, traced back from the lowest plane to the highest."""
        at = np.arange(*self._range(token, self.length))
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(np.frombuffer(self.planes[level], np.uint8), count=self.length).view(bool)
            bit = token >> len(self.planes) - 1 - level & 1
            at = np.flatnonzero(ones)[at - self.zeros[level]] if bit else np.flatnonzero(~ones)[at]
        return at


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of all rows of ``docs (doc_id, text)`` to the new folder ``path``, in ascending order of doc_id.

    Every text is encoded whole and closed by ``end_id``.  A shard closes at the first
    document end after 262,144 ids and is one row of a Parquet file: the wavelet matrix, the
    documents in it and their lengths.  Null and empty texts consist of the end id.
    Repeated rows are written each, rows without a doc_id first; other columns are ignored.
    """

    def shards_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = WordEncoder.open(tokenizer), TaskContext.get().partitionId()
        end, shard, start = end_id.to_bytes(4, "little"), 0, 0
        doc_ids: list[int] = []
        texts: list[bytes] = []

        def close() -> pa.RecordBatch:
            nonlocal shard, start
            matrix = WaveletMatrix.of(np.frombuffer(b"".join(texts), "<u4"))
            row = {
                "part": part, "shard": shard, "start": start, "n_tokens": matrix.length, "doc_ids": list(doc_ids),
                "doc_tokens": [len(ids) // 4 for ids in texts], "zeros": matrix.zeros, "planes": matrix.planes,
                "ranks": matrix.ranks,
            }
            shard, start = shard + 1, start + matrix.length
            doc_ids.clear()
            texts.clear()
            return pa.RecordBatch.from_pylist([row], SHARD_ARROW)

        n_bytes = 0
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                some = batch.slice(at, DOCS_AT_ONCE)
                for doc_id, ids in zip(some.column("doc_id").to_pylist(), encoder.encode(some.column("text").to_pylist())):
                    doc_ids.append(doc_id)
                    texts.append(ids + end)
                    n_bytes += len(texts[-1])
                    if n_bytes >= 4 * SHARD_TOKENS:
                        yield close()
                        n_bytes = 0
        if texts:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards_of, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


SHARD_ARROW = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64())]
    + [(name, pa.list_(pa.int64())) for name in ("doc_ids", "doc_tokens", "zeros")]
    + [(name, pa.list_(pa.binary())) for name in ("planes", "ranks")]
)


def _matrix(row: dict) -> WaveletMatrix:
    return WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ranks"])


def _part_starts(shards: DataFrame) -> DataFrame:
    """The ids before each writing task's first one; one row per task."""
    sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Decode every document: ``doc_id, start`` (the ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                data, lengths = _matrix(row).ids().tobytes(), np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(lengths)
                parts = zip((4 * (ends - lengths)).tolist(), (4 * ends).tolist())
                columns = [
                    pa.array([row["part"]] * len(lengths), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["start"] + ends - lengths), pa.array(lengths),
                    pa.array([zlib.crc32(data[a:b]) for a, b in parts], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "within", "n_tokens", "ids_crc32"])

    shards = spark.read.parquet(path)
    found = shards.mapInArrow(decode, "part int, doc_id long, within long, n_tokens long, ids_crc32 long")
    starts = F.broadcast(_part_starts(shards))  # as many rows as the write had tasks
    return found.join(starts, "part").select(
        "doc_id", (F.col("part_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """``(doc_id, place)`` for every occurrence of an id, looked up in the matrices without decoding them."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                places, ends = _matrix(row).positions(token), np.cumsum(row["doc_tokens"])
                doc = np.searchsorted(ends, places, side="right")
                starts = np.concatenate(([0], ends))[doc]
                ids = pa.array(row["doc_ids"], pa.int64()).take(pa.array(doc))
                yield pa.RecordBatch.from_arrays([ids, pa.array(places - starts)], ["doc_id", "place"])

    return spark.read.parquet(path).mapInArrow(look_up, "doc_id long, place long")
