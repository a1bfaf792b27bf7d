"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textspace.llm.components import connected_components
from textspace.session import cut_lineage

SEGMENTS = 32  # of two bits each
HASH_SEED = 42
SHINGLES_AT_ONCE = 200_000
LOW_BITS = 0x5555555555555555
AGREEING_GROUPS = 4  # of segments that make up a grid cell
CODES_AT_ONCE = 20_000  # fingerprints whose grid cells one task lists


def fingerprint_text(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of one text.

    ASCII letters are lower-cased and words split at ASCII white space.  A bit is
    set when more than half of the XXH64 hashes of all shingles, repeats included,
    have it.  A text with fewer words than a shingle is one shingle; a text
    without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words + 1, 1)
    starts, ends = starts[:last], ends[-last:]
    ones = np.zeros(64, np.int64)
    for at in range(0, last, SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        shingles = map(joined.__getitem__, map(slice, starts[part].tolist(), ends[part].tolist()))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > last).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, fp)`` for every row of ``docs (doc_id, text)``; ``fp`` is the fingerprint as a signed long."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (fingerprint_text(text.as_py(), shingle_words) for text in batch.column("text"))
            fps = np.fromiter(found, np.uint64, batch.num_rows).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps)], ["doc_id", "fp"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(of_batches, "doc_id long, fp long")


def segment_counts(fp: Column) -> Column:
    """The number of set bits in each two-bit segment, written in unary within the segment.

    The Manhattan distance of two rows of counts is then the number of differing
    bits of their codes.  It never exceeds the Hamming distance of the fingerprints.
    """
    upper = F.shiftrightunsigned(fp, 1)
    some = fp.bitwiseOR(upper).bitwiseAND(F.lit(LOW_BITS))
    both = fp.bitwiseAND(upper).bitwiseAND(F.lit(LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _grid_cells(counts: Column, max_bits: int) -> Column:
    """Keys of the grid cells of a code: one for every choice of 4 of ``max_bits + 4`` groups of segments.

    Codes at a Manhattan distance of at most ``max_bits`` differ in at most that
    many groups, so they agree in at least four and meet in at least one cell.
    """
    n_groups = max_bits + AGREEING_GROUPS
    groups = [sum(3 << 2 * int(s) for s in part) for part in np.array_split(np.arange(SEGMENTS), n_groups)]
    masks = (reduce(int.__or__, chosen) for chosen in combinations(groups, AGREEING_GROUPS))
    signed = (mask - (1 << 64) if mask >> 63 else mask for mask in masks)
    return F.array(*[F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(mask))) for i, mask in enumerate(signed)])


def _in_cells(codes: DataFrame, max_bits: int) -> DataFrame:
    """Every row of ``codes (fp, ...)`` once for each grid cell of its fingerprint, with the key ``cell``.

    Fingerprints fill few and small files, but have many cells each.  They are dealt out first, as a
    task that lists the cells of a whole file holds too many of them while it groups them.
    """
    parts = codes.count() // CODES_AT_ONCE + 1
    return codes.repartition(parts, "fp").select("*", F.explode(_grid_cells(segment_counts(F.col("fp")), max_bits)).alias("cell"))


def _near(a: str, b: str, max_bits: int) -> Column:
    """Manhattan distance of the counts first, then the exact number of differing bits."""
    bound = F.bit_count(segment_counts(F.col(a)).bitwiseXOR(segment_counts(F.col(b))))
    return (bound <= max_bits) & (F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits)


def fingerprint_classes(nodes: DataFrame, max_bits: int = 4) -> DataFrame:
    """``(fp, root)``: the class of each distinct fingerprint under links of at most ``max_bits`` bits.

    The first pass links every fingerprint only to the smallest one of its grid
    cell, which joins a dense group in linear work.  The second compares the pairs
    of those cells that still hold several classes, so no link between classes is
    lost and pairs within a class are never listed.  No side of a join goes through the driver.
    """
    if not 0 <= max_bits <= SEGMENTS - AGREEING_GROUPS:
        raise ValueError(f"max_bits must lie between 0 and {SEGMENTS - AGREEING_GROUPS}")
    in_cells = _in_cells(nodes.select("fp"), max_bits)
    first = in_cells.groupBy("cell").agg(F.min("fp").alias("least"), F.max("fp").alias("most")).where("least < most")
    stars = in_cells.join(first.select("cell", "least").hint("merge"), "cell").where(_near("fp", "least", max_bits))
    grouped = connected_components(stars.select(F.col("fp").alias("a"), F.col("least").alias("b")), "simhash_stars")
    rooted = nodes.join(grouped.withColumnRenamed("node", "fp").hint("merge"), "fp", "left")
    classes = cut_lineage(rooted.select("fp", F.coalesce("root", "fp").alias("root")), "simhash_classes")

    cells = _in_cells(classes, max_bits)
    mixed = cells.groupBy("cell").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    open_cells = cut_lineage(cells.join(mixed.select("cell").hint("merge"), "cell"), "simhash_cells")
    left = open_cells.select("cell", F.col("fp").alias("fp_a"), F.col("root").alias("a"))
    right = open_cells.select("cell", F.col("fp").alias("fp_b"), F.col("root").alias("b"))
    near = (left["cell"] == right["cell"]) & (F.col("a") < F.col("b")) & _near("fp_a", "fp_b", max_bits)
    merged = connected_components(left.join(right.hint("merge"), near).select("a", "b"), "simhash_links")
    tops = merged.select(F.col("node").alias("root"), F.col("root").alias("top"))
    return classes.join(tops.hint("merge"), "root", "left").select("fp", F.coalesce("top", "root").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The near-duplicate class of every document of ``docs (doc_id, text)``.

    Two documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; classes are the connected components.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest doc_id of the class.  Null and empty texts have fingerprint zero and
    are linked like any other.  Repeated rows give repeated results; a row without
    a doc_id keeps it null and never names a class.  Other columns are ignored.
    """
    fps = cut_lineage(fingerprints(docs, shingle_words), "simhash_fingerprints")
    nodes = cut_lineage(fps.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash_nodes")
    classes = cut_lineage(fingerprint_classes(nodes.select("fp"), max_bits), "simhash_roots")
    firsts = nodes.join(classes.hint("merge"), "fp").groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = classes.join(firsts.hint("merge"), "root").select("fp", "component_id")
    return fps.join(named.hint("merge"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate class: the one with the smallest doc_id.

    Of repeated rows with that doc_id one stays.  Rows without a doc_id stay.
    """
    found = cut_lineage(near_duplicates(docs, shingle_words, max_bits), "simhash_found").where("doc_id is not null")
    rows = found.groupBy("doc_id").agg(F.first("component_id").alias("component_id"), F.count("*").alias("n"))
    copies = rows.where("doc_id <> component_id").select("doc_id")
    repeated = rows.where("doc_id = component_id and n > 1").select("doc_id")
    single = docs.join(copies.union(repeated), "doc_id", "left_anti")
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.select(docs.columns).union(once.select(docs.columns))
