"""Token counts that follow edits: only the touched parts of a text are encoded again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textspace.llm.tokens import WordEncoder

LEAF_CHARS = 256
DOCS_AT_ONCE = 256
EDITS = "array<struct<start: int, length: int, replacement: string>>"
TREE_SCHEMA = f"doc_id long, text string, edits {EDITS}, chars array<int>, tokens array<int>"


def cut_leaves(text: str) -> list[str]:
    """Cut a text after blanks or line ends, at least every 256 characters where there is one.

    A leaf ends with white space or with the text, so no token crosses its end.
    """
    leaves, start = [], 0
    while len(text) - start > LEAF_CHARS:
        upto = start + LEAF_CHARS
        end = max(text.rfind(" ", start, upto), text.rfind("\n", start, upto))
        if end < 0:
            after = [at for at in (text.find(" ", upto), text.find("\n", upto)) if at >= 0]
            if not after:
                break
            end = min(after)
        leaves.append(text[start : end + 1])
        start = end + 1
    return [*leaves, text[start:]]


class SegmentTree:
    """Sums over the leaves of a text: ``sums[1]`` is the total, and node ``i`` has the children ``2i`` and ``2i + 1``."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        self.leaves = len(sums) // 2

    @classmethod
    def of(cls, values: list[int]) -> SegmentTree:
        leaves = 1 << (len(values) - 1).bit_length()
        sums = np.zeros(2 * leaves, np.int32)
        sums[leaves : leaves + len(values)] = values
        level = leaves
        while level > 1:
            sums[level // 2 : level] = sums[level : 2 * level].reshape(-1, 2).sum(1)
            level //= 2
        return cls(sums)

    def set(self, leaf: int, value: int) -> None:
        """Change one leaf and the sums above it."""
        node = leaf + self.leaves
        change = value - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds position ``at`` (from 0 up to the total), and where the leaf starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if at - start >= self.sums[node] and self.sums[node + 1]:
                start += int(self.sums[node])
                node += 1
        return node - self.leaves, start


def apply_edits(
    text: str, edits: list[dict], chars: SegmentTree, tokens: SegmentTree, encoder: WordEncoder
) -> tuple[str, int]:
    """The edited text and the number of characters encoded again; both trees are brought up to date.

    Positions refer to the text before all edits.  Edits are applied from the last to
    the first.  One that reaches past the start of the edit after it ends there.
    An edit that takes away the white space at the end of a leaf also touches the next leaf.
    """
    encoded, later = 0, len(text)
    for edit in sorted(edits, key=lambda edit: edit["start"], reverse=True):
        start = min(max(edit["start"], 0), later)
        end = min(start + max(edit["length"], 0), later)
        later = start
        first, first_start = chars.find(start)
        last, last_start = chars.find(max(end - 1, start))
        region_end = last_start + int(chars.sums[last + chars.leaves])
        text = text[:start] + edit["replacement"] + text[end:]
        grown = len(edit["replacement"]) - (end - start)
        while region_end + grown < len(text) and (region_end + grown == 0 or text[region_end + grown - 1] not in " \n"):
            last, last_start = chars.find(region_end)
            region_end += int(chars.sums[last + chars.leaves])
        region = text[first_start : region_end + grown]
        encoded += len(region)
        for leaf in range(first + 1, last + 1):
            chars.set(leaf, 0)
            tokens.set(leaf, 0)
        chars.set(first, len(region))
        tokens.set(first, len(encoder.encode([region])[0]) // 4)
    return text, encoded


def build_token_trees(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every whole text once: ``doc_id, text, edits, chars, tokens``.

    ``chars`` and ``tokens`` are segment trees over the leaves of the text; ``tokens[1]`` is its
    token count.  ``docs`` has ``doc_id`` and ``text`` and may have ``edits``, an array of
    ``start, length, replacement``.  Null texts count as empty; other columns are left out.
    """

    def trees_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.open(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                some = batch.slice(at, DOCS_AT_ONCE)
                leaves = [cut_leaves(text or "") for text in some.column("text").to_pylist()]
                counts = iter([len(ids) // 4 for ids in encoder.encode([leaf for doc in leaves for leaf in doc])])
                trees = [
                    [SegmentTree.of(list(map(len, doc))).sums for doc in leaves],
                    [SegmentTree.of([next(counts) for _ in doc]).sums for doc in leaves],
                ]
                columns = [*some.columns, *(pa.array(sums, pa.list_(pa.int32())) for sums in trees)]
                yield pa.RecordBatch.from_arrays(columns, [*some.schema.names, "chars", "tokens"])

    edits = F.col("edits") if "edits" in docs.columns else F.lit(None)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    narrow = docs.select(F.col("doc_id").cast("long"), text.alias("text"), edits.cast(EDITS).alias("edits"))
    return narrow.mapInArrow(trees_of, TREE_SCHEMA)


def edit_token_trees(trees: DataFrame, tokenizer: str) -> DataFrame:
    """Apply the ``edits`` of every row of ``trees`` and update its counts.

    Returns the new ``doc_id, text, chars, tokens`` with ``tokens_before`` and ``chars_encoded``, the length
    of what was encoded again.  Null edits, or edits with a null part, change nothing.
    The result can be edited again.
    """

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.open(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                some = batch.slice(at, DOCS_AT_ONCE)
                rows = []
                for text, edits, *trees in zip(*(some.column(c).to_pylist() for c in ("text", "edits", "chars", "tokens"))):
                    chars, tokens = (SegmentTree(np.array(sums, np.int32)) for sums in trees)
                    before = int(tokens.sums[1])
                    whole = [edit for edit in edits or [] if edit and None not in edit.values()]
                    text, encoded = apply_edits(text, whole, chars, tokens, encoder)
                    rows.append((text, chars.sums, tokens.sums, before, encoded))
                kinds = (pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64(), pa.int64())
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), *columns], ["doc_id", "text", "chars", "tokens", "tokens_before", "chars_encoded"]
                )

    return trees.mapInArrow(
        edited, "doc_id long, text string, chars array<int>, tokens array<int>, tokens_before long, chars_encoded long"
    )
