"""Faults of chat conversations, the cheapest edits that repair their structure, and the repaired turns.

A conversation is read as its turns in order of ``turn``, nulls first; turns with one number
follow each other in an order that depends on their content only.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textspace.llm.edit_paths import apply_edits, cheapest_edits, stretch_steps, turn_code

WHITE_SPACE = " \t\n\x0b\x0c\r"
LEGAL_PAIRS = frozenset({"su", "ua", "au"})
STRETCH_TURNS = 4_096
ROWS_AT_ONCE = 1_000

STEP = "struct<start: int, after: int, cost: long, edits: string>"
STRETCH_SCHEMA = f"""conv_id long, place long, turns struct<first: long, last: long, n: long>, roles array<string>,
    faults struct<blank: long, duplicate: long, truncated: long, illegal: long>, steps array<{STEP}>"""
AUDIT_SCHEMA = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _with_digest(turns: DataFrame) -> DataFrame:
    """Turns with a digest of conversation, role and text, which also orders turns of one number."""
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    return turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        blank("role").alias("role"),
        blank("text").alias("text"),
        F.md5(F.concat_ws("\x1f", blank("conv_id"), blank("role"), blank("text"))).alias("digest"),
    )


def classified_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, digest, initial, fault, copies, is_first)``: equal turns once, without their texts.

    ``is_first`` marks the first turn with its role and text.  Copies are counted before the
    shuffle, and the first turn of each digest is joined, so that one text repeated
    everywhere in a huge conversation burdens no single task.
    """
    ending = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    fault = F.when(ending == "", "blank").when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    distinct = (
        _with_digest(turns)
        .select("conv_id", "turn", "digest", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
        .groupBy("conv_id", "turn", "digest", "initial", "fault")
        .agg(F.count("*").alias("copies"))
    )
    order = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    firsts = distinct.groupBy("digest").agg(F.min(order).alias("first_turn"))
    return distinct.join(firsts, "digest").withColumn("is_first", order == F.col("first_turn")).drop("first_turn")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    part = []
    for row in rows:
        part.append(row)
        if len(part) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_pylist(part, schema)
            part = []
    yield pa.RecordBatch.from_pylist(part, schema)


def _pairs_not_legal(initials: list[str]) -> int:
    return sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:]))


def _summary(conv_id: int | None, place: int, turns: list[tuple[int | None, str, str]]) -> dict:
    """Counts of a stretch of ``(turn, initial, fault)`` in order, and the best ways through it."""
    numbers = sorted({turn for turn, _, _ in turns if turn is not None})
    initials = [initial for _, initial, _ in turns]
    faults = Counter(fault for _, _, fault in turns)
    return {
        "conv_id": conv_id,
        "place": place,
        "turns": {"first": numbers[0], "last": numbers[-1], "n": len(numbers)} if numbers else None,
        "roles": [initials[0], initials[-1]],
        "faults": {name: faults[name] for name in ("blank", "duplicate", "truncated")}
        | {"illegal": _pairs_not_legal(initials)},
        "steps": [
            dict(zip(("start", "after", "cost", "edits"), step))
            for step in stretch_steps("".join(turn_code(initial, fault) for _, initial, fault in turns))
        ],
    }


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def summarised_stretches(turns: DataFrame) -> DataFrame:
    """Stretches of at most ``STRETCH_TURNS`` turns with their counts and their best edits between all states.

    Turns are range-partitioned in order, so a conversation of any length is spread over
    tasks; ``place`` orders the stretches of one conversation.
    """
    order = ["conv_id", "turn", "digest"]
    ordered = (
        classified_turns(turns)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("conv_id", "turn", "initial", "fault", "copies", "is_first", F.spark_partition_id().alias("part"))
    )
    schema = _arrow_schema(STRETCH_SCHEMA)

    def single_turns(rows: Iterator[tuple]) -> Iterator[tuple[int | None, str, str]]:
        for _, turn, initial, fault, copies, is_first, _ in rows:
            for copy in range(copies):
                again = not is_first or copy > 0
                yield turn, initial, "duplicate" if again and fault != "blank" else fault

    def summaries(rows: Iterator[tuple]) -> Iterator[dict]:
        place = 0
        for conv_id, group in groupby(rows, itemgetter(0)):
            head = next(group)
            stretch = []
            for turn in single_turns(chain([head], group)):
                if len(stretch) == STRETCH_TURNS:
                    yield _summary(conv_id, (head[-1] << 40) + place, stretch)
                    place, stretch = place + 1, []
                stretch.append(turn)
            yield _summary(conv_id, (head[-1] << 40) + place, stretch)
            place += 1

    return ordered.mapInArrow(lambda batches: _batches(summaries(_rows(batches)), schema), STRETCH_SCHEMA)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)`` per conversation of ``turns``.

    ``turns (conv_id, turn, role, text)``.  The first fault of a turn counts: it is blank, has
    the role and text of an earlier turn, or does not end with a full stop, question or
    exclamation mark.  ``gaps`` are turn numbers missing between the smallest and the largest,
    ``illegal`` counts neighbours whose roles do not follow each other.  ``audit`` holds the
    cheapest edits that repair the conversation (see ``edit_paths``), ``cost`` what they cost.

    Null texts are blank, null roles can only be reroled or deleted, null turns come
    first and count in no gap, and all turns without a conv_id form one conversation.
    """
    parts = F.array_sort(F.collect_list(F.struct("place", "turns", "roles", "faults", "steps")))
    whole = summarised_stretches(turns).groupBy("conv_id").agg(parts.alias("parts"))
    schema = _arrow_schema(AUDIT_SCHEMA)
    audits = lambda batches: _batches((_audit(*row) for row in _rows(batches)), schema)
    return whole.mapInArrow(audits, AUDIT_SCHEMA)


def _audit(conv_id: int | None, parts: list[dict]) -> dict:
    """Counts and cheapest edits of a conversation from its stretches in order."""
    numbered = [part["turns"] for part in parts if part["turns"]]
    shared = sum(a["last"] == b["first"] for a, b in zip(numbered, numbered[1:]))
    span = numbered[-1]["last"] - numbered[0]["first"] + 1 if numbered else 0
    faults = {name: sum(part["faults"][name] for part in parts) for name in parts[0]["faults"]}
    faults["illegal"] += sum(_pairs_not_legal([a["roles"][1], b["roles"][0]]) for a, b in zip(parts, parts[1:]))
    steps = [[(s["start"], s["after"], s["cost"], s["edits"]) for s in part["steps"]] for part in parts]
    cost, audit = cheapest_edits(steps)
    gaps = span - sum(part["n"] for part in numbered) + shared
    return {"conv_id": conv_id, "gaps": gaps, "cost": cost, "audit": audit} | faults


def _ordered_for_repair(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Turns of each conversation in order after a row with its edits."""
    edits = audits.selectExpr("conv_id", "null as turn", "'' as role", "'' as text", "'' as digest", "audit")
    rows = _with_digest(turns).withColumn("audit", F.lit(None).cast("string"))
    return (
        edits.unionByName(rows)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "digest")
        .select("conv_id", "audit", "role", "text")
    )


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple[str, str]]]]:
    """Each conversation with its repaired turns, which are read one after the other and never held."""
    for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
        audit = next(rows)[1]
        yield conv_id, apply_edits(audit, (row[2:] for row in rows))


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``(conv_id, place, role, text)``: the turns after the edits that ``audit_conversations(turns)`` found.

    ``place`` counts from 0 in each conversation; inserted turns have an empty text.
    """
    schema = _arrow_schema("conv_id long, place long, role string, text string")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, repaired in _repaired(batches):
            for place, (role, text) in enumerate(repaired):
                yield {"conv_id": conv_id, "place": place, "role": role, "text": text}

    return _ordered_for_repair(turns, audits).mapInArrow(
        lambda batches: _batches(rows(batches), schema), "conv_id long, place long, role string, text string"
    )


def repair_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``audits`` with ``repaired_sha256``, over the repaired turns as ``role:text`` lines.

    A digest needs its text in order, so the turns of one conversation pass through one
    task; they are read as a stream, and none is held.
    """
    schema = _arrow_schema("conv_id long, repaired_sha256 string")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, repaired in _repaired(batches):
            digest = hashlib.sha256()
            for place, (role, text) in enumerate(repaired):
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield {"conv_id": conv_id, "repaired_sha256": digest.hexdigest()}

    digests = _ordered_for_repair(turns, audits).mapInArrow(
        lambda batches: _batches(rows(batches), schema), "conv_id long, repaired_sha256 string"
    )
    same = audits["conv_id"].eqNullSafe(digests["conv_id"])
    return audits.join(digests, same).drop(digests["conv_id"])
