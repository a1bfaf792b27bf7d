"""Repair of conversations against a trial of all edits.  All chat turns are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from textspace.llm import conversations, edit_paths
from textspace.llm.conversations import audit_conversations, repair_digests, repaired_turns
from textspace.llm.edit_paths import cheapest_edits, stretch_steps, turn_code, turn_steps

TURNS = "conv_id long, turn long, role string, text string"


def try_all_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The cheapest edits with up to two inserted turns, first in ASCII order."""
    best = (10**9, "")

    def go_on(i: int, roles: str, cost: int, edits: str, inserts: int) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, edits))
        if inserts < 2:
            for role in "ua":
                go_on(i, roles + role, cost + 5, edits + "I", inserts + 1)
        if i == len(turns):
            return
        initial, fault = turns[i]
        go_on(i + 1, roles, cost + 2, edits + "D", inserts)
        if fault not in ("blank", "duplicate"):
            stays = cost + (5 if fault else 0)
            go_on(i + 1, roles + initial, stays, edits + "K", inserts)
            for role in "ua":
                go_on(i + 1, roles + role, stays + 1, edits + "R", inserts)

    go_on(0, "", 0, "", 0)
    return best


def random_turns(rng: random.Random, n: int) -> list[tuple[str, str]]:
    return [(rng.choice("suuaa?"), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(n)]


def test_cheapest_edits_against_all_edits():
    rng = random.Random(1)
    for _ in range(300):
        turns = random_turns(rng, rng.randrange(7))
        codes = "".join(turn_code(*turn) for turn in turns)
        cut = rng.randrange(len(codes) + 1)
        want = try_all_edits(turns)
        assert cheapest_edits([stretch_steps(codes)]) == want
        assert cheapest_edits([stretch_steps(codes[:cut]), stretch_steps(codes[cut:])]) == want


def test_colliding_hashes_change_nothing(monkeypatch):
    rng = random.Random(2)
    for _ in range(60):
        steps = [turn_steps(*turn) for turn in random_turns(rng, 50)]
        want = cheapest_edits(steps)
        with monkeypatch.context() as weak:
            weak.setattr(edit_paths.Path, "MODULUS", 2)
            assert cheapest_edits(steps) == want


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hello?"),
        (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "One."),
        (2, 1, "user", "Two."),
        (2, 3, "assistant", "  "),
        (2, 4, "assistant", "Three."),
        (2, 4, "assistant", "Three."),
        (3, None, None, "No role."),
        (3, 7, "assistant", None),
        (4, 0, "user", "A question?"),
        (4, 1, "assistant", "An answer that stops in the"),
        (None, 0, "user", "Whose?"),
        (None, 1, "assistant", "Nobody's."),
    ]
    return spark.createDataFrame([(*row, "clash") for row in rows], f"{TURNS}, audit string")


def test_audits_and_repaired_turns_of_odd_rows(turns):
    audits = audit_conversations(turns).cache()
    names = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {tuple(row[name] for name in names) for row in audits.collect()} == {
        (1, 0, 0, 0, 0, 0, 0, "KKK"),
        (2, 1, 1, 1, 0, 3, 6, "DKDKD"),
        (3, 0, 1, 0, 0, 1, 4, "DD"),
        (4, 0, 0, 0, 1, 0, 4, "DD"),
        (None, 0, 0, 0, 0, 0, 0, "KK"),
    }
    repaired = {(r.conv_id, r.place): (r.role, r.text) for r in repaired_turns(turns, audits).collect()}
    assert repaired == {
        (1, 0): ("system", "Be kind."),
        (1, 1): ("user", "Hello?"),
        (1, 2): ("assistant", "Hi!"),
        (2, 0): ("user", "Two."),
        (2, 1): ("assistant", "Three."),
        (None, 0): ("user", "Whose?"),
        (None, 1): ("assistant", "Nobody's."),
    }
    assert repair_digests(turns, audits).where("conv_id in (3, 4)").select("repaired_sha256").distinct().count() == 1
    assert repair_digests(turns, audits).count() == 5


def test_a_long_conversation_is_cut_into_stretches(spark, monkeypatch):
    monkeypatch.setattr(conversations, "STRETCH_TURNS", 7)
    rng = random.Random(3)
    rows = [(5, i // 2, rng.choice(["user", "assistant"]), f"Turn {i % 90}{rng.choice('.?,')}") for i in range(200)]
    turns = spark.createDataFrame(rows, TURNS)
    cut = audit_conversations(turns).collect()
    monkeypatch.setattr(conversations, "STRETCH_TURNS", 10_000)
    assert cut == audit_conversations(turns.coalesce(1)).collect()
    assert cut[0].duplicate > 0 and cut[0].gaps == 0


def test_an_empty_table(spark):
    turns = spark.createDataFrame([], TURNS)
    assert repair_digests(turns, audit_conversations(turns)).count() == 0
