"""Cheapest edits that make a sequence of chat turns well-formed, found by dynamic programming.

A well-formed conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn.  Edits are written as letters, one for each turn and inserted turn: Keep,
Rerole (to user or assistant), Delete and Insert.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, lru_cache

DELETE, REROLE, INSERT, KEEP_TRUNCATED = 2, 1, 5, 5
FAULTS = ("", "blank", "duplicate", "truncated")
ROLE_INITIALS = "sua?"

# What the turns kept so far end with: nothing yet, the system turn, a user turn or an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
STATES = (EMPTY, SYSTEM, USER, ASSISTANT)
# Cost and letters of the turns that are still to be inserted at the end.
ENDINGS = {EMPTY: (0, ""), ASSISTANT: (0, ""), USER: (INSERT, "I"), SYSTEM: (2 * INSERT, "II")}

Step = tuple[int, int, int, str]


class Path:
    """Edits as a linked list that shares its beginning with other paths.

    ``above[j]`` is the path 2**j steps earlier and ``hash`` is a rolling hash of all
    edits, so two paths are compared in a logarithmic number of steps.
    """

    __slots__ = ("above", "edits", "hash")
    MODULUS, BASE = (1 << 61) - 1, 1_000_003

    def __init__(self, before: Path | None = None, edits: str = ""):
        self.edits = edits
        self.above: list[Path] = [before] if before else []
        self.hash = (before.hash * self.BASE + hash(edits)) % self.MODULUS if before else 0
        for j, path in enumerate(self.above):
            if j < len(path.above):
                self.above.append(path.above[j])

    def letters(self) -> str:
        found, path = [], self
        while path.above:
            found.append(path.edits)
            path = path.above[0]
        return "".join(reversed(found))

    def precedes(self, other: Path) -> bool:
        """Whether these edits come first in ASCII order; ``other`` is another path of as many steps.

        The paths lead to different states, and equal edits lead to the same one, so they differ somewhere.
        The hashes find the first difference; if equal hashes hid one, the paths themselves are compared.
        """
        a, b = self._first_difference(other, lambda x, y: x.hash == y.hash)
        if a.above[0] is not b.above[0] or a.edits == b.edits:
            a, b = self._first_difference(other, lambda x, y: x is y)
        return a.edits < b.edits

    def _first_difference(self, other: Path, same) -> tuple[Path, Path]:
        a, b = self, other
        for j in reversed(range(len(a.above))):
            if j < len(a.above) and not same(a.above[j], b.above[j]):
                a, b = a.above[j], b.above[j]
        return a, b


@cache
def turn_steps(initial: str, fault: str) -> list[Step]:
    """``(state before, state after, cost, edits)`` of one turn; turns may be inserted before one that stays.

    Inserting before a deleted turn is left out: inserting after it costs the same and comes first in ASCII order.
    More than two inserted turns lead to a state that fewer reach.
    """
    best = {(state, state): (DELETE, "D") for state in STATES}
    for start in STATES if fault in ("", "truncated") else ():
        state, cost, edits = start, KEEP_TRUNCATED if fault else 0, ""
        for _ in range(3):
            reroled = ASSISTANT if state == USER else USER
            options = [(reroled, cost + REROLE, edits + "R")]
            if initial == ("a" if state == USER else "u"):
                options.append((reroled, cost, edits + "K"))
            if initial == "s" and state == EMPTY:
                options.append((SYSTEM, cost, edits + "K"))
            for after, total, letters in options:
                best[start, after] = min(best.get((start, after), (total, letters)), (total, letters))
            state, cost, edits = reroled, cost + INSERT, edits + "I"
    return [(before, after, cost, edits) for (before, after), (cost, edits) in best.items()]


def cheapest_paths(steps: Iterable[list[Step]], start: int) -> dict[int, tuple[int, Path]]:
    """Cost and edits of the best way from ``start`` to every state; of equal cost, the first in ASCII order.

    No edits of one turn begin with other edits of that turn, so the first difference decides.
    """
    live = {start: (0, Path())}
    for options in steps:
        found: dict[int, tuple[int, Path, str]] = {}
        for before, after, cost, edits in options:
            if before not in live:
                continue
            total, path = live[before][0] + cost, live[before][1]
            if after in found:
                best, old, letters = found[after]
                if total > best or total == best and not (edits < letters if path is old else path.precedes(old)):
                    continue
            found[after] = total, path, edits
        live = {after: (total, Path(path, edits)) for after, (total, path, edits) in found.items()}
    return live


@lru_cache(maxsize=20_000)
def stretch_steps(turns: str) -> list[Step]:
    """The best ways through a stretch of turns from every state to every other, as one step.

    Each turn is written as one character, see ``turn_code``.
    """
    steps = [turn_steps(*decode_turn(code)) for code in turns]
    return [
        (start, after, cost, path.letters())
        for start in STATES
        for after, (cost, path) in cheapest_paths(steps, start).items()
    ]


def turn_code(initial: str, fault: str) -> str:
    """One character for a role initial and a fault."""
    role = ROLE_INITIALS.find(initial) if initial else -1
    return chr(ord("A") + 4 * (role if role >= 0 else 3) + FAULTS.index(fault))


def decode_turn(code: str) -> tuple[str, str]:
    """Role initial and fault of a character made by ``turn_code``."""
    role, fault = divmod(ord(code) - ord("A"), 4)
    return ROLE_INITIALS[role], FAULTS[fault]


def cheapest_edits(stretches: Iterable[list[Step]]) -> tuple[int, str]:
    """Cost and letters of the best edits of a conversation given as stretches in order."""
    best: tuple[int, Path, str] | None = None
    for state, (cost, path) in cheapest_paths(stretches, EMPTY).items():
        total, ending = cost + ENDINGS[state][0], ENDINGS[state][1]
        if best is None or total < best[0] or total == best[0] and path.precedes(best[1]):
            best = total, path, ending
    return best[0], best[1].letters() + best[2]


def apply_edits(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The repaired ``(role, text)`` turns; ``turns`` gives the turns that the edits were made for."""
    system_first = (len(edits) - edits.count("D")) % 2
    place = 0
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if (place - system_first) % 2 else "user"
        place += 1
        yield role, text
