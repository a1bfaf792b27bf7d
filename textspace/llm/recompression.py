"""Longest common extensions of a sequence, answered from a run-length grammar built by recompression.

The sequence is shortened in turns: first every block of equal neighbours becomes one
symbol, then neighbouring pairs whose left part is in one half of the alphabet and whose
right part is in the other.  Equal stretches are cut alike except near their ends, so two positions
are compared by climbing to large equal symbols and down again at the first difference.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Level:
    """One sequence of symbols and how it is cut into the symbols of the next level.

    ``reach`` says how many equal symbols may be passed at once from a position: to the end of
    its block, or one where pairs are cut.
    """

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    reach: np.ndarray


class RunLengthGrammar:
    """The levels of one sequence of non-negative integers."""

    def __init__(self, sequence: np.ndarray):
        # A last symbol that occurs nowhere else stops every comparison.
        symbols = np.append(sequence, sequence.max(initial=0) + 1).astype(np.int64)
        self.levels: list[Level] = []
        rng = np.random.default_rng(0)
        while len(symbols) > 1:
            symbols = self._cut_blocks(symbols)
            symbols = self._cut_pairs(symbols, rng)

    def _add(self, symbols: np.ndarray, starts: np.ndarray, names: np.ndarray, blocks: bool) -> np.ndarray:
        """Cut ``symbols`` at ``starts`` into parts that have the same symbol where ``names`` are equal."""
        first = np.flatnonzero(starts)
        parent = np.cumsum(starts) - 1
        ends = np.append(first[1:], len(symbols))
        reach = ends[parent] - np.arange(len(symbols)) if blocks else np.ones(len(symbols), np.int64)
        self.levels.append(Level(symbols, parent, first, reach))
        return np.unique(names, return_inverse=True)[1]

    def _cut_blocks(self, symbols: np.ndarray) -> np.ndarray:
        starts = np.append(True, symbols[1:] != symbols[:-1])
        if starts.all():
            return symbols
        lengths = np.diff(np.append(np.flatnonzero(starts), len(symbols)))
        return self._add(symbols, starts, symbols[starts] * (lengths.max() + 1) + lengths, True)

    def _cut_pairs(self, symbols: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        if len(symbols) == 1:
            return symbols
        size = int(symbols.max()) + 1
        half = rng.integers(0, 2, size, np.int8)[symbols]
        turns = np.diff(half)
        pairs = turns == (1 if (turns == 1).sum() >= (turns == -1).sum() else -1)
        if not pairs.any():
            return symbols
        starts = np.append(True, ~pairs)
        # A symbol that stays alone is named like a pair with a right part beyond the alphabet.
        right = np.where(np.append(pairs, False), np.append(symbols[1:], 0), size)
        return self._add(symbols, starts, (symbols * (size + 1) + right)[starts], False)

    def extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of positions ``left < right``, how many symbols from there on are equal."""
        x, y = left.astype(np.int64), right.astype(np.int64)
        stopped: list[np.ndarray] = []
        going = np.arange(len(x))
        for level in self.levels:
            a, b = x[going], y[going]
            same, step = self._common(level, a, b)
            up_a, up_b = level.parent[a], level.parent[b]
            inside = (level.first[up_a] != a) | (level.first[up_b] != b)
            differ = ~same | (inside & (level.reach[a] != level.reach[b]))
            step[~inside] = 0
            a, b = a + step, b + step
            x[going], y[going] = np.where(differ, a, level.parent[a]), np.where(differ, b, level.parent[b])
            stopped.append(going[differ])
            going = going[~differ]
            if not len(going):
                break
        active = np.empty(0, np.int64)
        for depth in range(len(stopped) - 1, -1, -1):
            if len(active):
                level = self.levels[depth]
                a, b = level.first[x[active]], level.first[y[active]]
                step = self._common(level, a, b)[1]
                x[active], y[active] = a + step, b + step
            active = np.concatenate((active, stopped[depth]))
        return x - left

    @staticmethod
    def _common(level: Level, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        same = level.symbols[a] == level.symbols[b]
        return same, np.where(same, np.minimum(level.reach[a], level.reach[b]), 0)
