"""Run-length grammars of symbol sequences, and longest common extensions over them.

Recompression shortens a sequence level by level. One level replaces every block ``a a a`` by one
symbol, the next deals the alphabet into a left and a right half and replaces every pair of a left
and a right symbol. Equal parts of the sequence are cut in the same way except near their ends, so
two places are compared by climbing while their symbols agree, and descending to the first that
differs. Both directions cost a few steps for each level.
"""

from __future__ import annotations

import numpy as np


class Grammar:
    """The levels of a sequence's grammar.

    ``symbols`` are integers below 2**31. Negative ones stand for themselves, must all differ, and
    are never replaced; the first and the last must be negative.
    """

    def __init__(self, symbols: np.ndarray):
        t = symbols.astype(np.int64)
        self.symbols, self.first, self.parent, self.in_blocks = [t], [], [], []
        fresh, rng = int(t.max()) + 1, np.random.default_rng(11)
        while ((t[1:] >= 0) & (t[:-1] >= 0)).any():
            for in_blocks in (True, False):
                joined = np.zeros(len(t), bool)  # to the symbol before
                if in_blocks:
                    joined[1:] = t[1:] == t[:-1]
                else:
                    odd = rng.integers(0, (1 << 64) - 1, dtype=np.uint64) | np.uint64(1)
                    left = ((t + 1).view(np.uint64) * odd).view(np.int64) < 0
                    joined[1:] = left[:-1] & ~left[1:] & (t[1:] >= 0) & (t[:-1] >= 0)
                if not joined.any():
                    continue
                first = np.flatnonzero(~joined)
                size = np.diff(np.append(first, len(t)))
                new = np.flatnonzero(size > 1)
                rule = t[first[new]] << 32 | (size[new] if in_blocks else t[first[new] + 1])
                rules, name = np.unique(rule, return_inverse=True)
                self.first.append(np.append(first, len(t)))
                self.parent.append(np.append(np.cumsum(~joined) - 1, len(first)))
                self.in_blocks.append(in_blocks)
                t = t[first]
                t[new] = fresh + name
                fresh += len(rules)
                self.symbols.append(t)

    def _advanced(self, level: int, x: np.ndarray, y: np.ndarray, step: int):
        """Move both places past the equal symbols that a single rule can hold."""
        back = int(step < 0)
        equal = self.symbols[level][x - back] == self.symbols[level][y - back]
        n = equal.astype(np.int64)
        if level < len(self.first) and self.in_blocks[level]:
            first, parent = self.first[level], self.parent[level]
            left = lambda p: p - first[parent[p - 1]] if back else first[parent[p] + 1] - p
            n *= np.minimum(left(x), left(y))
        return x + step * n, y + step * n, equal

    def extension(self, x: np.ndarray, y: np.ndarray, step: int = 1) -> np.ndarray:
        """How many symbols are equal from places ``x`` and ``y`` on or, with a step of -1, before them.

        The places of a pair must differ and lie after the first symbol.
        """
        query, begun, stopped = np.arange(len(x)), x, []
        for level in range(len(self.first)):
            first, parent = self.first[level], self.parent[level]
            at_rule = lambda p: first[parent[p]] == p
            moved_x, moved_y, equal = self._advanced(level, x, y, step)
            up = at_rule(x) & at_rule(y)
            x, y = np.where(up, x, moved_x), np.where(up, y, moved_y)
            up = equal & (up | at_rule(x) & at_rule(y))
            stopped.append((query[~up], x[~up], y[~up]))
            query, x, y = query[up], parent[x[up]], parent[y[up]]
        x, y, _ = self._advanced(len(self.first), x, y, step)
        for level in reversed(range(len(self.first))):
            x, y, _ = self._advanced(level, self.first[level][x], self.first[level][y], step)
            query, x, y = (np.concatenate(c) for c in zip((query, x, y), stopped[level]))
        reached = np.empty(len(begun), np.int64)
        reached[query] = x
        return np.abs(reached - begun)
