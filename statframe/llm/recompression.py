"""Run-length grammars by recompression, and longest common extensions read from them."""

from __future__ import annotations

import numpy as np

from statframe.llm.text_buffers import mix


class Grammar:
    """A sequence of symbols, shortened step by step until one symbol is left.

    Steps alternate. A block step names every maximal run of one symbol by the symbol and its
    length. A pair step deals the symbols to two sides by hash and names every neighbouring pair
    of a left and a right one. Both look at neighbours only, so equal stretches are named alike
    except at their ends, and two places are compared by walking up the steps while both begin a
    name, and down again to where they differ: a few comparisons per step.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels: list[np.ndarray] = [symbols]
        self.begins: list[np.ndarray] = []
        """Per step, whether each symbol begins a name of the next level."""
        self.firsts: list[np.ndarray] = []
        """Per step, where each name of the next level begins; one more entry holds the end."""
        self.blocks: list[bool] = []
        while len(self.levels[-1]) > 1:
            now = self.levels[-1]
            same = now[1:] == now[:-1]
            if same.any():
                self._step(~same, block=True)
                now = self.levels[-1]
            if len(now) > 1:
                left = mix(now.astype(np.uint64) + np.uint64(len(self.blocks) << 40)) & np.uint64(1) == 1
                pairs = left[:-1] & ~left[1:]
                turned = ~left[:-1] & left[1:]
                self._step(~max(pairs, turned, key=np.count_nonzero), block=False)

    def _step(self, apart: np.ndarray, block: bool) -> None:
        now = self.levels[-1]
        begins = np.concatenate([[True], apart])
        firsts = np.append(np.flatnonzero(begins), len(now))
        sizes = np.diff(firsts)
        other = sizes if block else np.where(sizes > 1, now[firsts[1:] - 1] + 1, 0)
        names = np.unique(now[firsts[:-1]] * np.int64(len(now) + now.max() + 2) + other, return_inverse=True)[1]
        self.begins.append(begins)
        self.firsts.append(firsts)
        self.blocks.append(block)
        self.levels.append(names.astype(np.int64))

    def _reach(self, level: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How far equal symbols at ``x`` and ``y`` go on: to the end of the shorter block, or by one."""
        if not self.blocks[level]:
            return np.ones(len(x), np.int64)
        ends = self.firsts[level]
        return np.minimum(*(ends[np.searchsorted(ends, at, "right")] - at for at in (x, y)))

    def extensions(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Length of the longest common stretch that starts at both ``x`` and ``y``, for many pairs.

        The two places of a pair differ, and some unlike symbols must follow them before the end.
        """
        start, x, y = x, x.copy(), y.copy()
        stop = np.full(len(x), -1)
        rising = np.arange(len(x))
        for level, (symbols, begins) in enumerate(zip(self.levels, self.begins)):
            inside = rising[~(begins[x[rising]] & begins[y[rising]])]
            equal = symbols[x[inside]] == symbols[y[inside]]
            moved = inside[equal]
            by = self._reach(level, x[moved], y[moved])
            x[moved] += by
            y[moved] += by
            ended = np.concatenate([inside[~equal], moved[symbols[x[moved]] != symbols[y[moved]]]])
            stop[ended] = level
            rising = rising[stop[rising] < 0]
            if not len(rising):
                break
            names = np.cumsum(begins) - 1
            x[rising], y[rising] = names[x[rising]], names[y[rising]]
        for level in reversed(range(stop.max(initial=0))):
            down = np.flatnonzero(stop > level)
            x[down], y[down] = self.firsts[level][x[down]], self.firsts[level][y[down]]
            moved = down[self.levels[level][x[down]] == self.levels[level][y[down]]]
            by = self._reach(level, x[moved], y[moved])
            x[moved] += by
            y[moved] += by
        return x - start
