"""A compact index from the rank of a boundary to its offset in a text, learned from the boundaries.

Offsets of word ends rise almost linearly, so a few straight segments predict
them all within a bound; one signed byte per boundary stores what is left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Largest deviation of a boundary from its segment before rounding; residuals then fit in a signed byte.
MAX_ERROR = 126

#: Boundaries tried at first for a segment; the number doubles while they fit.
FIRST_TRY = 256


@dataclass
class RankIndex:
    """Segments that start at rank ``first`` and offset ``base`` and rise by ``slope``, and a residual per rank."""

    first: np.ndarray
    base: np.ndarray
    slope: np.ndarray
    residuals: np.ndarray

    @classmethod
    def fit(cls, offsets: np.ndarray) -> RankIndex:
        """Cover rising ``offsets`` with the longest segments that stay within ``MAX_ERROR``, from left to right."""
        first, slope, at = [], [], 0
        while at < len(offsets):
            end, rise = _longest(offsets, at)
            first.append(at)
            slope.append(rise)
            at = end
        starts = np.array(first, np.int64)
        index = cls(starts, offsets[starts], np.array(slope, np.float64), np.zeros(0, np.int8))
        index.residuals = (offsets - index.predict(np.arange(len(offsets)))).astype(np.int8)
        return index

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        """The offsets that the segments give for ``ranks``."""
        of = np.searchsorted(self.first, ranks, "right") - 1
        return self.base[of] + np.rint(self.slope[of] * (ranks - self.first[of])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets of ``ranks``: predicted, then corrected."""
        return self.predict(ranks) + self.residuals[ranks]


def _longest(offsets: np.ndarray, at: int) -> tuple[int, float]:
    """The end of the longest segment from rank ``at``, and its slope.

    Every boundary narrows the slopes that keep all so far within the bound;
    the segment ends where none is left.
    """
    low, high, done, size = -np.inf, np.inf, at + 1, FIRST_TRY
    while done < len(offsets):
        some = offsets[done : done + size] - offsets[at]
        steps = np.arange(done - at, done - at + len(some))
        lows = np.maximum(np.maximum.accumulate((some - MAX_ERROR) / steps), low)
        highs = np.minimum(np.minimum.accumulate((some + MAX_ERROR) / steps), high)
        fits = int(np.searchsorted(lows > highs, True))
        if fits:
            low, high = lows[fits - 1], highs[fits - 1]
        done += fits
        if fits < len(some):
            break
        size *= 2
    return done, (low + high) / 2 if done > at + 1 else 0.0
