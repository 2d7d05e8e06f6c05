"""Level shifts of a series: the cuts that explain it best, each at a price."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

PRICE = 3.0


def segments(values: Sequence[float], price: float = PRICE) -> list[tuple[int, int]]:
    """Start and end of the segments with the lowest total cost; on a tie fewer cuts win.

    The cost is the squared distance of all values from their segment's mean, and for each cut
    ``price`` times the noise times the logarithm of the length. The noise is half the mean
    squared step between neighbours, which a few shifts hardly raise. Every prefix's best
    cuts build on those of shorter ones, so the work grows with the square of the length.
    """
    y = np.asarray(values, float)
    n = len(y)
    if n < 2:
        return [(0, n)] if n else []
    y = y - y.mean()  # keeps the sums of squares exact
    per_cut = price * float(np.square(np.diff(y)).sum()) / (2 * (n - 1)) * math.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (y, y * y))
    best, cuts, begins = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0], cuts[0] = -per_cut, -1
    for end in range(1, n + 1):
        starts = np.arange(end)
        spread = squares[end] - squares[starts] - np.square(sums[end] - sums[starts]) / (end - starts)
        totals = best[starts] + per_cut + np.maximum(spread, 0)
        tied = np.flatnonzero(totals <= totals.min() + 1e-12 * (1 + squares[-1]))
        begin = tied[np.argmin(cuts[tied])]
        best[end], cuts[end], begins[end] = totals[begin], cuts[begin] + 1, begin
    found, end = [], n
    while end:
        found.append((int(begins[end]), end))
        end = int(begins[end])
    return found[::-1]
