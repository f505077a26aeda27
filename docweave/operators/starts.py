"""Vectors filed under what they may have in common with similar ones.

Signed components are put in one order, rare ones first.  Two unit vectors with a
cosine of at least ``t`` share components that hold ``t * t`` of the squared length of
each.  So each vector is filed under every first ``SHARED`` components that remain when
some with at most ``1 - t * t`` of its squared length are left out, and similar vectors
meet under the first ones that both have (prefix filter, Bayardo et al., 2007, for
several components at a time).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Components under which vectors are filed together.
SHARED = 3
#: Vectors that could do without more components than these have too many starts: 286 at most are filed.
SPARE = 10
#: Rounding of squared lengths.
SLACK = 1e-9
#: Rows and scores that are compared at once.
ROWS, SCORES = 1 << 12, 1 << 20


def spare_components(squares: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """How many components each unit vector has, and how many of them a similar one may lack."""
    ordered = np.sort(squares, axis=1)
    zeros = np.count_nonzero(ordered == 0, axis=1)
    free = np.count_nonzero(np.cumsum(ordered, axis=1) <= 1 - threshold * threshold + SLACK, axis=1)
    return squares.shape[1] - zeros, free - zeros


def shared_starts(squares: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """``row, start``: each row of squared unit vectors under all starts that similar ones may share with it."""
    at, place = np.nonzero(squares)
    used = np.bincount(at, minlength=len(squares))
    column = np.arange(len(at)) - np.repeat(np.cumsum(used) - used, used)
    places = np.zeros((len(squares), used.max(initial=0) + SHARED), np.int64)
    # All vectors end with the same components, which none can do without.
    weights = np.full(places.shape, 2.0)
    places[at, column], weights[at, column] = place, squares[at, place]
    for i in range(SHARED):
        places[np.arange(len(used)), used + i] = squares.shape[1] + i
    row, following, without, start = np.arange(len(used)), np.zeros(len(used), int), np.zeros(len(used)), np.zeros(len(used), np.int64)
    for _ in range(SHARED):
        found = []
        while len(row):
            found.append((row, following + 1, without, start * (squares.shape[1] + SHARED) + places[row, following]))
            without = without + weights[row, following]
            may = without <= 1 - threshold * threshold + SLACK
            row, following, without, start = row[may], following[may] + 1, without[may], start[may]
        if not found:
            break
        row, following, without, start = (np.concatenate(c) for c in zip(*found))
    return row, start


def close_in_cells(unit: np.ndarray, sizes: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of two rows of one cell whose product is at least ``least``; cells of the given sizes lie one after another."""
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 1]):
        cells = starts[sizes == size]
        together = max(1, min(ROWS // size, SCORES // size**2))
        for lo in range(0, len(cells), together):
            rows = cells[lo : lo + together, None] + np.arange(size)
            block = unit[rows]
            tile = max(1, SCORES // (size * len(rows)))
            for top in range(0, size, tile):
                cell, a, b = np.unravel_index(np.flatnonzero(block[:, top : top + tile] @ block.transpose(0, 2, 1) >= least), (len(rows), min(tile, size - top), size))
                once = a + top < b
                yield rows[cell[once], a[once] + top], rows[cell[once], b[once]]
