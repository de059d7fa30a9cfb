"""Best paths through long chains, cut into pieces that are worked on apart.

A piece of a chain is summed up by a transfer matrix: the best score of crossing it from
each state at its left end to each state at its right end. Matrices combine
associatively, with max for sum and plus for product.
"""

from __future__ import annotations

import numpy as np


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Transfer matrix of two neighbouring pieces."""
    return (a[:, :, None] + b[None, :, :]).max(1)


def boundary_states(pieces: list[np.ndarray]) -> list[int]:
    """The state at every boundary, both ends included, of the best path through all pieces.

    Halves are summed up, joined at their best common state and solved apart; ties go to
    the lowest state.
    """
    def total(i: int, j: int) -> np.ndarray:
        if (i, j) not in sums:
            m = (i + j) // 2
            sums[i, j] = pieces[i] if j - i == 1 else combine(total(i, m), total(m, j))
        return sums[i, j]

    def solve(i: int, j: int) -> None:
        if j - i > 1:
            m = (i + j) // 2
            states[m] = int((total(i, m)[states[i], :] + total(m, j)[:, states[j]]).argmax())
            solve(i, m)
            solve(m, j)

    sums: dict[tuple[int, int], np.ndarray] = {}
    whole = total(0, len(pieces))
    states = [0] * (len(pieces) + 1)
    states[0], states[-1] = (int(x) for x in np.unravel_index(whole.argmax(), whole.shape))
    solve(0, len(pieces))
    return states
