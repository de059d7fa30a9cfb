"""Metric trees by the anchors hierarchy, and nearest entries for whole balls of points at once.

A tree is built from the middle out: anchors take over the points nearest to them, the
anchors' balls are merged upwards into one and split downwards into leaves. Each ball
keeps its points' sum and number. Going down, a ball inherits its parent's list of
entries that can be nearest and shortens it; once one entry is left it owns the whole
ball, whose sum and number then count without looking at a point.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAF_POINTS = 32
ROUNDING = 1e-9


class Ball(NamedTuple):
    """Points within ``radius`` of ``pivot``: their ``rows``, their sum, and the two balls inside or the points themselves."""

    pivot: np.ndarray
    radius: float
    rows: np.ndarray
    total: np.ndarray
    inside: tuple
    points: np.ndarray | None


def _lengths(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x * x).sum(-1))


def _anchors(points: np.ndarray, count: int) -> np.ndarray:
    """The anchor of each point. A new anchor stands where a point is farthest from its own, and takes the points
    nearer to it; those closer to their anchor than half the way to the new one can't be among them."""
    anchors, owner = [points[0]], np.zeros(len(points), np.int64)
    away = _lengths(points - points[0])
    while len(anchors) < count and away.max() > 0:
        new = points[away.argmax()]
        gaps = _lengths(np.array(anchors) - new)
        near = np.flatnonzero(2 * away >= gaps[owner])
        distance = _lengths(points[near] - new)
        taken = distance < away[near]
        owner[near[taken]], away[near[taken]] = len(anchors), distance[taken]
        anchors.append(new)
    return owner


def _leaf(points: np.ndarray, whole: np.ndarray, rows: np.ndarray) -> Ball:
    total = whole[rows].sum(0)
    pivot = total / len(rows)
    return Ball(pivot, float(_lengths(points[rows] - pivot).max()), rows, total, (), whole[rows])


def _around(a: Ball, b: Ball) -> Ball:
    rows, total = np.concatenate([a.rows, b.rows]), a.total + b.total
    pivot = total / len(rows)
    radius = max(float(_lengths(ball.pivot - pivot)) + ball.radius for ball in (a, b))
    return Ball(pivot, radius, rows, total, (a, b), None)


def _merged(balls: list[Ball]) -> Ball:
    """One ball around all: again and again the two that fit into the smallest ball become one."""
    pivots, radii = np.array([b.pivot for b in balls]), np.array([b.radius for b in balls])
    needs = _lengths(pivots[:, None] - pivots[None]) + radii[:, None] + radii[None]
    np.fill_diagonal(needs, np.inf)
    for _ in range(len(balls) - 1):
        i, j = divmod(int(needs.argmin()), len(balls))
        balls[i], balls[j] = _around(balls[i], balls[j]), None
        pivots[i], radii[i] = balls[i].pivot, balls[i].radius
        gone = np.isinf(needs[i])
        needs[i] = _lengths(pivots - pivots[i]) + radii + radii[i]
        needs[i, gone] = needs[j] = needs[:, j] = needs[i, j] = np.inf
        needs[:, i] = needs[i]
    return next(b for b in balls if b is not None)


def build_tree(whole: np.ndarray, rows: np.ndarray | None = None) -> Ball:
    """The ball around all rows of ``whole``, whole numbers."""
    rows = np.arange(len(whole)) if rows is None else rows
    points = whole.astype(float)
    if len(rows) <= LEAF_POINTS:
        return _leaf(points, whole, rows)
    owner = _anchors(points[rows], int(len(rows) ** 0.5))
    groups = [rows[owner == k] for k in range(owner.max() + 1)]
    if len(groups) == 1:  # all the same
        return _leaf(points, whole, rows)
    return _merged([build_tree(whole, own) if len(own) > LEAF_POINTS else _leaf(points, whole, own) for own in groups])


def owners(tree: Ball, entries: np.ndarray):
    """Each ball or part of a leaf with the entry nearest to all its points: (entry, rows, sum of the points).

    Distances are squared and exact; ties go to the lower entry.
    """
    places = entries.astype(float)
    peak = max(np.abs(places).max(initial=0), np.abs(tree.pivot).max(initial=0) + tree.radius)
    # doubles multiply faster and hold these numbers exactly up to a size
    exact = entries.astype(float if 8 * peak * peak * places.shape[1] < 2**53 else np.int64)
    squares = (exact * exact).sum(1)
    waiting = [(tree, np.arange(len(entries)))]
    while waiting:
        ball, alive = waiting.pop()
        if len(alive) > 1:
            gaps = ((places[alive] - ball.pivot) ** 2).sum(1)
            best = int(gaps.argmin())
            apart = _lengths(places[alive] - places[alive[best]])
            reach = 2 * ball.radius * apart  # how much the difference of two squared distances can change inside the ball
            can_win = gaps - gaps[best] <= reach + ROUNDING * (1 + gaps + reach)
            can_win &= (apart > 0) | (alive <= alive[best])  # of equal entries only the first can
            alive = alive[can_win]
        if len(alive) == 1:
            yield int(alive[0]), ball.rows, ball.total
        elif ball.inside:
            waiting += [(part, alive) for part in ball.inside]
        else:
            nearest = alive[(squares[alive] - 2 * (ball.points.astype(exact.dtype) @ exact[alive].T)).argmin(1)]
            for entry in np.unique(nearest):
                own = nearest == entry
                yield int(entry), ball.rows[own], ball.points[own].sum(0)
