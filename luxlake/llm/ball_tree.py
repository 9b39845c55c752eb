"""Metric trees by the anchors hierarchy, for assigning many points to few codebook entries.

A tree is built from the middle out. Anchors are chosen first, each the point farthest from the anchor
that owns it; it takes over the points that are nearer to it. Neighbouring anchors are then joined upwards
into ever larger balls, and anchors with many points are split downwards the same way. Every ball keeps the
count and the sum of its points. To assign the points, a list of candidate entries is handed down the tree;
a ball drops the entries that are nearest to none of its points. With one entry left it is owned whole, and its
cached sum stands for all of its points.
"""

from __future__ import annotations

import numpy as np

#: A ball with at most this many points isn't split.
LEAF = 256


def _anchors(x: np.ndarray) -> list[np.ndarray]:
    """Divide the points into the sets owned by about ``sqrt(len(x))`` anchors."""
    places = [0]
    owner, away = np.zeros(len(x), dtype=np.int64), np.sqrt(((x - x[0]) ** 2).sum(axis=1))
    while len(places) ** 2 < len(x):
        new = int(np.argmax(away))
        if away[new] == 0:
            break
        gap = np.sqrt(((x[places] - x[new]) ** 2).sum(axis=1))
        rows = np.flatnonzero(away > gap[owner] / 2)  # by the triangle inequality no other point is nearer to the new anchor
        there = np.sqrt(((x[rows] - x[new]) ** 2).sum(axis=1))
        won = there < away[rows]
        owner[rows[won]], away[rows[won]] = len(places), there[won]
        places.append(new)
    order = np.argsort(owner, kind="stable")
    return [part for part in np.split(order, np.cumsum(np.bincount(owner, minlength=len(places)))[:-1]) if len(part)]


def _joined(x: np.ndarray, balls: list) -> tuple:
    """Join ``(tree, points)`` balls in pairs, always the pair with the smallest ball around both."""
    trees = [tree for tree, _ in balls]
    count = np.array([len(points) for _, points in balls], dtype=float)
    centre = np.array([x[points].mean(axis=0) for _, points in balls])
    radius = np.array([np.sqrt(((x[points] - c) ** 2).sum(axis=1).max()) for (_, points), c in zip(balls, centre)])

    def sizes(i: int) -> np.ndarray:
        gap = np.sqrt(((centre - centre[i]) ** 2).sum(axis=1))
        size = np.maximum(gap * count / (count + count[i]) + radius[i], gap * count[i] / (count + count[i]) + radius)
        size[i] = np.inf
        return np.where(count > 0, size, np.inf)

    around = np.array([sizes(i) for i in range(len(balls))])
    for _ in range(len(balls) - 1):
        i, j = divmod(int(np.argmin(around)), len(balls))
        trees[i], radius[i] = (trees[i], trees[j]), around[i, j]
        centre[i] = (count[i] * centre[i] + count[j] * centre[j]) / (count[i] + count[j])
        count[i], count[j] = count[i] + count[j], 0
        around[j], around[:, j] = np.inf, np.inf
        around[i] = around[:, i] = sizes(i)
        last = i
    return trees[last] if len(balls) > 1 else trees[0]


def _build(x: np.ndarray, points: np.ndarray):
    """Nested pairs of balls; a leaf is an array of points."""
    parts = [points] if len(points) <= LEAF else [points[part] for part in _anchors(x[points])]
    if len(parts) == 1:
        return points
    return _joined(x, [(_build(x, part), part) for part in parts])


class BallTree:
    """Balls over whole-number points: each ball holds a run of ``order``, the points sorted by ball.

    ``last`` ends the run. The two balls inside ball ``b`` are ``b + 1`` and ``below[b]``, which is 0 for a leaf.
    """

    def __init__(self, x: np.ndarray):
        """``x``: one point in each row, at least one."""
        below, first, last, order = [], [], [], []
        stack = [(_build(x.astype(np.float64), np.arange(len(x))), -1)]
        while stack:
            tree, parent = stack.pop()
            if tree is None:
                last[parent] = len(order)
                continue
            ball = len(first)
            below.append(0), first.append(len(order)), last.append(0)
            if parent >= 0:
                below[parent] = ball  # the second ball comes later and stays
            if isinstance(tree, tuple):
                stack += [(None, ball), (tree[1], ball), (tree[0], ball)]
            else:
                order.extend(tree.tolist())
                last[ball] = len(order)
        self.order, self.below = np.array(order), np.array(below)
        self.first, self.last = np.array(first), np.array(last)
        runs = np.concatenate([np.zeros((1, x.shape[1]), dtype=np.int64), np.cumsum(x[self.order], axis=0)])
        self.total = runs[self.last] - runs[self.first]
        self.radius = np.array([np.sqrt(((x[self.order[a:b]] - t / (b - a)) ** 2).sum(axis=1).max())
                                for a, b, t in zip(self.first, self.last, self.total)])

    @classmethod
    def of(cls, **fields: np.ndarray) -> BallTree:
        """A tree from the fields of one built before."""
        tree = cls.__new__(cls)
        tree.__dict__.update(fields)
        return tree

    def nearest(self, x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``entry`` of each point, and the sums and counts of the points of each entry.

        The nearest entry by squared distance; of equally near ones the first.
        """
        owned, sums = np.zeros(len(x), dtype=np.int64), np.zeros(entries.shape, dtype=np.int64)
        counts, places = np.zeros(len(entries), dtype=np.int64), entries.astype(np.float64)
        distinct = np.sort(np.unique(entries, axis=0, return_index=True)[1])
        stack = [(0, distinct)]
        while stack:
            ball, near = stack.pop()
            a, b = self.first[ball], self.last[ball]
            square = ((places[near] - self.total[ball] / (b - a)) ** 2).sum(axis=1)
            best = int(np.argmin(square))
            gap = np.sqrt(((places[near] - places[near[best]]) ** 2).sum(axis=1))
            # An entry counts while the ball reaches the plane midway between it and the best entry.
            near = near[square - square[best] <= 2 * self.radius[ball] * gap * (1 + 1e-9) + 1e-6 * (1 + square[best])]
            if len(near) == 1:
                owned[self.order[a:b]] = near[0]
                sums[near[0]] += self.total[ball]
                counts[near[0]] += b - a
            elif self.below[ball]:
                stack += [(ball + 1, near), (self.below[ball], near)]
            else:
                points = self.order[a:b]
                chosen = near[((x[points][:, None] - entries[near]) ** 2).sum(axis=2).argmin(axis=1)]
                owned[points] = chosen
                np.add.at(sums, chosen, x[points])
                np.add.at(counts, chosen, 1)
        return owned, sums, counts
