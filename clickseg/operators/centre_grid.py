"""Nearest of many centres, through a grid laid over them.

Space is cut into cubes with about one centre each; outside the centres' bounding box they
double in size with the distance from it. A cube's candidates are the centres that can be the
nearest of some point in it, so a point is compared with a few centres, however many there are,
and the answer is exact. The centres go to every task; their number is for the caller to bound.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

PAIRS = 1 << 20


class CentreGrid:
    def __init__(self, clusters: Sequence[int], centres: Sequence[Sequence[float]]):
        order = np.argsort(clusters, kind="stable")  # the first of equally near centres has the smallest cluster
        self.clusters = np.asarray(clusters)[order]
        self.centres = np.asarray(centres, float)[order]
        self.low, self.high = self.centres.min(axis=0), self.centres.max(axis=0)
        per_axis = max(1, round(len(order) ** (1 / self.centres.shape[1])))
        self.side = float((self.high - self.low).max()) / per_axis or 1.0
        self.known: dict[tuple, np.ndarray] = {}

    def _distances(self, points: np.ndarray, among: np.ndarray | int) -> np.ndarray:
        """Of every point to the centre that `among` names for it."""
        total = 0.0
        for axis in range(points.shape[1]):
            gap = points[:, axis] - self.centres[among, axis]
            total = total + gap * gap
        return np.sqrt(total)

    def _candidates(self, cube: tuple) -> np.ndarray:
        if cube not in self.known:
            side = self.side * 2.0 ** cube[0]
            low = self.low + np.array(cube[1:]) * side
            below, above = low - self.centres, self.centres - (low + side)
            nearest = np.sqrt((np.maximum(0, np.maximum(below, above)) ** 2).sum(axis=1))
            farthest = np.sqrt((np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=1))
            room = 1e-9 * (farthest.min() + np.abs(low).max() + side)  # for rounding at the cube's faces
            self.known[cube] = np.flatnonzero(nearest <= farthest.min() + room)
        return self.known[cube]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distance and cluster of every point's nearest centre; ties go to the smaller cluster."""
        distance, cluster = np.full(len(points), np.nan), np.full(len(points), self.clusters[0])
        usable = np.flatnonzero((np.abs(points) < 1e100).all(axis=1))
        inside = points[usable]
        outside = np.maximum(0, np.maximum(self.low - inside, inside - self.high)).max(axis=1, initial=0)
        level = np.ceil(np.log2(1 + outside / self.side))
        cubes = np.c_[level, np.floor((inside - self.low) / (self.side * 2.0 ** level)[:, None])]
        found, member = np.unique(cubes, axis=0, return_inverse=True)
        member = member.ravel()
        among = [self._candidates(cube) for cube in map(tuple, found)]
        sizes = np.array([len(own) for own in among], np.int64)
        first, every = np.cumsum(sizes) - sizes, np.concatenate(among) if among else np.zeros(0, np.int64)
        share = np.cumsum(sizes[member]) // PAIRS  # so many comparisons at a time
        for rows in np.split(np.arange(len(member)), np.flatnonzero(np.diff(share)) + 1) if len(member) else []:
            n = sizes[member[rows]]
            begin = np.cumsum(n) - n
            row = np.repeat(np.arange(len(rows)), n)
            centre = every[np.arange(len(row)) + (first[member[rows]] - begin)[row]]
            apart = self._distances(inside[rows[row]], centre)
            least = np.minimum.reduceat(apart, begin)
            ties = np.flatnonzero(apart == least[row])
            best = ties[np.unique(row[ties], return_index=True)[1]]
            distance[usable[rows]], cluster[usable[rows]] = least, self.clusters[centre[best]]
        strange = np.setdiff1d(np.arange(len(points)), usable)  # infinitely far from every centre, or nowhere
        with np.errstate(invalid="ignore", over="ignore"):
            distance[strange] = self._distances(points[strange], 0)
        return distance, cluster
