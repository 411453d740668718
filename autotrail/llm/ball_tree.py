"""A ball tree for exact searches by largest inner product, in numpy."""

from __future__ import annotations

import numpy as np

_LEAF = 128


class BallTree:
    """Vectors in nested balls. No vector in a ball has a larger product with a
    query than the centre's product plus the radius times the query's norm."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.centre = vectors.mean(axis=0)
        away = np.linalg.norm(vectors - self.centre, axis=1)
        self.radius = away.max()
        self.children: list[BallTree] = []
        if len(ids) > _LEAF:
            # Halved along the line between two vectors far apart, at the median, so equal vectors do no harm.
            one = vectors[away.argmax()]
            other = vectors[np.linalg.norm(vectors - one, axis=1).argmax()]
            order = np.argsort(vectors @ (other - one), kind="stable")
            self.children = [BallTree(ids[half], vectors[half]) for half in np.array_split(order, 2)]

    def _bounds(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return queries @ self.centre + norms * self.radius * (1 + 1e-9) + 1e-6

    def search(self, search: Search, rows: np.ndarray) -> None:
        """Improve the results of the queries in ``rows``, the more promising half of the ball first."""
        rows = rows[self._bounds(search.queries[rows], search.norms[rows]) >= search.floor[rows]]
        if not len(rows):
            return
        if not self.children:
            search.offer(rows, self.ids, self.vectors)
            return
        first, second = (c._bounds(search.queries[rows], search.norms[rows]) for c in self.children)
        left = first >= second
        for half, order in ((rows[left], self.children), (rows[~left], self.children[::-1])):
            for child in order:
                child.search(search, half)


class Search:
    """The k best of each query so far; ``floor`` is a score that its k-th best is known to reach."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int):
        self.query_ids, self.queries, self.floor = query_ids, queries, floor.copy()
        self.norms = np.linalg.norm(queries, axis=1)
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def offer(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.queries[rows] @ vectors.T
        scores[self.query_ids[rows][:, None] == ids] = -np.inf
        scores = np.hstack([self.scores[rows], scores])
        all_ids = np.hstack([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
        order = np.lexsort((all_ids, -scores))[:, :self.scores.shape[1]]
        self.scores[rows] = np.take_along_axis(scores, order, axis=1)
        self.ids[rows] = np.take_along_axis(all_ids, order, axis=1)
        self.floor[rows] = np.maximum(self.floor[rows], self.scores[rows, -1])
