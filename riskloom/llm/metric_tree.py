"""An M-tree over integer vectors for exact best-first search by inner product."""

from __future__ import annotations

import numpy as np


class MetricTree:
    """Pages of vectors around routing vectors, with covering radii and distances to the parent.

    One more component gives all vectors the same length, and queries have 0 there. The nearest
    vectors are then those with the largest inner products, and the triangle inequality holds.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, seed: int = 7):
        self.longest = longest
        fill = np.sqrt(np.maximum(longest - (vectors.astype(float) ** 2).sum(1), 0))
        points = np.column_stack((vectors, fill)).astype(float)
        pages = max(1, int(np.sqrt(len(ids))) // 2)
        chosen = np.random.default_rng(seed).choice(len(ids), pages, replace=False) if len(ids) else np.zeros(0, int)
        self.routes = points[chosen]
        squares = (points**2).sum(1)[:, None] + (self.routes**2).sum(1) - 2 * points @ self.routes.T
        home = squares.argmin(1) if len(ids) else np.zeros(0, int)
        away = np.sqrt(np.maximum(squares[np.arange(len(ids)), home], 0))
        order = np.lexsort((away, home))
        self.ids, self.vectors, self.away = ids[order], vectors[order], away[order]
        self.begins = np.searchsorted(home[order], np.arange(pages + 1))
        self.radius = np.array([self.away[a:b].max(initial=0) for a, b in zip(self.begins[:-1], self.begins[1:], strict=True)])

    def search(self, query_id: int, query: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors, ties by smaller id; only scores of ``least`` or more matter."""
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        length = float((query.astype(float) ** 2).sum())
        to_route = np.sqrt(np.maximum(length + (self.routes**2).sum(1) - 2 * self.routes[:, :-1] @ query, 0))
        bound = to_route - self.radius

        def reach() -> float:
            """Distance at which a vector scores just enough, and a little more for rounding."""
            enough = max(least, int(best[-1])) if len(best) == k else least
            square = length + self.longest - 2.0 * enough
            return float(np.sqrt(max(square, 0)) * (1 + 1e-9) + 1e-3)

        for page in np.argsort(bound, kind="stable"):
            far = reach()
            if bound[page] > far:
                break
            a, b = self.begins[page], self.begins[page + 1]
            # Distances to the parent are sorted: vectors too near to it or too far from it are passed by.
            a, b = a + np.searchsorted(self.away[a:b], [to_route[page] - far, to_route[page] + far], "left") + [0, 0]
            b = min(b + 1, self.begins[page + 1])
            ids, scores = self.ids[a:b], self.vectors[a:b] @ query
            use = (ids != query_id) & (scores >= least)
            ids, scores = np.concatenate((best_ids, ids[use])), np.concatenate((best, scores[use]))
            order = np.lexsort((ids, -scores))[:k]
            best_ids, best = ids[order], scores[order]
        return best_ids, best
