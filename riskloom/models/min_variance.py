"""Long-only weights of least variance, from a covariance matrix."""

from __future__ import annotations

import numpy as np

#: How far the variance may lie above the least possible one, as a share and absolutely.
RELATIVE, ABSOLUTE = 2e-5, 1e-14


def least_variance_weights(cov: np.ndarray, most_steps: int = 1_000_000) -> np.ndarray:
    """Weights of at least 0 with sum 1 that minimise ``w @ cov @ w``.

    Moves weight from the asset that adds most to the variance to the one that adds least, as far as this
    helps, and stops when no weighting can be better by more than the tolerance: by convexity, the
    gain is at most the weighted mean of the assets' slopes less the smallest slope.
    """
    k = len(cov)
    w = np.zeros(k)
    w[np.argmin(np.diag(cov))] = 1.0
    slope = cov @ w
    for step in range(1, most_steps + 1):
        low, variance = int(np.argmin(slope)), float(w @ slope)
        if 2 * (variance - slope[low]) <= RELATIVE * variance + ABSOLUTE:
            break
        high = int(np.argmax(np.where(w > 0, slope, -np.inf)))
        bend = cov[low, low] + cov[high, high] - 2 * cov[low, high]
        move = min(w[high], (slope[high] - slope[low]) / bend) if bend > 0 else w[high]
        w[high] = 0.0 if move == w[high] else w[high] - move
        w[low] += move
        slope = cov @ w if step % 1000 == 0 else slope + move * (cov[:, low] - cov[:, high])
    return w / w.sum()
