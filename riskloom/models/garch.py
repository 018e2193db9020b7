"""Maximum-likelihood fit of a GARCH(1,1) model to one series of returns."""

from __future__ import annotations

import numpy as np

#: Bounds: least omega as a share of the mean squared return, and most that alpha and beta may sum to.
LEAST_OMEGA, MOST_MEMORY = 1e-6, 0.9999
#: Points along each axis of the first grid and of the finer ones around its best points.
COARSE, FINE, STARTS, ROUNDS = 12, 5, 4, 22
#: Returns whose likelihoods are summed at once.
STEP = 16


def log_likelihoods(squares: np.ndarray, omega: np.ndarray, alpha: np.ndarray, beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of squared returns for many parameters at once, and each one's variance of the next day."""
    n = len(squares)
    variance, ratio = np.empty((STEP + 1, len(omega))), np.empty((STEP + 1, len(omega)))
    variance[0], total, product = squares.mean(), np.zeros(len(omega)), np.ones(len(omega))
    for first in range(0, n, STEP):
        e = squares[first:first + STEP, None]
        size = len(e)
        # Only the recursion goes row by row; all else is done for a step of rows at once.
        added = omega + alpha * e
        for i in range(size):
            np.multiply(beta, variance[i], out=variance[i + 1])
            variance[i + 1] += added[i]
        ratio[0] = total
        np.divide(e, variance[:size], out=ratio[1:size + 1])
        total = ratio[:size + 1].sum(0)
        # Logarithms of products are cheaper than of each variance; a few can't leave the range of doubles.
        product = variance[:size].prod(0)
        if size == STEP:
            total += np.log(product)
            product = np.ones(len(omega))
        variance[0] = variance[size]
    return -0.5 * (n * np.log(2 * np.pi) + total + np.log(product)), variance[0].copy()


def _grid(low: np.ndarray, high: np.ndarray, n: int) -> np.ndarray:
    axes = [a + (b - a) * np.arange(n) / (n - 1) for a, b in zip(low, high, strict=True)]
    return np.stack([x.ravel() for x in np.meshgrid(*axes, indexing="ij")], 1)


def _parameters(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """omega, alpha and beta of points: log omega, -log(1 - alpha - beta), and alpha's share of the sum."""
    memory = np.minimum(1 - np.exp(-points[:, 1]), MOST_MEMORY)
    return np.exp(points[:, 0]), memory * points[:, 2], memory * (1 - points[:, 2])


def fit(returns: np.ndarray) -> dict[str, float] | None:
    """omega, alpha, beta, log_likelihood and next_volatility; None when all returns are equal.

    Searches a grid over the whole range, then ever finer ones around its best points.
    """
    if returns.min() == returns.max():
        return None
    squares = (returns - returns.mean()) ** 2
    scale = squares.mean()
    unit = squares / scale
    low = np.array([np.log(LEAST_OMEGA), 0.0, 0.0])
    high = np.array([np.log(4.0), -np.log(1 - MOST_MEMORY), 1.0])
    points = _grid(low, high, COARSE)
    found, _ = log_likelihoods(unit, *_parameters(points))
    reach = (high - low) / (COARSE - 1)
    best: list[int] = []
    for i in np.argsort(-found):
        # Starts that lie apart, so that several hills are climbed.
        if all((np.abs(points[i] - points[j]) > 1.5 * reach).any() for j in best):
            best.append(i)
        if len(best) == STARTS:
            break
    centres = points[best]
    for _ in range(ROUNDS):
        near = np.concatenate([_grid(np.maximum(c - reach, low), np.minimum(c + reach, high), FINE) for c in centres])
        found, _ = log_likelihoods(unit, *_parameters(near))
        found = found.reshape(len(centres), -1)
        moved = near.reshape(len(centres), -1, 3)[np.arange(len(centres)), found.argmax(1)]
        if (np.abs(moved - centres) < 0.6 * reach).all():
            reach = reach * 0.55
        centres = moved
    omega, alpha, beta = (p[found.max(1).argmax() :][:1] for p in _parameters(centres))
    value, after = log_likelihoods(unit, omega, alpha, beta)
    return {
        "omega": float(omega[0] * scale), "alpha": float(alpha[0]), "beta": float(beta[0]),
        "log_likelihood": float(value[0] - 0.5 * len(unit) * np.log(scale)), "next_volatility": float(np.sqrt(after[0] * scale)),
    }
