"""A hidden Markov model of calm and turbulent days, fitted to one series of returns."""

from __future__ import annotations

import numpy as np

#: Least calm deviation as a share of the root mean square return.
LEAST_CALM = 0.1
#: Log-odds that a state lasts lie within this distance of 0.
MOST_ODDS = 15.0
#: Points along the axes of both deviations in the first grid; starts that are followed, and their most steps.
COARSE, STARTS, ROUNDS = (6, 8), 6, 60
#: Distance of the points that slopes are taken from, damping of the steps tried, and least gain of a step.
APART, DAMPING, LEAST_GAIN = 5e-3, np.geomspace(1e-3, 1e4, 8), 1e-5
#: Up to so many parameters, a series is cut into so many parts, which are worked through side by side.
FEW, PARTS = 1000, 32


def _advance(
    in_calm: np.ndarray, in_turbulent: np.ndarray, squares: np.ndarray, ratio: np.ndarray, decay: np.ndarray, stay_calm: np.ndarray, stay_turbulent: np.ndarray
) -> np.ndarray:
    """Carries the weights of both states over the rows of ``squares``, in place; returns the logarithm of what was divided out."""
    leave_calm, leave_turbulent = 1 - stay_calm, 1 - stay_turbulent
    left, entered = np.empty_like(in_calm), np.empty_like(in_calm)
    total = np.zeros(in_calm.shape[1:])
    for i, e in enumerate(squares):
        np.multiply(in_calm, leave_calm, out=left)
        np.multiply(in_turbulent, leave_turbulent, out=entered)
        in_calm *= stay_calm
        in_calm += entered
        in_calm *= ratio * np.exp(decay * e)
        in_turbulent *= stay_turbulent
        in_turbulent += left
        if i % 16 == 15:
            both = (in_calm + in_turbulent).sum(0)
            total += np.log(both)
            in_calm /= both
            in_turbulent /= both
    return total


def log_likelihoods(returns: np.ndarray, calm: np.ndarray, turbulent: np.ndarray, stay_calm: np.ndarray, stay_turbulent: np.ndarray) -> np.ndarray:
    """Log-likelihood of the returns for many parameters at once, whose shapes may differ as NumPy allows.

    Densities are taken relative to the turbulent state's, which no large return brings to zero. For few parameters,
    each part of the series is worked through from both states, and the parts are then put together.
    """
    squares = returns * returns
    shape = np.broadcast_shapes(*(np.shape(x) for x in (calm, turbulent, stay_calm, stay_turbulent)))
    total = -len(returns) * (np.log(turbulent) + 0.5 * np.log(2 * np.pi)) - 0.5 * squares.sum() / turbulent**2
    model = [x[..., None] for x in (turbulent / calm, 0.5 / turbulent**2 - 0.5 / calm**2, stay_calm, stay_turbulent)]
    parts = PARTS if np.prod(shape) <= FEW else 1
    alone = 1 + (len(squares) - 1) % parts if parts > 1 else len(squares)
    calm_now, turbulent_now = np.full((1, *shape, 1), 0.5), np.full((1, *shape, 1), 0.5)
    calm_now *= model[0] * np.exp(model[1] * squares[0])
    total = total + _advance(calm_now, turbulent_now, squares[1:alone, None], *model)[..., 0]
    x, y = calm_now[0, ..., 0], turbulent_now[0, ..., 0]
    if alone < len(squares):
        to_calm, to_turbulent = np.zeros((2, *shape, parts)), np.zeros((2, *shape, parts))
        to_calm[0] = to_turbulent[1] = 1.0
        total += _advance(to_calm, to_turbulent, squares[alone:].reshape(parts, -1).T, *model).sum(-1)
        for k in range(parts):
            x, y = x * to_calm[0, ..., k] + y * to_calm[1, ..., k], x * to_turbulent[0, ..., k] + y * to_turbulent[1, ..., k]
            both = x + y
            total += np.log(both)
            x, y = x / both, y / both
    return total + np.log(x + y)


def _parameters(points: np.ndarray) -> tuple[np.ndarray, ...]:
    """Both deviations and both probabilities of lasting, from their logarithms and log-odds."""
    return np.exp(points[:, 0]), np.exp(points[:, 1]), 1 / (1 + np.exp(-points[:, 2])), 1 / (1 + np.exp(-points[:, 3]))


def _mesh(axes: list[np.ndarray]) -> np.ndarray:
    return np.stack([x.ravel() for x in np.meshgrid(*axes, indexing="ij")], 1)


_AXES = np.eye(4)
_PAIRS = np.triu_indices(4, 1)
#: Each point itself, its neighbours on both sides along each axis, and those along two axes at once.
_NEAR = APART * np.vstack((np.zeros((1, 4)), _AXES, -_AXES, _AXES[_PAIRS[0]] + _AXES[_PAIRS[1]]))


def _uphill(centres: np.ndarray, found: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Points to try next for each centre: Newton's step, damped more and more. ``found`` has the values at ``_NEAR``."""
    at, up, down = found[:, :1], found[:, 1:5], found[:, 5:9]
    slope = (up - down) / (2 * APART)
    bend = np.zeros((len(centres), 4, 4))
    bend[:, range(4), range(4)] = (up + down - 2 * at) / APART**2
    bend[:, _PAIRS[0], _PAIRS[1]] = (found[:, 9:] - up[:, _PAIRS[0]] - up[:, _PAIRS[1]] + at) / APART**2
    bend[:, _PAIRS[1], _PAIRS[0]] = bend[:, _PAIRS[0], _PAIRS[1]]
    # What would leave the allowed range stays where it is.
    free = ~(((centres <= low) & (slope < 0)) | ((centres >= high) & (slope > 0)))
    bend *= free[:, :, None] & free[:, None]
    curves, ways = np.linalg.eigh(bend)
    along = np.einsum("kij,ki->kj", ways, slope * free)
    steps = np.einsum("kij,kdj->kdi", ways, along[:, None] / (np.abs(curves)[:, None] + DAMPING[:, None]))
    return np.clip(centres[:, None] + np.clip(steps, -2.0, 2.0), low, high)


def fit(returns: np.ndarray) -> tuple[float, float, float, float] | None:
    """calm_sd, turbulent_sd, stay_calm and stay_turbulent of greatest likelihood; None for only zeros.

    The likeliest deviations lie on both sides of the root mean square return, so that a grid can span
    all of them. Its best points that lie apart are then followed uphill by Newton's method.
    """
    scale = float(np.sqrt(np.mean(returns**2)))
    if scale == 0:
        return None
    unit = returns / scale
    low = np.array([np.log(LEAST_CALM), 0.0, -MOST_ODDS, -MOST_ODDS])
    high = np.array([0.0, max(np.log(np.abs(unit).max()), 1e-9), MOST_ODDS, MOST_ODDS])
    odds = np.array([-MOST_ODDS, -4, -2, -0.5, 1, 2.5, 4, 6, MOST_ODDS])
    points = _mesh([np.linspace(low[0], high[0], COARSE[0]), np.linspace(low[1], high[1], COARSE[1]), odds, odds])
    # Deviations vary along the first axis and probabilities along the second.
    calm, turbulent, stay_calm, stay_turbulent = (x.reshape(-1, len(odds) ** 2) for x in _parameters(points))
    found = log_likelihoods(unit, calm[:, :1], turbulent[:, :1], stay_calm[:1], stay_turbulent[:1]).ravel()
    first = np.array([-low[0] / (COARSE[0] - 1), high[1] / (COARSE[1] - 1), 1.5, 1.5])
    best: list[int] = []
    for i in np.argsort(-found):
        if all((np.abs(points[i] - points[j]) > 1.2 * first).any() for j in best):
            best.append(i)
        if len(best) == STARTS:
            break
    centres, reached, going = points[best], found[best], np.arange(len(best))
    for _ in range(ROUNDS):
        near = centres[going, None] + _NEAR
        tried = _uphill(centres[going], log_likelihoods(unit, *_parameters(near.reshape(-1, 4))).reshape(len(going), -1), low, high)
        found = log_likelihoods(unit, *_parameters(tried.reshape(-1, 4))).reshape(len(going), -1)
        step, gain = found.argmax(1), found.max(1) - reached[going]
        better = gain > 0
        centres[going[better]], reached[going[better]] = tried[better, step[better]], found.max(1)[better]
        going = going[gain > LEAST_GAIN]
        if not len(going):
            break
    calm_sd, turbulent_sd, stays_calm, stays_turbulent = (float(p[0]) for p in _parameters(centres[[reached.argmax()]]))
    return calm_sd * scale, turbulent_sd * scale, stays_calm, stays_turbulent


def likeliest_states(returns: np.ndarray, calm: float, turbulent: float, stay_calm: float, stay_turbulent: float) -> np.ndarray:
    """The most probable whole sequence of states: True where a return is turbulent."""
    with np.errstate(divide="ignore"):
        cc, ct, tc, tt = np.log([stay_calm, 1 - stay_calm, 1 - stay_turbulent, stay_turbulent]).tolist()
    # How much likelier each return is in the calm state than in the turbulent one.
    lead = (np.log(turbulent / calm) + returns**2 * (0.5 / turbulent**2 - 0.5 / calm**2)).tolist()
    n = len(returns)
    from_turbulent = np.zeros((n, 2), bool)
    in_calm, in_turbulent = lead[0], 0.0
    for i in range(1, n):
        from_turbulent[i] = in_turbulent + tc > in_calm + cc, in_turbulent + tt > in_calm + ct
        in_calm, in_turbulent = max(in_calm + cc, in_turbulent + tc) + lead[i], max(in_calm + ct, in_turbulent + tt)
    states = np.zeros(n, bool)
    states[-1] = in_turbulent > in_calm
    for i in range(n - 1, 0, -1):
        states[i - 1] = from_turbulent[i, int(states[i])]
    return states
