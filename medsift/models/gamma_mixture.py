"""Two-component gamma mixture prior for a Poisson rate (DuMouchel, 1999)."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from medsift.models.convergence import steps


class GammaMixture(NamedTuple):
    """Mixture parameters. The last axis indexes components; any leading axis indexes pairs."""

    shape: np.ndarray
    rate: np.ndarray
    weight: np.ndarray


# Initial values recommended by DuMouchel.
DEFAULT_PRIOR = GammaMixture(
    np.array([0.2, 2.0]), np.array([0.1, 4.0]), np.array([1 / 3, 2 / 3])
)


def log_joint(
    prior: GammaMixture, observed: np.ndarray, expected: np.ndarray
) -> np.ndarray:
    """Return the joint log-probability of each component and observed count."""
    n, e = observed[:, None], expected[:, None]
    return (
        np.log(prior.weight)
        + _log_gamma(prior.shape + n)
        - _log_gamma(prior.shape)
        - _log_gamma(n + 1)
        - prior.shape * np.log1p(e / prior.rate)
        - n * np.log1p(prior.rate / e)
    )


def posterior(
    prior: GammaMixture, observed: np.ndarray, expected: np.ndarray
) -> GammaMixture:
    """Return the posterior distribution of each pair's true observed-to-expected ratio."""
    log_probs = log_joint(prior, observed, expected)
    weight = np.exp(log_probs - np.logaddexp.reduce(log_probs, axis=1, keepdims=True))
    return GammaMixture(
        prior.shape + observed[:, None], prior.rate + expected[:, None], weight
    )


def summarize_mixtures(
    mixtures: GammaMixture, levels: Sequence[float], num_points: int = 128
) -> list[np.ndarray]:
    """Return each mixture's geometric mean followed by its quantiles, accurate to about 0.5%.

    The density is integrated in log space over a grid with ``num_points`` points per component.
    """
    shape, rate, weight = (values[:, :, None] for values in mixtures)
    low = -5 / np.sqrt(shape) - 5 / shape
    high = np.log1p(5 / np.sqrt(shape) + 8 / shape)
    grid = np.log(shape / rate) + low + (high - low) * np.linspace(0, 1, num_points)
    grid = np.sort(grid.reshape(len(grid), 1, -1))
    log_density = (
        shape * (grid + np.log(rate)) - rate * np.exp(grid) - _log_gamma(shape)
    )
    density = (weight * np.exp(log_density)).sum(axis=1)
    grid = grid[:, 0]
    width = np.diff(grid)
    mass = (density[:, 1:] + density[:, :-1]) * width
    mass /= mass.sum(axis=1, keepdims=True)
    cdf = mass.cumsum(axis=1)
    log_stats = [(mass * (grid[:, 1:] - width / 2)).sum(axis=1)]
    for level in levels:
        cell = np.arange(len(grid)), (cdf < level).sum(axis=1)
        log_stats.append(
            grid[:, 1:][cell] - width[cell] * (cdf[cell] - level) / mass[cell]
        )
    return [np.exp(values) for values in log_stats]


def fit_prior(
    observed: np.ndarray, expected: np.ndarray, num_pairs: np.ndarray
) -> GammaMixture:
    """Fit the prior by maximum likelihood, zero-truncated because zero counts are not observed.

    Weak regularization towards ``DEFAULT_PRIOR`` keeps the fit finite when there are few pairs.
    """

    def unpack(params: np.ndarray) -> GammaMixture:
        values = np.exp(params)
        return GammaMixture(
            values[:2], values[2:4], np.array([values[4], 1]) / (values[4] + 1)
        )

    shape, rate, weight = DEFAULT_PRIOR
    initial = np.log([*shape, *rate, weight[0] / weight[1]])

    def loss(params: np.ndarray) -> float:
        prior = unpack(params)
        p_nonzero = (
            -np.expm1(-prior.shape * np.log1p(expected[:, None] / prior.rate))
            @ prior.weight
        )
        log_probs = log_joint(prior, observed, expected)
        log_lik = np.logaddexp.reduce(log_probs, axis=1) - np.log(p_nonzero)
        return (np.sum((params - initial) ** 2) / 2 - num_pairs @ log_lik) / (
            num_pairs.sum() + 1
        )

    return unpack(_minimize(loss, initial))


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, indices = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct])[indices].reshape(
        values.shape
    )


def _minimize(loss: Callable[[np.ndarray], float], params: np.ndarray) -> np.ndarray:
    """Minimize ``loss`` using BFGS with numerical gradients and steps capped at one unit."""
    identity = np.eye(len(params))

    def gradient(x: np.ndarray) -> np.ndarray:
        return (
            np.array([loss(x + delta) - loss(x - delta) for delta in identity * 1e-5])
            / 2e-5
        )

    inv_hessian = identity
    grad = gradient(params)
    current_loss = loss(params)
    for _ in steps("The gamma mixture"):
        step = -inv_hessian @ grad
        step /= max(1, np.abs(step).max())
        while np.abs(step).max() > 1e-5 and not loss(params + step) < current_loss:
            step /= 2
        if np.abs(step).max() <= 1e-5:
            break
        params = params + step
        grad_diff = gradient(params) - grad
        grad = grad + grad_diff
        current_loss = loss(params)
        if grad_diff @ step > 0:
            factor = identity - np.outer(step, grad_diff) / (grad_diff @ step)
            inv_hessian = factor @ inv_hessian @ factor.T + np.outer(step, step) / (
                grad_diff @ step
            )
    return params
