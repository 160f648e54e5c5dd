"""Weighted Gaussian ridge regression with standardised features.

With weights scaled to sum to one, C the weighted covariance of the features,
c their weighted covariance with the label and s_y the label's weighted
population standard deviation, the coefficients solve

    (C + (lambda / s_y) * diag(C)) b = c,    intercept = mean(y) - mean(x) . b

which is the penalised least-squares fit on standardised features with an
unpenalised intercept (Friedman, Hastie and Tibshirani, 2010).  A constant
feature gets 0.  Scaling all weights or reordering rows changes nothing.

The system is solved in its correlation form (R + k I) z = r with multi-shift
conjugate gradients on the sparse Gram matrix, so a whole penalty path costs
about one solve and the dense rank-one mean term is never materialised.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stintwise.models.linalg import multishift_cg
from stintwise.models.moments import Moments

CONSTANT_TOLERANCE = 1e-12


@dataclass
class RidgePath:
    names: np.ndarray
    lambdas: np.ndarray
    coefficients: np.ndarray  # (len(lambdas), len(names))
    intercepts: np.ndarray
    label_scale: float


def standardisation(m: Moments):
    """Weighted means, feature variances, covariances with the label, s_y."""
    W = m.sw
    mx = m.sx / W
    my = m.sy / W
    var = m.gram.diagonal / W - mx * mx
    cov = m.sxy / W - mx * my
    var_y = max(m.syy / W - my * my, 0.0)
    active = var > CONSTANT_TOLERANCE * np.maximum(m.gram.diagonal / W, 1e-300)
    return mx, my, var, cov, float(np.sqrt(var_y)), active


def lambda_grid(m: Moments, count: int = 100, min_ratio: float = 1e-4) -> np.ndarray:
    """Decreasing log-spaced penalties from the smallest one that zeroes every
    coefficient (taken at the 0.001 mixing limit of the ridge) down to
    min_ratio times it."""
    mx, my, var, cov, s_y, active = standardisation(m)
    if not active.any() or s_y == 0.0:
        return np.array([1.0])
    top = float(np.max(np.abs(cov[active]) / np.sqrt(var[active]))) / 0.001
    return np.exp(np.linspace(np.log(top), np.log(top * min_ratio), count))


def ridge_path(m: Moments, lambdas, tol: float = 1e-10) -> RidgePath:
    """Fit the ridge at every penalty in lambdas from one set of moments."""
    lambdas = np.atleast_1d(np.asarray(lambdas, dtype=np.float64))
    if np.any(lambdas <= 0):
        raise ValueError("ridge penalties must be positive")
    W = m.sw
    if not W > 0:
        raise ValueError("ridge fit needs a positive total weight")
    mx, my, var, cov, s_y, active = standardisation(m)
    coefs = np.zeros((len(lambdas), m.size))
    if active.any() and s_y > 0:
        # A constant feature is scaled to nothing, so its place stays 0 throughout.
        scale = np.where(active, 1.0 / np.sqrt(np.where(active, var, 1.0)), 0.0)

        def correlation_matvec(z):
            u = scale * z
            return scale * (m.gram.matvec(u) / W - mx * float(mx @ u))

        coefs = multishift_cg(correlation_matvec, scale * cov, lambdas / s_y, tol=tol) * scale
    intercepts = my - coefs @ mx
    return RidgePath(m.names, lambdas, coefs, intercepts, s_y)


def held_out_error(test: Moments, path: RidgePath) -> np.ndarray:
    """Weighted mean squared error of each fit of the path on the test moments."""
    B = path.coefficients
    a = path.intercepts
    gb = test.gram.matvec(B)  # (k, p)
    quad = np.einsum("kp,kp->k", B, gb)
    sse = (
        test.syy
        - 2.0 * a * test.sy
        - 2.0 * (B @ test.sxy)
        + a * a * test.sw
        + 2.0 * a * (B @ test.sx)
        + quad
    )
    return np.maximum(sse, 0.0) / test.sw


def effective_parameters(m: Moments, lambdas) -> np.ndarray:
    """How many parameters each ridge fit has in effect, without the intercept.

    The trace of C (C + (lambda / s_y) diag(C))^-1, from the eigenvalues of the correlation
    matrix of all features that vary: one dense matrix of players by players."""
    mx, _, var, _, s_y, active = standardisation(m)
    if not active.any() or s_y == 0.0:
        return np.zeros(len(lambdas))
    scale = 1.0 / np.sqrt(var[active])
    correlation = m.gram.dense()[np.ix_(active, active)] / m.sw - np.outer(mx[active], mx[active])
    values = np.linalg.eigvalsh(correlation * np.outer(scale, scale)).clip(0)
    return np.array([(values / (values + lam / s_y)).sum() for lam in lambdas])
