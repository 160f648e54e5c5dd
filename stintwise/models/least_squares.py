"""Weighted least squares for adjusted plus-minus, with inference.

Every net-model row holds five +1 and five -1 indicators, so the columns of
each connected group of players sum to zero and the fit is never identified.
One player (the anchor) is fixed at 0.  Columns that still depend on earlier
ones are found by an in-order semi-definite Cholesky pass; a coefficient is
reported only when it is identified, i.e. no remaining dependency involves
it, so the reported values do not depend on column order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stintwise.models.linalg import lower_triangular_inverse, semidefinite_cholesky, student_t_two_sided_p
from stintwise.models.moments import Moments

ALIAS_TOLERANCE = 1e-10
IDENTIFIED_TOLERANCE = 1e-7


@dataclass
class LeastSquaresFit:
    names: np.ndarray
    estimate: np.ndarray  # NaN where not identified; 0 for the anchor
    std_error: np.ndarray
    t_value: np.ndarray
    p_value: np.ndarray
    intercept: float
    df: int


def weighted_least_squares(m: Moments, anchor: str) -> LeastSquaresFit:
    """Least squares of label on intercept + features, anchor fixed at 0."""
    names = np.asarray(m.names)
    hits = np.flatnonzero(names == anchor)
    if len(hits) == 0:
        raise ValueError(f"anchor {anchor!r} is not a feature of the model rows")
    a = int(hits[0])
    free = np.array([j for j in range(len(names)) if j != a], dtype=np.int64)
    p = len(free)
    # The intercept takes the anchor's place in front, so that one matrix is enough.
    G = m.gram.dense()
    G[1 : a + 1] = G[:a].copy()
    G[:, 1 : a + 1] = G[:, :a].copy()
    G[0, 0] = m.sw
    G[0, 1:] = G[1:, 0] = m.sx[free]
    g = np.concatenate([[m.sy], m.sxy[free]])

    L, keep = semidefinite_cholesky(G, tol=ALIAS_TOLERANCE, overwrite=True)
    S = np.flatnonzero(keep)
    N = np.flatnonzero(~keep)
    Ls = L[np.ix_(S, S)]
    aliased = L[np.ix_(N, S)].T  # the factor's rows of N are Ls^-1 G[S, N]
    del G, L
    Linv = lower_triangular_inverse(Ls)
    del Ls
    beta = Linv.T @ (Linv @ g[S])
    inv_diag = np.einsum("ij,ij->j", Linv, Linv)

    identified = np.ones(len(S), dtype=bool)
    if len(N):
        alias = Linv.T @ aliased
        identified = ~np.any(np.abs(alias) > IDENTIFIED_TOLERANCE, axis=1)

    df = int(m.rows - len(S))
    rss = max(float(m.syy - beta @ g[S]), 0.0)
    sigma2 = rss / df if df > 0 else np.nan

    full_est = np.full(p + 1, np.nan)
    full_se = np.full(p + 1, np.nan)
    full_est[S] = np.where(identified, beta, np.nan)
    full_se[S] = np.where(identified, np.sqrt(sigma2 * inv_diag), np.nan)

    estimate = np.full(len(names), np.nan)
    se = np.full(len(names), np.nan)
    estimate[free] = full_est[1:]
    se[free] = full_se[1:]
    estimate[a] = 0.0
    with np.errstate(divide="ignore", invalid="ignore"):
        t = estimate / se
    pv = np.full(len(names), np.nan)
    ok = np.isfinite(t)
    if ok.any() and df > 0:
        pv[ok] = student_t_two_sided_p(t[ok], float(df))
    t[~ok] = np.nan
    return LeastSquaresFit(names, estimate, se, t, pv, float(full_est[0]), df)


def smallest_least_squares(m: Moments) -> tuple[np.ndarray, float]:
    """Ratings and intercept of the least-squares fit with the smallest sum of squared ratings.

    One solution comes from the columns that do not depend on earlier ones; each
    dependent column gives a direction along which the fit stays equally good, and
    the ratings' share of these directions is taken out."""
    p = m.size
    gram = np.empty((p + 1, p + 1))
    gram[0, 0] = m.sw
    gram[0, 1:] = gram[1:, 0] = m.sx
    gram[1:, 1:] = m.gram.dense()
    factor, keep = semidefinite_cholesky(gram, tol=ALIAS_TOLERANCE, overwrite=True)
    kept, rest = np.flatnonzero(keep), np.flatnonzero(~keep)
    dependent = factor[np.ix_(rest, kept)].T
    factor = factor[np.ix_(kept, kept)]
    del gram
    inverse = lower_triangular_inverse(factor)
    solution = np.zeros(p + 1)
    solution[kept] = inverse.T @ (inverse @ np.concatenate([[m.sy], m.sxy])[kept])
    if len(rest):
        free = np.zeros((p + 1, len(rest)))
        free[rest, np.arange(len(rest))] = 1.0
        free[kept] = -inverse.T @ dependent
        solution -= free @ np.linalg.lstsq(free[1:], solution[1:], rcond=None)[0]
    return solution[1:], float(solution[0])
