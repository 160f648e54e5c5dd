"""Dense and sparse linear algebra on model moments.

Inputs here are aggregates sized by the number of features (players), never
by the number of observations: a sparse symmetric Gram matrix, a few vectors
and scalars.  NumPy is the only dependency.
"""

from __future__ import annotations

import math

import numpy as np


class SymmetricSparse:
    """A symmetric matrix stored as its upper triangle, each entry once (i <= j).

    An entry takes 16 bytes: two 32-bit places and its value.  `with_values` gives another
    matrix that shares the places.
    """

    block = 1 << 20  #: Entries multiplied at a time, so that products need little memory of their own.

    def __init__(self, rows: np.ndarray, cols: np.ndarray, values: np.ndarray, size: int):
        self.size = int(size)
        self.rows = np.asarray(rows, np.int32)
        self.cols = np.asarray(cols, np.int32)
        self.values = np.asarray(values, np.float64)
        on = self.rows == self.cols
        self.diagonal = np.bincount(self.rows[on], self.values[on], self.size)

    def with_values(self, values: np.ndarray) -> SymmetricSparse:
        """The matrix with these values at the same places."""
        return SymmetricSparse(self.rows, self.cols, values, self.size)

    def matvec(self, x: np.ndarray) -> np.ndarray:
        """G @ x for one vector, or G @ X.T row-wise for a 2-D array of vectors."""
        if x.ndim == 2:
            return np.stack([self.matvec(v) for v in x])
        out = -self.diagonal * x  # counted in both directions below
        for start in range(0, len(self.values), self.block):
            part = slice(start, start + self.block)
            rows, cols, values = self.rows[part], self.cols[part], self.values[part]
            out += np.bincount(rows, values * x[cols], self.size)
            out += np.bincount(cols, values * x[rows], self.size)
        return out

    def merged(self, group: np.ndarray, size: int) -> np.ndarray:
        """The dense matrix after the rows and columns of each group have been added up."""
        half = np.bincount(group[self.rows] * size + group[self.cols], self.values, size * size).reshape(size, size)
        return half + half.T - np.diag(np.bincount(group, self.diagonal, size))

    def dense(self) -> np.ndarray:
        out = np.zeros((self.size, self.size))
        for start in range(0, len(self.values), self.block):
            part = slice(start, start + self.block)
            rows, cols, values = self.rows[part], self.cols[part], self.values[part]
            np.add.at(out, (rows, cols), values)
            apart = rows != cols
            np.add.at(out, (cols[apart], rows[apart]), values[apart])
        return out


def multishift_cg(matvec, rhs: np.ndarray, shifts, tol: float = 1e-10, max_iter: int | None = None):
    """Solve (A + s I) x = rhs for every shift s with one Krylov sequence.

    A must be symmetric positive semi-definite and every shift positive, so
    every shifted system is positive definite.  The smallest shift is the
    base system; the others reuse its residuals (multi-shift conjugate
    gradients), so a whole penalty path costs about as much as its hardest
    point.  Returns an array of shape (len(shifts), n); raises ArithmeticError if a
    system does not reach the tolerance within max_iter steps.
    """
    shifts = np.asarray(shifts, dtype=np.float64)
    n = rhs.shape[0]
    base = float(shifts.min())
    sigma = shifts - base
    count = len(shifts)
    x = np.zeros((count, n))
    bnorm = float(np.linalg.norm(rhs))
    if bnorm == 0.0:
        return x
    r = rhs.astype(np.float64).copy()
    pb = r.copy()
    p = np.tile(r, (count, 1))
    zeta = np.ones(count)
    zeta_old = np.ones(count)
    alpha_old, beta_old = 1.0, 0.0
    rr = float(r @ r)
    active = np.ones(count, dtype=bool)
    limit = max_iter if max_iter is not None else 20 * n + 1000
    for _ in range(limit):
        ap = matvec(pb) + base * pb
        alpha = rr / float(pb @ ap)
        a = active
        denom = alpha * beta_old * (zeta_old[a] - zeta[a]) + zeta_old[a] * alpha_old * (1.0 + sigma[a] * alpha)
        zeta_new = zeta[a] * zeta_old[a] * alpha_old / denom
        alpha_s = alpha * zeta_new / zeta[a]
        x[a] += alpha_s[:, None] * p[a]
        r = r - alpha * ap
        rr_new = float(r @ r)
        beta = rr_new / rr
        beta_s = beta * (zeta_new / zeta[a]) ** 2
        p[a] = zeta_new[:, None] * r[None, :] + beta_s[:, None] * p[a]
        pb = r + beta * pb
        zeta_old[a] = zeta[a]
        zeta[a] = zeta_new
        alpha_old, beta_old, rr = alpha, beta, rr_new
        rnorm = math.sqrt(rr)
        active = active & (np.abs(zeta) * rnorm > tol * bnorm)
        if not active.any():
            return x
    raise ArithmeticError(f"no solution within {tol:g} after {limit} steps; a larger penalty converges faster")


def semidefinite_cholesky(gram: np.ndarray, tol: float = 1e-10, block: int = 64, overwrite: bool = False):
    """In-order Cholesky of a positive semi-definite matrix that skips columns
    which depend on earlier ones.

    Returns (L, keep): L is lower triangular with zero columns where keep is
    False, and L[keep][:, keep] is the Cholesky factor of gram[keep][:, keep].
    Blocked: each panel is brought up to date with one matrix product, only
    its diagonal block is factored column by column (where the skip decisions
    are made), and the rows below follow from one product with the inverse of
    the block's kept factor.  With `overwrite` the factor takes the place of `gram`,
    whose columns are each read once, before theirs of the factor are written.
    """
    n = gram.shape[0]
    L = gram if overwrite else np.zeros_like(gram, dtype=np.float64)
    keep = np.zeros(n, dtype=bool)
    scale = np.diag(gram).astype(np.float64)
    for b in range(0, n, block):
        e = min(b + block, n)
        w = e - b
        panel = gram[b:, b:e] - L[b:, :b] @ L[b:e, :b].T
        L[:, b:e] = 0.0
        diag = panel[:w].copy()
        for j in range(w):
            c = b + j
            d = diag[j, j]
            if scale[c] <= 0.0 or d <= tol * scale[c]:
                continue
            keep[c] = True
            col = diag[j:, j] / math.sqrt(d)
            L[c:e, c] = col
            if j + 1 < w:
                diag[j + 1 :, j + 1 :] -= np.outer(col[1:], col[1:])
        kept = np.flatnonzero(keep[b:e])
        if e < n and len(kept):
            factor = L[b:e, b:e][np.ix_(kept, kept)]
            L[e:, b + kept] = panel[w:, kept] @ lower_triangular_inverse(factor).T
    return L, keep


def lower_triangular_inverse(L: np.ndarray, leaf: int = 256) -> np.ndarray:
    """Inverse of a non-singular lower-triangular matrix by recursive 2x2
    blocks, so nearly all the work is matrix products:
    [[A, 0], [B, C]]^-1 = [[A^-1, 0], [-C^-1 B A^-1, C^-1]]."""
    n = L.shape[0]
    if n <= leaf:
        return np.linalg.inv(L)
    h = n // 2
    out = np.zeros_like(L, dtype=np.float64)
    out[:h, :h] = lower_triangular_inverse(L[:h, :h], leaf)
    out[h:, h:] = lower_triangular_inverse(L[h:, h:], leaf)
    out[h:, :h] = -(out[h:, h:] @ (L[h:, :h] @ out[:h, :h]))
    return out


def student_t_two_sided_p(t: np.ndarray, df: float, nodes: int = 200) -> np.ndarray:
    """P(|T| >= |t|) for Student's t with df degrees of freedom.

    With T = sqrt(df) tan(angle) the density becomes a power of the cosine on a
    finite interval, which is integrated from |t| on by Gauss-Legendre quadrature.
    The interval ends where the power has fallen by a factor of at least e**80.
    """
    begin = np.arctan(np.abs(np.asarray(t, dtype=np.float64)) / math.sqrt(df))
    end = np.minimum(np.sqrt(begin**2 + 160.0 / df), math.pi / 2)
    points, weights = np.polynomial.legendre.leggauss(nodes)
    half = (end - begin)[..., None] / 2
    angles = begin[..., None] + half * (points + 1.0)
    power = np.exp((df - 1.0) / 2 * np.log1p(-np.minimum(np.sin(angles) ** 2, 1.0 - 1e-300 - 1e-16)))
    if df > 1e6:  # the difference of the two log-gammas would cancel
        log_scale = 0.5 * math.log(df / 2) - 0.25 / df
    else:
        log_scale = math.lgamma((df + 1) / 2) - math.lgamma(df / 2)
    total = 2.0 / math.sqrt(math.pi) * math.exp(log_scale) * (half * weights * power).sum(axis=-1)
    return np.minimum(total, 1.0)
