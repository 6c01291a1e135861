"""Seasonal ARIMA(1,1,1)x(0,1,1,12) fitting and forecasting, vectorised across series.

With ``w[t] = y[t] - y[t-1] - y[t-12] + y[t-13]`` the model is::

    w[t] = phi*w[t-1] + e[t] + theta*e[t-1] + Theta*e[t-12] + theta*Theta*e[t-13]

with ``e`` independent N(0, sigma^2), no constant and unconstrained
coefficients. Estimation is by conditional sum of squares (zero pre-sample
values) with Levenberg-Marquardt steps on analytic derivatives, starting from
zero coefficients and accepting only steps that lower the sum of squares, so
the fit is never worse than the all-zero model.

Every function works on a batch of series at once: a ``(B, N)`` matrix of
left-aligned values padded past each series' length. Time is the only Python
loop; each step is a vector operation over the batch. Each series stops
iterating at its own convergence, so its result does not depend on which other
series share its batch.
"""

from __future__ import annotations

import numpy as np

SEASON = 12
DIFF_LAG = SEASON + 1  # points consumed by the two differences
Z_95 = 1.959964


def pad(series: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Left-aligned ``(B, N)`` matrix (zero padded) and the lengths of the series."""
    lengths = np.array([len(s) for s in series], dtype=np.int64)
    width = int(lengths.max()) if len(series) else 0
    out = np.zeros((len(series), width), dtype=np.float64)
    for i, s in enumerate(series):
        out[i, : len(s)] = s
    return out, lengths


def difference(y: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Regular and seasonal differences ``w`` (``(B, N-13)``) and their lengths."""
    m = np.maximum(n - DIFF_LAG, 0)
    if y.shape[1] <= DIFF_LAG:
        return np.zeros((y.shape[0], 0)), m
    w = y[:, DIFF_LAG:] - y[:, DIFF_LAG - 1 : -1] - y[:, 1 : y.shape[1] - SEASON] + y[:, : y.shape[1] - DIFF_LAG]
    mask = np.arange(w.shape[1])[None, :] < m[:, None]
    return np.where(mask, w, 0.0), m


def time_sum(x: np.ndarray) -> np.ndarray:
    """Sum over time, left to right.

    A running sum adds the zero padding past a series' end exactly, so the
    result is the same whatever the width of the batch; NumPy's pairwise
    ``sum`` would group terms differently for different widths.
    """
    if x.shape[1] == 0:
        return np.zeros(x.shape[:1] + x.shape[2:])
    return np.cumsum(x, axis=1)[:, -1]


def _lag(x: np.ndarray, k: int, lag: int) -> np.ndarray:
    return x[:, k - lag] if k - lag >= 0 else 0.0


def residuals(w: np.ndarray, m: np.ndarray, phi, theta, stheta, with_grad: bool = False):
    """Conditional residuals ``e`` (and their derivatives) for per-series coefficients."""
    batch, width = w.shape
    e = np.zeros((batch, width))
    grads = (np.zeros((batch, width)), np.zeros((batch, width)), np.zeros((batch, width))) if with_grad else None
    cross = theta * stheta
    for k in range(width):
        live = k < m
        ek = (
            w[:, k]
            - phi * _lag(w, k, 1)
            - theta * _lag(e, k, 1)
            - stheta * _lag(e, k, SEASON)
            - cross * _lag(e, k, DIFF_LAG)
        )
        e[:, k] = np.where(live, ek, 0.0)
        if with_grad:
            da, db, dc = grads
            a = (-_lag(w, k, 1) - theta * _lag(da, k, 1) - stheta * _lag(da, k, SEASON) - cross * _lag(da, k, DIFF_LAG))
            b = (
                -_lag(e, k, 1) - stheta * _lag(e, k, DIFF_LAG)
                - theta * _lag(db, k, 1) - stheta * _lag(db, k, SEASON) - cross * _lag(db, k, DIFF_LAG)
            )
            c = (
                -_lag(e, k, SEASON) - theta * _lag(e, k, DIFF_LAG)
                - theta * _lag(dc, k, 1) - stheta * _lag(dc, k, SEASON) - cross * _lag(dc, k, DIFF_LAG)
            )
            da[:, k] = np.where(live, a, 0.0)
            db[:, k] = np.where(live, b, 0.0)
            dc[:, k] = np.where(live, c, 0.0)
    return e, grads


# Largest size of a coefficient. Beyond 1 the model has no stationary likelihood (phi), or a
# twin within that is as likely (theta, Theta), and a short series' forecasts can explode.
MAX_COEFFICIENT = 0.999


def fit(y: np.ndarray, n: np.ndarray, max_iter: int = 60, tol: float = 1e-10):
    """Estimate ``(phi, theta, Theta, sigma2, ok)`` for each series of the batch.

    The search stays where the model is stationary and invertible.
    """
    w, m = difference(y, n)
    batch = y.shape[0]
    params = np.zeros((batch, 3))
    with np.errstate(all="ignore"):
        e, _ = residuals(w, m, params[:, 0], params[:, 1], params[:, 2])
        ss = time_sum(e * e)
        lam = np.full(batch, 1e-3)
        active = (m > 0) & np.isfinite(ss) & (ss > 0.0)
        eye = np.eye(3)
        for _ in range(max_iter):
            if not active.any():
                break
            e, (da, db, dc) = residuals(w, m, params[:, 0], params[:, 1], params[:, 2], with_grad=True)
            jac = np.stack([da, db, dc], axis=2)  # (B, M, 3)
            hess = time_sum(jac[:, :, :, None] * jac[:, :, None, :])
            grad = time_sum(jac * e[:, :, None])
            diag = np.einsum("bii->bi", hess)
            damp = lam[:, None, None] * (diag[:, :, None] * eye + 1e-8 * eye)
            system = hess + damp
            ok_system = np.isfinite(system).all(axis=(1, 2)) & np.isfinite(grad).all(axis=1)
            system = np.where(ok_system[:, None, None], system, eye)
            # Pseudo-inverse: exact for regular systems and still defined when a
            # coefficient has no information (e.g. no lag-12 residual yet).
            step = -np.einsum("bij,bj->bi", np.linalg.pinv(system), np.where(ok_system[:, None], grad, 0.0))
            trial = np.clip(params + step, -MAX_COEFFICIENT, MAX_COEFFICIENT)
            e_new, _ = residuals(w, m, trial[:, 0], trial[:, 1], trial[:, 2])
            ss_new = time_sum(e_new * e_new)
            better = active & ok_system & np.isfinite(ss_new) & (ss_new < ss)
            gain = np.where(better, (ss - ss_new) / np.maximum(ss, 1e-300), 0.0)
            params = np.where(better[:, None], trial, params)
            ss = np.where(better, ss_new, ss)
            lam = np.where(better, lam / 3.0, lam * 4.0)
            converged = (better & (gain < tol)) | (lam > 1e12) | (ss <= 0.0)
            active = active & ~converged
        sigma2 = np.where(m > 0, ss / np.maximum(m, 1), np.nan)
    ok = (m > 0) & np.isfinite(params).all(axis=1) & np.isfinite(sigma2)
    return params[:, 0], params[:, 1], params[:, 2], sigma2, ok


def psi_weights(phi, theta, stheta, steps: int) -> np.ndarray:
    """MA(infinity) weights of the integrated model, ``(B, steps)``."""
    batch = np.shape(phi)[0]
    ar = np.zeros((batch, DIFF_LAG + 2))
    ar[:, 0] = 1.0
    ar[:, 1] = -(1.0 + phi)
    ar[:, 2] = phi
    ar[:, SEASON] += -1.0
    ar[:, SEASON + 1] += 1.0 + phi
    ar[:, SEASON + 2] += -phi
    ma = np.zeros((batch, max(steps, DIFF_LAG + 1)))
    ma[:, 0] = 1.0
    if ma.shape[1] > 1:
        ma[:, 1] = theta
    ma[:, SEASON] = stheta
    ma[:, SEASON + 1] = theta * stheta
    psi = np.zeros((batch, steps))
    for j in range(steps):
        acc = ma[:, j].copy()
        for i in range(1, min(j, ar.shape[1] - 1) + 1):
            acc -= ar[:, i] * psi[:, j - i]
        psi[:, j] = acc
    return psi


def forecast(y: np.ndarray, n: np.ndarray, phi, theta, stheta, sigma2, steps: int, z: float = Z_95):
    """Mean forecast and band for ``steps`` months after each series' end.

    Runs the model forward with future shocks at zero, then undoes both
    differences. Needs ``n >= 14`` (at least one differenced point).
    """
    batch = y.shape[0]
    w, m = difference(y, n)
    e, _ = residuals(w, m, phi, theta, stheta)
    rows = np.arange(batch)
    total = int(n.max()) + steps if batch else steps
    yy = np.zeros((batch, total))
    yy[:, : y.shape[1]] = y
    ww = np.zeros((batch, total))
    ee = np.zeros((batch, total))
    ww[:, DIFF_LAG : DIFF_LAG + w.shape[1]] = w
    ee[:, DIFF_LAG : DIFF_LAG + e.shape[1]] = e
    # Zero everything past each series' end so that padding never leaks in.
    past_end = np.arange(total)[None, :] >= n[:, None]
    yy = np.where(past_end, 0.0, yy)
    ww = np.where(past_end, 0.0, ww)
    ee = np.where(past_end, 0.0, ee)
    out = np.zeros((batch, steps))
    for h in range(steps):
        t = n + h
        w_next = (
            phi * ww[rows, t - 1] + theta * ee[rows, t - 1] + stheta * ee[rows, t - SEASON]
            + theta * stheta * ee[rows, t - DIFF_LAG]
        )
        y_next = w_next + yy[rows, t - 1] + yy[rows, t - SEASON] - yy[rows, t - DIFF_LAG]
        ww[rows, t] = w_next
        yy[rows, t] = y_next
        out[:, h] = y_next
    psi = psi_weights(phi, theta, stheta, steps)
    half = z * np.sqrt(np.maximum(sigma2, 0.0))[:, None] * np.sqrt(np.cumsum(psi * psi, axis=1))
    return out, out - half, out + half
