"""Plain NumPy solvers of the elastic-net objectives, used as brute-force checks.

They minimise the stated objectives directly (coordinate descent for least
squares, accelerated proximal gradient for the logistic loss) and are run to
a far tighter tolerance than the checks need.
"""

from __future__ import annotations

import numpy as np


def soft(v: float, t: float) -> float:
    return np.sign(v) * max(abs(v) - t, 0.0)


def elastic_net_linear(x: np.ndarray, y: np.ndarray, reg: float, l1: float, iters: int = 20000) -> tuple[float, np.ndarray]:
    """Intercept and weights minimising the standardised least-squares objective.

    (1/2n) sum (y/sy - c - sum b_j x_j/s_j)^2 + (reg/sy)(l1 |b|_1 + (1-l1)/2 |b|^2)
    with population standard deviations; w_j = b_j sy / s_j.
    """
    n, d = x.shape
    mx, my = x.mean(axis=0), y.mean()
    sx, sy = x.std(axis=0), y.std()
    active = sx > 0
    z = np.zeros_like(x)
    z[:, active] = (x[:, active] - mx[active]) / sx[active]
    t = (y - my) / sy
    lam = reg / sy
    b = np.zeros(d)
    r = t.copy()
    for _ in range(iters):
        delta = 0.0
        for j in np.flatnonzero(active):
            old = b[j]
            rho = z[:, j] @ r / n + old
            b[j] = soft(rho, lam * l1) / (1.0 + lam * (1 - l1))
            if b[j] != old:
                r -= z[:, j] * (b[j] - old)
                delta = max(delta, abs(b[j] - old))
        if delta < 1e-14:
            break
    w = np.zeros(d)
    w[active] = b[active] * sy / sx[active]
    return float(my - w @ mx), w


def elastic_net_logistic(x: np.ndarray, y: np.ndarray, reg: float, l1: float, iters: int = 200000) -> tuple[float, np.ndarray]:
    """Intercept and weights minimising the standardised logistic objective.

    mean log-loss of y under p = 1/(1+exp(-(c + sum b_j x_j/s_j)))
    + reg (l1 |b|_1 + (1-l1)/2 |b|^2), sample standard deviations, w_j = b_j / s_j.
    """
    n, d = x.shape
    s = x.std(axis=0, ddof=1)
    active = s > 0
    z = np.zeros_like(x)
    z[:, active] = x[:, active] / s[active]
    # Centre for conditioning; the intercept absorbs the shift exactly.
    m = z.mean(axis=0)
    zc = z - m
    a = np.column_stack([np.ones(n), zc])
    lip = 0.25 * np.linalg.eigvalsh(a.T @ a / n).max() + reg * (1 - l1)
    step = 1.0 / lip
    theta = np.zeros(d + 1)
    mom = theta.copy()
    tk = 1.0
    for _ in range(iters):
        margin = a @ mom
        p = 1.0 / (1.0 + np.exp(-margin))
        grad = a.T @ (p - y) / n
        grad[1:] += reg * (1 - l1) * mom[1:]
        nxt = mom - step * grad
        nxt[1:] = np.sign(nxt[1:]) * np.maximum(np.abs(nxt[1:]) - step * reg * l1, 0.0)
        nxt[1:][~active] = 0.0
        tk1 = (1 + np.sqrt(1 + 4 * tk * tk)) / 2
        mom = nxt + (tk - 1) / tk1 * (nxt - theta)
        if np.max(np.abs(nxt - theta)) < 1e-13:
            theta = nxt
            break
        theta, tk = nxt, tk1
    b = theta[1:]
    c = theta[0] - b @ m
    w = np.zeros(d)
    w[active] = b[active] / s[active]
    return float(c), w
