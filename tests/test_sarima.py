"""The seasonal model kernel on simulated series."""

import numpy as np

from basketcpi.operators import sarima as S


def simulate(rng, n, phi, theta, stheta, burn=100):
    total = n - S.DIFF_LAG + burn
    e = rng.standard_normal(total + S.DIFF_LAG)
    w = np.zeros(total + S.DIFF_LAG)
    for t in range(S.DIFF_LAG, total + S.DIFF_LAG):
        w[t] = phi * w[t - 1] + e[t] + theta * e[t - 1] + stheta * e[t - 12] + theta * stheta * e[t - 13]
    w = w[S.DIFF_LAG + burn:]
    y = np.zeros(n)
    y[: S.DIFF_LAG] = 100 + rng.standard_normal(S.DIFF_LAG)
    for t in range(S.DIFF_LAG, n):
        y[t] = w[t - S.DIFF_LAG] + y[t - 1] + y[t - 12] - y[t - 13]
    return y


def test_recovers_parameters_and_band_coverage():
    rng = np.random.default_rng(11)
    series = [simulate(rng, 240, 0.5, 0.3, -0.6) for _ in range(200)]
    y, n = S.pad(series)
    phi, theta, stheta, sigma2, ok = S.fit(y, n)
    assert ok.all()
    assert abs(np.median(phi) - 0.5) < 0.1
    assert abs(np.median(theta) - 0.3) < 0.1
    assert abs(np.median(stheta) + 0.6) < 0.1
    y2, n2 = S.pad([s[:228] for s in series])
    p = S.fit(y2, n2)
    f, lo, up = S.forecast(y2, n2, *p[:4], steps=12)
    actual = np.array([s[228:240] for s in series])
    coverage = np.mean((actual >= lo) & (actual <= up))
    assert 0.9 < coverage < 0.99


def test_fit_never_worse_than_zero_model():
    rng = np.random.default_rng(3)
    series = [simulate(rng, L, 0.2, -0.4, -0.3) for L in (18, 19, 25, 26, 27, 40, 66, 80)]
    y, n = S.pad(series)
    phi, theta, stheta, sigma2, ok = S.fit(y, n)
    w, m = S.difference(y, n)
    zero_sigma2 = (w * w).sum(axis=1) / m
    assert ok.all() and (sigma2 <= zero_sigma2 + 1e-12).all()


def test_result_does_not_depend_on_batch():
    rng = np.random.default_rng(5)
    series = [simulate(rng, L, 0.5, 0.3, -0.6) for L in (18, 22, 30, 54, 72)]
    y, n = S.pad(series)
    together = S.fit(y, n)
    for i, s in enumerate(series):
        alone = S.fit(*S.pad([s]))
        assert [a[0] for a in alone[:4]] == [t[i] for t in together[:4]]


def test_zero_coefficients_have_closed_form():
    rng = np.random.default_rng(9)
    s = simulate(rng, 40, 0.5, 0.3, -0.6)
    y, n = S.pad([s])
    w, m = S.difference(y, n)
    sigma2 = (w * w).sum() / m[0]
    zero = np.zeros(1)
    f, lo, up = S.forecast(y, n, zero, zero, zero, np.array([sigma2]), steps=12)
    N = len(s)
    expected = [s[N + h - 13] + s[N - 1] - s[N - 13] for h in range(1, 13)]
    assert np.allclose(f[0], expected, atol=1e-9)
    assert np.allclose(up[0] - f[0], 1.959964 * np.sqrt(sigma2) * np.sqrt(np.arange(1, 13)))


def test_constant_and_seasonal_trend_series_continue_exactly():
    const = np.full(36, 104.25)
    t = np.arange(36)
    pattern = np.array([3, -1, 4, 1, -5, 9, -2, 6, -5, 3, 5, -8])
    trend = 100 + 2 * t + pattern[t % 12]
    y, n = S.pad([const, trend.astype(float)])
    phi, theta, stheta, sigma2, ok = S.fit(y, n)
    f, lo, up = S.forecast(y, n, phi, theta, stheta, sigma2, steps=12)
    assert np.allclose(f[0], 104.25) and np.allclose(up[0] - lo[0], 0.0)
    future = 100 + 2 * np.arange(36, 48) + pattern[np.arange(36, 48) % 12]
    assert np.allclose(f[1], future) and np.allclose(up[1] - lo[1], 0.0)


def test_overflowing_series_fails_alone():
    rng = np.random.default_rng(1)
    good = simulate(rng, 60, 0.5, 0.3, -0.6)
    bad = good.copy()
    bad[30] = 1e308
    y, n = S.pad([good, bad, good])
    phi, theta, stheta, sigma2, ok = S.fit(y, n)
    assert ok[0] and ok[2] and not ok[1]
    assert phi[0] == phi[2]


def test_short_series_do_not_explode():
    # Made-up short series with a late jump, to which a growing model would fit best.
    rng = np.random.default_rng(4)
    series = [100 + rng.normal(size=n).cumsum() + np.where(np.arange(n) > n - 4, 2.0 ** np.arange(n) / 2.0 ** (n - 4), 0) for n in range(18, 40)]
    y, n = S.pad(series)
    phi, theta, stheta, sigma2, ok = S.fit(y, n)
    mean, _, _ = S.forecast(y, n, phi, theta, stheta, sigma2, 12)
    assert ok.all() and (np.abs([phi, theta, stheta]) < 1).all()
    assert np.abs(mean - 100).max() < 500
