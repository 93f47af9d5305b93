import math

import numpy as np
import pytest

from patronage.operators import bgnbd, features, gamma_gamma
from patronage.sources.tables import read_customer_channels


def nelder_mead(f, x0, steps=0.5, iters=6000, tol=1e-14):
    """A plain Nelder-Mead minimiser, independent of the library's Newton search."""
    n = len(x0)
    simplex = [np.array(x0, float)] + [np.array(x0, float) + steps * np.eye(n)[i] for i in range(n)]
    values = [f(p) for p in simplex]
    for _ in range(iters):
        order = np.argsort(values)
        simplex = [simplex[i] for i in order]
        values = [values[i] for i in order]
        if abs(values[-1] - values[0]) < tol and max(np.max(np.abs(p - simplex[0])) for p in simplex) < 1e-9:
            break
        centroid = np.mean(simplex[:-1], axis=0)
        reflected = centroid + (centroid - simplex[-1])
        fr = f(reflected)
        if fr < values[0]:
            expanded = centroid + 2 * (centroid - simplex[-1])
            fe = f(expanded)
            simplex[-1], values[-1] = (expanded, fe) if fe < fr else (reflected, fr)
        elif fr < values[-2]:
            simplex[-1], values[-1] = reflected, fr
        else:
            contracted = centroid + 0.5 * (simplex[-1] - centroid)
            fc = f(contracted)
            if fc < values[-1]:
                simplex[-1], values[-1] = contracted, fc
            else:
                simplex = [simplex[0] + 0.5 * (p - simplex[0]) for p in simplex]
                values = [f(p) for p in simplex]
    best = int(np.argmin(values))
    return simplex[best], values[best]


def bgnbd_objective(rows, penalizer):
    x = np.array([r[0] for r in rows])
    tx = np.array([r[1] for r in rows])
    T = np.array([r[2] for r in rows])
    scale = T.max()
    tx, T = tx / scale, T / scale
    lg = np.vectorize(math.lgamma)

    def f(theta):
        r, alpha, a, b = np.exp(theta)
        c = lg(r + x) - math.lgamma(r) + r * math.log(alpha) + math.lgamma(a + b) + lg(b + x) - math.lgamma(b) - lg(a + b + x)
        u = -(r + x) * np.log(alpha + T)
        with np.errstate(divide="ignore", invalid="ignore"):
            w = np.log(a) - np.log(b + x - 1) - (r + x) * np.log(alpha + tx)
        ll = c + np.where(x > 0, np.logaddexp(u, w), u)
        return -ll.mean() + penalizer * float(np.sum(np.exp(theta) ** 2))

    return f, scale


def gamma_gamma_objective(rows, penalizer):
    x = np.array([r[0] for r in rows])
    m = np.array([r[3] for r in rows])
    lg = np.vectorize(math.lgamma)

    def f(theta):
        p, q, v = np.exp(theta)
        ll = lg(p * x + q) - lg(p * x) - math.lgamma(q) + q * math.log(v) + (p * x - 1) * np.log(m) + p * x * np.log(x) - (p * x + q) * np.log(x * m + v)
        return -ll.mean() + penalizer * float(np.sum(np.exp(theta) ** 2))

    return f


@pytest.fixture(scope="module")
def small_features(spark, data_dir):
    feats = features.cltv_features(read_customer_channels(spark, f"{data_dir}/sf0.001"))
    return feats.persist()


def test_bgnbd_fit_matches_brute_force(small_features):
    params, outcome = bgnbd.fit(small_features)
    rows = [
        (r.frequency, r.recency_cltv_week, r.T_weekly, r.monetary_cltv_avg)
        for r in small_features.collect()
        if r.frequency == int(r.frequency) and 0 <= r.recency_cltv_week <= r.T_weekly
    ]
    f, scale = bgnbd_objective(rows, 0.001)
    theta, best = nelder_mead(f, [0.1] * 4)
    ref = np.exp(theta)
    ref[1] *= scale
    assert outcome.converged and outcome.rows == len(rows)
    assert outcome.objective <= best + 1e-9
    assert np.allclose([params.r, params.alpha, params.a, params.b], ref, rtol=1e-3)


def test_gamma_gamma_fit_matches_brute_force(small_features):
    params, outcome = gamma_gamma.fit(small_features)
    rows = [
        (r.frequency, r.recency_cltv_week, r.T_weekly, r.monetary_cltv_avg)
        for r in small_features.collect()
        if r.frequency == int(r.frequency) and r.frequency > 0 and r.monetary_cltv_avg and r.monetary_cltv_avg > 0
    ]
    theta, best = nelder_mead(gamma_gamma_objective(rows, 0.01), [0.1] * 3)
    assert outcome.converged and outcome.rows == len(rows)
    assert outcome.objective <= best + 1e-9
    assert np.allclose([params.p, params.q, params.v], np.exp(theta), rtol=1e-3)


def test_bgnbd_fit_recovers_simulated_parameters(spark):
    """Customers simulated from known parameters; a tiny penalty should recover them roughly."""
    rng = np.random.default_rng(11)
    r, alpha, a, b = 0.8, 6.0, 0.7, 2.5
    rows = []
    for _ in range(4000):
        lam = rng.gamma(r, 1 / alpha)
        p = rng.beta(a, b)
        T = float(rng.uniform(30, 60))
        t, x, tx = 0.0, 0, 0.0
        while True:
            t += rng.exponential(1 / lam)
            if t > T:
                break
            x += 1
            tx = t
            if rng.random() < p:
                break
        rows.append((float(x), tx, T))
    df = spark.createDataFrame(rows, "frequency double, recency_cltv_week double, T_weekly double")
    params, outcome = bgnbd.fit(df, penalizer=0.0)
    assert outcome.converged
    assert abs(params.r - r) / r < 0.25 and abs(params.a - a) / a < 0.35 and abs(params.b - b) / b < 0.5


def test_joint_fit_equals_separate_fits(small_features):
    from patronage.plans.predictive import fit_models

    bg, bg_out, gg, gg_out = fit_models(small_features, 0.001, 0.01)
    bg1, _ = bgnbd.fit(small_features)
    gg1, _ = gamma_gamma.fit(small_features)
    assert np.allclose([bg.r, bg.alpha, bg.a, bg.b], [bg1.r, bg1.alpha, bg1.a, bg1.b], rtol=1e-6)
    assert np.allclose([gg.p, gg.q, gg.v], [gg1.p, gg1.q, gg1.v], rtol=1e-6)
    assert bg_out.converged and gg_out.converged
