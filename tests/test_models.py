import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import close
from patronage.functions.special import digamma, log_gamma, trigamma
from patronage.operators import bgnbd, fitting, gamma_gamma, valuation

BG = bgnbd.BgNbdParams(0.243, 4.414, 0.793, 2.426)
GG = gamma_gamma.GammaGammaParams(6.25, 3.74, 15.44)

# x, tx, T, m, BG/NBD ll, Gamma-Gamma ll, alive, Y(1), Y(12), Y(24), E[M], six-month value
EXPECTED = [
    (2, 30, 38, 22.35, -9.418248, -3.551317, 0.729977, 0.038382, 0.434218, 0.820642, 24.663714, 21.069347),
    (7, 29, 38, 73.74, -21.736473, -6.054867, 0.653797, 0.110816, 1.233067, 2.296794, 71.469671, 170.552030),
    (2, 0, 1, 50, -4.803954, -4.881265, 0.732097, 0.290454, 2.533823, 4.105399, 47.342520, 198.983692),
    (29, 37, 38, 35, -43.849831, -4.002009, 0.950240, 0.649484, 7.145287, 13.185225, 35.003261, 478.957688),
    (200, 100, 104, 10, -81.488413, -4.936776, 0.120207, 0.221225, 2.555550, 4.918131, 10.055159, 51.600340),
]


@pytest.fixture
def scores(spark):
    df = spark.createDataFrame([tuple(float(v) for v in r[:4]) for r in EXPECTED], "x double, tx double, T double, m double")
    x, tx, T, m = F.col("x"), F.col("tx"), F.col("T"), F.col("m")
    return df.select(
        bgnbd.log_likelihood(BG, x, tx, T),
        gamma_gamma.log_likelihood(GG, x, m),
        bgnbd.probability_alive(BG, x, tx, T),
        bgnbd.expected_purchases(BG, 1, x, tx, T),
        bgnbd.expected_purchases(BG, 12, x, tx, T),
        bgnbd.expected_purchases(BG, 24, x, tx, T),
        gamma_gamma.expected_average_value(GG, x, m),
        valuation.discounted_value(BG, GG, x, tx, T, m),
    ).collect()


def test_scores_match_worked_values(scores):
    for got, want in zip(scores, EXPECTED):
        for g, w in zip(got, want[4:]):
            assert abs(g - w) < 1e-6 * max(1, abs(w)), (got, want)


@pytest.mark.parametrize(
    "x, tx, T, t, params, want",
    [
        (2, 30.43, 38.86, 39, BG, 1.226028),
        (0, 0, 38.86, 39, BG, 0.195098),
        (2000, 1, 1, 24, BG, 4054.278977),
        (2, 30, 38, 24, bgnbd.BgNbdParams(0.243, 4.414, 1.0, 2.426), 0.747365),
    ],
)
def test_expected_purchases_edge_cases(spark, x, tx, T, t, params, want):
    df = spark.createDataFrame([(float(x), float(tx), float(T))], "x double, tx double, age double")
    got = df.select(bgnbd.expected_purchases(params, t, F.col("x"), F.col("tx"), F.col("age"))).first()[0]
    assert abs(got - want) < 1e-6 * max(1, want)


def test_expected_purchases_series_against_textbook_form(spark):
    """Compare with the hypergeometric form summed directly, where it converges."""
    def direct(p, t, x, tx, T):
        z = t / (p.alpha + T + t)
        a1, b1, c1 = p.r + x, p.b + x, p.a + p.b + x - 1
        term, total, j = 1.0, 1.0, 0
        while abs(term) > 1e-18 * abs(total):
            term *= (a1 + j) * (b1 + j) / ((c1 + j) * (j + 1)) * z
            total += term
            j += 1
        alive = 1 / (1 + (x > 0) * p.a / (p.b + x - 1) * ((p.alpha + T) / (p.alpha + tx)) ** (p.r + x))
        return (p.a + p.b + x - 1) / (p.a - 1) * (1 - ((p.alpha + T) / (p.alpha + T + t)) ** (p.r + x) * total) * alive

    params = bgnbd.BgNbdParams(1.3, 40.0, 0.6, 3.5)
    cases = [(3.0, 20.0, 50.0), (0.0, 0.0, 10.0), (12.0, 70.0, 80.0)]
    df = spark.createDataFrame(cases, "x double, tx double, age double")
    for t in (1.0, 12.0, 24.0):
        got = [r[0] for r in df.select(bgnbd.expected_purchases(params, t, F.col("x"), F.col("tx"), F.col("age"))).collect()]
        for g, (x, tx, T) in zip(got, cases):
            assert close(g, direct(params, t, x, tx, T), 1e-9)


def test_forecast_properties(spark):
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(200):
        T = float(rng.uniform(1, 300))
        tx = float(rng.uniform(0, T))
        rows.append((float(rng.integers(0, 60)), tx, T, float(rng.uniform(1, 500))))
    df = spark.createDataFrame(rows, "x double, tx double, age double, m double")
    x, tx, T, m = F.col("x"), F.col("tx"), F.col("age"), F.col("m")
    out = df.select(
        bgnbd.expected_purchases(BG, 12, x, tx, T).alias("y12"),
        bgnbd.expected_purchases(BG, 24, x, tx, T).alias("y24"),
        bgnbd.expected_purchases(BG, 6 * 4.345, x, tx, T).alias("y6m"),
        gamma_gamma.expected_average_value(GG, x, m).alias("e"),
        valuation.discounted_value(BG, GG, x, tx, T, m, discount_rate=0.0).alias("v0"),
        bgnbd.probability_alive(BG, x, tx, T).alias("alive"),
    ).collect()
    for r in out:
        assert 0 <= r["y12"] <= r["y24"]
        assert 0 <= r["alive"] <= 1
        if r["e"] is not None:
            assert close(r["v0"], r["e"] * r["y6m"], 1e-9, 1e-9)


def test_invalid_inputs_score_null(spark):
    df = spark.createDataFrame([(2.5, 1.0, 5.0), (2.0, 6.0, 5.0), (2.0, -1.0, 5.0)], "x double, tx double, age double")
    out = df.select(bgnbd.expected_purchases(BG, 12, F.col("x"), F.col("tx"), F.col("age"))).collect()
    assert all(r[0] is None for r in out)


def test_period_probabilities(spark):
    probs = spark.createDataFrame([(38.0,)], "age double").select(*bgnbd.period_probabilities(BG, F.col("age"))).first()
    want = [0.577045, 0.198875, 0.084929, 0.045463, 0.027359, 0.017717, 0.012069]
    assert all(abs(p - w) < 1e-6 for p, w in zip(probs, want))
    assert abs((1 - sum(probs)) - 0.036543) < 1e-6


def test_log_gamma(spark):
    zs = [1e-6, 0.1, 0.5, 1.0, 1.5, 2.5, 7.3, 30.2, 1000.5, 1e6]
    got = [r[0] for r in spark.createDataFrame([(z,) for z in zs], "z double").select(log_gamma(F.col("z"))).collect()]
    for g, z in zip(got, zs):
        assert abs(g - math.lgamma(z)) < 1e-12 * max(1, abs(math.lgamma(z)))


def test_derivatives_of_log_gamma(spark):
    """Known values, and the recurrences that fix all others."""
    gamma = 0.57721566490153286
    assert close(digamma(1.0), -gamma, 1e-13) and close(digamma(0.5), -gamma - 2 * math.log(2), 1e-13)
    assert close(trigamma(1.0), math.pi**2 / 6, 1e-13) and close(trigamma(0.5), math.pi**2 / 2, 1e-13)
    z = np.array([0.01, 0.1, 2.5, 7.3, 30.2, 1000.5, 1e6])
    assert np.allclose(digamma(z + 1), digamma(z) + 1 / z, rtol=1e-12)
    assert np.allclose(trigamma(z + 1), trigamma(z) - 1 / z**2, rtol=1e-11)


def check_derivatives(rows, problem, params, log_likelihood):
    """The sums of a fit against the scoring likelihood, and its derivatives against small steps."""
    k, h = len(params), 1e-4
    steps = [np.zeros(k)] + [np.eye(k)[i] * s * h * params[i] for i in range(k) for s in (1, -1)]
    points = [np.array(params) + step for step in steps]
    names = problem.sums()
    counts, weights = np.array([(r["x"], r[problem.weight]) for r in rows.collect() if r[problem.weight]]).T
    found = []
    for point, sums in zip(points, fitting.likelihood_sums(rows, [problem] * len(points), points)):
        found.append(dict(zip(names, sums + fitting.count_sums(problem, counts, weights, point))))
    want = rows.agg(F.sum(F.when(F.col(problem.weight) > 0, F.col(problem.weight) * log_likelihood))).first()[0]
    assert close(found[0]["value"], want, 1e-11)
    for i, a in enumerate(problem.names):
        up, down, width = found[1 + 2 * i], found[2 + 2 * i], 2 * h * params[i]
        assert close(found[0][f"d_{a}"], (up["value"] - down["value"]) / width, 1e-5, 1e-6)
        for b in problem.names[i:]:
            assert close(found[0][f"d_{a}_{b}"], (up[f"d_{b}"] - down[f"d_{b}"]) / width, 1e-5, 1e-6), (a, b)


@pytest.mark.parametrize("params", [(0.243, 4.414, 0.793, 2.426), (1.5, 80.0, 2.0, 0.7)])
def test_purchase_likelihood_derivatives(spark, params):
    rows = [(2.0, 30.0, 38.0, 1.0), (7.0, 29.0, 38.0, 2.0), (0.0, 0.0, 5.0, 1.0), (1.0, 3.0, 9.0, 1.0), (2.5, None, 1.0, 0.0)]
    df = spark.createDataFrame(rows, "x double, tx_s double, T_s double, _w double")
    check_derivatives(df, bgnbd.problem(), params, bgnbd.log_likelihood(bgnbd.BgNbdParams(*params), F.col("x"), F.col("tx_s"), F.col("T_s")))


@pytest.mark.parametrize("params", [(6.25, 3.74, 15.44), (0.5, 2.0, 100.0)])
def test_spend_likelihood_derivatives(spark, params):
    df = spark.createDataFrame([(2.0, 22.35, 1.0), (7.0, 73.74, 3.0), (1.0, 4.0, 1.0), (0.0, None, 0.0)], "x double, m double, _w double")
    check_derivatives(df, gamma_gamma.problem(), params, gamma_gamma.log_likelihood(gamma_gamma.GammaGammaParams(*params), F.col("x"), F.col("m")))


def test_pair_table_forecasts_equal_per_row_forecasts(spark):
    rows = [(2.0, 30.0, 38.0, 22.35), (2.0, 10.0, 38.0, 5.0), (7.0, 29.0, 38.0, 73.74), (2.5, 1.0, 3.0, 4.0), (None, 1.0, 3.0, 4.0)]
    df = spark.createDataFrame(rows, "frequency double, recency_cltv_week double, T_weekly double, monetary_cltv_avg double")
    x, tx, T, m = (F.col(c) for c in df.columns)
    out = bgnbd.purchase_forecasts(df, BG, {"y12": 12.0}).collect()
    direct = {r[0]: r[1] for r in df.select("recency_cltv_week", bgnbd.expected_purchases(BG, 12, x, tx, T)).collect()}
    assert len(out) == len(rows)
    for r in out:
        assert close(r["y12"], direct[r["recency_cltv_week"]], 1e-12)
    valued = {r["recency_cltv_week"]: r["cltv"] for r in valuation.add_discounted_value(df, BG, GG).collect()}
    per_row = {r[0]: r[1] for r in df.select("recency_cltv_week", valuation.discounted_value(BG, GG, x, tx, T, m)).collect()}
    for k in valued:
        if per_row[k] is not None:
            assert close(valued[k], per_row[k], 1e-12)


def _alive_by_hand(p, x, tx, T):
    if x is None or tx is None or T is None or x < 0 or x != math.floor(x) or tx < 0 or tx > T or T <= 0:
        return None
    if x == 0:
        return 1.0
    odds = p.a / (p.b + x - 1) * ((p.alpha + T) / (p.alpha + tx)) ** (p.r + x)
    return 1.0 / (1.0 + odds)


def test_alive_probability_bands_against_brute_force(spark):
    from patronage.plans.predictive import alive_probability_bands

    # Made-up scored customers: a range of histories, plus odd rows (no repeat
    # purchase, recency past age, missing values and repeated rows).
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(400):
        T = float(rng.integers(1, 120))
        x = float(rng.integers(0, 40))
        tx = float(rng.uniform(0, T)) if x > 0 else 0.0
        rows.append((x, tx, T, float(rng.uniform(0, 5)), float(rng.uniform(0, 900))))
    rows += [(0.0, 0.0, 10.0, 0.2, None), (3.0, 50.0, 10.0, 1.0, 5.0), (None, 1.0, 2.0, 1.0, 1.0)]
    rows += rows[:5]
    df = spark.createDataFrame(
        rows, "frequency double, recency_cltv_week double, T_weekly double, exp_sales_6_month double, cltv double"
    )
    got = {r["band"]: r for r in alive_probability_bands(df, BG).collect()}
    assert sorted(got) == list(range(1, 11))

    groups = {b: [] for b in range(1, 11)}
    for x, tx, T, y6, value in rows:
        pa = _alive_by_hand(BG, x, tx, T)
        if pa is not None:
            groups[min(int(math.floor(pa * 10)), 9) + 1].append((pa, y6, value))
    for b, members in groups.items():
        r = got[b]
        assert r["customers"] == len(members)
        assert close(r["p_alive_low"], (b - 1) / 10) and close(r["p_alive_high"], b / 10)
        if not members:
            assert r["p_alive_mean"] is None and r["cltv_sum"] is None
            continue
        values = [v for _, _, v in members if v is not None]
        assert close(r["p_alive_mean"], sum(p for p, _, _ in members) / len(members))
        assert close(r["exp_sales_6_month_sum"], sum(y for _, y, _ in members))
        assert close(r["cltv_sum"], sum(values)) and close(r["cltv_mean"], sum(values) / len(values))


def test_channel_segment_summary_against_pandas(spark):
    import pandas as pd

    from patronage.plans.predictive import channel_segment_summary

    # Made-up scored customers with a missing channel, a missing segment and repeated rows.
    rows = [
        ("Mobile", "A", 300.0, 2.0, 40.0),
        ("Mobile", "A", 100.0, 1.0, None),
        ("Mobile", "D", 1.0, 0.1, 5.0),
        ("Offline", "B", 50.0, None, 20.0),
        (None, "C", 20.0, 0.5, 10.0),
        ("Desktop", None, None, 0.3, 7.0),
    ]
    rows += rows[:2]
    df = spark.createDataFrame(
        rows, "order_channel string, cltv_segment string, cltv double, exp_sales_6_month double, exp_average_value double"
    )
    got = {(r["order_channel"], r["cltv_segment"]): r for r in channel_segment_summary(df).collect()}
    pdf = pd.DataFrame(rows, columns=["ch", "seg", "cltv", "y6", "m"])
    want = pdf.groupby(["ch", "seg"], dropna=False)
    assert len(got) == want.ngroups
    for (ch, seg), g in want:
        key = (None if pd.isna(ch) else ch, None if pd.isna(seg) else seg)
        r = got[key]
        assert r["customers"] == len(g)
        for col, name in [("cltv", "cltv_mean"), ("y6", "exp_sales_6_month_mean"), ("m", "exp_average_value_mean")]:
            vals = g[col].dropna()
            assert (r[name] is None) if vals.empty else close(r[name], vals.mean())
        vals = g["cltv"].dropna()
        assert (r["cltv_sum"] is None) if vals.empty else close(r["cltv_sum"], vals.sum())


def test_channel_mix_adds_up_to_predictive_segments(spark, data_dir):
    from patronage.plans import predictive as P

    tables = f"{data_dir}/sf0.001"
    mix = P.run_channel_mix_segments(spark, tables).collect()
    summary = {r["cltv_segment"]: r["customers"] for r in P.run_predicted_segment_summary(spark, tables).collect()}
    by_segment = {}
    for r in mix:
        by_segment[r["cltv_segment"]] = by_segment.get(r["cltv_segment"], 0) + r["customers"]
    assert {s: n for s, n in by_segment.items() if s is not None} == {s: n for s, n in summary.items() if n}
    channels = spark.read.parquet(f"{tables}/customer_channels.parquet")
    assert {r["order_channel"] for r in mix} <= {r[0] for r in channels.select("order_channel").distinct().collect()}
