"""Whole predictive jobs against the published formulas, evaluated row by row in plain Python."""

import math

import numpy as np
import pandas as pd
import pytest

from helpers import CHANNEL_SCHEMA, channel, close, rows_by
from patronage.operators import features
from patronage.plans import historical as H
from patronage.plans import predictive as P
from patronage.plans.orders import summary_from_export, summary_view
from patronage.sources.tables import read_channel_orders, read_customer_channels

BG, GG = P.EXAMPLE_BGNBD, P.EXAMPLE_GAMMA_GAMMA


def purchases(p, x, tx, age, t):
    """Conditional expected purchases of the BG/NBD model (Fader, Hardie and Lee 2005, formula 10)."""
    a, b, c, z = p.r + x, p.b + x, p.a + p.b + x - 1, t / (p.alpha + age + t)
    term = total = 1.0
    for j in range(200_000):
        term *= (a + j) * (b + j) / ((c + j) * (j + 1)) * z
        total += term
        if term < 1e-14 * total:
            break
    top = c / (p.a - 1) * (1 - ((p.alpha + age) / (p.alpha + age + t)) ** a * total)
    return top / (1 + (x > 0) * p.a / (p.b + x - 1) * ((p.alpha + age) / (p.alpha + tx)) ** a)


def chance_of(p, n, t):
    """Chance of n purchases in the first t weeks (formula 8)."""
    lg = math.lgamma
    log_beta = lambda u, v: lg(u) + lg(v) - lg(u + v)
    wait = lambda j: math.exp(lg(p.r + j) - lg(p.r) - lg(j + 1)) * (p.alpha / (p.alpha + t)) ** p.r * (t / (p.alpha + t)) ** j
    out = math.exp(log_beta(p.a, p.b + n) - log_beta(p.a, p.b)) * wait(n)
    if n:
        out += math.exp(log_beta(p.a + 1, p.b + n - 1) - log_beta(p.a, p.b)) * (1 - sum(wait(j) for j in range(n)))
    return out


def scored(p, g, row):
    x, tx, age, m = row["frequency"], row["recency_cltv_week"], row["T_weekly"], row["monetary_cltv_avg"]
    if x != int(x) or not 0 <= tx <= age or m is None or not m > 0:
        return None
    steps = [purchases(p, x, tx, age, 4.345 * i) if i else 0.0 for i in range(7)]
    spend = g.p * (g.v + x * m) / (g.p * x + g.q - 1)
    value = spend * sum((steps[i] - steps[i - 1]) / 1.01**i for i in range(1, 7))
    return purchases(p, x, tx, age, 12), purchases(p, x, tx, age, 24), spend, value


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def rows(spark, tables):
    return [r.asDict() for r in P.run_cltv_features(spark, tables).collect()]


@pytest.fixture(scope="module")
def fits(spark, tables):
    """Fitted parameters; the fits themselves are tested against a brute-force minimiser elsewhere."""
    b, g = P.run_bgnbd_fit(spark, tables).first(), P.run_gamma_gamma_fit(spark, tables).first()
    return P.bgnbd.BgNbdParams(b.r, b.alpha, b.a, b.b), P.gamma_gamma.GammaGammaParams(g.p, g.q, g.v)


def near(a, b, rel=1e-5):
    return (a is None and b is None) or math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


def label(value, edges):
    return None if value is None else "DCBA"[sum(value > e for e in edges)]


def check_scores(got, rows, p, g, rel):
    assert len(got) == len(rows)
    want = {}
    for r in rows:
        want.setdefault((r["customer_id"], r["frequency"], r["monetary_cltv_avg"]), scored(p, g, r))
    values = [w[3] for r in rows if (w := scored(p, g, r))]
    edges = np.percentile(values, [25, 50, 75])
    for r in got:
        w = want[r["customer_id"], r["frequency"], r["monetary_cltv_avg"]] or (None,) * 4
        assert all(near(r[c], v, rel) for c, v in zip(P.PREDICTED_COLUMNS, w)), (r, w)
        if w[3] is None or min(abs(w[3] / e - 1) for e in edges) > 1e-4:
            assert r["cltv_segment"] == label(w[3], edges)


def test_score_with_fixed_params(spark, tables, rows):
    check_scores(P.run_score_with_fixed_params(spark, tables).collect(), rows, BG, GG, 1e-6)


def test_predictive_run(spark, tables, rows, fits):
    check_scores(P.run_predictive_cltv_run(spark, tables).collect(), rows, *fits, 1e-4)


@pytest.mark.parametrize(
    "job, column, place, k",
    [
        (P.run_top_next_week, "expected_purchases_1_week", None, 10),
        (P.run_top_3_month, "exp_sales_3_month", 0, 10),
        (P.run_top_6_month, "exp_sales_6_month", 1, 10),
        (P.run_top_predicted_cltv, "cltv", 3, 20),
    ],
)
def test_top_lists(spark, tables, rows, fits, job, column, place, k):
    value = lambda r: purchases(fits[0], r["frequency"], r["recency_cltv_week"], r["T_weekly"], 1)
    usable = [r for r in rows if scored(*fits, r)]
    want = sorted((value(r) if place is None else scored(*fits, r)[place] for r in usable), reverse=True)[:k]
    got = job(spark, tables).collect()
    assert [r["rank"] for r in got] == list(range(1, k + 1))
    assert all(near(r[column], w, 1e-4) for r, w in zip(got, want))


def test_frequency_calibration(spark, tables, rows):
    usable = [r for r in rows if r["frequency"] == int(r["frequency"]) and 0 <= r["recency_cltv_week"] <= r["T_weekly"]]
    got = rows_by(P.run_frequency_calibration(spark, tables), "frequency")
    for n in range(7):
        assert got[str(n)]["actual"] == sum(r["frequency"] == n for r in usable)
        assert near(got[str(n)]["expected"], sum(chance_of(BG, n, r["T_weekly"]) for r in usable))
    assert near(sum(r["expected"] for r in got.values()), len(usable))


def test_holdout_evaluation(spark, tables):
    calibration = [r.asDict() for r in P.run_calibration_holdout_features(spark, tables).collect()]
    bg, _ = P.bgnbd.fit(spark.createDataFrame(calibration))
    usable = [r for r in calibration if r["frequency"] == int(r["frequency"]) and 0 <= r["recency_cltv_week"] <= r["T_weekly"]]
    pairs = [(purchases(bg, r["frequency"], r["recency_cltv_week"], r["T_weekly"], 12), r["holdout_orders"]) for r in usable]
    got = rows_by(P.run_holdout_evaluation(spark, tables), "frequency_group")["all"]
    assert got["customers"] == len(usable)
    assert near(got["predicted_mean"], np.mean([p for p, _ in pairs]), 1e-4)
    assert near(got["actual_mean"], np.mean([a for _, a in pairs]))
    assert near(got["mae"], np.mean([abs(p - a) for p, a in pairs]), 1e-4)


def test_segment_holdout_value(spark, tables):
    got = rows_by(P.run_segment_holdout_value(spark, tables), "cltv_segment")
    segments = {r.customer_id: r for r in P.run_predictive_cltv_run(spark, tables).collect() if r.cltv_segment}
    holdout = {r.customer_id: r for r in P.run_calibration_holdout_features(spark, tables).collect()}
    total = sum(holdout[c].holdout_spend for c in segments)
    assert len(got) == 4
    for name, row in got.items():
        members = [c for c, r in segments.items() if r.cltv_segment == name]
        assert row["buyers"] == sum(holdout[c].holdout_orders > 0 for c in members)
        assert near(row["actual_spend_share"], sum(holdout[c].holdout_spend for c in members) / total)


def test_customers_without_spend_have_no_forecast(spark):
    rows = [
        channel(f"k{i}", "2020-01-01", f"2021-0{1 + i % 4}-15", 2.0 + i, 1.0, 50.0 + 7 * i, 20.0) for i in range(12)
    ] + [channel("none", "2020-01-01", "2021-05-01", 3.0, 1.0, None, None)]
    feats = features.cltv_features(spark.createDataFrame(rows, CHANNEL_SCHEMA))
    got = rows_by(P.score(feats, BG, GG), "customer_id")
    assert all(got["none"][c] is None for c in P.PREDICTED_COLUMNS)
    assert all(got["k3"][c] is not None for c in P.PREDICTED_COLUMNS)


def test_repeat_only_frequency_leaves_out_the_first_order(spark, tables, rows):
    plain, _ = features.prepare_cltv_features(P.read_customer_channels(spark, tables), repeat_only=True)
    got = sorted((r.customer_id, r.frequency, r.monetary_cltv_avg or 0) for r in plain.collect())
    assert got == sorted((r["customer_id"], r["frequency"] - 1, r["monetary_cltv_avg"] or 0) for r in rows)


def test_invoice_features(spark, tables):
    feats, analysis = P.invoice_features(H._clean(spark, tables))
    rollup = rows_by(H.run_customer_rollup(spark, tables), "customer_id")
    got = rows_by(feats, "customer_id")
    assert set(got) == {c for c, r in rollup.items() if r["total_transaction"] > 1}
    assert all(0 <= r["recency_cltv_week"] <= r["T_weekly"] - 2 / 7 + 1e-9 for r in got.values())


def test_approximate_limits_and_segments_are_close(spark, tables):
    exact, sketch = (rows_by(job(spark, tables), "column_name") for job in (P.run_outlier_limits, P.run_approx_outlier_limits))
    assert all(abs(sketch[c]["up_limit"] - exact[c]["up_limit"]) <= 0.1 * exact[c]["up_limit"] + 1 for c in exact)
    exact, sketch = (rows_by(job(spark, tables), "customer_id") for job in (H.run_historical_cltv_run, H.run_approx_quantile_segments))
    assert sum(exact[c]["segment"] != sketch[c]["segment"] for c in exact) <= 3
    exact, sketch = (
        rows_by(job(spark, tables), "column_name") for job in (H.run_describe_invoice_numeric, H.run_approx_describe_invoice_numeric)
    )
    for c in exact:
        assert all(near(exact[c][k], sketch[c][k]) for k in ("count", "mean", "min", "max"))
        assert abs(exact[c]["p50"] - sketch[c]["p50"]) <= 0.05 * abs(exact[c]["p50"])


def test_refreshed_scores(spark, tables, scratch):
    channels, orders = P.read_customer_channels(spark, tables), P.read_channel_orders(spark, tables)
    P.store_params(spark, f"{scratch}/model", BG, GG)
    store = P.OrderSummaryStore(spark, f"{scratch}/summary")
    refresh = lambda n: rows_by(P.refresh_customer_scores(channels, orders, store, f"{scratch}/model", f"{scratch}/{n}"), "master_id")
    got = refresh(1)
    assert refresh(2) == got  # the same orders again change nothing
    newcomers = {r.master_id for r in orders.select("master_id").distinct().collect()} - {r.master_id for r in channels.collect()}
    assert any(got[c]["cltv_after"] is not None for c in newcomers if c in got)
    assert all(got[c]["cltv_before"] is None for c in newcomers if c in got)
    repeated = channels.groupBy("master_id").count().where("count > 1").select("master_id")
    single = {r.customer_id: r.cltv for r in P.run_score_with_fixed_params(spark, tables).collect()}
    skip = {r.master_id for r in repeated.collect()}
    same = [c for c in single if single[c] is not None and c not in skip and c in got and got[c]["cltv_before"] is not None]
    assert sum(near(single[c], got[c]["cltv_before"], 1e-3) for c in same) > 0.9 * len(same)


def test_weekly_forecast_adds_up(spark, tables, scratch):
    """Expected orders add up to the six-month forecast, and real ones to the customers' orders."""
    weeks = sorted(P.run_sales_forecast_by_week(spark, tables).collect())
    assert [r.week for r in weeks] == list(range(1, 25)) and (weeks[1].week_start - weeks[0].week_start).days == 7
    known = [r for r in weeks if r.actual_orders is not None]
    assert known == weeks[: len(known)] and 0 < len(known) < 24
    summary = P.export_rows(summary_view(summary_from_export(read_customer_channels(spark, tables))))
    run = P.predictive_cltv_run(summary, scratch)
    scored = run.scored.where("cltv IS NOT NULL").toPandas()
    assert close(sum(r.expected_orders for r in weeks), scored.exp_sales_6_month.sum(), 1e-6)
    assert close(sum(r.expected_revenue for r in weeks), (scored.exp_sales_6_month * scored.exp_average_value).sum(), 1e-6)
    orders = read_channel_orders(spark, tables).toPandas().sort_values("arrived_at").drop_duplicates("order_id")
    days = (orders.order_ts - pd.Timestamp(run.analysis_date)).dt.days
    mine = orders[orders.master_id.isin(scored.customer_id) & (days >= 0) & (days < 7 * len(known)) & (orders.order_ts >= pd.Timestamp(run.analysis_date))]
    assert sum(r.actual_orders for r in known) == len(mine) and close(sum(r.actual_revenue for r in known), mine.amount.sum(), 1e-9)
