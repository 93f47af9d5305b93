"""BG/NBD purchase-and-dropout model (Fader, Hardie and Lee, 2005).

x = frequency, tx = recency, T = age, all in weeks. Scoring functions turn
fixed parameters into column expressions, so scoring is one projection; the
fit is a distributed penalised maximum-likelihood search.

Expected purchases in the next t weeks use the closed form after Euler's
transformation of the hypergeometric function:

    z = t / (alpha + T + t),  L = ln(1 - z),  A = a + b - 1 - r,  C = a + b + x - 1
    s_1 = A z,  s_(j+1) = s_j (A + j)(a + j - 1) z / ((C + j)(j + 1)),  S = sum s_j
    Y(t) = (C (1 - e^((a-1) L)) / (a - 1) - e^((a-1) L) S) * P(alive)

which stays finite for heavy buyers and at a = 1, where the textbook form
overflows or divides by zero. The series runs per row for as many terms as
its own z needs (``higher-order aggregate`` over a sequence).
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import is_whole
from patronage.functions.special import digamma, log_add_exp, log_gamma, trigamma
from patronage.operators import fitting

DEFAULT_PENALIZER = 0.001


@dataclass(frozen=True)
class BgNbdParams:
    r: float
    alpha: float
    a: float
    b: float


def valid_inputs(x: Column, tx: Column, T: Column) -> Column:
    return is_whole(x) & (x >= 0) & (tx >= 0) & (tx <= T)


def _terms(p: BgNbdParams, x: Column, tx: Column, T: Column):
    r, alpha, a, b = (F.lit(float(v)) for v in (p.r, p.alpha, p.a, p.b))
    const = (
        -math.lgamma(p.r) + p.r * math.log(p.alpha) + math.lgamma(p.a + p.b) - math.lgamma(p.b)
    )
    c = log_gamma(r + x) + log_gamma(b + x) - log_gamma(a + b + x) + F.lit(const)
    u = -(r + x) * F.log(alpha + T)
    w = F.lit(math.log(p.a)) - F.log(b + x - 1) - (r + x) * F.log(alpha + tx)
    return c, u, w


def log_likelihood(p: BgNbdParams, x: Column, tx: Column, T: Column) -> Column:
    """Per-customer log-likelihood; null outside the model's input domain."""
    c, u, w = _terms(p, x, tx, T)
    ll = F.when(x > 0, c + log_add_exp(u, w)).otherwise(c + u)
    return F.when(valid_inputs(x, tx, T), ll)


def probability_alive(p: BgNbdParams, x: Column, tx: Column, T: Column) -> Column:
    a, b, r, alpha = (F.lit(float(v)) for v in (p.a, p.b, p.r, p.alpha))
    odds = F.exp(
        F.lit(math.log(p.a)) - F.log(b + x - 1) + (r + x) * (F.log(alpha + T) - F.log(alpha + tx))
    )
    alive = F.when(x > 0, F.lit(1.0) / (F.lit(1.0) + odds)).otherwise(F.lit(1.0))
    return F.when(valid_inputs(x, tx, T), alive)


def _series_terms(p: BgNbdParams, z: Column) -> Column:
    """Terms needed for the series at ratio z: the tail falls below 1e-17."""
    extra = 10.0 * max(p.a - 2.0, 0.0)
    return (F.ceil((F.lit(39.2 + extra)) / (-F.log(z))) + 20).cast("int")


def unconditional_purchases(p: BgNbdParams, t: float | Column, x: Column, T: Column) -> Column:
    """Expected purchases in the next t weeks before weighting by P(alive).

    It depends on the frequency and the age only, not on the recency.
    """
    if not isinstance(t, Column):
        if t <= 0:
            return F.lit(0.0)
        t = F.lit(float(t))
    a1 = p.a - 1.0
    A = p.a + p.b - 1.0 - p.r
    alpha = F.lit(float(p.alpha))
    z = t / (alpha + T + t)
    L = F.log(alpha + T) - F.log(alpha + T + t)
    C = F.lit(p.a + p.b - 1.0) + x
    growth = F.exp(F.lit(a1) * L)
    g = (-F.expm1(F.lit(a1) * L) / F.lit(a1)) if abs(a1) > 1e-12 else -L
    n = _series_terms(p, z)
    init = F.struct((F.lit(A) * z).alias("term"), F.lit(0.0).alias("total"))
    series = F.aggregate(
        F.sequence(F.lit(1), n),
        init,
        lambda acc, j: F.struct(
            (
                acc["term"]
                * (F.lit(A) + j)
                * (F.lit(p.a - 1.0) + j)
                * z
                / ((C + j) * (j + F.lit(1.0)))
            ).alias("term"),
            (acc["total"] + acc["term"]).alias("total"),
        ),
        lambda acc: acc["total"],
    )
    return C * g - growth * series


def expected_purchases(p: BgNbdParams, t: float, x: Column, tx: Column, T: Column) -> Column:
    """E[purchases in the next t weeks | x, tx, T]; null outside the input domain."""
    y = unconditional_purchases(p, t, x, T) * probability_alive(p, x, tx, T)
    return F.when(valid_inputs(x, tx, T), y)


def purchase_forecasts(
    df: DataFrame,
    p: BgNbdParams,
    horizons: dict[str, float],
    x: str = "frequency",
    tx: str = "recency_cltv_week",
    T: str = "T_weekly",
) -> DataFrame:
    """Add one expected-purchases column per named horizon (weeks).

    The hypergeometric series depends only on (frequency, age), so it is
    evaluated once per distinct pair and joined back; the number of pairs is
    bounded by the count range and the time span, not by the number of
    customers. Adaptive execution broadcasts the pair table when it is small
    and splits skewed pairs otherwise.
    """
    pairs = df.select(F.col(x).alias("_px"), F.col(T).alias("_pT")).where(
        F.col("_px").isNotNull() & F.col("_pT").isNotNull()
    ).distinct()
    # Pairs are small rows with long series: left alone, adaptive execution would put them into one task.
    pairs = pairs.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_px", "_pT")
    names = list(horizons)
    parts = pairs.select(
        "_px",
        "_pT",
        *[unconditional_purchases(p, horizons[n], F.col("_px"), F.col("_pT")).alias(f"_u{i}") for i, n in enumerate(names)],
    )
    joined = df.join(parts, (F.col(x) == F.col("_px")) & (F.col(T) == F.col("_pT")), "left")
    xc, txc, Tc = F.col(x), F.col(tx), F.col(T)
    alive = probability_alive(p, xc, txc, Tc)
    ok = valid_inputs(xc, txc, Tc)
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(ok, F.col(f"_u{i}") * alive).alias(n) for i, n in enumerate(names)],
    )


def period_probabilities(p: BgNbdParams, T: Column, max_n: int = 6) -> list[Column]:
    """P(n purchases in (0, T]) for a new customer, n = 0..max_n."""
    r, alpha, a, b = p.r, p.alpha, p.a, p.b
    base = F.pow(F.lit(alpha) / (F.lit(alpha) + T), F.lit(r))
    ratio = T / (F.lit(alpha) + T)
    nb = []
    coef = 1.0
    for j in range(max_n + 1):
        if j > 0:
            coef *= (r + j - 1) / j
        nb.append(F.lit(coef) * base * F.pow(ratio, F.lit(float(j))))
    probs = []
    for n in range(max_n + 1):
        beta_ratio = 1.0  # B(a, b+n) / B(a, b)
        for k in range(n):
            beta_ratio *= (b + k) / (a + b + k)
        term = F.lit(beta_ratio) * nb[n]
        if n > 0:
            # B(a+1, b+n-1) / B(a, b)
            second = a / (a + b + n - 1)
            for k in range(n - 1):
                second *= (b + k) / (a + b + k)
            tail = F.lit(1.0)
            for j in range(n):
                tail = tail - nb[j]
            term = term + F.lit(second) * tail
        probs.append(term)
    return probs


def fit_rows(features: DataFrame, x="frequency", tx="recency_cltv_week", T="T_weekly", weight="_w"):
    """Model inputs with time divided by the largest age, and the weight of valid rows.

    Returns the rows (columns ``x``, ``tx_s``, ``T_s`` and ``weight``) and the scale.
    """
    valid = F.coalesce(valid_inputs(F.col(x), F.col(tx), F.col(T)), F.lit(False))
    scale = features.where(valid).agg(F.max(T).alias("s")).first()["s"]
    if scale is None or scale <= 0:
        scale = 1.0
    rows = features.select(
        F.col(x).alias("x"),
        (F.col(tx) / scale).alias("tx_s"),
        (F.col(T) / scale).alias("T_s"),
        F.when(valid, F.lit(1.0)).otherwise(F.lit(0.0)).alias(weight),
    )
    return rows, scale


def problem(penalizer: float = DEFAULT_PENALIZER, weight: str = "_w", start: float = 0.1) -> fitting.Problem:
    return fitting.Problem(
        ["r", "alpha", "a", "b"], likelihood_terms(), likelihood_by_count, penalizer, [start] * 4, weight
    )


def params_from(outcome: fitting.FitOutcome, scale: float) -> BgNbdParams:
    r, alpha, a, b = outcome.params
    return BgNbdParams(r, alpha * scale, a, b)


def fit(
    features: DataFrame,
    penalizer: float = DEFAULT_PENALIZER,
    x: str = "frequency",
    tx: str = "recency_cltv_week",
    T: str = "T_weekly",
    start: float = 0.1,
) -> tuple[BgNbdParams, fitting.FitOutcome]:
    """Fit r, alpha, a, b by penalised maximum likelihood.

    Time is first divided by the largest age s so the penalty sees alpha / s;
    the reported alpha is back in weeks. Rows outside the input domain are
    left out. Rows are reduced to distinct inputs with weights first.
    """
    return fit_many(features, [penalizer], x, tx, T, start)[0]


def fit_many(
    features: DataFrame,
    penalizers: Sequence[float],
    x: str = "frequency",
    tx: str = "recency_cltv_week",
    T: str = "T_weekly",
    start: float = 0.1,
) -> list[tuple[BgNbdParams, fitting.FitOutcome]]:
    """What ``fit`` returns for each of several penalties, found in the same passes over the customers."""
    rows, scale = fit_rows(features, x, tx, T, "_v")
    grouped = fitting.weighted_rows(rows.where(F.col("_v") > 0).drop("_v"), ["x", "tx_s", "T_s"])
    outcomes = fitting.minimize_many(grouped, [problem(penalizer, "_w", start) for penalizer in penalizers])
    return [(params_from(outcome, scale), outcome) for outcome in outcomes]


def likelihood_by_count(x: np.ndarray, r: float, alpha: float, a: float, b: float) -> dict[str, np.ndarray]:
    """The part of the log-likelihood and its derivatives that depends on the purchase count alone."""
    lgamma = np.vectorize(math.lgamma, otypes=[float])
    return {
        "value": lgamma(r + x) - lgamma(r) + r * np.log(alpha) + lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x),
        "d_r": digamma(r + x) - digamma(r) + np.log(alpha),
        "d_alpha": r / alpha,
        "d_a": digamma(a + b) - digamma(a + b + x),
        "d_b": digamma(a + b) + digamma(b + x) - digamma(b) - digamma(a + b + x),
        "d_r_r": trigamma(r + x) - trigamma(r),
        "d_r_alpha": 1 / alpha,
        "d_alpha_alpha": -r / alpha**2,
        "d_a_a": trigamma(a + b) - trigamma(a + b + x),
        "d_a_b": trigamma(a + b) - trigamma(a + b + x),
        "d_b_b": trigamma(a + b) + trigamma(b + x) - trigamma(b) - trigamma(a + b + x),
    }


def likelihood_terms() -> list[dict[str, Column]]:
    """The rest of the log-likelihood, from columns ``x``, ``tx_s`` and ``T_s`` and the parameters.

    ``u`` and ``w`` are the logs of the two terms of a customer's likelihood, still buying or gone after the
    last order, and ``gone`` is the share of the second; it is 0 for customers without purchases.
    """
    x, tx, T, r, alpha, a, b = map(F.col, ("x", "tx_s", "T_s", "r", "alpha", "a", "b"))
    logs = {
        "n": r + x,
        "log_age": F.log(alpha + T),
        "log_recency": F.log(alpha + tx),
        "per_age": 1 / (alpha + T),
        "per_recency": 1 / (alpha + tx),
        "per_b": 1 / (F.greatest(x, F.lit(1.0)) + b - 1),
    }
    n, log_age, log_recency, per_age, per_recency, per_b = map(F.col, logs)
    terms = {"u": -n * log_age, "w": F.log(a) + F.log(per_b) - n * log_recency}
    u, w = map(F.col, terms)
    # How much faster the second term's log grows with each parameter than the first's.
    ahead = {
        "gone": F.when(x > 0, 1 / (1 + F.exp(F.least(u - w, F.lit(700.0))))).otherwise(F.lit(0.0)),
        "ahead_r": log_age - log_recency,
        "ahead_alpha": n * (per_age - per_recency),
        "ahead_a": 1 / a,
        "ahead_b": -per_b,
    }
    gone = F.col("gone")
    out = {
        "value": F.when(x > 0, log_add_exp(u, w)).otherwise(u),
        "d_r": gone * F.col("ahead_r") - log_age,
        "d_alpha": gone * F.col("ahead_alpha") - n * per_age,
        "d_a": gone * F.col("ahead_a"),
        "d_b": gone * F.col("ahead_b"),
    }
    # Second derivatives of the two terms' own logs, weighted by their shares.
    own = {
        "d_r_alpha": gone * (per_age - per_recency) - per_age,
        "d_alpha_alpha": n * (per_age * per_age + gone * (per_recency * per_recency - per_age * per_age)),
        "d_a_a": -gone / (a * a),
        "d_b_b": gone * per_b * per_b,
    }
    for one, other in itertools.combinations_with_replacement(("r", "alpha", "a", "b"), 2):
        mixed = gone * (1 - gone) * F.col(f"ahead_{one}") * F.col(f"ahead_{other}")
        name = f"d_{one}_{other}"
        out[name] = own[name] + mixed if name in own else mixed
    return [logs, terms, ahead, out]


def params_frame(spark, params: BgNbdParams, outcome: fitting.FitOutcome | None = None) -> DataFrame:
    row = (params.r, params.alpha, params.a, params.b)
    extra = (
        (outcome.rows, outcome.objective, outcome.iterations, outcome.converged)
        if outcome is not None
        else (None, None, None, None)
    )
    return spark.createDataFrame(
        [row + extra],
        "r double, alpha double, a double, b double, rows bigint, objective double, iterations int, converged boolean",
    )
