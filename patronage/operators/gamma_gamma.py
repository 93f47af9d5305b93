"""Gamma-Gamma spend-per-order model (Fader and Hardie, 2013).

x = number of orders, m = average spend per order. The expected spend of a
customer's future order is p (v + x m) / (p x + q - 1), a weighted mean of the
customer's own average and the population mean p v / (q - 1).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import is_whole
from patronage.functions.special import digamma, log_gamma, trigamma
from patronage.operators import fitting

DEFAULT_PENALIZER = 0.01


@dataclass(frozen=True)
class GammaGammaParams:
    p: float
    q: float
    v: float


def valid_inputs(x: Column, m: Column) -> Column:
    return is_whole(x) & (x > 0) & m.isNotNull() & (m > 0) & ~F.isnan(m)


def log_likelihood(params: GammaGammaParams, x: Column, m: Column) -> Column:
    p, q, v = (F.lit(float(t)) for t in (params.p, params.q, params.v))
    px = p * x
    ll = (
        log_gamma(px + q)
        - log_gamma(px)
        + F.lit(-math.lgamma(params.q) + params.q * math.log(params.v))
        + (px - 1) * F.log(m)
        + px * F.log(x)
        - (px + q) * F.log(x * m + v)
    )
    return F.when(valid_inputs(x, m), ll)


def expected_average_value(params: GammaGammaParams, x: Column, m: Column) -> Column:
    p, q, v = (F.lit(float(t)) for t in (params.p, params.q, params.v))
    value = p * (v + x * m) / (p * x + q - 1)
    return F.when(x.isNotNull() & (x > 0) & m.isNotNull() & (m > 0) & ~F.isnan(m), value)


def problem(penalizer: float = DEFAULT_PENALIZER, weight: str = "_w", start: float = 0.1) -> fitting.Problem:
    return fitting.Problem(
        ["p", "q", "v"], likelihood_terms(), likelihood_by_count, penalizer, [start] * 3, weight
    )


def valid_weight(x: Column, m: Column) -> Column:
    return F.when(F.coalesce(valid_inputs(x, m), F.lit(False)), F.lit(1.0)).otherwise(F.lit(0.0))


def fit(
    features: DataFrame,
    penalizer: float = DEFAULT_PENALIZER,
    x: str = "frequency",
    m: str = "monetary_cltv_avg",
    start: float = 0.1,
) -> tuple[GammaGammaParams, fitting.FitOutcome]:
    """Fit p, q, v by penalised maximum likelihood; spend is not rescaled."""
    return fit_many(features, [penalizer], x, m, start)[0]


def fit_many(
    features: DataFrame, penalizers: Sequence[float], x: str = "frequency", m: str = "monetary_cltv_avg", start: float = 0.1
) -> list[tuple[GammaGammaParams, fitting.FitOutcome]]:
    """What ``fit`` returns for each of several penalties, found in the same passes over the customers."""
    usable = features.where(F.coalesce(valid_inputs(F.col(x), F.col(m)), F.lit(False)))
    rows = fitting.weighted_rows(usable.select(F.col(x).alias("x"), F.col(m).alias("m")), ["x", "m"])
    outcomes = fitting.minimize_many(rows, [problem(penalizer, "_w", start) for penalizer in penalizers])
    return [(GammaGammaParams(*outcome.params), outcome) for outcome in outcomes]


def likelihood_by_count(x: np.ndarray, p: float, q: float, v: float) -> dict[str, np.ndarray]:
    """The part of the log-likelihood and its derivatives that depends on the number of orders alone."""
    lgamma = np.vectorize(math.lgamma, otypes=[float])
    px = p * x
    return {
        "value": lgamma(px + q) - lgamma(px) - lgamma(q) + q * np.log(v) + px * np.log(x),
        "d_p": x * (digamma(px + q) - digamma(px) + np.log(x)),
        "d_q": digamma(px + q) - digamma(q) + np.log(v),
        "d_v": q / v,
        "d_p_p": x * x * (trigamma(px + q) - trigamma(px)),
        "d_p_q": x * trigamma(px + q),
        "d_q_q": trigamma(px + q) - trigamma(q),
        "d_q_v": 1 / v,
        "d_v_v": -q / v**2,
    }


def likelihood_terms() -> list[dict[str, Column]]:
    """The rest of the log-likelihood, from columns ``x`` and ``m`` and the parameters."""
    x, m, p, q, v = map(F.col, ("x", "m", "p", "q", "v"))
    made = {"n": p * x + q, "log_m": F.log(m), "log_s": F.log(x * m + v), "per_s": 1 / (x * m + v)}
    n, log_m, log_s, per_s = map(F.col, made)
    out = {
        "value": (p * x - 1) * log_m - n * log_s,
        "d_p": x * (log_m - log_s),
        "d_q": -log_s,
        "d_v": -n * per_s,
        "d_p_v": -x * per_s,
        "d_q_v": -per_s,
        "d_v_v": n * per_s * per_s,
    }
    return [made, out]


def params_frame(spark, params: GammaGammaParams, outcome: fitting.FitOutcome | None = None) -> DataFrame:
    row = (params.p, params.q, params.v)
    extra = (
        (outcome.rows, outcome.objective, outcome.iterations, outcome.converged)
        if outcome is not None
        else (None, None, None, None)
    )
    return spark.createDataFrame(
        [row + extra],
        "p double, q double, v double, rows bigint, objective double, iterations int, converged boolean",
    )
