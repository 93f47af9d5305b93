"""Discounted customer value from the purchase and spend models.

value = E[spend per order] * sum over months i of
        (Y(k i) - Y(k (i - 1))) / (1 + d)^i,
with Y the expected purchases up to a horizon in weeks and k weeks a month.
It is revenue: no margin is applied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators import bgnbd, gamma_gamma

WEEKS_PER_MONTH = 4.345


def discounted_value(
    bg: bgnbd.BgNbdParams,
    gg: gamma_gamma.GammaGammaParams,
    x: Column,
    tx: Column,
    T: Column,
    m: Column,
    months: int = 6,
    periods_per_month: float = WEEKS_PER_MONTH,
    discount_rate: float = 0.01,
) -> Column:
    spend = gamma_gamma.expected_average_value(gg, x, m)
    # Sum of (Y_i - Y_(i-1)) d_i regrouped as sum of Y_i (d_i - d_(i+1)) + Y_n d_n,
    # so each horizon's series is evaluated once.
    d = [(1.0 + discount_rate) ** -i for i in range(1, months + 2)]
    total = F.lit(0.0)
    for i in range(1, months + 1):
        weight = d[i - 1] - d[i] if i < months else d[i - 1]
        total = total + bgnbd.expected_purchases(bg, periods_per_month * i, x, tx, T) * F.lit(weight)
    return spend * total


def month_horizons(months: int = 6, periods_per_month: float = WEEKS_PER_MONTH) -> dict[str, float]:
    return {f"_month{i}": periods_per_month * i for i in range(1, months + 1)}


def discounted_value_from_forecasts(
    spend: Column, forecasts: list[Column], discount_rate: float = 0.01
) -> Column:
    """The discounted value from expected purchases at the end of each month."""
    months = len(forecasts)
    d = [(1.0 + discount_rate) ** -i for i in range(1, months + 2)]
    total = F.lit(0.0)
    for i, y in enumerate(forecasts, start=1):
        weight = d[i - 1] - d[i] if i < months else d[i - 1]
        total = total + y * F.lit(weight)
    return spend * total


def add_discounted_value(
    df: DataFrame,
    bg: bgnbd.BgNbdParams,
    gg: gamma_gamma.GammaGammaParams,
    out: str = "cltv",
    extra_horizons: dict[str, float] | None = None,
    months: int = 6,
    periods_per_month: float = WEEKS_PER_MONTH,
    discount_rate: float = 0.01,
    x: str = "frequency",
    tx: str = "recency_cltv_week",
    T: str = "T_weekly",
    m: str = "monetary_cltv_avg",
) -> DataFrame:
    """Add the discounted value (and any extra forecast horizons) as columns."""
    monthly = month_horizons(months, periods_per_month)
    horizons = {**(extra_horizons or {}), **monthly}
    scored = bgnbd.purchase_forecasts(df, bg, horizons, x, tx, T)
    spend = gamma_gamma.expected_average_value(gg, F.col(x), F.col(m))
    value = discounted_value_from_forecasts(spend, [F.col(n) for n in monthly], discount_rate)
    return scored.withColumn(out, value).drop(*monthly)
