"""Predictive lifetime-value jobs over the ``customer_channels`` summary table.

The predictive job prepares features, fits the BG/NBD purchase model and the
Gamma-Gamma spend model by distributed penalised maximum likelihood, scores
every customer with forecasts and a six-month discounted value, and cuts the
value into quartile segments. The supporting jobs expose each step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.operators import bgnbd, features, fitting, gamma_gamma, outliers, profiling, valuation
from patronage.operators.cleaning import clean_invoice_lines
from patronage.operators.estimators import BgNbd
from patronage.operators.historical import customer_rollup, segment_summary
from patronage.operators.segments import quartile_segments
from patronage.plans.orders import OrderSummaryStore, dedup_order_feed, summary_from_export, summary_view
from patronage.plans.workspace import new_run_dir, written
from patronage.schemas import CAPPED_COLUMNS, CUSTOMER_CHANNELS
from patronage.sources.tables import read_channel_orders, read_customer_channels, read_invoice_lines

# Parameters of the published CD-retailer example, used when scoring without a fit.
EXAMPLE_BGNBD = bgnbd.BgNbdParams(r=0.243, alpha=4.414, a=0.793, b=2.426)
EXAMPLE_GAMMA_GAMMA = gamma_gamma.GammaGammaParams(p=6.25, q=3.74, v=15.44)

HOLDOUT_DAYS = 84
PREDICTED_COLUMNS = ["exp_sales_3_month", "exp_sales_6_month", "exp_average_value", "cltv"]

# Totals, the zero-spend rule and features of the uncapped customer table, for DuckDB.
OMNICHANNEL_TOTALS_SQL = """
SELECT *, order_num_total_ever_online + order_num_total_ever_offline AS order_num_total,
       customer_value_total_ever_offline + customer_value_total_ever_online AS customer_value_total
FROM customer_channels
"""
DROP_ZERO_SPEND_SQL = """
SELECT * FROM customer_channels
WHERE coalesce(customer_value_total_ever_offline + customer_value_total_ever_online <> 0, true)
   OR coalesce(order_num_total_ever_online + order_num_total_ever_offline = 0, false)
"""
REPEAT_CUSTOMERS_SQL = """
SELECT * FROM customer_channels
WHERE order_num_total_ever_online + order_num_total_ever_offline > 1
"""
_VALID_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d') END"
ANALYSIS_DATE_SQL = f"""
SELECT CAST(max({_VALID_DATE.format(c='last_order_date')}) AS DATE) AS max_last_order_date,
       CAST(max({_VALID_DATE.format(c='last_order_date')}) + INTERVAL 2 DAY AS DATE) AS analysis_date
FROM customer_channels
"""
PARSE_DATE_COLUMNS_SQL = f"""
SELECT master_id, order_channel, last_order_channel,
       {_VALID_DATE.format(c='first_order_date')} AS first_order_date,
       {_VALID_DATE.format(c='last_order_date')} AS last_order_date,
       {_VALID_DATE.format(c='last_order_date_online')} AS last_order_date_online,
       {_VALID_DATE.format(c='last_order_date_offline')} AS last_order_date_offline,
       order_num_total_ever_online, order_num_total_ever_offline,
       customer_value_total_ever_offline, customer_value_total_ever_online, interested_in_categories_12
FROM customer_channels
"""
LIFETIME_FEATURES_SQL = f"""
WITH a AS ({ANALYSIS_DATE_SQL})
SELECT master_id AS customer_id,
       date_diff('day', {_VALID_DATE.format(c='first_order_date')}, {_VALID_DATE.format(c='last_order_date')}) / 7 AS recency_cltv_week,
       date_diff('day', {_VALID_DATE.format(c='first_order_date')}, CAST(a.analysis_date AS TIMESTAMP)) / 7 AS T_weekly,
       order_num_total_ever_online + order_num_total_ever_offline AS frequency,
       CASE WHEN order_num_total_ever_online + order_num_total_ever_offline <> 0 THEN
         (customer_value_total_ever_offline + customer_value_total_ever_online)
         / (order_num_total_ever_online + order_num_total_ever_offline) END AS monetary_cltv_avg
FROM customer_channels, a
"""
_LIMITS = """
SELECT quantile_cont({c}, 0.01) AS q01, quantile_cont({c}, 0.99) AS q99 FROM customer_channels
"""
OUTLIER_LIMITS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, q01, q99, q01 - 1.5 * round_even(q99 - q01, 0) AS low_limit, "
    f"round_even(q99 + 1.5 * (q99 - q01), 0) AS up_limit FROM ({_LIMITS.format(c=c)})"
    for c in CAPPED_COLUMNS
)
_CAPPED = ", ".join(
    f"CASE WHEN {c} > (SELECT up_limit FROM ({OUTLIER_LIMITS_SQL}) WHERE column_name = '{c}') "
    f"THEN (SELECT up_limit FROM ({OUTLIER_LIMITS_SQL}) WHERE column_name = '{c}') ELSE {c} END AS {c}"
    for c in CAPPED_COLUMNS
)
CAP_OUTLIERS_SQL = f"""
SELECT master_id, order_channel, last_order_channel, first_order_date, last_order_date,
       last_order_date_online, last_order_date_offline, {_CAPPED}, interested_in_categories_12
FROM customer_channels
"""
_CLTV_CTES = f"""
c AS ({CAP_OUTLIERS_SQL}),
k AS (SELECT *, order_num_total_ever_online + order_num_total_ever_offline AS o,
             customer_value_total_ever_offline + customer_value_total_ever_online AS s,
             {_VALID_DATE.format(c='first_order_date')} AS f, {_VALID_DATE.format(c='last_order_date')} AS l
      FROM c),
m AS (SELECT * FROM k WHERE (coalesce(s <> 0, true) OR coalesce(o = 0, false)) AND f IS NOT NULL AND l IS NOT NULL),
a AS (SELECT max(l) + INTERVAL 2 DAY AS ad FROM m),
feats AS (
  SELECT master_id AS customer_id, date_diff('day', f, l) / 7 AS recency_cltv_week,
         date_diff('day', f, a.ad) / 7 AS T_weekly, o AS frequency,
         CASE WHEN o <> 0 THEN s / o END AS monetary_cltv_avg
  FROM m, a WHERE o > 1)
"""
CLTV_FEATURES_SQL = f"WITH {_CLTV_CTES} SELECT * FROM feats"

# Orders in the twelve weeks after the analysis date, joined to the features.
CALIBRATION_HOLDOUT_FEATURES_SQL = f"""
WITH {_CLTV_CTES},
h AS (SELECT master_id, count(*) AS n, coalesce(sum(amount), 0) AS spend
      FROM (SELECT DISTINCT ON (order_id) * FROM channel_orders ORDER BY order_id, arrived_at) o, a
      WHERE order_ts >= a.ad AND order_ts < a.ad + INTERVAL 84 DAY GROUP BY master_id)
SELECT feats.*, CAST(coalesce(h.n, 0) AS BIGINT) AS holdout_orders, coalesce(h.spend, 0.0) AS holdout_spend
FROM feats LEFT JOIN h ON feats.customer_id = h.master_id
"""

# Scores with the example parameters (r, alpha, a, b) = (0.243, 4.414, 0.793, 2.426)
# and (p, q, v) = (6.25, 3.74, 15.44).
_BG_VALID = "frequency = floor(frequency) AND recency_cltv_week >= 0 AND recency_cltv_week <= T_weekly"
PROBABILITY_ALIVE_SQL = f"""
WITH {_CLTV_CTES}
SELECT customer_id, CASE WHEN {_BG_VALID} THEN CASE WHEN frequency > 0 THEN
  1 / (1 + 0.793 / (2.426 + frequency - 1) * pow((4.414 + T_weekly) / (4.414 + recency_cltv_week), 0.243 + frequency))
  ELSE 1.0 END END AS p_alive
FROM feats
"""
EXPECTED_ORDER_VALUE_SQL = f"""
WITH {_CLTV_CTES}
SELECT customer_id, CASE WHEN monetary_cltv_avg > 0 AND frequency > 0 THEN
  6.25 * (15.44 + frequency * monetary_cltv_avg) / (6.25 * frequency + 3.74 - 1) END AS exp_average_value
FROM feats
"""
BGNBD_LOG_LIKELIHOOD_SQL = f"""
WITH {_CLTV_CTES},
t AS (SELECT customer_id, frequency AS x, recency_cltv_week AS tx, T_weekly AS tt,
        lgamma(0.243 + frequency) - lgamma(0.243) + 0.243 * ln(4.414) + lgamma(0.793 + 2.426)
          + lgamma(2.426 + frequency) - lgamma(2.426) - lgamma(0.793 + 2.426 + frequency) AS c,
        -(0.243 + frequency) * ln(4.414 + T_weekly) AS u,
        CASE WHEN frequency > 0 THEN ln(0.793) - ln(2.426 + frequency - 1)
             - (0.243 + frequency) * ln(4.414 + recency_cltv_week) END AS w
      FROM feats)
SELECT customer_id, CASE WHEN x = floor(x) AND tx >= 0 AND tx <= tt THEN
  CASE WHEN x > 0 THEN c + greatest(u, w) + ln(1 + exp(-abs(u - w))) ELSE c + u END END AS log_likelihood
FROM t
"""
GAMMA_GAMMA_LOG_LIKELIHOOD_SQL = f"""
WITH {_CLTV_CTES}
SELECT customer_id, CASE WHEN monetary_cltv_avg > 0 AND frequency > 0 AND frequency = floor(frequency) THEN
  lgamma(6.25 * frequency + 3.74) - lgamma(6.25 * frequency) - lgamma(3.74) + 3.74 * ln(15.44)
  + (6.25 * frequency - 1) * ln(monetary_cltv_avg) + 6.25 * frequency * ln(frequency)
  - (6.25 * frequency + 3.74) * ln(frequency * monetary_cltv_avg + 15.44) END AS log_likelihood
FROM feats
"""
_BAD_TEXT = " OR ".join(
    f"({c} IS NOT NULL AND {_VALID_DATE.format(c=c)} IS NULL)"
    for c in ["first_order_date", "last_order_date", "last_order_date_online", "last_order_date_offline"]
)
_MISSING = " OR ".join(f"{c} IS NULL OR isnan({c})" for c in CAPPED_COLUMNS)
_BAD_COUNT = " OR ".join(
    f"coalesce({c} < 0 OR (NOT isnan({c}) AND {c} <> floor({c})), false)"
    for c in ["order_num_total_ever_online", "order_num_total_ever_offline"]
)
# Customer keys per broken input rule, with the number of their rows breaking it.
VALIDATE_CUSTOMER_CHANNELS_SQL = f"""
WITH c AS (SELECT *, count(*) OVER (PARTITION BY master_id) AS key_rows FROM customer_channels),
r AS (
  SELECT master_id, 'bad_date' AS reason FROM c
   WHERE first_order_date IS NULL OR last_order_date IS NULL OR {_BAD_TEXT}
  UNION ALL SELECT master_id, 'missing_value' FROM c WHERE {_MISSING}
  UNION ALL SELECT master_id, 'bad_count' FROM c WHERE {_BAD_COUNT}
  UNION ALL SELECT master_id, 'date_order' FROM c
   WHERE {_VALID_DATE.format(c='last_order_date')} < {_VALID_DATE.format(c='first_order_date')}
  UNION ALL SELECT master_id, 'repeated_key' FROM c WHERE key_rows > 1)
SELECT master_id, reason, CAST(count(*) AS BIGINT) AS rows FROM r GROUP BY master_id, reason
"""
COLUMN_INFO_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{f.name}' AS column_name, "
    f"'{f.dataType.simpleString()}' AS data_type, "
    + (
        f"CAST(count(*) FILTER (WHERE {f.name} IS NOT NULL AND NOT isnan({f.name})) AS BIGINT) AS non_null"
        if f.dataType.simpleString() == "double"
        else f"CAST(count({f.name}) AS BIGINT) AS non_null"
    )
    + " FROM customer_channels"
    for i, f in enumerate(CUSTOMER_CHANNELS.fields)
)
DESCRIBE_CUSTOMER_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    f"quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM customer_channels"
    for c in CAPPED_COLUMNS
)

QUANTILE_SEGMENTS_SQL = """
WITH t AS (SELECT master_id, customer_value_total_ever_offline + customer_value_total_ever_online AS v
           FROM customer_channels),
e AS (SELECT quantile_cont(v, 0.25) AS e1, quantile_cont(v, 0.5) AS e2, quantile_cont(v, 0.75) AS e3 FROM t)
SELECT master_id, v AS customer_value_total,
       CASE WHEN v IS NULL THEN NULL WHEN v <= e1 THEN 'D' WHEN v <= e2 THEN 'C'
            WHEN v <= e3 THEN 'B' ELSE 'A' END AS segment
FROM t, e
"""


def _channels(spark, tables_dir):
    return read_customer_channels(spark, tables_dir)


def run_outlier_limits(spark, tables_dir):
    return outliers.limits_frame(spark, outliers.outlier_limits(_channels(spark, tables_dir)))


def run_approx_outlier_limits(spark, tables_dir):
    """Limits from sketch percentiles with rank error at most n / 100000."""
    limits = outliers.outlier_limits(_channels(spark, tables_dir), approximate=True, accuracy=100_000)
    return outliers.limits_frame(spark, limits)


def run_cap_outliers(spark, tables_dir):
    return outliers.cap_outliers(_channels(spark, tables_dir))


def run_omnichannel_totals(spark, tables_dir):
    return features.omnichannel_totals(_channels(spark, tables_dir))


def run_drop_zero_spend(spark, tables_dir):
    return features.drop_zero_spend(_channels(spark, tables_dir))


def run_repeat_customers(spark, tables_dir):
    return features.repeat_customers(_channels(spark, tables_dir))


def run_parse_date_columns(spark, tables_dir):
    return features.parse_date_columns(_channels(spark, tables_dir))


def run_analysis_date(spark, tables_dir):
    return features.analysis_date_frame(_channels(spark, tables_dir))


def run_lifetime_features(spark, tables_dir):
    return features.lifetime_features(_channels(spark, tables_dir))


def run_cltv_features(spark, tables_dir):
    return features.cltv_features(_channels(spark, tables_dir))


def run_describe_customer_numeric(spark, tables_dir):
    return profiling.describe_numeric(_channels(spark, tables_dir), CAPPED_COLUMNS)


def run_column_info(spark, tables_dir):
    return profiling.column_info(_channels(spark, tables_dir))


def run_quantile_segments(spark, tables_dir):
    totals = features.omnichannel_totals(_channels(spark, tables_dir))
    return quartile_segments(totals, "customer_value_total", "segment").select(
        "master_id", "customer_value_total", "segment"
    )


def validate_customer_channels(channels: DataFrame, quarantine_path: str) -> DataFrame:
    """Write rows breaking an input rule to a quarantine table; return counts per key and rule."""
    features.violating_rows(channels).write.mode("overwrite").parquet(quarantine_path)
    return features.violations_by_key(channels.sparkSession.read.parquet(quarantine_path))


def run_validate_customer_channels(spark, tables_dir):
    run = new_run_dir(spark, "validate_customer_channels")
    return validate_customer_channels(_channels(spark, tables_dir), f"{run}/quarantine")


# Scoring with given parameters.


def _feature_cols():
    return F.col("frequency"), F.col("recency_cltv_week"), F.col("T_weekly"), F.col("monetary_cltv_avg")


def score(feats: DataFrame, bg: bgnbd.BgNbdParams, gg: gamma_gamma.GammaGammaParams) -> DataFrame:
    """Forecasts, expected spend and six-month discounted value per feature row.

    Rows that either model's fit leaves out (fractional frequency, recency
    outside 0 to age, spend not above 0 or missing) get nulls in all four columns.
    """
    x, tx, T, m = _feature_cols()
    scored = valuation.add_discounted_value(
        feats, bg, gg, extra_horizons={"exp_sales_3_month": 12.0, "exp_sales_6_month": 24.0}
    )
    scored = scored.withColumn("exp_average_value", gamma_gamma.expected_average_value(gg, x, m))
    usable = in_both_fits()
    return scored.select(*feats.columns, *[F.when(usable, F.col(c)).alias(c) for c in PREDICTED_COLUMNS])


def in_both_fits() -> Column:
    x, tx, T, m = _feature_cols()
    return F.coalesce(bgnbd.valid_inputs(x, tx, T), F.lit(False)) & (gamma_gamma.valid_weight(x, m) > 0)


def fit_models(feats: DataFrame, bgnbd_penalizer: float, gamma_gamma_penalizer: float):
    """Fit both models together: every Spark pass serves both searches."""
    x, tx, T, m = _feature_cols()
    _, scale = bgnbd.fit_rows(feats, weight="_wb")
    rows = feats.select(
        x.alias("x"),
        (tx / scale).alias("tx_s"),
        (T / scale).alias("T_s"),
        m.alias("m"),
        F.when(F.coalesce(bgnbd.valid_inputs(x, tx, T), F.lit(False)), F.lit(1.0)).otherwise(F.lit(0.0)).alias("_wb"),
        gamma_gamma.valid_weight(x, m).alias("_wg"),
    )
    # Spend makes nearly every row distinct, so grouping equal ones would shuffle all for nothing.
    bg_out, gg_out = fitting.minimize_many(
        rows.where((F.col("_wb") > 0) | (F.col("_wg") > 0)),
        [bgnbd.problem(bgnbd_penalizer, "_wb"), gamma_gamma.problem(gamma_gamma_penalizer, "_wg")],
    )
    return bgnbd.params_from(bg_out, scale), bg_out, gamma_gamma.GammaGammaParams(*gg_out.params), gg_out


def score_and_segment(feats, bg, gg, out_path: str | None = None) -> DataFrame:
    scored = score(feats, bg, gg)
    if out_path is not None:
        # Materialise the scores once: the quartile search reads them several times.
        scored.write.mode("overwrite").parquet(f"{out_path}/_scores")
        scored = feats.sparkSession.read.parquet(f"{out_path}/_scores")
    return quartile_segments(scored, "cltv", "cltv_segment")


def run_expected_purchases(spark, tables_dir):
    feats = features.cltv_features(_channels(spark, tables_dir))
    week = bgnbd.purchase_forecasts(feats, EXAMPLE_BGNBD, {"expected_purchases_1_week": 1.0})
    return week.select("customer_id", "expected_purchases_1_week")


def run_purchase_horizons(spark, tables_dir):
    feats = features.cltv_features(_channels(spark, tables_dir))
    horizons = {"exp_sales_3_month": 12.0, "exp_sales_6_month": 24.0}
    return bgnbd.purchase_forecasts(feats, EXAMPLE_BGNBD, horizons).select("customer_id", *horizons)


def run_probability_alive(spark, tables_dir):
    x, tx, T, _ = _feature_cols()
    feats = features.cltv_features(_channels(spark, tables_dir))
    return feats.select("customer_id", bgnbd.probability_alive(EXAMPLE_BGNBD, x, tx, T).alias("p_alive"))


def run_expected_order_value(spark, tables_dir):
    x, _, _, m = _feature_cols()
    feats = features.cltv_features(_channels(spark, tables_dir))
    return feats.select(
        "customer_id", gamma_gamma.expected_average_value(EXAMPLE_GAMMA_GAMMA, x, m).alias("exp_average_value")
    )


def run_discounted_cltv(spark, tables_dir):
    feats = features.cltv_features(_channels(spark, tables_dir))
    return valuation.add_discounted_value(feats, EXAMPLE_BGNBD, EXAMPLE_GAMMA_GAMMA).select("customer_id", "cltv")


def run_bgnbd_log_likelihood(spark, tables_dir):
    x, tx, T, _ = _feature_cols()
    feats = features.cltv_features(_channels(spark, tables_dir))
    return feats.select("customer_id", bgnbd.log_likelihood(EXAMPLE_BGNBD, x, tx, T).alias("log_likelihood"))


def run_gamma_gamma_log_likelihood(spark, tables_dir):
    x, _, _, m = _feature_cols()
    feats = features.cltv_features(_channels(spark, tables_dir))
    return feats.select(
        "customer_id", gamma_gamma.log_likelihood(EXAMPLE_GAMMA_GAMMA, x, m).alias("log_likelihood")
    )


def frequency_calibration(feats: DataFrame, bg: bgnbd.BgNbdParams, max_n: int = 6) -> DataFrame:
    """Actual against model-expected customers per purchase count, plus a tail row."""
    x, tx, T, _ = _feature_cols()
    rows = feats.where(F.coalesce(bgnbd.valid_inputs(x, tx, T), F.lit(False)))
    probs = bgnbd.period_probabilities(bg, T, max_n)
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(x == n).alias(f"a{n}") for n in range(max_n + 1)],
        F.count_if(x > max_n).alias("tail"),
        *[F.sum(p).alias(f"e{n}") for n, p in enumerate(probs)],
    )
    expected = [F.coalesce(F.col(f"e{n}"), F.lit(0.0)) for n in range(max_n + 1)]
    tail_expected = F.col("n").cast("double")
    for e in expected:
        tail_expected = tail_expected - e
    entries = [
        F.struct(F.lit(str(n)).alias("frequency"), F.col(f"a{n}").cast("bigint").alias("actual"), expected[n].alias("expected"))
        for n in range(max_n + 1)
    ]
    entries.append(
        F.struct(F.lit(f"{max_n + 1}+").alias("frequency"), F.col("tail").cast("bigint").alias("actual"), tail_expected.alias("expected"))
    )
    return stats.select(F.inline(F.array(*entries)))


def run_frequency_calibration(spark, tables_dir):
    return frequency_calibration(features.cltv_features(_channels(spark, tables_dir)), EXAMPLE_BGNBD)


# Fitting and the whole predictive job.


def persisted_features(
    channels: DataFrame, analysis: dt.date | None = None, keep: tuple[str, ...] = (), repeat_only: bool = False
):
    feats, analysis = features.prepare_cltv_features(channels, analysis, keep=keep, repeat_only=repeat_only)
    return feats.persist(StorageLevel.MEMORY_AND_DISK), analysis


def write_params(frame: DataFrame, path: str) -> DataFrame:
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.parquet(path)


def run_bgnbd_fit(spark, tables_dir):
    params, outcome = bgnbd.fit(written(features.cltv_features(_channels(spark, tables_dir)), "bgnbd_input"))
    stored = write_params(bgnbd.params_frame(spark, params, outcome), f"{new_run_dir(spark, 'bgnbd_fit')}/params")
    return stored.select("r", "alpha", "a", "b", "rows", "objective")


def run_gamma_gamma_fit(spark, tables_dir):
    params, outcome = gamma_gamma.fit(written(features.cltv_features(_channels(spark, tables_dir)), "gamma_gamma_input"))
    stored = write_params(
        gamma_gamma.params_frame(spark, params, outcome), f"{new_run_dir(spark, 'gamma_gamma_fit')}/params"
    )
    return stored.select("p", "q", "v", "rows", "objective")


@dataclass
class PredictiveRun:
    scored: DataFrame
    bgnbd: bgnbd.BgNbdParams
    bgnbd_fit: object
    gamma_gamma: gamma_gamma.GammaGammaParams
    gamma_gamma_fit: object
    analysis_date: dt.date | None
    out_path: str


RESULT_COLUMNS = [
    "customer_id",
    "recency_cltv_week",
    "T_weekly",
    "frequency",
    "monetary_cltv_avg",
    "exp_sales_3_month",
    "exp_sales_6_month",
    "exp_average_value",
    "cltv",
    "cltv_segment",
]


def predictive_cltv_run(
    channels: DataFrame,
    out_path: str,
    *,
    analysis: dt.date | None = None,
    bgnbd_penalizer: float = bgnbd.DEFAULT_PENALIZER,
    gamma_gamma_penalizer: float = gamma_gamma.DEFAULT_PENALIZER,
    quarantine: bool = True,
    repeat_only: bool = False,
) -> PredictiveRun:
    """The whole predictive job; writes parameters, quarantine and scores under ``out_path``.

    ``repeat_only`` counts orders after the first as frequency, as the BG/NBD paper
    does, instead of all orders.

    Every output is written in overwrite mode, so a rerun after a stop
    replaces the previous output instead of adding to it.
    """
    if quarantine:
        features.rows_breaking_rules(channels).write.mode("overwrite").parquet(f"{out_path}/quarantine")
    feats, analysis = persisted_features(channels, analysis, repeat_only=repeat_only)
    return _fit_and_score(feats, analysis, out_path, bgnbd_penalizer, gamma_gamma_penalizer)


def _fit_and_score(
    feats: DataFrame, analysis: dt.date | None, out_path: str, bgnbd_penalizer: float, gamma_gamma_penalizer: float
) -> PredictiveRun:
    """Fit both models to persisted features, then write their parameters and the scored customers."""
    spark = feats.sparkSession
    try:
        bg, bg_fit, gg, gg_fit = fit_models(feats, bgnbd_penalizer, gamma_gamma_penalizer)
        bgnbd.params_frame(spark, bg, bg_fit).write.mode("overwrite").parquet(f"{out_path}/bgnbd_params")
        gamma_gamma.params_frame(spark, gg, gg_fit).write.mode("overwrite").parquet(
            f"{out_path}/gamma_gamma_params"
        )
        segmented = score_and_segment(feats, bg, gg, out_path).select(RESULT_COLUMNS)
        segmented.write.mode("overwrite").parquet(f"{out_path}/customers")
    finally:
        feats.unpersist()
    scored = spark.read.parquet(f"{out_path}/customers")
    return PredictiveRun(scored, bg, bg_fit, gg, gg_fit, analysis, out_path)


def predictive_cltv_from_csv(spark: SparkSession, csv_folder: str, out_path: str, **kwargs) -> PredictiveRun:
    """The predictive job on a CSV export read with the declared schema.

    Lines that do not parse are kept in ``<out_path>/unparsed``; rows that
    break an input rule are kept with their reasons in ``<out_path>/quarantine``.
    """
    from patronage.sources.customers_csv import read_customers_csv

    channels = read_customers_csv(spark, csv_folder, f"{out_path}/unparsed")
    return predictive_cltv_run(channels, out_path, **kwargs)


def _predictive(spark, tables_dir) -> PredictiveRun:
    return predictive_cltv_run(_channels(spark, tables_dir), new_run_dir(spark, "predictive_cltv_run"))


def run_predictive_cltv_run(spark, tables_dir):
    return _predictive(spark, tables_dir).scored


def run_repeat_frequency_cltv_run(spark, tables_dir):
    """The predictive job with the paper's frequency, orders after the first."""
    out_path = new_run_dir(spark, "repeat_frequency_cltv_run")
    return predictive_cltv_run(_channels(spark, tables_dir), out_path, repeat_only=True).scored


def invoice_features(clean_lines: DataFrame) -> tuple[DataFrame, dt.date | None]:
    """Model input from invoice lines alone, for customers with more than one invoice, and the analysis date."""
    day = F.to_date("invoice_date")
    dates = clean_lines.groupBy("customer_id").agg(F.min(day).alias("first"), F.max(day).alias("last"))
    customers = written(customer_rollup(clean_lines).join(dates, "customer_id"), "invoice_customers")
    latest = customers.agg(F.max("last")).first()[0]
    analysis = None if latest is None else latest + dt.timedelta(days=2)
    limits = outliers.outlier_limits(customers, ["total_transaction", "total_price"])
    capped = outliers.cap_outliers(customers, limits)
    frequency = F.col("total_transaction").cast("double")
    feats = capped.select(
        "customer_id",
        (F.datediff("last", "first") / 7.0).alias("recency_cltv_week"),
        (F.datediff(F.lit(analysis).cast("date"), "first") / 7.0).alias("T_weekly"),
        frequency.alias("frequency"),
        (F.col("total_price") / frequency).alias("monetary_cltv_avg"),
    )
    return feats.where("frequency > 1"), analysis


def run_invoice_predictive_cltv_run(spark, tables_dir):
    """The predictive job for a shop that has invoice lines and no customer summary."""
    feats, analysis = invoice_features(clean_invoice_lines(read_invoice_lines(spark, tables_dir)))
    out_path = new_run_dir(spark, "invoice_predictive_cltv_run")
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    return _fit_and_score(feats, analysis, out_path, bgnbd.DEFAULT_PENALIZER, gamma_gamma.DEFAULT_PENALIZER).scored


def fitted_scores(spark, tables_dir) -> tuple[DataFrame, bgnbd.BgNbdParams, dt.date | None]:
    """Every customer scored with newly fitted models, without segments or quarantine (written once);
    the purchase model; and the analysis date."""
    feats, analysis = persisted_features(_channels(spark, tables_dir))
    try:
        bg, _, gg, _ = fit_models(feats, bgnbd.DEFAULT_PENALIZER, gamma_gamma.DEFAULT_PENALIZER)
        return written(score(feats, bg, gg), "fitted_scores"), bg, analysis
    finally:
        feats.unpersist()


def store_params(spark, path: str, bg: bgnbd.BgNbdParams, gg: gamma_gamma.GammaGammaParams) -> None:
    bgnbd.params_frame(spark, bg).write.mode("overwrite").parquet(f"{path}/bgnbd_params")
    gamma_gamma.params_frame(spark, gg).write.mode("overwrite").parquet(f"{path}/gamma_gamma_params")


def load_params(spark, path: str) -> tuple[bgnbd.BgNbdParams, gamma_gamma.GammaGammaParams]:
    b = spark.read.parquet(f"{path}/bgnbd_params").first()
    g = spark.read.parquet(f"{path}/gamma_gamma_params").first()
    return bgnbd.BgNbdParams(b["r"], b["alpha"], b["a"], b["b"]), gamma_gamma.GammaGammaParams(g["p"], g["q"], g["v"])


def score_with_stored_params(channels: DataFrame, params_path: str, out_path: str) -> DataFrame:
    """Score customers with parameters read from a stored table, without fitting."""
    spark = channels.sparkSession
    bg, gg = load_params(spark, params_path)
    feats, _ = features.prepare_cltv_features(channels)
    segmented = score_and_segment(feats, bg, gg, out_path).select(RESULT_COLUMNS)
    segmented.write.mode("overwrite").parquet(f"{out_path}/customers")
    return spark.read.parquet(f"{out_path}/customers")


def run_score_with_fixed_params(spark, tables_dir):
    run = new_run_dir(spark, "score_with_fixed_params")
    store_params(spark, f"{run}/model", EXAMPLE_BGNBD, EXAMPLE_GAMMA_GAMMA)
    return score_with_stored_params(_channels(spark, tables_dir), f"{run}/model", f"{run}/scores")


def export_rows(summary: DataFrame) -> DataFrame:
    """A customer summary with its dates as text, as exports have them."""
    return summary.withColumns({c: F.col(c).cast("string") for c, kind in summary.dtypes if kind == "date"})


def refresh_customer_scores(
    channels: DataFrame, orders: DataFrame, store: OrderSummaryStore, params_path: str, out_path: str
) -> DataFrame:
    """Apply new orders to the stored summary, rescore everyone, and set values and segments before and after side by side.

    Both summaries are scored on their own, each with its outlier limits, analysis date
    and segment edges. Orders that the store already has change nothing.
    """
    store.initialize(channels)
    store.merge(orders)
    sides = []
    for name, summary in (("before", summary_view(summary_from_export(channels))), ("after", store.current())):
        scored = score_with_stored_params(export_rows(summary), params_path, f"{out_path}/{name}")
        sides.append(
            scored.select(
                F.col("customer_id").alias("master_id"), F.col("cltv").alias(f"cltv_{name}"), F.col("cltv_segment").alias(f"segment_{name}")
            )
        )
    return sides[0].join(sides[1], "master_id", "full_outer")


def run_refresh_customer_scores(spark, tables_dir):
    run = new_run_dir(spark, "refresh_customer_scores")
    store_params(spark, f"{run}/model", EXAMPLE_BGNBD, EXAMPLE_GAMMA_GAMMA)
    store = OrderSummaryStore(spark, f"{run}/summary")
    return refresh_customer_scores(
        _channels(spark, tables_dir), read_channel_orders(spark, tables_dir), store, f"{run}/model", f"{run}/scores"
    )


def run_top_next_week(spark, tables_dir):
    feats, _ = persisted_features(_channels(spark, tables_dir))
    try:
        bg, _ = bgnbd.fit(feats)
        week = bgnbd.purchase_forecasts(feats, bg, {"expected_purchases_1_week": 1.0})
        top = profiling.top_k(week.select("customer_id", "expected_purchases_1_week"), "expected_purchases_1_week", "customer_id", 10)
        return written(top, "top_next_week").orderBy("rank")
    finally:
        feats.unpersist()


_TOP_HORIZON_COLUMNS = [
    "customer_id",
    "recency_cltv_week",
    "T_weekly",
    "frequency",
    "monetary_cltv_avg",
    "exp_sales_3_month",
    "exp_sales_6_month",
]


def _top_by_horizon(spark, tables_dir, column: str) -> DataFrame:
    """The ten highest forecasts: needs the purchase model and two horizons only."""
    feats, _ = persisted_features(_channels(spark, tables_dir))
    try:
        bg, _ = bgnbd.fit(feats)
        horizons = {"exp_sales_3_month": 12.0, "exp_sales_6_month": 24.0}
        scored = bgnbd.purchase_forecasts(feats.where(in_both_fits()), bg, horizons).select(_TOP_HORIZON_COLUMNS)
        return written(profiling.top_k(scored, column, "customer_id", 10), "top_by_horizon").orderBy("rank")
    finally:
        feats.unpersist()


def run_top_3_month(spark, tables_dir):
    return _top_by_horizon(spark, tables_dir, "exp_sales_3_month")


def run_top_6_month(spark, tables_dir):
    return _top_by_horizon(spark, tables_dir, "exp_sales_6_month")


def run_top_predicted_cltv(spark, tables_dir):
    scored = fitted_scores(spark, tables_dir)[0].select(
        "customer_id", "frequency", "monetary_cltv_avg", "exp_sales_3_month", "exp_sales_6_month",
        "exp_average_value", "cltv",
    )
    return profiling.top_k(scored, "cltv", "customer_id", 20)


def predicted_segment_summary(scored: DataFrame) -> DataFrame:
    summary = segment_summary(scored, ["cltv", "exp_sales_6_month", "exp_average_value"], "cltv_segment")
    return summary.select(
        "cltv_segment",
        F.col("cltv_count").alias("customers"),
        "cltv_mean",
        "cltv_sum",
        "exp_sales_6_month_mean",
        "exp_sales_6_month_sum",
        "exp_average_value_mean",
        "exp_average_value_sum",
    )


def run_predicted_segment_summary(spark, tables_dir):
    return predicted_segment_summary(quartile_segments(fitted_scores(spark, tables_dir)[0], "cltv", "cltv_segment"))


def alive_probability_bands(scored: DataFrame, bg: bgnbd.BgNbdParams, bands: int = 10) -> DataFrame:
    """Customers grouped by their probability of being alive, in equal-width bands.

    Band ``i`` (1..``bands``) holds probabilities in [(i-1)/bands, i/bands),
    the last band also holding 1. Per band: customers, mean probability, and
    the sum and mean of expected six-month purchases and six-month value
    (nulls left out of the value columns). Every band is present, empty ones
    with zero customers. Customers whose inputs the model cannot score have
    no probability and are left out. The aggregation is a hash aggregate with
    map-side partial sums, so a crowded band costs no more than a sparse one.
    """
    x, tx, T, _ = _feature_cols()
    p_alive = bgnbd.probability_alive(bg, x, tx, T)
    banded = scored.select(
        p_alive.alias("p_alive"), "exp_sales_6_month", "cltv"
    ).where(F.col("p_alive").isNotNull())
    band = (F.least(F.floor(F.col("p_alive") * bands), F.lit(bands - 1)) + 1).cast("int")
    stats = banded.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("p_alive").alias("p_alive_mean"),
        F.sum("exp_sales_6_month").alias("exp_sales_6_month_sum"),
        F.avg("exp_sales_6_month").alias("exp_sales_6_month_mean"),
        F.sum("cltv").alias("cltv_sum"),
        F.avg("cltv").alias("cltv_mean"),
    )
    spark = scored.sparkSession
    # The band list has ``bands`` rows, so broadcasting the per-band stats is bounded.
    labels = spark.range(1, bands + 1).select(F.col("id").cast("int").alias("band"))
    out = labels.join(F.broadcast(stats), "band", "left")
    return out.select(
        "band",
        ((F.col("band") - 1) / F.lit(float(bands))).alias("p_alive_low"),
        (F.col("band") / F.lit(float(bands))).alias("p_alive_high"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        "p_alive_mean",
        "exp_sales_6_month_sum",
        "exp_sales_6_month_mean",
        "cltv_sum",
        "cltv_mean",
    ).orderBy("band")


def run_alive_probability_bands(spark, tables_dir):
    scored, purchases, _ = fitted_scores(spark, tables_dir)
    return alive_probability_bands(scored, purchases)


def channel_segment_summary(segmented: DataFrame, channel_col: str = "order_channel") -> DataFrame:
    """Customers, six-month value and purchases per (channel, value segment).

    Only pairs that occur are listed; a missing channel or segment is its own
    group. The grouping key has few values, so the hash aggregation combines
    each task's rows before the shuffle and a dominant channel costs no more
    than a rare one.
    """
    return (
        segmented.groupBy(F.col(channel_col).alias("order_channel"), "cltv_segment")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("customers"),
            F.sum("cltv").alias("cltv_sum"),
            F.avg("cltv").alias("cltv_mean"),
            F.avg("exp_sales_6_month").alias("exp_sales_6_month_mean"),
            F.avg("exp_average_value").alias("exp_average_value_mean"),
        )
        .orderBy(F.col("order_channel").asc_nulls_last(), F.col("cltv_segment").asc_nulls_last())
    )


def channel_mix_segments(
    channels: DataFrame,
    out_path: str,
    *,
    analysis: dt.date | None = None,
    bgnbd_penalizer: float = bgnbd.DEFAULT_PENALIZER,
    gamma_gamma_penalizer: float = gamma_gamma.DEFAULT_PENALIZER,
) -> DataFrame:
    """The predictive job's value segments split by the customer's order channel.

    The channel rides along the features untouched, so the fits, forecasts
    and segments are those of the predictive job on the same input.
    """
    feats, _ = persisted_features(channels, analysis, keep=("order_channel",))
    try:
        bg, _, gg, _ = fit_models(feats, bgnbd_penalizer, gamma_gamma_penalizer)
        summary = channel_segment_summary(score_and_segment(feats, bg, gg, out_path))
        summary.write.mode("overwrite").parquet(f"{out_path}/channel_mix")
    finally:
        feats.unpersist()
    return channels.sparkSession.read.parquet(f"{out_path}/channel_mix").orderBy(
        F.col("order_channel").asc_nulls_last(), F.col("cltv_segment").asc_nulls_last()
    )


def run_channel_mix_segments(spark, tables_dir):
    return channel_mix_segments(_channels(spark, tables_dir), new_run_dir(spark, "channel_mix_segments"))


# Holdout: orders after the analysis date against the forecast.


def holdout_orders(orders: DataFrame, start: dt.date, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Per customer: distinct orders and their spend in [start, start + days).

    The window filter runs before the de-duplication, so the shuffle only
    carries orders inside the window; each order counts with its earliest
    delivery.
    """
    begin = F.lit(start).cast("timestamp_ntz")
    end = F.lit(start + dt.timedelta(days=days)).cast("timestamp_ntz")
    window = orders.where((F.col("order_ts") >= begin) & (F.col("order_ts") < end))
    per_order = dedup_order_feed(window)
    return per_order.groupBy("master_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("holdout_orders"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("holdout_spend"),
    )


def calibration_holdout_features(channels: DataFrame, orders: DataFrame, analysis: dt.date | None = None):
    feats, analysis = features.prepare_cltv_features(channels, analysis)
    if analysis is None:
        empty = feats.withColumns({"holdout_orders": F.lit(0).cast("bigint"), "holdout_spend": F.lit(0.0)})
        return empty, analysis
    hold = holdout_orders(orders, analysis).withColumnRenamed("master_id", "customer_id")
    joined = feats.join(hold, "customer_id", "left").select(
        *features.FEATURE_COLUMNS,
        F.coalesce("holdout_orders", F.lit(0)).cast("bigint").alias("holdout_orders"),
        F.coalesce("holdout_spend", F.lit(0.0)).alias("holdout_spend"),
    )
    return joined, analysis


def run_calibration_holdout_features(spark, tables_dir):
    return calibration_holdout_features(_channels(spark, tables_dir), read_channel_orders(spark, tables_dir))[0]


def holdout_evaluation(calibration: DataFrame, bg: bgnbd.BgNbdParams, horizon_weeks: float = 12.0) -> DataFrame:
    """Forecast against actual holdout purchases, per purchase-count group and overall."""
    x, tx, T, _ = _feature_cols()
    usable = calibration.where(F.coalesce(bgnbd.valid_inputs(x, tx, T), F.lit(False)))
    rows = bgnbd.purchase_forecasts(usable, bg, {"predicted": horizon_weeks}).select(
        F.when(x >= 7, F.lit("7+")).otherwise(x.cast("bigint").cast("string")).alias("group"),
        F.col("holdout_orders").cast("double").alias("actual"),
        "predicted",
    )
    both = rows.select(F.explode(F.array(F.col("group"), F.lit("all"))).alias("frequency_group"), "actual", "predicted")
    return both.groupBy("frequency_group").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg("actual").alias("actual_mean"),
        F.avg("predicted").alias("predicted_mean"),
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mae"),
    )


def run_holdout_evaluation(spark, tables_dir):
    channels = _channels(spark, tables_dir)
    calib, _ = calibration_holdout_features(channels, read_channel_orders(spark, tables_dir))
    calib = written(calib, "calibration")
    return holdout_evaluation(calib, bgnbd.fit(calib)[0])


def sales_forecast_by_week(run: PredictiveRun, orders: DataFrame, weeks: int = 24) -> DataFrame:
    """Expected orders and revenue of the scored customers for each week from the analysis date on, beside the real ones.

    A week's forecast is what the expected purchases grow by in it. Customers without a predicted value are
    left out, of the real orders too. The real figures are null for weeks that end after the latest order.
    """
    customers = run.scored.where(F.col("cltv").isNotNull())
    x, tx, T, _ = _feature_cols()
    alive = bgnbd.probability_alive(run.bgnbd, x, tx, T)
    # Purchases of those still buying depend on frequency and age alone, so equal customers are added up first.
    alike = customers.groupBy(x.alias("x"), T.alias("T")).agg(
        F.sum(alive).alias("alive"), F.sum(alive * F.col("exp_average_value")).alias("value")
    )
    tasks = int(customers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_week = alike.repartition(tasks, "x", "T").withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
    bought = by_week.withColumn("each", bgnbd.unconditional_purchases(run.bgnbd, F.col("week").cast("double"), F.col("x"), F.col("T")))
    so_far = bought.groupBy("week").agg(F.sum(F.col("each") * F.col("alive")).alias("orders"), F.sum(F.col("each") * F.col("value")).alias("revenue"))
    in_order = Window.orderBy("week")  # one row a week
    expected = so_far.select(
        "week", *[(F.col(c) - F.lag(c, 1, 0.0).over(in_order)).alias(f"expected_{c}") for c in ("orders", "revenue")]
    )
    start = F.lit(run.analysis_date).cast("date")
    once = dedup_order_feed(orders).select(F.col("master_id").alias("customer_id"), "order_ts", "amount")
    week = (F.floor(F.datediff(F.col("order_ts"), start) / 7) + 1).cast("int").alias("week")
    bought = once.join(customers.select("customer_id").distinct(), "customer_id", "left_semi").groupBy(week)
    actual = bought.agg(F.count("*").alias("orders"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"))
    latest = orders.agg(F.max("order_ts")).first()[0]
    known = F.date_add(start, F.col("week") * 7).cast("timestamp_ntz") <= F.lit(latest).cast("timestamp_ntz")
    # One row a week on either side.
    return expected.join(F.broadcast(actual), "week", "left").select(
        "week",
        F.date_add(start, (F.col("week") - 1) * 7).alias("week_start"),
        "expected_orders",
        "expected_revenue",
        F.when(known, F.coalesce("orders", F.lit(0))).cast("bigint").alias("actual_orders"),
        F.when(known, F.coalesce("revenue", F.lit(0.0))).alias("actual_revenue"),
    )


def run_sales_forecast_by_week(spark, tables_dir):
    """The forecast for all customers of the summary, one row each; written as a table with the models' parameters beside it."""
    out_path = new_run_dir(spark, "sales_forecast_by_week")
    summary = written(export_rows(summary_view(summary_from_export(_channels(spark, tables_dir)))), "customer_summary")
    forecast = sales_forecast_by_week(predictive_cltv_run(summary, out_path), read_channel_orders(spark, tables_dir))
    forecast.write.parquet(f"{out_path}/weeks")
    return spark.read.parquet(f"{out_path}/weeks")


def tune_purchase_penalty(
    calibration: DataFrame, model_path: str, penalties: Sequence[float] = (0.0001, 0.001, 0.01, 0.1), weeks: float = 12.0
) -> DataFrame:
    """The purchase model fitted with each penalty, with the error of its forecasts against the orders that followed.

    ``calibration`` has the features and ``holdout_orders``, the orders of the next ``weeks``. The model with the smallest
    root mean squared error (among equals the smallest penalty) is saved in ``model_path`` as a
    ``BgNbdModel``. No model is best where no customer can be scored.
    """
    x, tx, T, _ = _feature_cols()
    usable = calibration.where(F.coalesce(bgnbd.valid_inputs(x, tx, T), F.lit(False)))
    stage = BgNbd(weeks=[weeks], forecastPrefix="predicted_")
    penalties = sorted(set(penalties))
    models = stage.fit(usable, [{stage.penalty: penalty} for penalty in penalties])
    predicted, actual = F.col(f"predicted_{weeks:g}"), F.col("holdout_orders")
    errors = [
        model.transform(usable).agg(
            F.lit(k).alias("k"), F.avg(predicted), F.avg(actual.cast("double")), F.sqrt(F.avg(F.pow(predicted - actual, F.lit(2.0)))).alias("rmse")
        )
        for k, model in enumerate(models)
    ]
    # One row for each penalty.
    found = sorted(reduce(DataFrame.union, errors).collect())
    best = min((row for row in found if row["rmse"] is not None), key=lambda row: (row["rmse"], row["k"]), default=None)
    if best is not None:
        models[best["k"]].write().overwrite().save(model_path)
    rows = []
    for penalty, model, (k, *means) in zip(penalties, models, found):
        at = model.params_
        rows.append((float(penalty), at.r, at.alpha, at.a, at.b, *means, best is not None and k == best["k"]))
    schema = "penalty double, r double, alpha double, a double, b double, predicted_mean double, actual_mean double, rmse double, best boolean"
    return calibration.sparkSession.createDataFrame(rows, schema)


def run_tune_purchase_penalty(spark, tables_dir):
    calib, _ = calibration_holdout_features(_channels(spark, tables_dir), read_channel_orders(spark, tables_dir))
    model_path = f"{new_run_dir(spark, 'tune_purchase_penalty')}/model"
    return tune_purchase_penalty(written(calib, "calibration"), model_path)


def segment_holdout_value(segmented: DataFrame, holdout: DataFrame) -> DataFrame:
    """Forecast against real spend of each value segment in the weeks after the analysis date.

    ``holdout`` has the orders and spend of each customer in those weeks, as ``holdout_orders`` gives them.
    """
    rows = segmented.where(F.col("cltv_segment").isNotNull()).join(
        holdout.withColumnRenamed("master_id", "customer_id"), "customer_id", "left"
    )
    spend = F.coalesce("holdout_spend", F.lit(0.0))
    stats = rows.groupBy("cltv_segment").agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("holdout_orders") > 0).alias("buyers"),
        F.avg(F.col("exp_sales_3_month") * F.col("exp_average_value")).alias("predicted_spend_mean"),
        F.avg(spend).alias("actual_spend_mean"),
        F.sum(spend).alias("_spend"),
    )
    labels = segmented.sparkSession.createDataFrame([(s,) for s in "DCBA"], "cltv_segment string")
    # Four rows at most on either side.
    every = labels.join(F.broadcast(stats), "cltv_segment", "left").na.fill({"customers": 0, "buyers": 0})
    total = F.sum("_spend").over(Window.partitionBy())
    return every.withColumn("actual_spend_share", F.try_divide(F.coalesce("_spend", F.lit(0.0)), total)).drop("_spend")


def run_segment_holdout_value(spark, tables_dir):
    scored, _, analysis = fitted_scores(spark, tables_dir)
    segmented = quartile_segments(scored, "cltv", "cltv_segment")
    return segment_holdout_value(segmented, holdout_orders(read_channel_orders(spark, tables_dir), analysis))
