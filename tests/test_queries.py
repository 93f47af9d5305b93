"""Whole jobs on the small tables, compared with their DuckDB reference SQL."""

import math
import os

import duckdb
import pandas as pd
import pytest

from patronage.plans import historical as H
from patronage.plans import marketing as M
from patronage.plans import orders as O
from patronage.plans import predictive as P
from patronage.streaming import invoice_stream, order_stream

CASES = [
    (H.run_drop_cancellations, H.DROP_CANCELLATIONS_SQL),
    (H.run_positive_quantity, H.POSITIVE_QUANTITY_SQL),
    (H.run_drop_incomplete, H.DROP_INCOMPLETE_SQL),
    (H.run_line_total, H.LINE_TOTAL_SQL),
    (H.run_invoice_cleaning_counts, H.INVOICE_CLEANING_COUNTS_SQL),
    (H.run_validate_invoice_lines, H.VALIDATE_INVOICE_LINES_SQL),
    (H.run_preview_invoice_lines, H.PREVIEW_INVOICE_LINES_SQL),
    (H.run_customer_rollup, H.CUSTOMER_ROLLUP_SQL),
    (H.run_repeat_and_churn, H.REPEAT_AND_CHURN_SQL),
    (H.run_average_order_value, H.AVERAGE_ORDER_VALUE_SQL),
    (H.run_purchase_frequency, H.PURCHASE_FREQUENCY_SQL),
    (H.run_profit_margin, H.PROFIT_MARGIN_SQL),
    (H.run_customer_value, H.CUSTOMER_VALUE_SQL),
    (H.run_historical_cltv, H.HISTORICAL_CLTV_SQL),
    (H.run_historical_cltv_run, H.HISTORICAL_CLTV_RUN_SQL),
    (H.run_top_historical_cltv, H.TOP_HISTORICAL_CLTV_SQL),
    (invoice_stream.run_stream_historical_cltv, H.HISTORICAL_CLTV_RUN_SQL),
    (P.run_omnichannel_totals, P.OMNICHANNEL_TOTALS_SQL),
    (P.run_drop_zero_spend, P.DROP_ZERO_SPEND_SQL),
    (P.run_repeat_customers, P.REPEAT_CUSTOMERS_SQL),
    (P.run_analysis_date, P.ANALYSIS_DATE_SQL),
    (P.run_parse_date_columns, P.PARSE_DATE_COLUMNS_SQL),
    (P.run_lifetime_features, P.LIFETIME_FEATURES_SQL),
    (P.run_outlier_limits, P.OUTLIER_LIMITS_SQL),
    (P.run_cap_outliers, P.CAP_OUTLIERS_SQL),
    (P.run_cltv_features, P.CLTV_FEATURES_SQL),
    (P.run_quantile_segments, P.QUANTILE_SEGMENTS_SQL),
    (O.run_dedup_order_feed, O.DEDUP_ORDER_FEED_SQL),
    (H.run_segment_summary, H.SEGMENT_SUMMARY_SQL),
    (H.run_historical_cltv_by_year, H.HISTORICAL_CLTV_BY_YEAR_SQL),
    (H.run_country_value_segments, H.COUNTRY_VALUE_SEGMENTS_SQL),
    (H.run_segment_history, H.SEGMENT_HISTORY_SQL),
    (H.run_customer_value_by_country, H.CUSTOMER_VALUE_BY_COUNTRY_SQL),
    (H.run_describe_invoice_numeric, H.DESCRIBE_INVOICE_NUMERIC_SQL),
    (P.run_describe_customer_numeric, P.DESCRIBE_CUSTOMER_NUMERIC_SQL),
    (P.run_column_info, P.COLUMN_INFO_SQL),
    (P.run_validate_customer_channels, P.VALIDATE_CUSTOMER_CHANNELS_SQL),
    (P.run_calibration_holdout_features, P.CALIBRATION_HOLDOUT_FEATURES_SQL),
    (P.run_probability_alive, P.PROBABILITY_ALIVE_SQL),
    (P.run_expected_order_value, P.EXPECTED_ORDER_VALUE_SQL),
    (P.run_bgnbd_log_likelihood, P.BGNBD_LOG_LIKELIHOOD_SQL),
    (P.run_gamma_gamma_log_likelihood, P.GAMMA_GAMMA_LOG_LIKELIHOOD_SQL),
    (O.run_table_shape, O.TABLE_SHAPE_SQL),
    (O.run_null_counts, O.NULL_COUNTS_SQL),
    (O.run_merge_new_orders, O.MERGE_NEW_ORDERS_SQL),
    (M.run_segment_product_profile, M.SEGMENT_PRODUCT_PROFILE_SQL),
    (M.run_rfm_scores, M.RFM_SCORES_SQL),
    (order_stream.run_stream_order_totals, order_stream.STREAM_ORDER_TOTALS_SQL),
]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def assert_same_rows(got, want):
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=lambda r: repr(_key(r)))
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=lambda r: repr(_key(r)))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)


def duck(tables_dir):
    con = duckdb.connect()
    for t in ["invoice_lines", "customer_channels", "channel_orders"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def folders(data_dir):
    out = [f"{data_dir}/sf0.001"]
    if os.path.isdir(f"{data_dir}/odd"):
        out.append(f"{data_dir}/odd")
    return out


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    for tables_dir in folders(data_dir):
        got = job(spark, tables_dir).collect()
        want = duck(tables_dir).execute(sql).fetchall()
        assert_same_rows(got, want)
