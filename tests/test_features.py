import datetime as dt

from pyspark.sql import functions as F

from helpers import CHANNEL_SCHEMA, channel, close, rows_by
from patronage.operators import features, outliers


def test_cltv_features(spark):
    rows = [
        channel("u1", "2021-01-05", "2021-03-16", 3.0, 1.0, 300.0, 100.0),
        channel("u2", "2020-06-02", "2021-05-30", 1.0, 1.0, 60.5, 40.0),
        channel("u3", "2021-05-25", "2021-05-25", 1.0, 1.0, 20.0, 10.0),
        channel("u4", "2021-02-01", "2021-02-01", 1.0, 0.0, 25.0, 0.0),
        channel("u5", "2021-02-01", "2021-03-01", 1.0, 1.0, 0.0, 0.0),
        channel("u6", "2021-02-01", "2021-02-01", 0.0, 0.0, 0.0, 0.0),
        channel("u7", "2021-02-01", "2021-03-01", None, 2.0, 10.0, 10.0),
        channel("u8", "2021-02-30", "2021-03-01", 2.0, 2.0, 10.0, 10.0),
    ]
    df = spark.createDataFrame(rows, CHANNEL_SCHEMA)
    feats, analysis = features.prepare_cltv_features(df)
    assert analysis == dt.date(2021, 6, 1)
    got = rows_by(feats, "customer_id")
    assert set(got) == {"u1", "u2", "u3"}
    for key, want in {"u1": (10, 21, 4, 100), "u2": (51.714285714, 52, 2, 50.25), "u3": (0, 1, 2, 15)}.items():
        r = got[key]
        vals = (r["recency_cltv_week"], r["T_weekly"], r["frequency"], r["monetary_cltv_avg"])
        assert all(close(a, b, 1e-8) for a, b in zip(vals, want))


def test_outlier_limits_and_capping(spark):
    values = [0.25] * 100 + [2.75] * 100 + [50.0, None]
    df = spark.createDataFrame([(v,) for v in values], "c double")
    (lim,) = outliers.outlier_limits(df, ["c"])
    assert (lim.q01, lim.q99, lim.up_limit, lim.low_limit) == (0.25, 2.75, 6.0, -2.75)
    capped = [r[0] for r in outliers.cap_outliers(df, [lim]).collect()]
    assert capped.count(6.0) == 1 and capped.count(None) == 1 and max(v for v in capped if v) == 6.0
    assert sorted(v for v in capped if v is not None and v != 6.0) == sorted(v for v in values if v is not None and v != 50.0)


def test_totals_keep_missing_sides_missing(spark):
    df = spark.createDataFrame([channel("a", "2021-01-01", "2021-01-02", None, 1.0, 5.0, None)], CHANNEL_SCHEMA)
    r = features.omnichannel_totals(df).first()
    assert r["order_num_total"] is None and r["customer_value_total"] is None


def test_zero_spend_rule(spark):
    rows = [
        channel("spend0_orders2", "2021-01-01", "2021-01-02", 1.0, 1.0, 0.0, 0.0),
        channel("spend0_orders0", "2021-01-01", "2021-01-02", 0.0, 0.0, 0.0, 0.0),
        channel("spend_null", "2021-01-01", "2021-01-02", 1.0, 1.0, None, 3.0),
        channel("spend5", "2021-01-01", "2021-01-02", 1.0, 1.0, 5.0, 0.0),
    ]
    kept = {r["master_id"] for r in features.drop_zero_spend(spark.createDataFrame(rows, CHANNEL_SCHEMA)).collect()}
    assert kept == {"spend0_orders0", "spend_null", "spend5"}


def test_date_parsing_rejects_invalid_texts(spark):
    texts = ["2021-05-30", "2021-02-30", "30.11.2020", "unknown", None, " 2021-05-30", "2021-5-30"]
    df = spark.createDataFrame([(t,) for t in texts], "first_order_date string")
    out = [r[0] for r in features.parse_date_columns(df).collect()]
    assert out == [dt.datetime(2021, 5, 30)] + [None] * 6


def test_validation_rules(spark):
    rows = [
        channel("ok", "2021-01-01", "2021-02-01", 1.0, 1.0, 5.0, 5.0),
        channel("bad_date", "2021-02-30", "2021-03-01", 1.0, 1.0, 5.0, 5.0),
        channel("missing", "2021-01-01", "2021-02-01", None, 1.0, 5.0, 5.0),
        channel("frac", "2021-01-01", "2021-02-01", 1.5, 1.0, 5.0, 5.0),
        channel("order", "2021-03-01", "2021-02-01", 1.0, 1.0, 5.0, 5.0),
        channel("dup", "2021-01-01", "2021-02-01", 1.0, 1.0, 5.0, 5.0),
        channel("dup", "2021-01-01", "2021-02-01", 1.0, 1.0, 5.0, 5.0),
        channel("online_bad", "2021-01-01", "2021-02-01", 1.0, 1.0, 5.0, 5.0, last_on="soon"),
    ]
    df = spark.createDataFrame(rows, CHANNEL_SCHEMA)
    got = {(r["master_id"], r["reason"]): r["rows"] for r in features.violations_by_key(features.violating_rows(df)).collect()}
    assert got == {
        ("bad_date", "bad_date"): 1,
        ("missing", "missing_value"): 1,
        ("frac", "bad_count"): 1,
        ("order", "date_order"): 1,
        ("dup", "repeated_key"): 2,
        ("online_bad", "bad_date"): 1,
    }


def test_lifetime_features_keep_every_row(spark):
    rows = [channel("a", "2021-01-01", "2021-01-08", 0.0, 0.0, 0.0, 0.0), channel("b", "bad", "2021-01-09", 1.0, 1.0, 2.0, 2.0)]
    out = rows_by(features.lifetime_features(spark.createDataFrame(rows, CHANNEL_SCHEMA)), "customer_id")
    assert out["a"]["recency_cltv_week"] == 1.0 and out["a"]["monetary_cltv_avg"] is None
    assert out["b"]["recency_cltv_week"] is None and out["b"]["frequency"] == 2.0
    assert close(out["a"]["T_weekly"], 10 / 7)
