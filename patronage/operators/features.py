"""Customer features of the predictive job from the per-customer order summary.

The steps follow the predictive method: cap outliers, total the online and
store channels, drop zero-spend rows that have orders, parse the dates, fix
the analysis date, derive the model inputs, keep repeat customers.

* recency_cltv_week: whole days from first to last order, over 7;
* T_weekly: whole days from the first order to the analysis date, over 7;
* frequency: total orders (the first order included);
* monetary_cltv_avg: total spend over total orders.
"""

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import is_missing, is_whole, iso_date
from patronage.operators.outliers import cap_outliers
from patronage.schemas import CAPPED_COLUMNS, DATE_TEXT_COLUMNS

FEATURE_COLUMNS = ["customer_id", "recency_cltv_week", "T_weekly", "frequency", "monetary_cltv_avg"]


def order_total() -> Column:
    return F.col("order_num_total_ever_online") + F.col("order_num_total_ever_offline")


def spend_total() -> Column:
    return F.col("customer_value_total_ever_offline") + F.col("customer_value_total_ever_online")


def omnichannel_totals(df: DataFrame) -> DataFrame:
    """Add total orders and total spend; a missing side gives a missing total."""
    return df.withColumns({"order_num_total": order_total(), "customer_value_total": spend_total()})


def keeps_spend_rule(orders: Column, spend: Column) -> Column:
    """Keep unless spend is zero while orders are not: a null spend counts as not zero."""
    return F.coalesce(spend != 0, F.lit(True)) | F.coalesce(orders == 0, F.lit(False))


def drop_zero_spend(df: DataFrame) -> DataFrame:
    return df.where(keeps_spend_rule(order_total(), spend_total()))


def repeat_customers(df: DataFrame) -> DataFrame:
    total = order_total()
    return df.where(F.coalesce((total > 1) & ~F.isnan(total), F.lit(False)))


def date_columns(df: DataFrame) -> list[str]:
    """Columns whose name contains lower-case ``date``."""
    return [c for c in df.columns if "date" in c]


def parse_date_columns(df: DataFrame) -> DataFrame:
    """Date texts to timestamps at midnight; invalid texts become null."""
    return df.withColumns({c: iso_date(F.col(c)).cast("timestamp_ntz") for c in date_columns(df)})


def analysis_date_frame(df: DataFrame, offset_days: int = 2) -> DataFrame:
    """One row: the latest valid last order date and the analysis date after it."""
    latest = df.agg(F.max(iso_date(F.col("last_order_date"))).alias("max_last_order_date"))
    return latest.select(
        "max_last_order_date", F.date_add("max_last_order_date", offset_days).alias("analysis_date")
    )


def analysis_date(df: DataFrame, offset_days: int = 2) -> dt.date | None:
    return analysis_date_frame(df, offset_days).first()["analysis_date"]


def feature_columns(analysis: dt.date | None) -> list[Column]:
    first = iso_date(F.col("first_order_date"))
    last = iso_date(F.col("last_order_date"))
    a = F.lit(analysis).cast("date") if analysis is not None else F.lit(None).cast("date")
    freq = order_total()
    return [
        F.col("master_id").alias("customer_id"),
        (F.datediff(last, first).cast("double") / 7.0).alias("recency_cltv_week"),
        (F.datediff(a, first).cast("double") / 7.0).alias("T_weekly"),
        freq.alias("frequency"),
        F.try_divide(spend_total(), freq).alias("monetary_cltv_avg"),
    ]


def lifetime_features(df: DataFrame, analysis: dt.date | None = None) -> DataFrame:
    """Features of every row, before capping and filtering; nulls propagate."""
    analysis = analysis_date(df) if analysis is None else analysis
    return df.select(feature_columns(analysis))


def prepare_cltv_features(
    channels: DataFrame,
    analysis: dt.date | None = None,
    limits=None,
    keep: tuple[str, ...] = (),
    repeat_only: bool = False,
) -> tuple[DataFrame, dt.date | None]:
    """The predictive job's model input and its analysis date.

    Order of steps: cap (limits over all rows), totals, zero-spend rule, drop
    rows without valid first and last order dates, analysis date = latest
    remaining last order + 2 days (unless given), features, frequency > 1.
    Columns named in ``keep`` are carried along unchanged after the features.
    With ``repeat_only`` the same rows stay, and their frequency then leaves out
    the first order.
    """
    capped = cap_outliers(channels, limits)
    kept = drop_zero_spend(capped).where(
        iso_date(F.col("first_order_date")).isNotNull() & iso_date(F.col("last_order_date")).isNotNull()
    )
    if analysis is None:
        analysis = analysis_date(kept)
    feats = kept.select(*feature_columns(analysis), *[F.col(c) for c in keep])
    freq = F.col("frequency")
    feats = feats.where((freq > 1) & ~F.isnan(freq))
    return (feats.withColumn("frequency", freq - 1) if repeat_only else feats), analysis


def cltv_features(channels: DataFrame, analysis: dt.date | None = None) -> DataFrame:
    return prepare_cltv_features(channels, analysis)[0]


# Rules of the predictive job's input, in reporting order.
BAD_DATE, MISSING_VALUE, BAD_COUNT, DATE_ORDER, REPEATED_KEY = (
    "bad_date",
    "missing_value",
    "bad_count",
    "date_order",
    "repeated_key",
)


def row_violations(df: DataFrame) -> Column:
    """Array of the per-row rules a customer row breaks."""
    first = iso_date(F.col("first_order_date"))
    last = iso_date(F.col("last_order_date"))
    bad_date = F.col("first_order_date").isNull() | F.col("last_order_date").isNull()
    for c in DATE_TEXT_COLUMNS:
        bad_date = bad_date | (F.col(c).isNotNull() & iso_date(F.col(c)).isNull())
    missing = reduce(lambda a, b: a | b, [is_missing(df, c) for c in CAPPED_COLUMNS])
    bad_count = F.lit(False)
    for c in ["order_num_total_ever_online", "order_num_total_ever_offline"]:
        v = F.col(c)
        bad_count = bad_count | F.coalesce((v < 0) | (~F.isnan(v) & ~is_whole(v)), F.lit(False))
    date_order = F.coalesce(last < first, F.lit(False))
    checks = [(bad_date, BAD_DATE), (missing, MISSING_VALUE), (bad_count, BAD_COUNT), (date_order, DATE_ORDER)]
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]), lambda x: x.isNotNull()
    )


def rows_breaking_rules(df: DataFrame) -> DataFrame:
    """Every row that breaks a rule by itself, with those rules; repeated keys don't count."""
    return df.withColumn("reasons", row_violations(df)).where(F.size("reasons") > 0)


def violating_rows(df: DataFrame) -> DataFrame:
    """Every row that breaks a rule, with the array of rules it breaks.

    The repeated-key rule needs a per-key count; it is computed with a
    grouped aggregation and joined back by key (shuffle on master_id).
    """
    key_counts = (
        df.groupBy("master_id").agg(F.count(F.lit(1)).alias("_key_rows")).where(F.col("_key_rows") > 1)
    )
    with_rules = df.withColumn("reasons", row_violations(df)).join(key_counts, "master_id", "left")
    reasons = F.when(
        F.col("_key_rows").isNotNull(), F.array_append(F.col("reasons"), F.lit(REPEATED_KEY))
    ).otherwise(F.col("reasons"))
    return (
        with_rules.withColumn("reasons", reasons)
        .drop("_key_rows")
        .where(F.size("reasons") > 0)
        .select(*df.columns, "reasons")
    )


def violations_by_key(violating: DataFrame) -> DataFrame:
    """One row per customer key and rule broken, with the number of its rows."""
    return (
        violating.select("master_id", F.explode("reasons").alias("reason"))
        .groupBy("master_id", "reason")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )
