"""Outlier limits from the 1st and 99th percentiles, and capping at the upper limit.

With q01, q99 the percentiles and w = q99 - q01: the upper limit is
q99 + 1.5 w rounded to a whole number (halves to even), the lower limit
q01 - 1.5 * round(w). Only the upper limit is applied, so counts used as
purchase frequencies stay whole. All four columns share one quantile search.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.quantiles import approx_quantiles, exact_quantiles
from patronage.schemas import CAPPED_COLUMNS


@dataclass(frozen=True)
class Limits:
    column: str
    q01: float | None
    q99: float | None
    low_limit: float | None
    up_limit: float | None


def limits_from_percentiles(column: str, q01, q99) -> Limits:
    if q01 is None or q99 is None:
        return Limits(column, None, None, None, None)
    w = q99 - q01
    # Python's round() on floats rounds halves to even, as the limits require.
    return Limits(column, q01, q99, q01 - 1.5 * round(w), float(round(q99 + 1.5 * w)))


def outlier_limits(
    df: DataFrame, columns=CAPPED_COLUMNS, *, approximate: bool = False, accuracy: int = 100_000
) -> list[Limits]:
    probs = {c: [0.01, 0.99] for c in columns}
    if approximate:
        q = approx_quantiles(df, probs, accuracy=accuracy)
    else:
        q = exact_quantiles(df, probs)
    return [limits_from_percentiles(c, *q[c]) for c in columns]


def limits_frame(spark, limits: list[Limits]) -> DataFrame:
    return spark.createDataFrame(
        [(l.column, l.q01, l.q99, l.low_limit, l.up_limit) for l in limits],
        "column_name string, q01 double, q99 double, low_limit double, up_limit double",
    )


def cap_outliers(df: DataFrame, limits: list[Limits] | None = None) -> DataFrame:
    """Replace values above their column's upper limit by the limit.

    Limits are computed over all rows unless given. Nulls and NaN stay as
    they are, and no value is ever raised.
    """
    limits = outlier_limits(df) if limits is None else limits
    out = df
    for lim in limits:
        if lim.up_limit is None:
            continue
        c = F.col(lim.column)
        up = F.lit(float(lim.up_limit))
        out = out.withColumn(lim.column, F.when((c > up) & ~F.isnan(c), up).otherwise(c))
    return out
