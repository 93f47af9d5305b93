"""Cleaning rules of the historical job, and the quarantine split they imply.

The rules, applied in this order:

* a cancellation is an invoice whose text contains an upper-case ``C``
  anywhere (a lower-case ``c`` does not count, a null invoice is kept);
* the quantity must be above zero (null, zero and negative are dropped);
* every column must hold a value (a NaN price counts as missing).

All three are row filters, so Spark fuses them into the scan's stage and
pushes the null and range tests into the Parquet reader.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import is_missing

CANCELLATION = "cancellation"
NON_POSITIVE_QUANTITY = "non_positive_quantity"
MISSING_VALUE = "missing_value"


def is_cancellation(invoice: Column | None = None) -> Column:
    invoice = F.col("invoice") if invoice is None else invoice
    return F.coalesce(invoice.contains("C"), F.lit(False))


def has_positive_quantity() -> Column:
    return F.coalesce(F.col("quantity") > 0, F.lit(False))


def any_missing(df: DataFrame) -> Column:
    return reduce(lambda a, b: a | b, [is_missing(df, c) for c in df.columns])


def drop_cancellations(lines: DataFrame) -> DataFrame:
    return lines.where(~is_cancellation())


def positive_quantity(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("quantity") > 0)


def drop_incomplete(lines: DataFrame) -> DataFrame:
    """Drop rows missing a value in any column, used later or not."""
    return lines.where(~any_missing(lines))


def clean_invoice_lines(lines: DataFrame) -> DataFrame:
    """All three cleaning rules; repeated lines are kept as often as they occur."""
    return drop_incomplete(positive_quantity(drop_cancellations(lines)))


def rejection_reason(lines: DataFrame) -> Column:
    """The first cleaning rule a line fails, or null for a clean line."""
    return (
        F.when(is_cancellation(), F.lit(CANCELLATION))
        .when(~has_positive_quantity(), F.lit(NON_POSITIVE_QUANTITY))
        .when(any_missing(lines), F.lit(MISSING_VALUE))
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines the cleaning drops, each with the first rule it fails."""
    return lines.withColumn("reason", rejection_reason(lines)).where(F.col("reason").isNotNull())


def write_cleaning_split(lines: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean lines and quarantined lines to their own Parquet tables.

    The two outputs together hold every input row exactly once. Each write
    replaces its target, so a rerun after a failure does not add rows.
    """
    clean_invoice_lines(lines).write.mode("overwrite").parquet(clean_path)
    quarantined_lines(lines).write.mode("overwrite").parquet(quarantine_path)


def cleaning_counts(lines: DataFrame) -> DataFrame:
    """Rows and distinct customers left after each cleaning step, in order.

    One pass: each line carries the index of the last step it survives; lines
    are first reduced per customer (map-side, so a customer holding a large
    share of the lines costs nothing extra), then summed.
    """
    survived = (
        F.when(is_cancellation(), F.lit(0))
        .when(~has_positive_quantity(), F.lit(1))
        .when(any_missing(lines), F.lit(2))
        .otherwise(F.lit(3))
    )
    per_customer = (
        lines.select(F.col("customer_id"), survived.alias("step"))
        .groupBy("customer_id")
        .agg(*[F.count_if(F.col("step") >= k).alias(f"rows{k}") for k in range(1, 4)],
             F.count(F.lit(1)).alias("rows0"))
    )
    totals = per_customer.agg(
        *[F.sum(f"rows{k}").alias(f"rows{k}") for k in range(4)],
        *[
            F.count_if(F.col("customer_id").isNotNull() & (F.col(f"rows{k}") > 0)).alias(f"cust{k}")
            for k in range(4)
        ],
    )
    steps = ["input", "no_cancellation", "positive_quantity", "complete"]
    entries = [
        F.struct(
            F.lit(name).alias("step"),
            F.coalesce(F.col(f"rows{k}"), F.lit(0)).cast("bigint").alias("rows"),
            F.col(f"cust{k}").cast("bigint").alias("customers"),
        )
        for k, name in enumerate(steps)
    ]
    return totals.select(F.inline(F.array(*entries)))
