"""Historical customer lifetime value from cleaned invoice lines.

Per customer: distinct invoices, units and revenue; then average order value,
purchase frequency (invoices over the number of customers N), profit amount,
customer value, and lifetime value = customer value / churn * profit amount,
where churn is one minus the share of customers with more than one invoice.
The value simplifies to ``profit * revenue**2 / (N * churn)``, so negative
revenue scores positive; that is the method's definition and is kept.

The population scalars N and churn come from one aggregation over the rollup
and are applied as literals, so scoring is a plain projection.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.segments import quartile_segments

DEFAULT_PROFIT = 0.10

HISTORICAL_METRICS = [
    "total_transaction",
    "total_unit",
    "total_price",
    "average_order_value",
    "purchase_frequency",
    "profit_margin",
    "customer_value",
    "cltv",
]


def line_total(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line_total", F.col("quantity").cast("double") * F.col("price"))


def customer_rollup(clean_lines: DataFrame, by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Distinct invoice texts, units and revenue per customer (within ``by``).

    The distinct count is planned as a two-level aggregation keyed first by
    (customer, invoice), so one customer with a large share of the lines is
    spread over many tasks before its final count.
    """
    return clean_lines.groupBy(*by, "customer_id").agg(
        F.count_distinct("invoice").alias("total_transaction"),
        F.sum("quantity").cast("bigint").alias("total_unit"),
        F.sum(F.col("quantity").cast("double") * F.col("price")).alias("total_price"),
    )


@dataclass(frozen=True)
class Population:
    customers: int
    repeat_rate: float | None
    churn_rate: float | None


def population(rollup: DataFrame) -> Population:
    row = rollup.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("total_transaction") > 1).alias("repeat")
    ).first()
    n = row["n"]
    if n == 0:
        return Population(0, None, None)
    repeat = row["repeat"] / n
    return Population(n, repeat, 1 - repeat)


def repeat_and_churn(rollup: DataFrame) -> DataFrame:
    """One row: number of customers, repeat rate and churn rate (lazy)."""
    stats = rollup.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("total_transaction") > 1).alias("repeat"),
    )
    rate = F.try_divide(F.col("repeat").cast("double"), F.col("customers"))
    return stats.select(
        F.col("customers").cast("bigint").alias("customers"),
        rate.alias("repeat_rate"),
        (F.lit(1.0) - rate).alias("churn_rate"),
    )


def value_metrics(rollup: DataFrame, pop: Population, profit: float = DEFAULT_PROFIT) -> DataFrame:
    """Add the six derived metrics to a customer rollup."""
    n = F.lit(float(pop.customers) if pop.customers else None).cast("double")
    churn = pop.churn_rate
    aov = F.try_divide(F.col("total_price"), F.col("total_transaction").cast("double"))
    freq = F.try_divide(F.col("total_transaction").cast("double"), n)
    value = F.col("average_order_value") * F.col("purchase_frequency")
    if churn is None or churn == 0:
        cltv = F.lit(None).cast("double")
    else:
        cltv = F.col("customer_value") / F.lit(float(churn)) * F.col("profit_margin")
    return (
        rollup.withColumn("average_order_value", aov)
        .withColumn("purchase_frequency", freq)
        .withColumn("profit_margin", F.col("total_price") * F.lit(float(profit)))
        .withColumn("customer_value", value)
        .withColumn("cltv", cltv)
    )


def group_values(rollup: DataFrame, group: str, profit: float = DEFAULT_PROFIT) -> DataFrame:
    """A customer rollup with ``cltv``, where each ``group`` is a population of its own.

    The value is null in a group where every customer has more than one invoice.
    """
    repeat = F.count_if(F.col("total_transaction") > 1) / F.count("*")
    populations = rollup.groupBy(group).agg(F.count("*").cast("double").alias("_n"), (1 - repeat).alias("_churn"))
    transactions = F.col("total_transaction").cast("double")
    value = F.try_divide(F.col("total_price"), transactions) * F.try_divide(transactions, F.col("_n"))
    cltv = F.when(F.col("_churn") != 0, value / F.col("_churn") * (F.col("total_price") * F.lit(float(profit))))
    return rollup.join(populations, group).select(*rollup.columns, cltv.alias("cltv"))


def country_value_summary(clean_lines: DataFrame, profit: float = DEFAULT_PROFIT) -> DataFrame:
    """Historical value with each country of the invoices as its own population.

    Lines are rolled up per (country, customer), so a customer buying in two
    countries counts in both. Per country: customers, repeat and churn rate,
    invoices, revenue, mean average order value, and the sum and mean of the
    customers' lifetime value computed with that country's N and churn.

    A customer's value is ``profit * revenue**2 / (N * churn)``, so the
    country total needs only the sum of squared revenue: two chained hash
    aggregations with map-side partial sums, and no join back to the
    customers, keep a country holding most of the lines from landing on one
    task.
    """
    per_customer = clean_lines.groupBy("country", "customer_id").agg(
        F.count_distinct("invoice").alias("tx"),
        F.sum(F.col("quantity").cast("double") * F.col("price")).alias("rev"),
    )
    stats = per_customer.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("tx") > 1).alias("repeat"),
        F.sum("tx").alias("tx"),
        F.sum("rev").alias("rev"),
        F.avg(F.try_divide(F.col("rev"), F.col("tx").cast("double"))).alias("aov"),
        F.sum(F.col("rev") * F.col("rev")).alias("rev_sq"),
    )
    repeat = F.col("repeat").cast("double") / F.col("n")
    churn = F.lit(1.0) - repeat
    cltv_sum = F.when(churn != 0, F.lit(float(profit)) * F.col("rev_sq") / (F.col("n") * churn))
    return stats.select(
        "country",
        F.col("n").cast("bigint").alias("customers"),
        repeat.alias("repeat_rate"),
        churn.alias("churn_rate"),
        F.col("tx").cast("bigint").alias("total_transaction"),
        F.col("rev").alias("total_price"),
        F.col("aov").alias("average_order_value_mean"),
        cltv_sum.alias("cltv_sum"),
        (cltv_sum / F.col("n")).alias("cltv_mean"),
    )


def historical_segments(scored: DataFrame, *, approximate: bool = False) -> DataFrame:
    return quartile_segments(scored, "cltv", "segment", approximate=approximate)


def segment_summary(scored: DataFrame, metrics=HISTORICAL_METRICS, segment_col="segment"):
    """Count, mean and sum of each metric per segment; always four rows."""
    aggs = []
    for m in metrics:
        aggs += [
            F.count(m).cast("bigint").alias(f"{m}_count"),
            F.avg(F.col(m).cast("double")).alias(f"{m}_mean"),
            F.sum(F.col(m).cast("double")).alias(f"{m}_sum"),
        ]
    stats = scored.where(F.col(segment_col).isNotNull()).groupBy(segment_col).agg(*aggs)
    labels = scored.sparkSession.createDataFrame([(s,) for s in "DCBA"], f"{segment_col} string")
    out = labels.join(F.broadcast(stats), segment_col, "left")
    cols = [F.col(segment_col)]
    for m in metrics:
        cols += [
            F.coalesce(F.col(f"{m}_count"), F.lit(0)).cast("bigint").alias(f"{m}_count"),
            F.col(f"{m}_mean"),
            F.col(f"{m}_sum"),
        ]
    return out.select(cols)
