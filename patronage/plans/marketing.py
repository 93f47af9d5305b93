"""Model-free customer reports: recency, frequency and money scores, and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.columns import iso_date
from patronage.functions.quantiles import exact_quantiles
from patronage.operators import features
from patronage.operators.cleaning import clean_invoice_lines
from patronage.plans.historical import CLEAN_LINES_SQL, HISTORICAL_CLTV_RUN_SQL, historical_cltv_run
from patronage.plans.workspace import written
from patronage.sources.tables import read_customer_channels, read_invoice_lines

QUINTILES = [0.2, 0.4, 0.6, 0.8]

# Scores of every customer row, for DuckDB.
RFM_SCORES_SQL = """
WITH d AS (SELECT *, CASE WHEN regexp_full_match(last_order_date, '\\d{4}-\\d{2}-\\d{2}')
                          THEN try_cast(last_order_date AS DATE) END AS last_day FROM customer_channels),
m AS (SELECT master_id, (SELECT max(last_day) + 2 FROM d) - last_day AS recency_days,
             order_num_total_ever_online + order_num_total_ever_offline AS frequency,
             customer_value_total_ever_online + customer_value_total_ever_offline AS monetary FROM d),
q AS (SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS r, quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) AS f,
             quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS v FROM m),
s AS (SELECT m.*, CASE WHEN recency_days IS NOT NULL THEN 5 - len(list_filter(r, lambda x: x < recency_days)) END AS rs,
             CASE WHEN frequency IS NOT NULL THEN 1 + len(list_filter(f, lambda x: x < frequency)) END AS fs,
             CASE WHEN monetary IS NOT NULL THEN 1 + len(list_filter(v, lambda x: x < monetary)) END AS ms FROM m, q)
SELECT master_id, CAST(recency_days AS BIGINT) AS recency_days, frequency, monetary, CAST(rs AS INTEGER) AS recency_score,
       CAST(fs AS INTEGER) AS frequency_score, CAST(ms AS INTEGER) AS monetary_score,
       CAST(rs AS VARCHAR) || CAST(fs AS VARCHAR) || CAST(ms AS VARCHAR) AS rfm_score FROM s
"""

# What the customers of each value segment buy.
SEGMENT_PRODUCT_PROFILE_SQL = f"""
WITH c AS (SELECT customer_id, segment FROM ({HISTORICAL_CLTV_RUN_SQL}) WHERE segment IS NOT NULL),
l AS (SELECT l.*, c.segment FROM ({CLEAN_LINES_SQL}) l JOIN c USING (customer_id)),
p AS (SELECT segment, stock_code, count(DISTINCT customer_id) AS customers, CAST(sum(quantity) AS BIGINT) AS units,
             sum(CAST(quantity AS DOUBLE) * price) AS revenue FROM l GROUP BY ALL),
n AS (SELECT segment, count(*) AS n FROM c GROUP BY segment)
SELECT segment, stock_code, customers, units, revenue, customers / n AS customer_share,
       (customers / n) / (sum(customers) OVER (PARTITION BY stock_code) / (SELECT count(*) FROM c)) AS lift
FROM p JOIN n USING (segment)
"""


def rfm_scores(channels: DataFrame) -> DataFrame:
    """Each customer row with scores from 1 to 5 for last order, number of orders and spend.

    A score counts the quintile edges below the row's value, so equal values share
    it. The latest buyers get recency score 5. A missing measure has no score.
    """
    analysis = features.analysis_date(channels)
    measures = channels.select(
        "master_id",
        F.datediff(F.lit(analysis).cast("date"), iso_date(F.col("last_order_date"))).cast("bigint").alias("recency_days"),
        features.order_total().alias("frequency"),
        features.spend_total().alias("monetary"),
    )
    edges = exact_quantiles(measures, {c: QUINTILES for c in measures.columns[1:]})

    def below(column: str):
        steps = [F.when(F.col(column) > F.lit(e), 1).otherwise(0) for e in edges[column] if e is not None]
        return F.when(F.col(column).isNotNull(), sum(steps, F.lit(0)))

    scored = measures.withColumns(
        {
            "recency_score": 5 - below("recency_days"),
            "frequency_score": 1 + below("frequency"),
            "monetary_score": 1 + below("monetary"),
        }
    )
    digits = [F.col(c).cast("string") for c in ("recency_score", "frequency_score", "monetary_score")]
    return scored.withColumn("rfm_score", F.concat(*digits))


def cohort_retention(clean_lines: DataFrame) -> DataFrame:
    """Buying customers and revenue of each first-purchase month, month by month.

    Lines are summed per customer and month first; what is left to arrange is a small
    table of months. Months without a purchase are listed too, up to the latest month.
    """
    month = F.trunc(F.col("invoice_date").cast("date"), "month")
    revenue = F.sum(F.col("quantity").cast("double") * F.col("price"))
    monthly = clean_lines.groupBy("customer_id", month.alias("month")).agg(revenue.alias("revenue"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    cells = (
        monthly.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    cells = written(cells, "cohort_months")
    latest = cells.agg(F.max(F.add_months("cohort_month", F.col("months_since")))).first()[0]
    last = F.months_between(F.lit(latest).cast("date"), "cohort_month").cast("int")
    grid = cells.where("months_since = 0").select(
        "cohort_month", F.col("active_customers").alias("cohort_customers"), F.explode(F.sequence(F.lit(0), last)).alias("months_since")
    )
    so_far = Window.partitionBy("cohort_month").orderBy("months_since")
    filled = grid.join(cells, ["cohort_month", "months_since"], "left").na.fill({"active_customers": 0, "revenue": 0.0})
    return filled.select(
        "cohort_month",
        "months_since",
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention_rate"),
        "revenue",
        (F.sum("revenue").over(so_far) / F.col("cohort_customers")).alias("cumulative_revenue_per_customer"),
    )


def run_rfm_scores(spark, tables_dir):
    return rfm_scores(read_customer_channels(spark, tables_dir))


def run_cohort_retention(spark, tables_dir):
    return cohort_retention(clean_invoice_lines(read_invoice_lines(spark, tables_dir)))


def segment_product_profile(lines: DataFrame) -> DataFrame:
    """Products by value segment: buyers, units, revenue, share of the segment's customers, and lift.

    A lift above 1 means that the segment buys the product more often than all customers do. Customers without
    a segment are left out. Lines are summed per customer and product before they meet the segments.
    """
    segments = written(historical_cltv_run(lines).where("segment IS NOT NULL").select("customer_id", "segment"), "customer_segments")
    sizes = segments.groupBy("segment").agg(F.count("*").alias("size"))
    sizes = sizes.withColumn("everyone", F.sum("size").over(Window.partitionBy()))
    bought = clean_invoice_lines(lines).groupBy("customer_id", "stock_code").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("quantity").cast("double") * F.col("price")).alias("revenue")
    )
    products = bought.join(segments, "customer_id").groupBy("segment", "stock_code").agg(
        F.count("*").alias("customers"), F.sum("units").cast("bigint").alias("units"), F.sum("revenue").alias("revenue")
    )
    buyers = F.sum("customers").over(Window.partitionBy("stock_code"))
    share = F.col("customers") / F.col("size")
    # Four segments at most.
    return products.withColumn("buyers", buyers).join(F.broadcast(sizes), "segment").select(
        "segment", "stock_code", "customers", "units", "revenue", share.alias("customer_share"),
        (share / (F.col("buyers") / F.col("everyone"))).alias("lift"),
    )


def run_segment_product_profile(spark, tables_dir):
    return segment_product_profile(read_invoice_lines(spark, tables_dir))
