"""Historical lifetime-value jobs over the ``invoice_lines`` table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.operators import cleaning, historical, profiling
from patronage.operators.segments import group_quartile_segments
from patronage.plans.workspace import new_run_dir, written
from patronage.sources.tables import read_invoice_lines

# Clean invoice lines, as a DuckDB view definition over ``invoice_lines``.
CLEAN_LINES_SQL = """
SELECT * FROM invoice_lines
WHERE NOT coalesce(contains(invoice, 'C'), false)
  AND quantity > 0
  AND invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
  AND invoice_date IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
  AND customer_id IS NOT NULL AND country IS NOT NULL
"""

# Per-customer rollup of the clean lines.
CUSTOMER_ROLLUP_SQL = f"""
SELECT customer_id,
       CAST(count(DISTINCT invoice) AS BIGINT) AS total_transaction,
       CAST(sum(quantity) AS BIGINT) AS total_unit,
       sum(CAST(quantity AS DOUBLE) * price) AS total_price
FROM ({CLEAN_LINES_SQL}) GROUP BY customer_id
"""

# Customer rollup with N, churn and the derived value metrics.
HISTORICAL_METRICS_SQL = f"""
WITH r AS ({CUSTOMER_ROLLUP_SQL}),
p AS (SELECT count(*) AS n, 1 - count(*) FILTER (WHERE total_transaction > 1) / count(*) AS churn FROM r)
SELECT r.*,
       total_price / total_transaction AS average_order_value,
       total_transaction / n AS purchase_frequency,
       total_price * 0.10 AS profit_margin,
       (total_price / total_transaction) * (total_transaction / n) AS customer_value,
       CASE WHEN churn = 0 THEN NULL
            ELSE (total_price / total_transaction) * (total_transaction / n) / churn * (total_price * 0.10) END AS cltv
FROM r, p
"""

# The whole historical job: metrics plus quartile segments of cltv.
HISTORICAL_CLTV_RUN_SQL = f"""
WITH m AS ({HISTORICAL_METRICS_SQL}),
e AS (SELECT quantile_cont(cltv, 0.25) AS e1, quantile_cont(cltv, 0.5) AS e2,
             quantile_cont(cltv, 0.75) AS e3 FROM m)
SELECT m.*, CASE WHEN cltv IS NULL THEN NULL WHEN cltv <= e1 THEN 'D' WHEN cltv <= e2 THEN 'C'
                 WHEN cltv <= e3 THEN 'B' ELSE 'A' END AS segment
FROM m, e
"""

# Count, mean and sum of the eight metrics per segment, always four rows.
SEGMENT_SUMMARY_SQL = "WITH h AS (" + HISTORICAL_CLTV_RUN_SQL + "), s AS (SELECT segment, " + ", ".join(
    f"CAST(count({m}) AS BIGINT) AS {m}_count, avg({m}) AS {m}_mean, CAST(sum({m}) AS DOUBLE) AS {m}_sum"
    for m in historical.HISTORICAL_METRICS
) + " FROM h WHERE segment IS NOT NULL GROUP BY segment) SELECT l.segment, " + ", ".join(
    f"coalesce(s.{m}_count, 0) AS {m}_count, s.{m}_mean, s.{m}_sum" for m in historical.HISTORICAL_METRICS
) + " FROM (VALUES ('D'), ('C'), ('B'), ('A')) l(segment) LEFT JOIN s ON l.segment = s.segment"

# Historical value computed independently within each calendar year.
HISTORICAL_CLTV_BY_YEAR_SQL = f"""
WITH r AS (SELECT year(invoice_date) AS year, customer_id, count(DISTINCT invoice) AS t,
                  sum(CAST(quantity AS DOUBLE) * price) AS p
           FROM ({CLEAN_LINES_SQL}) GROUP BY year(invoice_date), customer_id),
n AS (SELECT year, count(*) AS n, 1 - count(*) FILTER (WHERE t > 1) / count(*) AS churn FROM r GROUP BY year),
m AS (SELECT r.*, CASE WHEN churn = 0 THEN NULL ELSE (p / t) * (t / n) / churn * (p * 0.10) END AS cltv
      FROM r JOIN n USING (year)),
e AS (SELECT year, quantile_cont(cltv, 0.25) AS e1, quantile_cont(cltv, 0.5) AS e2,
             quantile_cont(cltv, 0.75) AS e3 FROM m GROUP BY year)
SELECT CAST(m.year AS INTEGER) AS year, customer_id, CAST(t AS BIGINT) AS total_transaction, p AS total_price, cltv,
       CASE WHEN cltv IS NULL THEN NULL WHEN cltv <= e1 THEN 'D' WHEN cltv <= e2 THEN 'C'
            WHEN cltv <= e3 THEN 'B' ELSE 'A' END AS segment
FROM m JOIN e USING (year)
"""

# Value and segment among the customers of the same country.
COUNTRY_VALUE_SEGMENTS_SQL = (
    HISTORICAL_CLTV_BY_YEAR_SQL.replace("year(invoice_date) AS year", "country")
    .replace("year(invoice_date)", "country")
    .replace("CAST(m.year AS INTEGER) AS year", "m.country")
    .replace("year", "country")
    .replace("FROM m JOIN e", "FROM m LEFT JOIN e")
)

# Segments at each month end, from all lines up to it, as runs of months with the same segment.
SEGMENT_HISTORY_SQL = f"""
WITH l AS (SELECT *, CAST(date_trunc('month', invoice_date) AS DATE) AS month FROM ({CLEAN_LINES_SQL})),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM l),
r AS (SELECT months.month, customer_id, count(DISTINCT invoice) AS t, sum(CAST(quantity AS DOUBLE) * price) AS p
      FROM months JOIN l ON l.month <= months.month GROUP BY ALL),
n AS (SELECT month, count(*) AS n, 1 - count(*) FILTER (WHERE t > 1) / count(*) AS churn FROM r GROUP BY month),
m AS (SELECT r.*, CASE WHEN churn = 0 THEN NULL ELSE (p / t) * (t / n) / churn * (p * 0.10) END AS cltv FROM r JOIN n USING (month)),
e AS (SELECT month, quantile_cont(cltv, 0.25) AS e1, quantile_cont(cltv, 0.5) AS e2, quantile_cont(cltv, 0.75) AS e3 FROM m GROUP BY month),
s AS (SELECT month, customer_id, CASE WHEN cltv IS NULL THEN NULL WHEN cltv <= e1 THEN 'D' WHEN cltv <= e2 THEN 'C'
             WHEN cltv <= e3 THEN 'B' ELSE 'A' END AS segment FROM m JOIN e USING (month)),
c AS (SELECT *, segment IS DISTINCT FROM lag(segment) OVER w OR lag(month) OVER w IS NULL AS begins
      FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY month))
SELECT customer_id, month AS valid_from,
       CAST(lead(month) OVER (PARTITION BY customer_id ORDER BY month) - INTERVAL 1 DAY AS DATE) AS valid_to, segment
FROM c WHERE begins
"""

DESCRIBE_INVOICE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    f"quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM ({CLEAN_LINES_SQL})"
    for c in ["quantity", "price", "customer_id"]
)

# Per-country value: each country's customers with that country's N and churn.
CUSTOMER_VALUE_BY_COUNTRY_SQL = f"""
WITH r AS (
  SELECT country, customer_id, count(DISTINCT invoice) AS tx, sum(CAST(quantity AS DOUBLE) * price) AS rev
  FROM ({CLEAN_LINES_SQL}) GROUP BY country, customer_id),
p AS (SELECT country, count(*) AS n, count(*) FILTER (WHERE tx > 1) / count(*) AS repeat FROM r GROUP BY country),
m AS (
  SELECT r.*, p.n, p.repeat,
         CASE WHEN 1 - p.repeat = 0 THEN NULL
              ELSE (rev / tx) * (tx / p.n) / (1 - p.repeat) * (rev * 0.10) END AS cltv
  FROM r JOIN p USING (country))
SELECT country, CAST(count(*) AS BIGINT) AS customers, any_value(repeat) AS repeat_rate,
       1 - any_value(repeat) AS churn_rate, CAST(sum(tx) AS BIGINT) AS total_transaction,
       sum(rev) AS total_price, avg(rev / tx) AS average_order_value_mean,
       sum(cltv) AS cltv_sum, sum(cltv) / count(*) AS cltv_mean
FROM m GROUP BY country
"""
DROP_CANCELLATIONS_SQL = "SELECT * FROM invoice_lines WHERE NOT coalesce(contains(invoice, 'C'), false)"
POSITIVE_QUANTITY_SQL = "SELECT * FROM invoice_lines WHERE quantity > 0"
DROP_INCOMPLETE_SQL = """
SELECT * FROM invoice_lines
WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
  AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
  AND customer_id IS NOT NULL AND country IS NOT NULL
"""
LINE_TOTAL_SQL = "SELECT *, CAST(quantity AS DOUBLE) * price AS line_total FROM invoice_lines"
REPEAT_AND_CHURN_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS customers,
       count(*) FILTER (WHERE total_transaction > 1) / count(*) AS repeat_rate,
       1 - count(*) FILTER (WHERE total_transaction > 1) / count(*) AS churn_rate
FROM ({CUSTOMER_ROLLUP_SQL})
"""
AVERAGE_ORDER_VALUE_SQL = f"SELECT customer_id, average_order_value FROM ({HISTORICAL_METRICS_SQL})"
PURCHASE_FREQUENCY_SQL = f"SELECT customer_id, purchase_frequency FROM ({HISTORICAL_METRICS_SQL})"
PROFIT_MARGIN_SQL = f"SELECT customer_id, profit_margin FROM ({HISTORICAL_METRICS_SQL})"
CUSTOMER_VALUE_SQL = f"SELECT customer_id, customer_value FROM ({HISTORICAL_METRICS_SQL})"
HISTORICAL_CLTV_SQL = f"SELECT customer_id, cltv FROM ({HISTORICAL_METRICS_SQL})"
TOP_HISTORICAL_CLTV_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cltv DESC NULLS LAST, customer_id) AS INTEGER) AS rank, *
FROM ({HISTORICAL_CLTV_RUN_SQL})
ORDER BY cltv DESC NULLS LAST, customer_id LIMIT 5
"""
INVOICE_CLEANING_COUNTS_SQL = """
WITH s AS (
  SELECT customer_id,
         NOT coalesce(contains(invoice, 'C'), false) AS s1,
         NOT coalesce(contains(invoice, 'C'), false) AND coalesce(quantity > 0, false) AS s2,
         NOT coalesce(contains(invoice, 'C'), false) AND coalesce(quantity > 0, false)
           AND invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
           AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
           AND NOT isnan(price) AND customer_id IS NOT NULL AND country IS NOT NULL AS s3
  FROM invoice_lines)
SELECT 'input' AS step, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers FROM s
UNION ALL SELECT 'no_cancellation', count(*), count(DISTINCT customer_id) FROM s WHERE s1
UNION ALL SELECT 'positive_quantity', count(*), count(DISTINCT customer_id) FROM s WHERE s2
UNION ALL SELECT 'complete', count(*), count(DISTINCT customer_id) FROM s WHERE s3
"""
VALIDATE_INVOICE_LINES_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN coalesce(contains(invoice, 'C'), false) THEN 'cancellation'
                 WHEN NOT coalesce(quantity > 0, false) THEN 'non_positive_quantity'
                 WHEN invoice IS NULL OR stock_code IS NULL OR description IS NULL OR quantity IS NULL
                   OR invoice_date IS NULL OR price IS NULL OR isnan(price) OR customer_id IS NULL
                   OR country IS NULL THEN 'missing_value' END AS reason
  FROM invoice_lines) WHERE reason IS NOT NULL
"""
PREVIEW_INVOICE_LINES_SQL = """
SELECT CAST(row_number() OVER w AS INTEGER) AS position, *
FROM invoice_lines
WINDOW w AS (ORDER BY invoice NULLS FIRST, stock_code NULLS FIRST, description NULLS FIRST,
             quantity NULLS FIRST, invoice_date NULLS FIRST, price NULLS FIRST,
             customer_id NULLS FIRST, country NULLS FIRST)
ORDER BY position LIMIT 5
"""


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_invoice_lines(read_invoice_lines(spark, tables_dir))


def historical_cltv(clean_lines: DataFrame, profit: float = historical.DEFAULT_PROFIT) -> DataFrame:
    """Rollup plus the derived metrics, without segments.

    The rollup is written once. The population figures, the values and any
    segment edges all follow from that table, so the lines are read once and a
    value can't differ between the search for the edges and the labels.
    """
    rollup = written(historical.customer_rollup(clean_lines), "customer_rollup")
    return historical.value_metrics(rollup, historical.population(rollup), profit)


def historical_cltv_run(lines: DataFrame, profit: float = historical.DEFAULT_PROFIT) -> DataFrame:
    """Clean, roll up, score and segment: one row per customer of the clean lines."""
    return historical.historical_segments(historical_cltv(cleaning.clean_invoice_lines(lines), profit))


def write_customer_table(df: DataFrame, path: str) -> DataFrame:
    """Write a result table (replacing it) and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_drop_cancellations(spark, tables_dir):
    return cleaning.drop_cancellations(read_invoice_lines(spark, tables_dir))


def run_positive_quantity(spark, tables_dir):
    return cleaning.positive_quantity(read_invoice_lines(spark, tables_dir))


def run_drop_incomplete(spark, tables_dir):
    return cleaning.drop_incomplete(read_invoice_lines(spark, tables_dir))


def run_line_total(spark, tables_dir):
    return historical.line_total(read_invoice_lines(spark, tables_dir))


def run_invoice_cleaning_counts(spark, tables_dir):
    return cleaning.cleaning_counts(read_invoice_lines(spark, tables_dir))


def run_validate_invoice_lines(spark, tables_dir):
    """Split the lines into a clean table and a quarantine table; return the quarantine."""
    run = new_run_dir(spark, "validate_invoice_lines")
    cleaning.write_cleaning_split(
        read_invoice_lines(spark, tables_dir), f"{run}/clean", f"{run}/quarantine"
    )
    return spark.read.parquet(f"{run}/quarantine")


def run_preview_invoice_lines(spark, tables_dir):
    return profiling.preview(read_invoice_lines(spark, tables_dir), 5)


def run_describe_invoice_numeric(spark, tables_dir):
    return profiling.describe_numeric(_clean(spark, tables_dir), ["quantity", "price", "customer_id"])


def run_approx_describe_invoice_numeric(spark, tables_dir):
    return profiling.describe_numeric(
        _clean(spark, tables_dir), ["quantity", "price", "customer_id"], approximate=True
    )


def run_customer_rollup(spark, tables_dir):
    return historical.customer_rollup(_clean(spark, tables_dir))


def run_repeat_and_churn(spark, tables_dir):
    return historical.repeat_and_churn(historical.customer_rollup(_clean(spark, tables_dir)))


def _metric(spark, tables_dir, name):
    return historical_cltv(_clean(spark, tables_dir)).select("customer_id", name)


def _metric_without_population(spark, tables_dir, name):
    """A metric that needs neither the number of customers nor churn: one lazy aggregation."""
    rollup = historical.customer_rollup(_clean(spark, tables_dir))
    return historical.value_metrics(rollup, historical.Population(0, None, None)).select("customer_id", name)


def run_average_order_value(spark, tables_dir):
    return _metric_without_population(spark, tables_dir, "average_order_value")


def run_purchase_frequency(spark, tables_dir):
    return _metric(spark, tables_dir, "purchase_frequency")


def run_profit_margin(spark, tables_dir):
    return _metric_without_population(spark, tables_dir, "profit_margin")


def run_customer_value(spark, tables_dir):
    return _metric(spark, tables_dir, "customer_value")


def run_historical_cltv(spark, tables_dir):
    return _metric(spark, tables_dir, "cltv")


def run_historical_cltv_run(spark, tables_dir):
    """The whole historical job; the customer table is written and read back."""
    result = historical_cltv_run(read_invoice_lines(spark, tables_dir))
    return write_customer_table(result, f"{new_run_dir(spark, 'historical_cltv_run')}/customers")


def run_segment_summary(spark, tables_dir):
    return historical.segment_summary(historical_cltv_run(read_invoice_lines(spark, tables_dir)))


def run_top_historical_cltv(spark, tables_dir):
    scored = historical_cltv_run(read_invoice_lines(spark, tables_dir))
    return profiling.top_k(scored, "cltv", "customer_id", 5)


def run_approx_quantile_segments(spark, tables_dir):
    """Historical segments cut at approximate quartile edges (single sketch pass)."""
    scored = historical_cltv(_clean(spark, tables_dir))
    return historical.historical_segments(scored, approximate=True).select(
        "customer_id", "cltv", "segment"
    )


def historical_cltv_by_year(
    clean_lines: DataFrame, path: str, profit: float = historical.DEFAULT_PROFIT, years: list[int] | None = None
) -> DataFrame:
    """Historical value and segments with each calendar year as its own population.

    The result is written to ``path``, partitioned by year, and read back. With
    ``years``, only those are computed and replaced, and the other years in
    ``path`` stay as they are.

    One (year, customer) rollup, one aggregation for the population figures and one search for
    the segment edges serve all years. Two equal edges in a year fail the job.
    """
    spark = clean_lines.sparkSession
    if years is not None:
        clean_lines = clean_lines.where(F.year("invoice_date").isin(list(years)))
    rollup = written(
        historical.customer_rollup(clean_lines.withColumn("year", F.year("invoice_date").cast("int")), ["year"]),
        "yearly_rollup",
    )
    scored = written(historical.group_values(rollup, "year", profit), "yearly_values")
    out = group_quartile_segments(scored, "cltv", "year", check=True).select(
        "year", "customer_id", "total_transaction", "total_price", "cltv", "segment"
    )
    out.write.partitionBy("year").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return spark.read.schema(out.schema).parquet(path).select(out.columns)


def run_historical_cltv_by_year(spark, tables_dir):
    return historical_cltv_by_year(_clean(spark, tables_dir), new_run_dir(spark, "historical_cltv_by_year"))


def run_customer_value_by_country(spark, tables_dir):
    return historical.country_value_summary(_clean(spark, tables_dir))


def country_value_segments(clean_lines: DataFrame, profit: float = historical.DEFAULT_PROFIT) -> DataFrame:
    """Historical value and segment of every customer among those of the same invoice country.

    A customer with lines from several countries has a row in each. Where percentiles of a
    country coincide, some of its labels don't occur.
    """
    rollup = written(historical.customer_rollup(clean_lines, ["country"]), "country_rollup")
    scored = written(historical.group_values(rollup, "country", profit), "country_values")
    return group_quartile_segments(scored, "cltv", "country").select(
        "country", "customer_id", "total_transaction", "total_price", "cltv", "segment"
    )


def run_country_value_segments(spark, tables_dir):
    return country_value_segments(_clean(spark, tables_dir))


def segment_history(clean_lines: DataFrame, profit: float = historical.DEFAULT_PROFIT) -> DataFrame:
    """Value segment of every customer at each month end, as periods of unchanged segment.

    A month end counts all lines up to it, with its customers as the population. ``valid_to`` is null for the
    segment at the last month end. A customer adds one row a month to the search for the edges, which serves all months.
    """
    month = F.trunc("invoice_date", "month")
    lines = clean_lines.withColumn("month", month)
    spent = lines.groupBy("customer_id", "month").agg(F.sum(F.col("quantity").cast("double") * F.col("price")).alias("spend"))
    # An invoice counts from its first month on.
    invoices = lines.groupBy("customer_id", "invoice").agg(F.min("month").alias("month")).groupBy("customer_id", "month").count()
    changes = written(spent.join(invoices, ["customer_id", "month"], "left").withColumnRenamed("count", "invoices"), "monthly_spend")
    last = changes.agg(F.max("month")).first()[0]

    by_month = Window.partitionBy("customer_id").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(last).cast("date"))
    standing = changes.select(
        "customer_id",
        F.sum(F.coalesce("invoices", F.lit(0))).over(by_month).alias("total_transaction"),
        F.sum("spend").over(by_month).alias("total_price"),
        F.col("month").alias("since"),
        until.alias("until"),
    )
    months = F.explode(F.sequence("since", "until", F.expr("interval 1 month"))).alias("month")
    monthly = written(standing.select("customer_id", "total_transaction", "total_price", months), "month_ends")
    scored = written(historical.group_values(monthly, "month", profit), "monthly_values")
    labelled = group_quartile_segments(scored, "cltv", "month").select("customer_id", "month", "segment")
    before = F.lag(F.struct("segment")).over(by_month)
    begun = labelled.withColumn("before", before).where("before IS NULL OR NOT before.segment <=> segment")
    return begun.select(
        "customer_id", F.col("month").alias("valid_from"), F.date_sub(F.lead("month").over(by_month), 1).alias("valid_to"), "segment"
    )


def run_segment_history(spark, tables_dir):
    """The segment history, written as a table and read back."""
    return write_customer_table(segment_history(_clean(spark, tables_dir)), f"{new_run_dir(spark, 'segment_history')}/periods")
