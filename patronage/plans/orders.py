"""Jobs over the order feed: de-duplication, upserting orders into the
per-customer summary, and the shape and missing-value reports of all inputs."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.columns import iso_date
from patronage.operators import profiling
from patronage.plans.workspace import new_run_dir
from patronage.schemas import CHANNEL_ORDERS, CUSTOMER_CHANNELS, INVOICE_LINES
from patronage.sinks.versioned import BucketedTable, VersionedTables
from patronage.sources.tables import read_table

INPUT_TABLES = ["invoice_lines", "customer_channels", "channel_orders"]

# One row per order: the delivery that arrived first.
DEDUP_ORDER_FEED_SQL = """
SELECT * FROM channel_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at) = 1
"""


TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST({n} AS INTEGER) AS columns FROM {t}"
    for t, n in [("invoice_lines", 8), ("customer_channels", 12), ("channel_orders", 7)]
)


def _null_test(name: str, type_name: str) -> str:
    return f"{name} IS NULL OR isnan({name})" if type_name == "double" else f"{name} IS NULL"


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {_null_test(f.name, f.dataType.simpleString())}) AS BIGINT) AS nulls FROM {t}"
    for t, schema in [("invoice_lines", INVOICE_LINES), ("customer_channels", CUSTOMER_CHANNELS), ("channel_orders", CHANNEL_ORDERS)]
    for f in schema.fields
)

_VALID = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
# The summary after upserting every order of the feed once.
MERGE_NEW_ORDERS_SQL = f"""
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY master_id ORDER BY
      coalesce(order_num_total_ever_online, 0) + coalesce(order_num_total_ever_offline, 0) DESC,
      {_VALID.format(c='last_order_date')} DESC NULLS LAST,
      coalesce(customer_value_total_ever_offline, 0) + coalesce(customer_value_total_ever_online, 0) DESC) AS rn
    FROM customer_channels) WHERE rn = 1),
o AS (SELECT DISTINCT ON (order_id) * FROM channel_orders ORDER BY order_id, arrived_at),
d AS (SELECT master_id,
        count(*) FILTER (WHERE channel <> 'Offline') AS on_n, count(*) FILTER (WHERE channel = 'Offline') AS off_n,
        coalesce(sum(amount) FILTER (WHERE channel <> 'Offline'), 0) AS on_s,
        coalesce(sum(amount) FILTER (WHERE channel = 'Offline'), 0) AS off_s,
        min(CAST(order_ts AS DATE)) AS f, max(CAST(order_ts AS DATE)) AS l,
        max(CAST(order_ts AS DATE)) FILTER (WHERE channel <> 'Offline') AS lon,
        max(CAST(order_ts AS DATE)) FILTER (WHERE channel = 'Offline') AS loff
      FROM o GROUP BY master_id)
SELECT coalesce(s.master_id, d.master_id) AS master_id,
       coalesce({_VALID.format(c='s.first_order_date')}, d.f) AS first_order_date,
       CASE WHEN {_VALID.format(c='s.last_order_date')} IS NULL THEN d.l WHEN d.l IS NULL THEN {_VALID.format(c='s.last_order_date')}
            ELSE greatest({_VALID.format(c='s.last_order_date')}, d.l) END AS last_order_date,
       CASE WHEN {_VALID.format(c='s.last_order_date_online')} IS NULL THEN d.lon WHEN d.lon IS NULL THEN {_VALID.format(c='s.last_order_date_online')}
            ELSE greatest({_VALID.format(c='s.last_order_date_online')}, d.lon) END AS last_order_date_online,
       CASE WHEN {_VALID.format(c='s.last_order_date_offline')} IS NULL THEN d.loff WHEN d.loff IS NULL THEN {_VALID.format(c='s.last_order_date_offline')}
            ELSE greatest({_VALID.format(c='s.last_order_date_offline')}, d.loff) END AS last_order_date_offline,
       coalesce(s.order_num_total_ever_online, 0) + coalesce(d.on_n, 0) AS order_num_total_ever_online,
       coalesce(s.order_num_total_ever_offline, 0) + coalesce(d.off_n, 0) AS order_num_total_ever_offline,
       coalesce(s.customer_value_total_ever_offline, 0) + coalesce(d.off_s, 0) AS customer_value_total_ever_offline,
       coalesce(s.customer_value_total_ever_online, 0) + coalesce(d.on_s, 0) AS customer_value_total_ever_online
FROM s FULL OUTER JOIN d ON s.master_id = d.master_id
"""


def run_table_shape(spark, tables_dir):
    return profiling.table_shape({t: read_table(spark, tables_dir, t) for t in INPUT_TABLES})


def run_null_counts(spark, tables_dir):
    return profiling.null_counts({t: read_table(spark, tables_dir, t) for t in INPUT_TABLES})


def dedup_order_feed(orders: DataFrame) -> DataFrame:
    """Keep the earliest delivery of each order.

    A grouped ``min_by`` is a hash aggregation with a map-side partial step,
    so re-delivered orders of one task collapse before the shuffle.
    """
    cols = [F.col(c) for c in CHANNEL_ORDERS.fieldNames()]
    first = orders.groupBy("order_id").agg(F.min_by(F.struct(*cols), F.col("arrived_at")).alias("o"))
    return first.select("o.*")


def run_dedup_order_feed(spark, tables_dir):
    path = f"{new_run_dir(spark, 'dedup_order_feed')}/orders"
    dedup_order_feed(read_table(spark, tables_dir, "channel_orders")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Upserting orders into the per-customer summary.

_COUNT_SPEND = [
    "order_num_total_ever_online",
    "order_num_total_ever_offline",
    "customer_value_total_ever_offline",
    "customer_value_total_ever_online",
]
SUMMARY_SCHEMA = (
    "master_id string, base_first_order_date date, orders_first_date date, last_order_date date, "
    "last_order_date_online date, last_order_date_offline date, order_num_total_ever_online double, "
    "order_num_total_ever_offline double, customer_value_total_ever_offline double, "
    "customer_value_total_ever_online double"
)


def summary_from_export(channels: DataFrame) -> DataFrame:
    """One row per customer key from the exported summary.

    Where a key was exported more than once, the row with the most orders
    (nulls as 0) wins, ties going to the later valid last order date, then
    the higher spend, then the higher values in the order of the columns; counts and spend become 0 when missing and date texts
    count only when they are real ``YYYY-MM-DD`` dates.
    """
    dates = ["first_order_date", "last_order_date", "last_order_date_online", "last_order_date_offline"]
    rows = channels.select(
        "master_id", *[iso_date(F.col(c)).alias(c) for c in dates], *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in _COUNT_SPEND]
    )
    orders = F.col("order_num_total_ever_online") + F.col("order_num_total_ever_offline")
    spend = F.col("customer_value_total_ever_offline") + F.col("customer_value_total_ever_online")
    values = [*dates, *_COUNT_SPEND]
    rank = F.struct(orders, "last_order_date", spend, *values)
    best = rows.groupBy("master_id").agg(F.max_by(F.struct(*values), rank).alias("s")).select("master_id", "s.*")
    return best.select(
        "master_id",
        F.col("first_order_date").alias("base_first_order_date"),
        F.lit(None).cast("date").alias("orders_first_date"),
        *dates[1:],
        *_COUNT_SPEND,
    )


def order_deltas(orders: DataFrame) -> DataFrame:
    """Per customer: order counts, spend and order dates of (distinct) orders."""
    online = F.col("channel") != F.lit("Offline")
    day = F.to_date("order_ts")
    return orders.groupBy("master_id").agg(
        F.count_if(online).cast("double").alias("d_online"),
        F.count_if(~online).cast("double").alias("d_offline"),
        F.coalesce(F.sum(F.when(~online, F.col("amount"))), F.lit(0.0)).alias("d_spend_offline"),
        F.coalesce(F.sum(F.when(online, F.col("amount"))), F.lit(0.0)).alias("d_spend_online"),
        F.min(day).alias("d_first"),
        F.max(day).alias("d_last"),
        F.max(F.when(online, day)).alias("d_last_online"),
        F.max(F.when(~online, day)).alias("d_last_offline"),
    )


def _plus(a: str, b: str) -> Column:
    return F.coalesce(F.col(a), F.lit(0.0)) + F.coalesce(F.col(b), F.lit(0.0))


def apply_deltas(summary: DataFrame, deltas: DataFrame) -> DataFrame:
    """Full outer join on the key: update existing customers, insert new ones."""
    j = summary.join(deltas, "master_id", "full_outer")
    return j.select(
        "master_id",
        "base_first_order_date",
        F.least("orders_first_date", "d_first").alias("orders_first_date"),
        F.greatest("last_order_date", "d_last").alias("last_order_date"),
        F.greatest("last_order_date_online", "d_last_online").alias("last_order_date_online"),
        F.greatest("last_order_date_offline", "d_last_offline").alias("last_order_date_offline"),
        _plus("order_num_total_ever_online", "d_online").alias("order_num_total_ever_online"),
        _plus("order_num_total_ever_offline", "d_offline").alias("order_num_total_ever_offline"),
        _plus("customer_value_total_ever_offline", "d_spend_offline").alias("customer_value_total_ever_offline"),
        _plus("customer_value_total_ever_online", "d_spend_online").alias("customer_value_total_ever_online"),
    )


def summary_view(summary: DataFrame) -> DataFrame:
    """The stored summary in its published form."""
    return summary.select(
        "master_id",
        F.coalesce("base_first_order_date", "orders_first_date").alias("first_order_date"),
        "last_order_date",
        "last_order_date_online",
        "last_order_date_offline",
        *_COUNT_SPEND,
    )


class OrderSummaryStore:
    """The per-customer summary kept current by merging order batches.

    The store remembers which orders it has absorbed, so applying the same
    orders twice changes nothing, and each merge is one atomic version, so a
    merge stopped half-way is simply redone.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.tables = VersionedTables(spark, root)
        self.rows = BucketedTable(self.tables, "summary", ["master_id"], SUMMARY_SCHEMA, buckets)
        self.spark = spark
        self.applied = f"{self.tables.root}/data/applied"

    def initialize(self, channels: DataFrame) -> None:
        if self.tables.latest() is not None:
            return
        paths = self.rows.write_all(summary_from_export(channels))
        self.tables.commit(0, {"summary": paths, "applied": []})

    def _state(self):
        latest = self.tables.latest()
        if latest is None:
            raise RuntimeError("the summary store has not been initialised")
        return latest

    def summary(self) -> DataFrame:
        _, tables = self._state()
        return self.rows.read(tables["summary"])

    def merge(self, orders: DataFrame) -> bool:
        """Merge a batch of order events; returns False when nothing was new."""
        version, tables = self._state()
        new = once = dedup_order_feed(orders)
        if tables["applied"]:
            # Every merge adds a folder of ids, and they are read as one table with dates as partitions.
            reader = self.spark.read.schema("order_id bigint, order_date date, merge string")
            applied = reader.option("basePath", self.applied).parquet(*tables["applied"])
            # Deliveries of an order share its date, so only the batch's own dates are read.
            first, last = orders.agg(F.min(F.to_date("order_ts")), F.max(F.to_date("order_ts"))).first()
            applied = applied.where(F.col("order_date").between(F.lit(first), F.lit(last)) | F.col("order_date").isNull())
            new = once.join(applied.select("order_id"), "order_id", "left_anti")
        new_path = self.tables.write("orders", new)
        new = self.spark.read.schema(CHANNEL_ORDERS).parquet(new_path)
        if new.isEmpty():
            return False
        ids_path = f"{self.applied}/merge={uuid.uuid4().hex}"
        ids = new.select("order_id", F.to_date("order_ts").alias("order_date"))
        ids.write.partitionBy("order_date").parquet(ids_path)
        # Only the summary buckets of customers with new orders are rewritten.
        paths = self.rows.upsert(tables["summary"], order_deltas(new), apply_deltas)
        self.tables.commit(version + 1, {"summary": paths, "applied": tables["applied"] + [ids_path]})
        return True

    def current(self) -> DataFrame:
        return summary_view(self.summary())


def run_merge_new_orders(spark, tables_dir):
    store = OrderSummaryStore(spark, f"{new_run_dir(spark, 'merge_new_orders')}/summary")
    store.initialize(read_table(spark, tables_dir, "customer_channels"))
    store.merge(read_table(spark, tables_dir, "channel_orders"))
    return store.current()
