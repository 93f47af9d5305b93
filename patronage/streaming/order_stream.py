"""Per-customer order totals from the order feed read as a stream.

An order counts once, with the values of its earliest delivery, however often and
late it arrives. A streaming aggregation keeps the earliest delivery of every order
as state, without a watermark, because an earlier one may still come (use the
RocksDB state store provider at scale). After each micro-batch, changed orders are
upserted into a table of orders, and the totals of the customers they belong or
belonged to are worked out from it and upserted too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage import schemas
from patronage.plans.workspace import new_run_dir, written
from patronage.streaming.upsert import KeyedUpsertSink, read_table_stream, run_to_completion, table_pattern

ORDER_SCHEMA = "order_id bigint, master_id string, channel string, amount double, order_ts timestamp_ntz"
TOTALS_SCHEMA = (
    "master_id string, online_orders bigint, offline_orders bigint, online_spend double, "
    "offline_spend double, first_order_ts timestamp_ntz, last_order_ts timestamp_ntz"
)


# Per-customer totals of the distinct orders of the feed.
STREAM_ORDER_TOTALS_SQL = """
SELECT master_id,
       count(*) FILTER (WHERE channel <> 'Offline') AS online_orders,
       count(*) FILTER (WHERE channel = 'Offline') AS offline_orders,
       coalesce(sum(amount) FILTER (WHERE channel <> 'Offline'), 0) AS online_spend,
       coalesce(sum(amount) FILTER (WHERE channel = 'Offline'), 0) AS offline_spend,
       min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts
FROM (SELECT DISTINCT ON (order_id) * FROM channel_orders ORDER BY order_id, arrived_at) GROUP BY master_id
"""


def earliest_deliveries(orders: DataFrame) -> DataFrame:
    """Each order with the values of its delivery with the earliest arrival."""
    values = F.struct("master_id", "channel", "amount", "order_ts")
    return orders.groupBy("order_id").agg(F.min_by(values, "arrived_at").alias("first")).select("order_id", "first.*")


def order_totals(orders: DataFrame) -> DataFrame:
    """Per customer: orders and spend of either side, first and last order, from distinct orders."""
    online = F.col("channel") != F.lit("Offline")
    return orders.groupBy("master_id").agg(
        F.count_if(online).cast("bigint").alias("online_orders"),
        F.count_if(~online).cast("bigint").alias("offline_orders"),
        F.coalesce(F.sum(F.when(online, F.col("amount"))), F.lit(0.0)).alias("online_spend"),
        F.coalesce(F.sum(F.when(~online, F.col("amount"))), F.lit(0.0)).alias("offline_spend"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
    )


class OrderTotalsSink:
    """``foreachBatch`` sink for changed orders: keeps the orders and their customers' totals current.

    A batch replayed after a restart finds what it has committed already and does the rest.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.orders = KeyedUpsertSink(spark, f"{root}/orders", ["order_id"], ORDER_SCHEMA)
        self.totals = KeyedUpsertSink(spark, f"{root}/totals", ["master_id"], TOTALS_SCHEMA)

    def current(self) -> DataFrame:
        # A customer whose orders all turned out to be someone else's has a row without orders.
        return self.totals.current().where("online_orders + offline_orders > 0")

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        changed = written(changed, "changed_orders")
        before = self.orders.before(batch_id).join(changed.select("order_id"), "order_id", "left_semi")
        customers = changed.select("master_id").union(before.select("master_id")).distinct()
        self.orders(changed, batch_id)
        totals = order_totals(self.orders.current().join(customers, "master_id", "left_semi"))
        empty = {name: F.coalesce(name, F.lit(0)) for name in ("online_orders", "offline_orders")}
        self.totals(customers.join(totals, "master_id", "left").withColumns(empty), batch_id)


def stream_order_totals(
    spark: SparkSession, folder: str, root: str, file_pattern: str = "*.parquet", max_files_per_trigger=None
) -> OrderTotalsSink:
    orders = read_table_stream(spark, folder, schemas.CHANNEL_ORDERS, file_pattern, max_files_per_trigger)
    sink = OrderTotalsSink(spark, root)
    run_to_completion(earliest_deliveries(orders), sink, f"{root}/checkpoint")
    return sink


def run_stream_order_totals(spark, tables_dir):
    root = new_run_dir(spark, "stream_order_totals")
    return stream_order_totals(spark, table_pattern(tables_dir, "channel_orders"), root).current()
