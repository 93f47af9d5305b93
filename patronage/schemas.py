"""Declared schemas of the three input tables.

Readers use these instead of inferring types, so a malformed file fails or is
quarantined instead of silently changing a column's type.
"""

from pyspark.sql import types as T

INVOICE_LINES = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

# Columns of the customer summary export, in file order.
CUSTOMER_CHANNELS = T.StructType(
    [
        T.StructField("master_id", T.StringType()),
        T.StructField("order_channel", T.StringType()),
        T.StructField("last_order_channel", T.StringType()),
        T.StructField("first_order_date", T.StringType()),
        T.StructField("last_order_date", T.StringType()),
        T.StructField("last_order_date_online", T.StringType()),
        T.StructField("last_order_date_offline", T.StringType()),
        T.StructField("order_num_total_ever_online", T.DoubleType()),
        T.StructField("order_num_total_ever_offline", T.DoubleType()),
        T.StructField("customer_value_total_ever_offline", T.DoubleType()),
        T.StructField("customer_value_total_ever_online", T.DoubleType()),
        T.StructField("interested_in_categories_12", T.StringType()),
    ]
)

CHANNEL_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("master_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("order_ts", T.TimestampNTZType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

TABLES = {
    "invoice_lines": INVOICE_LINES,
    "customer_channels": CUSTOMER_CHANNELS,
    "channel_orders": CHANNEL_ORDERS,
}

# The four order-count and spend columns the predictive job caps and totals.
ORDER_COUNT_COLUMNS = ["order_num_total_ever_online", "order_num_total_ever_offline"]
SPEND_COLUMNS = ["customer_value_total_ever_offline", "customer_value_total_ever_online"]
CAPPED_COLUMNS = [
    "order_num_total_ever_online",
    "order_num_total_ever_offline",
    "customer_value_total_ever_offline",
    "customer_value_total_ever_online",
]
DATE_TEXT_COLUMNS = [
    "first_order_date",
    "last_order_date",
    "last_order_date_online",
    "last_order_date_offline",
]
