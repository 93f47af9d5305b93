import datetime as dt
import math

INVOICE_SCHEMA = (
    "invoice string, stock_code string, description string, quantity bigint, "
    "invoice_date timestamp_ntz, price double, customer_id bigint, country string"
)
CHANNEL_SCHEMA = (
    "master_id string, order_channel string, last_order_channel string, first_order_date string, "
    "last_order_date string, last_order_date_online string, last_order_date_offline string, "
    "order_num_total_ever_online double, order_num_total_ever_offline double, "
    "customer_value_total_ever_offline double, customer_value_total_ever_online double, "
    "interested_in_categories_12 string"
)
WHEN = dt.datetime(2023, 3, 1, 10, 30)


def line(invoice, description, quantity, price, customer_id, stock_code="10001", country="UK", when=WHEN):
    return (invoice, stock_code, description, quantity, when, price, customer_id, country)


def channel(master_id, first, last, on, off, spend_on, spend_off, last_on=None, last_off=None):
    return (master_id, "Android", "Offline", first, last, last_on, last_off, on, off, spend_off, spend_on, "[WOMEN]")


def close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}
