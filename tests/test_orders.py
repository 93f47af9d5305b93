import datetime as dt

import pytest

from helpers import CHANNEL_SCHEMA, channel, rows_by
from patronage.plans.orders import OrderSummaryStore, dedup_order_feed
from patronage.schemas import CHANNEL_ORDERS
from patronage.sinks.versioned import VersionTaken

T0 = dt.datetime(2021, 6, 2, 10, 0)


def order(order_id, master_id, channel_name, when, amount, arrived):
    return (order_id, master_id, channel_name, when, amount, ["WOMEN"], arrived)


def orders_frame(spark):
    late = dt.datetime(2021, 9, 30)
    rows = [
        order(1, "a", "Android", T0, 10.0, T0 + dt.timedelta(minutes=3)),
        order(1, "a", "Android", T0, 10.0, T0 + dt.timedelta(days=2)),  # re-delivery
        order(2, "a", "Offline", T0 + dt.timedelta(days=1), 20.0, T0 + dt.timedelta(days=2)),
        order(2, "a", "Offline", T0 + dt.timedelta(days=1), 20.0, T0 + dt.timedelta(days=2)),  # exact copy
        order(3, "new", "iOS", dt.datetime(2021, 7, 1, 8), None, late),
        order(4, "new", "iOS", dt.datetime(2021, 6, 1, 8), 5.0, late),  # late arrival, earlier order
    ]
    return spark.createDataFrame(rows, CHANNEL_ORDERS)


def test_dedup_keeps_first_delivery(spark):
    out = rows_by(dedup_order_feed(orders_frame(spark)), "order_id")
    assert sorted(out) == [1, 2, 3, 4]
    assert out[1]["arrived_at"] == T0 + dt.timedelta(minutes=3)


def test_merge_is_idempotent_and_complete(spark, scratch):
    summary = spark.createDataFrame(
        [
            channel("a", "2020-01-01", "2021-05-01", 2.0, 1.0, 30.0, 40.0, last_on="2021-05-01", last_off="2020-03-01"),
            channel("a", "2020-01-01", "2021-05-01", 1.0, 1.0, 10.0, 40.0),
            channel("b", "not a date", "2021-04-01", None, 2.0, None, 8.0),
        ],
        CHANNEL_SCHEMA,
    )
    store = OrderSummaryStore(spark, f"{scratch}/summary")
    store.initialize(summary)
    assert store.merge(orders_frame(spark)) is True
    first = rows_by(store.current(), "master_id")
    assert store.merge(orders_frame(spark)) is False
    assert rows_by(store.current(), "master_id") == first
    a, b, new = first["a"], first["b"], first["new"]
    assert (a["order_num_total_ever_online"], a["order_num_total_ever_offline"]) == (3.0, 2.0)
    assert (a["customer_value_total_ever_online"], a["customer_value_total_ever_offline"]) == (40.0, 60.0)
    assert a["first_order_date"] == dt.date(2020, 1, 1)
    assert a["last_order_date"] == dt.date(2021, 6, 3)
    assert a["last_order_date_online"] == dt.date(2021, 6, 2)
    assert a["last_order_date_offline"] == dt.date(2021, 6, 3)
    assert b["first_order_date"] is None and b["order_num_total_ever_online"] == 0.0
    assert new["first_order_date"] == dt.date(2021, 6, 1)
    assert new["order_num_total_ever_online"] == 2.0 and new["customer_value_total_ever_online"] == 5.0
    assert new["last_order_date_offline"] is None


def test_merge_stopped_before_commit_changes_nothing(spark, scratch):
    summary = spark.createDataFrame([channel("a", "2020-01-01", "2021-05-01", 1.0, 1.0, 1.0, 1.0)], CHANNEL_SCHEMA)
    store = OrderSummaryStore(spark, f"{scratch}/summary")
    store.initialize(summary)
    before = rows_by(store.current(), "master_id")
    # Data files written by an interrupted merge, without its commit record.
    store.tables.write("summary", store.summary().limit(0))
    assert rows_by(store.current(), "master_id") == before
    store.merge(orders_frame(spark))
    assert rows_by(store.current(), "master_id")["a"]["order_num_total_ever_online"] == 2.0


def test_second_writer_fails_and_can_merge_again(spark, scratch):
    summary = spark.createDataFrame([channel("a", "2020-01-01", "2021-05-01", 1.0, 1.0, 1.0, 1.0)], CHANNEL_SCHEMA)
    store = OrderSummaryStore(spark, f"{scratch}/summary")
    store.initialize(summary)
    version, tables = store.tables.latest()
    store.merge(orders_frame(spark).where("order_id = 1"))
    # Another job that started from the same version commits later.
    with pytest.raises(VersionTaken):
        store.tables.commit(version + 1, tables)
    assert store.merge(orders_frame(spark)) is True
    assert rows_by(store.current(), "master_id")["a"]["order_num_total_ever_online"] == 2.0
    assert OrderSummaryStore(spark, f"{scratch}/summary").merge(orders_frame(spark)) is False
