import datetime as dt
import os

import pytest

from helpers import INVOICE_SCHEMA, close, line, rows_by
from patronage.operators import cleaning, historical
from patronage.plans.historical import historical_cltv_run
from patronage.schemas import CHANNEL_ORDERS
from patronage.streaming import invoice_stream, order_stream
from patronage.streaming.upsert import table_pattern


def write_batches(spark, rows, schema, folder, sizes):
    os.makedirs(folder, exist_ok=True)
    start = 0
    for i, n in enumerate(sizes):
        spark.createDataFrame(rows[start : start + n], schema).coalesce(1).write.parquet(f"{folder}/part{i}")
        for name in os.listdir(f"{folder}/part{i}"):
            if name.endswith(".parquet"):
                os.rename(f"{folder}/part{i}/{name}", f"{folder}/batch{i}.parquet")
        start += n


def invoice_rows():
    rows = []
    for i in range(60):
        rows.append(line(f"{100 + i // 3}", "mug", 1 + i % 4, 2.5, i % 7))
    rows.append(line("C999", "mug", 1, 2.5, 1))
    rows.append(line("200", "mug", 2, 2.5, 1))
    rows.append(line("200", "mug", 2, 2.5, 1))
    rows.append(line("201", None, 2, 2.5, 2))
    return rows


def test_stream_rollup_survives_restart(spark, scratch):
    rows = invoice_rows()
    src = f"{scratch}/landing"
    write_batches(spark, rows[:30], INVOICE_SCHEMA, src, [10, 20])
    root = f"{scratch}/rollup"
    invoice_stream.stream_customer_rollup(spark, src, root, "batch*.parquet", max_files_per_trigger=1)
    # More lines land later; the job restarts from its checkpoint.
    write_batches(spark, rows[30:], INVOICE_SCHEMA, f"{scratch}/more", [len(rows) - 30])
    os.rename(f"{scratch}/more/batch0.parquet", f"{src}/batch9.parquet")
    sink = invoice_stream.stream_customer_rollup(spark, src, root, "batch*.parquet", max_files_per_trigger=1)
    got = rows_by(sink.current(), "customer_id")
    want = rows_by(historical.customer_rollup(cleaning.clean_invoice_lines(spark.createDataFrame(rows, INVOICE_SCHEMA))), "customer_id")
    assert set(got) == set(want)
    for k in want:
        assert got[k]["total_transaction"] == want[k]["total_transaction"]
        assert got[k]["total_unit"] == want[k]["total_unit"]
        assert close(got[k]["total_price"], want[k]["total_price"])


def test_stream_historical_matches_batch_job(spark, scratch):
    rows = invoice_rows()
    src = f"{scratch}/landing"
    write_batches(spark, rows, INVOICE_SCHEMA, src, [20, 20, len(rows) - 40])
    sink = invoice_stream.stream_historical_cltv(spark, src, f"{scratch}/hist", "batch*.parquet", max_files_per_trigger=1)
    got = rows_by(sink.published_table(), "customer_id")
    want = rows_by(historical_cltv_run(spark.createDataFrame(rows, INVOICE_SCHEMA)), "customer_id")
    assert set(got) == set(want)
    for k in want:
        assert got[k]["segment"] == want[k]["segment"] and close(got[k]["cltv"], want[k]["cltv"])


def test_stream_order_totals_count_each_order_once(spark, scratch):
    t = dt.datetime(2021, 6, 1, 12)
    rows = [
        (1, "a", "Android", t, 10.0, ["MEN"], t),
        (2, "a", "Offline", t + dt.timedelta(days=1), 5.0, ["MEN"], t + dt.timedelta(days=1)),
        (1, "a", "Android", t, 10.0, ["MEN"], t + dt.timedelta(days=9)),  # re-delivered in a later batch
        (3, "b", "iOS", t - dt.timedelta(days=3), None, ["KIDS"], t + dt.timedelta(days=40)),  # weeks late
        (2, "a", "Offline", t + dt.timedelta(days=1), 5.0, ["MEN"], t + dt.timedelta(days=1)),
    ]
    src = f"{scratch}/orders"
    write_batches(spark, rows, CHANNEL_ORDERS, src, [2, 2, 1])
    sink = order_stream.stream_order_totals(spark, src, f"{scratch}/totals", "batch*.parquet", max_files_per_trigger=1)
    got = rows_by(sink.current(), "master_id")
    assert (got["a"]["online_orders"], got["a"]["offline_orders"]) == (1, 1)
    assert (got["a"]["online_spend"], got["a"]["offline_spend"]) == (10.0, 5.0)
    assert got["b"]["online_spend"] == 0.0 and got["b"]["first_order_ts"] == t - dt.timedelta(days=3)


@pytest.mark.parametrize("sizes", [[1, 1, 1, 1, 1, 1], [2, 4]])
@pytest.mark.parametrize("backwards", [False, True])
def test_earliest_delivery_counts_in_any_order(spark, scratch, sizes, backwards):
    """Re-deliveries carry another amount, day, channel or even customer."""
    t = dt.datetime(2021, 6, 1, 12)
    later = [t + dt.timedelta(days=d) for d in range(9)]
    rows = [
        (1, "a", "Android", t, 10.0, ["MEN"], later[1]),
        (1, "b", "Offline", later[5], 99.0, ["MEN"], later[2]),
        (2, "b", "iOS", later[1], 5.0, ["MEN"], later[3]),
        (2, "b", "iOS", later[7], None, ["MEN"], later[4]),
        (3, "c", "Offline", later[2], 7.0, ["MEN"], later[6]),
        (3, "a", "Offline", later[3], 8.0, ["MEN"], later[5]),
    ]
    src = f"{scratch}/orders"
    write_batches(spark, rows[::-1] if backwards else rows, CHANNEL_ORDERS, src, sizes)
    sink = order_stream.stream_order_totals(spark, src, f"{scratch}/totals", "batch*.parquet", max_files_per_trigger=1)
    assert sorted(tuple(r) for r in sink.current().collect()) == [("a", 1, 1, 10.0, 8.0, t, later[3]), ("b", 1, 0, 5.0, 0.0, later[1], later[1])]


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_tables_of_one_file_and_of_many(spark, scratch, files):
    rows = invoice_rows()
    table = f"{scratch}/invoice_lines.parquet"
    lines = spark.createDataFrame(rows, INVOICE_SCHEMA)
    if files == 1:
        write_batches(spark, rows, INVOICE_SCHEMA, f"{scratch}/one", [len(rows)])
        os.rename(f"{scratch}/one/batch0.parquet", table)
    else:
        lines.repartition(files).write.parquet(table)
    sink = invoice_stream.stream_customer_rollup(spark, table_pattern(scratch, "invoice_lines"), f"{scratch}/out")
    got = rows_by(sink.current(), "customer_id")
    want = rows_by(historical.customer_rollup(cleaning.clean_invoice_lines(lines)), "customer_id")
    assert {k: r["total_unit"] for k, r in got.items()} == {k: r["total_unit"] for k, r in want.items()} != {}
