"""Per-customer invoice rollup and historical value, kept current from a stream.

The rollup is one streaming aggregation keyed by customer. Units and revenue
add up over every clean line; the distinct-invoice count adds 1 for the first
line of each (customer, invoice) pair, found by a streaming de-duplication
whose state remembers the pairs already seen. Both branches feed the same
aggregation through a union, so Spark's checkpointed state store carries the
whole rollup and a restart resumes exactly where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage import schemas
from patronage.operators import cleaning, historical
from patronage.plans.workspace import new_run_dir
from patronage.streaming.upsert import KeyedUpsertSink, read_table_stream, run_to_completion, table_pattern

ROLLUP_SCHEMA = "customer_id bigint, total_transaction bigint, total_unit bigint, total_price double"


def rollup_updates(lines: DataFrame) -> DataFrame:
    """Streaming per-customer rollup of clean invoice lines (update mode)."""
    clean = cleaning.clean_invoice_lines(lines)
    amounts = clean.select(
        "customer_id",
        F.lit(0).cast("bigint").alias("first_line"),
        F.col("quantity"),
        (F.col("quantity").cast("double") * F.col("price")).alias("revenue"),
    )
    firsts = clean.dropDuplicates(["customer_id", "invoice"]).select(
        "customer_id",
        F.lit(1).cast("bigint").alias("first_line"),
        F.lit(0).cast("bigint").alias("quantity"),
        F.lit(0.0).alias("revenue"),
    )
    return (
        amounts.unionByName(firsts)
        .groupBy("customer_id")
        .agg(
            F.sum("first_line").cast("bigint").alias("total_transaction"),
            F.sum("quantity").cast("bigint").alias("total_unit"),
            F.sum("revenue").alias("total_price"),
        )
    )


def publish_historical(rollup: DataFrame) -> DataFrame:
    """The complete historical customer table from the current rollup."""
    scored = historical.value_metrics(rollup, historical.population(rollup))
    return historical.historical_segments(scored)


def stream_customer_rollup(
    spark: SparkSession, folder: str, root: str, file_pattern: str = "*.parquet", max_files_per_trigger=None
) -> KeyedUpsertSink:
    lines = read_table_stream(spark, folder, schemas.INVOICE_LINES, file_pattern, max_files_per_trigger)
    sink = KeyedUpsertSink(spark, root, ["customer_id"], ROLLUP_SCHEMA)
    run_to_completion(rollup_updates(lines), sink, f"{root}/checkpoint")
    return sink


def stream_historical_cltv(
    spark: SparkSession, folder: str, root: str, file_pattern: str = "*.parquet", max_files_per_trigger=None
) -> KeyedUpsertSink:
    lines = read_table_stream(spark, folder, schemas.INVOICE_LINES, file_pattern, max_files_per_trigger)
    sink = KeyedUpsertSink(spark, root, ["customer_id"], ROLLUP_SCHEMA, publish=publish_historical)
    run_to_completion(rollup_updates(lines), sink, f"{root}/checkpoint")
    return sink


def run_stream_customer_rollup(spark, tables_dir):
    root = new_run_dir(spark, "stream_customer_rollup")
    return stream_customer_rollup(spark, table_pattern(tables_dir, "invoice_lines"), root).current()


def run_stream_historical_cltv(spark, tables_dir):
    root = new_run_dir(spark, "stream_historical_cltv")
    sink = stream_historical_cltv(spark, table_pattern(tables_dir, "invoice_lines"), root)
    published = sink.published_table()
    return published if published is not None else publish_historical(sink.current())
