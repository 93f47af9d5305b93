"""Parquet readers for the three input tables, with declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from patronage import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<tables_dir>/<name>.parquet``.

    The declared schema is applied so that column types never depend on the
    file; Catalyst still prunes columns and pushes filters into the scan.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_lines")


def read_customer_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_channels")


def read_channel_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "channel_orders")
