"""Reader for the customer summary exported as CSV files with a header row.

The schema is declared (the four order and spend columns as double, the rest
as text). Quoted fields may hold commas, doubled quotes and line breaks; an
empty field reads as null. Rows that do not fit the schema are written to a
quarantine folder as their raw text instead of failing the job or being
silently dropped.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.plans.workspace import written
from patronage.schemas import CUSTOMER_CHANNELS

CORRUPT = "_corrupt_record"


def _reader_path(uri: str) -> str:
    """A file's address as Spark reports it, in the form its readers take: decoded, without glob characters."""
    return re.sub(r"([\\\[\]{}*?,])", r"\\\1", unquote(uri))


def files_with_broken_fields(spark: SparkSession, folder: str) -> dict[str, bool]:
    """Each file of ``folder``, and whether a quoted field of it may hold a line break.

    Such a break leaves an odd number of quotes on the lines around it.
    """
    odd = F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1
    lines = spark.read.text(folder).select(F.col("_metadata.file_path").alias("file"), odd.alias("odd"))
    return {_reader_path(row["file"]): row["broken"] for row in lines.groupBy("file").agg(F.max("odd").alias("broken")).collect()}


def parse_customers_csv(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the export, with the text of those that don't fit the schema in ``_corrupt_record``.

    A file is split among tasks at its line ends. Only where a quoted field may hold a line
    break is it parsed as a whole, by one task.
    """
    schema = T.StructType(CUSTOMER_CHANNELS.fields + [T.StructField(CORRUPT, T.StringType())])
    broken = files_with_broken_fields(spark, folder)
    rows = spark.createDataFrame([], schema)
    for whole in (False, True):
        files = sorted(name for name, odd in broken.items() if odd == whole)
        if files:
            reader = (
                spark.read.schema(schema)
                .option("header", True)
                .option("multiLine", whole)
                .option("quote", '"')
                .option("escape", '"')
                .option("mode", "PERMISSIVE")
                .option("columnNameOfCorruptRecord", CORRUPT)
                .option("encoding", "UTF-8")
            )
            rows = rows.union(reader.csv(files))
    return rows


def read_customers_csv(spark: SparkSession, folder: str, quarantine_path: str) -> DataFrame:
    # The parse result is read twice (good rows and quarantine); write it once.
    raw = written(parse_customers_csv(spark, folder), "customers_csv")
    raw.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("line")).write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    return raw.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
