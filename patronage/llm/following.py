"""Each text with the one that follows it in the order of a key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Ranges of keys for each shuffle partition, so that partitions come out even.
RANGES = 4


def with_next_text(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``text`` and ``next_text``: the text of the next larger key; the smallest key follows the largest.

    ``key`` is an integer. Null keys come first. Rows that share a key follow each other in any order. A single row
    is followed by itself, and an empty table stays empty.

    Keys alone are sorted into ranges first, as many as a few times the shuffle partitions. Each text then goes to its
    range, and the first one of a range also to the end of the range before.
    """
    spark = df.sparkSession
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    count = RANGES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = rows.select("key").where("key IS NOT NULL").repartitionByRange(count, "key")
    firsts = sorted(r.first for r in ranges.groupBy(F.spark_partition_id()).agg(F.min("key").alias("first")).collect())
    edges = np.array(firsts or [0], np.int64)

    @F.pandas_udf("array<int>")
    def places(keys: pd.Series) -> pd.Series:
        """The key's range and, for the first key of a range, the range before it."""
        own = np.maximum(np.searchsorted(edges, keys, side="right") - 1, 0)
        return pd.Series([[k, (k - 1) % len(edges)] if first else [k] for k, first in zip(own.tolist(), (edges[own] == keys).tolist())])

    # Without any key, all rows are in one range; the first of them is not known in advance, so each is a guest as well.
    smallest = F.coalesce("key", F.lit(int(edges[0]) - 1 if firsts else 0))
    dealt = rows.select("key", "text", F.posexplode(places(smallest)).alias("guest", "range"))
    order = ["range", "guest", "key"]
    schema = StructType([*rows.schema.fields, StructField("next_text", StringType())])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if last is None else [last, batch])
            last = batch.slice(batch.num_rows - 1)
            own = table.slice(0, table.num_rows - 1).append_column("next_text", table.column("text").slice(1))
            yield from own.filter(pc.equal(own.column("guest"), 0)).select(["key", "text", "next_text"]).to_batches()

    followed = dealt.repartition("range").sortWithinPartitions(*order).mapInArrow(follow, schema)
    return followed.select(F.col("key").cast(df.schema[key].dataType).alias(key), F.col("text").alias(text), "next_text")
